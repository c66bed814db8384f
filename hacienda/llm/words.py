"""Words of whole Arrow text columns, as codes into a vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """All words of a column in reading order: the row of each, its code, and the word of each code."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = True) -> Words:
    """Cut texts at ASCII white space; `lower` turns A-Z into a-z first. NULL has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    # Lower-casing must come before the cast: a slice that was cast keeps offsets that `ascii_lower` does not expect.
    texts = pc.fill_null((pc.ascii_lower(texts) if lower else texts).cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(texts)
    rows, flat = pc.list_parent_indices(lists), pc.list_flatten(lists)
    filled = pc.not_equal(flat, "")
    coded = pc.filter(flat, filled).dictionary_encode()
    return Words(pc.filter(rows, filled).to_numpy(), coded.indices.to_numpy(), coded.dictionary)


def text_slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose `text` holds about `most_bytes` at most, or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
