"""Words of text columns that were cut into several runs of rows."""

from __future__ import annotations

import pyarrow as pa
import pytest

from hacienda.llm.words import split_words, text_slices
from tests.llm.rows import prose


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize("missing", [[], [None]])
@pytest.mark.parametrize("lower", [True, False])
def test_every_slice_keeps_its_words(kind, missing, lower):
    texts = [prose(s, 50).upper() for s in range(40)] + missing
    found = []
    for piece in text_slices(pa.record_batch([pa.array(texts, kind)], ["text"]), 1_000):
        words = split_words(piece.column("text"), lower)
        own = [[] for _ in range(piece.num_rows)]
        for row, code in zip(words.rows.tolist(), words.codes.tolist()):
            own[row].append(words.vocabulary[code].as_py())
        found += own
    assert found == [((t or "").lower() if lower else t or "").split() for t in texts]
