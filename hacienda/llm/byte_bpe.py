"""Byte-level BPE token ids of whole texts, and the bytes that ids stand for."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from hacienda.llm.words import text_slices

#: How texts are split before merging; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once; longer texts are cut where no match of the pattern can cross.
ENCODED_AT_ONCE = 1 << 18
#: Documents whose ids are decoded before their bytes are passed on.
DECODED_AT_ONCE = 100

# A match ends between a letter or digit and a following blank, whatever else surrounds them.
_SAFE_CUT = re.compile(r"(?<=[^\W_])(?=[ \n])")


def read_ranks(path: str) -> bytes:
    """The rank file's content: lines of a base64 token and its rank. Read on the driver and sent to the tasks."""
    return Path(path).read_bytes()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = ENCODED_AT_ONCE) -> Iterator[str]:
    """The text in parts of about `size` characters whose tokens, one after the other, are those of the whole."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoder: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The text's ids, four bytes each."""
    return np.concatenate([encoder.encode_to_numpy(part, disallowed_special=()) for part in pieces(text or "")]).astype(np.int32)


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))


def encode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """`doc_id` and `ids` (array of int) of every row; a NULL text counts as empty and has no ids.

    Special tokens are not recognised: their spelling in a text is ordinary text. Rows are taken as they come, so
    repeated rows and NULL ids stay; other columns are ignored.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in (part for whole in batches for part in text_slices(whole)):
            ids = _id_lists([encode_text(encoder, text.as_py()) for text in batch.column("text")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(per_batch, f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """`doc_id`, `ids` and `decoded`, the bytes that the ids stand for; NULL ids stand for none."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in (whole.slice(i, DECODED_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, DECODED_AT_ONCE)):
            decoded = [encoder.decode_bytes(ids.as_py() or []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(per_batch, f"doc_id {kind}, ids array<int>, decoded binary")


def token_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Number of tokens of every document, with SHA-256 digests of its comma-joined ids and of its decoded bytes.

    Texts are encoded, decoded and digested part by part, so that the ids of a long one are never held at once.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                count, of_ids, of_bytes = 0, sha256(), sha256()
                for part in pieces(text.as_py() or ""):
                    ids = encoder.encode_ordinary(part)
                    if ids:
                        of_ids.update(("," * bool(count) + ",".join(map(str, ids))).encode())
                        of_bytes.update(encoder.decode_bytes(ids))
                        count += len(ids)
                rows.append((count, of_ids.hexdigest(), of_bytes.hexdigest()))
            counts, *digests = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), *(pa.array(d, pa.string()) for d in digests)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(per_batch, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encode_and_verify(documents: DataFrame, ranks: bytes) -> DataFrame:
    """`doc_id`, `ids`, `n_tokens` and `lossless`: whether the ids decode to the very bytes of the text."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in (part for whole in batches for part in text_slices(whole)):
            ids, same = [], []
            for text in batch.column("text"):
                ids.append(encode_text(encoder, text.as_py()))
                same.append(encoder.decode_bytes(ids[-1].tolist()) == (text.as_py() or "").encode())
            columns = [_id_lists(ids), pa.array(map(len, ids), pa.int64()), pa.array(same, pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "ids", "n_tokens", "lossless"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(per_batch, f"doc_id {kind}, ids array<int>, n_tokens bigint, lossless boolean")
