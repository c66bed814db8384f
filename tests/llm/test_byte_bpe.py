"""Byte-level tokens against one call of the library on each whole text, and the way back."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hacienda.llm import byte_bpe, jobs
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(jobs.tokenizer_file(jobs.RANK_FILE))


def test_digests_of_whole_texts(spark, ranks, monkeypatch):
    texts = [*ODD_TEXTS, "it's  1234\n\n  end ", "<|endoftext|> 漢字 🙂"]
    encoder = byte_bpe.encoding(ranks)
    rows = {r.doc_id: r for r in byte_bpe.token_digests(documents(spark, texts), ranks).collect()}
    for i, text in enumerate(texts):
        ids = encoder.encode_ordinary(text or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.token_digests(documents(spark, []), ranks).count() == 0


def test_cuts_never_change_the_tokens(ranks):
    encoder = byte_bpe.encoding(ranks)
    for text in (prose(1, 300), "a's  b \n c\t d's 'll  \n\n x9 y² z٣   q\x1c r  ", "no_blank" * 50, " lead and trail  "):
        for size in range(1, 40):
            parts = list(byte_bpe.pieces(text, size))
            assert "".join(parts) == text
            assert [i for p in parts for i in encoder.encode_ordinary(p)] == encoder.encode_ordinary(text)


def test_many_long_texts_in_one_batch(spark, ranks):
    """Over 20 MB of text, with repeated rows and missing texts; the ids stand for the very bytes."""
    texts = [*(prose(s, 60_000) for s in range(12)), None, "end"]
    table = documents(spark, texts).withColumn("text", F.repeat("text", 5)).union(documents(spark, ["end", "end"], 13)).coalesce(1)
    checked = byte_bpe.encode_and_verify(table, ranks).selectExpr("doc_id", "n_tokens = size(ids) AS counted", "lossless").collect()
    assert [r.doc_id for r in checked] == [*range(14), 13, 14] and all(r.counted and r.lossless for r in checked)
    decoded = byte_bpe.decode(byte_bpe.encode(table, ranks), ranks).selectExpr("doc_id", "sha2(decoded, 256) AS decoded")
    assert decoded.collect() == byte_bpe.token_digests(table, ranks).selectExpr("doc_id", "decoded_sha256").collect()
