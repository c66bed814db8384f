"""Token files: every document read back is what the tokenizer makes of its whole text."""

from __future__ import annotations

import struct
import zlib
from pathlib import Path

import tokenizers

from hacienda.llm import jobs, token_files
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_round_trip(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(token_files, "SEGMENT_DOCUMENTS", 5)
    text = Path(jobs.tokenizer_file(jobs.WORD_TOKENIZER)).read_text(encoding="utf-8")
    tokenizer = tokenizers.Tokenizer.from_str(text)
    texts = [*ODD_TEXTS, "It's <|endoftext|> here", "e ́ x", "ΑΣ ΑΣ. İ", "a,b. it's!! don'T' x² 3.14% <|ENDOFTEXT|>. a_b__ É,, é́! ...",  *(prose(s, 50 + s) for s in range(30))]
    rows = documents(spark, texts, first_id=-5)
    folder = f"{scratch_dir}/tokens"
    dictionary = token_files.write_tokens(rows, text, 1, folder)
    files = spark.read.parquet(folder)
    found = {r.doc_id: r for r in token_files.read_digests(files, dictionary).collect()}
    start = 0
    for doc_id, content in enumerate(texts, -5):
        ids = [*tokenizer.encode(content or "", add_special_tokens=False).ids, 1]
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
        if doc_id % 9 == 0:
            assert token_files.read_document(files, dictionary, doc_id) == ids
    assert token_files.read_document(files, dictionary, 10_000) is None


def test_no_documents(spark, scratch_dir):
    text = Path(jobs.tokenizer_file(jobs.WORD_TOKENIZER)).read_text(encoding="utf-8")
    dictionary = token_files.write_tokens(documents(spark, []), text, 1, f"{scratch_dir}/none")
    assert token_files.read_digests(spark.read.schema(token_files.SEGMENT).parquet(f"{scratch_dir}/none"), dictionary).count() == 0
