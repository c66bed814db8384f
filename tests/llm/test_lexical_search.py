"""Ranked documents against scores computed one document at a time."""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hacienda.llm import lexical_search
from tests.llm.rows import ODD_TEXTS, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))


def plain_search(texts, queries, k):
    found = [(i, terms(t)) for i, t in texts if i is not None and terms(t)]
    n, total = len(found), sum(sum(c.values()) for _, c in found)
    held = Counter(t for _, c in found for t in c)
    rows = []
    for item, text in dict.fromkeys(queries):
        scores = []
        for i, c in found:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("turns_of, run_bytes", [(2000, 16 << 20), (3, 4000)])
def test_best_documents(spark, monkeypatch, turns_of, run_bytes, scratch_dir):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", turns_of)
    monkeypatch.setattr(lexical_search, "RUN_BYTES", run_bytes)
    texts = [*ODD_TEXTS, "É É é", "same-text HERE, 2x", *(prose(s, 5 + s % 90, 3000) for s in range(700))]
    corpus = documents(spark, texts).union(documents(spark, ["a b c", "w1 w2"]).selectExpr("null", "text", "lang", "source", "n_chars", "part", "rank"))
    queries = [(1, "same text"), (2, None), (3, ""), (4, "nowhere"), (5, "É word w1 w2 W1 w1"), (5, "É word w1 w2 W1 w1"), (None, "w5"), *((10 + s, prose(s, 40, 3000)) for s in range(12))]
    lexical_search.index(corpus.repartition(3)).write.parquet(f"{scratch_dir}/lists")
    found = lexical_search.search(spark.read.parquet(f"{scratch_dir}/lists"), spark.createDataFrame(queries, "item_id bigint, text string"), 10)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_search(list(enumerate(texts)), queries, 10)


def test_few_runs_are_held_at_once(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(lexical_search, "RUN_BYTES", 1000)
    lexical_search.write_index(documents(spark, [prose(s, 200) for s in range(40)]).coalesce(1), f"{scratch_dir}/small")
    groups = [pq.ParquetFile(f).metadata for f in Path(f"{scratch_dir}/small").glob("*.parquet")]
    sizes = [m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)]
    assert sum(sizes) == 40 and max(sizes) <= lexical_search.RUNS_AT_ONCE


def test_empty_tables(spark, scratch_dir):
    queries = spark.createDataFrame([(1, "word")], "item_id bigint, text string")
    for name, texts in (("none", []), ("blank", [None, " .. "]), ("some", ["word"])):
        lexical_search.index(documents(spark, texts)).write.parquet(f"{scratch_dir}/{name}")
        lists = spark.read.parquet(f"{scratch_dir}/{name}")
        assert lexical_search.search(lists, queries.limit(0)).count() == 0
        assert lexical_search.search(lists, queries).count() == (name == "some")
