"""Stages of the corpus pipeline on rows that share an id or have none."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.rows import SCHEMA, prose


@pytest.fixture(params=["files", "frame"])
def rows(request, spark, scratch_dir):
    def made(pairs):
        frame = spark.createDataFrame([(i, t, "en", "made-up", len(t), 7, "x") for i, t in pairs], SCHEMA).repartition(3)
        if request.param == "frame":
            return frame
        frame.write.parquet(f"{scratch_dir}/docs")
        return spark.read.parquet(f"{scratch_dir}/docs")

    return made


def kept(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_one_row_of_each_group_of_near_copies(spark, rows):
    a, b, c, d, e = (prose(s, 80) for s in range(5))
    docs = rows([(1, a), (1, a), (1, a), (2, b), (2, c), (3, c), (1, c), (None, d), (None, a), (None, e), (None, e), (9, d)])
    found = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert kept(found) == sorted([(1, a), (2, b), (1, c), (9, d), (None, e)], key=str)


def test_contaminated_rows_and_no_others_are_dropped(spark, rows, scratch_dir):
    item, clean, other = prose(7, 12), prose(8, 50), prose(9, 50)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = rows([(1, f"{clean} {item}"), (1, clean), (None, f"{other} {item}"), (None, other), (None, other), (2, item)])
    found = corpus_pipeline.drop_contaminated(spark, docs, scratch_dir)
    assert found.columns == docs.columns
    assert kept(found) == sorted([(1, clean), (None, other), (None, other)], key=str)


def test_private_values_and_tokens_of_all_rows(spark, rows):
    """The address is made up; the last stage's tokens stand for the changed text."""
    docs = rows([(1, "Write to jane.roe@example.org today."), (1, ""), (None, prose(3, 50))])
    changed = corpus_pipeline.replace_private(spark, docs, "")
    assert changed.columns == docs.columns
    texts = sorted((r.doc_id or 0, r.n_chars, r.text) for r in changed.collect())
    assert all(n == len(t) for _, n, t in texts) and "jane.roe" not in str(texts) and prose(3, 50) in str(texts)
    tokens = corpus_pipeline.tokenize(spark, changed, "").collect()
    assert len(tokens) == 3 and all(r.lossless and r.n_tokens == len(r.ids) for r in tokens)
