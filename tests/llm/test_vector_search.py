"""Nearest vectors against every inner product."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from hacienda.llm import vector_search

SCHEMA = "vec_id bigint, vector array<double>, score string"


@pytest.mark.parametrize("queries_at_once", [2000, 3])
def test_ten_best_of_all_rows(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", queries_at_once)
    draw = random.Random(4)
    rows = [(i, [float(draw.randint(-9, 9)) for _ in range(6)], "x") for i in range(600)]
    rows += [(1000 + i, rows[5][1], "x") for i in range(20)]  # ties
    rows += [(2000 + i, [float(i), 1.0], "x") for i in range(4)]  # fewer neighbours than asked for
    rows += [(3000, None, "x"), (3001, [], "x"), (3002, [1.0, None], "x"), (3003, [math.nan, 1.0], "x"), (3004, [math.inf, 1.0], "x"), (None, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found: dict = {}
    for r in vector_search.nearest(table, table.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    usable = {i: v for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    plain = {}
    for q in (i for i in usable if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        plain[q] = [(n, i, -s) for n, (s, i) in enumerate(scores[:10], 1)]
    assert found == plain


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_search.nearest(none, none).count() == 0


def test_repeated_ids(spark):
    rows = [(i, [float(i % 7), float(i % 5)], "x") for i in range(40)]
    table = spark.createDataFrame([*rows, rows[3], rows[3], (3, [9.0, 9.0], "x")], SCHEMA)
    found = vector_search.nearest(table, table.where("vec_id = 3"), 10).orderBy("rank").collect()
    scores = sorted((-sum(a * b for a, b in zip(rows[3][1], v)), i) for i, v, _ in rows if i != 3)
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(n, i, -s) for n, (s, i) in enumerate(scores[:10], 1)]
    asked = spark.createDataFrame([(100, [1.0, 1.0], "x")], SCHEMA)
    assert [r.vec_id for r in vector_search.nearest(table, asked, 2).orderBy("rank").collect()] == [3, 34]


def test_bounds_hold_every_score():
    draw = np.random.default_rng(3)
    vectors, queries = draw.normal(size=(300, 12)), draw.normal(size=(20, 12))
    least = vectors.min(axis=0)
    width = (vectors.max(axis=0) - least) / vector_search.CELLS
    cells = np.clip((vectors - least) / width, 0, vector_search.CELLS - 1).astype(np.uint8)
    middles, slack = vector_search.score_bounds(queries, least, width, cells)
    assert (np.abs(queries @ vectors.T - middles) <= slack[:, None]).all()


def test_copies_beyond_the_smallest_ids_are_left_out():
    ids = np.array([9, 4, 7, 1, 3])
    vectors = np.array([[1.0, 2.0], [1.0, 2.0], [5.0, 5.0], [1.0, 2.0], [1.0, 2.0]])
    assert ids[vector_search._first_copies(ids, vectors, 2)].tolist() == [7, 1, 3]
