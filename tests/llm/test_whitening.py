"""Whitened vectors against covariances computed from fractions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hacienda.llm import whitening

SCHEMA = "vec_id bigint, vector array<bigint>, place string"


def test_exact_variances_and_unit_covariance(spark):
    draw = random.Random(2)
    rows = [(i, [10**5 + draw.randint(-900, 900) * (j + 1) for j in range(7)], "x") for i in range(2500)]
    rows += [(i, rows[0][1], "x") for i in range(9000, 9400)] + [(None, rows[1][1], "x"), (-1, None, "x"), (-2, [], "x"), (-3, [1, None], "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = whitening.fit(table)
    values = np.array([v for i, v, _ in rows if v and None not in v], object)
    n, sums = len(values), values.sum(axis=0)
    centred = n * values - sums
    assert (model.totals.n, model.totals.sums) == (n, sums.tolist())
    covariance = (centred.T.dot(centred) / n**3).astype(float)
    assert np.allclose(model.components @ np.diag(model.variances) @ model.components.T, covariance, rtol=0, atol=1e-10 * model.trace)
    assert model.trace == pytest.approx(np.trace(covariance), rel=1e-14)
    found = whitening.whiten(table, model, 4)
    got = sorted((str(r.vec_id), int(r.deviation)) for r in found.collect())
    assert got == sorted((str(i), int((c**2).sum())) for i, c in zip((i for i, v, _ in rows if v and None not in v), centred))
    assert whitening.identity_error(found, 4) < 1e-9


def test_vectors_that_do_not_differ(spark):
    same = spark.createDataFrame([(i, [5, 7, i % 2], "x") for i in range(6)], SCHEMA)
    found = whitening.whiten(same, whitening.fit(same), 8).collect()
    assert [[round(abs(v), 9) if v is not None else None for v in r.whitened] for r in found] == [[1.0, None, None]] * 6
    one = same.limit(1)
    assert [r.whitened for r in whitening.whiten(one, whitening.fit(one)).collect()] == [[None] * 3]
    assert whitening.identity_error(whitening.whiten(one, whitening.fit(one)), 3) is None


def test_far_apart_values(spark):
    """Squares of these need more than 64 bits."""
    rows = [(i, [i * 10**9, -i], "x") for i in range(1000)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert whitening.fit(table).trace == pytest.approx((10**18 + 1) * (1000**2 - 1) / 12, rel=1e-14)


def test_no_vectors_and_mixed_lengths(spark):
    none = spark.createDataFrame([(1, None, "x")], SCHEMA)
    assert whitening.whiten(none, whitening.fit(none)).count() == 0
    with pytest.raises(ValueError, match="length"):
        whitening.fit(spark.createDataFrame([(1, [1], "x"), (2, [1, 2], "x")], SCHEMA))
