"""Exact quantiles of groups equal Spark's own ``percentile``, whether the band holds a whole group or a part of it."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hacienda.operators.quantiles import exact_quantile, with_exact_quantile


@pytest.mark.parametrize("q", [0.0, 0.01, 0.5, 0.75, 1.0])
def test_equals_percentile(spark, q):
    draw = random.Random(7)
    rows = [("ties", float(draw.randrange(9))) for _ in range(4000)]
    rows += [("wide", draw.gauss(0, 1e6)) for _ in range(5001)]
    rows += [("same", 2.5)] * 900 + [(None, draw.random()) for _ in range(1000)]
    rows += [("few", 1.0), ("few", 4.0), ("few", None), ("one", 3.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    expected = {r.g: r.p for r in df.groupBy("g").agg(F.percentile("x", q).alias("p")).collect()}
    found = exact_quantile(df, ["g"], "x", q, "p", accuracy=200).collect()
    assert len(found) == 6
    assert {r.g: r.p for r in found} | {"none": None} == expected


def test_groups_without_values_stay_in_the_report(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 2.0), (None, 1, 5.0), ("b", 2, None)], "g string, y int, x double")
    report = with_exact_quantile(df.groupBy("g", "y").count(), df, ["g", "y"], "x", 0.5, "median")
    assert {tuple(r) for r in report.collect()} == {("a", 1, 2, 1.5), (None, 1, 1, 5.0), ("b", 2, 1, None)}
