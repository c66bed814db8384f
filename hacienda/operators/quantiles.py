"""Exact quantiles of groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory.  Here an approximate quantile with a known rank error first encloses
the wanted rank in a narrow band of values; only that band is sorted, and the
rows below it are merely counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float, name: str,
                   accuracy: int = 10_000) -> DataFrame:
    """The interpolated ``q`` quantile of ``value`` per group, as column ``name`` beside ``keys``.

    NULL values do not count; a group without others has no row, and NULL keys
    form groups of their own.  Equals ``percentile(value, q)``.  ``accuracy``
    sets the band: about 8 / ``accuracy`` of a large group's rows lie in it.
    """
    rows = df.select(*keys, F.col(value).cast("double").alias("_value")).where(F.col("_value").isNotNull())
    margin = 3 / accuracy
    summary = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_value").alias("_min"), F.max("_value").alias("_max"),
        F.percentile_approx("_value", [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy).alias("_near"))
    # A group no larger than the accuracy has less than one row of rank error to allow for: all of it is the band.
    small = F.col("_rows") <= accuracy
    bands = summary.select(
        *[f"_{k}" for k in keys], (F.lit(q) * (F.col("_rows") - 1)).alias("_place"),
        F.when(small | F.lit(q <= margin), F.col("_min")).otherwise(F.col("_near")[0]).alias("_low"),
        F.when(small | F.lit(q >= 1 - margin), F.col("_max")).otherwise(F.col("_near")[1]).alias("_high"))

    same_group = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    counted = (rows.join(bands, same_group).where(F.col("_value") <= F.col("_high"))
               .groupBy(*keys, "_place", F.when(F.col("_value") >= F.col("_low"), F.col("_value")).alias("_value"))
               .agg(F.count(F.lit(1)).alias("_rows")))
    upward = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_upto", F.sum("_rows").over(upward))

    lower, upper = F.floor("_place"), F.ceil("_place")
    found = ranked.groupBy(*keys, "_place").agg(
        F.min(F.when(F.col("_upto") > lower, F.col("_value"))).alias("_a"),
        F.min(F.when(F.col("_upto") > upper, F.col("_value"))).alias("_b"),
        F.coalesce(F.max(F.when(F.col("_value").isNull(), F.col("_upto"))), F.lit(0)).alias("_below"))
    between = (upper - F.col("_place")) * F.col("_a") + (F.col("_place") - lower) * F.col("_b")
    return found.select(*keys, F.when((F.col("_below") > lower) | F.col("_b").isNull(),
                                      F.raise_error(F.lit(f"{name}: the wanted rank lies outside its band")))
                        .when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(between).alias(name))


def with_exact_quantile(report: DataFrame, df: DataFrame, keys: Sequence[str], value: str, q: float,
                        name: str) -> DataFrame:
    """``report``, one row per group, with the group's quantile from the rows of ``df``; NULL where it has none."""
    found = exact_quantile(df, keys, value, q, name).withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same_group = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return report.join(found, same_group, "left").drop(*[f"_of_{k}" for k in keys])
