"""Resolving restated and repeated records.

Sources restate a figure in later reporting rounds and repeat keys.  These
operators pick one value per key by an explicit ordering struct, so the result
never depends on how Spark partitions the rows.  Each is one aggregate whose
partial step runs before the shuffle (``max_by``/``min_by`` are declarative
aggregates), so a key holding a large share of the rows is pre-reduced on
every map task instead of landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hacienda.functions.columns import col_of


def _ordering(fields: Sequence[str | Column]) -> Column:
    return F.struct(*[col_of(f).alias(f"o{i}") for i, f in enumerate(fields)])


def latest_nonzero(c: str, order: Sequence[str | Column]) -> Column:
    """Aggregate: the value of ``c`` on the greatest ``order`` among rows where it
    is neither 0 nor NULL; NULL when no row qualifies.

    Rows that do not qualify get a NULL ordering key, which ``max_by`` ignores.
    """
    x = F.col(c)
    return F.max_by(x, F.when(x.isNotNull() & (x != 0), _ordering(order)))


def latest_non_null(c: str, order: Sequence[str | Column]) -> Column:
    """Aggregate: the last non-NULL value of ``c`` in ``order``."""
    x = F.col(c)
    return F.max_by(x, F.when(x.isNotNull(), _ordering(order)))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     payload: Sequence[str]) -> DataFrame:
    """Keep, for each key, the payload of its first row in ``order``.

    ``dropDuplicates`` would keep an arbitrary row; this keeps the first one.
    """
    row = F.struct(*[F.col(p) for p in payload])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(row, _ordering(order)).alias("_first"))
        .select(*keys, *[F.col(f"_first.{p}").alias(p) for p in payload])
    )


def group_max_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Rows whose ``order`` equals the greatest one of their group."""
    w = Window.partitionBy(*keys)
    ranked = df.withColumn("_o", _ordering(order)).withColumn("_max", F.max("_o").over(w))
    return ranked.where(F.col("_o") == F.col("_max")).drop("_o", "_max")


def asof_forward(facts: DataFrame, lookup: DataFrame, keys: Sequence[str], fact_period: str,
                 lookup_period: str, payload: Sequence[str], tolerance: int,
                 matched_period: str) -> DataFrame:
    """Forward as-of join: attach the lookup row of period P, else P+1, ... P+tolerance.

    ``lookup`` must already hold at most one row per (keys, lookup_period).  Each
    lookup row is offered to the fact periods it may serve (P - 0 .. P - tolerance),
    the nearest offer per (keys, period) wins, and one left equi-join attaches it.
    This replaces a chain of ``tolerance + 1`` joins with one aggregate and one
    join; fact rows are never dropped or duplicated.  ``matched_period`` names the
    column holding the lookup period used (NULL when none matched).
    """
    offers = lookup.select(
        *keys,
        F.col(lookup_period).alias(matched_period),
        *payload,
        F.explode(F.sequence(F.lit(0), F.lit(tolerance))).alias("_offset"),
    ).withColumn("_target", F.col(matched_period) - F.col("_offset"))
    best = (
        offers.groupBy(*keys, "_target")
        .agg(F.min_by(F.struct(*payload, matched_period), F.col("_offset")).alias("_best"))
        .select(*keys, F.col("_target").alias(fact_period),
                *[F.col(f"_best.{p}").alias(p) for p in [*payload, matched_period]])
    )
    return facts.join(best, [*keys, fact_period], "left")
