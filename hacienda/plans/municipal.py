"""One municipality at a time: collections by month, management instruments, and its closest peers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hacienda.config import INSTRUMENT_COLUMNS, INSTRUMENT_LEFT_TRIMMED, LEVEL_LOCAL
from hacienda.functions.columns import assert_rows

TOTAL = "decimal(38,2)"


def monthly_collections(revenue_lines: DataFrame, silver_revenue: DataFrame, revenue_classes: DataFrame) -> DataFrame:
    """Own and total collections of each local government by month and for the year so far, beside the year before.

    Every municipality has a row for each month that the year's extract covers, with 0 where it collected nothing, so
    an unfinished year compares with the same months of the last one.  A local line without a district code fails.
    """
    matched = silver_revenue.where(F.col("NIVEL_GOBIERNO_NOMBRE") == LEVEL_LOCAL).join(F.broadcast(revenue_classes), "RUBRO_NOMBRE")
    amount, district = F.col("MONTO_RECAUDADO"), ["UBIGEO", "ANO"]
    sums = matched.groupBy("UBIGEO", F.col("ANO_DOC").alias("ANO"), "MES_DOC").agg(
        F.count("*").alias("lines"), F.sum(F.when(F.col("ES_NUMERADOR_AUTONOMIA"), amount)).alias("own"),
        F.sum(F.when(F.col("ENTRA_EN_DENOMINADOR"), amount)).alias("total"))
    sums = assert_rows(sums, F.col("UBIGEO").isNull() & (F.col("lines") > 0), "monthly_collections: local revenue line without district code")
    covered = revenue_lines.select(F.col("ANO_DOC").cast("int").alias("ANO"), F.col("MES_DOC").cast("int").alias("MES_DOC")).distinct()
    months = sums.select(*district).distinct().join(covered, "ANO").join(sums, [*district, "MES_DOC"], "left")
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(TOTAL)
    year = Window.partitionBy(*district)
    so_far = year.orderBy("MES_DOC")
    sums = months.select(*district, "MES_DOC", money("own").alias("own"), money("total").alias("total")).withColumns({
        "own_to_date": F.sum("own").over(so_far).cast(TOTAL), "total_to_date": F.sum("total").over(so_far).cast(TOTAL),
        "own_in_year": F.sum("own").over(year).cast(TOTAL)})
    year_before = Window.partitionBy("UBIGEO", "MES_DOC").orderBy("ANO").rangeBetween(-1, -1)
    compared = sums.withColumns({"previous_own_to_date": F.first("own_to_date").over(year_before), "previous_own": F.first("own_in_year").over(year_before)})
    now, before, whole = (F.col(c).cast("double") for c in ("own_to_date", "previous_own_to_date", "previous_own"))
    return compared.select(
        *district, "MES_DOC", "own", "total", "own_to_date", "total_to_date", "previous_own_to_date",
        F.when(before > 0, now / before - 1).alias("own_growth"), F.when(before > 0, now * whole / before).alias("projected_own"))


def _answer(column: str) -> Column:
    """An instrument's answer as the count of instruments reads it."""
    return F.trim(column) if column in INSTRUMENT_LEFT_TRIMMED else F.rtrim(F.col(column))


def management_instruments(silver_census: DataFrame) -> DataFrame:
    """Every plan and regulation that a municipality was asked about, with its approval and the change since the last census.

    Details are reported as given, also for instruments that are not in place.  A municipality without an answer in the
    year before has no change; gaps are not bridged.
    """
    columns = set(silver_census.columns)

    def detail(i: int, n: int) -> Column:
        name = f"P23_{i}_{n}"
        return (F.trim(name) if name in columns else F.lit(None)).cast("string")

    asked = [i for i in range(1, len(INSTRUMENT_COLUMNS) + 2) if f"P23_{i}" in columns]
    answers = F.array(*(F.struct(
        F.lit(i).alias("instrument"), _answer(f"P23_{i}").alias("answer"), detail(i, 1).alias("year"), detail(i, 2).alias("document"),
        detail(i, 3).alias("updated")) for i in asked))
    rows = silver_census.select("UBIGEO", "ANO", F.inline(answers)).where("answer IS NOT NULL")
    year = F.when(F.col("year").rlike(r"^[+-]?\d+$"), F.col("year").try_cast("int"))
    before = F.max("in_place").over(Window.partitionBy("UBIGEO", "instrument").orderBy("ANO").rangeBetween(-1, -1))
    stated = rows.select(
        "UBIGEO", "ANO", "instrument", (F.col("answer") == "1").alias("in_place"), year.alias("approval_year"),
        F.nullif("document", F.lit("")).alias("document"), F.when(F.col("updated") == "1", True).when(F.col("updated") == "2", False).alias("updated"))
    now, was = F.col("in_place"), F.col("before")
    change = F.when(was.isNull(), None).when(now & was, "kept").when(now, "gained").when(was, "lost").otherwise("absent")
    return stated.withColumn("before", before).select(
        "UBIGEO", "ANO", "instrument", "in_place", "approval_year", "document", "updated", (F.col("ANO") - F.col("approval_year")).alias("age"), change.alias("change"))


PEER_FEATURES = ("size", "revenue", "tenured", "instruments", "royalties")
#: Municipalities compared with a year's candidates by one task, and those of them at once.
COMPARED_IN_A_TASK, COMPARED_AT_ONCE = 2_000, 100


def closest_peers(structure: DataFrame, autonomy: DataFrame, k: int = 10) -> DataFrame:
    """The k municipalities of the same year that resemble each one most in size, revenue, staffing and royalties.

    Features are scaled to the same spread within a year.  Peers have a known and typical property-tax compliance; ties
    go to the smaller district code.  A year's municipalities are dealt into blocks, and each block meets all of the
    year's candidates in one task, so no table of pairs is built.
    """
    revenue = autonomy.select("UBIGEO", "ANO", "MONTO_TOTAL_SIN_DEUDA")
    known = structure.where("PERSONAL_TOTAL > 0 AND PCT_PERSONAL_NOMBRADO IS NOT NULL AND PCT_CANON IS NOT NULL").join(revenue, ["UBIGEO", "ANO"]).select(
        "UBIGEO", "ANO", F.col("CUMPLIMIENTO_META_PREDIAL").alias("compliance"), "FLAG_CUMPLIMIENTO_ATIPICO",
        F.log("PERSONAL_TOTAL").alias("size"), F.log(F.col("MONTO_TOTAL_SIN_DEUDA").cast("double")).alias("revenue"),
        F.col("PCT_PERSONAL_NOMBRADO").alias("tenured"), F.col("CANTIDAD_INSTRUMENTOS_GESTION").cast("double").alias("instruments"), F.col("PCT_CANON").alias("royalties"))
    spread = known.groupBy("ANO").agg(
        F.ceil(F.count("*") / COMPARED_IN_A_TASK).cast("int").alias("blocks"),
        *(F.struct(F.avg(c).alias("mean"), F.when(F.max(c) > F.min(c), F.stddev_pop(c)).alias("deviation")).alias(f"{c}_spread") for c in PEER_FEATURES))
    scaled = known.join(spread, "ANO").select(
        "UBIGEO", "ANO", "compliance", "blocks", F.coalesce(~F.col("FLAG_CUMPLIMIENTO_ATIPICO") & F.col("compliance").isNotNull(), F.lit(False)).alias("candidate"),
        *(F.coalesce((F.col(c) - F.col(f"{c}_spread.mean")) / F.col(f"{c}_spread.deviation"), F.lit(0.0)).alias(c) for c in PEER_FEATURES))
    asked = scaled.withColumn("block", F.pmod(F.xxhash64("UBIGEO"), F.col("blocks")).cast("int"))
    offered = scaled.where("candidate").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["ANO", "block", "UBIGEO", "compliance", *PEER_FEATURES]
    dealt = [rows.select(columns).toDF(*columns).groupBy("ANO", "block") for rows in (asked, offered)]
    return dealt[0].cogroup(dealt[1]).applyInArrow(
        lambda block, candidates: _nearest(block, candidates.sort_by("UBIGEO"), k),
        "UBIGEO string, ANO int, position int, peer_ubigeo string, distance double, compliance double, peer_compliance double")


def _blocks(table: pa.Table) -> Iterator[pa.Table]:
    for start in range(0, table.num_rows, COMPARED_AT_ONCE):
        yield table.slice(start, COMPARED_AT_ONCE)


def _nearest(asked: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Candidates come in the order of their codes, so a stable sort by distance settles ties."""
    features = lambda table: np.column_stack([table[c].to_numpy() for c in PEER_FEATURES])
    codes, known = candidates["UBIGEO"].to_numpy(), features(candidates)
    own_rows, peers, distances, positions = [], [], [], []
    for number, part in enumerate(_blocks(asked)):
        squares = np.zeros((part.num_rows, len(codes)))
        for own, other in zip(features(part).T, known.T):
            squares += (own[:, None] - other) ** 2
        away = np.sqrt(squares)
        away[part["UBIGEO"].to_numpy()[:, None] == codes] = np.inf
        nearest = np.argsort(away, axis=1, kind="stable")[:, :k]
        row, position = np.nonzero(np.isfinite(np.take_along_axis(away, nearest, axis=1)))
        own_rows.append(row + number * COMPARED_AT_ONCE)
        peers.append(nearest[row, position])
        positions.append(position + 1)
        distances.append(away[row, peers[-1]])
    own_rows, peers, positions, distances = (np.concatenate(a) if a else np.zeros(0, int) for a in (own_rows, peers, positions, distances))
    own, peer = asked.take(pa.array(own_rows)), candidates.take(pa.array(peers))
    return pa.table({
        "UBIGEO": own["UBIGEO"], "ANO": own["ANO"], "position": pa.array(positions, pa.int32()), "peer_ubigeo": peer["UBIGEO"],
        "distance": pa.array(distances, pa.float64()), "compliance": own["compliance"], "peer_compliance": peer["compliance"]})
