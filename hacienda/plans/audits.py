"""Data-quality reports.  They count and list suspect rows; none changes a table.

Every report is an aggregate (or a distributed top-k) that returns a small
DataFrame.  Multi-check reports compute all their counts in one pass with
``count_if`` and turn the wide row into a long report with ``unpivot``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hacienda.config import (
    CENSUS_COUNT_COLUMNS,
    CENSUS_INSTRUMENT_PREFIX,
    DEFAULT_CONFIG,
    LEVEL_LOCAL,
    LEVEL_NATIONAL,
    LEVEL_REGIONAL,
    TAX_AMOUNT_COLUMNS,
    Config,
)
from hacienda.functions.columns import (
    PLAIN_NUMBER_PATTERN,
    SIX_DIGITS_PATTERN,
    concat_key,
    literal_table,
    money_lenient,
    safe_ratio,
)
from hacienda.plans.gold import macro_region
from hacienda.plans.silver import annual_tax_rows, has_movement, mark_fee_rows, not_equal_keep_null, typed_revenue
from hacienda.sources.tables import POSITION, with_table_position

WIDE_MONEY = "decimal(38,2)"


def _long(wide: DataFrame, ids: Sequence[str], names: Sequence[str], variable: str, value: str) -> DataFrame:
    return wide.unpivot(list(ids), list(names), variable, value)


def _literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return literal_table(spark, rows, T.StructType.fromDDL(schema))


# ------------------------------------------------------------- key format

def key_format(df: DataFrame, source: str, key: str = "UBIGEO") -> DataFrame:
    """Rows, codes not 6 characters long, codes not exactly six digits, distinct codes."""
    k = F.col(key)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(k.isNull() | (F.length(k) != 6)).alias("bad_length"),
        F.count_if(k.isNull() | ~k.rlike(SIX_DIGITS_PATTERN)).alias("bad_format"),
        F.count_distinct(k).alias("distinct_codes"),
    ).select(F.lit(source).alias("source"), "*")


def key_format_check(sources: dict[str, DataFrame]) -> DataFrame:
    """Code-format counts of each named source, one row per source."""
    out = None
    for name, df in sources.items():
        part = key_format(df, name)
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------- null counts

def null_counts(df: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    """NULL count of each of ``columns``, as one long (source, column, count) report."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _long(wide, [], columns, "column_name", "null_count").select(
        F.lit(source).alias("source"), "column_name", "null_count")


def null_count_report(silver_revenue: DataFrame, silver_property_tax: DataFrame,
                      silver_census: DataFrame) -> DataFrame:
    """NULL counts of the numeric columns of the three clean sources."""
    return (null_counts(silver_revenue, "silver_revenue", ["MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO"])
            .unionByName(null_counts(silver_property_tax, "silver_property_tax", list(TAX_AMOUNT_COLUMNS)))
            .unionByName(null_counts(silver_census, "silver_census", list(CENSUS_COUNT_COLUMNS))))


# ---------------------------------------------------------- predicate rates

def predicate_rates(df: DataFrame, source: str, checks: dict[str, Column]) -> DataFrame:
    """Matches and share of rows for each named predicate, in one pass over ``df``."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(p).alias(n) for n, p in checks.items()])
    long = _long(wide, ["_rows"], list(checks), "check", "matches")
    return long.select(F.lit(source).alias("source"), "check", "matches",
                       safe_ratio("matches", "_rows").alias("share"))


def predicate_rate_report(silver_revenue: DataFrame, silver_property_tax: DataFrame, fee_marked: DataFrame,
                          silver_census: DataFrame) -> DataFrame:
    """Suspect conditions of the clean sources and the fee rows of the tax input."""
    return (
        predicate_rates(silver_revenue, "silver_revenue", {"negative_collected": F.col("MONTO_RECAUDADO") < 0})
        .unionByName(predicate_rates(silver_property_tax, "silver_property_tax", {
            "zero_issued": F.col("MON_EMISIONPREDIAL_AFECTO") == 0,
            "atypical_compliance": F.col("FLAG_CUMPLIMIENTO_ATIPICO"),
            "suspect_issuance": F.col("FLAG_EMISION_SOSPECHOSA"),
        }))
        .unionByName(predicate_rates(fee_marked, "tax_input", {"fee_rows": F.col("ES_ARBITRIO")}))
        .unionByName(predicate_rates(silver_census, "silver_census", {
            "zero_staff": F.col("P19D_T") == 0,
            "tenured_share_above_1": F.col("PCT_PERSONAL_NOMBRADO") > 1,
        }))
    )


# ------------------------------------------------------------ value domain

REQUIRED_VALUES = (
    ("revenue_lines", "NIVEL_GOBIERNO_NOMBRE", LEVEL_NATIONAL),
    ("revenue_lines", "NIVEL_GOBIERNO_NOMBRE", LEVEL_REGIONAL),
    ("revenue_lines", "NIVEL_GOBIERNO_NOMBRE", LEVEL_LOCAL),
    ("silver_revenue", "NIVEL_GOBIERNO_NOMBRE", LEVEL_LOCAL),
    ("silver_revenue", "NIVEL_GOBIERNO_NOMBRE", LEVEL_REGIONAL),
    ("silver_revenue", "RUBRO_NOMBRE", "RECURSOS DIRECTAMENTE RECAUDADOS"),
    ("silver_revenue", "RUBRO_NOMBRE", "IMPUESTOS MUNICIPALES"),
)


def value_domain_check(revenue_lines: DataFrame, silver_revenue: DataFrame) -> DataFrame:
    """Distinct levels and classes with row counts, and whether the required ones occur."""
    spark = revenue_lines.sparkSession

    def counted(df, source, column):
        return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"), F.lit(column).alias("column_name"), "value", "rows")

    found = (counted(revenue_lines, "revenue_lines", "NIVEL_GOBIERNO_NOMBRE")
             .unionByName(counted(silver_revenue, "silver_revenue", "NIVEL_GOBIERNO_NOMBRE"))
             .unionByName(counted(silver_revenue, "silver_revenue", "RUBRO_NOMBRE")))
    required = _literal_rows(spark, [(*r, True) for r in REQUIRED_VALUES],
                             "source string, column_name string, value string, required boolean")
    keys = [found["source"] == required["source"], found["column_name"] == required["column_name"],
            found["value"].eqNullSafe(required["value"])]
    joined = found.join(F.broadcast(required), keys, "full_outer")
    return joined.select(
        F.coalesce(found["source"], required["source"]).alias("source"),
        F.coalesce(found["column_name"], required["column_name"]).alias("column_name"),
        F.coalesce(found["value"], required["value"]).alias("value"),
        F.coalesce(found["rows"], F.lit(0)).cast("long").alias("rows"),
        F.coalesce(required["required"], F.lit(False)).alias("required"),
    )


# ----------------------------------------------------------- class lookup

def class_fallback_breakdown(silver_property_tax: DataFrame) -> DataFrame:
    """How the forward class lookup matched: same year, +1, +2 or never; all four outcomes."""
    offset = F.col("ANO_CLASIFICACION") - F.col("ANO_ESTADISTICA")
    wide = silver_property_tax.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(offset == 0).alias("offset_0"),
        F.count_if(offset == 1).alias("offset_1"),
        F.count_if(offset == 2).alias("offset_2"),
        F.count_if(F.col("ANO_CLASIFICACION").isNull()).alias("none"),
    )
    long = _long(wide, ["_total"], ["offset_0", "offset_1", "offset_2", "none"], "outcome", "rows")
    return long.select("outcome", "rows", safe_ratio("rows", "_total").alias("share"))


# --------------------------------------------------------------- funnel

def row_funnel(revenue_lines: DataFrame, silver_revenue: DataFrame, tax_statistics: DataFrame,
               silver_property_tax: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rows read, kept after each filter and written, for both cleaning jobs."""
    typed = typed_revenue(revenue_lines)
    non_national = not_equal_keep_null("NIVEL_GOBIERNO_NOMBRE", LEVEL_NATIONAL)
    rev = typed.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(non_national).alias("non_national"),
        F.count_if(non_national & has_movement()).alias("with_movement"),
    ).withColumn("written", silver_revenue.agg(F.count(F.lit(1))).scalar())
    annual = F.col("MES_ESTADISTICA") == config.annual_month
    tax = tax_statistics.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(annual).alias("annual_total"),
        F.count_if(annual & F.col("ANO_ESTADISTICA").isin(*config.study_years)).alias("in_years"),
    ).withColumn("written", silver_property_tax.agg(F.count(F.lit(1))).scalar())

    def staged(wide, job, stages):
        long = _long(wide, [], stages, "stage", "rows")
        order = F.array_position(F.array(*[F.lit(s) for s in stages]), F.col("stage")).cast("int")
        return long.select(F.lit(job).alias("job"), "stage", order.alias("stage_order"), "rows")

    return staged(rev, "silver_revenue", ["read", "non_national", "with_movement", "written"]).unionByName(
        staged(tax, "silver_property_tax", ["read", "annual_total", "in_years", "written"]))


def rows_per_year(silver_revenue: DataFrame, silver_property_tax: DataFrame, silver_census: DataFrame) -> DataFrame:
    """Rows per year of each clean source, in source and year order."""
    def per(df, source, year):
        return df.groupBy(F.col(year).cast("int").alias("year")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"), "year", "rows")

    return (per(silver_revenue, "silver_revenue", "ANO_DOC")
            .unionByName(per(silver_property_tax, "silver_property_tax", "ANO_ESTADISTICA"))
            .unionByName(per(silver_census, "silver_census", "ANO"))
            .orderBy("source", "year"))


# ------------------------------------------------------------ constraints

def key_violations(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Repeated key values (each counted once) and rows with a NULL key column."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null).alias("_null"))
    wide = per_key.agg(
        F.count_if(F.col("_n") > 1).alias("repeated_key"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_key"),
    )
    return _long(wide, [], ["repeated_key", "null_key"], "check", "violations").select(
        F.lit(table).alias("table_name"), "check", "violations")


def required_violations(df: DataFrame, table: str, required: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any required column."""
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    return df.agg(F.count_if(any_null).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("null_required").alias("check"), "violations")


TABLE_KEYS = {
    "silver_property_tax": ("ANO_ESTADISTICA", "SEC_EJEC"),
    "silver_census": ("ANO", "UBIGEO"),
    "dim_location": ("PREFIJO_UBIGEO",),
    "dim_revenue_class": ("RUBRO_NOMBRE",),
    "fiscal_autonomy": ("UBIGEO", "ANO"),
    "tax_compliance": ("UBIGEO", "ANO"),
    "revenue_potential": ("UBIGEO", "ANO"),
    "municipal_structure": ("UBIGEO", "ANO"),
    "territorial_distribution": ("MACRO_REGION", "NOMBRE_DEPARTAMENTO", "NIVEL_GOBIERNO_NOMBRE", "ANO"),
    "level_distribution": ("NIVEL_GOBIERNO_NOMBRE", "ANO"),
}
REVENUE_REQUIRED = ("ANO_DOC", "MES_DOC", "UBIGEO", "MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO")


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Key and NULL violations of every keyed table, plus required columns of revenue."""
    out = required_violations(tables["silver_revenue"], "silver_revenue", REVENUE_REQUIRED)
    for name, key in TABLE_KEYS.items():
        out = out.unionByName(key_violations(tables[name], name, key))
    return out


# ------------------------------------------------------------- duplicates

def duplicate_rows(silver_revenue: DataFrame, chunk: int = 10000) -> DataFrame:
    """Every member of each set of identical clean lines (row id ignored), with its size.

    Identical lines are counted with one partially-aggregated ``groupBy`` (a
    hot set is pre-reduced on every map task).  Each set is then re-expanded
    to one row per member in chunks of at most ``chunk`` rows, and the chunks
    are spread over tasks, so a set holding a large share of the table is not
    regenerated by a single task.
    """
    cols = [c for c in silver_revenue.columns if c != "ID_INGRESO"]
    sets = silver_revenue.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    chunks = sets.withColumn("_chunk", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("copies") / chunk) - 1).cast("int"))))
    spread = chunks.repartition("_chunk", *cols)
    size = F.least(F.lit(chunk), F.col("copies") - F.col("_chunk") * chunk).cast("int")
    return spread.select(*cols, "copies", F.explode(F.array_repeat(F.lit(0), size)).alias("_m")).drop("_m")


# -------------------------------------------------------- sample violations

def sample_violations(tax_statistics: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` rows, in table order, failing each code or amount check."""
    positioned = with_table_position(tax_statistics).select(
        F.col(POSITION).alias("row_position"), "SEC_EJEC", "UBIGEO", "ANO_ESTADISTICA",
        "MON_EMISIONPREDIAL_AFECTO")
    code = F.col("UBIGEO")
    amount = F.col("MON_EMISIONPREDIAL_AFECTO")
    checks = {
        "ubigeo_format": (code.isNull() | ~code.rlike(SIX_DIGITS_PATTERN), code),
        "amount_not_numeric": (amount.isNotNull() & ~amount.rlike(PLAIN_NUMBER_PATTERN), amount),
    }
    out = None
    for name, (failing, value) in checks.items():
        part = positioned.where(failing).orderBy("row_position").limit(limit).select(
            F.lit(name).alias("check"), "row_position", "SEC_EJEC", "UBIGEO",
            F.col("ANO_ESTADISTICA").cast("int").alias("ANO_ESTADISTICA"), value.alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------- restatements

def _amount_candidates(marked: DataFrame, nonzero_only: bool) -> DataFrame:
    """One row per (input row, amount): the long form used by the tie and restatement audits."""
    long = marked.select(
        "SEC_EJEC", "ANO_ESTADISTICA", "ANO_APLICACION", "PERIODO", "ES_ARBITRIO", POSITION,
        F.explode(F.array(*[F.struct(F.lit(a).alias("amount_column"), F.col(a).alias("value"))
                            for a in TAX_AMOUNT_COLUMNS])).alias("a"),
    ).select("*", F.col("a.amount_column").alias("amount_column"), F.col("a.value").alias("value")).drop("a")
    v = F.col("value")
    keep = (v.isNotNull() & (v != 0)) if nonzero_only else (v.isNull() | (v != 0))
    return long.where(keep)


def count_tied_groups(tax_statistics: DataFrame, tax_forms: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per amount: entity-years whose latest round has two or more candidate rows."""
    spark = tax_statistics.sparkSession
    cands = _amount_candidates(mark_fee_rows(annual_tax_rows(tax_statistics, config), tax_forms), False)
    per_round = cands.groupBy("amount_column", "SEC_EJEC", "ANO_ESTADISTICA", "ANO_APLICACION", "PERIODO").agg(
        F.count(F.lit(1)).alias("_n"))
    latest = per_round.groupBy("amount_column", "SEC_EJEC", "ANO_ESTADISTICA").agg(
        F.max_by("_n", F.struct("ANO_APLICACION", "PERIODO")).alias("_n"))
    tied = latest.groupBy("amount_column").agg(F.count_if(F.col("_n") > 1).alias("tied_groups"))
    names = _literal_rows(spark, [(a,) for a in TAX_AMOUNT_COLUMNS], "amount_column string")
    return names.join(tied, "amount_column", "left").select(
        "amount_column", F.coalesce("tied_groups", F.lit(0)).cast("long").alias("tied_groups"))


def _round_best(cands: DataFrame) -> DataFrame:
    """Per (entity-year, amount, round): the best candidate and the best fee/non-fee ones."""
    order_in_round = F.struct(~F.col("ES_ARBITRIO"), F.col(POSITION))
    return cands.groupBy("amount_column", "SEC_EJEC", "ANO_ESTADISTICA", "ANO_APLICACION", "PERIODO").agg(
        F.max_by("value", order_in_round).alias("best"),
        (F.min("value") != F.max("value")).alias("differ"),
        F.max_by("value", F.when(F.col("ES_ARBITRIO"), F.col(POSITION))).alias("fee_value"),
        F.max_by("value", F.when(~F.col("ES_ARBITRIO"), F.col(POSITION))).alias("tax_value"),
    )


def fee_form_tiebreaks(tax_statistics: DataFrame, tax_forms: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Figures whose latest round had fee and tax rows disagreeing, the tax value kept.

    Any differing pair of a fee and a tax row counts, not just the two that would win.
    """
    cands = _amount_candidates(mark_fee_rows(annual_tax_rows(tax_statistics, config), tax_forms), True)
    latest = _round_best(cands).groupBy("amount_column", "SEC_EJEC", "ANO_ESTADISTICA").agg(
        F.max_by(F.struct("best", "fee_value", "tax_value", "differ"), F.struct("ANO_APLICACION", "PERIODO")).alias("r"))
    return latest.where(
        F.col("r.fee_value").isNotNull() & F.col("r.tax_value").isNotNull()
        & F.col("r.differ")
    ).select(
        F.col("SEC_EJEC").cast("string").alias("SEC_EJEC"), F.col("ANO_ESTADISTICA").cast("int").alias("ANO_ESTADISTICA"),
        "amount_column", F.col("r.best").alias("kept_value"), F.col("r.fee_value").alias("fee_value"))


def restatement_audit(tax_statistics: DataFrame, tax_forms: DataFrame, factor: int = 1000,
                      config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Figures whose latest restatement differs from the previous round's by ``factor`` or more.

    Rounds per entity-year are few, so the ranking window runs over the
    per-round aggregate, never over raw rows.
    """
    cands = _amount_candidates(mark_fee_rows(annual_tax_rows(tax_statistics, config), tax_forms), True)
    rounds = _round_best(cands)
    w = Window.partitionBy("amount_column", "SEC_EJEC", "ANO_ESTADISTICA").orderBy(
        F.desc("ANO_APLICACION"), F.desc("PERIODO"))
    ranked = rounds.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    pair = ranked.groupBy("amount_column", "SEC_EJEC", "ANO_ESTADISTICA").agg(
        F.max(F.when(F.col("_r") == 1, F.col("best"))).alias("latest_value"),
        F.max(F.when(F.col("_r") == 2, F.col("best"))).alias("earlier_value"),
    )
    earlier, latest = F.abs("earlier_value"), F.abs("latest_value")
    ratio = earlier.cast("double") / latest.cast("double")
    return pair.where(F.col("earlier_value").isNotNull() & F.col("latest_value").isNotNull()).where(
        (earlier >= latest * factor) | (earlier * factor <= latest)  # exact, unlike the ratio
    ).select(F.col("SEC_EJEC").cast("string").alias("SEC_EJEC"),
             F.col("ANO_ESTADISTICA").cast("int").alias("ANO_ESTADISTICA"), "amount_column",
             "earlier_value", "latest_value", ratio.alias("factor"))


def monthly_vs_annual_reconcile(tax_statistics: DataFrame, amounts: Sequence[str] = (
        "MON_EMISIONPREDIAL_AFECTO", "MON_RECAUDACTUAL_ORDIN"), annual_month: int = 13) -> DataFrame:
    """Sum of monthly rows against the annual-total row of each reported form."""
    keys = ["SEC_EJEC", "ANO_ESTADISTICA", "ANO_APLICACION", "PERIODO", "FORMULARIO_ID"]
    month = F.col("MES_ESTADISTICA")
    monthly = (month >= 1) & (month <= 12)
    parsed = tax_statistics.select(*keys, "MES_ESTADISTICA", *[money_lenient(a).alias(a) for a in amounts])
    aggs = [F.count_if(month == annual_month).alias("_annual_rows"), F.count_if(monthly).alias("_monthly_rows")]
    for a in amounts:
        aggs.append(F.coalesce(F.sum(F.when(monthly, F.col(a))), F.lit(0)).cast(WIDE_MONEY).alias(f"m_{a}"))
        aggs.append(F.sum(F.when(month == annual_month, F.col(a))).cast(WIDE_MONEY).alias(f"a_{a}"))
    grouped = parsed.groupBy(*keys).agg(*aggs).where((F.col("_annual_rows") > 0) & (F.col("_monthly_rows") > 0))
    long = grouped.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(a).alias("amount_column"), F.col(f"m_{a}").alias("monthly_sum"), F.col(f"a_{a}").alias("annual"))
        for a in amounts])).alias("x"))
    return long.select(
        F.col("SEC_EJEC").cast("long").alias("SEC_EJEC"),
        *[F.col(k).cast("int").alias(k) for k in keys[1:]],
        F.col("x.amount_column").alias("amount_column"), F.col("x.monthly_sum").alias("monthly_sum"),
        F.col("x.annual").alias("annual"),
        F.coalesce(F.col("x.monthly_sum") == F.col("x.annual"), F.lit(False)).alias("equal"),
    )


# ----------------------------------------------------------------- census

def census_schema_drift(municipal_census: DataFrame, year: str = "ANO") -> DataFrame:
    """Columns that are NULL in every row of a census year."""
    cols = [c for c in municipal_census.columns if c != year]
    wide = municipal_census.groupBy(year).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in cols])
    long = wide.unpivot([year, "rows"], cols, "column_name", "_filled")
    return long.where(F.col("_filled") == 0).select("column_name", F.col(year).cast("int").alias("ANO"), "rows")


# ------------------------------------------------------- location & keys

def location_rule_conflicts(silver_revenue: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Prefixes that block the province dimension: several spellings, no rule, or NULL."""
    spellings = silver_revenue.groupBy(
        F.substring("UBIGEO", 1, 4).alias("PREFIJO_UBIGEO"),
        "DEPARTAMENTO_EJECUTORA_NOMBRE", "PROVINCIA_EJECUTORA_NOMBRE",
    ).agg(F.count(F.lit(1)).alias("_rows"))
    per = spellings.groupBy("PREFIJO_UBIGEO").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_rows").cast("long").alias("rows"))
    covered = macro_region(F.col("PREFIJO_UBIGEO"), config).isNotNull()
    return per.select("PREFIJO_UBIGEO", "spellings", F.coalesce(covered, F.lit(False)).alias("covered"), "rows").where(
        (F.col("spellings") > 1) | ~F.col("covered") | F.col("PREFIJO_UBIGEO").isNull())


def orphan_prefixes(compliance: DataFrame, location: DataFrame) -> DataFrame:
    """Compliance rows whose province prefix has no dimension row (a report, not a filter)."""
    orphans = compliance.join(F.broadcast(location.select("PREFIJO_UBIGEO")), "PREFIJO_UBIGEO", "left_anti")
    return orphans.groupBy("PREFIJO_UBIGEO").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("UBIGEO").alias("codes"))


def district_year_entities(silver_property_tax: DataFrame) -> DataFrame:
    """District-years reported by more than one local government."""
    per = silver_property_tax.where(F.col("UBIGEO").isNotNull()).groupBy("UBIGEO", "ANO_ESTADISTICA").agg(
        F.count_distinct("SEC_EJEC").alias("entities"), F.count_distinct("MUNICIPALIDAD_NOMBRE").alias("names"))
    return per.where(F.col("entities") >= 2)


def key_overlap(sources: dict[str, DataFrame]) -> DataFrame:
    """Yearly share of each source's district codes found in every other source.

    The sources' distinct keys are stacked and folded into one presence row
    per (code, year); every ordered pair is then counted from that row, so no
    pairwise joins are needed.
    """
    names = list(sources)
    stacked = None
    for n, df in sources.items():
        part = df.where(F.col("UBIGEO").isNotNull()).select("UBIGEO", "ANO", F.lit(n).alias("_src"))
        stacked = part if stacked is None else stacked.unionByName(part)
    presence = stacked.groupBy("UBIGEO", "ANO").agg(
        *[F.max(F.col("_src") == n).alias(n) for n in names])
    pairs = F.array(*[F.struct(F.lit(s).alias("source"), F.lit(t).alias("target"),
                               F.col(s).alias("in_source"), F.col(t).alias("in_target"))
                      for s in names for t in names if s != t])
    long = presence.select("ANO", F.explode(pairs).alias("p")).where(F.col("p.in_source"))
    out = long.groupBy(F.col("p.source").alias("source"), F.col("p.target").alias("target"), "ANO").agg(
        F.count(F.lit(1)).alias("codes"), F.count_if(F.col("p.in_target")).alias("found"))
    return out.select("source", "target", "ANO", "codes", "found", safe_ratio("found", "codes").alias("share"))


# ------------------------------------------------------------ reconcile

def reconcile_totals(silver_revenue: DataFrame, territorial: DataFrame, levels: DataFrame,
                     compliance: DataFrame, potential: DataFrame, census: DataFrame,
                     structure: DataFrame) -> DataFrame:
    """Counts and totals compared to the cent across layers, per year."""
    def side(df, year, measure):
        value = F.sum(measure) if isinstance(measure, str) else F.count(F.lit(1))
        return df.groupBy(F.col(year).cast("int").alias("ANO")).agg(value.cast(WIDE_MONEY).alias("v"))

    def compare(check, left, right):
        j = left.withColumnRenamed("v", "l").join(right.withColumnRenamed("v", "r"), "ANO", "full_outer")
        l_, r_ = F.coalesce("l", F.lit(0).cast(WIDE_MONEY)), F.coalesce("r", F.lit(0).cast(WIDE_MONEY))
        return j.select(F.lit(check).alias("check"), "ANO", l_.alias("left_value"), r_.alias("right_value"),
                        (l_ == r_).alias("equal"))

    non_national = levels.where(F.col("NIVEL_GOBIERNO_NOMBRE") != LEVEL_NATIONAL)
    return (
        compare("recaudado_silver_vs_territorial", side(silver_revenue, "ANO_DOC", "MONTO_RECAUDADO"),
                side(territorial, "ANO", "MONTO_RECAUDADO"))
        .unionByName(compare("pim_silver_vs_level", side(silver_revenue, "ANO_DOC", "MONTO_PIM"),
                             side(non_national, "ANO", "MONTO_PIM")))
        .unionByName(compare("rows_compliance_vs_potential", side(compliance, "ANO", None),
                             side(potential, "ANO", None)))
        .unionByName(compare("rows_census_vs_structure", side(census, "ANO", None), side(structure, "ANO", None)))
    )


# ------------------------------------------------------------ range audit

def _year_checks(df: DataFrame, table: str, checks: dict[str, Column], year: str = "ANO") -> DataFrame:
    wide = df.groupBy(F.col(year).cast("int").alias("ANO")).agg(*[F.count_if(p).alias(n) for n, p in checks.items()])
    return _long(wide, ["ANO"], list(checks), "check", "rows").select(
        F.lit(table).alias("table_name"), "check", "ANO", "rows")


def range_audit(autonomy: DataFrame, territorial: DataFrame, compliance: DataFrame, potential: DataFrame,
                structure: DataFrame) -> DataFrame:
    """Out-of-range values, negatives, NULLs, zeros and flags by table, check and year."""
    ratio = F.col("RATIO_AUTONOMIA")
    c = F.col
    return (
        _year_checks(autonomy, "fiscal_autonomy", {
            "ratio_below_0": ratio < 0, "ratio_above_1": ratio > 1, "ratio_null": ratio.isNull(),
            "negative_debt": c("MONTO_DEUDA") < 0, "negative_total": c("MONTO_TOTAL_SIN_DEUDA") < 0})
        .unionByName(_year_checks(territorial, "territorial_distribution", {
            "collected_above_pim": c("MONTO_RECAUDADO") > c("MONTO_PIM"),
            "pia_above_pim": c("MONTO_PIA") > c("MONTO_PIM")}))
        .unionByName(_year_checks(compliance, "tax_compliance", {
            "negative_gap": c("BRECHA_EMISION_RECAUDACION") < 0,
            "zero_issued": c("MON_EMISIONPREDIAL_AFECTO") == 0,
            "ratio_null": c("CUMPLIMIENTO_META_PREDIAL").isNull(),
            "flag_atypical": c("FLAG_CUMPLIMIENTO_ATIPICO"),
            "flag_suspect_issuance": c("FLAG_EMISION_SOSPECHOSA"),
            "flag_high_issuance": c("FLAG_EMISION_ATIPICA_ALTA"),
            "flag_no_collection": c("FLAG_SIN_REPORTE_RECAUDACION")}))
        .unionByName(_year_checks(potential, "revenue_potential", {
            "no_benchmark": c("FLAG_GRUPO_SIN_REFERENCIA"),
            "negative_potential": c("POTENCIAL_NO_APROVECHADO") < 0}))
        .unionByName(_year_checks(structure, "municipal_structure", {
            "staff_inconsistent": c("FLAG_PERSONAL_INCONSISTENTE"),
            "tax_share_above_1": c("PCT_PERSONAL_TRIBUTARIO") > 1}))
    )


# ------------------------------------------------------- codes and widths

def entity_code_crosswalk(tax_statistics: DataFrame, entity_status: DataFrame, revenue_lines: DataFrame) -> DataFrame:
    """Each local government's one district code, and how many tax rows it would repair.

    Every source is reduced to its distinct (entity, code) pairs before it is
    shuffled.  An entity with no valid code or several gets none.
    """
    none = F.lit(None).cast("string")
    tax = tax_statistics.groupBy("SEC_EJEC", F.col("UBIGEO").alias("code")).agg(F.count(F.lit(1)).alias("tax_rows"))
    status = entity_status.select("SEC_EJEC", none.alias("code")).distinct()
    code = concat_key("DEPARTAMENTO_EJECUTORA", "PROVINCIA_EJECUTORA", "DISTRITO_EJECUTORA")
    revenue = revenue_lines.where(F.col("NIVEL_GOBIERNO_NOMBRE") == LEVEL_LOCAL).select("SEC_EJEC", code.alias("code")).distinct()
    others = status.union(revenue).withColumn("tax_rows", F.lit(0).cast("long"))
    pairs = tax.unionByName(others).groupBy("SEC_EJEC", "code").agg(F.sum("tax_rows").alias("tax_rows"))
    valid = F.col("code").rlike(r"^[0-9]{6}\z")
    entities = pairs.groupBy("SEC_EJEC").agg(
        F.count_if(valid).alias("codes"), F.max(F.when(valid, F.col("code"))).alias("_code"),
        F.sum("tax_rows").alias("tax_rows"), F.coalesce(F.sum(F.when(~valid | F.col("code").isNull(), F.col("tax_rows"))), F.lit(0)).alias("_off"),
    ).withColumn("UBIGEO", F.when(F.col("codes") == 1, F.col("_code")))
    shared = entities.where(F.col("UBIGEO").isNotNull()).groupBy("UBIGEO").agg((F.count(F.lit(1)) > 1).alias("shared"))
    return entities.join(shared, "UBIGEO", "left").select(
        "SEC_EJEC", "UBIGEO", "codes", "tax_rows",
        F.when(F.col("UBIGEO").isNotNull(), F.col("_off")).otherwise(F.lit(0)).cast("long").alias("tax_rows_repaired"),
        F.coalesce("shared", F.lit(False)).alias("shared"))


# Characters that the database's text columns hold; P23 stands for every column that begins with it.
TEXT_WIDTHS = {
    "silver_revenue": {
        "UBIGEO": 6, "DEPARTAMENTO_EJECUTORA_NOMBRE": 50, "PROVINCIA_EJECUTORA_NOMBRE": 50,
        "DISTRITO_EJECUTORA_NOMBRE": 50, "NIVEL_GOBIERNO_NOMBRE": 30, "RUBRO_NOMBRE": 100},
    "silver_property_tax": {
        "SEC_EJEC": 6, "UBIGEO": 6, "DEPARTAMENTO_NOMBRE": 50, "PROVINCIA_NOMBRE": 50, "DISTRITO_NOMBRE": 50,
        "MUNICIPALIDAD_NOMBRE": 120, "CLASIFICACION": 1},
    "silver_census": {
        "UBIGEO": 6, "DEPARTAMENTO": 30, "PROVINCIA": 50, "DISTRITO": 60, "TIPOMUNI": 2, "P32": 2, "P17_8": 2,
        "P23": 100},
}


def declared_widths(name: str, columns: Sequence[str], widths: dict[str, dict[str, int]] = TEXT_WIDTHS) -> dict[str, int]:
    """The width of each text column of a clean table."""
    declared = {c: w for c, w in widths[name].items() if c != CENSUS_INSTRUMENT_PREFIX}
    if CENSUS_INSTRUMENT_PREFIX in widths[name]:
        declared |= {c: widths[name][CENSUS_INSTRUMENT_PREFIX] for c in columns if c.startswith(CENSUS_INSTRUMENT_PREFIX)}
    return declared


def text_width_check(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]] = TEXT_WIDTHS) -> DataFrame:
    """Longest text of each declared column, and the rows that its database column could not hold."""
    out = None
    for name, df in tables.items():
        found = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(w).alias("max_width"),
                          F.max(F.length(c)).alias("longest"), F.count_if(F.length(c) > w).alias("too_long"))
                 for c, w in declared_widths(name, df.columns, widths).items()]
        part = df.agg(F.array(*found).alias("found")).select(F.inline("found"))
        out = part if out is None else out.unionByName(part)
    return out
