"""Analytic (gold) tables: dimensions and facts built from the clean layer.

Broadcasts are used only for relations whose size is bounded by construction:
the seven revenue-class rules, and the province dimension, which can hold at
most one row per 4-digit prefix whose department a macro-region rule covers
(25 departments x 100 provinces).  Every other join is left to Spark, which
broadcasts on its own only below its size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hacienda.config import DEFAULT_CONFIG, INSTRUMENT_COLUMNS, INSTRUMENT_LEFT_TRIMMED, LEVEL_LOCAL, Config
from hacienda.functions.columns import (
    MONEY,
    assert_rows,
    count_equal,
    first_match,
    flag,
    key_prefix,
    literal_table,
    qualified_label,
    safe_ratio,
)
from hacienda.operators.quantiles import exact_quantile

DIM_REVENUE_CLASS_SCHEMA = T.StructType([
    T.StructField("RUBRO_NOMBRE", T.StringType(), False),
    T.StructField("CATEGORIA", T.StringType(), False),
    T.StructField("ES_NUMERADOR_AUTONOMIA", T.BooleanType(), False),
    T.StructField("ENTRA_EN_DENOMINADOR", T.BooleanType(), False),
])


def dim_revenue_class(spark: SparkSession, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The revenue-class rules as a relation (one row per class)."""
    return literal_table(spark, [tuple(r) for r in config.revenue_class_rules], DIM_REVENUE_CLASS_SCHEMA)


# ------------------------------------------------------------ location

def macro_region(prefix: F.Column, config: Config = DEFAULT_CONFIG) -> F.Column:
    """Macro-region of a 4-digit province prefix; NULL when no rule covers it."""
    department = F.substring(prefix, 1, 2)
    rules = []
    for name, provinces, departments in config.macro_region_rules:
        predicate = F.lit(False)
        if provinces:
            predicate = predicate | prefix.isin(*provinces)
        if departments:
            predicate = predicate | department.isin(*departments)
        rules.append((predicate, name))
    return first_match(rules)


def location_spellings(silver_revenue: DataFrame) -> DataFrame:
    """Distinct (prefix, department name, province name) of the clean revenue lines."""
    return silver_revenue.select(
        key_prefix("UBIGEO", 4).alias("PREFIJO_UBIGEO"),
        F.col("DEPARTAMENTO_EJECUTORA_NOMBRE").alias("NOMBRE_DEPARTAMENTO"),
        F.col("PROVINCIA_EJECUTORA_NOMBRE").alias("NOMBRE_PROVINCIA"),
    ).distinct()


def dim_location(silver_revenue: DataFrame, config: Config = DEFAULT_CONFIG, strict: bool = True) -> DataFrame:
    """Province dimension with macro-region; fails on an ambiguous or uncovered prefix.

    Two spellings of one prefix would double-count money in every join, so the
    job fails instead of picking one; so does a prefix that no rule covers or
    a NULL prefix.  With ``strict`` off the dimension is returned as it would
    be loaded without those checks: one row per spelling, uncovered regions NULL.
    """
    if not strict:
        return location_spellings(silver_revenue).withColumn(
            "MACRO_REGION", macro_region(F.col("PREFIJO_UBIGEO"), config))
    p = F.col("PREFIJO_UBIGEO")
    per_prefix = location_spellings(silver_revenue).groupBy("PREFIJO_UBIGEO").agg(
        F.count(F.lit(1)).alias("_spellings"),
        F.max(p.isNull()).alias("_null_prefix"),
        F.max(macro_region(p, config)).alias("MACRO_REGION"),
        F.min_by(F.struct("NOMBRE_DEPARTAMENTO", "NOMBRE_PROVINCIA"),
                 F.struct("NOMBRE_DEPARTAMENTO", "NOMBRE_PROVINCIA")).alias("_names"),
    )
    checked = assert_rows(per_prefix, F.col("_null_prefix"), "dim_location: NULL province prefix")
    checked = assert_rows(checked, F.col("_spellings") > 1,
                          F.concat(F.lit("dim_location: prefix spelled more than one way: "), p))
    checked = assert_rows(checked, F.col("MACRO_REGION").isNull(),
                          F.concat(F.lit("dim_location: no macro-region rule covers prefix "), p))
    return checked.select(
        "PREFIJO_UBIGEO",
        F.col("_names.NOMBRE_DEPARTAMENTO").alias("NOMBRE_DEPARTAMENTO"),
        F.col("_names.NOMBRE_PROVINCIA").alias("NOMBRE_PROVINCIA"),
        F.col("MACRO_REGION").cast("string").alias("MACRO_REGION"),
    )


# ------------------------------------------------------------ autonomy

FISCAL_AUTONOMY_AMOUNTS = (
    "MONTO_RECURSOS_PROPIOS", "MONTO_TRANSFERENCIAS", "MONTO_CANON", "MONTO_DEUDA", "MONTO_TOTAL_SIN_DEUDA",
)


def autonomy_sums(silver_revenue: DataFrame, revenue_classes: DataFrame) -> DataFrame:
    """Five conditional sums of local collections per (UBIGEO, ANO).

    One broadcast join to the seven class rules (lines of other classes drop
    out), then one aggregate; the partial aggregate runs before the shuffle,
    so a district holding many lines costs nothing extra.  Sums are
    associative, so the same aggregate also runs as streaming state.
    """
    local = silver_revenue.where(F.col("NIVEL_GOBIERNO_NOMBRE") == LEVEL_LOCAL).select(
        "UBIGEO", "ANO_DOC", "RUBRO_NOMBRE", "MONTO_RECAUDADO")
    matched = local.join(F.broadcast(revenue_classes), "RUBRO_NOMBRE", "inner")
    amount = F.col("MONTO_RECAUDADO")

    def part(cond):
        return F.sum(F.when(cond, amount).otherwise(F.lit(0).cast(MONEY))).cast(MONEY)

    return matched.groupBy("UBIGEO", F.col("ANO_DOC").alias("ANO")).agg(
        F.count(F.lit(1)).alias("_lines"),
        part(F.col("ES_NUMERADOR_AUTONOMIA")).alias("MONTO_RECURSOS_PROPIOS"),
        part(F.col("CATEGORIA") == "TRANSFERENCIA").alias("MONTO_TRANSFERENCIAS"),
        part(F.col("CATEGORIA") == "CANON").alias("MONTO_CANON"),
        part(F.col("CATEGORIA") == "DEUDA").alias("MONTO_DEUDA"),
        part(F.col("ENTRA_EN_DENOMINADOR")).alias("MONTO_TOTAL_SIN_DEUDA"),
    )


def autonomy_ratios(sums: DataFrame, strict: bool = True) -> DataFrame:
    """Ratio and negative-denominator flag from the sums; a NULL district fails."""
    if strict:
        sums = assert_rows(sums, F.col("UBIGEO").isNull() & (F.col("_lines") > 0),
                           "fiscal_autonomy: local revenue line without district code")
    total = F.col("MONTO_TOTAL_SIN_DEUDA")
    return sums.select(
        F.col("UBIGEO").cast("string").alias("UBIGEO"),
        "ANO",
        key_prefix("UBIGEO", 4).alias("PREFIJO_UBIGEO"),
        *FISCAL_AUTONOMY_AMOUNTS,
        safe_ratio("MONTO_RECURSOS_PROPIOS", total).alias("RATIO_AUTONOMIA"),
        flag(total < 0).alias("FLAG_DENOMINADOR_NEGATIVO"),
    )


def fiscal_autonomy(silver_revenue: DataFrame, revenue_classes: DataFrame, strict: bool = True) -> DataFrame:
    """Own-revenue share of each local government's collections per district-year.

    A negative total keeps its ratio and is flagged; a zero total has no ratio.
    """
    return autonomy_ratios(autonomy_sums(silver_revenue, revenue_classes), strict)


# ------------------------------------------------------- distribution

def territorial_distribution(silver_revenue: DataFrame, location: DataFrame, strict: bool = True) -> DataFrame:
    """Budget and collections by macro-region, department, level and year.

    Lines whose prefix is not in the dimension are left out (inner join).  The
    dimension is bounded (see module note), so it is broadcast.
    """
    lines = silver_revenue.select(
        key_prefix("UBIGEO", 4).alias("PREFIJO_UBIGEO"), "NIVEL_GOBIERNO_NOMBRE", "ANO_DOC",
        "MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO")
    joined = lines.join(F.broadcast(location.select("PREFIJO_UBIGEO", "MACRO_REGION", "NOMBRE_DEPARTAMENTO")),
                        "PREFIJO_UBIGEO", "inner")
    sums = joined.groupBy(
        "MACRO_REGION", "NOMBRE_DEPARTAMENTO", "NIVEL_GOBIERNO_NOMBRE",
        F.col("ANO_DOC").alias("ANO"),
    ).agg(F.count(F.lit(1)).alias("_lines"),
          *[F.sum(a).cast(MONEY).alias(a) for a in ("MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO")])
    if strict:
        sums = assert_rows(sums, F.col("NIVEL_GOBIERNO_NOMBRE").isNull() & (F.col("_lines") > 0),
                           "territorial_distribution: revenue line without government level")
    return sums.drop("_lines")


def level_distribution(revenue_lines: DataFrame) -> DataFrame:
    """Modified budget and collections by government level and year, from raw lines.

    Reads only four columns (pruned at the Parquet scan); all levels and all
    lines count; rows with a NULL level are left out.
    """
    lines = revenue_lines.select(
        "NIVEL_GOBIERNO_NOMBRE", F.col("ANO_DOC").cast("int").alias("ANO"),
        F.col("MONTO_PIM").cast(MONEY).alias("MONTO_PIM"),
        F.col("MONTO_RECAUDADO").cast(MONEY).alias("MONTO_RECAUDADO"),
    ).where(F.col("NIVEL_GOBIERNO_NOMBRE").isNotNull())
    return lines.groupBy("NIVEL_GOBIERNO_NOMBRE", "ANO").agg(
        F.sum("MONTO_PIM").cast(MONEY).alias("MONTO_PIM"),
        F.sum("MONTO_RECAUDADO").cast(MONEY).alias("MONTO_RECAUDADO"),
    )


# ---------------------------------------------------------- compliance

def own_median(value: F.Column, entity: str) -> F.Column:
    """Interpolated median of the entity's positive values (all its rows)."""
    return F.percentile(F.when(value > 0, value), 0.5).over(Window.partitionBy(entity))


def tax_compliance(silver_property_tax: DataFrame, config: Config = DEFAULT_CONFIG,
                   strict: bool = True) -> DataFrame:
    """Compliance, gap, label and four quality flags per district-year.

    One shuffle by district serves both the key check and the district's own
    median issuance (a window over a handful of rows per district).  A repeated
    district-year or a NULL district fails the job.
    """
    issued = F.col("MON_EMISIONPREDIAL_AFECTO")
    base = silver_property_tax.select(
        "UBIGEO",
        F.col("ANO_ESTADISTICA").alias("ANO"),
        key_prefix("UBIGEO", 4).alias("PREFIJO_UBIGEO"),
        "MUNICIPALIDAD_NOMBRE",
        qualified_label("MUNICIPALIDAD_NOMBRE", "PROVINCIA_NOMBRE").alias("MUNICIPIO_ETIQUETA"),
        "CLASIFICACION",
        "MON_EMISIONPREDIAL_AFECTO",
        "MON_RECAUDACTUAL_ORDIN",
        "MON_RECAUDACTUAL_COAC",
        (F.col("MON_RECAUDACTUAL_ORDIN") + F.col("MON_RECAUDACTUAL_COAC")).cast(MONEY).alias("MON_RECAUDACTUAL_TOTAL"),
        "CUMPLIMIENTO_META_PREDIAL",
        "FLAG_CUMPLIMIENTO_ATIPICO",
        "FLAG_EMISION_SOSPECHOSA",
    ).withColumn("BRECHA_EMISION_RECAUDACION", (issued - F.col("MON_RECAUDACTUAL_TOTAL")).cast(MONEY))
    repeats = F.count(F.lit(1)).over(Window.partitionBy("UBIGEO", "ANO"))
    median = own_median(issued.cast("double"), "UBIGEO")
    checked = base.withColumn("_median", median)
    if strict:
        checked = assert_rows(checked.withColumn("_repeats", repeats),
                              F.col("UBIGEO").isNull() & (F.col("_repeats") > 0),
                              "tax_compliance: record without district code")
        checked = assert_rows(checked, F.col("_repeats") > 1,
                              F.concat(F.lit("tax_compliance: repeated district-year "), F.col("UBIGEO")))
    return checked.select(
        "UBIGEO", "ANO", "PREFIJO_UBIGEO", "MUNICIPALIDAD_NOMBRE", "MUNICIPIO_ETIQUETA", "CLASIFICACION",
        "MON_EMISIONPREDIAL_AFECTO", "MON_RECAUDACTUAL_ORDIN", "MON_RECAUDACTUAL_COAC",
        "MON_RECAUDACTUAL_TOTAL", "BRECHA_EMISION_RECAUDACION", "CUMPLIMIENTO_META_PREDIAL",
        "FLAG_CUMPLIMIENTO_ATIPICO", "FLAG_EMISION_SOSPECHOSA",
        flag(F.try_divide(issued.cast("double"), F.col("_median")) > config.high_issuance_factor)
        .alias("FLAG_EMISION_ATIPICA_ALTA"),
        flag((issued > 0) & (F.col("MON_RECAUDACTUAL_TOTAL") == 0)).alias("FLAG_SIN_REPORTE_RECAUDACION"),
    )


def peer_benchmark(compliance: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Exact interpolated quantile of clean compliance per (class, year).

    Atypical and undefined ratios are masked out; rows with a NULL class form no
    group.  The result has one row per class-year.
    """
    clean = compliance.where(F.col("CLASIFICACION").isNotNull() & ~F.col("FLAG_CUMPLIMIENTO_ATIPICO"))
    return exact_quantile(clean, ["CLASIFICACION", "ANO"], "CUMPLIMIENTO_META_PREDIAL", config.peer_quantile,
                          "P75_CUMPLIMIENTO_GRUPO")


def revenue_potential(compliance: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Uncollected potential of each district-year against its peers' quantile.

    Every row of a group receives the group's quantile, masked rows included;
    the potential is not floored at 0.
    """
    bench = peer_benchmark(compliance, config)
    joined = compliance.join(bench, ["CLASIFICACION", "ANO"], "left")
    p75 = F.col("P75_CUMPLIMIENTO_GRUPO")
    issued = F.col("MON_EMISIONPREDIAL_AFECTO")
    potential = F.when(
        (issued != 0) & p75.isNotNull(),
        (p75 * issued.cast("double") - F.col("MON_RECAUDACTUAL_TOTAL").cast("double")),
    ).cast(MONEY)
    return joined.select(
        "UBIGEO", "ANO", "PREFIJO_UBIGEO", "MUNICIPALIDAD_NOMBRE", "MUNICIPIO_ETIQUETA", "CLASIFICACION",
        "CUMPLIMIENTO_META_PREDIAL", "P75_CUMPLIMIENTO_GRUPO",
        potential.alias("POTENCIAL_NO_APROVECHADO"),
        "FLAG_CUMPLIMIENTO_ATIPICO",
        flag(p75.isNull() | (p75 == 0)).alias("FLAG_GRUPO_SIN_REFERENCIA"),
        "FLAG_EMISION_ATIPICA_ALTA",
    )


# ----------------------------------------------------------- structure

def tax_by_district_year(silver_property_tax: DataFrame, strict: bool = True) -> DataFrame:
    """Tax records keyed by (UBIGEO, ANO); a district-year with two entities fails.

    With ``strict`` off every record is kept, so a repeated district-year
    repeats the census row it matches.
    """
    if not strict:
        return silver_property_tax.where(F.col("UBIGEO").isNotNull()).select(
            "UBIGEO", F.col("ANO_ESTADISTICA").alias("ANO"), "CLASIFICACION", "CUMPLIMIENTO_META_PREDIAL",
            "FLAG_CUMPLIMIENTO_ATIPICO", F.lit(True).alias("_tax"))
    grouped = silver_property_tax.where(F.col("UBIGEO").isNotNull()).groupBy(
        "UBIGEO", F.col("ANO_ESTADISTICA").alias("ANO")
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("CLASIFICACION").alias("CLASIFICACION"),
        F.first("CUMPLIMIENTO_META_PREDIAL").alias("CUMPLIMIENTO_META_PREDIAL"),
        F.first("FLAG_CUMPLIMIENTO_ATIPICO").alias("FLAG_CUMPLIMIENTO_ATIPICO"),
    )
    checked = assert_rows(grouped, F.col("_n") > 1,
                          F.concat(F.lit("municipal_structure: repeated tax district-year "), F.col("UBIGEO")))
    return checked.select(
        "UBIGEO", "ANO", "CLASIFICACION", "CUMPLIMIENTO_META_PREDIAL", "FLAG_CUMPLIMIENTO_ATIPICO",
        F.lit(True).alias("_tax"),
    )


def municipal_structure(silver_census: DataFrame, silver_property_tax: DataFrame,
                        autonomy: DataFrame, strict: bool = True) -> DataFrame:
    """Staffing and management beside compliance and royalty share, per census row.

    Driven by the census: municipalities without tax records stay, marked by
    ``TIENE_DATO_PREDIAL``.  Staffing stays on its census year.
    """
    census = silver_census.select(
        "UBIGEO", "ANO", "TIPOMUNI", "P32", "P17_8", "P32_1_T", "P19D_T", "PCT_PERSONAL_NOMBRADO",
        count_equal(INSTRUMENT_COLUMNS, "1", INSTRUMENT_LEFT_TRIMMED).alias("CANTIDAD_INSTRUMENTOS_GESTION"),
    )
    canon = autonomy.select(
        "UBIGEO", "ANO",
        safe_ratio("MONTO_CANON", "MONTO_TOTAL_SIN_DEUDA", null_if_negative_den=True).alias("PCT_CANON"),
    )
    joined = census.join(tax_by_district_year(silver_property_tax, strict), ["UBIGEO", "ANO"], "left").join(
        canon, ["UBIGEO", "ANO"], "left")
    tax_staff, staff = F.col("P32_1_T"), F.col("P19D_T")
    return joined.select(
        "UBIGEO", "ANO",
        key_prefix("UBIGEO", 4).alias("PREFIJO_UBIGEO"),
        "TIPOMUNI",
        F.col("P32").alias("TIENE_AREA_TRIBUTARIA"),
        tax_staff.alias("PERSONAL_AREA_TRIBUTARIA"),
        staff.alias("PERSONAL_TOTAL"),
        safe_ratio(tax_staff, staff).alias("PCT_PERSONAL_TRIBUTARIO"),
        "PCT_PERSONAL_NOMBRADO",
        F.col("P17_8").alias("TIENE_CATASTRO_DIGITAL"),
        "CANTIDAD_INSTRUMENTOS_GESTION",
        flag(F.col("_tax")).alias("TIENE_DATO_PREDIAL"),
        "CLASIFICACION",
        "CUMPLIMIENTO_META_PREDIAL",
        "PCT_CANON",
        flag(F.col("FLAG_CUMPLIMIENTO_ATIPICO")).alias("FLAG_CUMPLIMIENTO_ATIPICO"),
        flag(tax_staff > staff).alias("FLAG_PERSONAL_INCONSISTENTE"),
    )
