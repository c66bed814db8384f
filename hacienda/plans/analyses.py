"""Analyses read off the analytic tables.

Each function takes the tables it needs as DataFrames and returns a small
report.  Grand totals come from ``rollup``/``groupingSets`` (one scan, one
shuffle) rather than unions of separate aggregates; whole-table scalars are
scalar subqueries, never cross joins; top-k uses ``orderBy().limit()``, which
Spark runs as a distributed take-ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hacienda.config import DEFAULT_CONFIG, Config
from hacienda.functions.columns import MONEY, flag, money_strict, safe_ratio
from hacienda.operators.quantiles import with_exact_quantile
from hacienda.plans.gold import own_median

WIDE_MONEY = "decimal(38,2)"


def _keyed(location: DataFrame) -> DataFrame:
    return F.broadcast(location.select("PREFIJO_UBIGEO", "NOMBRE_DEPARTAMENTO", "MACRO_REGION"))


# --------------------------------------------------------------- autonomy

def autonomy_summary(autonomy: DataFrame) -> DataFrame:
    """Mean and median autonomy by year and overall, beside the pooled ratio."""
    ratio = F.col("RATIO_AUTONOMIA")
    sums = autonomy.rollup("ANO").agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.count(ratio).alias("rated"),
        F.avg(ratio).alias("mean_ratio"),
        F.sum("MONTO_RECURSOS_PROPIOS").alias("_own"),
        F.sum("MONTO_TOTAL_SIN_DEUDA").alias("_total"),
    )
    year_and_all = F.explode(F.array(F.col("ANO"), F.lit(None).cast("int"))).alias("ANO")
    out = with_exact_quantile(sums, autonomy.select(year_and_all, ratio), ["ANO"], "RATIO_AUTONOMIA", 0.5, "median_ratio")
    return out.select(
        F.col("ANO").cast("int").alias("ANO"), "municipalities", "rated", "mean_ratio", "median_ratio",
        safe_ratio("_own", "_total").alias("pooled_ratio"),
    )


def territorial_share(territorial: DataFrame) -> DataFrame:
    """Departments rolled up to macro-regions and the year, as shares of the year."""
    rolled = territorial.groupingSets(
        [["ANO", "MACRO_REGION", "NOMBRE_DEPARTAMENTO"], ["ANO", "MACRO_REGION"], ["ANO"]],
        "ANO", "MACRO_REGION", "NOMBRE_DEPARTAMENTO",
    ).agg(
        F.sum("MONTO_PIM").cast(WIDE_MONEY).alias("MONTO_PIM"),
        F.sum("MONTO_RECAUDADO").cast(WIDE_MONEY).alias("MONTO_RECAUDADO"),
        F.grouping_id().alias("_level"),
    )
    year = Window.partitionBy("ANO")
    # grouping_id 3 marks the year total (both macro-region and department rolled up).
    year_pim = F.max(F.when(F.col("_level") == 3, F.col("MONTO_PIM"))).over(year)
    year_rec = F.max(F.when(F.col("_level") == 3, F.col("MONTO_RECAUDADO"))).over(year)
    return rolled.select(
        "ANO", "MACRO_REGION", "NOMBRE_DEPARTAMENTO", "MONTO_PIM", "MONTO_RECAUDADO",
        safe_ratio("MONTO_PIM", year_pim).alias("share_pim"),
        safe_ratio("MONTO_RECAUDADO", year_rec).alias("share_recaudado"),
    )


COMPONENTS = (
    ("own", "MONTO_RECURSOS_PROPIOS"),
    ("transfers", "MONTO_TRANSFERENCIAS"),
    ("canon", "MONTO_CANON"),
    ("debt", "MONTO_DEUDA"),
)


def revenue_composition(autonomy: DataFrame, location: DataFrame) -> DataFrame:
    """Own, transfer, royalty and debt mix by macro-region and year."""
    joined = autonomy.join(_keyed(location), "PREFIJO_UBIGEO", "inner")
    sums = joined.groupBy("MACRO_REGION", "ANO").agg(
        *[F.sum(c).cast(WIDE_MONEY).alias(name) for name, c in COMPONENTS])
    long = sums.unpivot(["MACRO_REGION", "ANO"], [name for name, _ in COMPONENTS], "component", "amount")
    whole = F.sum("amount").over(Window.partitionBy("MACRO_REGION", "ANO"))
    return long.select("MACRO_REGION", "ANO", "component", F.col("amount").cast(WIDE_MONEY).alias("amount"),
                       safe_ratio("amount", whole).alias("share"))


def autonomy_ranking(autonomy: DataFrame, location: DataFrame, k: int = 5) -> DataFrame:
    """The k departments with the highest and lowest median autonomy over all years.

    The ranking windows run over one row per department, not over fact rows.
    """
    rated = autonomy.where(F.col("RATIO_AUTONOMIA").isNotNull()).join(_keyed(location), "PREFIJO_UBIGEO", "inner")
    per_dept = with_exact_quantile(
        rated.groupBy("NOMBRE_DEPARTAMENTO").agg(F.count(F.lit(1)).alias("municipality_years")),
        rated, ["NOMBRE_DEPARTAMENTO"], "RATIO_AUTONOMIA", 0.5, "median_ratio")
    top = per_dept.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("median_ratio"), F.asc("NOMBRE_DEPARTAMENTO")))).withColumn("end", F.lit("top"))
    bottom = per_dept.withColumn("rank", F.row_number().over(
        Window.orderBy(F.asc("median_ratio"), F.asc("NOMBRE_DEPARTAMENTO")))).withColumn("end", F.lit("bottom"))
    cols = ["end", F.col("rank").cast("int").alias("rank"), "NOMBRE_DEPARTAMENTO", "median_ratio",
            "municipality_years"]
    return top.where(F.col("rank") <= k).select(*cols).unionByName(
        bottom.where(F.col("rank") <= k).select(*cols))


# -------------------------------------------------------------- compliance

def _clean_compliance(compliance: DataFrame) -> DataFrame:
    return compliance.where(F.col("CUMPLIMIENTO_META_PREDIAL").isNotNull() & ~F.col("FLAG_CUMPLIMIENTO_ATIPICO"))


def compliance_by_group(compliance: DataFrame, location: DataFrame) -> DataFrame:
    """Mean and median clean compliance per year, by macro-region and by class."""
    clean = _clean_compliance(compliance).join(_keyed(location).select("PREFIJO_UBIGEO", "MACRO_REGION"),
                                                "PREFIJO_UBIGEO", "left")
    both = clean.select(
        "ANO", "CUMPLIMIENTO_META_PREDIAL",
        F.explode(F.array(
            F.struct(F.lit("macro_region").alias("grouping"), F.col("MACRO_REGION").alias("group_value")),
            F.struct(F.lit("class").alias("grouping"), F.col("CLASIFICACION").alias("group_value")),
        )).alias("g"),
    ).select("g.grouping", "g.group_value", "ANO", "CUMPLIMIENTO_META_PREDIAL")
    groups = ["grouping", "group_value", "ANO"]
    report = both.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("CUMPLIMIENTO_META_PREDIAL").alias("mean_compliance"),
    )
    return with_exact_quantile(report, both, groups, "CUMPLIMIENTO_META_PREDIAL", 0.5, "median_compliance")


def balanced_codes(compliance: DataFrame, years: Sequence[int]) -> DataFrame:
    """Districts with a row in every one of ``years``."""
    return (compliance.where(F.col("ANO").isin(*years) & F.col("UBIGEO").isNotNull())
            .groupBy("UBIGEO").agg(F.count_distinct("ANO").alias("_years"))
            .where(F.col("_years") == len(set(years))).select("UBIGEO"))


def compliance_trend(compliance: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Yearly summed collections over summed issuance: all rows, balanced panel, clean rows."""
    balanced = balanced_codes(compliance, config.study_years).withColumn("_balanced", F.lit(True))
    marked = compliance.join(balanced, "UBIGEO", "left")
    subsets = F.filter(F.array(
        F.when(F.lit(True), F.lit("all")),
        F.when(flag(F.col("_balanced")), F.lit("balanced")),
        F.when(~F.col("FLAG_CUMPLIMIENTO_ATIPICO") & ~F.col("FLAG_EMISION_ATIPICA_ALTA"), F.lit("clean")),
    ), lambda s: s.isNotNull())
    long = marked.select("ANO", "MON_EMISIONPREDIAL_AFECTO", "MON_RECAUDACTUAL_TOTAL",
                         F.explode(subsets).alias("subset"))
    out = long.groupBy("subset", "ANO").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("MON_EMISIONPREDIAL_AFECTO").cast(WIDE_MONEY).alias("issued"),
        F.sum("MON_RECAUDACTUAL_TOTAL").cast(WIDE_MONEY).alias("collected"),
    )
    return out.select("subset", "ANO", "rows", "issued", "collected",
                      safe_ratio("collected", "issued").alias("ratio"))


def balanced_panel(compliance: DataFrame) -> DataFrame:
    """Years present per district, and whether it is present in every year of the table."""
    all_years = compliance.agg(F.count_distinct("ANO")).scalar()
    per = compliance.where(F.col("UBIGEO").isNotNull()).groupBy("UBIGEO").agg(
        F.count_distinct("ANO").cast("int").alias("years_present"))
    return per.select("UBIGEO", "years_present", (F.col("years_present") == all_years).alias("balanced"))


def reporting_status(compliance: DataFrame) -> DataFrame:
    """Per year and class (and all classes): no issuance, issued but nothing collected, both."""
    issued, total = F.col("MON_EMISIONPREDIAL_AFECTO"), F.col("MON_RECAUDACTUAL_TOTAL")
    out = compliance.rollup("ANO", "CLASIFICACION").agg(
        F.grouping("CLASIFICACION").alias("_all"),
        F.grouping("ANO").alias("_grand"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(issued <= 0).alias("not_issued"),
        F.count_if((issued > 0) & (total == 0)).alias("issued_no_collection"),
        F.count_if((issued > 0) & (total != 0)).alias("issued_and_collected"),
    )
    return out.where(F.col("_grand") == 0).select(
        "ANO",
        F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("CLASIFICACION")).alias("CLASIFICACION"),
        "rows", "not_issued", "issued_no_collection", "issued_and_collected",
    )


def reporting_transitions(compliance: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """How districts moved from one reporting status to the next year's, with both years' amounts.

    Every row speaks for its own year and, as the past, for the year after, so
    one aggregate by district and year pairs them; a side without a row is
    'absent' and adds 0.
    """
    issued, total = F.col("MON_EMISIONPREDIAL_AFECTO"), F.col("MON_RECAUDACTUAL_TOTAL")
    status = F.when(issued <= 0, "not_issued").when(total == 0, "issued_no_collection").otherwise("issued_and_collected")
    year = F.named_struct(F.lit("status"), status, F.lit("issued"), issued, F.lit("collected"), total)
    sides = compliance.select("UBIGEO", "ANO", year.alias("year"), F.explode(F.array(F.lit(0), F.lit(1))).alias("_later"))
    pairs = sides.groupBy("UBIGEO", (F.col("ANO") + F.col("_later")).alias("ANO")).agg(
        F.max(F.when(F.col("_later") == 0, F.col("year"))).alias("now"),
        F.max(F.when(F.col("_later") == 1, F.col("year"))).alias("before"),
    ).where(F.col("ANO").isin(*config.study_years[1:]))

    def summed(amount: str, name: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(WIDE_MONEY).alias(name)

    return pairs.groupBy("ANO", F.coalesce("before.status", F.lit("absent")).alias("previous_status"),
                         F.coalesce("now.status", F.lit("absent")).alias("status")).agg(
        F.count(F.lit(1)).alias("districts"), summed("now.issued", "issued"), summed("now.collected", "collected"),
        summed("before.issued", "previous_issued"), summed("before.collected", "previous_collected"))


def arrears_recovery(silver_property_tax: DataFrame) -> DataFrame:
    """What each local government collected of the tax left unpaid at the end of the year before.

    The window holds one entity's few years.  A missing year is not bridged,
    and the rate is neither capped nor floored.
    """
    w = Window.partitionBy("SEC_EJEC").orderBy("ANO_ESTADISTICA")
    rows = silver_property_tax.select(
        "SEC_EJEC", "ANO_ESTADISTICA", "UBIGEO", "CLASIFICACION",
        (F.col("MON_RECAUDANTER_ORDI") + F.col("MON_RECAUDANTER_COAC")).cast(WIDE_MONEY).alias("collected_arrears"),
        (F.col("MON_SALDOPREDIAL_ORD") + F.col("MON_SALDOPREDIAL_COAC")).cast(WIDE_MONEY).alias("balance_due"))
    previous = F.when(F.lag("ANO_ESTADISTICA").over(w) == F.col("ANO_ESTADISTICA") - 1, F.lag("balance_due").over(w))
    rate = F.col("collected_arrears").cast("double") / F.col("previous_balance").cast("double")
    return rows.withColumn("previous_balance", previous).withColumn(
        "recovery_rate", F.when(F.col("previous_balance") > 0, rate))


def zero_persistence(compliance: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Districts with zero issuance in at least one year, and in every study year."""
    zero = F.col("MON_EMISIONPREDIAL_AFECTO") == 0
    years = list(config.study_years)
    per = compliance.where(F.col("UBIGEO").isNotNull()).groupBy("UBIGEO").agg(
        F.count_if(zero).alias("_zero_rows"),
        F.count_distinct(F.when(F.col("ANO").isin(*years), F.col("ANO"))).alias("_years"),
        F.count_distinct(F.when(F.col("ANO").isin(*years) & zero, F.col("ANO"))).alias("_zero_years"),
        F.count_if(F.col("ANO").isin(*years) & ~zero).alias("_nonzero_in_years"),
    )
    return per.agg(
        F.count(F.lit(1)).alias("districts"),
        F.count_if(F.col("_zero_rows") > 0).alias("any_zero"),
        F.count_if((F.col("_years") == len(years)) & (F.col("_zero_years") == len(years))
                   & (F.col("_nonzero_in_years") == 0)).alias("all_zero"),
        F.coalesce(F.sum("_zero_rows"), F.lit(0)).cast("long").alias("zero_rows"),
    )


def year_over_year_jumps(compliance: DataFrame, measure: str = "MON_EMISIONPREDIAL_AFECTO",
                         factor: int = 10) -> DataFrame:
    """Consecutive-year changes of a district's measure above ``factor`` either way."""
    w = Window.partitionBy("UBIGEO").orderBy("ANO")
    rows = compliance.where(F.col("UBIGEO").isNotNull()).select(
        "UBIGEO", "ANO", F.col(measure).alias("value"),
        F.lag(measure).over(w).alias("previous_value"), F.lag("ANO").over(w).alias("_prev_year"))
    ratio = F.col("value").cast("double") / F.col("previous_value").cast("double")
    return rows.where(
        (F.col("_prev_year") == F.col("ANO") - 1) & (F.col("value") > 0) & (F.col("previous_value") > 0)
        & ((F.col("value") > F.col("previous_value") * factor) | (F.col("value") * factor < F.col("previous_value")))
    ).select("UBIGEO", "ANO", "previous_value", "value", ratio.alias("factor"))


def threshold_sweep(compliance: DataFrame, factors: Sequence[int] = (20, 50, 100)) -> DataFrame:
    """Rows the high-issuance flag would mark at each factor of the district's own median."""
    issued = F.col("MON_EMISIONPREDIAL_AFECTO").cast("double")
    with_m = compliance.select(issued.alias("_issued"), own_median(issued, "UBIGEO").alias("_m"))
    ratio = F.try_divide(F.col("_issued"), F.col("_m"))
    counts = with_m.agg(*[F.count_if(F.col("_m").isNotNull() & (ratio > f)).alias(f"f{f}") for f in factors])
    return counts.unpivot([], [f"f{f}" for f in factors], "_factor", "rows").select(
        F.substring("_factor", 2, 10).cast("int").alias("factor"), "rows")


def ambiguous_names(compliance: DataFrame) -> DataFrame:
    """Municipality names used by two or more district codes."""
    per = compliance.where(F.col("MUNICIPALIDAD_NOMBRE").isNotNull()).groupBy("MUNICIPALIDAD_NOMBRE").agg(
        F.count_distinct("UBIGEO").alias("codes"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("MUNICIPIO_ETIQUETA").alias("labels"),
    )
    return per.where(F.col("codes") >= 2)


def class_region_crosstab(compliance: DataFrame, location: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Class by macro-region row counts (all years), with a total per class."""
    regions = [name for name, _, _ in config.macro_region_rules]
    joined = compliance.join(_keyed(location).select("PREFIJO_UBIGEO", "MACRO_REGION"), "PREFIJO_UBIGEO", "inner")
    pivoted = joined.groupBy("CLASIFICACION").pivot("MACRO_REGION", regions).count()
    names = {r: r.lower().replace(" ", "_") for r in regions}
    cells = [F.coalesce(F.col(f"`{r}`"), F.lit(0)).cast("long").alias(names[r]) for r in regions]
    total = sum((F.coalesce(F.col(f"`{r}`"), F.lit(0)) for r in regions), F.lit(0)).cast("long")
    return pivoted.select("CLASIFICACION", *cells, total.alias("total"))


# --------------------------------------------------------------- potential

def _usable() -> Column:
    return (F.col("POTENCIAL_NO_APROVECHADO").isNotNull() & ~F.col("FLAG_GRUPO_SIN_REFERENCIA")
            & ~F.col("FLAG_CUMPLIMIENTO_ATIPICO"))


def _usable_potential(potential: DataFrame) -> DataFrame:
    return potential.where(_usable())


def potential_total(potential: DataFrame) -> DataFrame:
    """Total and yearly mean of positive potential, with and without high-issuance rows."""
    years = potential.agg(F.count_distinct("ANO")).scalar()
    positive = _usable_potential(potential).where(F.col("POTENCIAL_NO_APROVECHADO") > 0)
    variants = F.filter(F.array(
        F.lit("base"), F.when(~F.col("FLAG_EMISION_ATIPICA_ALTA"), F.lit("excl_high_issuance"))),
        lambda v: v.isNotNull())
    long = positive.select("ANO", "POTENCIAL_NO_APROVECHADO", F.explode(variants).alias("variant"))
    out = long.rollup("variant", "ANO").agg(
        F.grouping("variant").alias("_grand"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("POTENCIAL_NO_APROVECHADO").cast(WIDE_MONEY).alias("potential"),
    ).where(F.col("_grand") == 0)
    return out.select(
        "variant", "ANO", "rows", "potential",
        F.when(F.col("ANO").isNull(), F.try_divide(F.col("potential").cast("double"), years.cast("double")))
        .alias("yearly_mean"),
    )


def potential_top_k(potential: DataFrame, k: int = 10) -> DataFrame:
    """The k largest potentials by district-year, and summed per district over years."""
    usable = _usable_potential(potential)
    by_year = usable.orderBy(F.desc("POTENCIAL_NO_APROVECHADO"), "UBIGEO", "ANO").limit(k).select(
        "UBIGEO", "ANO", "MUNICIPIO_ETIQUETA",
        F.col("POTENCIAL_NO_APROVECHADO").cast(WIDE_MONEY).alias("potential"))
    totals = potential.groupBy("UBIGEO").agg(
        F.sum(F.when(_usable(), F.col("POTENCIAL_NO_APROVECHADO"))).cast(WIDE_MONEY).alias("potential"),
        F.max_by("MUNICIPIO_ETIQUETA", "ANO").alias("MUNICIPIO_ETIQUETA"),  # the latest year's, usable or not
    ).where(F.col("potential").isNotNull())
    by_total = totals.orderBy(F.desc("potential"), "UBIGEO").limit(k).select(
        "UBIGEO", F.lit(None).cast("int").alias("ANO"), "MUNICIPIO_ETIQUETA", "potential")

    def ranked(df, mode, order):
        return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
            F.lit(mode).alias("mode"), "rank", "UBIGEO", "ANO", "MUNICIPIO_ETIQUETA", "potential")

    return ranked(by_year, "year", [F.desc("potential"), "UBIGEO", "ANO"]).unionByName(
        ranked(by_total, "total", [F.desc("potential"), "UBIGEO"]))


def approx_peer_percentile(compliance: DataFrame, accuracy: int = 10000,
                           config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Approximate peer quantile per class-year with a bounded rank error.

    ``percentile_approx`` keeps a fixed-size summary per group (rank error about
    1/accuracy), so memory does not grow with the group.
    """
    ratio = F.col("CUMPLIMIENTO_META_PREDIAL")
    clean = compliance.where(F.col("CLASIFICACION").isNotNull() & ratio.isNotNull()
                             & ~F.col("FLAG_CUMPLIMIENTO_ATIPICO"))
    return clean.groupBy("CLASIFICACION", "ANO").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(ratio, config.peer_quantile, accuracy).alias("p75_approx"),
    )


# --------------------------------------------------------------- structure

def _structure_rows(structure: DataFrame) -> DataFrame:
    return structure.where(F.col("TIENE_DATO_PREDIAL") & F.col("CUMPLIMIENTO_META_PREDIAL").isNotNull()
                           & ~F.col("FLAG_CUMPLIMIENTO_ATIPICO"))


def _has_office() -> Column:
    return flag(F.trim(F.col("TIENE_AREA_TRIBUTARIA")) == "1")


def stratified_comparison(structure: DataFrame, canon_cut: float = 0.5, staff_cut: int = 5) -> DataFrame:
    """Mean compliance by exposure bin, pooled and within each class, with sign reversals."""
    rows = _structure_rows(structure)
    canon_bin = F.when(F.col("PCT_CANON") >= canon_cut, "high").when(F.col("PCT_CANON") < canon_cut, "low")
    office_bin = F.when(~_has_office(), "none").when(
        F.col("PERSONAL_AREA_TRIBUTARIA").isNull() | (F.col("PERSONAL_AREA_TRIBUTARIA") < staff_cut), "small"
    ).otherwise("large")
    exposures = F.array(
        F.struct(F.lit("canon").alias("exposure"), canon_bin.alias("bin")),
        F.struct(F.lit("tax_office").alias("exposure"), office_bin.alias("bin")),
    )
    strata = F.filter(F.array(F.lit("ALL"), F.col("CLASIFICACION")), lambda s: s.isNotNull())
    long = rows.select(
        "CUMPLIMIENTO_META_PREDIAL", F.explode(exposures).alias("e"), "CLASIFICACION"
    ).where(F.col("e.bin").isNotNull()).select(
        F.col("e.exposure").alias("exposure"), F.col("e.bin").alias("bin"), "CUMPLIMIENTO_META_PREDIAL",
        F.explode(strata).alias("stratum"))
    means = long.groupBy("exposure", "bin", "stratum").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("CUMPLIMIENTO_META_PREDIAL").alias("mean_compliance"))
    first_bin = F.when(F.col("exposure") == "canon", "low").otherwise("none")
    last_bin = F.when(F.col("exposure") == "canon", "high").otherwise("large")
    per_stratum = Window.partitionBy("exposure", "stratum")
    diff = (F.max(F.when(F.col("bin") == last_bin, F.col("mean_compliance"))).over(per_stratum)
            - F.max(F.when(F.col("bin") == first_bin, F.col("mean_compliance"))).over(per_stratum))
    with_diff = means.withColumn("_diff", diff)
    pooled = F.max(F.when(F.col("stratum") == "ALL", F.col("_diff"))).over(Window.partitionBy("exposure"))
    reversal = F.when(F.col("stratum") != "ALL",
                      F.when(F.col("_diff").isNotNull() & pooled.isNotNull(),
                             F.signum(F.col("_diff")) != F.signum(pooled)))
    return with_diff.select("exposure", "bin", "stratum", "rows", "mean_compliance", reversal.alias("reversal"))


def collection_profile(structure: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """Tax-office share and mean tax staff for non-reporters, low and acceptable collectors."""
    rows = structure.where(~F.col("FLAG_CUMPLIMIENTO_ATIPICO"))
    ratio = F.col("CUMPLIMIENTO_META_PREDIAL")
    group = (F.when(~F.col("TIENE_DATO_PREDIAL"), "no_report").when(ratio.isNull(), "no_issuance")
             .when(ratio < cutoff, "low").otherwise("acceptable"))
    return rows.groupBy(group.alias("group")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(_has_office(), 1.0).otherwise(0.0)).alias("share_with_office"),
        F.avg(F.col("PERSONAL_AREA_TRIBUTARIA").cast("double")).alias("mean_tax_staff"),
    )


MODEL_FEATURES = ("PCT_PERSONAL_TRIBUTARIO", "PCT_PERSONAL_NOMBRADO", "CANTIDAD_INSTRUMENTOS_GESTION",
                  "tax_office", "PCT_CANON")


def _solve_spd(moments: DataFrame, names: Sequence[str], terms: Sequence[str], tolerance: float = 1e-10) -> DataFrame:
    """Solve X'X b = X'y from the one-row moments by Gauss-Jordan elimination in Spark.

    The augmented matrix [X'X | X'y] is an ``array<array<double>>`` and the
    elimination is one ``aggregate`` over the pivot indices, so the expression
    stays the same size whatever the number of terms.  X'X is symmetric
    positive semi-definite, so no pivoting is needed.  A pivot is what the terms
    before it leave unexplained of a term's sum of squares; a term of which they
    leave nothing takes no part in the fit, and its coefficient is NULL.
    """
    p = len(names)

    def a(i, j):
        i, j = min(i, j), max(i, j)
        return F.col(f"{names[i]}_{names[j]}").cast("double")

    augmented = F.array(*[F.array(*[a(i, j) for j in range(p)], F.col(f"{names[i]}_y").cast("double"))
                          for i in range(p)])
    squares = F.array(*[a(i, i) for i in range(p)])

    def eliminate(m, k):
        pivot_row = F.get(m, k)
        pivot = F.get(pivot_row, k)
        used = pivot > F.get(squares, k) * tolerance
        return F.transform(m, lambda row, i: F.transform(row, lambda v, j: F.when(
            i == k, F.when(used, v / pivot)).when(used, v - F.get(row, k) * F.get(pivot_row, j) / pivot).otherwise(v)))

    solved = F.aggregate(F.sequence(F.lit(0), F.lit(p - 1)), augmented, eliminate)
    coefficients = F.array(*[F.struct(F.lit(t).alias("term"), F.get(F.get(solved, i), p).alias("coefficient"))
                             for i, t in enumerate(terms)])
    return moments.select(F.inline(coefficients), F.col("n").alias("rows"))


def compliance_staffing_model(structure: DataFrame) -> DataFrame:
    """Ordinary least squares of compliance on staffing, office, instruments and royalties.

    The cross-products X'X and X'y are summed in one distributed aggregate (27
    numbers, whatever the row count) and the 6x6 normal equations are solved
    on that one row by an elimination written as Spark expressions.  A term that
    is a linear combination of those before it, as a constant one is, has a NULL
    coefficient and the fit is made without it.
    """
    rows = structure.where(
        F.col("TIENE_DATO_PREDIAL") & ~F.col("FLAG_CUMPLIMIENTO_ATIPICO")
        & F.col("CUMPLIMIENTO_META_PREDIAL").isNotNull() & F.col("PCT_PERSONAL_TRIBUTARIO").isNotNull()
        & F.col("PCT_PERSONAL_NOMBRADO").isNotNull() & F.col("PCT_CANON").isNotNull()
    ).select(
        F.col("CUMPLIMIENTO_META_PREDIAL").cast("double").alias("y"),
        F.col("PCT_PERSONAL_TRIBUTARIO").cast("double").alias("x1"),
        F.col("PCT_PERSONAL_NOMBRADO").cast("double").alias("x2"),
        F.col("CANTIDAD_INSTRUMENTOS_GESTION").cast("double").alias("x3"),
        F.when(_has_office(), 1.0).otherwise(0.0).alias("x4"),
        F.col("PCT_CANON").cast("double").alias("x5"),
    ).withColumn("x0", F.lit(1.0))
    xs = ["x0", "x1", "x2", "x3", "x4", "x5"]
    sums = [F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)).alias(f"{a}_{b}")
            for i, a in enumerate(xs) for b in xs[i:]]
    sums += [F.coalesce(F.sum(F.col(a) * F.col("y")), F.lit(0.0)).alias(f"{a}_y") for a in xs]
    moments = rows.agg(F.count(F.lit(1)).alias("n"), *sums)
    return _solve_spd(moments, xs, ["intercept", *MODEL_FEATURES])


# ---------------------------------------------------------------- scorecard

def municipal_scorecard(autonomy: DataFrame, compliance: DataFrame, potential: DataFrame,
                        structure: DataFrame, location: DataFrame) -> DataFrame:
    """One wide row per district-year from the four analytic tables.

    The four sources are stacked and folded with one aggregate by key (each
    holds at most one row per key), instead of a chain of full outer joins.
    """
    null = {
        "RATIO_AUTONOMIA": "double", "MONTO_TOTAL_SIN_DEUDA": MONEY, "MUNICIPIO_ETIQUETA": "string",
        "CLASIFICACION": "string", "CUMPLIMIENTO_META_PREDIAL": "double", "FLAG_CUMPLIMIENTO_ATIPICO": "boolean",
        "P75_CUMPLIMIENTO_GRUPO": "double", "POTENCIAL_NO_APROVECHADO": MONEY, "PERSONAL_TOTAL": "int",
        "TIENE_AREA_TRIBUTARIA": "string", "CANTIDAD_INSTRUMENTOS_GESTION": "int",
        "in_autonomy": "boolean", "in_compliance": "boolean", "in_structure": "boolean",
    }

    def part(df, taken, marker=None):
        cols = [F.col("UBIGEO"), F.col("ANO")]
        for c, t in null.items():
            if c in taken:
                cols.append(F.col(c).cast(t).alias(c))
            elif c == marker:
                cols.append(F.lit(True).alias(c))
            else:
                cols.append(F.lit(None).cast(t).alias(c))
        return df.select(*cols)

    stacked = (
        part(autonomy, {"RATIO_AUTONOMIA", "MONTO_TOTAL_SIN_DEUDA"}, "in_autonomy")
        .unionByName(part(compliance, {"MUNICIPIO_ETIQUETA", "CLASIFICACION", "CUMPLIMIENTO_META_PREDIAL",
                                       "FLAG_CUMPLIMIENTO_ATIPICO"}, "in_compliance"))
        .unionByName(part(potential, {"P75_CUMPLIMIENTO_GRUPO", "POTENCIAL_NO_APROVECHADO"}))
        .unionByName(part(structure, {"PERSONAL_TOTAL", "TIENE_AREA_TRIBUTARIA", "CANTIDAD_INSTRUMENTOS_GESTION"},
                          "in_structure"))
    )
    folded = stacked.groupBy("UBIGEO", "ANO").agg(*[F.max(c).alias(c) for c in null])
    with_region = folded.withColumn("PREFIJO_UBIGEO", F.substring("UBIGEO", 1, 4)).join(
        _keyed(location).select("PREFIJO_UBIGEO", "MACRO_REGION"), "PREFIJO_UBIGEO", "left")
    return with_region.select(
        "UBIGEO", "ANO", "MACRO_REGION",
        *[c for c in null if not c.startswith("in_")],
        *[flag(F.col(c)).alias(c) for c in ("in_autonomy", "in_compliance", "in_structure")],
    )


# --------------------------------------------------------------- revenue

def distinct_district_count(silver_revenue: DataFrame) -> DataFrame:
    """Exact distinct district codes and rows, per year and overall."""
    return silver_revenue.rollup("ANO_DOC").agg(
        F.count_distinct("UBIGEO").alias("districts"), F.count(F.lit(1)).alias("rows"))


def approx_distinct_districts(silver_revenue: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct district codes per year and overall from mergeable sketches.

    One HyperLogLog sketch per year (exact in its list mode for small counts,
    about 1.6% relative error at ``lg_config_k`` 12); the overall figure is
    the union of the yearly sketches, so the lines are scanned once.
    """
    per_year = silver_revenue.groupBy("ANO_DOC").agg(
        F.hll_sketch_agg("UBIGEO", lg_config_k).alias("_sketch"))
    overall = per_year.agg(F.hll_union_agg("_sketch").alias("_sketch")).select(
        F.lit(None).cast("int").alias("ANO_DOC"), "_sketch")
    return per_year.unionByName(overall).select(
        "ANO_DOC", F.hll_sketch_estimate("_sketch").cast("long").alias("districts_approx"))


def revenue_by_source(revenue_lines: DataFrame, revenue_classes: DataFrame) -> DataFrame:
    """Collections by year, government level, funding source and kind of revenue, over all raw lines.

    Lines are summed by revenue class first, so the class rules join a few
    sums, not the lines.  Unknown classes have a NULL kind.
    """
    keys = ["ANO", "NIVEL_GOBIERNO_NOMBRE", "FUENTE_FINANCIAMIENTO_NOMBRE"]
    by_class = revenue_lines.groupBy(F.col("ANO_DOC").alias("ANO"), *keys[1:], "RUBRO_NOMBRE").agg(
        F.sum(money_strict("MONTO_RECAUDADO")).alias("MONTO_RECAUDADO"))
    kinds = F.broadcast(revenue_classes.select("RUBRO_NOMBRE", "CATEGORIA"))
    return by_class.join(kinds, "RUBRO_NOMBRE", "left").groupBy(*keys, "CATEGORIA").agg(
        F.sum("MONTO_RECAUDADO").cast(WIDE_MONEY).alias("MONTO_RECAUDADO"))


def unknown_revenue_classes(silver_revenue: DataFrame, revenue_classes: DataFrame,
                            level: str = "GOBIERNOS LOCALES") -> DataFrame:
    """Local revenue classes the autonomy formula drops because no rule names them."""
    local = silver_revenue.where(F.col("NIVEL_GOBIERNO_NOMBRE") == level)
    dropped = local.join(F.broadcast(revenue_classes.select("RUBRO_NOMBRE")), "RUBRO_NOMBRE", "left_anti")
    return dropped.groupBy("RUBRO_NOMBRE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("UBIGEO").alias("districts"),
        F.sum("MONTO_RECAUDADO").cast(WIDE_MONEY).alias("MONTO_RECAUDADO"),
    )


def level_share_pivot(levels: DataFrame, level_names: Sequence[str]) -> DataFrame:
    """Year by level shares in percent (half-even to 2 decimals) of each measure."""
    long = levels.unpivot(["NIVEL_GOBIERNO_NOMBRE", "ANO"], ["MONTO_PIM", "MONTO_RECAUDADO"], "measure", "amount")
    year_total = F.sum("amount").over(Window.partitionBy("ANO", "measure"))
    shares = long.select(
        "ANO", "measure", "NIVEL_GOBIERNO_NOMBRE",
        F.bround(F.try_divide(F.col("amount").cast("double") * 100.0, year_total.cast("double")), 2).alias("share"))
    pivoted = shares.groupBy("ANO", "measure").pivot("NIVEL_GOBIERNO_NOMBRE", list(level_names)).agg(
        F.first("share"))
    return pivoted.select("ANO", "measure",
                          *[F.col(f"`{n}`").alias(n.replace(" ", "_")) for n in level_names])
