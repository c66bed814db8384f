"""Clean (silver) layer: revenue lines, property-tax records and the census.

Each builder is a pure function of raw DataFrames.  Revenue cleaning is a
narrow, shuffle-free map; the property-tax record needs one aggregate per
entity-year plus two small joins; the census is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hacienda.config import (
    CENSUS_CADASTRE_COLUMN,
    CENSUS_COUNT_COLUMNS,
    CENSUS_IDENTITY_COLUMNS,
    CENSUS_INSTRUMENT_PREFIX,
    CENSUS_TAX_OFFICE_COLUMN,
    DEFAULT_CONFIG,
    FEE_FORM_MARKER,
    LEVEL_NATIONAL,
    TAX_AMOUNT_COLUMNS,
    TAX_IDENTITY_COLUMNS,
    Config,
)
from hacienda.functions.columns import (
    assert_rows,
    concat_key,
    contains_ignore_case,
    flag,
    int_lenient,
    money_lenient,
    money_strict,
    safe_ratio,
)
from hacienda.operators.resolve import asof_forward, dedup_keep_first, latest_non_null, latest_nonzero
from hacienda.sources.tables import POSITION, with_file_order

REVENUE_AMOUNTS = ("MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO")
REVENUE_PLACE_NAMES = (
    "DEPARTAMENTO_EJECUTORA_NOMBRE",
    "PROVINCIA_EJECUTORA_NOMBRE",
    "DISTRITO_EJECUTORA_NOMBRE",
)
SILVER_REVENUE_COLUMNS = (
    "ID_INGRESO", "ANO_DOC", "MES_DOC", "UBIGEO", *REVENUE_PLACE_NAMES,
    "NIVEL_GOBIERNO_NOMBRE", "RUBRO_NOMBRE", *REVENUE_AMOUNTS,
)


# ---------------------------------------------------------------- revenue

def not_equal_keep_null(c: str, value) -> F.Column:
    """Row filter that drops ``c == value`` but keeps NULL ``c``."""
    return ~F.col(c).eqNullSafe(F.lit(value))


def has_movement(amounts=REVENUE_AMOUNTS) -> F.Column:
    """False only when every amount is exactly 0; a NULL amount keeps the row."""
    all_zero = None
    for a in amounts:
        z = F.col(a).eqNullSafe(F.lit(0))
        all_zero = z if all_zero is None else (all_zero & z)
    return ~all_zero


def typed_revenue(revenue_lines: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Raw revenue with the district code built and year, month and amounts typed.

    A NULL or non-numeric year, month or amount fails the job.  ``carried``
    columns are passed on as they are.
    """
    dated = assert_rows(revenue_lines, F.col("ANO_DOC").isNull() | F.col("MES_DOC").isNull(),
                        "revenue line without year or month")
    return dated.select(
        F.col("ANO_DOC").cast("int").alias("ANO_DOC"),
        F.col("MES_DOC").cast("int").alias("MES_DOC"),
        concat_key("DEPARTAMENTO_EJECUTORA", "PROVINCIA_EJECUTORA", "DISTRITO_EJECUTORA").alias("UBIGEO"),
        *REVENUE_PLACE_NAMES,
        "NIVEL_GOBIERNO_NOMBRE",
        "RUBRO_NOMBRE",
        *[money_strict(a).alias(a) for a in REVENUE_AMOUNTS],
        *carried,
    )


def clean_revenue_lines(revenue_lines: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Revenue lines without the national level and without all-zero lines, typed.

    Row-local only, so it serves a batch table and a stream alike.
    """
    typed = typed_revenue(revenue_lines, carried)
    kept = typed.where(not_equal_keep_null("NIVEL_GOBIERNO_NOMBRE", LEVEL_NATIONAL)).where(has_movement())
    return kept.select(*SILVER_REVENUE_COLUMNS[1:], *carried)


def silver_revenue(revenue_lines: DataFrame) -> DataFrame:
    """Clean revenue lines.

    Drops the national level (a NULL level stays) and lines whose three amounts
    are all 0, keeps repeated lines (they are distinct budget lines), and adds a
    unique ``ID_INGRESO``.  No shuffle: every step is row-local.
    """
    clean = clean_revenue_lines(revenue_lines)
    return clean.select(F.monotonically_increasing_id().alias("ID_INGRESO"), *SILVER_REVENUE_COLUMNS[1:])


# ---------------------------------------------------------- property tax

def annual_tax_rows(tax_statistics: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Annual-total rows of the study years, amounts parsed leniently, with table order."""
    ordered = with_file_order(tax_statistics)
    return ordered.where(
        (F.col("MES_ESTADISTICA") == config.annual_month)
        & F.col("ANO_ESTADISTICA").isin(*config.study_years)
    ).select(
        "SEC_EJEC", "ANO_APLICACION", "PERIODO", "ANO_ESTADISTICA", "FORMULARIO_ID",
        *TAX_IDENTITY_COLUMNS,
        *[money_lenient(a).alias(a) for a in TAX_AMOUNT_COLUMNS],
        POSITION,
    )


def fee_forms(tax_forms: DataFrame) -> DataFrame:
    """Per (round, form): whether its first catalogue row is titled as a fee form."""
    first = dedup_keep_first(
        with_file_order(tax_forms),
        ["ANO_APLICACION", "PERIODO", "FORMULARIO_ID"],
        [POSITION],
        ["TITULO"],
    )
    return first.select(
        "ANO_APLICACION", "PERIODO", "FORMULARIO_ID",
        contains_ignore_case("TITULO", FEE_FORM_MARKER).alias("ES_ARBITRIO"),
    )


def mark_fee_rows(rows: DataFrame, tax_forms: DataFrame) -> DataFrame:
    """Left-join the fee marker; rows of uncatalogued forms are not fee rows."""
    return rows.join(fee_forms(tax_forms), ["ANO_APLICACION", "PERIODO", "FORMULARIO_ID"], "left").withColumn(
        "ES_ARBITRIO", flag(F.col("ES_ARBITRIO"))
    )


def candidate_order() -> list:
    """Ordering of amount candidates: latest round, then non-fee, then table order."""
    return [F.col("ANO_APLICACION"), F.col("PERIODO"), ~F.col("ES_ARBITRIO"), F.col(POSITION)]


def identity_order() -> list:
    """Ordering of identity values: latest round, then table order (no fee priority)."""
    return [F.col("ANO_APLICACION"), F.col("PERIODO"), F.col(POSITION)]


def entity_classes(entity_status: DataFrame) -> DataFrame:
    """First row of each (entity, reporting year), NULL classes dropped afterwards."""
    first = dedup_keep_first(
        with_file_order(entity_status),
        ["SEC_EJEC", "ANO_APLICACION"],
        [POSITION],
        ["CLASIFICACION", "TIPO_META"],
    )
    return first.where(F.col("CLASIFICACION").isNotNull())


def resolve_tax_records(marked: DataFrame) -> DataFrame:
    """One row per (SEC_EJEC, ANO_ESTADISTICA): per-amount survivorship.

    Each amount independently takes its latest non-zero value (never a sum);
    amounts never reported become 0.  Identity columns take their last non-NULL
    value in round order.
    """
    aggs = [F.coalesce(latest_nonzero(a, candidate_order()), F.lit(0).cast("decimal(18,2)")).alias(a)
            for a in TAX_AMOUNT_COLUMNS]
    ids = [latest_non_null(c, identity_order()).alias(c) for c in TAX_IDENTITY_COLUMNS]
    return marked.groupBy("SEC_EJEC", "ANO_ESTADISTICA").agg(*ids, *aggs)


def with_compliance_flags(df: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Compliance ratio (NULL for zero issuance), atypical-ratio and low-issuance flags."""
    issued = F.col("MON_EMISIONPREDIAL_AFECTO")
    ratio = safe_ratio(F.col("MON_RECAUDACTUAL_ORDIN") + F.col("MON_RECAUDACTUAL_COAC"), issued)
    return df.withColumn("CUMPLIMIENTO_META_PREDIAL", ratio).withColumns({
        "FLAG_CUMPLIMIENTO_ATIPICO": flag(F.col("CUMPLIMIENTO_META_PREDIAL") > config.atypical_compliance_ratio),
        "FLAG_EMISION_SOSPECHOSA": flag((issued > 0) & (issued < config.low_issuance_limit)),
    })


SILVER_PROPERTY_TAX_COLUMNS = (
    "ANO_ESTADISTICA", "SEC_EJEC", *TAX_IDENTITY_COLUMNS, *TAX_AMOUNT_COLUMNS,
    "CUMPLIMIENTO_META_PREDIAL", "FLAG_CUMPLIMIENTO_ATIPICO", "FLAG_EMISION_SOSPECHOSA",
    "CLASIFICACION", "TIPO_META", "ANO_CLASIFICACION",
)


def attach_class(records: DataFrame, entity_status: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Forward as-of lookup of the peer class: year Y, else Y+1, else Y+2."""
    return asof_forward(
        records,
        entity_classes(entity_status),
        keys=["SEC_EJEC"],
        fact_period="ANO_ESTADISTICA",
        lookup_period="ANO_APLICACION",
        payload=["CLASIFICACION", "TIPO_META"],
        tolerance=config.class_lookahead_years,
        matched_period="ANO_CLASIFICACION",
    )


def final_property_tax_columns(classified: DataFrame) -> DataFrame:
    """The published column order and types of the clean property-tax table."""
    return classified.select(
        F.col("ANO_ESTADISTICA").cast("int").alias("ANO_ESTADISTICA"),
        F.col("SEC_EJEC").cast("string").alias("SEC_EJEC"),
        *SILVER_PROPERTY_TAX_COLUMNS[2:-3],
        "CLASIFICACION",
        F.col("TIPO_META").cast("int").alias("TIPO_META"),
        F.col("ANO_CLASIFICACION").cast("int").alias("ANO_CLASIFICACION"),
    )


def silver_property_tax(tax_statistics: DataFrame, tax_forms: DataFrame, entity_status: DataFrame,
                        config: Config = DEFAULT_CONFIG) -> DataFrame:
    """One property-tax record per local government and statistic year."""
    marked = mark_fee_rows(annual_tax_rows(tax_statistics, config), tax_forms)
    records = with_compliance_flags(resolve_tax_records(marked), config)
    return final_property_tax_columns(attach_class(records, entity_status, config))


# ----------------------------------------------------------------- census

def census_instrument_columns(columns) -> list[str]:
    """Every column whose name starts with the instrument prefix, sorted as text."""
    return sorted(c for c in columns if c.upper().startswith(CENSUS_INSTRUMENT_PREFIX))


def silver_census(municipal_census: DataFrame) -> DataFrame:
    """Narrowed, typed census: identity, head counts, instruments, tax office, cadastre.

    Column names are upper-cased once here.  Head counts are typed leniently
    (blank, ``NA`` and junk become NULL); answers stay text.
    """
    upper = municipal_census.toDF(*[c.upper() for c in municipal_census.columns])
    present = set(upper.columns)
    instruments = census_instrument_columns(upper.columns)

    def text(c):
        return (F.col(c) if c in present else F.lit(None)).cast("string").alias(c)

    counts = [int_lenient(F.col(c) if c in present else F.lit(None).cast("string")).alias(c)
              for c in CENSUS_COUNT_COLUMNS]
    typed = upper.select(
        F.col("ANO").cast("int").alias("ANO"),
        *[text(c) for c in CENSUS_IDENTITY_COLUMNS[1:]],
        *counts,
        *[text(c) for c in instruments],
        text(CENSUS_TAX_OFFICE_COLUMN),
        text(CENSUS_CADASTRE_COLUMN),
    )
    return typed.withColumn(
        "PCT_PERSONAL_NOMBRADO", safe_ratio(F.col("P19D_NM") + F.col("P19D_NH"), F.col("P19D_T"))
    )
