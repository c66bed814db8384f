"""Rebuild every clean and analytic table from the raw tables, in dependency order.

Each table is built from the *written* versions of the tables it depends on,
which cuts the lineage at every layer (a lost executor only recomputes from
the last written table).  A run reads its own output, and no load changes files
that another one has written, so loads and reports may run side by side.  Before replacing a table its key constraints are checked; a
violation stops the run with the table's name, leaving the tables written
before it in place.  Every build is deterministic, so running the refresh
twice, or again after a stop, writes the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hacienda.config import DEFAULT_CONFIG, Config
from hacienda.plans import audits, gold, silver
from hacienda.plans.audits import REVENUE_REQUIRED, TABLE_KEYS
from hacienda.sources.sinks import publish_table, warehouse_root
from hacienda.sources.tables import RawTables


@dataclass(frozen=True)
class Written:
    name: str
    namespace: str
    path: str
    rows: int


def table_path(root: str, namespace: str, name: str) -> str:
    return f"{root}/{namespace}/{name}"


def register(spark: SparkSession, namespace: str, name: str, folder: str) -> None:
    """Let ``namespace.name`` read the written files, in one step for other sessions of the same catalog.

    The name is a view, which can be pointed elsewhere while it is in use.  A table that owns its files is never dropped.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        kind = spark.catalog.getTable(f"{namespace}.{name}").tableType
        if kind == "MANAGED":
            raise RuntimeError(f"{namespace}.{name} is a managed table, whose files would be lost; move it away first")
        if kind == "EXTERNAL":
            spark.sql(f"DROP TABLE {namespace}.{name}")
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT * FROM parquet.`{folder}`")


class Load:
    """One run's tables: each is written, checked, made current, registered and then read back."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.written: list[Written] = []

    def write(self, namespace: str, name: str, df: DataFrame, partition_by=(), sort_within=()) -> DataFrame:
        path = table_path(self.root, namespace, name)
        folder, rows = publish_table(df, path, name, key=TABLE_KEYS.get(name, ()),
                                     required=REVENUE_REQUIRED if name == "silver_revenue" else (),
                                     partition_by=partition_by, sort_within=sort_within)
        register(self.spark, namespace, name, folder)
        self.written.append(Written(name, namespace, folder, rows))
        return self.spark.read.parquet(folder).select(*df.columns)

    def clean_layer(self, raw: RawTables, config: Config) -> tuple[DataFrame, DataFrame, DataFrame]:
        revenue = self.write("silver", "silver_revenue", silver.silver_revenue(raw.revenue_lines), ["ANO_DOC"], ["UBIGEO"])
        tax = self.write("silver", "silver_property_tax",
                         silver.silver_property_tax(raw.tax_statistics, raw.tax_forms, raw.entity_status, config))
        return revenue, tax, self.write("silver", "silver_census", silver.silver_census(raw.municipal_census))


def quality_figures(raw: RawTables, revenue: DataFrame, tax: DataFrame, census: DataFrame, config: Config) -> DataFrame:
    """The figures of all quality reports as rows of (report, source, item, value)."""
    fee_marked = silver.mark_fee_rows(silver.annual_tax_rows(raw.tax_statistics, config), raw.tax_forms)
    codes = audits.key_format_check({"silver_revenue": revenue, "silver_property_tax": tax, "silver_census": census})
    reports = [
        ("key_format_check", codes.unpivot(["source"], codes.columns[1:], "item", "value"), "source", "item", "value"),
        ("null_count_report", audits.null_count_report(revenue, tax, census), "source", "column_name", "null_count"),
        ("rows_per_year", audits.rows_per_year(revenue, tax, census), "source", "CAST(year AS STRING)", "rows"),
        ("predicate_rate_report", audits.predicate_rate_report(revenue, tax, fee_marked, census), "source", "check", "matches"),
        ("value_domain_check", audits.value_domain_check(raw.revenue_lines, revenue), "source",
         "column_name || '=' || value", "rows"),
        ("class_fallback_breakdown", audits.class_fallback_breakdown(tax), "'silver_property_tax'", "outcome", "rows"),
        ("count_tied_groups", audits.count_tied_groups(raw.tax_statistics, raw.tax_forms, config),
         "'silver_property_tax'", "amount_column", "tied_groups"),
        ("row_funnel", audits.row_funnel(raw.revenue_lines, revenue, raw.tax_statistics, tax, config), "job", "stage", "rows"),
        ("duplicate_rows", audits.duplicate_rows(revenue).groupBy().count(), "'silver_revenue'", "'rows'", "count"),
    ]
    parts = [df.selectExpr(f"'{report}' AS report", f"{source} AS source", f"{item} AS item", f"CAST({value} AS BIGINT) AS value")
             for report, df, source, item, value in reports]
    return reduce(DataFrame.unionByName, parts)


def load_quality_report(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None,
                        config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Write the three clean tables and then their quality figures, which are returned.

    Figures are read from the written tables.  They only report: no row is
    changed or left out because of them.
    """
    load, raw = Load(spark, warehouse_dir or warehouse_root(spark)), RawTables(spark, raw_dir)
    return load.write("silver", "load_quality_report", quality_figures(raw, *load.clean_layer(raw, config), config))


def full_refresh(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None,
                 config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Write all eleven tables, then the load's quality figures; return one row per table with the rows written."""
    load, raw = Load(spark, warehouse_dir or warehouse_root(spark)), RawTables(spark, raw_dir)
    write = load.write
    revenue, tax, census = load.clean_layer(raw, config)
    classes = write("gold", "dim_revenue_class", gold.dim_revenue_class(spark, config))
    location = write("gold", "dim_location", gold.dim_location(revenue, config))
    autonomy = write("gold", "fiscal_autonomy", gold.fiscal_autonomy(revenue, classes))
    write("gold", "territorial_distribution", gold.territorial_distribution(revenue, location))
    write("gold", "level_distribution", gold.level_distribution(raw.revenue_lines))
    compliance = write("gold", "tax_compliance", gold.tax_compliance(tax, config))
    write("gold", "revenue_potential", gold.revenue_potential(compliance, config))
    write("gold", "municipal_structure", gold.municipal_structure(census, tax, autonomy))
    tables = [(w.name, w.rows) for w in load.written]
    write("silver", "load_quality_report", quality_figures(raw, revenue, tax, census, config))
    return spark.createDataFrame(tables, "table_name string, row_count bigint")
