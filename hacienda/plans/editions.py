"""Take in a yearly revenue extract that was published anew, without touching the other years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hacienda.config import DEFAULT_CONFIG, Config
from hacienda.functions.columns import assert_rows
from hacienda.plans import gold
from hacienda.plans.audits import REVENUE_REQUIRED, TABLE_KEYS
from hacienda.plans.refresh import table_path
from hacienda.plans.silver import SILVER_REVENUE_COLUMNS, clean_revenue_lines
from hacienda.sources.sinks import current_folder, publish_table, replace_partition
from hacienda.streaming.revenue import FILE, ROW, with_row_ids


def monthly_collections(lines: DataFrame, label: str) -> DataFrame:
    """Clean lines and their exact collected sum per month."""
    return lines.groupBy("MES_DOC").agg(F.count(F.lit(1)).alias(f"rows_{label}"),
                                        F.sum("MONTO_RECAUDADO").cast("decimal(38,2)").alias(f"collected_{label}"))


def update_revenue_year(spark: SparkSession, edition: DataFrame, year: int, warehouse_dir: str,
                        config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Replace one year of the written revenue lines and autonomy figures; report each month before and after.

    ``edition`` holds the raw lines of that year alone, read from files; a line
    of another year fails the update.  The clean lines are stored by year, so
    only that year's folder is written; row ids go on after those of the other
    years.  Running the update again, also after a stop between the two tables,
    gives the same tables.
    """
    revenue_path = current_folder(spark, table_path(warehouse_dir.rstrip("/"), "silver", "silver_revenue"))
    autonomy_path = table_path(warehouse_dir.rstrip("/"), "gold", "fiscal_autonomy")

    def stored() -> DataFrame:
        return spark.read.parquet(revenue_path).select(*SILVER_REVENUE_COLUMNS)

    this_year = F.col("ANO_DOC") == year
    months = monthly_collections(stored().where(this_year), "before")
    before = spark.createDataFrame(months.collect(), months.schema)  # one row per month, read before its files are replaced

    landed = edition.withColumns({FILE: F.col("_metadata.file_path"), ROW: F.col("_metadata.row_index")})
    cleaned = assert_rows(clean_revenue_lines(landed, carried=[FILE, ROW]), ~this_year,
                          f"silver_revenue: the edition of {year} holds lines of another year")
    last_id = stored().where(~this_year).agg(F.max("ID_INGRESO")).first()[0]
    numbered, _ = with_row_ids(cleaned, 0 if last_id is None else last_id + 1)
    replace_partition(numbered.drop("ANO_DOC"), f"{revenue_path}/ANO_DOC={year}", "silver_revenue",
                      required=[c for c in REVENUE_REQUIRED if c != "ANO_DOC"], sort_within=["UBIGEO"])

    updated = stored().where(this_year)
    figures = gold.fiscal_autonomy(updated, gold.dim_revenue_class(spark, config))
    others = spark.read.parquet(current_folder(spark, autonomy_path)).where(F.col("ANO") != year)
    publish_table(others.select(*figures.columns).unionByName(figures), autonomy_path, "fiscal_autonomy",
                  key=TABLE_KEYS["fiscal_autonomy"])

    both = before.join(monthly_collections(updated, "after"), "MES_DOC", "full")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "rows_after")]
    sums = [F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("collected_before", "collected_after")]
    return both.select(F.lit(year).cast("int").alias("ANO_DOC"), "MES_DOC", *counts, *sums)
