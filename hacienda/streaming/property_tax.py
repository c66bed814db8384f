"""Merge new property-tax reporting rounds into the per entity-year table as they land.

The per-amount survivorship of the clean property-tax table is an aggregate of
``max_by`` buffers, which merge associatively.  Run as a streaming aggregate,
Spark keeps those buffers as checkpointed state, so after any batch the row of
an entity-year equals the batch result over every row seen so far, whatever
the batch boundaries.  Rows carry their table position (file path and row
index of the landed chunk), so the tie-breaks match the batch job.

Each batch emits only the entity-years it touched (update mode).  The table is
kept in buckets by entity-year, and a batch rewrites only the buckets it has
rows for, so its cost follows the batch's size and not the table's.  The state
before a batch stays readable, so a retried batch starts from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hacienda.config import DEFAULT_CONFIG, Config
from hacienda.plans.silver import (
    annual_tax_rows,
    attach_class,
    final_property_tax_columns,
    mark_fee_rows,
    resolve_tax_records,
    with_compliance_flags,
)
from hacienda.sources.sinks import BucketedTable
from hacienda.streaming.revenue import AVAILABLE_NOW, read_landed

KEY = ["SEC_EJEC", "ANO_ESTADISTICA"]
#: Buckets of the entity-year table; more suit a table whose sixteenth does not fit a task.
BUCKETS = 16


def resolved_entity_years(tax_statistics: DataFrame, tax_forms: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The surviving amounts and names of each entity-year among the rows of a table or stream."""
    return resolve_tax_records(mark_fee_rows(annual_tax_rows(tax_statistics, config), tax_forms))


def published_records(records: DataFrame, entity_status: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Resolved entity-years with their flags and peer class, in the columns of the clean property-tax table."""
    return final_property_tax_columns(attach_class(with_compliance_flags(records, config), entity_status, config))


def start_property_tax_merge(spark: SparkSession, landing_dir: str, schema: T.StructType, tax_forms: DataFrame,
                             entity_status: DataFrame, table_root: str, checkpoint_dir: str,
                             config: Config = DEFAULT_CONFIG, files_per_batch: int = 1,
                             trigger: dict | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Start merging restated figures into the bucketed table; returns the running query."""
    stream = read_landed(spark, landing_dir, schema, files_per_batch)
    records = resolved_entity_years(stream, tax_forms, config)
    table = BucketedTable(spark, table_root, KEY, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(published_records(batch, entity_status, config), batch_id)

    return (records.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or AVAILABLE_NOW)).start())


def merge_property_tax_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, tax_forms: DataFrame,
                              entity_status: DataFrame, table_root: str, checkpoint_dir: str,
                              config: Config = DEFAULT_CONFIG, files_per_batch: int = 1,
                              buckets: int = BUCKETS) -> DataFrame:
    """Merge restated figures into the entity-year table; return the whole table after the last batch."""
    start_property_tax_merge(spark, landing_dir, schema, tax_forms, entity_status, table_root, checkpoint_dir,
                             config, files_per_batch, buckets=buckets).awaitTermination()
    landed = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(landing_dir)
    records = published_records(resolved_entity_years(landed, tax_forms, config), entity_status, config)
    return BucketedTable(spark, table_root, KEY, buckets).latest(records.schema)
