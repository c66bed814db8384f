"""Streaming revenue: clean lines as extracts land, and keep fiscal autonomy current.

Both jobs read landed revenue files with Structured Streaming (a file source
with a fixed schema) and keep their progress in a checkpoint, so a stopped job
resumes at the first unfinished micro-batch.  Each micro-batch writes to a
folder named after its batch id; re-running a batch after a failure replaces
its own output instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hacienda.plans import gold
from hacienda.plans.silver import SILVER_REVENUE_COLUMNS, clean_revenue_lines
from hacienda.sources.sinks import VersionedTable, write_in_place

AVAILABLE_NOW = {"availableNow": True}

FILE, ROW = "_src_file", "_src_row"
_NEXT_ID = T.StructType([T.StructField("next_id", T.LongType())])


def read_landed(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    """A stream over the files below ``landing_dir``, a bounded number per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(landing_dir))


def file_starts(lines: DataFrame, first_id: int) -> DataFrame:
    """The first row id of each landed file: every file gets as many ids as its last kept row needs.

    One row per file, so a batch's file limit bounds it and it can be broadcast.
    """
    files = lines.groupBy(FILE).agg((F.max(ROW) + 1).alias("_ids"))
    before = Window.orderBy(FILE).rowsBetween(Window.unboundedPreceding, -1)
    return files.select(FILE, "_ids", (F.coalesce(F.sum("_ids").over(before), F.lit(0)) + first_id).alias("_start"))


def with_row_ids(lines: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """Lines with ``ID_INGRESO`` from their place in the landed files, and the id after the last one.

    Ids depend neither on tasks nor on the number of the batch, so a batch that
    is run again gives its lines the same ids.
    """
    starts = file_starts(lines, first_id)
    next_id = starts.agg(F.max(F.col("_start") + F.col("_ids"))).first()[0]
    numbered = lines.join(F.broadcast(starts), FILE).withColumn("ID_INGRESO", F.col("_start") + F.col(ROW))
    return numbered.select(*SILVER_REVENUE_COLUMNS), first_id if next_id is None else next_id


def start_revenue_ingest(spark: SparkSession, landing_dir: str, schema: T.StructType, silver_dir: str,
                         checkpoint_dir: str, files_per_batch: int = 1,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start cleaning landed revenue lines into ``silver_dir``; returns the running query.

    ``trigger`` takes ``DataStreamWriter.trigger`` arguments, for example
    ``{"processingTime": "5 minutes"}`` for a job that keeps running.
    """
    landed = read_landed(spark, landing_dir, schema, files_per_batch).withColumns(
        {FILE: F.col("_metadata.file_path"), ROW: F.col("_metadata.row_index")})
    cleaned = clean_revenue_lines(landed, carried=[FILE, ROW])
    next_ids = VersionedTable(spark, f"{silver_dir}/_next_id")  # Spark skips such folders when it reads the dataset

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first_id = next_ids.read(batch_id - 1, _NEXT_ID).first()[0] if batch_id > 0 else 0
        batch.persist()
        numbered, next_id = with_row_ids(batch, first_id)
        write_in_place(numbered, f"{silver_dir.rstrip('/')}/batch={batch_id}")
        batch.unpersist()
        next_ids.write(spark.range(next_id, next_id + 1).toDF("next_id"), batch_id)

    return (cleaned.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def ingest_revenue_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, silver_dir: str,
                          checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Clean every landed revenue line into the silver dataset; return the dataset.

    A line with a non-numeric amount fails its batch (and the query); the
    batch is retried from the checkpoint when the job is started again.
    """
    start_revenue_ingest(spark, landing_dir, schema, silver_dir, checkpoint_dir, files_per_batch).awaitTermination()
    return spark.read.parquet(silver_dir).select(*SILVER_REVENUE_COLUMNS)


def start_fiscal_autonomy(spark: SparkSession, landing_dir: str, schema: T.StructType, table_dir: str,
                          checkpoint_dir: str, revenue_classes: DataFrame, files_per_batch: int = 1,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the fiscal-autonomy table current; returns the running query.

    Each batch writes a new version of the table below ``table_dir``; readers
    take the latest finished one (:class:`VersionedTable`), so a batch that
    fails leaves the table as it was.
    """
    cleaned = clean_revenue_lines(read_landed(spark, landing_dir, schema, files_per_batch))
    sums = gold.autonomy_sums(cleaned, revenue_classes)
    table = VersionedTable(spark, table_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(gold.autonomy_ratios(batch), batch_id)

    return (sums.writeStream.outputMode("complete").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or AVAILABLE_NOW)).start())


def stream_fiscal_autonomy(spark: SparkSession, landing_dir: str, schema: T.StructType, table_dir: str,
                           checkpoint_dir: str, revenue_classes: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Keep the fiscal-autonomy table equal to the batch table over the lines seen so far.

    The five sums per district-year are streaming state (one small row per
    district-year, checkpointed).  After each batch the complete aggregate is
    turned into ratios and flags and replaces the table, so every group
    touched is recomputed and the final table equals the batch one.
    """
    start_fiscal_autonomy(spark, landing_dir, schema, table_dir, checkpoint_dir, revenue_classes,
                          files_per_batch).awaitTermination()
    return VersionedTable(spark, table_dir).latest()
