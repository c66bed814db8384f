"""Readers for the raw tables as landed, one Parquet dataset per table.

The raw files keep the publishers' row order, and several rules break ties by
that order ("the first row of a key wins").  Spark has no row order, so the
readers expose the order as data: ``table_position`` is the row's 0-based
position in the table, built from each file's row index and the row counts of
the files before it.  Files are taken in path order.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RAW_TABLES = ("revenue_lines", "tax_statistics", "tax_forms", "entity_status", "municipal_census")

POSITION = "table_position"


def _ddl(names: str, kind: str) -> str:
    return ", ".join(f"{n} {kind}" for n in names.split())


# Declared layouts of the fixed-layout raw tables.  Reading with a declared
# schema binds columns by name and skips the footer-reading job Spark runs to
# infer a schema.  The census layout drifts by year, so it is inferred.
RAW_SCHEMAS = {
    "revenue_lines": ", ".join([
        "ANO_DOC int, MES_DOC int",
        _ddl("NIVEL_GOBIERNO NIVEL_GOBIERNO_NOMBRE SECTOR SECTOR_NOMBRE PLIEGO PLIEGO_NOMBRE", "string"),
        "SEC_EJEC bigint",
        _ddl("EJECUTORA EJECUTORA_NOMBRE DEPARTAMENTO_EJECUTORA DEPARTAMENTO_EJECUTORA_NOMBRE "
             "PROVINCIA_EJECUTORA PROVINCIA_EJECUTORA_NOMBRE DISTRITO_EJECUTORA DISTRITO_EJECUTORA_NOMBRE "
             "FUENTE_FINANCIAMIENTO FUENTE_FINANCIAMIENTO_NOMBRE RUBRO RUBRO_NOMBRE TIPO_RECURSO "
             "TIPO_RECURSO_NOMBRE GENERICA GENERICA_NOMBRE SUBGENERICA SUBGENERICA_NOMBRE ESPECIFICA "
             "ESPECIFICA_NOMBRE ESPECIFICA_DET ESPECIFICA_DET_NOMBRE MONTO_PIA MONTO_PIM MONTO_RECAUDADO", "string"),
    ]),
    "tax_statistics": ", ".join([
        "SEC_EJEC bigint",
        _ddl("UBIGEO DEPARTAMENTO DEPARTAMENTO_NOMBRE PROVINCIA PROVINCIA_NOMBRE DISTRITO DISTRITO_NOMBRE "
             "MUNICIPALIDAD_NOMBRE", "string"),
        _ddl("ANO_APLICACION PERIODO ANO_ESTADISTICA MES_ESTADISTICA FORMULARIO_ID", "int"),
        _ddl("MON_EMISIONPREDIAL_AFECTO MON_EMISIONPREDIAL_EXON MON_BASEIMPONIBLE_AFECTO NUM_EMISIONPREDIAL_AFECTO "
             "MON_RECAUDACTUAL_ORDIN MON_RECAUDACTUAL_COAC MON_RECAUDANTER_ORDI MON_RECAUDANTER_COAC "
             "MON_SALDOPREDIAL_ORD MON_SALDOPREDIAL_COAC NUM_CONTRIPREDIO NUM_PREDIOTOTAL FLAG_EMILIQUIDA", "string"),
    ]),
    "tax_forms": ", ".join([
        _ddl("ANO_APLICACION PERIODO FORMULARIO_ID", "int"),
        _ddl("ORDEN_FORMULARIO TITULO SUB_TITULO ABREVIATURA CLASIFICACION TIPO_FORMULARIO ESTADO_REGISTRO",
             "string"),
    ]),
    "entity_status": "SEC_EJEC bigint, ANO_APLICACION int, CLASIFICACION string, TIPO_META int, ESTADO string",
}


def raw_path(raw_dir: str, name: str) -> str:
    """Where a raw table lives inside a landing directory."""
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw table, as stored (declared layout where the layout is fixed)."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(raw_path(raw_dir, name))


def with_table_position(df: DataFrame, name: str = POSITION) -> DataFrame:
    """Add the row's 0-based position in its table (files in path order).

    Each file's row index comes from the Parquet reader; the offset of a file is
    the number of rows in the files before it.  The per-file counts are one row
    per file and are broadcast: Spark takes them to be as large as the table, and
    a join by file would put all rows of a file into one task.  The big table is
    never shuffled, sorted or collected.
    """
    base = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    per_file = base.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).select("_file", F.coalesce("_offset", F.lit(0)).cast("long").alias("_offset"))
    return (
        base.join(F.broadcast(offsets), "_file")
        .withColumn(name, (F.col("_offset") + F.col("_row")).cast("long"))
        .drop("_file", "_row", "_offset")
    )


def with_file_order(df: DataFrame, name: str = POSITION) -> DataFrame:
    """Add a sortable table-order key ``struct(file path, row index)``.

    Cheaper than :func:`with_table_position` (no count pass) and enough for
    tie-breaks, where only the relative order of rows matters.  A frame that
    already carries the column (rows read from CSV, whose reader rebuilds the
    position) is returned as it is.
    """
    if name in df.columns:
        return df
    return df.withColumn(
        name, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )


class RawTables:
    """The five raw tables of one landing directory, each read once per instance."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def revenue_lines(self) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, "revenue_lines")

    @cached_property
    def tax_statistics(self) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, "tax_statistics")

    @cached_property
    def tax_forms(self) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, "tax_forms")

    @cached_property
    def entity_status(self) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, "entity_status")

    @cached_property
    def municipal_census(self) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, "municipal_census")
