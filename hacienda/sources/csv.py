"""Readers for landed CSV extracts.

Publishers change column order and add columns between yearly files, and a
single ``spark.read.csv([a, b])`` binds columns by position.  So every file is
read on its own with its own header, everything as text (no inference: codes
keep their leading zeros and ``NA`` stays text), and the files are stacked by
column name.  Fields may hold quoted commas, doubled quotes and line breaks.
Where no text spans lines, Spark's own reader cuts large files into tasks;
otherwise ``csv_records`` finds the records.

CSV has no row index, so the file order of a row is rebuilt from the file
path, the split it was read in, and its number within the split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hacienda.sources.csv_records import csv_records
from hacienda.sources.tables import POSITION, RAW_SCHEMAS

_FILE, _SPLIT, _SEQ = "_src_file", "_src_split", "_src_seq"


def one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Whether Spark's line-wise CSV reader finds the records of a file: no quoted text in it spans lines.

    Carriage returns and lines of white space alone also speak against it, as that reader ends lines at the former and
    skips the latter.
    """
    line = F.col("value")
    quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
    blank = (line < "!") & line.rlike(r"^[\x00-\x20]+$")
    unfit = (quotes % 2 == 1) | line.contains("\r") | blank
    return not spark.read.option("lineSep", "\n").text(path).agg(F.bool_or(unfit)).first()[0]


def read_csv_file(spark: SparkSession, path: str, sep: str = ",", multiline: bool = True) -> DataFrame:
    """One CSV file with a header, every column as text, with its read order."""
    multiline = multiline and not one_record_per_line(spark, path)
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": str(multiline).lower(), "mode": "FAILFAST",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df = spark.read.options(header=True, encoding="UTF-8", **options).csv(path)
    if multiline:
        records = csv_records(spark, path).where("split > 0 OR number > 0")  # without each file's header
        fields = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(df.columns))])
        parsed = records.select(F.from_csv("text", fields.simpleString()[7:-1].replace(":", " "), options).alias("fields"), "file", "split", "number")
        return parsed.select("fields.*", "file", "split", "number").toDF(*df.columns, _FILE, _SPLIT, _SEQ)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(_FILE),
        F.col("_metadata.file_block_start").alias(_SPLIT),
        F.monotonically_increasing_id().alias(_SEQ),
    )


def read_csv_layouts(spark: SparkSession, paths: Sequence[str], sep: str = ",",
                     multiline: bool = True) -> DataFrame:
    """Stack CSV files by column name; a column a file lacks is NULL for its rows."""
    out = None
    for p in paths:
        df = read_csv_file(spark, p, sep, multiline)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("no CSV files given")
    return out


def with_csv_position(df: DataFrame, name: str = POSITION) -> DataFrame:
    """Replace the read-order columns with the row's 0-based position over all files.

    Files are ordered by path and splits by start offset.  Per split, the row
    count and the first sequence number are aggregated (one row per split), a
    running sum over those rows gives each split's offset, and a broadcast join
    adds ``offset + (sequence - first sequence)`` to every row.
    """
    splits = df.groupBy(_FILE, _SPLIT).agg(F.count(F.lit(1)).alias("_n"), F.min(_SEQ).alias("_first"))
    ordered = Window.orderBy(_FILE, _SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(_FILE, _SPLIT, "_first",
                            F.coalesce(F.sum("_n").over(ordered), F.lit(0)).cast("long").alias("_offset"))
    return (df.join(F.broadcast(offsets), [_FILE, _SPLIT])
            .withColumn(name, (F.col("_offset") + F.col(_SEQ) - F.col("_first")).cast("long"))
            .drop(_FILE, _SPLIT, _SEQ, "_first", "_offset"))


def drop_read_order(df: DataFrame) -> DataFrame:
    return df.drop(_FILE, _SPLIT, _SEQ)


def rows_per_file(df: DataFrame) -> DataFrame:
    """Rows read from each file (the ingest report)."""
    return df.groupBy(F.col(_FILE).alias("file")).agg(F.count(F.lit(1)).alias("rows"))


def landed_file_report(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Data rows and header columns of each landed file, to notice a cut-off or changed extract before its load.

    ``files`` maps the path of a file, or of a folder with its parts, to its
    separator.  A row whose quoted text spans several lines counts once.
    """
    reports = []
    for path, sep in files.items():
        content = read_csv_file(spark, path, sep)
        reports.append(content.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(path.rstrip("/").rsplit("/", 1)[-1]).alias("file"), "rows",
            F.lit(len(drop_read_order(content).columns)).alias("columns")))
    return reduce(DataFrame.unionByName, reports)


REVENUE_CSV_COLUMNS = (
    "ANO_DOC", "MES_DOC", "SEC_EJEC", "NIVEL_GOBIERNO_NOMBRE", "DEPARTAMENTO_EJECUTORA", "PROVINCIA_EJECUTORA",
    "DISTRITO_EJECUTORA", "RUBRO_NOMBRE", "MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO", "ESPECIFICA_DET_NOMBRE",
)


def revenue_from_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Landed revenue extracts: year and month as int (a non-number fails), the rest as text."""
    return typed_revenue_columns(read_csv_layouts(spark, paths))


def typed_revenue_columns(raw: DataFrame) -> DataFrame:
    """The columns of the revenue extracts, NULL where no file has them."""
    typed = {"ANO_DOC": "int", "MES_DOC": "int", "SEC_EJEC": "bigint"}
    return raw.select(*[
        (F.col(c).cast(typed[c]) if c in typed else F.col(c)).alias(c) if c in raw.columns
        else F.lit(None).cast(typed.get(c, "string")).alias(c)
        for c in REVENUE_CSV_COLUMNS
    ])


def ingest_revenue_landing(spark: SparkSession, paths: Sequence[str], folder: str) -> DataFrame:
    """Read the landed revenue extracts, and store the rows read per file as ``rows_per_file.parquet`` in ``folder``."""
    lines = read_csv_layouts(spark, paths)
    rows_per_file(lines).write.parquet(f"{folder.rstrip('/')}/rows_per_file.parquet")
    return typed_revenue_columns(lines)


TAX_CSV_COLUMNS = (
    "SEC_EJEC", "UBIGEO", "ANO_APLICACION", "PERIODO", "ANO_ESTADISTICA", "MES_ESTADISTICA", "FORMULARIO_ID",
    "MUNICIPALIDAD_NOMBRE", "MON_EMISIONPREDIAL_AFECTO", "MON_EMISIONPREDIAL_EXON", "MON_BASEIMPONIBLE_AFECTO",
    "MON_RECAUDACTUAL_ORDIN", "MON_RECAUDACTUAL_COAC", "MON_RECAUDANTER_ORDI", "MON_RECAUDANTER_COAC",
    "MON_SALDOPREDIAL_ORD", "MON_SALDOPREDIAL_COAC",
)
TAX_INT_COLUMNS = ("ANO_APLICACION", "PERIODO", "ANO_ESTADISTICA", "MES_ESTADISTICA", "FORMULARIO_ID")


def tax_statistics_from_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Landed property-tax statistics in file order, codes and amount text kept verbatim."""
    raw = with_csv_position(read_csv_layouts(spark, paths))
    cols = [F.col("SEC_EJEC").cast("bigint").alias("SEC_EJEC")]
    for c in TAX_CSV_COLUMNS[1:]:
        cols.append(F.col(c).cast("int").alias(c) if c in TAX_INT_COLUMNS else F.col(c))
    return raw.select(*cols, F.col(POSITION).alias("row_position"))


def keyed_lookup_from_csv(spark: SparkSession, paths: Sequence[str], types: dict[str, str]) -> DataFrame:
    """The form catalogue or the entity state, typed, with file position for first-row rules."""
    raw = with_csv_position(read_csv_layouts(spark, paths))
    return raw.select(*[(F.col(c).cast(types[c]) if c in types else F.col(c)).alias(c)
                        for c in raw.columns if c != POSITION], POSITION)


def ingest_tax_landing(spark: SparkSession, files: dict[str, str], folder: str) -> DataFrame:
    """Read the landed property-tax statistics and the two lookups that their clean-up needs.

    ``files`` maps ``tax_statistics``, ``tax_forms`` and ``entity_status`` to
    their CSV paths.  The lookups are stored as Parquet tables of the same names
    in ``folder``, with each row's file position; the statistics are returned.
    """
    for name in ("tax_forms", "entity_status"):
        fields = T.StructType.fromDDL(RAW_SCHEMAS[name]).fields
        types = {f.name: f.dataType.simpleString() for f in fields if not isinstance(f.dataType, T.StringType)}
        keyed_lookup_from_csv(spark, [files[name]], types).write.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return tax_statistics_from_csv(spark, [files["tax_statistics"]])


def census_from_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Census files: ``;`` separated, UTF-8 with a byte-order mark, layouts aligned by name."""
    raw = drop_read_order(read_csv_layouts(spark, paths, sep=";"))
    renamed = raw.toDF(*[c.lstrip("\ufeff").upper() for c in raw.columns])
    if "AÑO" in renamed.columns:
        renamed = renamed.withColumnRenamed("AÑO", "ANO")
    return renamed
