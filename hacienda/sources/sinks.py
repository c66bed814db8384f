"""Where tables go: Parquet datasets, versioned upsert tables and JDBC databases.

Paths always come from the caller or from the session (``spark.checkpoint.dir``
for state, ``spark.sql.warehouse.dir`` for tables), never from a machine-local
temporary folder, so every executor of a cluster sees the same files.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hacienda.functions.columns import nonfinite_to_null
from hacienda.sources.tables import POSITION, with_table_position


class ConstraintViolation(RuntimeError):
    """A table failed its key or NULL checks; it was not written."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and streaming state."""
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return configured.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where the refresh writes its tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_folder(root: str, label: str) -> str:
    """A new, unique folder name under ``root`` for one run."""
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def count_violations(df: DataFrame, key: Sequence[str], required: Sequence[str] = ()) -> dict[str, int]:
    """Repeated keys, NULL keys and NULLs in required columns, in one aggregate."""
    any_null_key = F.lit(False)
    for k in key:
        any_null_key = any_null_key | F.col(k).isNull()
    any_null_req = F.lit(False)
    for c in required:
        any_null_req = any_null_req | F.col(c).isNull()
    if key:
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null_key).alias("_nk"),
                                       F.count_if(any_null_req).alias("_nr"))
        row = per_key.agg(F.count_if(F.col("_n") > 1).alias("repeated_key"),
                          F.coalesce(F.sum(F.when(F.col("_nk"), F.col("_n"))), F.lit(0)).alias("null_key"),
                          F.coalesce(F.sum("_nr"), F.lit(0)).alias("null_required")).first()
    else:
        row = df.agg(F.lit(0).alias("repeated_key"), F.lit(0).alias("null_key"),
                     F.count_if(any_null_req).alias("null_required")).first()
    return {k: int(row[k]) for k in ("repeated_key", "null_key", "null_required")}


def replace_folder(spark: SparkSession, new: str, path: str) -> None:
    """Put the finished dataset ``new`` in the place of ``path``; the data that was there moves to a hidden ``.replaced-`` folder beside it."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source, target, old = (jvm.org.apache.hadoop.fs.Path(p) for p in (new, path, fresh_folder(path.rsplit("/", 1)[0], f".{path.rsplit('/', 1)[1]}.replaced")))
    files = target.getFileSystem(conf)
    had_data = files.exists(target)
    if had_data and not files.rename(target, old):
        raise OSError(f"cannot move {path} aside; it is unchanged")
    if not files.rename(source, target):
        if had_data:
            files.rename(old, target)
        raise OSError(f"cannot move {new} to {path}")
    spark.catalog.refreshByPath(path)


def write_in_place(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a dataset to a new folder, then put it in the place of ``path``."""
    root, label = path.rsplit("/", 1)
    new = fresh_folder(root, f".{label}")
    df.write.partitionBy(*partition_by).parquet(new)
    replace_folder(df.sparkSession, new, path)


#: Where a table's folder notes its finished loads: one empty file each, named after its turn and its data's folder.
LOADS = "_loads"


class Published(NamedTuple):
    """Where a load's data are, and how many rows they hold."""

    folder: str
    rows: int


def _file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as that file system takes it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def finished_loads(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Turn and data folder of each finished load of the table at ``path``, in order."""
    files, notes = _file_system(spark, f"{path}/{LOADS}")
    if not files.exists(notes):
        return []
    names = [status.getPath().getName() for status in files.listStatus(notes)]
    loads = [name.split(".", 1) for name in names if name[:1].isdigit()]
    return sorted((int(turn), f"{path}/{folder}") for turn, folder in loads)


def current_folder(spark: SparkSession, path: str) -> str:
    """The data of the newest finished load of a published table; they never change, whatever is loaded later."""
    loads = finished_loads(spark, path.rstrip("/"))
    if not loads:
        raise FileNotFoundError(f"{path} holds no finished load")
    return loads[-1][1]


def outdated_folders(spark: SparkSession, path: str, hours: float = 24) -> list[str]:
    """Data folders that a published table no longer needs and that are older than ``hours``.

    These are replaced loads and loads that were stopped.  A reader may still use a replaced load for as long as it
    runs, so choose more hours than the longest job takes, and then delete the folders.
    """
    path = path.rstrip("/")
    files, root = _file_system(spark, path)
    before, current = (time.time() - hours * 3600) * 1000, current_folder(spark, path)
    found = [(status.getModificationTime(), f"{path}/{status.getPath().getName()}") for status in files.listStatus(root)]
    return sorted(folder for changed, folder in found if folder not in (current, f"{path}/{LOADS}") and changed <= before)


def _write_checked(df: DataFrame, folder: str, name: str, key: Sequence[str], required: Sequence[str],
                   partition_by: Sequence[str], sort_within: Sequence[str]) -> int:
    """Write a table to a new folder and check it there; a table that fails is removed again.  Returns its rows."""
    spark = df.sparkSession
    out = df.sortWithinPartitions(*partition_by, *sort_within) if sort_within else df
    writer = out.write.partitionBy(*partition_by) if partition_by else out.write
    try:
        writer.parquet(folder)
    except Exception as exc:
        remove_own_folder(spark, folder)
        raise RuntimeError(f"{name}: the load failed and the table was not replaced: {exc}") from exc
    written = spark.read.schema(df.schema).parquet(folder)
    bad = {k: v for k, v in count_violations(written, key, required).items() if v} if key or required else {}
    if bad:
        remove_own_folder(spark, folder)
        raise ConstraintViolation(f"{name}: constraint violations {bad}; table not replaced")
    return written.count()


def publish_table(df: DataFrame, path: str, name: str, key: Sequence[str] = (), required: Sequence[str] = (),
                  partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()) -> Published:
    """Write a table to a new folder below ``path``, check it there, and make it the table's current version.

    The switch creates one empty file.  Until then the former version is current, and its files stay as they are
    afterwards, so any number of readers and loads may run at once, in any session: a reader goes on with the
    version that it began with, and the load that ends last is current.  A load that stops or fails changes nothing;
    every error names the table.  The table is computed once: keys, required columns and the row count are read from
    the written files.  ``sort_within`` orders rows inside each task's files (no shuffle), which tightens Parquet
    min/max statistics on those columns for later filters.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    folder = fresh_folder(path, "_data")
    rows = _write_checked(df, folder, name, key, required, partition_by, sort_within)
    turn = max((turn for turn, _ in finished_loads(spark, path)), default=0) + 1
    files, note = _file_system(spark, f"{path}/{LOADS}/{turn:09d}.{folder.rsplit('/', 1)[1]}")
    files.create(note, False).close()
    return Published(folder, rows)


def replace_partition(df: DataFrame, path: str, name: str, required: Sequence[str] = (),
                      sort_within: Sequence[str] = ()) -> None:
    """Write and check one partition's rows, then put them in the place of its folder within a table's data."""
    new = fresh_folder(path.rsplit("/", 1)[0], f".{path.rsplit('/', 1)[1]}")
    _write_checked(df, new, name, (), required, (), sort_within)
    replace_folder(df.sparkSession, new, path)


class VersionedTable:
    """A table kept as numbered, immutable versions under one root.

    Writing version ``n`` never touches version ``n - 1``, so a writer can read
    the previous version while producing the next, and re-running a version
    (after a restart) puts the same content in the place of its folder.  A writer
    removes each version that it wrote itself once two newer ones are complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.own: list[int] = []

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def read(self, version: int, schema: T.StructType) -> DataFrame:
        """One version; a missing one is an error, never an empty table."""
        return self.spark.read.schema(schema).parquet(self.path(version))

    def write(self, df: DataFrame, version: int) -> None:
        write_in_place(df, self.path(version))
        for old in [v for v in self.own if v < version - 1]:
            files, folder = self._files(self.path(old))
            files.delete(folder, True)
            self.own.remove(old)
        if version not in self.own:
            self.own.append(version)

    def _files(self, path: str):
        return _file_system(self.spark, path)

    def latest(self) -> DataFrame:
        """The newest complete version, found by folder names alone."""
        files, root = self._files(self.root)
        names = [status.getPath().getName() for status in files.listStatus(root)]
        versions = sorted((int(n.split("=")[1]) for n in names if n.startswith("version=")), reverse=True)
        for version in versions:
            if files.exists(self._files(f"{self.path(version)}/_SUCCESS")[1]):
                return self.spark.read.parquet(self.path(version))
        raise FileNotFoundError(f"{self.root} has no complete version")


def upsert(previous: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``previous`` whose key is not updated, plus all ``updates``; a NULL in a key equals a NULL."""
    updated = updates.select(*[F.col(k).alias(f"_updated_{k}") for k in key])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_updated_{k}")) for k in key])
    kept = previous.join(updated, same, "left_anti")
    return kept.unionByName(updates).select(*previous.columns)


class BucketedTable:
    """A keyed table in a fixed number of buckets; a batch rewrites only the buckets that hold its keys.

    Each batch writes to a folder of its own, and a bucket's rows are those of the newest finished batch that wrote
    it.  So the batch before stays whole while the next one is written, and a batch that is sent again replaces its own
    folder and nothing else.  Keys are unique, so buckets are about equally large; choose ``buckets`` so that one
    fits a task.  The number is part of the path: a table opened with another one is a different, empty table.
    A writer removes the bucket folders that it wrote itself once two newer batches are finished without them.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], buckets: int = 64):
        self.spark, self.key, self.buckets = spark, list(key), buckets
        self.root = f"{root.rstrip('/')}/buckets-{buckets}"
        self.own: set[str] = set()

    def path(self, batch: int) -> str:
        return f"{self.root}/batch={batch}"

    def _found(self, pattern: str) -> list[str]:
        files, path = _file_system(self.spark, f"{self.root}/{pattern}")
        return [status.getPath().toString() for status in files.globStatus(path) or []]

    def finished(self) -> list[int]:
        """Numbers of the finished batches, in order."""
        return sorted(int(path.split("/batch=")[1].split("/")[0]) for path in self._found("batch=*/_SUCCESS"))

    def folders(self, batch: int) -> dict[int, str]:
        """Where each bucket's rows are after ``batch``; buckets that are still empty have no folder."""
        finished = set(self.finished())
        if batch not in finished:
            raise FileNotFoundError(f"{self.path(batch)} is not finished")
        written = []
        for path in self._found("batch=*/_bucket=*"):
            number, bucket = path.split("/batch=")[1].split("/_bucket=")
            if int(number) <= batch and int(number) in finished:
                written.append((int(number), int(bucket), path))
        return {bucket: path for _, bucket, path in sorted(written)}

    def _read(self, paths: Sequence[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, batch: int, schema: T.StructType) -> DataFrame:
        """The whole table as it was after ``batch``."""
        return self._read(list(self.folders(batch).values()), schema)

    def latest(self, schema: T.StructType) -> DataFrame:
        """The whole table after the newest finished batch."""
        finished = self.finished()
        if not finished:
            raise FileNotFoundError(f"{self.root} has no finished batch")
        return self.read(finished[-1], schema)

    def merge(self, updates: DataFrame, batch: int) -> None:
        """Insert or replace the rows of ``updates``, which hold each key once, as batch number ``batch`` (from 0)."""
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        updates = updates.persist()  # a stream's batch would otherwise run once for each use
        try:
            before = self.folders(batch - 1) if batch > 0 else {}
            touched = {row[0] for row in updates.select(bucket).distinct().collect()}  # at most ``buckets`` numbers
            previous = self._read([path for number, path in before.items() if number in touched], updates.schema)
            merged = upsert(previous, updates, self.key).withColumn("_bucket", bucket)
            write_in_place(merged.repartition("_bucket"), self.path(batch), ["_bucket"])
        finally:
            updates.unpersist()
        self._remove_replaced(batch, set(before.values()))

    def _remove_replaced(self, batch: int, before: set[str]) -> None:
        """Delete own bucket folders that neither this batch nor the one before it reads."""
        needed = before | set(self.folders(batch).values())
        for path in self.own - needed:
            files, folder = _file_system(self.spark, path)
            files.delete(folder, True)
        self.own = (self.own & needed) | set(self._found(f"batch={batch}/_bucket=*"))


def jdbc_execute(spark: SparkSession, url: str, statements: Sequence[str],
                 properties: dict[str, str] | None = None, unless_table: str | None = None) -> None:
    """Run statements on the database, all or none of them; no data pass through the driver.

    With ``unless_table`` the statements are skipped when that table exists.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        if unless_table is not None:
            tables = conn.getMetaData().getTables(None, None, unless_table.upper(), None)
            exists = tables.next()
            tables.close()
            if exists:
                return
        conn.setAutoCommit(False)
        for statement in statements:
            stmt = conn.createStatement()
            stmt.execute(statement)
            stmt.close()
        conn.commit()
    finally:
        conn.rollback()
        conn.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has just made itself."""
    files, folder = _file_system(spark, path)
    files.delete(folder, True)


def in_batches(written: DataFrame, rows: int, batch_rows: int) -> DataFrame:
    """A dataset read from files, one partition per ``batch_rows`` rows in file order; only the last may hold fewer."""
    batch = F.floor(F.col(POSITION) / batch_rows).cast("int")
    return (with_table_position(written).repartitionById(max(1, math.ceil(rows / batch_rows)), batch)
            .drop(POSITION))


def exported_files(df: DataFrame) -> tuple[str, DataFrame]:
    """A table computed once into a new folder below the session's warehouse, with NaN and infinite values as NULL."""
    cleaned = df.select(*[
        nonfinite_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name) for f in df.schema.fields])
    folder = fresh_folder(warehouse_root(df.sparkSession), ".export")
    cleaned.write.parquet(folder)
    return folder, df.sparkSession.read.schema(cleaned.schema).parquet(folder)


def create_statement(table: str, column_types: Sequence[tuple[str, str]], key: Sequence[str] = (), required: Sequence[str] = ()) -> str:
    columns = [f"{c} {t}{' NOT NULL' if c in key or c in required else ''}" for c, t in column_types]
    primary = [f"PRIMARY KEY ({', '.join(key)})"] if key else []
    return f"CREATE TABLE {table} ({', '.join(columns + primary)})"


def jdbc_replace(df: DataFrame, url: str, table: str, column_types: Sequence[tuple[str, str]], batch_rows: int,
                 properties: dict[str, str] | None = None, key: Sequence[str] = ()) -> int:
    """Empty and reload a database table, one commit per batch of ``batch_rows`` rows.

    The rows are first computed once into files below the session's warehouse,
    so a source that fails leaves the database table as it was.  The table is
    created with the declared column types and primary key if absent and emptied
    with ``TRUNCATE``, so a rerun replaces and never appends.  NaN and infinite
    doubles are stored as NULL.  Returns the rows sent.
    """
    folder, written = exported_files(df)
    jdbc_execute(df.sparkSession, url, [create_statement(table, column_types, key)], properties, unless_table=table)
    rows = jdbc_fill(written, url, table, batch_rows, properties)
    remove_own_folder(df.sparkSession, folder)
    return rows


def jdbc_fill(written: DataFrame, url: str, table: str, batch_rows: int, properties: dict[str, str] | None = None) -> int:
    """Empty an existing database table and send it the rows of written files.

    Spark's JDBC writer commits once per partition, so each batch is one
    partition.  Returns the rows sent; it fails if the database then holds
    another number, as after a batch that was committed by a lost executor and
    sent again.
    """
    spark, rows = written.sparkSession, written.count()
    jdbc_execute(spark, url, [f"TRUNCATE TABLE {table}"], properties)
    (in_batches(written, rows, batch_rows).write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table).option("batchsize", str(batch_rows))
     .options(**(properties or {})).save())
    loaded = jdbc_count(spark, url, table, properties)
    if loaded != rows:
        raise RuntimeError(f"{table}: {rows} rows were sent, but the database holds {loaded}")
    return rows


def jdbc_count(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """Rows of a database table, counted by the database."""
    q = f"SELECT COUNT(*) AS N FROM {table}"
    row = spark.read.format("jdbc").option("url", url).option("query", q).options(**(properties or {})).load().first()
    return int(row[0])
