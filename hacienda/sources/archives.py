"""Distributed scan of landed ZIP archives holding CSV extracts.

Each archive is one row of Spark's ``binaryFile`` source, so one task reads one
archive (archives up to the 2 GB binary-file limit).  Inside the task the
matching members are decoded and split into records with Python's ``csv``
module, which honours quoted separators and line breaks; records leave the
task in Arrow batches as (archive, member, record number, fields).  Columns
are then bound by each member's own header, so members with different layouts
stack by name.
"""

from __future__ import annotations

import csv
import fnmatch
import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = "archive string, member string, record long, fields array<string>"


def _records(member_glob: str, sep: str, encoding: str, batch_rows: int):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for archive, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for member in sorted(n for n in zf.namelist() if fnmatch.fnmatch(n, member_glob)):
                        with zf.open(member) as raw:
                            text = io.TextIOWrapper(raw, encoding=encoding, newline="")
                            rows = []
                            for number, fields in enumerate(csv.reader(text, delimiter=sep)):
                                rows.append((archive, member, number, fields))
                                if len(rows) >= batch_rows:
                                    yield pd.DataFrame(rows, columns=["archive", "member", "record", "fields"])
                                    rows = []
                            if rows:
                                yield pd.DataFrame(rows, columns=["archive", "member", "record", "fields"])

    return extract


def zip_csv_records(spark: SparkSession, archives: str, member_glob: str = "*.csv", sep: str = ",",
                    encoding: str = "utf-8-sig", batch_rows: int = 10000) -> DataFrame:
    """Every CSV record of the matching members, header records included (record 0)."""
    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    return files.mapInPandas(_records(member_glob, sep, encoding, batch_rows), RECORD_SCHEMA)


def zip_csv_scan(spark: SparkSession, archives: str, columns: Sequence[str], member_glob: str = "*.csv",
                 sep: str = ",", encoding: str = "utf-8-sig") -> DataFrame:
    """The members' rows with ``columns`` bound by each member's header (missing ones NULL).

    Header names are upper-cased and stripped of a byte-order mark, so ``Año``
    and ``AÑO`` match the column ``AÑO``.  All values stay text.
    """
    records = zip_csv_records(spark, archives, member_glob, sep, encoding)
    headers = records.where(F.col("record") == 0).select(
        "archive", "member", F.transform("fields", lambda h: F.upper(F.trim(h))).alias("header"))
    rows = records.where(F.col("record") > 0).join(headers, ["archive", "member"])
    by_name = rows.select("archive", "member", "record", F.map_from_arrays("header", "fields").alias("_row"))
    return by_name.select("archive", "member", "record",
                          *[F.col("_row").getItem(c.upper()).alias(c) for c in columns])
