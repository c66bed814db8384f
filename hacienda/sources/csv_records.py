"""Records of CSV files read by several tasks each, although quoted text may hold line breaks.

A split of a file can begin in the middle of quoted text, and nothing near its start tells.  But every quote either
opens or closes such text (a doubled one does both), so the number of quotes before a split says which it is.  One pass
counts quotes, one row per split; a second one cuts each split into records.  The few records that cross the border of
two splits are put together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORDS = "file string, split bigint, number bigint, line bigint, text string, begins boolean, ends boolean"


class SplitReader:
    """Cuts the lines of one split into records; ``inside`` says whether it begins within quoted text."""

    def __init__(self, file: str, split: int, inside: bool) -> None:
        self.file, self.split, self.inside = file, split, inside
        self.begins = not inside
        self.number = self.line = 0
        self.held: list[str] = []

    def row(self, ends: bool) -> tuple:
        row = self.file, self.split, self.number, self.line, "\n".join(self.held), self.begins, ends
        self.number += self.begins
        self.line += 1
        self.held, self.begins = [], True
        return row

    def records(self, lines: pa.Array) -> Iterator[tuple]:
        odd = pc.count_substring(lines, '"').to_numpy() % 2
        inside_after = (np.cumsum(odd) + self.inside) % 2 == 1
        for line, inside in zip(lines.to_pylist(), inside_after.tolist()):
            if not self.held and self.begins and not inside and line in ("", "\r"):
                continue
            self.held.append(line)
            if not inside:
                yield self.row(ends=True)
        self.inside = bool(inside_after[-1]) if len(inside_after) else self.inside


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in RECORDS.split(", ")]
    reader = None

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    for lines in batches:
        file, split = lines.column("file").dictionary_encode(), lines.column("split").to_numpy()
        code = file.indices.to_numpy()
        starts = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (split[1:] != split[:-1]))) if len(split) else []
        for start, end in zip(starts, [*starts[1:], len(split)]):
            place = file[int(start)].as_py(), int(split[start])
            rows = []
            if reader is None or (reader.file, reader.split) != place:
                if reader is not None and reader.held:
                    rows.append(reader.row(ends=False))
                reader = SplitReader(*place, lines.column("inside")[int(start)].as_py())
            rows += reader.records(lines.column("value").slice(start, end - start))
            yield batch(rows)
    if reader is not None and reader.held:
        yield batch([reader.row(ends=False)])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``split``, ``number`` and ``text`` of every record, header records included.

    ``number`` counts the records that begin in a split, from 0.  Empty lines between records are no records.  Quotes
    within a field must be doubled, as the standard has it.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    inside = lines.groupBy("file", "split").agg(F.sum(quotes).alias("quotes")).select(
        "file", "split", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    # One row for each split of a file; a join that moved the lines would lose their order.
    cut = lines.join(F.broadcast(inside), ["file", "split"]).select("value", "file", "split", "inside").mapInArrow(_cut, RECORDS)
    whole = F.col("begins") & F.col("ends")
    so_far = Window.partitionBy("file").orderBy("split", "line")
    pieces = cut.where(~whole).withColumn("record", F.count_if("begins").over(so_far))
    joined = pieces.groupBy("file", "record").agg(
        F.min_by("split", F.struct("split", "line")).alias("split"), F.min_by("number", F.struct("split", "line")).alias("number"),
        F.array_sort(F.collect_list(F.struct("split", "line", "text"))).alias("parts"))
    columns = ["file", "split", "number"]
    return cut.where(whole).select(*columns, F.regexp_replace("text", r"\r$", "").alias("text")).union(
        joined.select(*columns, F.regexp_replace(F.array_join("parts.text", "\n"), r"\r$", "").alias("text")))
