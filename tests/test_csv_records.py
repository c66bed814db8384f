"""Large CSV files cut anywhere give the rows and positions of Python's own reader; all texts are made up."""

from __future__ import annotations

import csv
import random

import pytest

from hacienda.sources.csv import read_csv_file, with_csv_position
from hacienda.sources.csv_records import csv_records
from hacienda.sources.tables import with_table_position


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [150, 1 << 27])
def test_cut_anywhere(spark, scratch_dir, end, split_bytes):
    draw = random.Random(split_bytes)
    texts = ["plain", "", "a, b", 'say "so"', "two\nlines", 'a "quote,\n\n\nmany" lines', "ñandú", " spaced ", "x" * 200 + "\n" + "y" * 200]
    rows = [[str(i), draw.choice(texts), draw.choice(texts)] for i in range(90)]
    path = f"{scratch_dir}/rows.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=end).writerows([["id", "one", "two"], *rows])
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert csv_records(spark, path).select("split").distinct().count() > (1 if split_bytes < 1000 else 0)
        found = with_csv_position(read_csv_file(spark, path), "place").orderBy("place").collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert [r.place for r in found] == list(range(90))
    assert [[r.id, r.one or "", r.two or ""] for r in found] == rows


def test_files_without_line_breaks_in_texts_are_read_by_spark_alone(spark, scratch_dir):
    rows = [[str(i), 'a "b", c' if i % 3 else "", "ñandú" * (i % 5)] for i in range(90)]
    for name, row in (("plain", rows[1]), ("broken", ["1", "two\nlines", ""]), ("returns", ["1", "two\rlines", ""]), ("blank", ["  "])):
        with open(f"{scratch_dir}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([["id", "one", "two"][:len(row)], *(rows if name == "plain" else [row])])
        read = read_csv_file(spark, f"{scratch_dir}/{name}.csv")
        assert ("MapInArrow" in read._jdf.queryExecution().toString()) == (name != "plain")
        found = with_csv_position(read, "place").orderBy("place").collect()
        assert [[value or "" for value in r[:-1]] for r in found] == (rows if name == "plain" else [row])


def test_positions_are_added_without_a_shuffle_of_the_rows(spark, scratch_dir):
    spark.range(50).write.parquet(f"{scratch_dir}/rows.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to broadcast
    try:
        plan = with_table_position(spark.read.parquet(f"{scratch_dir}/rows.parquet"))._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
