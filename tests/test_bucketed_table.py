"""Tables in buckets: what a batch rewrites, what readers see, and batches that run again."""

from __future__ import annotations

import os

import pytest

from hacienda.sources.sinks import BucketedTable

SCHEMA = "k bigint, y int, v string"


def data_files(root):
    """Every data file below a folder, with the time of its last change."""
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_one_new_record_leaves_other_files_alone(spark, scratch_dir):
    table = BucketedTable(spark, f"{scratch_dir}/t", ["k", "y"], buckets=8)
    first = [(k, 2024, "a") for k in range(100)]
    table.merge(spark.createDataFrame(first, SCHEMA), 0)
    before = data_files(scratch_dir)
    schema = table.latest(spark.createDataFrame([], SCHEMA).schema).schema
    table.merge(spark.createDataFrame([(7, 2024, "b")], SCHEMA), 1)
    after = data_files(scratch_dir)
    assert len(before) == 8
    assert {path: after[path] for path in before} == before
    assert len(after) == len(before) + 1
    assert rows(table.latest(schema)) == sorted([(7, 2024, "b"), *(r for r in first if r[0] != 7)], key=str)
    assert rows(table.read(0, schema)) == sorted(first, key=str)


def test_batches_in_any_cut_and_run_again(spark, scratch_dir):
    table = BucketedTable(spark, f"{scratch_dir}/t", ["k", "y"], buckets=3)
    schema = spark.createDataFrame([], SCHEMA).schema
    batches = [[(1, 1, "a"), (2, 1, None)], [], [(2, 1, "c"), (None, 1, "d")], [(1, 2, "e")], [(1, 1, "f"), (None, 1, "h")], [(2, 1, "g")]]
    expected = {}
    for number, batch in enumerate(batches):
        table.merge(spark.createDataFrame(batch, SCHEMA), number)
        if number == 3:  # another process sends the same batch again after a stop
            table = BucketedTable(spark, f"{scratch_dir}/t", ["k", "y"], buckets=3)
            table.merge(spark.createDataFrame(batch, SCHEMA), number)
        expected |= {(k, y): (k, y, v) for k, y, v in batch}
        assert rows(table.latest(schema)) == sorted(expected.values(), key=str)


def test_unfinished_and_unknown_batches(spark, scratch_dir):
    table = BucketedTable(spark, f"{scratch_dir}/t", ["k", "y"], buckets=2)
    schema = spark.createDataFrame([], SCHEMA).schema
    with pytest.raises(FileNotFoundError):
        table.latest(schema)
    table.merge(spark.createDataFrame([], SCHEMA), 0)
    assert table.latest(schema).count() == 0
    os.makedirs(f"{table.path(1)}/_bucket=0")  # left by a load that was stopped
    assert table.finished() == [0]
    with pytest.raises(FileNotFoundError):
        table.merge(spark.createDataFrame([(1, 1, "a")], SCHEMA), 2)
