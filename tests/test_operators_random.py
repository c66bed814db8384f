"""Record-resolution operators against brute force on many random small cases.

All cases of a test go through Spark in one DataFrame, keyed by case, so the
check covers many shapes (ties, gaps, NULLs, zeros) in one job.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hacienda.operators.resolve import asof_forward, dedup_keep_first, latest_nonzero


def test_asof_forward_matches_brute_force(spark):
    rng = random.Random(7)
    lookup_rows, fact_rows, expected = [], [], {}
    for case in range(300):
        years = sorted(rng.sample(range(2018, 2030), rng.randint(0, 5)))
        payload = {y: rng.choice("ABCDEFG") for y in years}
        lookup_rows += [(case, y, payload[y]) for y in years]
        for fy in rng.sample(range(2019, 2027), rng.randint(1, 4)):
            fact_rows.append((case, fy))
            hit = next((y for y in range(fy, fy + 3) if y in payload), None)
            expected[(case, fy)] = (payload.get(hit), hit)
    lookup = spark.createDataFrame(lookup_rows, "k int, year int, cls string")
    facts = spark.createDataFrame(fact_rows, "k int, fy int")
    got = asof_forward(facts, lookup, ["k"], "fy", "year", ["cls"], 2, "matched")
    result = {(r["k"], r["fy"]): (r["cls"], r["matched"]) for r in got.collect()}
    assert result == expected
    assert got.count() == len(fact_rows)


def test_latest_nonzero_and_first_row_match_brute_force(spark):
    rng = random.Random(11)
    rows, pos = [], 0
    expected_latest, expected_first = {}, {}
    for case in range(400):
        best = None
        for _ in range(rng.randint(1, 6)):
            rnd, period, fee = rng.randint(2022, 2025), rng.randint(1, 2), rng.random() < 0.3
            value = rng.choice([None, 0, 0, rng.randint(-50, 500)])
            rows.append((case, rnd, period, fee, value, pos))
            if value not in (None, 0):
                key = (rnd, period, not fee, pos)
                if best is None or key > best[0]:
                    best = (key, value)
            expected_first.setdefault(case, value)
            pos += 1
        expected_latest[case] = None if best is None else best[1]
    df = spark.createDataFrame(rows, "k int, rnd int, per int, fee boolean, v int, pos long")
    order = [F.col("rnd"), F.col("per"), ~F.col("fee"), F.col("pos")]
    latest = {r["k"]: r["v"] for r in df.groupBy("k").agg(latest_nonzero("v", order).alias("v")).collect()}
    assert latest == expected_latest
    first = {r["k"]: r["v"] for r in dedup_keep_first(df, ["k"], ["pos"], ["v"]).collect()}
    assert first == expected_first


def test_duplicate_sets_larger_than_a_chunk_keep_every_member(spark):
    from collections import Counter

    from hacienda.plans.audits import duplicate_rows

    rng = random.Random(3)
    rows = []
    for i in range(60):
        rows += [(i % 7, f"u{i % 5}", rng.choice([None, "a", "b"]))] * rng.randint(1, 9)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "x int, u string, t string").withColumn("ID_INGRESO", F.monotonically_increasing_id())
    counts = Counter(rows)
    expected = Counter({(*k, n): n for k, n in counts.items() if n > 1})
    got = Counter(tuple(r) for r in duplicate_rows(df, chunk=3).select("x", "u", "t", "copies").collect())
    assert got == expected


def test_table_position_is_dense_across_files(spark, scratch_dir):
    import os

    from hacienda.sources.tables import POSITION, with_table_position

    path = os.path.join(scratch_dir, "multi")
    spark.range(0, 1000).repartitionByRange(4, "id").sortWithinPartitions("id").write.parquet(path)
    positioned = with_table_position(spark.read.parquet(path))
    rows = positioned.select("id", POSITION).collect()
    assert sorted(r[POSITION] for r in rows) == list(range(1000))
    assert all(r["id"] == r[POSITION] for r in rows)


def test_csv_position_is_dense_when_files_are_split(spark, scratch_dir):
    import os

    from hacienda.sources.csv import read_csv_layouts, with_csv_position
    from hacienda.sources.tables import POSITION

    paths = []
    for f in range(3):
        path = os.path.join(scratch_dir, f"part{f}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("n,txt\n" + "".join(f"{f * 5000 + i},row {i}\n" for i in range(5000)))
        paths.append(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = with_csv_position(read_csv_layouts(spark, paths, multiline=False))
        assert df.rdd.getNumPartitions() > 3
        rows = df.select(F.col("n").cast("long").alias("n"), POSITION).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r[POSITION] for r in rows) == list(range(15000))
    assert all(r["n"] == r[POSITION] for r in rows)
