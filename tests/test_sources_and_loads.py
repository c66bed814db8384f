"""CSV readers, streams, the JDBC export and the full refresh, on inputs the tests build."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from hacienda import jobs
from hacienda.plans import duckdb_twins
from hacienda.sources import sinks
from hacienda.sources.csv import census_from_csv, ingest_revenue_landing, revenue_from_csv, rows_per_file, read_csv_layouts, \
    tax_statistics_from_csv
from hacienda.sources.sinks import ConstraintViolation, VersionedTable, current_folder, outdated_folders, publish_table, upsert
from hacienda.sources.tables import read_raw, with_table_position
from hacienda.streaming.property_tax import merge_property_tax_stream
from hacienda.streaming.revenue import ingest_revenue_stream, stream_fiscal_autonomy
from compare import assert_same_rows


def _write(path: str, text: str, bom: bool = False) -> str:
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_csv_layouts_align_by_name_and_keep_text(spark, scratch_dir):
    a = _write(os.path.join(scratch_dir, "a.csv"),
               'ANO_DOC,MES_DOC,DEPARTAMENTO_EJECUTORA,ESPECIFICA_DET_NOMBRE,MONTO_PIA\n'
               '2023,1,01,"TASA, ""ESPECIAL""\nSEGUNDA LINEA",NA\n'
               '2023,2,,plain,10.50\n')
    b = _write(os.path.join(scratch_dir, "b.csv"),
               'MONTO_PIA,ANO_DOC,DEPARTAMENTO_EJECUTORA,MES_DOC,SEC_EJEC\n'
               '7.00,2024,15,3,300001\n')
    rows = revenue_from_csv(spark, [a, b]).orderBy("ANO_DOC", "MES_DOC").collect()
    assert [(r["ANO_DOC"], r["MES_DOC"], r["DEPARTAMENTO_EJECUTORA"]) for r in rows] == [
        (2023, 1, "01"), (2023, 2, None), (2024, 3, "15")]
    assert rows[0]["ESPECIFICA_DET_NOMBRE"] == 'TASA, "ESPECIAL"\nSEGUNDA LINEA'
    assert rows[0]["MONTO_PIA"] == "NA"
    assert rows[2]["SEC_EJEC"] == 300001 and rows[0]["SEC_EJEC"] is None
    assert ingest_revenue_landing(spark, [a, b], f"{scratch_dir}/report").count() == len(rows)
    stored = spark.read.parquet(f"{scratch_dir}/report/rows_per_file.parquet")
    assert sorted(stored.collect()) == sorted(rows_per_file(read_csv_layouts(spark, [a, b])).collect())
    counts = {os.path.basename(r["file"]): r["rows"] for r in stored.collect()}
    assert counts == {"a.csv": 2, "b.csv": 1}


def test_non_numeric_year_fails_revenue_csv(spark, scratch_dir):
    bad = _write(os.path.join(scratch_dir, "bad.csv"), "ANO_DOC,MES_DOC\nabc,1\n")
    with pytest.raises(Exception):
        revenue_from_csv(spark, [bad]).collect()


def test_census_csv_with_bom_and_drifting_layouts(spark, scratch_dir):
    # Made-up census answers for the test.
    one = _write(os.path.join(scratch_dir, "c1.csv"), "Año;Ubigeo;P32\n2023;010101;1\n", bom=True)
    two = _write(os.path.join(scratch_dir, "c2.csv"), "Ubigeo;Año;P32;P33\n010102;2024;2;x\n", bom=True)
    out = census_from_csv(spark, [one, two]).orderBy("UBIGEO").collect()
    assert [(r["ANO"], r["UBIGEO"], r["P32"], r["P33"]) for r in out] == [
        ("2023", "010101", "1", None), ("2024", "010102", "2", "x")]


def test_tax_csv_positions_follow_file_order(spark, sf001, scratch_dir):
    source = with_table_position(read_raw(spark, sf001, "tax_statistics"))
    path = os.path.join(scratch_dir, "tax_csv")
    (source.repartitionByRange(3, "table_position").sortWithinPartitions("table_position").drop("table_position")
     .write.option("header", True).option("escape", '"').csv(path))
    got = tax_statistics_from_csv(spark, [path])
    expected = source.select("table_position", "SEC_EJEC", "UBIGEO", "MON_EMISIONPREDIAL_AFECTO")
    joined = got.join(expected, got["row_position"] == expected["table_position"])
    assert got.count() == expected.count() == joined.count()
    same = joined.where(got["SEC_EJEC"].eqNullSafe(expected["SEC_EJEC"]) & got["UBIGEO"].eqNullSafe(expected["UBIGEO"])
                        & got["MON_EMISIONPREDIAL_AFECTO"].eqNullSafe(expected["MON_EMISIONPREDIAL_AFECTO"]))
    assert same.count() == expected.count()


def _landed(spark, raw_dir, name, base, chunks=3):
    positioned = with_table_position(read_raw(spark, raw_dir, name))
    total = positioned.count()
    size = -(-total // chunks)
    landing = os.path.join(base, f"landing_{name}")
    for i in range(chunks):
        part = positioned.where((F.col("table_position") >= i * size) & (F.col("table_position") < (i + 1) * size))
        part.orderBy("table_position").drop("table_position").coalesce(1).write.parquet(f"{landing}/chunk-{i:05d}")
    return landing


def test_revenue_stream_equals_batch_and_survives_restart(spark, sf001, scratch_dir):
    landing = _landed(spark, sf001, "revenue_lines", scratch_dir)
    schema = read_raw(spark, sf001, "revenue_lines").schema
    out, ck = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "ck")
    first = ingest_revenue_stream(spark, landing, schema, out, ck)
    again = ingest_revenue_stream(spark, landing, schema, out, ck)
    for df in (first, again):
        assert_same_rows(df, sf001, duckdb_twins.SILVER_REVENUE_SQL, drop=("ID_INGRESO",))
        assert df.select("ID_INGRESO").distinct().count() == df.count()


def test_autonomy_stream_equals_batch(spark, sf001, scratch_dir):
    landing = _landed(spark, sf001, "revenue_lines", scratch_dir)
    schema = read_raw(spark, sf001, "revenue_lines").schema
    classes = jobs.dim_revenue_class(spark, sf001)
    table = stream_fiscal_autonomy(spark, landing, schema, os.path.join(scratch_dir, "fa"),
                                   os.path.join(scratch_dir, "ck"), classes)
    assert_same_rows(table, sf001, duckdb_twins.FISCAL_AUTONOMY_SQL)


def test_property_tax_merge_equals_batch(spark, sf001, scratch_dir):
    landing = _landed(spark, sf001, "tax_statistics", scratch_dir, chunks=4)
    schema = read_raw(spark, sf001, "tax_statistics").schema
    table = merge_property_tax_stream(spark, landing, schema, read_raw(spark, sf001, "tax_forms"),
                                      read_raw(spark, sf001, "entity_status"), os.path.join(scratch_dir, "pt"),
                                      os.path.join(scratch_dir, "ck"))
    assert_same_rows(table, sf001, duckdb_twins.SILVER_PROPERTY_TAX_SQL)


def test_versioned_upsert(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "t"))
    v0 = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    table.write(v0, 0)
    table.write(upsert(table.read(0, v0.schema), spark.createDataFrame([(2, "B"), (3, "c")], v0.schema), ["k"]), 1)
    assert sorted(tuple(r) for r in table.latest().collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_publish_refuses_a_table_with_repeated_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "keyed")
    publish_table(spark.createDataFrame([(1, "a")], "k int, v string"), path, "keyed", key=["k"])
    with pytest.raises(ConstraintViolation, match="keyed"):
        publish_table(spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string"), path, "keyed", key=["k"])
    assert spark.read.parquet(current_folder(spark, path)).count() == 1


def test_database_export_reloads_without_appending(spark, sf001):
    url = "jdbc:derby:memory:hacienda_test;create=true"
    for _ in range(2):
        rows = {r["table_name"]: (r["source_rows"], r["loaded_rows"]) for r in
                jobs.database_export(spark, sf001, url).collect()}
        assert set(rows) == {"silver_revenue", "silver_property_tax", "silver_census"}
        assert all(s == loaded for s, loaded in rows.values())


def test_analytic_export_keeps_rows_keys_and_accents(spark, sf001):
    url = "jdbc:derby:memory:hacienda_analytic;create=true"
    for _ in range(2):
        rows = jobs.analytic_export(spark, sf001, url).collect()
        assert len(rows) == 8 and all(r.source_rows == r.loaded_rows > 0 for r in rows)
    stored = spark.read.format("jdbc").option("url", url).option("dbtable", "DIM_REVENUE_CLASS").load()
    assert {tuple(r) for r in stored.collect()} == {tuple(r) for r in jobs.dim_revenue_class(spark, sf001).collect()}


def test_database_batches_are_full_and_a_failed_source_changes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rows")
    spark.range(0, 1003, 1, 7).selectExpr("id", "IF(id = 5, double('NaN'), id / 2) AS x").write.parquet(path)
    rows = spark.read.parquet(path)
    batches = sinks.in_batches(rows, 1003, 100).groupBy(F.spark_partition_id()).count()
    assert sorted(r["count"] for r in batches.collect()) == [3] + [100] * 10

    url, types = "jdbc:derby:memory:hacienda_batches;create=true", [("id", "BIGINT"), ("x", "DOUBLE")]
    assert sinks.jdbc_replace(rows, url, "NUMBERS", types, 100, key=["id"]) == 1003
    broken = rows.withColumn("x", F.when(F.col("id") == 900, F.raise_error(F.lit("bad amount"))).otherwise(F.col("x")))
    with pytest.raises(Exception, match="bad amount"):
        sinks.jdbc_replace(broken, url, "NUMBERS", types, 100, key=["id"])
    stored = spark.read.format("jdbc").option("url", url).option("dbtable", "NUMBERS").load()
    assert stored.count() == 1003 and stored.where("x IS NULL").count() == 1


def test_full_refresh_twice_gives_the_same_tables(spark, sf001, scratch_dir):
    warehouse = os.path.join(scratch_dir, "warehouse")
    first = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(spark, sf001, warehouse).collect()}
    gold_fa = spark.read.parquet(current_folder(spark, os.path.join(warehouse, "gold", "fiscal_autonomy")))
    assert_same_rows(gold_fa, sf001, duckdb_twins.FISCAL_AUTONOMY_SQL)
    second = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(spark, sf001, warehouse).collect()}
    assert first == second and len(first) == 11
    assert spark.table("gold.tax_compliance").count() == first["tax_compliance"]


def test_zip_scan_aligns_members_by_header(spark, scratch_dir):
    import zipfile

    from hacienda.sources.archives import zip_csv_scan

    # Made-up census extracts for the test.
    path = os.path.join(scratch_dir, "landing")
    os.makedirs(path)
    with zipfile.ZipFile(os.path.join(path, "renamu_2023.zip"), "w") as zf:
        zf.writestr("renamu_2023.csv", "\ufeffAño;Ubigeo;P32\n2023;010101;1\n2023;010102;\"x;\ny\"\n")
        zf.writestr("readme.txt", "not a table")
    with zipfile.ZipFile(os.path.join(path, "renamu_2024.zip"), "w") as zf:
        zf.writestr("data/renamu_2024.csv", "Ubigeo;P33;Año\n150101;z;2024\n")
    out = zip_csv_scan(spark, path, ["AÑO", "UBIGEO", "P32", "P33"], member_glob="*.csv", sep=";")
    got = sorted((r["AÑO"], r["UBIGEO"], r["P32"], r["P33"]) for r in out.collect())
    assert got == [("2023", "010101", "1", None), ("2023", "010102", "x;\ny", None), ("2024", "150101", None, "z")]


def test_group_max_rows_keeps_every_row_of_the_latest_round(spark):
    from hacienda.operators.resolve import group_max_rows

    df = spark.createDataFrame([(1, 2024, 1, "a"), (1, 2024, 2, "b"), (1, 2024, 2, "c"), (2, 2023, 1, "d")],
                               "k int, y int, p int, v string")
    got = sorted(r["v"] for r in group_max_rows(df, ["k"], ["y", "p"]).collect())
    assert got == ["b", "c", "d"]


def test_written_layers_equal_computed_layers(spark, sf001, scratch_dir):
    from compare import as_multiset
    from hacienda.plans import analyses
    from hacienda.plans.layers import Layers, WrittenLayers

    warehouse = os.path.join(scratch_dir, "wh")
    jobs.full_refresh(spark, sf001, warehouse)
    computed, written = Layers(spark, sf001), WrittenLayers(spark, warehouse)
    for name in ("silver_property_tax", "fiscal_autonomy", "tax_compliance", "revenue_potential",
                 "municipal_structure", "dim_location", "territorial_distribution"):
        a, b = computed.table(name), written.table(name)
        assert a.columns == b.columns
        assert as_multiset([tuple(r) for r in a.collect()]) == as_multiset([tuple(r) for r in b.collect()])
    summary = analyses.autonomy_summary(written.fiscal_autonomy).collect()
    assert as_multiset([tuple(r) for r in summary]) == as_multiset(
        [tuple(r) for r in analyses.autonomy_summary(computed.fiscal_autonomy).collect()])


def test_revenue_stream_fails_a_batch_with_a_non_numeric_amount(spark, sf001, scratch_dir):
    raw = read_raw(spark, sf001, "revenue_lines")
    landing = os.path.join(scratch_dir, "landing_bad")
    raw.limit(5).coalesce(1).write.parquet(f"{landing}/chunk-00000")
    # Deliberately corrupted amount text, made up for the test.
    local = raw.where(F.col("NIVEL_GOBIERNO_NOMBRE") == "GOBIERNOS LOCALES").limit(1)
    local.withColumn("MONTO_PIA", F.lit("1.234,50")).coalesce(1).write.parquet(f"{landing}/chunk-00001")
    with pytest.raises(Exception):
        ingest_revenue_stream(spark, landing, raw.schema, os.path.join(scratch_dir, "silver"),
                              os.path.join(scratch_dir, "ck"))


def test_refresh_stops_at_a_table_with_missing_required_values(spark, scratch_dir):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    warehouse = os.path.join(scratch_dir, "wh")
    with pytest.raises(ConstraintViolation, match="silver_revenue.*null_required"):
        jobs.full_refresh(spark, odd, warehouse)
    with pytest.raises(FileNotFoundError):
        current_folder(spark, os.path.join(warehouse, "silver", "silver_revenue"))
    assert os.listdir(os.path.join(warehouse, "silver", "silver_revenue")) == []


def test_a_failed_load_keeps_the_old_table(spark, scratch_dir):
    path, source = os.path.join(scratch_dir, "amounts"), os.path.join(scratch_dir, "landed")
    publish_table(spark.createDataFrame([(1,), (2,)], "amount int"), path, "amounts")
    spark.createDataFrame([("3",), ("made-up bad amount",)], "amount string").write.parquet(source)
    with pytest.raises(RuntimeError, match="amounts"):
        publish_table(spark.read.parquet(source).selectExpr("CAST(amount AS INT) AS amount"), path, "amounts")
    assert sorted(r[0] for r in spark.read.parquet(current_folder(spark, path)).collect()) == [1, 2]


def test_a_missing_version_is_an_error(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        VersionedTable(spark, os.path.join(scratch_dir, "gone")).read(3, spark.range(1).schema).count()


def test_readers_and_loads_side_by_side(spark, scratch_dir):
    """Eight loads and as many readers at once: each reader sees one whole version."""
    path = os.path.join(scratch_dir, "table")
    publish_table(spark.range(500).selectExpr("id", "0 AS load"), path, "table", key=["id"])

    def load(n):
        return publish_table(spark.range(500).selectExpr("id", f"{n} AS load"), path, "table", key=["id"]).rows

    def read(_):
        frame = spark.read.parquet(current_folder(spark, path))
        time.sleep(1)
        return frame.count(), frame.select("load").distinct().count()

    with ThreadPoolExecutor(16) as pool:
        loads, readers = pool.map(load, range(1, 9)), pool.map(read, range(8))
        assert [*loads] == [500] * 8 and [*readers] == [(500, 1)] * 8
    assert outdated_folders(spark, path) == []
    old = outdated_folders(spark, path, hours=0)
    assert len(old) == 8 and current_folder(spark, path) not in old
