"""Landed files are counted and read whole, and a yearly extract published anew replaces that year alone."""

from __future__ import annotations

from decimal import Decimal

import pytest

from hacienda.plans.editions import update_revenue_year
from hacienda.plans.gold import dim_revenue_class, fiscal_autonomy
from hacienda.plans.refresh import table_path
from hacienda.plans.silver import silver_revenue
from hacienda.sources.csv import ingest_tax_landing, landed_file_report
from hacienda.sources.sinks import current_folder, publish_table
from hacienda.sources.tables import POSITION
from rawdata import REVENUE_FIELDS, revenue_row, write_table

LOCAL, RUBRO = "GOBIERNOS LOCALES", "RECURSOS DIRECTAMENTE RECAUDADOS"


def line(year, month, district, collected, **more):
    return revenue_row(year, LOCAL, "01", "01", district, RUBRO, collected, month=month, **more)


def published(spark, raw_dir, rows):
    write_table(spark, raw_dir, "revenue_lines", REVENUE_FIELDS, rows)
    return spark.read.parquet(f"{raw_dir}/revenue_lines.parquet")


def tables(spark, warehouse):
    revenue = spark.read.parquet(current_folder(spark, table_path(warehouse, "silver", "silver_revenue")))
    autonomy = spark.read.parquet(current_folder(spark, table_path(warehouse, "gold", "fiscal_autonomy")))
    return (sorted(map(str, revenue.select(sorted(revenue.columns)).collect())),
            sorted(map(str, autonomy.select(sorted(autonomy.columns)).collect())))


def test_only_the_published_year_changes(spark, scratch_dir):
    warehouse = f"{scratch_dir}/warehouse"
    old = [line(2023, 1, "01", "7.00"), line(2024, 1, "01", "5.00"), line(2024, 1, "01", "5.00"), line(2024, 3, "02", "1.00")]
    new = [line(2024, 1, "01", "5.50"), line(2024, 2, "01", "0.25"), line(2024, 2, "02", "0.00", pia="0", pim="0")]
    clean = silver_revenue(published(spark, f"{scratch_dir}/old", old))
    publish_table(clean, table_path(warehouse, "silver", "silver_revenue"), "silver_revenue", partition_by=["ANO_DOC"])
    publish_table(fiscal_autonomy(clean, dim_revenue_class(spark)), table_path(warehouse, "gold", "fiscal_autonomy"), "fiscal_autonomy")

    edition = published(spark, f"{scratch_dir}/new", new)
    report = update_revenue_year(spark, edition, 2024, warehouse)
    assert {tuple(r) for r in report.collect()} == {
        (2024, 1, 2, 1, Decimal("10.00"), Decimal("5.50")),
        (2024, 2, 0, 1, Decimal("0.00"), Decimal("0.25")),
        (2024, 3, 1, 0, Decimal("1.00"), Decimal("0.00")),
    }
    first = tables(spark, warehouse)
    whole = published(spark, f"{scratch_dir}/whole", old[:1] + new)
    wanted = fiscal_autonomy(silver_revenue(whole), dim_revenue_class(spark))
    assert first[1] == sorted(map(str, wanted.select(sorted(wanted.columns)).collect()))
    stored = spark.read.parquet(current_folder(spark, table_path(warehouse, "silver", "silver_revenue")))
    assert stored.count() == stored.select("ID_INGRESO").distinct().count() == 3

    update_revenue_year(spark, edition, 2024, warehouse)
    assert tables(spark, warehouse) == first
    with pytest.raises(Exception, match="lines of another year"):
        update_revenue_year(spark, whole, 2024, warehouse)
    assert tables(spark, warehouse) == first


def test_landed_files_are_counted_by_record(spark, scratch_dir):
    for name, text in (("a.csv", 'x,y\n1,"two\nlines"\n1,"two\nlines"\n,\n'), ("b.csv", "﻿x;y;z\n"), ("c.csv", 'x\n"a;b,c"\n')):
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    report = landed_file_report(spark, {f"{scratch_dir}/a.csv": ",", f"{scratch_dir}/b.csv": ";", f"{scratch_dir}/c.csv": ";"})
    assert {tuple(r) for r in report.collect()} == {("a.csv", 3, 2), ("b.csv", 0, 3), ("c.csv", 1, 1)}


def test_tax_lookups_are_stored_with_their_file_positions(spark, scratch_dir):
    texts = {
        "tax_statistics": "SEC_EJEC,UBIGEO,ANO_APLICACION,PERIODO,ANO_ESTADISTICA,MES_ESTADISTICA,FORMULARIO_ID,MUNICIPALIDAD_NOMBRE,"
                          "MON_EMISIONPREDIAL_AFECTO,MON_EMISIONPREDIAL_EXON,MON_BASEIMPONIBLE_AFECTO,MON_RECAUDACTUAL_ORDIN,"
                          "MON_RECAUDACTUAL_COAC,MON_RECAUDANTER_ORDI,MON_RECAUDANTER_COAC,MON_SALDOPREDIAL_ORD,MON_SALDOPREDIAL_COAC\n"
                          "7,01010,2024,1,2023,13,5,MUNI,N.D.,0,0,0,0,0,0,0,0\n",
        "tax_forms": 'ANO_APLICACION,PERIODO,FORMULARIO_ID,TITULO\n2024,1,5,"A, ""B"""\n2024,1,5,\n',
        "entity_status": "SEC_EJEC,ANO_APLICACION,CLASIFICACION,TIPO_META\n7,2024,01,1\n",
    }
    for name, text in texts.items():
        with open(f"{scratch_dir}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    statistics = ingest_tax_landing(spark, {n: f"{scratch_dir}/{n}.csv" for n in texts}, f"{scratch_dir}/lookups").first()
    assert (statistics.SEC_EJEC, statistics.UBIGEO, statistics.MON_EMISIONPREDIAL_AFECTO, statistics.row_position) == (7, "01010", "N.D.", 0)
    forms = spark.read.parquet(f"{scratch_dir}/lookups/tax_forms.parquet")
    assert sorted((r[POSITION], r.FORMULARIO_ID, r.TITULO) for r in forms.collect()) == [(0, 5, 'A, "B"'), (1, 5, None)]
    assert spark.read.parquet(f"{scratch_dir}/lookups/entity_status.parquet").first().CLASIFICACION == "01"
