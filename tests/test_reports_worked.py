"""Hand-worked cases for the reports on sources, transitions, arrears, codes and text widths, and for streamed row ids."""

from __future__ import annotations

import os
from decimal import Decimal

from hacienda.plans import analyses, audits
from hacienda.plans.gold import dim_revenue_class
from hacienda.sources.sinks import VersionedTable
from hacienda.streaming.revenue import with_row_ids
from hacienda.plans.silver import SILVER_REVENUE_COLUMNS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_transitions_count_each_district_once_a_year(spark):
    compliance = spark.createDataFrame(
        [("a", 2022, 0, 0), ("a", 2023, 100, 0), ("b", 2023, 50, 20), ("b", 2024, 60, 30), ("a", 2025, 10, 1)],
        "UBIGEO string, ANO int, MON_EMISIONPREDIAL_AFECTO int, MON_RECAUDACTUAL_TOTAL int")
    assert rows(analyses.reporting_transitions(compliance)) == rows(spark.createDataFrame([
        (2023, "not_issued", "issued_no_collection", 1, 100, 0, 0, 0),
        (2023, "absent", "issued_and_collected", 1, 50, 20, 0, 0),
        (2024, "issued_no_collection", "absent", 1, 0, 0, 100, 0),
        (2024, "issued_and_collected", "issued_and_collected", 1, 60, 30, 50, 20),
        (2025, "issued_and_collected", "absent", 1, 0, 0, 60, 30),
        (2025, "absent", "issued_and_collected", 1, 10, 1, 0, 0),
    ], "a int, b string, c string, d bigint, e int, f int, g int, h int").selectExpr(
        "a", "b", "c", "d", *[f"CAST({c} AS DECIMAL(38,2))" for c in "efgh"]))


def test_arrears_do_not_bridge_a_missing_year(spark):
    tax = spark.createDataFrame(
        [("1", 2022, 0, 0, 80, 20), ("1", 2023, 40, 10, 0, 0), ("1", 2024, 5, 0, 9, 0), ("2", 2022, 0, 0, 7, 0), ("2", 2024, 7, 0, 1, 0)],
        "SEC_EJEC string, ANO_ESTADISTICA int, MON_RECAUDANTER_ORDI int, MON_RECAUDANTER_COAC int, MON_SALDOPREDIAL_ORD int, "
        "MON_SALDOPREDIAL_COAC int").selectExpr("*", "'010101' AS UBIGEO", "'A' AS CLASIFICACION")
    found = {(r.SEC_EJEC, r.ANO_ESTADISTICA): (r.previous_balance, r.recovery_rate) for r in analyses.arrears_recovery(tax).collect()}
    assert found == {("1", 2022): (None, None), ("1", 2023): (100, 0.5), ("1", 2024): (0, None), ("2", 2022): (None, None),
                     ("2", 2024): (None, None)}


def test_collections_by_source_keep_unknown_classes_and_negative_amounts(spark):
    lines = spark.createDataFrame(
        [(2023, "N", None, "IMPUESTOS MUNICIPALES", "10.10"), (2023, "N", None, "RECURSOS DIRECTAMENTE RECAUDADOS", "-0.10"),
         (2023, "N", "F", "impuestos municipales", "5"), (2023, "N", "F", "impuestos municipales", "5")],
        "ANO_DOC int, NIVEL_GOBIERNO_NOMBRE string, FUENTE_FINANCIAMIENTO_NOMBRE string, RUBRO_NOMBRE string, MONTO_RECAUDADO string")
    assert rows(analyses.revenue_by_source(lines, dim_revenue_class(spark))) == [
        (2023, "N", "F", None, Decimal("10.00")), (2023, "N", None, "RECURSOS_PROPIOS", Decimal("10.00"))]


def test_an_entity_has_a_code_only_if_all_sources_agree(spark):
    tax = spark.createDataFrame([(1, "010101"), (1, None), (1, "10101"), (1, "010101"), (2, "010102"), (3, "010101"), (6, "010103\n")],
                                "SEC_EJEC bigint, UBIGEO string")
    revenue = spark.createDataFrame(
        [(2, "GOBIERNOS LOCALES", "01", "01", "03"), (4, "GOBIERNOS LOCALES", "02", "01", "01"), (5, "GOBIERNO NACIONAL", "02", "01", "01")],
        "SEC_EJEC bigint, NIVEL_GOBIERNO_NOMBRE string, DEPARTAMENTO_EJECUTORA string, PROVINCIA_EJECUTORA string, DISTRITO_EJECUTORA string")
    status = spark.createDataFrame([(7,), (7,)], "SEC_EJEC bigint")
    assert rows(audits.entity_code_crosswalk(tax, status, revenue)) == [
        (1, "010101", 1, 4, 2, True), (2, None, 2, 1, 0, False), (3, "010101", 1, 1, 0, True), (4, "020101", 1, 0, 0, False),
        (6, None, 0, 1, 0, False), (7, None, 0, 0, 0, False)]


def test_widths_are_counted_in_characters(spark):
    census = spark.createDataFrame([("\u00f1\u00f1", None), ("abc", None)], "UBIGEO string, P23_1 string")
    assert rows(audits.text_width_check({"census": census}, {"census": {"UBIGEO": 2, "P23": 5}})) == [
        ("census", "P23_1", 5, None, 0), ("census", "UBIGEO", 2, 3, 1)]


def test_potential_is_labelled_by_the_latest_year(spark):
    potential = spark.createDataFrame(
        [("a", 2023, "old name", 5, False, False), ("a", 2024, "new name", 9, False, True), ("b", 2024, "never usable", 9, True, False)],
        "UBIGEO string, ANO int, MUNICIPIO_ETIQUETA string, POTENCIAL_NO_APROVECHADO int, FLAG_GRUPO_SIN_REFERENCIA boolean, "
        "FLAG_CUMPLIMIENTO_ATIPICO boolean")
    found = [tuple(r)[:5] for r in analyses.potential_top_k(potential).where("mode = 'total'").collect()]
    assert found == [("total", 1, "a", None, "new name")]


def test_exact_factors_are_told_from_near_ones(spark):
    issued = spark.createDataFrame([("a", 2022, "0.47"), ("a", 2023, "4.70"), ("b", 2022, "0.47"), ("b", 2023, "4.71")],
                                   "UBIGEO string, ANO int, v string").selectExpr("UBIGEO", "ANO", "CAST(v AS DECIMAL(18,2)) AS MON_EMISIONPREDIAL_AFECTO")
    assert [r.UBIGEO for r in analyses.year_over_year_jumps(issued).collect()] == ["b"]


def test_streamed_row_ids_do_not_depend_on_tasks(spark):
    empty = {c: "x" for c in SILVER_REVENUE_COLUMNS[1:]}
    lines = spark.createDataFrame([(f, r, *empty.values()) for f, r in [("a", 0), ("a", 5), ("b", 2), ("b", 3)]],
                                  ["_src_file", "_src_row", *empty])
    for tasks in (1, 3000):
        numbered, after = with_row_ids(lines.repartition(tasks), 100)
        assert sorted(r.ID_INGRESO for r in numbered.collect()) == [100, 105, 108, 109] and after == 110
    assert with_row_ids(lines.limit(0), 100)[1] == 100


def test_a_writer_keeps_its_last_two_versions(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "t"))
    for version in (524_288, 524_289, 524_290):
        table.write(spark.range(version, version + 1), version)
    assert table.latest().first()[0] == 524_290
    assert sorted(os.listdir(table.root)) == ["version=524289", "version=524290"]
