"""Hand-worked cases for the rules that are easy to get subtly wrong."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from hacienda.plans import analyses, audits, gold, silver
from hacienda.plans.layers import Layers
from rawdata import (FORM_FIELDS, REVENUE_FIELDS, STATUS_FIELDS, TAX_FIELDS, revenue_row, tax_row, write_table)


def _raw_dir(scratch_dir: str) -> str:
    path = os.path.join(scratch_dir, "raw")
    os.makedirs(path, exist_ok=True)
    return path


def test_survivorship_takes_latest_nonzero_per_amount(spark, scratch_dir):
    raw = _raw_dir(scratch_dir)
    rows = [
        tax_row(7, 2023, 1, 2023, 13, 1, issued="1000"),
        tax_row(7, 2024, 1, 2023, 13, 1, issued="1200"),
        tax_row(7, 2024, 2, 2023, 13, 1, ordinary="600"),
        tax_row(7, 2024, 2, 2023, 13, 2, ordinary="900", coercive="30"),
        tax_row(7, 2025, 1, 2023, 6, 1, issued="9999", ordinary="9999"),
        tax_row(7, 2025, 1, 2023, 13, 1, issued="x"),
    ]
    write_table(spark, raw, "tax_statistics", TAX_FIELDS, rows)
    forms = [(ap, per, f, "Arbitrios municipales" if f == 2 else "Impuesto predial")
             for ap in (2023, 2024, 2025) for per in (1, 2) for f in (1, 2)]
    write_table(spark, raw, "tax_forms", FORM_FIELDS, forms)
    write_table(spark, raw, "entity_status", STATUS_FIELDS, [(7, 2023, "C", 1)])
    layers = Layers(spark, raw)
    row = layers.silver_property_tax.first()
    assert float(row["MON_EMISIONPREDIAL_AFECTO"]) == 1200
    assert float(row["MON_RECAUDACTUAL_ORDIN"]) == 600
    assert float(row["MON_RECAUDACTUAL_COAC"]) == 30
    assert math.isclose(row["CUMPLIMIENTO_META_PREDIAL"], 0.525)
    assert row["FLAG_EMISION_SOSPECHOSA"] is True
    assert row["SEC_EJEC"] == "7"
    ties = {r["amount_column"]: r["tied_groups"] for r in
            audits.count_tied_groups(layers.raw.tax_statistics, layers.raw.tax_forms).collect()}
    assert ties["MON_RECAUDACTUAL_ORDIN"] == 1
    assert sum(ties.values()) == 1 and len(ties) == 9


def test_later_fee_form_beats_earlier_tax_form_and_tie_is_reported(spark, scratch_dir):
    raw = _raw_dir(scratch_dir)
    rows = [
        tax_row(8, 2024, 1, 2023, 13, 1, ordinary="100"),
        tax_row(8, 2024, 2, 2023, 13, 2, ordinary="300"),
        tax_row(8, 2024, 2, 2023, 13, 1, ordinary="0"),
        tax_row(9, 2024, 1, 2023, 13, 2, ordinary="70"),
        tax_row(9, 2024, 1, 2023, 13, 1, ordinary="50"),
    ]
    write_table(spark, raw, "tax_statistics", TAX_FIELDS, rows)
    write_table(spark, raw, "tax_forms", FORM_FIELDS, [(2024, p, 2, "ARBITRIOS") for p in (1, 2)]
                + [(2024, p, 1, "PREDIAL") for p in (1, 2)])
    write_table(spark, raw, "entity_status", STATUS_FIELDS, [(8, 2023, "A", 1)])
    layers = Layers(spark, raw)
    got = {r["SEC_EJEC"]: float(r["MON_RECAUDACTUAL_ORDIN"]) for r in layers.silver_property_tax.collect()}
    assert got == {"8": 300.0, "9": 50.0}
    ties = audits.fee_form_tiebreaks(layers.raw.tax_statistics, layers.raw.tax_forms).collect()
    assert [(r["SEC_EJEC"], float(r["kept_value"]), float(r["fee_value"])) for r in ties] == [("9", 50.0, 70.0)]


def test_forward_asof_class_lookup(spark, scratch_dir):
    raw = _raw_dir(scratch_dir)
    facts = [tax_row(1, y + 1, 1, y, 13, 1, issued="10") for y in (2022, 2023, 2024, 2025)]
    facts.append(tax_row(2, 2023, 1, 2022, 13, 1, issued="10"))
    write_table(spark, raw, "tax_statistics", TAX_FIELDS, facts)
    write_table(spark, raw, "tax_forms", FORM_FIELDS, [(2023, 1, 1, "PREDIAL")])
    status = [(1, 2021, "A", 1), (1, 2022, None, 2), (1, 2022, "E", 3), (1, 2023, "B", 4), (1, 2026, "C", 5),
              (2, 2021, "A", 1), (2, 2025, "D", 1)]
    write_table(spark, raw, "entity_status", STATUS_FIELDS, status)
    got = {(r["SEC_EJEC"], r["ANO_ESTADISTICA"]): (r["CLASIFICACION"], r["ANO_CLASIFICACION"], r["TIPO_META"])
           for r in Layers(spark, raw).silver_property_tax.collect()}
    assert got[("1", 2022)] == ("B", 2023, 4)
    assert got[("1", 2023)] == ("B", 2023, 4)
    assert got[("1", 2024)] == ("C", 2026, 5)
    assert got[("1", 2025)] == ("C", 2026, 5)
    assert got[("2", 2022)] == (None, None, None)


def test_revenue_cleaning_and_autonomy(spark, scratch_dir):
    raw = _raw_dir(scratch_dir)
    L_, R_, N_ = "GOBIERNOS LOCALES", "GOBIERNOS REGIONALES", "GOBIERNO NACIONAL"
    own, tr, canon, debt = ("RECURSOS DIRECTAMENTE RECAUDADOS", "DONACIONES Y TRANSFERENCIAS",
                            "CANON Y SOBRECANON, REGALIAS, RENTA DE ADUANAS Y PARTICIPACIONES",
                            "RECURSOS POR OPERACIONES OFICIALES DE CREDITO")
    rows = [
        revenue_row(2023, L_, "12", "01", "01", own, "50.00"),
        revenue_row(2023, L_, "12", "01", "01", own, "50.00"),
        revenue_row(2023, L_, "12", "01", "01", tr, "300.00"),
        revenue_row(2023, L_, "12", "01", "01", canon, "600.00"),
        revenue_row(2023, L_, "12", "01", "01", debt, "500.00"),
        revenue_row(2023, L_, "12", "01", "01", "CLASE DESCONOCIDA", "70.00"),
        revenue_row(2023, R_, "12", "01", "01", own, "999.00"),
        revenue_row(2023, L_, "12", "01", "02", "IMPUESTOS MUNICIPALES", "145.00"),
        revenue_row(2023, L_, "12", "01", "02", canon, "-245.00"),
        revenue_row(2023, L_, "12", "01", "03", debt, "80.00"),
        revenue_row(2023, L_, "12", "01", "04", own, "0.00", pia="0", pim="0.00"),
        revenue_row(2023, N_, "15", "01", "01", own, "5.00"),
        revenue_row(2023, None, "12", "01", "05", own, "1.00"),
    ]
    write_table(spark, raw, "revenue_lines", REVENUE_FIELDS, rows)
    layers = Layers(spark, raw)
    clean = layers.silver_revenue
    assert clean.count() == 11
    assert clean.select("ID_INGRESO").distinct().count() == 11
    assert clean.where(F.col("NIVEL_GOBIERNO_NOMBRE").isNull()).count() == 1
    fa = {r["UBIGEO"]: r for r in layers.fiscal_autonomy.collect()}
    assert set(fa) == {"120101", "120102", "120103"}
    a = fa["120101"]
    assert (float(a["MONTO_RECURSOS_PROPIOS"]), float(a["MONTO_TOTAL_SIN_DEUDA"]),
            float(a["MONTO_DEUDA"])) == (100.0, 1000.0, 500.0)
    assert math.isclose(a["RATIO_AUTONOMIA"], 0.1) and a["FLAG_DENOMINADOR_NEGATIVO"] is False
    b = fa["120102"]
    assert float(b["MONTO_TOTAL_SIN_DEUDA"]) == -100.0
    assert math.isclose(b["RATIO_AUTONOMIA"], -1.45) and b["FLAG_DENOMINADOR_NEGATIVO"] is True
    c = fa["120103"]
    assert c["RATIO_AUTONOMIA"] is None and c["FLAG_DENOMINADOR_NEGATIVO"] is False
    unknown = analyses.unknown_revenue_classes(clean, layers.dim_revenue_class).collect()
    assert [(r["RUBRO_NOMBRE"], r["rows"]) for r in unknown] == [("CLASE DESCONOCIDA", 1)]


def test_null_amount_keeps_line_but_all_zero_line_is_dropped(spark):
    df = spark.createDataFrame(
        [(2023, 1, "GOBIERNOS LOCALES", "01", "01", "01", "0", "0", "0"),
         (2023, 1, "GOBIERNOS LOCALES", "01", "01", "02", "0", None, "0")],
        "ANO_DOC int, MES_DOC int, NIVEL_GOBIERNO_NOMBRE string, DEPARTAMENTO_EJECUTORA string, "
        "PROVINCIA_EJECUTORA string, DISTRITO_EJECUTORA string, MONTO_PIA string, MONTO_PIM string, "
        "MONTO_RECAUDADO string",
    ).select("*", *[F.lit(None).cast("string").alias(c) for c in silver.REVENUE_PLACE_NAMES],
             F.lit("X").alias("RUBRO_NOMBRE"))
    out = silver.silver_revenue(df).collect()
    assert [r["UBIGEO"] for r in out] == ["010102"]


def _compliance_input(spark, rows):
    cols = ("UBIGEO string, ANO_ESTADISTICA int, MUNICIPALIDAD_NOMBRE string, PROVINCIA_NOMBRE string, "
            "CLASIFICACION string, MON_EMISIONPREDIAL_AFECTO decimal(18,2), MON_RECAUDACTUAL_ORDIN decimal(18,2), "
            "MON_RECAUDACTUAL_COAC decimal(18,2)")
    df = spark.createDataFrame(rows, cols)
    return silver.with_compliance_flags(df)


def _d(x):
    from decimal import Decimal
    return Decimal(str(x))


def test_compliance_flags(spark):
    rows = [("010101", 2022 + i, "A", "P", "C", _d(v), _d(0), _d(10)) for i, v in enumerate([100, 100, 0, 2100])]
    rows += [("010102", 2022 + i, "B", "P", "C", _d(v), _d(0), _d(10)) for i, v in enumerate([100, 100, 0, 2000])]
    rows += [("010103", 2022, "C", None, "C", _d(10000), _d(20000), _d(0)),
             ("010104", 2022, None, "P", "C", _d(0), _d(50), _d(0)),
             ("010105", 2022, "E", "P", "C", _d(500), _d(0), _d(0))]
    out = {(r["UBIGEO"], r["ANO"]): r for r in gold.tax_compliance(_compliance_input(spark, rows)).collect()}
    assert out[("010101", 2025)]["FLAG_EMISION_ATIPICA_ALTA"] is True
    assert not any(out[("010101", y)]["FLAG_EMISION_ATIPICA_ALTA"] for y in (2022, 2023, 2024))
    assert out[("010102", 2025)]["FLAG_EMISION_ATIPICA_ALTA"] is False
    r = out[("010103", 2022)]
    assert r["CUMPLIMIENTO_META_PREDIAL"] == 2.0 and r["FLAG_CUMPLIMIENTO_ATIPICO"] is False
    assert r["FLAG_EMISION_SOSPECHOSA"] is False and r["MUNICIPIO_ETIQUETA"] == "C"
    r = out[("010104", 2022)]
    assert r["CUMPLIMIENTO_META_PREDIAL"] is None and float(r["BRECHA_EMISION_RECAUDACION"]) == -50
    assert r["FLAG_SIN_REPORTE_RECAUDACION"] is False and r["MUNICIPIO_ETIQUETA"] is None
    assert out[("010105", 2022)]["FLAG_SIN_REPORTE_RECAUDACION"] is True
    assert out[("010105", 2022)]["MUNICIPIO_ETIQUETA"] == "E (P)"
    sweep = {r["factor"]: r["rows"] for r in analyses.threshold_sweep(gold.tax_compliance(
        _compliance_input(spark, rows))).collect()}
    assert sweep == {20: 1, 50: 0, 100: 0}


def test_repeated_district_year_fails_compliance(spark):
    rows = [("010101", 2022, "A", "P", "C", _d(1), _d(1), _d(0)), ("010101", 2022, "B", "P", "C", _d(2), _d(1), _d(0))]
    with pytest.raises(Exception, match="repeated district-year"):
        gold.tax_compliance(_compliance_input(spark, rows)).collect()


def test_peer_benchmark_and_potential(spark):
    data = [(100000, 10000), (100000, 20000), (100000, 40000), (100000, 80000), (100000, 300000), (0, 0)]
    rows = [(f"0101{i:02d}", 2023, f"M{i}", "P", "A", _d(iss), _d(col), _d(0)) for i, (iss, col) in enumerate(data)]
    rows.append(("020101", 2023, "N", "P", None, _d(1000), _d(10), _d(0)))
    rows += [(f"0301{i:02d}", 2023, f"Z{i}", "P", "G", _d(1000), _d(0), _d(0)) for i in range(2)]
    potential = gold.revenue_potential(gold.tax_compliance(_compliance_input(spark, rows)))
    out = {r["UBIGEO"]: r for r in potential.collect()}
    assert all(math.isclose(out[f"0101{i:02d}"]["P75_CUMPLIMIENTO_GRUPO"], 0.5) for i in range(6))
    expected = [40000, 30000, 10000, -30000, -250000, None]
    got = [out[f"0101{i:02d}"]["POTENCIAL_NO_APROVECHADO"] for i in range(6)]
    assert [None if g is None else float(g) for g in got] == expected
    assert out["020101"]["P75_CUMPLIMIENTO_GRUPO"] is None and out["020101"]["POTENCIAL_NO_APROVECHADO"] is None
    assert out["020101"]["FLAG_GRUPO_SIN_REFERENCIA"] is True
    assert out["030100"]["P75_CUMPLIMIENTO_GRUPO"] == 0.0 and float(out["030100"]["POTENCIAL_NO_APROVECHADO"]) == 0
    assert out["030100"]["FLAG_GRUPO_SIN_REFERENCIA"] is True
    totals = {(r["variant"], r["ANO"]): r for r in analyses.potential_total(potential).collect()}
    assert float(totals[("base", None)]["potential"]) == 80000
    assert totals[("base", None)]["yearly_mean"] == 80000.0


def test_structure_counts_and_flags(spark):
    from hacienda.config import CENSUS_COUNT_COLUMNS

    answers = {f"P23_{i}": "1" for i in range(1, 17)}
    answers["P23_14"] = " 1"
    base = {c: "1" for c in CENSUS_COUNT_COLUMNS}

    def census(ubigeo, p32_1_t, p19d_t, extra=None):
        row = {"ANO": 2023, "UBIGEO": ubigeo, "DEPARTAMENTO": "D", "PROVINCIA": "P", "DISTRITO": "X",
               "TIPOMUNI": "2", "P32": "1", "P17_8": "8", **base, **answers,
               "P32_1_T": p32_1_t, "P19D_T": p19d_t}
        row.update(extra or {})
        return row

    rows = [census("010101", "44", "1"), census("010102", "3", "0"), census("010103", None, "5"),
            census("010104", "2", " NA")]
    cols = list(rows[0])
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"`{c}` string" for c in cols))
    df = df.withColumn("ANO", F.col("ANO").cast("int"))
    census_df = silver.silver_census(df)
    empty_tax = spark.createDataFrame([], "UBIGEO string, ANO_ESTADISTICA int, CLASIFICACION string, "
                                          "CUMPLIMIENTO_META_PREDIAL double, FLAG_CUMPLIMIENTO_ATIPICO boolean")
    empty_fa = spark.createDataFrame([], "UBIGEO string, ANO int, MONTO_CANON decimal(18,2), "
                                         "MONTO_TOTAL_SIN_DEUDA decimal(18,2)")
    out = {r["UBIGEO"]: r for r in gold.municipal_structure(census_df, empty_tax, empty_fa).collect()}
    assert all(r["CANTIDAD_INSTRUMENTOS_GESTION"] == 15 for r in out.values())
    assert out["010101"]["PCT_PERSONAL_TRIBUTARIO"] == 44.0 and out["010101"]["FLAG_PERSONAL_INCONSISTENTE"]
    assert out["010102"]["PCT_PERSONAL_TRIBUTARIO"] is None and out["010102"]["FLAG_PERSONAL_INCONSISTENTE"]
    assert out["010103"]["FLAG_PERSONAL_INCONSISTENTE"] is False
    assert out["010104"]["PERSONAL_TOTAL"] is None and out["010104"]["FLAG_PERSONAL_INCONSISTENTE"] is False
    assert all(r["TIENE_DATO_PREDIAL"] is False and r["FLAG_CUMPLIMIENTO_ATIPICO"] is False for r in out.values())


def test_location_rules_and_failures(spark):
    def lines(rows):
        return spark.createDataFrame(rows, "UBIGEO string, DEPARTAMENTO_EJECUTORA_NOMBRE string, "
                                           "PROVINCIA_EJECUTORA_NOMBRE string")

    ok = gold.dim_location(lines([("150101", "LIMA", "LIMA"), ("070101", "CALLAO", "CALLAO"),
                                  ("150501", "LIMA", "CAÑETE")]))
    regions = {r["PREFIJO_UBIGEO"]: r["MACRO_REGION"] for r in ok.collect()}
    assert regions == {"1501": "Lima Metropolitana", "0701": "Lima Metropolitana", "1505": "Lima Provincias"}
    for bad, message in [([("070201", "CALLAO", "X")], "no macro-region rule"),
                         ([("990101", "X", "Y")], "no macro-region rule"),
                         ([("120101", "JUNIN", "HUANCAYO"), ("120102", "JUNÍN", "HUANCAYO")], "more than one way")]:
        with pytest.raises(Exception, match=message):
            gold.dim_location(lines(bad)).collect()
    conflicts = {r["PREFIJO_UBIGEO"]: (r["spellings"], r["covered"]) for r in audits.location_rule_conflicts(
        lines([("120101", "JUNIN", "HUANCAYO"), ("120102", "JUNÍN", "HUANCAYO"), ("990101", "X", "Y"),
               ("150101", "LIMA", "LIMA")])).collect()}
    assert conflicts == {"1201": (2, True), "9901": (1, False)}


def test_homonyms_get_distinct_labels(spark):
    rows = [("120105", 2023, "CHILCA", "HUANCAYO", "A", _d(1), _d(1), _d(0)),
            ("150505", 2023, "CHILCA", "CAÑETE", "A", _d(1), _d(1), _d(0))]
    tc = gold.tax_compliance(_compliance_input(spark, rows))
    assert sorted(r["MUNICIPIO_ETIQUETA"] for r in tc.collect()) == ["CHILCA (CAÑETE)", "CHILCA (HUANCAYO)"]
    amb = analyses.ambiguous_names(tc).collect()
    assert [(r["MUNICIPALIDAD_NOMBRE"], r["codes"], r["labels"]) for r in amb] == [("CHILCA", 2, 2)]


def test_dimension_checks_do_not_leak_onto_joined_rows(spark):
    """A compliance prefix missing from a valid dimension is left out, not a failure."""
    lines = spark.createDataFrame([("150101", "LIMA", "LIMA"), ("120101", "JUNIN", "HUANCAYO")],
                                  "UBIGEO string, DEPARTAMENTO_EJECUTORA_NOMBRE string, "
                                  "PROVINCIA_EJECUTORA_NOMBRE string")
    location = gold.dim_location(lines)
    rows = [("150101", 2023, "A", "P", "A", _d(10), _d(5), _d(0)),
            ("60101", 2023, "B", "P", "A", _d(10), _d(5), _d(0)),
            ("990101", 2023, "C", "P", "B", _d(10), _d(5), _d(0))]
    tc = gold.tax_compliance(_compliance_input(spark, rows))
    cross = {r["CLASIFICACION"]: r["total"] for r in analyses.class_region_crosstab(tc, location).collect()}
    assert cross == {"A": 1}
    orphans = {r["PREFIJO_UBIGEO"]: r["rows"] for r in audits.orphan_prefixes(tc, location).collect()}
    assert orphans == {"6010": 1, "9901": 1}
