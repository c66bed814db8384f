"""Reports without a SQL twin, checked against plain pandas versions on the given tables."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from hacienda import jobs
from hacienda.config import TAX_AMOUNT_COLUMNS

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _amount(text):
    if text is None or not PLAIN.fullmatch(text):
        return None
    return round(float(text), 2)


def _candidates(raw_dir: str) -> pd.DataFrame:
    stats = pd.read_parquet(os.path.join(raw_dir, "tax_statistics.parquet"))
    stats["pos"] = range(len(stats))
    forms = pd.read_parquet(os.path.join(raw_dir, "tax_forms.parquet"))
    forms = forms.drop_duplicates(["ANO_APLICACION", "PERIODO", "FORMULARIO_ID"], keep="first")
    forms["fee"] = forms["TITULO"].fillna("").str.upper().str.contains("ARBITRIO")
    rows = stats[(stats.MES_ESTADISTICA == 13) & stats.ANO_ESTADISTICA.between(2022, 2025)]
    rows = rows.merge(forms[["ANO_APLICACION", "PERIODO", "FORMULARIO_ID", "fee"]], how="left",
                      on=["ANO_APLICACION", "PERIODO", "FORMULARIO_ID"])
    rows["fee"] = rows["fee"].astype("boolean").fillna(False).astype(bool)
    long = []
    for a in TAX_AMOUNT_COLUMNS:
        part = rows[["SEC_EJEC", "ANO_ESTADISTICA", "ANO_APLICACION", "PERIODO", "fee", "pos"]].copy()
        part["amount_column"] = a
        part["value"] = rows[a].map(_amount)
        long.append(part)
    out = pd.concat(long)
    return out[out["value"].notna() & (out["value"] != 0)]


def _round_winners(cands: pd.DataFrame) -> pd.DataFrame:
    """Per entity-year, amount and round: the best candidate (non-fee first, then table order)."""
    ordered = cands.sort_values(["fee", "pos"], ascending=[False, True])
    return ordered.groupby(["SEC_EJEC", "ANO_ESTADISTICA", "amount_column", "ANO_APLICACION", "PERIODO"]).tail(1)


def test_restatement_audit_matches_pandas(spark, sf01):
    winners = _round_winners(_candidates(sf01)).sort_values(["ANO_APLICACION", "PERIODO"])
    expected = set()
    for key, g in winners.groupby(["SEC_EJEC", "ANO_ESTADISTICA", "amount_column"]):
        if len(g) < 2:
            continue
        latest, earlier = g.iloc[-1]["value"], g.iloc[-2]["value"]
        factor = abs(earlier) / abs(latest)
        if factor >= 1000 or factor <= 0.001:
            expected.add((str(key[0]), int(key[1]), key[2], round(earlier, 2), round(latest, 2)))
    got = {(r["SEC_EJEC"], r["ANO_ESTADISTICA"], r["amount_column"], float(r["earlier_value"]),
            float(r["latest_value"])) for r in jobs.restatement_audit(spark, sf01).collect()}
    assert got == expected and expected


def test_fee_form_tiebreaks_match_pandas(spark, sf01):
    cands = _candidates(sf01)
    expected = set()
    for key, g in cands.groupby(["SEC_EJEC", "ANO_ESTADISTICA", "amount_column"]):
        top = g[(g.ANO_APLICACION * 10 + g.PERIODO) == (g.ANO_APLICACION * 10 + g.PERIODO).max()]
        fee, tax = top[top.fee].sort_values("pos"), top[~top.fee].sort_values("pos")
        if len(fee) and len(tax) and fee.iloc[-1]["value"] != tax.iloc[-1]["value"]:
            expected.add((str(key[0]), int(key[1]), key[2], tax.iloc[-1]["value"], fee.iloc[-1]["value"]))
    got = {(r["SEC_EJEC"], r["ANO_ESTADISTICA"], r["amount_column"], float(r["kept_value"]), float(r["fee_value"]))
           for r in jobs.fee_form_tiebreaks(spark, sf01).collect()}
    assert got == expected


def _structure(spark, raw_dir) -> pd.DataFrame:
    return jobs.municipal_structure(spark, raw_dir).toPandas()


def test_stratified_comparison_matches_pandas(spark, sf01):
    ms = _structure(spark, sf01)
    rows = ms[ms.TIENE_DATO_PREDIAL & ms.CUMPLIMIENTO_META_PREDIAL.notna() & ~ms.FLAG_CUMPLIMIENTO_ATIPICO].copy()
    office = rows.TIENE_AREA_TRIBUTARIA.fillna("").str.strip() == "1"
    staff = rows.PERSONAL_AREA_TRIBUTARIA
    rows["tax_office"] = np.where(~office, "none", np.where(staff.isna() | (staff < 5), "small", "large"))
    rows["canon"] = np.where(rows.PCT_CANON.isna(), None, np.where(rows.PCT_CANON >= 0.5, "high", "low"))
    first, last = {"canon": "low", "tax_office": "none"}, {"canon": "high", "tax_office": "large"}
    expected = {}
    for exposure in ("canon", "tax_office"):
        sub = rows[rows[exposure].notna()]
        strata = [("ALL", sub)] + [(c, g) for c, g in sub.groupby("CLASIFICACION")]
        means = {s: g.groupby(exposure)["CUMPLIMIENTO_META_PREDIAL"].agg(["count", "mean"]) for s, g in strata}

        def diff(m):
            if first[exposure] in m.index and last[exposure] in m.index:
                return m.loc[last[exposure], "mean"] - m.loc[first[exposure], "mean"]
            return None

        pooled = diff(means["ALL"])
        for s, m in means.items():
            d = diff(m)
            rev = None if s == "ALL" or d is None or pooled is None else bool(np.sign(d) != np.sign(pooled))
            for b, r in m.iterrows():
                expected[(exposure, b, s)] = (int(r["count"]), round(r["mean"], 9), rev)
    got = {(r["exposure"], r["bin"], r["stratum"]): (r["rows"], round(r["mean_compliance"], 9), r["reversal"])
           for r in jobs.stratified_comparison(spark, sf01).collect()}
    assert got == expected


def test_staffing_model_matches_numpy(spark, data_root_sf1):
    ms = _structure(spark, data_root_sf1)
    rows = ms[ms.TIENE_DATO_PREDIAL & ~ms.FLAG_CUMPLIMIENTO_ATIPICO & ms.CUMPLIMIENTO_META_PREDIAL.notna()
              & ms.PCT_PERSONAL_TRIBUTARIO.notna() & ms.PCT_PERSONAL_NOMBRADO.notna() & ms.PCT_CANON.notna()]
    x = np.column_stack([np.ones(len(rows)), rows.PCT_PERSONAL_TRIBUTARIO, rows.PCT_PERSONAL_NOMBRADO,
                         rows.CANTIDAD_INSTRUMENTOS_GESTION.astype(float),
                         (rows.TIENE_AREA_TRIBUTARIA.fillna("").str.strip() == "1").astype(float), rows.PCT_CANON])
    beta, *_ = np.linalg.lstsq(x, rows.CUMPLIMIENTO_META_PREDIAL.to_numpy(), rcond=None)
    got = {r["term"]: (r["coefficient"], r["rows"]) for r in jobs.compliance_staffing_model(spark, data_root_sf1).collect()}
    terms = ["intercept", "PCT_PERSONAL_TRIBUTARIO", "PCT_PERSONAL_NOMBRADO", "CANTIDAD_INSTRUMENTOS_GESTION",
             "tax_office", "PCT_CANON"]
    for t, b in zip(terms, beta):
        assert math.isclose(got[t][0], b, rel_tol=1e-6, abs_tol=1e-9) and got[t][1] == len(rows)


@pytest.mark.parametrize("rows,offices,left_out", [
    (0, "1", {"intercept", "PCT_PERSONAL_TRIBUTARIO", "PCT_PERSONAL_NOMBRADO", "CANTIDAD_INSTRUMENTOS_GESTION", "tax_office", "PCT_CANON"}),
    (2, "12", {"PCT_PERSONAL_NOMBRADO", "CANTIDAD_INSTRUMENTOS_GESTION", "tax_office", "PCT_CANON"}),
    (40, "1", {"tax_office"}), (40, "2", {"tax_office"}), (40, "12", set())])
def test_staffing_model_leaves_out_terms_that_others_explain(spark, rows, offices, left_out):
    from hacienda.plans.analyses import MODEL_FEATURES, compliance_staffing_model

    draw = np.random.default_rng(3)
    made_up = [(True, False, *draw.random(3).tolist(), int(draw.integers(0, 9)), offices[i % len(offices)], float(draw.random()))
               for i in range(rows)]
    names = ("TIENE_DATO_PREDIAL boolean, FLAG_CUMPLIMIENTO_ATIPICO boolean, CUMPLIMIENTO_META_PREDIAL double, PCT_PERSONAL_TRIBUTARIO double, "
             "PCT_PERSONAL_NOMBRADO double, CANTIDAD_INSTRUMENTOS_GESTION int, TIENE_AREA_TRIBUTARIA string, PCT_CANON double")
    fit = compliance_staffing_model(spark.createDataFrame(made_up, names)).collect()
    got = {r["term"]: r["coefficient"] for r in fit}
    assert [r["rows"] for r in fit] == [rows] * 6
    assert {t for t, c in got.items() if c is None} == left_out
    columns = {"intercept": [1.0] * rows, **dict(zip(MODEL_FEATURES, ([r[3] for r in made_up], [r[4] for r in made_up], [r[5] for r in made_up],
                                                                      [float(r[6] == "1") for r in made_up], [r[7] for r in made_up])))}
    kept = [t for t in columns if t not in left_out]
    if kept:
        beta, *_ = np.linalg.lstsq(np.column_stack([columns[t] for t in kept]), np.array([r[2] for r in made_up]), rcond=None)
        assert np.allclose([got[t] for t in kept], beta, rtol=1e-6)


@pytest.fixture(scope="module")
def data_root_sf1():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_approx_peer_percentile_is_within_rank_error(spark, sf01):
    tc = jobs.tax_compliance(spark, sf01).toPandas()
    clean = tc[tc.CLASIFICACION.notna() & tc.CUMPLIMIENTO_META_PREDIAL.notna() & ~tc.FLAG_CUMPLIMIENTO_ATIPICO]
    got = {(r["CLASIFICACION"], r["ANO"]): (r["rows"], r["p75_approx"]) for r in
           jobs.approx_peer_percentile(spark, sf01).collect()}
    groups = clean.groupby(["CLASIFICACION", "ANO"])["CUMPLIMIENTO_META_PREDIAL"]
    assert set(got) == set(groups.groups)
    for key, values in groups:
        rows, approx = got[key]
        assert rows == len(values)
        ordered = sorted(values)
        slack = math.ceil(0.01 * rows)
        ranks = [k + 1 for k, v in enumerate(ordered) if v == approx]
        assert ranks and any(abs(r - 0.75 * rows) <= slack for r in ranks), (key, approx, ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_districts_is_close(spark, scale):
    raw = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = {r["ANO_DOC"]: r["districts"] for r in jobs.distinct_district_count(spark, raw).collect()}
    approx = {r["ANO_DOC"]: r["districts_approx"] for r in jobs.approx_distinct_districts(spark, raw).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert approx[k] == n if n <= 100 else abs(approx[k] - n) <= 0.05 * n
