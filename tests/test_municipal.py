"""Monthly collections, instruments, peers and comment grades on small cases worked by hand; all figures are made up."""

from __future__ import annotations

import math
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from hacienda import jobs
from hacienda.plans import gold
from hacienda.plans.comments import median_grades, severity_labels
from hacienda.plans.municipal import closest_peers, management_instruments, monthly_collections


def test_collections_by_month(spark):
    local, own, canon = "GOBIERNOS LOCALES", "RECURSOS DIRECTAMENTE RECAUDADOS", "CANON Y SOBRECANON, REGALIAS, RENTA DE ADUANAS Y PARTICIPACIONES"
    lines = [("010101", 2023, 1, own, 100), ("010101", 2023, 1, own, 100), ("010101", 2023, 2, canon, 50), ("010101", 2024, 2, own, 300), ("020101", 2024, 1, own, -5)]
    clean = spark.createDataFrame([(u, y, m, local, c, D(a)) for u, y, m, c, a in lines],
                                  "UBIGEO string, ANO_DOC int, MES_DOC int, NIVEL_GOBIERNO_NOMBRE string, RUBRO_NOMBRE string, MONTO_RECAUDADO decimal(18,2)")
    months = spark.createDataFrame([(2023, 1), (2023, 2), (2023, 3), (2024, 1), (2024, 2)], "ANO_DOC int, MES_DOC int")
    classes = gold.dim_revenue_class(spark)
    assert {own, canon} <= {r.RUBRO_NOMBRE for r in classes.collect()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in monthly_collections(months, clean, classes).collect()}
    assert found == {
        ("010101", 2023, 1): (200, 200, 200, 200, None, None, None),
        ("010101", 2023, 2): (0, 50, 200, 250, None, None, None),
        ("010101", 2023, 3): (0, 0, 200, 250, None, None, None),
        ("010101", 2024, 1): (0, 0, 0, 0, 200, -1.0, 0.0),
        ("010101", 2024, 2): (300, 300, 300, 300, 200, 0.5, 300.0),
        ("020101", 2024, 1): (-5, -5, -5, -5, None, None, None),
        ("020101", 2024, 2): (0, 0, -5, -5, None, None, None),
    }
    with pytest.raises(Exception, match="without district code"):
        monthly_collections(months, clean.selectExpr("CAST(NULL AS STRING) AS UBIGEO", *clean.columns[1:]), classes).collect()


def test_instruments_and_what_changed(spark):
    census = spark.createDataFrame([
        ("010101", 2022, "1 ", " 2019 ", " Act 7 ", "1", "2", None),
        ("010101", 2023, "2", "n.d.", "", " 2", "1", "1"),
        ("010101", 2025, "1", "2030", None, "x", None, " 1"),
    ], "UBIGEO string, ANO int, P23_1 string, P23_1_1 string, P23_1_2 string, P23_1_3 string, P23_4 string, P23_14 string")
    found = sorted(tuple(r) for r in management_instruments(census).collect())
    assert found == [
        ("010101", 2022, 1, True, 2019, "Act 7", True, 3, None),
        ("010101", 2022, 4, False, None, None, None, None, None),
        ("010101", 2023, 1, False, None, None, False, None, "lost"),
        ("010101", 2023, 4, True, None, None, None, None, "gained"),
        ("010101", 2023, 14, True, None, None, None, None, None),
        ("010101", 2025, 1, True, 2030, None, None, -5, None),
        ("010101", 2025, 14, True, None, None, None, None, None),
    ]


@pytest.mark.parametrize("block", [2000, 7])
def test_peers_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("hacienda.plans.municipal.COMPARED_IN_A_TASK", block)
    draw = random.Random(5)
    rows = [(f"{i:06d}", y, draw.randint(0, 40), draw.choice([0.5, None, 0.25]), 3, draw.choice([0.1, 0.7]), draw.choice([None, 0.8, 0.9]), draw.random() < 0.2, draw.choice([100, 5000]))
            for y in (2022, 2023) for i in range(60)]
    kinds = "UBIGEO string, ANO int, PERSONAL_TOTAL int, PCT_PERSONAL_NOMBRADO double, CANTIDAD_INSTRUMENTOS_GESTION int, PCT_CANON double, CUMPLIMIENTO_META_PREDIAL double, FLAG_CUMPLIMIENTO_ATIPICO boolean, MONTO_TOTAL_SIN_DEUDA int"
    table = spark.createDataFrame(rows, kinds)
    found = sorted((r.ANO, r.UBIGEO, r.position, r.peer_ubigeo) for r in closest_peers(table.drop("MONTO_TOTAL_SIN_DEUDA"), table).collect())
    expected = []
    for year in (2022, 2023):
        known = [r for r in rows if r[1] == year and r[2] > 0 and r[3] is not None]
        columns = list(zip(*((math.log(r[2]), math.log(r[8]), r[3], r[5]) for r in known)))  # all have the same instruments
        means = [sum(c) / len(c) for c in columns]
        spreads = [math.sqrt(sum((x - m) ** 2 for x in c) / len(c)) for c, m in zip(columns, means)]
        for i, r in enumerate(known):
            away = sorted((round(math.dist(*([c[k] / s for c, s in zip(columns, spreads)] for k in (i, j))), 9), o[0]) for j, o in enumerate(known) if j != i and o[6] is not None and not o[7])
            expected += [(year, r[0], n, code) for n, (_, code) in enumerate(away[:10], 1)]
    assert found == sorted(expected)


def test_grades_of_comments(spark):
    """Raters agree on two made-up words; a text that only its own raters know gets no grade from them."""
    draw = random.Random(3)
    words = ["calle", "recibo", "parque", "luz", "cola", "caja"]
    texts = {i: " ".join(draw.choices(words, k=5)) + (" zafio" if i % 4 == 0 else " vil zafio" if i % 4 == 1 else "") for i in range(600)} | {900: None, 901: "", 902: "único", 903: "único"}
    ratings = [(i, n, {0: 2, 1: 4}.get(i % 4, 0)) for i in range(0, 600) for n in range(2)] + [(902, 1, 4), (902, 1, 4), (903, 2, 4), (1, 9, None), (1, 9, 7), (5000, 1, 4)]
    comments = spark.createDataFrame(list(texts.items()), "comment_id bigint, text string")
    graded = spark.createDataFrame(ratings, "comment_id bigint, rater_id bigint, grade int")
    found = {r.comment_id: (r.ratings, r.grade, r.severity) for r in severity_labels(comments, graded).collect()}
    assert len(found) == len(texts)
    assert found[1] == (2, 4, 4) and found[4] == (2, 2, 2) and found[2] == (2, 0, 0)
    assert found[900] == found[901] == (0, None, 0)
    assert found[902][:2] == (2, 4) and found[902][2] == found[903][2] == 0
    assert {r.severity for r in severity_labels(comments, graded.limit(0)).collect()} == {0}
    halves = spark.createDataFrame([(1, 1, 0), (1, 2, 3), (2, 1, 4), (2, 2, 1), (2, 3, 1)], graded.schema)
    assert sorted(tuple(r) for r in median_grades(halves).collect()) == [(1, 2, 0), (2, 3, 1)]


def test_comments_of_one_file_are_graded_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr("hacienda.plans.comments.COMMENTS_PER_TASK", 10)
    comments = spark.createDataFrame([(i, f"calle {i}") for i in range(200)], "comment_id bigint, text string").coalesce(1)
    found = severity_labels(comments, spark.createDataFrame([], "comment_id bigint, rater_id bigint, grade int"))
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 200 and max(r["count"] for r in tasks) <= 30


def test_registered_jobs_have_their_columns(spark, sf001):
    assert jobs.monthly_collections(spark, sf001).columns[:5] == ["UBIGEO", "ANO", "MES_DOC", "own", "total"]
    assert jobs.closest_peers(spark, sf001).columns[-2:] == ["compliance", "peer_compliance"]
