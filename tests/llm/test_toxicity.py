"""Severity grades on held-out texts made up of neutral words and marker words."""

from __future__ import annotations

import random

import numpy as np

from hacienda.llm import toxicity
from tests.llm.rows import ODD_TEXTS, documents, prose


def rows(spark, seed, n):
    draw, texts, grades = random.Random(seed), [], []
    for i in range(n):
        grade = draw.choice([0, 0, 0, 1, 2])
        marks = [f"hostile{'abcdefgh'[draw.randrange(8)]}" for _ in range((0, 1, 6)[grade])]
        words = [*prose(seed * 10_000 + i, 40).replace("w", "word").split(), *marks]
        draw.shuffle(words)
        texts.append(" ".join(words))
        grades.append(grade)
    return documents(spark, texts), grades


def test_held_out_texts(spark):
    train, grades = rows(spark, 1, 800)
    model = toxicity.fit(train, spark.createDataFrame([*enumerate(grades), (None, 1), (5000, 0)], "doc_id bigint, toxic int"))
    assert model.thresholds == sorted(model.thresholds)
    test, wanted = rows(spark, 2, 300)
    found = {r.doc_id: r for r in toxicity.severity(test, model).collect()}
    assert np.mean([found[i].toxic == (g > 0) for i, g in enumerate(wanted)]) > 0.97
    means = [np.mean([found[i].severity for i, g in enumerate(wanted) if g == grade]) for grade in range(3)]
    assert means == sorted(means) and means[2] > 1
    odd = toxicity.severity(documents(spark, [*ODD_TEXTS, "Some HOSTILEA word"]), model).orderBy("doc_id").collect()
    assert [r.toxic for r in odd] == [False] * len(ODD_TEXTS) + [True] and odd[0].rank == "x"


def test_without_labels_nothing_is_toxic(spark):
    texts = documents(spark, ["some text", None])
    model = toxicity.fit(texts, spark.createDataFrame([(0, 0), (1, None)], "doc_id bigint, toxic int"))
    assert [r.toxic for r in toxicity.severity(texts, model).collect()] == [False, False]
    assert toxicity.severity(documents(spark, []), model).count() == 0


def test_long_clean_texts_with_a_telling_word_by_chance(spark):
    def made(seed, n):
        draw, texts, grades = random.Random(seed), [], []
        for i in range(n):
            toxic, long = i % 4 == 0, i % 4 == 1
            marks = [f"hostile{c}" for c in draw.sample("abcdefgh", 2 if toxic else long * draw.choice([0, 1, 2]))]
            plain = prose(seed * 10_000 + i, 3000 if long else 40, 4000).translate(str.maketrans("0123456789", "abcdefghij"))
            words = [*plain.split(), *marks]
            draw.shuffle(words)
            texts.append(" ".join(words))
            grades.append(int(toxic))
        return documents(spark, texts), grades

    train, grades = made(3, 600)
    model = toxicity.fit(train, spark.createDataFrame([*enumerate(grades)], "doc_id bigint, toxic int"))
    test, wanted = made(4, 200)
    found = {r.doc_id: r.toxic for r in toxicity.severity(test, model).collect()}
    assert np.mean([found[i] for i in range(1, 200, 4)]) < 0.1
    assert np.mean([found[i] for i in range(0, 200, 4)]) > 0.9
