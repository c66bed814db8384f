"""Small tables made up for the tests; no text, address or number in them is real."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, part int, rank string"


def documents(spark, texts, first_id=0):
    """Rows of the document table with two more columns whose names operators use themselves."""
    rows = [(first_id + i, t, "en", "made-up", len(t or ""), 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n_words: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{int(vocabulary * draw.random() ** 2)}" for _ in range(n_words))


ODD_TEXTS = [None, "", " \t\n", "one", "Ünïcode É é ß word", "a b \x1c c", "same text here", "same text here", "x" * 50_000, prose(1, 20_000)]
