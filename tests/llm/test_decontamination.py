"""Benchmark passages against a search of every window in every text."""

from __future__ import annotations

import hashlib
import re

from hacienda.llm import decontamination
from tests.llm.rows import ODD_TEXTS, documents, prose


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(texts, items, size=10):
    out = {}
    for doc_id, text in enumerate(texts):
        own, hit, named = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            for i in range(max(1, len(w) - size + 1)) if w else ():
                window = w[i : i + size]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        named.add(str(item_id))
        out[doc_id] = (len(own), len(hit), len(named), hashlib.sha256(",".join(sorted(named)).encode()).hexdigest(), bool(hit))
    return out


def found(spark, texts, items):
    table = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.contamination(documents(spark, texts), table).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: tuple(r)[1:] for r in rows}


def test_passages_at_any_place(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_WORDS", 16)
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 40)
    items = [(i, prose(i, 30)) for i in range(8)] + [(20, "w1 W2"), (21, "É-é, ß"), (22, None), (23, "..."), (24, prose(3, 30)), (100, "word")]
    whole, cut = prose(2, 30).split(), prose(5, 30).split()
    texts = [t for t in ODD_TEXTS if len(t or "") < 40_000] + [prose(50 + s, 80) for s in range(20)]
    for at in range(0, 40, 3):
        texts.append(f"{prose(90, at)} {' '.join(whole[at % 15 : at % 15 + 14])}! {prose(91, 20)}")
        texts.append(f"{prose(92, at)} {', '.join(cut[: at % 12]).upper()}")
    texts.append(" ".join(whole * 5))
    assert found(spark, texts, items) == plain(texts, items)


def test_long_texts_and_no_benchmark(spark):
    items = [(1, prose(1, 25))]
    texts = [prose(1, 20_000), None]
    assert found(spark, texts, items) == plain(texts, items)
    assert found(spark, texts, []) == plain(texts, [])
    assert found(spark, [], items) == {}
