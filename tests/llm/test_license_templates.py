"""Licence phrases against a plain search, and templates with and without their optional parts."""

from __future__ import annotations

import re

from hacienda.llm import license_templates as lt
from tests.llm.rows import ODD_TEXTS, documents

MIT = re.sub(r"\[\[copyright.*?\]\]", "Copyright 2020 A. N. Author", lt.TEMPLATES["mit-text"]).replace("{{2-12}}", "the authors")
NOTICES = [
    "Licensed under the Apache License, Version 2.0. Or the apache LICENSE",
    "licensed under the apache license",
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0.",
    "the mit license the MIT license",
    re.sub(r"[\[\]]", " ", MIT),
    re.sub(r"[\[\]]", " ", MIT).replace("liable", "answerable"),
]
LABELS = ["apache,apache-notice", "apache,apache-notice", "gpl,gpl-notice", "cc-by,cc-by-notice", "mit", "mit,mit-text", "mit"]


def test_documents(spark):
    texts = [*ODD_TEXTS, *NOTICES]
    rows = {r.doc_id: r for r in lt.license_labels(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        starts = [at for p in lt.PHRASES for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        assert (rows[i].n_words, rows[i].n_base, rows[i].first_word, rows[i].last_word) == (len(words), len(starts), min(starts, default=None), max(starts, default=None))
    n = len(ODD_TEXTS)
    assert [rows[n + i].labels for i in range(len(NOTICES))] == LABELS
    assert all((rows[n + i].score == 1) == ("-" in label.replace("cc-by,", "")) for i, label in enumerate(LABELS))
    assert all(rows[i].score == 0 for i in range(n))
    assert lt.license_labels(documents(spark, [])).count() == 0


def test_replaceable_parts_have_bounds():
    automaton = lt.compile_template("a {{1-2}} b [[c]] d")
    accepted = {t: lt.run(automaton, t.encode().split(), 0) == 1 for t in ("a x b d", "a x y b c d", "a b d", "a x y z b d", "a x b c", "a b b d")}
    assert accepted == {"a x b d": True, "a x y b c d": True, "a b d": False, "a x y z b d": False, "a x b c": False, "a b b d": True}


def test_texts_cut_off_early_get_their_share():
    scanner = lt.Scanner(lt.PHRASES, lt.TEMPLATES)
    words = re.sub(r"[\[\]]", " ", MIT).split()
    start, shares = words.index("permission"), []
    for n in (5, 20, 60, 90):
        *_, labels, score = scanner.scan(" ".join(words[start : start + n]).encode())
        assert labels == ""
        shares.append(score)
    assert shares == sorted(set(shares)) and 0 < shares[0] and 0.4 < shares[-1] < 1


def test_bsd_texts():
    scanner = lt.Scanner(lt.PHRASES, lt.TEMPLATES)
    for label in ("bsd-2-text", "bsd-3-text", "bsd-4-text"):
        text = lt.TEMPLATES[label].replace("[[{{1-1}}]]", "*").replace("{{1-1}}", "its")
        text = re.sub(r"\{\{.*?\}\}", "the copyright holders", text)
        *_, labels, score = scanner.scan(re.sub(r"[\[\]]", " ", text).encode())
        assert (labels, score) == (label, 1)
