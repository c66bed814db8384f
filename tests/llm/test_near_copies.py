"""Near-copy groups against all pairs of fingerprints, and dense groups against the plain way."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from hacienda.llm import simhash
from hacienda.llm.components import components
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_fingerprint(text, k=4):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict, most=4) -> dict:
    """Smallest id reachable over pairs that differ in at most `most` bits."""
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= most:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in ids}


def test_groups_of_texts(spark):
    base = prose(5, 300)
    copies = [" ".join(w if random.Random(s * 999 + i).random() > 0.01 else "zz" for i, w in enumerate(base.split())) for s in range(25)]
    texts = [*ODD_TEXTS, base, base.upper(), *copies, *(prose(s, 40) for s in range(100, 160))]
    found = {r.doc_id: r for r in simhash.near_copies(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints)


@pytest.mark.parametrize("crowd", [1000, 3, 0])
def test_links_connect_the_same_groups_however_crowded_the_cells(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "COMPARED_IN_A_CELL", crowd)
    draw, values = random.Random(3), []
    for _ in range(30):
        centre = draw.getrandbits(64)
        values += [centre ^ sum(1 << b for b in draw.sample(range(64), draw.choice([0, 1, 2, 4, 5]))) for _ in range(6)]
    values += [0, (1 << 64) - 1, 1 << 63]
    signed = [v - (1 << 64) if v >> 63 else v for v in dict.fromkeys(values)]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    links = simhash.link_fingerprints(prints)
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 4 for r in links.collect())
    found = {v: v for v in signed} | {r.node: r.root for r in components(links).collect()}
    assert found == plain_groups({v: v & (1 << 64) - 1 for v in signed})


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "x bigint, y bigint")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_no_documents(spark):
    assert simhash.near_copies(documents(spark, [])).count() == 0


def test_a_missing_id_never_names_a_group(spark):
    rows = [(None, "some text"), (4, "some text"), (None, "another one altogether")]
    found = simhash.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (-1, 4), (4, 4)]


def test_a_dense_cell_returns_a_tree():
    """A thousand fingerprints within 4 bits of each other, and two of another group, in one cell."""
    draw = random.Random(1)
    dense = list({sum(1 << b for b in draw.sample(range(64), 2)) for _ in range(1000)})
    prints = np.array([*dense, (1 << 64) - 1, (1 << 64) - 2], np.uint64)
    ones, others = simhash.spanning_links(prints, 4)
    assert len(ones) == len(dense)  # one less than its members in each of the two groups
    assert (np.bitwise_count(prints[ones] ^ prints[others]) <= 4).all()
    found = {i: i for i in range(len(prints))}
    for one, other in zip(ones.tolist(), others.tolist()):
        found[other] = found[one]
    assert len(set(found.values())) == 2
