"""Log-probabilities against plain dictionaries of counts, and Elias-Fano sequences against their values."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from hacienda.llm import ngram_model
from tests.llm.rows import ODD_TEXTS, documents, prose


def tokens(text):
    return [*"".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split(), b"\n"]


@pytest.mark.parametrize("frequent_share", [0.002, 0.05, 1.0])
def test_scores(spark, monkeypatch, frequent_share):
    monkeypatch.setattr(ngram_model, "FREQUENT_SHARE", frequent_share)
    train = [*ODD_TEXTS, *(prose(s, 60) for s in range(20))]
    texts = [*train, *(prose(s, 60, 700) for s in range(50, 60)), "never seen before"]
    one, two = Counter(), Counter()
    for t in train:
        own = tokens(t)
        one.update(own)
        two.update(zip([b"\n", *own], own))
    total = sum(one.values())
    z = total + 0.1 * (len(one) + 1)
    model = ngram_model.fit(documents(spark, train))
    assert (model.tokens, model.types) == (total, len(one))

    def left_out(m):
        pairs = sum(c * math.log(c - 1 + m * (one[w] - 0.9) / z) for (_, w), c in two.items())
        return pairs - sum(c * math.log(c - 1 + m) for c in one.values())

    assert model.prior == max(ngram_model.PRIORS, key=left_out)
    found = {r.doc_id: r for r in ngram_model.log_probabilities(documents(spark, texts), model).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        own, m = tokens(t), model.prior
        base = sum(math.log10((one[w] + 0.1) / z) for w in own)
        score = sum(math.log10((two[h, w] + m * (one[w] + 0.1) / z) / (one[h] + m)) for h, w in zip([b"\n", *own], own))
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(one[w] > 0 for w in own))
        assert found[i].base_score == pytest.approx(base, rel=1e-9)
        assert found[i].score == pytest.approx(score, rel=1e-3)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b"), (None, "a b"), (1, "a b"), (1, "a b"), (2, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = ngram_model.log_probabilities(frame, ngram_model.fit(frame)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 3), (0, 3), (1, 3), (1, 3), (2, 1)]
    assert len({round(r.score, 9) for r in found}) == 2


def test_texts_of_one_id_keep_their_own_figures(spark):
    rows = [(1, "a b"), (1, "a b c d e"), (None, "a"), (None, "b c d")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = ngram_model.fit(frame)
    found = sorted((r.n_tokens, r.doc_id, r.score) for r in ngram_model.log_probabilities(frame, model).collect())
    alone = [ngram_model.log_probabilities(frame.where(f"text = '{t}'"), model).first().score for t in ("a", "a b", "b c d", "a b c d e")]
    assert [(n, i) for n, i, _ in found] == [(2, None), (3, 1), (4, None), (6, 1)]
    assert [s for *_, s in found] == pytest.approx(alone)


def test_packed_pairs_take_few_bytes(spark):
    """Pairs go through a shuffle, so a text's id must not go along with each of its parts, nor a row number with each pair."""
    texts = [prose(s, 60) for s in range(500)]

    def blocks(batches):
        return ngram_model._blocks(batches, 50, np.zeros(0, np.uint64), per_row=True)

    found = documents(spark, texts).coalesce(1).select("doc_id", "text").mapInArrow(blocks, ngram_model.BLOCK).collect()
    size = sum(len(r[c]) for r in found for c in ("words", "runs", "contexts", "numbers", "ids"))
    assert size < 7 * sum(len(tokens(t)) for t in texts)


@pytest.mark.parametrize("values", [[], [0], [255, 0, 3], [256, 1], [70_000, 5], [2**40, 7]])
def test_packed_integers(values):
    assert ngram_model.unpacked(ngram_model.packed(np.array(values, np.int64)), len(values)).tolist() == values


def test_no_documents(spark):
    none = documents(spark, [])
    assert ngram_model.log_probabilities(none, ngram_model.fit(none)).count() == 0
    untrained = ngram_model.log_probabilities(documents(spark, ["a b"]), ngram_model.fit(none)).first()
    assert (untrained.n_tokens, untrained.n_known) == (3, 0)


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 2**64 - 1], list(range(0, 9999, 7)), np.sort(np.random.default_rng(1).integers(0, 2**63, 500)).tolist()])
def test_sequences(values):
    assert ngram_model.expand(ngram_model.compress(np.array(values, np.uint64))).tolist() == values
