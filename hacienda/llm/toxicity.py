"""Severity of toxic language by cumulative-link ordinal regression on the words of a text.

One weight per feature is shared by all grades; ordered thresholds cut the weighted sum into grades:
P(grade > k) = sigmoid(sum - threshold_k). The expected severity is the sum of these probabilities.
Long texts hold some telling words by chance, so the sum of a text longer than the usual toxic one is lowered.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hacienda.llm.storage import saved

#: Labelled documents that the model is fitted on, of each kind at most.
FITTED_TOXIC, FITTED_CLEAN = 5_000, 15_000
#: Features kept, those that tell most; and the least log-likelihood ratio of a kept one.
MOST_FEATURES, LEAST_RATIO = 4_000, 25.0
#: How many clean texts wrongly rejected weigh as much as one toxic text missed.
MISSED_COSTS = 3.0
_WORD = re.compile(r"[^\W\d_]+")


class SeverityModel(NamedTuple):
    """Weights by feature, one threshold for each grade above 0, and what accounts for long texts: the
    weight of their excess size, 0 or less, and the distinct words of a usual toxic text."""

    weights: dict[str, float]
    thresholds: list[float]
    size_weight: float = 0.0
    usual_words: float = 0.0


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def excess_size(words: int | np.ndarray, usual_words: float) -> float | np.ndarray:
    """How much larger a text with so many distinct words is than a usual one, as a logarithm; 0 for smaller texts."""
    return np.maximum(np.log1p(words) - np.log1p(usual_words), 0.0)


def fit_ordinal(
    rows: list[list[int]], sizes: np.ndarray, grades: np.ndarray, expected: np.ndarray, penalty: float = 5.0, steps: int = 600
) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights, thresholds and the size's weight by accelerated gradient descent on the penalised likelihood.

    `rows` hold feature numbers, `sizes` the texts' excess sizes, which count only for texts with features.
    Weights are held near `expected`, each feature's own log-odds. Rows of a grade above 0 count `MISSED_COSTS` times, so that a text with a single telling word is not passed over.
    """
    worth = np.where(grades > 0, MISSED_COSTS, 1.0)[:, None]
    n_features = len(expected)
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    of = np.fromiter((f for r in rows for f in r), np.int64, len(at))
    top = max(int(grades.max(initial=0)), 1)
    above = grades[:, None] > np.arange(top)
    share = np.clip(np.average(above, axis=0, weights=worth[:, 0]), 1e-4, 1 - 1e-4)
    weights, thresholds = expected.copy(), -np.log(share / (1 - share))
    sizes, size_weight = np.where([len(r) > 0 for r in rows], sizes, 0.0), 0.0
    first, second = np.zeros(n_features + 1 + top), np.zeros(n_features + 1 + top)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, steps + 1):
        total = np.bincount(at, weights[of], len(rows)) + size_weight * sizes
        over = np.column_stack([np.ones(len(rows)), sigmoid(total[:, None] - thresholds), np.zeros(len(rows))])
        slope = over * (1 - over)
        chance = np.take_along_axis(over, grades[:, None], 1) - np.take_along_axis(over, grades[:, None] + 1, 1)
        lower, upper = (np.take_along_axis(slope, grades[:, None] + i, 1) / np.maximum(chance, 1e-9) * worth for i in (0, 1))
        pull = (lower - upper)[:, 0]
        levels = np.zeros((len(rows), top + 2))
        np.put_along_axis(levels, grades[:, None], lower, 1)
        np.put_along_axis(levels, grades[:, None] + 1, -upper, 1)
        slopes = np.concatenate([penalty * (weights - expected) - np.bincount(of, pull[at], n_features), [-pull @ sizes], levels[:, 1:-1].sum(axis=0)])
        slopes /= len(rows)
        first, second = 0.9 * first + 0.1 * slopes, 0.999 * second + 0.001 * slopes**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
        weights = weights - move[:n_features]
        size_weight = min(0.0, size_weight - move[n_features])
        thresholds = np.maximum.accumulate(thresholds - move[n_features + 1 :])
    return weights, thresholds, float(size_weight)


def _telling(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of each feature's document counts, 0 for those that are more common in clean texts."""
    pooled = (toxic + clean) / (n_toxic + n_clean)

    def part(seen: np.ndarray, of: int, expected: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.nan_to_num(seen * np.log(seen / of / expected)) + np.nan_to_num((of - seen) * np.log((1 - seen / of) / (1 - expected)))

    return np.where(toxic * n_clean > clean * n_toxic, 2 * (part(toxic, n_toxic, pooled) + part(clean, n_clean, pooled)), 0)


def fit(documents: DataFrame, labels: DataFrame) -> SeverityModel:
    """Learn from labelled documents: at most `FITTED_TOXIC` toxic and `FITTED_CLEAN` clean ones, picked by a hash.

    `labels.toxic` is a grade from 0 up. If it only says yes or no, toxic texts with more telling words than the
    median one form the upper of two grades. Equal texts are used once; NULL labels and ids are left out. Without
    labels of both kinds the model finds nothing toxic.
    """
    picked = [
        labels.where(condition).where("doc_id IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        for condition, n in (("toxic > 0", FITTED_TOXIC), ("toxic = 0", FITTED_CLEAN))
    ]
    chosen = F.broadcast(picked[0].union(picked[1]))  # 20,000 ids at most
    texts = saved(documents.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["text"]).select("toxic", "text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = Counter(), Counter()
            for grade, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                counts[grade > 0].update(text_words(text))
            features = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array(features, pa.string()), *(pa.array([c[f] for f in features], pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, ["feature", "clean", "toxic"])

    sizes = {bool(r["toxic"]): r["count"] for r in texts.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    if len(sizes) < 2:
        return SeverityModel({}, [30.0])
    sums = texts.mapInArrow(counted, "feature string, clean bigint, toxic bigint").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # The difference of the two shares orders features well enough to bound what reaches the driver.
    gap = F.col("toxic") / sizes[True] - F.col("clean") / sizes[False]
    common = sums.where((F.col("toxic") > 2) & (gap > 0)).orderBy(gap.desc(), "feature").limit(5 * MOST_FEATURES).toPandas()
    common["ratio"] = _telling(common.toxic.to_numpy(float), common.clean.to_numpy(float), sizes[True], sizes[False])
    rates = (common.toxic + 0.5) / (sizes[True] + 1), (common.clean + 0.5) / (sizes[False] + 1)
    common["odds"] = np.log(rates[0] / rates[1])
    common = common[common.ratio >= LEAST_RATIO].nlargest(MOST_FEATURES, "ratio")
    numbers = {feature: i for i, feature in enumerate(common.feature)}

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_words(text) for text in batch.column("text").to_pylist()]
            rows = [sorted(numbers[word] for word in words if word in numbers) for words in texts]
            columns = [batch.column("toxic").cast(pa.int32()), pa.array([len(t) for t in texts], pa.int32()), pa.array(rows, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "n_words", "features"])

    fitted = texts.mapInArrow(numbered, "toxic int, n_words int, features array<int>").collect()
    rows, grades = [r["features"] for r in fitted], np.array([r["toxic"] for r in fitted])
    if grades.max() == 1:
        found = np.array([len(r) for r in rows])
        grades = grades + ((grades == 1) & (found > np.median(found[grades == 1])))
    n_words = np.array([r["n_words"] for r in fitted])
    usual = float(np.median(n_words[grades > 0]))
    weights, thresholds, size_weight = fit_ordinal(rows, excess_size(n_words, usual), grades, common.odds.to_numpy())
    return SeverityModel(dict(zip(numbers, weights.tolist())), thresholds.tolist(), size_weight, usual)


def severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows with `severity` (expected grade), `grade` (number of thresholds passed) and `toxic` (grade over 0).

    Whole texts count, each word once. NULL and empty texts get the severity of a text without telling words.
    Columns with these three names are replaced; others and repeated rows stay as they are.
    """
    names = [c for c in documents.columns if c not in ("severity", "grade", "toxic")]
    documents = documents.select(names)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = model.weights, np.array(model.thresholds)
        for batch in batches:
            texts = [text_words(text.as_py()) for text in batch.column("text")]
            found = [sorted(words.intersection(weights)) for words in texts]
            less = model.size_weight * excess_size(np.array([len(t) for t in texts]), model.usual_words)
            sums = [sum(weights[w] for w in own) + by if own else 0.0 for own, by in zip(found, less)]
            over = 1 / (1 + np.exp(-np.clip(np.array(sums)[:, None] - thresholds, -50, 50)))
            grades = (over > 0.5).sum(axis=1)
            columns = [pa.array(over.sum(axis=1)), pa.array(grades, pa.int32()), pa.array(grades > 0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*names, "severity", "grade", "toxic"])

    added = documents.select("*", F.lit(0.0).alias("severity"), F.lit(0).alias("grade"), F.lit(True).alias("toxic"))
    return documents.mapInArrow(per_batch, added.schema)
