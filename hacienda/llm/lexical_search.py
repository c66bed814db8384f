"""Ranked search for the words of queries, over posting lists of runs of documents.

Every run of documents has its own lists, so any number of tasks search at once. A query's short lists are summed up
first, word after word. Their sums then take part as one list among the long ones, which are read document after
document in small ranges; a range whose greatest possible score is too low is skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hacienda.llm.storage import saved
from hacienda.llm.words import split_words, text_slices

#: Documents in a range, and the share of a run's documents up to which a list is short.
RANGE, SHORT = 64, 1 / 32
#: Bytes of text in a run of documents, and queries answered in one reading of the lists.
RUN_BYTES, QUERIES_AT_ONCE = 4 << 20, 2_000
#: Runs that are written or read together; each takes several megabytes.
RUNS_AT_ONCE = 4

_APART = {*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}
#: Terms are letters and digits of ASCII, in lower case, and all other characters; the rest separates them.
FOLDED = bytes(32 if b in _APART else b + 32 if 65 <= b <= 90 else b for b in range(256))

INDEX = "documents bigint, words bigint, doc_ids binary, lengths binary, terms array<string>, sizes array<int>, places binary, counts binary"
NAMES = [column.split()[0] for column in INDEX.split(", ")]


def _folded(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    own = data.slice(ends[0], ends[-1] - ends[0]).to_pybytes() if data else b""
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(own.translate(FOLDED)))


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def index(documents: DataFrame) -> DataFrame:
    """Posting lists of all terms in whole texts; each row holds those of a run of documents.

    A list names its documents by their places in `doc_ids`, in rising order, with the term's occurrences in each.
    NULL texts and texts without terms are left out, as are rows without `doc_id` (long), which a result could not
    name. Repeated rows count as documents of their own.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, RUN_BYTES)):
            words = split_words(_folded(batch.column("text")), lower=False)
            lengths = np.bincount(words.rows, minlength=batch.num_rows)
            filled = np.flatnonzero(lengths)
            if len(filled):
                places = (np.cumsum(lengths > 0) - 1)[words.rows]
                pairs, counts = np.unique(words.codes.astype(np.int64) * len(filled) + places, return_counts=True)
                sizes = np.bincount(pairs // len(filled), minlength=len(words.vocabulary)).astype(np.int32)
                packed = [batch.column("doc_id").to_numpy()[filled].astype("<i8"), lengths[filled].astype("<i8")]
                packed += [(pairs % len(filled)).astype("<i4"), counts.astype("<i4")]
                whole = {"documents": pa.array([len(filled)]), "words": pa.array([len(words.codes)])}
                lists = {"terms": _one_list(words.vocabulary.cast(pa.string())), "sizes": _one_list(pa.array(sizes))}
                binary = {name: pa.array([p.tobytes()], pa.binary()) for name, p in zip(("doc_ids", "lengths", "places", "counts"), packed)}
                yield pa.RecordBatch.from_pydict(whole | binary | lists).select(NAMES)

    return documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(runs, INDEX)


def write_index(documents: DataFrame, folder: str) -> None:
    """Write the posting lists as Parquet files whose row groups are small.

    Spark holds a whole row group while it writes or reads one. By default it would take at least a hundred runs,
    which is several hundred megabytes for each task.
    """
    index(documents).write.option("parquet.block.row.count.limit", RUNS_AT_ONCE).parquet(folder)


class Corpus(NamedTuple):
    """Documents with terms, and all of their terms with repeats."""

    documents: int
    terms: int

    def weight(self, found_in: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * found_in + 1)))

    def share(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What occurrences of a term add to a document's score for each unit of its weight; long texts need more."""
        return 1_000_000_000 * counts // (1000 * counts + 8 * (25 + 75 * lengths * self.documents // self.terms))


class Posting(NamedTuple):
    """One term's documents in a run, their shares of the score, where each range begins and its largest share."""

    places: np.ndarray
    shares: np.ndarray
    starts: np.ndarray
    most: np.ndarray


class Run:
    """The posting lists that some terms have in one run of documents."""

    def __init__(self, row: dict, terms: pa.Array, corpus: Corpus) -> None:
        self.ids, lengths = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<i8")
        places, counts = np.frombuffer(row["places"], "<i4"), np.frombuffer(row["counts"], "<i4")
        ends = np.cumsum(row["sizes"].to_numpy(), dtype=np.int64)
        self.edges = np.arange(0, len(self.ids) + RANGE, RANGE)
        self.lists: dict[int, Posting] = {}
        found = pc.index_in(terms, value_set=row["terms"])
        for term in np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False)).tolist():
            at = found[term].as_py()
            own = slice(ends[at - 1] if at else 0, ends[at])
            shares = corpus.share(counts[own].astype(np.int64), lengths[places[own]])
            starts, most = np.searchsorted(places[own], self.edges), np.zeros(len(self.edges) - 1, np.int64)
            some = np.flatnonzero(np.diff(starts))
            most[some] = np.maximum.reduceat(shares, starts[some])
            self.lists[term] = Posting(places[own], shares, starts, most)

    def best(self, query: list[tuple[int, int]], k: int, found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for (term, weight) pairs, out of `found` and this run."""
        lists = [(self.lists[term], weight) for term, weight in query if term in self.lists and weight > 0]
        if not lists:
            return found
        sums, longer = np.zeros(len(self.edges) * RANGE, np.int64), []
        for posting, weight in lists:
            if len(posting.places) <= SHORT * len(self.ids):
                sums[posting.places] += weight * posting.shares
            else:
                longer.append((posting, weight))
        most = sums[: self.edges[-1]].reshape(-1, RANGE).max(axis=1)
        for posting, weight in longer:
            most = most + weight * posting.most
        # A sum over the short lists is a lower bound of the document's score.
        floor = max(1, np.partition(sums, -k)[-k] if len(sums) > k else 1)
        ids, scores = found
        for i in np.flatnonzero(most >= floor).tolist():
            if len(scores) == k:
                floor = max(floor, scores[-1])
            if most[i] < floor:
                continue
            start = self.edges[i]
            total = sums[start : start + RANGE].copy()
            for posting, weight in longer:
                own = slice(posting.starts[i], posting.starts[i + 1])
                total[posting.places[own] - start] += weight * posting.shares[own]
            new = np.flatnonzero(total >= floor)
            if len(new):
                ids, scores = np.append(ids, self.ids[start + new]), np.append(scores, total[new])
                first = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[first], scores[first]
        return ids, scores


def _search(queries: list[list[tuple[int, int]]], terms: pa.Array, corpus: Corpus, k: int):
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
                run = Run({n: v.values if isinstance(v, pa.ListScalar) else v.as_py() for n, v in row.items()}, terms, corpus)
                best = [run.best(query, k, found) for query, found in zip(queries, best)]
        numbers = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])
        columns = [numbers, *(np.concatenate([b[i] for b in best]) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return per_partition


def _statistics(lists: DataFrame) -> Corpus:
    row = lists.agg(F.sum("documents"), F.sum("words")).first()
    return Corpus(row[0] or 0, row[1] or 0)


def _found_in(lists: DataFrame, terms: pa.Array) -> dict[str, int]:
    """How many documents hold each of the terms."""
    wanted = lists.sparkSession.createDataFrame(pa.table({"terms": terms}))
    sizes = lists.select(F.inline(F.arrays_zip("terms", "sizes"))).join(wanted, "terms")
    return dict(sizes.groupBy("terms").agg(F.sum("sizes")).toArrow().to_pandas().itertuples(index=False, name=None))


def search(lists: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """`item_id`, `rank` from 1, `doc_id` and `score` of the k documents that fit each query's `text` best.

    `lists` is what `write_index` wrote, read back from files, for it is read more than once. Terms that a query repeats
    count as often. Only scores above 0 count, equal ones are ranked by `doc_id`; a query without such documents has
    no rows. Rows of `queries` with the same `item_id` are one query if their texts are the same, too. Queries are
    taken in turns of a fixed number, and the results of each turn are saved, so the driver never holds more of them.
    """
    spark, corpus = lists.sparkSession, _statistics(lists)
    queries = queries.select("item_id", "text").where("text <> ''").distinct()
    turns = -(-queries.count() // QUERIES_AT_ONCE)
    kind = queries.schema["item_id"].dataType
    best = spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id bigint, score bigint")
    for turn in range(turns if corpus.documents else 0):
        asked = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).toArrow()
        texts = [Counter((text or "").encode().translate(FOLDED).decode().split(" ")) for text in asked["text"].to_pylist()]
        terms = pa.array(sorted({term for text in texts for term in text if term}), pa.string())
        found_in, code = _found_in(lists, terms), {term: i for i, term in enumerate(terms.to_pylist())}
        weighed = [[(code[t], n * corpus.weight(found_in[t])) for t, n in text.items() if t in found_in] for text in texts]
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(texts)), pa.int64()), "item_id": asked["item_id"]}))
        found = lists.drop("documents", "words").mapInArrow(_search(weighed, terms, corpus, k), "query bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best = best.union(saved(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")))
    return best
