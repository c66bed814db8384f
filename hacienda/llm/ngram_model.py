"""A bigram language model kept as Elias-Fano coded tries, and the log-probability of whole texts under it.

The probability of word w after word h is (count(h, w) + m * p(w)) / (count(h) + m) with the smoothed frequency p(w).
It is a product of three factors: p(w) and count(h, w) belong to w, and the divisor belongs to h alone. So tries and
texts are dealt out by word, each part adds up the factors of its own words, and no task needs the whole model.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hacienda.llm.storage import sampled_texts, saved
from hacienda.llm.words import split_words, text_slices

#: Stands before the first and after the last word of a text; no word holds a line break.
END = xxhash.xxh64_intdigest(b"\n")
#: Added to every word's count, one unknown word included.
ADDED = 0.1
#: Weights of the words' own frequencies against the pairs seen, one of which suits the texts best.
PRIORS = [4.0**power for power in range(1, 13)]
#: Documents that show which words are frequent; only the dealing of work depends on them.
SAMPLED = 1_000
FREQUENT_SHARE = 0.002
#: Steps of a stored probability in each halving.
STEPS = 1024
NO_ID = np.iinfo(np.int64).min


class Sequence(NamedTuple):
    """A non-decreasing sequence: its lower bits side by side, its upper parts as gaps in unary."""

    size: int
    low_bits: int
    low: bytes
    high: bytes


def compress(values: np.ndarray) -> Sequence:
    """Elias-Fano code of sorted unsigned 64-bit values."""
    values, n = values.astype(np.uint64), len(values)
    if not n:
        return Sequence(0, 0, b"", b"")
    width = max(0, (int(values[-1]) // n).bit_length() - 1)
    high = np.zeros((int(values[-1]) >> width) + n, np.uint8)
    high[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
    low = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")[:, :width]
    return Sequence(n, width, np.packbits(low).tobytes(), np.packbits(high).tobytes())


def expand(code: Sequence) -> np.ndarray:
    n, width = code.size, code.low_bits
    if not n:
        return np.zeros(0, np.uint64)
    high = np.flatnonzero(np.unpackbits(np.frombuffer(code.high, np.uint8)))[:n] - np.arange(n)
    low = np.zeros((n, 64), np.uint8)
    low[:, :width] = np.unpackbits(np.frombuffer(code.low, np.uint8), count=n * width).reshape(n, width)
    return high.astype(np.uint64) << np.uint64(width) | np.packbits(low, axis=1, bitorder="little").view("<u8")[:, 0]


class Trie(NamedTuple):
    """Words, their counts, pointers to their contexts, and the contexts with quantised probabilities."""

    words: np.ndarray
    counts: np.ndarray
    pointers: np.ndarray
    contexts: np.ndarray
    chances: np.ndarray


def build_trie(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> tuple[Sequence, Sequence, Sequence, Sequence, bytes]:
    """Levels of a trie from pairs: word hashes, 32-bit hashes of the words before, and counts; pairs may repeat.

    Contexts are stored relative to their word, as word number * 2^32 + hash, which keeps the whole level sorted.
    """
    distinct, number = np.unique(words, return_inverse=True)
    pairs, place = np.unique(number.astype(np.uint64) << np.uint64(32) | contexts.astype(np.uint64), return_inverse=True)
    pair_counts = np.bincount(place, counts, len(pairs))
    totals = np.bincount(number, counts, len(distinct))
    owner = (pairs >> np.uint64(32)).astype(np.int64)
    chance = np.rint(-np.log2(pair_counts / (totals[owner] + ADDED)) * STEPS)
    pointers = np.searchsorted(owner, np.arange(len(distinct) + 1))
    sums = np.cumsum(totals).astype(np.uint64)
    return compress(distinct), compress(sums), compress(pointers), compress(pairs), np.clip(chance, 0, 65535).astype("<u2").tobytes()


def context_chance(trie: Trie, nodes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """count(context, word) / count(word) of each pair, 0 for pairs not seen: the successor within the word's range."""
    if not len(trie.contexts):
        return np.zeros(len(nodes))
    keys = nodes.astype(np.uint64) << np.uint64(32) | contexts.astype(np.uint64)
    at = np.searchsorted(trie.contexts, keys)
    found = at < trie.pointers[nodes + 1]
    found &= trie.contexts[np.minimum(at, len(trie.contexts) - 1)] == keys
    return np.where(found, np.exp2(trie.chances[np.minimum(at, len(trie.chances) - 1)] / -STEPS), 0.0)


class Counts(NamedTuple):
    """Frequent words in ascending order, and how often each occurs."""

    words: np.ndarray
    counts: np.ndarray

    def of(self, words: np.ndarray, here: np.ndarray) -> np.ndarray:
        """The words' counts over all parts; `here` has their counts in one, which is all there is of the others."""
        if not len(self.words):
            return here
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, self.counts[place], here)


class Model(NamedTuple):
    """`levels` has a trie for each part of the words; the rest are totals, the frequent words' counts and the prior's weight."""

    levels: DataFrame
    parts: int
    tokens: int
    types: int
    frequent: Counts
    prior: float


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and word number of every token, an end after each text included, and the words' hashes."""
    words = split_words(batch.column("text"))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(w) for w in words.vocabulary.cast(pa.large_binary()).to_pylist()), np.uint64, len(words.vocabulary))
    codes = np.full(len(words.codes) + batch.num_rows, len(hashes), np.int64)
    codes[np.arange(len(words.codes)) + words.rows] = words.codes
    lengths = np.bincount(words.rows, minlength=batch.num_rows) + 1
    return np.repeat(np.arange(batch.num_rows), lengths), codes, np.append(hashes, np.uint64(END))


def _dealt(hashes: np.ndarray, words: np.ndarray, before: np.ndarray, parts: int, frequent: np.ndarray) -> np.ndarray:
    """The part of each pair, by its word; pairs of a frequent word are spread by the word before."""
    spread = np.isin(hashes, frequent)[words]
    return ((hashes[words] + np.where(spread, hashes[before], np.uint64(0))) % np.uint64(parts)).astype(np.int64)


ZSTD = pa.Codec("zstd")


def packed(values: np.ndarray) -> bytes:
    """Unsigned integers, compressed: as few bytes each as the largest needs, and their lowest bytes ahead of the higher ones."""
    width = next(w for w in (1, 2, 4, 8) if w == 8 or int(values.max(initial=0)) < 1 << 8 * w)
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + ZSTD.compress(planes.tobytes(), asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    """The `size` integers that `packed` was given."""
    planes = np.frombuffer(ZSTD.decompress(data[1:], size * data[0], asbytes=True), np.uint8).reshape(data[0], size)
    return np.ascontiguousarray(planes.T).view(f"<u{data[0]}")[:, 0].astype(np.int64)


BLOCK = "source bigint, part int, words binary, runs binary, contexts binary, numbers binary, ids binary"


def _blocks(batches: Iterator[pa.RecordBatch], parts: int, frequent: np.ndarray, per_row: bool) -> Iterator[pa.RecordBatch]:
    """Word pairs packed by part: `numbers` are the pairs' counts or, with `per_row`, their rows, as steps from the same word's last row.

    Every part gets pairs of most texts, so `ids`, the doc_ids and then the token counts of all rows, are in a source's first block alone.
    """
    task = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(piece for whole in batches for piece in text_slices(whole)):
        rows, words, hashes = _tokens(batch)
        before = np.roll(words, 1)  # what precedes a text's first word is the end of the text before it
        if per_row:
            order = np.argsort(words, kind="stable")
            numbers, words, before = rows[order], words[order], before[order]
        else:
            pairs, numbers = np.unique(words * len(hashes) + before, return_counts=True)
            words, before = pairs // len(hashes), pairs % len(hashes)
        part = _dealt(hashes, words, before, parts, frequent)
        order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        ids = np.stack([batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False), np.bincount(rows)]).tobytes() if per_row else b""
        out = []
        for i in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[i] : cuts[i + 1]]
            starts = np.flatnonzero(np.diff(words[own], prepend=-1))
            values = numbers[own]
            if per_row:
                values = np.diff(values, prepend=0)
                values[starts] = numbers[own][starts]
            out.append((
                task | number, int(i), hashes[words[own][starts]].tobytes(), packed(np.diff(starts, append=len(own))),
                hashes[before[own]].astype(np.uint32).tobytes(), packed(values), b"" if out else ids,
            ))
        kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 5]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["source", "part", "words", "runs", "contexts", "numbers", "ids"])


def _pairs(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, how many pairs each has, and the pairs' contexts and numbers."""
    words, contexts = np.frombuffer(block["words"], np.uint64), np.frombuffer(block["contexts"], np.uint32)
    return words, unpacked(block["runs"], len(words)), contexts, unpacked(block["numbers"], len(contexts))


LEVEL_NAMES = ["words", "counts", "pointers", "contexts"]


def fit(documents: DataFrame) -> Model:
    """Count all words and word pairs of the whole texts. A NULL text is an empty one: just an end."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = sampled_texts(documents, SAMPLED, 20_000)
    _, codes, hashes = _tokens(pa.record_batch([pa.array(sample, pa.string())], ["text"]))
    frequent = hashes[np.bincount(codes, minlength=len(hashes)) > FREQUENT_SHARE * len(codes)]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _blocks(batches, parts, frequent, per_row=False)

    def trie(table: pa.Table) -> pa.Table:
        found = [_pairs(b) for b in table.to_pylist()]
        words = np.concatenate([np.repeat(w, runs) for w, runs, _, _ in found])
        counts = np.concatenate([n for *_, n in found]).astype(np.float64)
        *levels, chances = build_trie(words, np.concatenate([c for _, _, c, _ in found]), counts)
        some = np.isin(words, frequent)
        own, number = np.unique(words[some], return_inverse=True)
        row = {
            "part": table["part"][0].as_py(), "tokens": int(counts.sum()), "types": levels[0].size - len(own),
            "frequent": [{"word": int(w.astype(np.int64)), "count": int(c)} for w, c in zip(own, np.bincount(number, counts[some], len(own)))],
            **{name: level._asdict() for name, level in zip(LEVEL_NAMES, levels)}, "chances": chances,
        }
        return pa.Table.from_pylist([row], schema=arrow)

    sequence = "struct<size: bigint, low_bits: int, low: binary, high: binary>"
    coded = pa.struct([("size", pa.int64()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary())])
    arrow = pa.schema([
        ("part", pa.int32()), ("tokens", pa.int64()), ("types", pa.int64()),
        ("frequent", pa.list_(pa.struct([("word", pa.int64()), ("count", pa.int64())]))),
        *((name, coded) for name in LEVEL_NAMES), ("chances", pa.binary()),
    ])
    schema = "part int, tokens bigint, types bigint, frequent array<struct<word: bigint, count: bigint>>, " + "".join(f"{name} {sequence}, " for name in LEVEL_NAMES) + "chances binary"
    levels = saved(documents.select("text").mapInArrow(pairs, BLOCK).groupBy("part").applyInArrow(trie, schema))
    totals = levels.agg(F.sum("tokens"), F.sum("types")).first()
    most = levels.select(F.explode("frequent").alias("f")).groupBy("f.word").agg(F.sum("f.count").alias("count")).collect()
    counts = sorted((r["word"] & (1 << 64) - 1, r["count"]) for r in most)  # at most 1 / FREQUENT_SHARE words
    often = Counts(np.array([w for w, _ in counts], np.uint64), np.array([c for _, c in counts], np.float64))
    tokens, types = totals[0] or 0, (totals[1] or 0) + len(counts)
    return Model(levels, parts, tokens, types, often, best_prior(levels, tokens + ADDED * (types + 1), often))


def left_out(counts: np.ndarray, chances: np.ndarray | float) -> np.ndarray:
    """For each weight in PRIORS, the summed logarithms of counts + weight * chance, each occurrence without itself."""
    return np.array([np.sum(counts * np.log(np.maximum(counts - 1, 0) + weight * chances)) for weight in PRIORS])


def best_prior(levels: DataFrame, total: float, frequent: Counts) -> float:
    """The weight under which the counted texts are likeliest when each word is foretold from all the others."""

    def fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros(len(PRIORS))
            for row in batch.to_pylist():
                trie = _loaded(row)
                owner = (trie.contexts >> np.uint64(32)).astype(np.int64)
                pairs = np.rint(np.exp2(trie.chances / -STEPS) * (trie.counts[owner] + ADDED))
                count = frequent.of(trie.words, trie.counts)
                sums += left_out(pairs, (count[owner] - 1 + ADDED) / total)
                sums -= left_out(trie.counts[~np.isin(trie.words, frequent.words)], 1.0)
            yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()])], ["sums"])

    found = levels.select(*LEVEL_NAMES, "chances").mapInArrow(fits, "sums array<double>")
    sums = np.array(found.agg(*(F.sum(F.col("sums")[i]) for i in range(len(PRIORS)))).first(), np.float64)
    return PRIORS[int(np.argmax(sums - left_out(frequent.counts, 1.0)))] if total > ADDED else PRIORS[0]


def _mapped(code: dict) -> Sequence:
    """The sequence with its bytes in a memory-mapped file that vanishes with the task."""
    if not code["low"]:
        return Sequence(**code)
    with tempfile.TemporaryFile() as file:
        file.write(code["low"])
        file.flush()
        return Sequence(code["size"], code["low_bits"], mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), code["high"])


def _loaded(row: dict) -> Trie:
    words, sums, pointers, contexts = (expand(_mapped(row[name])) for name in LEVEL_NAMES)
    return Trie(words, np.diff(sums.astype(np.float64), prepend=0), pointers.astype(np.int64), contexts, np.frombuffer(row["chances"], "<u2"))


def log_probabilities(documents: DataFrame, model: Model) -> DataFrame:
    """One row for each document: base-10 logarithms of its text's probability under single words and under pairs.

    Returns `doc_id` (long), `n_tokens` (words and one end), `n_known` (tokens that the model has seen),
    `base_score` (smoothed frequencies alone) and `score`. NULL texts are empty. Every row gets the
    figures of its own text, also where ids repeat or are NULL.
    """
    parts, frequent, prior = model.parts, model.frequent, model.prior
    total = model.tokens + ADDED * (model.types + 1)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _blocks(batches, parts, frequent.words, per_row=True)

    def scored(texts: pa.Table, levels: pa.Table) -> pa.Table:
        own = levels.to_pylist()
        trie = _loaded(own[0]) if own else Trie(*(np.zeros(n, np.uint64) for n in (0, 0, 1, 0, 0)))
        out = []
        for block in texts.to_pylist():
            words, runs, contexts, steps = _pairs(block)
            rows, starts = np.cumsum(steps), np.cumsum(runs) - runs
            rows -= np.repeat(rows[starts] - steps[starts], runs)
            node = np.searchsorted(trie.words, words)
            inside = np.minimum(node, max(len(trie.words) - 1, 0))
            known = trie.words[inside] == words if len(trie.words) else np.zeros(len(words), bool)
            here = np.where(known, trie.counts[inside], 0.0) if len(trie.words) else np.zeros(len(words))
            count = frequent.of(words, here)
            each = lambda values, runs=runs: np.repeat(values, runs)
            chance = np.where(each(known), context_chance(trie, each(inside), contexts) if len(trie.words) else 0.0, 0.0)
            chance *= each((here + ADDED) / (count + ADDED))
            alone = each(np.log10(count + ADDED))
            joint = alone + np.log10(prior + total * chance) - each(np.log10(count + prior))
            present = np.flatnonzero(np.bincount(rows))
            seen, *sums = (np.bincount(rows, w)[present] for w in (each(count > 0), alone, joint))
            out.append((block["source"], block["ids"], packed(np.diff(present, prepend=0)), packed(seen), np.array(sums, np.float64).tobytes()))
        kinds = [pa.int64(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, kinds)], ["source", "ids", "rows", "known", "sums"])

    def added(table: pa.Table) -> pa.Table:
        """Sums of each text over all parts; a source is one batch of whole texts."""
        ids, tokens = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64).reshape(2, -1)
        totals = np.zeros((3, len(ids)))
        for block in table.select(["rows", "known", "sums"]).to_pylist():
            sums = np.frombuffer(block["sums"], np.float64).reshape(2, -1)
            rows = np.cumsum(unpacked(block["rows"], sums.shape[1]))
            totals[0, rows] += unpacked(block["known"], len(rows))
            totals[1:, rows] += sums
        return pa.table([pa.array(c) for c in (ids, tokens, *totals)], SUMS)

    blocks = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(pairs, BLOCK)
    sums = (
        blocks.groupBy("part").cogroup(model.levels.groupBy("part"))
        .applyInArrow(scored, "source bigint, ids binary, rows binary, known binary, sums binary")
        .groupBy("source").applyInArrow(added, "doc_id bigint, tokens bigint, known double, base double, score double")
    )
    shift = F.col("tokens") * F.lit(float(np.log10(total)))
    return sums.select(
        F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"),
        F.col("tokens").alias("n_tokens"),
        F.col("known").cast("bigint").alias("n_known"),
        (F.col("base") - shift).alias("base_score"),
        (F.col("score") - shift).alias("score"),
    )


SUMS = ["doc_id", "tokens", "known", "base", "score"]
