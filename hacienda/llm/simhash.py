"""Near-copies by SimHash fingerprints, found through a grid over their per-segment bit counts.

Two fingerprints that differ in few bits also have similar bit counts in every short segment: the Manhattan
distance between the count vectors never exceeds the number of differing bits. So fingerprints are laid out in the
grid of those vectors, only neighbouring cells are joined, and each joined pair is verified on the bits themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hacienda.llm.components import components
from hacienda.llm.storage import saved

HASH_SEED = 42
#: Hashes whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 16
#: Fingerprints in one cell up to which all of them are compared with each other.
COMPARED_IN_A_CELL = 1000
#: Fingerprints in one cell up to which every near pair is a link; larger cells return a tree for each group.
SMALL_CELL = 6


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority vote of the shingles' hashes on each of 64 bits; without words 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    lasts = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[start : end - 1], HASH_SEED) for start, end in zip([0, *ends], lasts)), ">u8", len(lasts)
    )
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        bits = np.unpackbits(hashes[i : i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """`doc_id` and `fingerprint` (64 bits as a long) of every row's whole text."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        per_batch, f"doc_id {kind}, fingerprint bigint"
    )


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("bigint")


def grid_cells(prints: DataFrame, segment_bits: int) -> DataFrame:
    """Every fingerprint's cells: for each half, its vector of segment bit counts and all vectors one step away.

    Fingerprints at most 4 bits apart are at most 2 apart in one half, so their one-step surroundings meet there.
    Only segments of one or two bits are supported: then a count fits in the segment's own bits.
    """
    counts = F.col("fingerprint")
    if segment_bits == 2:
        upper, low = F.shiftrightunsigned("fingerprint", 1), _signed(0x5555555555555555)
        both, single = counts.bitwiseAND(upper).bitwiseAND(low), counts.bitwiseXOR(upper).bitwiseAND(low)
        counts = F.shiftleft(both, 1).bitwiseOR(single)
    frame = prints.select("fingerprint", counts.alias("counts"))
    halves = []
    for half in (0, 1):
        own = F.col("counts").bitwiseAND(_signed(0xFFFFFFFF << 32 * half))
        near = [own]
        for shift in range(32 * half, 32 * half + 32, segment_bits):
            lane = (1 << segment_bits) - 1
            count = F.shiftrightunsigned("counts", shift).bitwiseAND(F.lit(lane).cast("bigint"))
            rest = own.bitwiseAND(_signed(~(lane << shift) & (1 << 64) - 1))
            near += [
                F.when(count < segment_bits, rest.bitwiseOR(F.shiftleft(count + 1, shift))),
                F.when(count > 0, rest.bitwiseOR(F.shiftleft(count - 1, shift))),
            ]
        halves.append(
            frame.select("fingerprint", F.lit(half).alias("half"), F.explode(F.array_compact(F.array(*near))).alias("cell"))
        )
    return halves[0].union(halves[1])


def spanning_links(fingerprints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of near fingerprints that connect all near ones: a tree for each group, not every pair of it."""
    near = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    left = near.sum(axis=1) > 1
    ones, others = [], []
    while left.any():
        reached = np.flatnonzero(left)[:1]
        left[reached] = False
        while len(reached):
            new = np.flatnonzero(near[reached].any(axis=0) & left)
            ones.append(reached[near[np.ix_(reached, new)].argmax(axis=0)])
            others.append(new)
            left[new] = False
            reached = new
    return (np.concatenate(ones), np.concatenate(others)) if ones else (np.zeros(0, int),) * 2


def _cell_starts(half: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, (half[1:] != half[:-1]) | (cell[1:] != cell[:-1])))


def _links_of_cells(half: np.ndarray, cell: np.ndarray, prints: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Links within each cell, out of rows in the order of their cells."""
    starts = _cell_starts(half, cell)
    sizes = np.diff(np.append(starts, len(prints)))
    ones, others = [], []
    for apart in range(1, SMALL_CELL):
        # In all small cells at once, each row with the one so many places after it.
        pairs = np.where(sizes <= SMALL_CELL, np.maximum(sizes - apart, 0), 0)
        first = np.repeat(starts - np.cumsum(pairs) + pairs, pairs) + np.arange(pairs.sum())
        first = first[np.bitwise_count(prints[first] ^ prints[first + apart]) <= max_distance]
        ones.append(first)
        others.append(first + apart)
    for start, size in zip(starts[sizes > SMALL_CELL].tolist(), sizes[sizes > SMALL_CELL].tolist()):
        one, other = spanning_links(prints[start : start + size], max_distance)
        ones.append(start + one)
        others.append(start + other)
    ends = prints[np.concatenate(ones)], prints[np.concatenate(others)]
    return pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in ends], ["a", "b"])


def _links_in_cells(prints: DataFrame, segment_bits: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Verified links from cells of moderate size, and the fingerprints that lie in crowded cells.

    The rows of a cell meet in one task, which reads cell after cell and returns fewer links than the cell has rows.
    """
    cells, key = grid_cells(prints, segment_bits), ["half", "cell"]
    crowded = saved(cells.groupBy(key).count().where(F.col("count") > COMPARED_IN_A_CELL).select(key))

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            half, cell, prints = (batch.column(i).to_numpy() for i in range(3))
            rows = [np.append(h, new) for h, new in zip(held, (half, cell, prints.view(np.uint64)))]
            # The last cell may go on in the next batch.
            last = _cell_starts(*rows[:2])[-1]
            yield _links_of_cells(*(r[:last] for r in rows), max_distance)
            held = [r[last:] for r in rows]
        yield _links_of_cells(*held, max_distance)

    in_order = cells.join(crowded, key, "left_anti").repartition(*key).sortWithinPartitions(*key)
    links = in_order.select(*key, "fingerprint").mapInArrow(per_partition, "a bigint, b bigint").distinct()
    return links, cells.join(crowded, key, "left_semi").select("fingerprint").distinct()


def _links_by_midpoint(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all fingerprints within `max_distance`, without listing the pairs of a dense group.

    Fingerprints 4 bits apart have a value in the middle, 2 bits from either; and all that are 2 bits from one
    value are at most 4 apart. So each value near a fingerprint ties those around it to the smallest of them.
    """
    flips = [sum(1 << i for i in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    flips = [f - (1 << 64) if f >> 63 else f for f in flips]
    masks = F.from_json(F.lit(str(flips)), "array<bigint>")
    near = prints.select("fingerprint", F.explode(masks).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")
    )
    least = near.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return near.join(least, "middle").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()


def link_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints differing in at most `max_distance` bits.

    Cells of two-bit segments come first. Crowded ones are laid out again with one-bit segments, and what is
    crowded even there is a dense group of near-copies, connected through midpoints.
    """
    if max_distance not in (2, 4):
        raise ValueError("max_distance must be 2 or 4")
    prints = prints.select("fingerprint").distinct()
    coarse, rest = _links_in_cells(prints, 2, max_distance)
    rest = saved(rest)
    fine, dense = _links_in_cells(rest, 1, max_distance)
    return coarse.union(fine).union(_links_by_midpoint(saved(dense), max_distance))


def near_copies(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row for each document: `doc_id`, `fingerprint` and `component_id`, the smallest doc_id reachable by links.

    Whole texts count; A-Z is lower-cased, words are separated by ASCII white space. NULL texts and texts without
    words have fingerprint 0 and are linked like any other. Equal texts are compared once. A NULL doc_id is kept
    and never names a group with another id in it. Other columns are ignored; an empty table gives no rows.
    """
    prints = saved(fingerprints(documents, shingle_words))
    groups = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(link_fingerprints(groups, max_distance))
    rooted = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
