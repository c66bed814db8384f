"""Exact nearest vectors by inner product, found through a vector-approximation file.

Every vector is first written in a coarse form: each component is one byte, the number of one of 256 cells between
the smallest and largest value of its block. A scan of these bytes bounds all scores from above and below. Exact
vectors are then read only where the upper bound reaches the kth best lower bound of the query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hacienda.llm.storage import new_folder, saved

#: Queries that meet a block of cells in one task.
QUERIES_AT_ONCE = 2_000
#: Queries whose bounds for a block are in memory at once.
BOUNDED_AT_ONCE = 128
CELLS = 256
BLOCKS = "length int, block bigint, ids binary, least binary, width binary, cells binary"
BOUNDS = "query_id bigint, vec_id bigint, lower double, upper double"


def _matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The vectors of rows that all have the same length."""
    column = rows["vector"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def _first_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Places of all vectors, but for equal ones only those with the `most` smallest ids."""
    _, copy = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)
    order = np.lexsort((ids, copy))
    starts = np.flatnonzero(np.diff(copy[order], prepend=-1))
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids)))
    return np.sort(order[place < most])


def _approximated(k: int):
    """One block of cells for each batch and length of vectors, on a grid of its own.

    No query can have more than k of some equal vectors among its k best, and those have the smallest ids. With one
    more, as a query's own row doesn't count, the rest of the copies are left out.
    """

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector"))
            for length in pc.unique(lengths).to_pylist():
                rows = batch.filter(pc.equal(lengths, length))
                ids, vectors = rows["vec_id"].to_numpy(), np.ascontiguousarray(_matrix(rows))
                kept = _first_copies(ids, vectors, k + 1)
                ids, vectors = ids[kept], vectors[kept]
                least = vectors.min(axis=0)
                width = np.maximum((vectors.max(axis=0) - least) / CELLS, 1e-12)
                cells = np.clip((vectors - least) / width, 0, CELLS - 1).astype(np.uint8)
                values = [length, block, *(a.tobytes() for a in (ids, least, width, cells))]
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], ["length", "block", "ids", "least", "width", "cells"])
                block += 1

    return per_partition


def score_bounds(queries: np.ndarray, least: np.ndarray, width: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query (row) the middle of every vector's possible scores, and how far the score may be from it."""
    middles = (queries * width) @ cells.astype(np.float64).T + (queries @ (least + width / 2))[:, None]
    # Half a cell's width in every component; a little more for rounding.
    slack = np.abs(queries) @ width * 0.5 * (1 + 1e-9) + 1e-9 * (1 + np.abs(middles).max(axis=1))
    return middles, slack


def _candidates(k: int):
    """Vectors of some blocks that may be among a query's k best, with the bounds of their scores."""

    def scan(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
        if queries.num_rows:
            asked, own = _matrix(queries), queries["query_id"].to_numpy()
            for block in blocks.to_pylist():
                ids, least, width = (np.frombuffer(block[c], t) for c, t in (("ids", np.int64), ("least", float), ("width", float)))
                cells = np.frombuffer(block["cells"], np.uint8).reshape(len(ids), -1)
                for start in range(0, len(own), BOUNDED_AT_ONCE):
                    some = slice(start, start + BOUNDED_AT_ONCE)
                    middles, slack = score_bounds(asked[some], least, width, cells)
                    middles[own[some, None] == ids] = -np.inf
                    kth = np.partition(middles, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(slack), -np.inf)
                    query, place = np.nonzero((middles >= (kth - 2 * slack)[:, None]) & (middles > -np.inf))
                    middle = middles[query, place]
                    found.append((own[some][query], ids[place], middle - slack[query], middle + slack[query]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "lower", "upper"])

    return scan


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """`query_id`, `rank` from 1, `vec_id` and `score` (double) of the k largest inner products of every query.

    Both tables have `vec_id` (long) and `vector` (array of double). A vector is never its own neighbour; ties go to
    the smaller id; only vectors of the query's length are compared; a query with fewer neighbours gets all of them.
    Rows with a NULL id or vector, or a vector that is empty or holds a NULL, NaN or infinite component, take no part.
    An id that `queries` hold several times is asked once, with the smallest of its vectors, and every row of `vectors`
    counts as a neighbour of its own. The approximation goes to the session's shared checkpoint folder.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors, queries = (f.where(usable).select("vec_id", "vector") for f in (vectors, queries))
    queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))

    folder = new_folder(spark, "cells")
    vectors.mapInArrow(_approximated(k), BLOCKS).write.parquet(folder)
    blocks = spark.read.schema(BLOCKS).parquet(folder)

    # Each group of queries meets each group of blocks in one task of a grid.
    rows, columns = max(1, -(-queries.count() // QUERIES_AT_ONCE)), max(1, blocks.count())
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    asked = queries.select("query_id", "vector", F.size("vector").alias("length"), of("query_id", rows).alias("row"), every(columns).alias("column"))
    scanned = blocks.withColumn("column", of("block", columns)).withColumn("row", every(rows))
    cell = ["length", "row", "column"]
    bounds = saved(asked.groupBy(*cell).cogroup(scanned.groupBy(*cell)).applyInArrow(_candidates(k), BOUNDS))

    surest = Window.partitionBy("query_id").orderBy(F.desc("lower"))
    certain = bounds.withColumn("place", F.row_number().over(surest)).where(F.col("place") <= k)
    floors = certain.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("lower")).alias("floor"))
    open_pairs = bounds.join(floors, "query_id").where("floor IS NULL OR upper >= floor").select("query_id", "vec_id").distinct()

    product = F.aggregate(F.zip_with("asked", "vector", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    asked = queries.select("query_id", F.col("vector").alias("asked"))
    exact = open_pairs.join(vectors, "vec_id").join(asked, "query_id").where(F.size("asked") == F.size("vector"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    scores = exact.select("query_id", "vec_id", product.alias("score"))
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
