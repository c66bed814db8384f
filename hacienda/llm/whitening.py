"""Whitening of integer vectors, with covariances from variances alone.

The variance of a sum tells the covariance of its parts: var(a + b) = var(a) + var(b) + 2 cov(a, b). So one pass adds
up exact squares of the centred values, for each dimension and each pair of dimensions, and no product of two
different values is ever formed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows squared at once. The squares' parts then fit in 64 bits, for centred values below 2 to the power of `2 * HALF - 1`.
ROWS_AT_ONCE, HALF = 1 << 10, 26


class Totals(NamedTuple):
    """Number of vectors and the exact sum of each of their dimensions."""

    n: int
    sums: list[int]

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """n times each value's distance from the mean, which is a whole number."""
        near = [s // self.n for s in self.sums]
        rest = np.array([s - self.n * m for s, m in zip(self.sums, near)], np.int64)
        rows = rows - np.array(near, np.int64)
        if len(rows) and self.n * int(np.abs(rows).max() + 1) >= 1 << 2 * HALF - 2:
            raise OverflowError(f"values too far from their mean for exact squares of {self.n} rows")
        return self.n * rows - rest


class Whitening(NamedTuple):
    """Unit eigenvectors of the covariance as columns, by falling eigenvalue, and the trace."""

    totals: Totals
    components: np.ndarray
    variances: np.ndarray
    trace: float


def _usable(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("vec_id"), "vector").where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))


def _rows(batch: pa.RecordBatch, dimensions: int | None = None) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy()
    return values.reshape(batch.num_rows, dimensions or -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE))


def halves(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers as high * 2**HALF + low."""
    return values >> HALF, values & (1 << HALF) - 1


def joined(high: int, mixed: int, low: int) -> int:
    """A sum of squares from the sums of its three parts: high * high, high * low and low * low."""
    return (int(high) << 2 * HALF) + (int(mixed) << HALF + 1) + int(low)


def decimals(values: Iterable[int]) -> pa.Array:
    return pa.array(map(str, values), pa.string()).cast(pa.decimal128(38, 0))


def totals(vectors: DataFrame) -> Totals:
    places = vectors.select(F.posexplode("vector").alias("place", "x"))
    found = places.groupBy("place").agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    if len({row["n"] for row in found}) > 1:
        raise ValueError("the vectors differ in length")
    return Totals(found[0]["n"] if found else 0, [int(row["total"]) for row in found])


def squares(vectors: DataFrame, centre: Totals) -> np.ndarray:
    """Exact sums of squared centred values: of single dimensions on the diagonal, of sums of two dimensions beside it."""
    size = len(centre.sums)
    first, second = np.triu_indices(size)

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.zeros((3, len(first)), object)
        for batch in _slices(batches):
            values = np.ascontiguousarray(centre.centred(_rows(batch)).T)
            at = 0
            for i in range(size):
                added = values[i:] + values[i]
                added[0] = values[i]
                high, low = halves(added)
                own = slice(at, at := at + size - i)
                for part, (a, b) in zip(parts, ((high, high), (high, low), (low, low))):
                    part[own] += np.einsum("ij,ij->i", a, b).astype(object)
        columns = [pa.array(first, pa.int32()), pa.array(second, pa.int32()), *(decimals(part) for part in parts)]
        yield pa.RecordBatch.from_arrays(columns, ["i", "j", "high", "mixed", "low"])

    sums = vectors.select("vector").mapInArrow(per_partition, "i int, j int, high decimal(38,0), mixed decimal(38,0), low decimal(38,0)")
    found = np.zeros((size, size), object)
    for i, j, *parts in sums.groupBy("i", "j").agg(F.sum("high"), F.sum("mixed"), F.sum("low")).collect():
        found[i, j] = found[j, i] = joined(*parts)
    return found


def fit(vectors: DataFrame) -> Whitening:
    """The whitening of `vector` (array of long) over all rows; NULL, empty and partly NULL vectors take no part.

    All others must have one length. Only one number for each pair of dimensions reaches the driver.
    """
    vectors = _usable(vectors)
    centre = totals(vectors)
    size = len(centre.sums)
    if not size:
        return Whitening(centre, np.zeros((0, 0)), np.zeros(0), 0.0)
    found, scale = squares(vectors, centre), centre.n**3
    covariance = np.array([[found[i, i] / scale if i == j else (found[i, j] - found[i, i] - found[j, j]) / (2 * scale) for j in range(size)] for i in range(size)])
    variances, components = np.linalg.eigh(covariance)
    return Whitening(centre, components[:, ::-1], variances[::-1], sum(found.diagonal()) / scale)


def whiten(vectors: DataFrame, model: Whitening, components: int = 8) -> DataFrame:
    """`vec_id`, `deviation` (exact sum of the squared centred values) and `whitened` (array of double) of each usable row.

    A component along which the vectors do not differ has no whitened value: it is NULL for all rows. Repeated rows
    and rows without an id stay.
    """
    centre = model.totals
    variances = model.variances[:components]
    spread = variances > len(model.variances) * np.finfo(float).eps * max(model.trace, 0.0)
    axes = model.components[:, :components] / np.sqrt(np.where(spread, variances, 1.0))

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values = centre.centred(_rows(batch))
            high, low = halves(values)
            sums = [np.einsum("ij,ij->i", a, b).tolist() for a, b in ((high, high), (high, low), (low, low))]
            deviations = decimals([joined(*parts) for parts in zip(*sums)])
            whitened = (values / centre.n) @ axes
            cells = pa.array(whitened.ravel(), mask=np.tile(~spread, len(whitened)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, whitened.size + 1, len(spread)), pa.int32()), cells)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviations, lists], ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return _usable(vectors).mapInArrow(per_partition, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """Largest distance of the whitened values' covariances from 1 with themselves and 0 with others; None without any."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    value = lambda i: F.get("whitened", F.lit(i))
    row = whitened.agg(*(F.covar_pop(value(i), value(j)) for i, j in pairs)).first()
    return max((abs(found - (i == j)) for found, (i, j) in zip(row, pairs) if found is not None and math.isfinite(found)), default=None)
