"""Whitened coordinates of embeddings along their leading principal components.

Vectors are put on an integer grid, so that equal ones are found and sums are exact. Every
distinct vector counts once in the covariance, however many copies there are.

The leading eigenvalues come from slicing the spectrum. The covariance is brought to
tridiagonal form, which keeps its eigenvalues. In the LDL' factors of that form less a shift,
the number of positive pivots tells how many eigenvalues lie above the shift. Halving
intervals by these counts isolates each eigenvalue; Rayleigh quotient iteration then finds it
with its vector in a few steps; and two more counts prove that it has the right number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import kept

GRID = 64
OFFSET = 1_000_000
LARGEST = float(1 << 42)
COMPONENTS = 16


def grid_points(vectors: pa.Array, size: int | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows whose vector can be used, and floor(64 * entry) + 1,000,000 for each of their entries.

    Usable are vectors of `size` entries (None: any number, but at least one), all of them finite and below 2^42.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy().astype(np.int64)
    entries = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy()
    bad = np.concatenate(([0], np.cumsum(~(np.abs(entries) < LARGEST))))
    ends = np.cumsum(lengths)
    usable = (bad[ends] == bad[ends - lengths]) & (lengths > 0 if size is None else lengths == size)
    points = np.floor(GRID * np.where(np.abs(entries) < LARGEST, entries, 0)).astype(np.int64) + OFFSET
    rows = np.flatnonzero(usable)
    return rows, [points[b - n : b] for b, n in zip(ends[rows], lengths[rows])]


def distinct_points(embeddings: DataFrame, column: str) -> DataFrame:
    """Each distinct grid point once, as `point`: 64-bit integers in a row."""

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in grid_points(batch.column(0))[1]], pa.binary())], names=["point"])

    return embeddings.select(column).mapInArrow(points, "point binary").distinct()


def _matrix(points: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(points.to_pylist()), np.int64).reshape(-1, size)


def coordinate_sums(points: DataFrame, size: int) -> list[int]:
    """Exact sums of `points` by coordinate."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 10_000):  # sums of so many fit into 64 bits
                total = _matrix(batch.column(0).slice(start, 10_000), size).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], names=["at", "total"])

    totals = points.mapInArrow(sums, "at int, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return [int(row.total) for row in totals.orderBy("at").collect()]


class Centre(NamedTuple):
    """The mean of `n` points with coordinate sums `sums`, in a whole and a fractional part."""

    n: int
    sums: list[int]

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """points - sums / n, without the rounding error of means that are large beside their deviations."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (points - whole) - np.array([s % self.n / self.n for s in self.sums])

    def squared_distances(self, points: np.ndarray) -> list[int | None]:
        """Sums over coordinates of (n * point - sum)^2, exact; None beyond 64 bits."""
        if self.n**2 * float((self.deviations(points) ** 2).sum(axis=1).max(initial=0)) < 2**62:
            whole, rest = (np.array([f(s, self.n) for s in self.sums], np.int64) for f in (int.__floordiv__, int.__mod__))
            return ((self.n * (points - whole) - rest) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * x - s) ** 2 for x, s in zip(point, self.sums)) for point in points.tolist()]
        return [value if value < 2**63 else None for value in exact]


def covariance(points: DataFrame, centre: Centre, directions: np.ndarray) -> np.ndarray:
    """Covariance of the centred `points` along the columns of `directions`, with divisor n.

    Each task adds up a matrix of its own; only these are shuffled, entry by entry.
    """
    size, width = directions.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            along = centre.deviations(_matrix(batch.column(0), size)) @ directions
            total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width, dtype=np.int32)), pa.array(total.ravel())], names=["at", "total"])

    entries = points.mapInArrow(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    result = np.zeros(width * width)
    for row in entries:
        result[row.at] = row.total
    return result.reshape(width, width) / centre.n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = v @ v
        if not length:
            continue
        p = 2 / length * (a[k + 1 :, k + 1 :] @ v)
        q = p - (p @ v) / length * v
        a[k + 1 :, k + 1 :] -= np.outer(v, q) + np.outer(q, v)
        side = a[k + 1 :, k] - 2 / length * (v @ a[k + 1 :, k]) * v
        a[k + 1 :, k] = a[k, k + 1 :] = side
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix exceed each shift: the positive pivots of its LDL' factors."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    count, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for a, b in zip(diagonal, np.concatenate(([0], side))):
        pivot = a - shifts - b * b / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot > 0
    return count


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `most` largest eigenvalues of a covariance, falling, and unit eigenvectors as columns.

    Eigenvalues that rounding can't tell from zero are left out. Equal ones get orthogonal vectors.
    """
    size, scale = len(matrix), float(np.abs(matrix).sum(axis=1).max(initial=0))
    form, noise = tridiagonal(matrix), size * np.finfo(float).eps * scale
    most = min(most, int(eigenvalues_above(*form, np.array([8 * noise]))[0]))
    wanted = np.arange(1, most + 1)
    low, high = np.zeros(most), np.full(most, scale + noise)
    while True:  # (low, high] holds the eigenvalue of each number; stop where it holds no other
        crowded = (eigenvalues_above(*form, low) - eigenvalues_above(*form, high) > 1) & (high - low > noise)
        if not crowded.any():
            break
        middle = (low + high) / 2
        above = eigenvalues_above(*form, middle) >= wanted
        low, high = np.where(crowded & above, middle, low), np.where(crowded & ~above, middle, high)
    values, vectors = np.zeros(most), np.zeros((size, most))
    for k in range(most):
        values[k], vectors[:, k] = _eigenpair(matrix, form, k + 1, low[k], high[k], vectors[:, :k], noise)
    margin = 8 * noise
    certain = (eigenvalues_above(*form, values - margin) >= wanted) & (eigenvalues_above(*form, values + margin) < wanted)
    if not certain.all():
        raise ArithmeticError("an eigenvalue has the wrong number")
    return values, vectors


def _eigenpair(matrix: np.ndarray, form: tuple, number: int, low: float, high: float, found: np.ndarray, noise: float) -> tuple[float, np.ndarray]:
    """The eigenvalue in (low, high] and its vector, by Rayleigh quotient iteration from the middle."""
    start = np.random.default_rng(number).standard_normal(len(matrix))
    while True:
        shift, vector = (low + high) / 2, start
        for step in range(12):
            try:
                vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                vector = np.linalg.solve(matrix - (shift + noise) * np.eye(len(matrix)), vector)
            vector = vector - found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= noise:
                break
            shift = value if step else shift  # two steps from the middle come first
        if low - noise <= value <= high + noise or high - low <= noise:
            return value, vector
        middle = (low + high) / 2  # it ran to a neighbour: begin nearer
        above = eigenvalues_above(*form, np.array([middle]))[0] >= number
        low, high = (middle, high) if above else (low, middle)


def whiten(embeddings: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every usable vector along each leading component, in units of its standard deviation.

    Returns `key`, component (from 1), n (distinct vectors), deviation (sum over coordinates of
    (n * x - sum)^2, null beyond 64 bits), whitened, explained (share of the variance) and
    identity_error (how far the covariance of the whitened distinct vectors is from the identity).

    Left out are null and empty vectors and those that hold a null, a number that isn't finite
    or one of 2^42 or more. If lengths differ, the commonest among distinct vectors counts, the
    larger of two equally common ones, and vectors of other lengths are left out too. Copies
    are returned each. Where distinct vectors vary in fewer directions than `components`, only
    those are returned; one distinct vector or an empty table gives an empty result.
    """
    schema = f"`{key}` {dict(embeddings.dtypes)[key]}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    points = kept(distinct_points(embeddings, column), "distinct-vectors")
    sizes = points.groupBy((F.octet_length("point") / 8).cast("int").alias("size")).agg(F.count("*").alias("n"))
    common = sizes.orderBy(F.col("n").desc(), F.col("size").desc()).first()
    if common is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    size = common["size"]
    points = points.where(F.octet_length("point") == 8 * size)
    centre = Centre(common["n"], coordinate_sums(points, size))
    spread = covariance(points, centre, np.eye(size))
    values, vectors = leading_eigenpairs(spread, components)
    directions, width = vectors / np.sqrt(values), len(values)
    error = float(np.abs(covariance(points, centre, directions) - np.eye(width)).max(initial=0))
    explained = values / np.trace(spread) if width else values

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = grid_points(batch.column(1), size)
            x = np.array(found, np.int64).reshape(-1, size)
            columns = [
                batch.column(0).take(pa.array(np.repeat(rows, width))),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(rows) * width, centre.n)),
                pa.array(centre.squared_distances(x), pa.int64()).take(pa.array(np.repeat(np.arange(len(rows)), width))),
                pa.array((centre.deviations(x) @ directions).ravel()),
                pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(rows) * width, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return embeddings.select(key, column).mapInArrow(whitened, schema)
