"""Whitening of embeddings along the leading eigenvectors of their covariance.

Every component of a vector becomes an integer, so that sums, and with them the
covariance, are exact whatever order the tasks finish in.  The eigenvectors are
found by spectrum slicing:

1. The covariance is turned into a tridiagonal matrix with the same eigenvalues.
2. By Sylvester's law, the positive pivots of the LDL' factors of that matrix less
   a shift count the eigenvalues above the shift.  Halving intervals by such counts
   isolates each leading eigenvalue.
3. Rayleigh quotient iteration, started inside an interval, finds the pair.
4. A count on both sides of each result certifies that it bears the right number.

Only the sums and the covariance (width x width numbers) reach Spark's driver.

Defined results for odd input: a vector that is null, empty, or holds a null or
non-finite entry takes no part; vectors of each width are whitened by themselves;
a direction in which vectors do not vary has no component, so a single vector or
equal ones give no rows; repeated rows count each time; an empty table gives no
rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTPUT = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)
FLAT = 1e-12  # share of the variance below which a direction counts as constant


class Fit(NamedTuple):
    """What whitening needs to know about all vectors of one width."""

    n: int
    base: np.ndarray  # the whole part of each mean; vectors are centred at it exactly
    rest: np.ndarray  # sums of the vectors centred so
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # unit eigenvectors as columns
    trace: float

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return (centred - self.rest.astype(float) / self.n) @ (self.vectors / np.sqrt(self.values))


# ---- eigenpairs ------------------------------------------------------------

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        mirror = a[i + 1 :, i].copy()
        size = np.linalg.norm(mirror)
        if size == 0:
            continue
        sign = -1.0 if mirror[0] < 0 else 1.0
        mirror[0] += sign * size
        mirror /= np.linalg.norm(mirror)
        block = a[i + 1 :, i + 1 :]
        image = block @ mirror
        turn = 2 * (image - (mirror @ image) * mirror)
        block -= np.outer(mirror, turn) + np.outer(turn, mirror)
        a[i + 1, i] = -sign * size
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift the number of eigenvalues above it: the positive pivots of LDL'."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - shifts - b * (b / pivot)
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, beside = tridiagonal(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) or 1.0  # no eigenvalue is larger
    tolerance = 64 * np.finfo(float).eps * scale
    number = np.arange(1, min(most, len(matrix)) + 1)
    low, high = np.full(len(number), -2 * scale), np.full(len(number), 2 * scale)

    def halve(chosen: np.ndarray) -> None:
        middle = (low + high) / 2
        inside = count_above(diagonal, beside, middle) >= number
        low[chosen & inside] = middle[chosen & inside]
        high[chosen & ~inside] = middle[chosen & ~inside]

    while True:
        shared = count_above(diagonal, beside, low) - count_above(diagonal, beside, high) > 1
        wide = shared & (high - low > tolerance)
        if not wide.any():
            break
        halve(wide)

    values, vectors = np.empty(len(number)), np.empty((len(matrix), len(number)))
    for i in range(len(number)):
        while True:
            value, vector = rayleigh(matrix, (low[i] + high[i]) / 2, vectors[:, :i], scale)
            if low[i] - tolerance <= value <= high[i] + tolerance or high[i] - low[i] <= tolerance:
                break
            halve(np.arange(len(number)) == i)  # another eigenvalue attracted the iteration
        values[i], vectors[:, i] = value, vector
    certain = (count_above(diagonal, beside, values - 16 * tolerance) >= number) & (
        count_above(diagonal, beside, values + 16 * tolerance) < number
    )
    if not certain.all():
        raise ArithmeticError(f"eigenvalues {number[~certain].tolist()} could not be certified")
    return values, vectors


def rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """The eigenpair nearest to ``shift`` that is orthogonal to the columns of ``found``."""
    eye = np.eye(len(matrix))

    def step(vector: np.ndarray, at: float) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - at * eye, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (at + 4 * np.finfo(float).eps * scale) * eye, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        return vector / np.linalg.norm(vector)

    vector = np.random.default_rng(len(found.T)).standard_normal(len(matrix))
    for _ in range(2):
        vector = step(vector, shift)
    for _ in range(12):
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 4 * np.finfo(float).eps * scale:
            break
        vector = step(vector, value)
    return float(vector @ matrix @ vector), vector


# ---- the Spark side -------------------------------------------------------

def integers(batch: pa.RecordBatch, scale: int, offset: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer vectors of the usable rows of a batch, one matrix for each width."""
    lists = batch.column("embedding")
    widths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        values = lists.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
        usable = np.isfinite(values).all(axis=1)  # a null entry reads as not a number
        if usable.any():
            yield batch.column("vec_id").take(pa.array(at[usable])), np.floor(scale * values[usable]).astype(np.int64) + offset


def added(rows: np.ndarray) -> np.ndarray:
    """The sum of the outer products of ``rows``, exact for integers."""
    if rows.dtype == np.int64 and float(np.abs(rows).max()) ** 2 * len(rows) < 2**53:
        return (rows.astype(float).T @ rows.astype(float)).astype(np.int64)
    return rows.T @ rows


def summed_products(vectors: DataFrame, width: int, rows_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], kind: str) -> np.ndarray:
    """Outer products of the rows that ``rows_of`` gives, added up by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in rows_of(batch):
                total = added(rows) if total is None else total + added(rows)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array(total.tolist())], ["i", "row"])

    parts = vectors.mapInArrow(run, f"i bigint, row array<{kind}>")
    sums = parts.groupBy("i").agg(F.array(*[F.sum(F.col("row")[k]) for k in range(width)]).alias("row")).orderBy("i")
    return np.array([r.row for r in sums.collect()])


def totals(vectors: DataFrame, scale: int, offset: int) -> dict[int, tuple[int, np.ndarray]]:
    """For each width the number of usable vectors and their sums by dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in integers(batch, scale, offset):
                width = x.shape[1]
                columns = [np.full(width, width), np.arange(width), np.full(width, len(x)), x.sum(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["width", "i", "n", "s"])

    parts = vectors.mapInArrow(run, "width bigint, i bigint, n bigint, s bigint")
    sums: dict[int, list] = {}
    for r in parts.groupBy("width", "i").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("width", "i").collect():
        sums.setdefault(r.width, []).append((r.n, r.s))
    return {width: (rows[0][0], np.array([s for _, s in rows])) for width, rows in sums.items()}


def whiten(embeddings: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Each vector's values on the leading components, scaled to variance one.

    A component c of ``embedding`` counts as floor(scale * c) + offset.  Returns,
    for each usable row and component: ``vec_id``; ``component`` from 1; ``n``, the
    number of vectors; ``deviation``, the exact sum of the squares of n times the
    vector less the sums (null beyond a long's range); ``whitened``; ``explained``,
    the component's share of the variance; ``identity_error``, the largest distance
    of the covariance of all whitened values from the identity.
    """
    vectors = embeddings.select("vec_id", "embedding")
    out = vectors.sparkSession.createDataFrame([], OUTPUT)
    for width, (n, sums) in totals(vectors, scale, offset).items():
        base = sums // n

        def centred(batch: pa.RecordBatch, width=width, base=base) -> Iterator[tuple[pa.Array, np.ndarray]]:
            return ((ids, x - base) for ids, x in integers(batch, scale, offset) if x.shape[1] == width)

        rest = sums - n * base
        products = summed_products(vectors, width, lambda batch, c=centred: (x for _, x in c(batch)), "bigint")
        # whole numbers up to the last division, so nothing is lost
        exact = n * products.astype(object) - np.outer(rest.astype(object), rest.astype(object))
        covariance = (exact / n**2).astype(float)
        trace = float(np.trace(covariance))
        if trace == 0:
            continue
        values, axes = leading_eigenpairs(covariance, components)
        varied = values > FLAT * trace
        fit = Fit(n, base, rest, values[varied], axes[:, varied], trace)
        own = summed_products(vectors, len(fit.values), lambda batch, c=centred, f=fit: (f.whiten(x) for _, x in c(batch)), "double")
        error = float(np.abs(own / n - np.eye(len(own))).max())
        out = out.unionByName(vectors.mapInArrow(placed(fit, centred, error), OUTPUT))
    return out


def placed(fit: Fit, centred: Callable, error: float) -> Callable:
    """A function for ``mapInArrow`` that gives one row per vector and component."""
    k = len(fit.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in centred(batch):
                far = fit.n * x.astype(float) - fit.rest
                fits = np.repeat((far * far).sum(axis=1) < 2.0**63, k)
                apart = fit.n * x - fit.rest
                columns = [
                    ids.take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * k, fit.n)),
                    pa.array(np.repeat((apart * apart).sum(axis=1), k), mask=~fits),
                    pa.array(fit.whiten(x).ravel()),
                    pa.array(np.tile(fit.values / fit.trace, len(x))),
                    pa.array(np.full(len(x) * k, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in OUTPUT.split(", ")])

    return run
