"""Whitening: vectors projected on the leading eigenvectors of their covariance,
with variance one in every direction.

The eigenvectors come from a block Jacobi-Davidson search. Only products of the
covariance with a few directions are ever computed, each as one pass over the
distributed rows, centred before they are multiplied. Rayleigh-Ritz on the search
space gives approximate eigenvectors. Their residuals are driven down by correction
equations, projected off what is already found and solved by some steps of MINRES,
whose solutions extend the space. Finished eigenvectors are locked. What the
driver holds is a few vectors, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelbill.llm.common import stored

EPS = np.finfo(float).eps
GUARD = 4  # directions searched for beyond those asked for, which speeds up the last ones
INNER_STEPS = 6
INNER_RESIDUAL = 0.01
BASIS_BLOCKS = 5  # blocks of directions in the search space before it is restarted


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the rows it was fitted on."""

    count: int
    pivot: np.ndarray  # whole part of the mean
    rest: np.ndarray  # sums of the rows less the pivot, each below ``count``
    directions: np.ndarray  # one unit eigenvector a column
    variances: np.ndarray
    total_variance: float
    identity_error: float  # of the whitened rows' covariance, at most


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """Unit directions for the part of ``new`` outside the given orthonormal bases."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # the second time removes what rounding left
        for basis in bases:
            new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def corrections(product: Callable, found: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Solve (A - value) t = -residual outside ``found``, for every column at once.

    MINRES: of all combinations of the Lanczos vectors, the one with the smallest
    remainder. The columns share each pass over the data.
    """
    outside = lambda x: x - found @ (found.T @ x)
    start = outside(-residuals)
    sizes = np.linalg.norm(start, axis=0)
    steps = [start / np.maximum(sizes, np.finfo(float).tiny)]
    columns = len(values)
    band = np.zeros((columns, INNER_STEPS + 1, INNER_STEPS))
    for k in range(INNER_STEPS):
        image = outside(product(steps[k]) - steps[k] * values)
        for earlier in range(k + 1):  # all earlier steps, against rounding
            share = (steps[earlier] * image).sum(0)
            band[:, earlier, k] = share
            image = image - steps[earlier] * share
        band[:, k + 1, k] = length = np.linalg.norm(image, axis=0)
        steps.append(image / np.maximum(length, np.finfo(float).tiny))
        goal = np.zeros(k + 2)
        goal[0] = 1
        weights = [np.linalg.lstsq(band[j, : k + 2, : k + 1], goal, rcond=None)[0] for j in range(columns)]
        left = [np.linalg.norm(band[j, : k + 2, : k + 1] @ weights[j] - goal) for j in range(columns)]
        if max(left) < INNER_RESIDUAL:
            break
    return sum(step * np.array([w[i] for w in weights]) for i, step in enumerate(steps[:-1])) * sizes


def leading_eigenvectors(product: Callable, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their unit eigenvectors of a symmetric
    matrix of ``size`` rows, known only by its ``product`` with some columns."""
    count = min(count, size)
    block = min(size, count + GUARD)
    locked = np.empty((size, 0))
    space = _orthonormal(np.random.default_rng(0).standard_normal((size, block)))
    image = product(space)
    while True:
        values, mix = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        mix, values = mix[:, ::-1], values[::-1]
        space, image = space @ mix, image @ mix
        residuals = image - space * values
        residuals -= locked @ (locked.T @ residuals)
        goal = np.sqrt(size) * 8 * EPS * max(np.abs(values).max(), *np.abs(locked.T @ image).max(0, initial=0), 0)
        whole = space.shape[1] + locked.shape[1] == size
        open_ = whole | (np.linalg.norm(residuals, axis=0) <= goal)
        ready = int(np.argmin(open_)) if not open_.all() else len(open_)
        ready = min(ready, count - locked.shape[1])
        locked = np.hstack([locked, space[:, :ready]])
        space, image, values, residuals = space[:, ready:], image[:, ready:], values[ready:], residuals[:, ready:]
        if locked.shape[1] == count:
            break
        if space.shape[1] > (BASIS_BLOCKS - 1) * block:
            space, image = space[:, : 2 * block], image[:, : 2 * block]
        near = slice(0, min(block, space.shape[1]))
        found = np.hstack([locked, space[:, near]])
        step = corrections(product, found, values[near], residuals[:, near])
        new = _orthonormal(step, locked, space)
        if not new.shape[1]:  # nothing left to correct: look elsewhere
            new = _orthonormal(np.random.default_rng(space.shape[1]).standard_normal((size, block)), locked, space)
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    values, mix = np.linalg.eigh(locked.T @ product(locked))
    return values[::-1], locked @ mix[:, ::-1]


def _total(rows: RDD, work: Callable[[np.ndarray], list]) -> list:
    """Sum of ``work`` over all blocks of rows, added up in a tree."""
    return rows.map(work).treeReduce(lambda a, b: [x + y for x, y in zip(a, b)])


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _usable(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the distinct values of ``vector``, an array of whole numbers.

    Vectors that are null, empty or hold a null take no part, nor do those of
    another length than the most frequent (the longer of two as frequent). None if
    no vector is left. Directions without variance are left out.
    """
    distinct = _usable(vectors).select(F.col("vector").cast("array<long>").alias("vector")).distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            for width in np.unique(sizes):
                block = batch.column(0).filter(pa.array(sizes == width))
                data = _numbers(block, width).astype("<i8").tobytes()
                yield pa.RecordBatch.from_pydict({"width": [int(width)], "amount": [len(block)], "block": [data]})

    blocks = stored(distinct.mapInArrow(pack, "width long, amount long, block binary"), "whitening-rows")
    most = blocks.groupBy("width").agg(F.sum("amount").alias("amount")).orderBy(F.desc("amount"), F.desc("width")).first()
    if most is None:
        return None
    width, count = most
    whole = blocks.filter(F.col("width") == width).select("block").rdd.map(
        lambda row: np.frombuffer(row.block, "<i8").reshape(-1, width)
    )
    high, low = _total(whole, lambda x: [(x >> 31).sum(0), (x & (2**31 - 1)).sum(0)])
    sums = [(int(h) << 31) + int(l) for h, l in zip(high, low)]
    pivot = np.array([s // count for s in sums])
    rest = np.array([s % count for s in sums])
    centred = whole.map(lambda x: (x - pivot) - rest / count)
    variance = _total(centred, lambda x: [(x * x).sum()])[0] / count

    def product(directions: np.ndarray) -> np.ndarray:
        return _total(centred, lambda x: [x.T @ (x @ directions)])[0] / count

    values, directions = leading_eigenvectors(product, width, components)
    varied = values > max(variance, 1 / count) * width * EPS
    values, directions = values[varied], directions[:, varied]
    scaled = directions / np.sqrt(values)
    error = 0.0
    if len(values):
        covariance = _total(centred, lambda x: [(x @ scaled).T @ (x @ scaled)])[0] / count
        error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(count, pivot, rest, directions, values, float(variance), error)


def _deviations(offsets: np.ndarray, count: int, rest: np.ndarray) -> pa.Array:
    """Exact squared distances from the mean, times the squared count; null beyond a long."""
    most = (int(np.abs(offsets).max(initial=0)) + 1) * count
    if most * most * offsets.shape[1] < 2**63:
        return pa.array(((offsets * count - rest) ** 2).sum(1))
    exact = [sum((int(x) * count - int(r)) ** 2 for x, r in zip(row, rest)) for row in offsets]
    return pa.array([e if e < 2**63 else None for e in exact], pa.int64())


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """vec_id, ``whitened`` (one number for each fitted direction) and ``deviation``
    (the squared distance from the mean times the squared count of fitted rows) of
    every vector that can take part; repeated rows stay, other columns go.

    ``deviation`` is exact, and null where it exceeds a long.
    """
    width = len(fitted.pivot)
    scaled = fitted.directions / np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = _numbers(batch.column(1), width) - fitted.pivot
            projected = (offsets - fitted.rest / fitted.count) @ scaled
            starts = np.arange(len(offsets) + 1, dtype=np.int32) * projected.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.ListArray.from_arrays(starts, projected.ravel()),
                    _deviations(offsets, fitted.count, fitted.rest),
                ],
                names=["vec_id", "whitened", "deviation"],
            )

    rows = _usable(vectors).filter(F.size("vector") == width).select("vec_id", F.col("vector").cast("array<long>"))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {kind}, whitened array<double>, deviation long")
