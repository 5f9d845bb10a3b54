"""Whitening of vectors along the leading components of their covariance.

The covariance is never built: every product with it is one pass of Spark over
the vectors, in which tasks centre them first and return one small matrix each.
Jacobi-Davidson finds the components: Rayleigh-Ritz on a growing subspace
gives estimates, each of which is corrected by a few steps of MINRES on the
space orthogonal to it and to the components found so far. A component is
locked once its residual is down to rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.workspace import staged

#: Steps of MINRES for each correction.
INNER_STEPS = 4
#: A residual counts as rounding error below this share of the largest eigenvalue, and below the second one too once it no longer falls.
PRECISION, STALLED = 64 * np.finfo(float).eps, 1e-11
#: Tasks of a pass; each returns one matrix to the driver.
TASKS = 4096
#: Cells are clipped to this size before they become whole numbers.
LARGEST = 2.0**52

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``right``.

    ``product`` applies the matrix of every column to that column, so all
    systems advance with one pass over the data.
    """

    def length(v: np.ndarray) -> np.ndarray:
        return np.sqrt((v * v).sum(axis=0))

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    beta = length(right)
    before, basis = np.zeros_like(right), ratio(right, np.broadcast_to(beta, right.shape))
    solution, way, way_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cosine, sine, cosine_before, sine_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    left_over, coupling = beta.copy(), np.zeros_like(beta)
    for _ in range(steps):
        image = product(basis)
        alpha = (basis * image).sum(axis=0)
        image = image - alpha * basis - coupling * before
        beta = length(image)
        # The tridiagonal column, turned by the last two rotations.
        far = sine_before * coupling
        near = cosine * cosine_before * coupling + sine * alpha
        pivot = cosine * alpha - sine * cosine_before * coupling
        norm = np.sqrt(pivot**2 + beta**2)
        cosine_before, sine_before = cosine, sine
        cosine, sine = ratio(pivot, norm), ratio(beta, norm)
        way, way_before = ratio(basis - near * way - far * way_before, np.broadcast_to(norm, right.shape)), way
        solution = solution + cosine * left_over * way
        left_over = -sine * left_over
        before, basis, coupling = basis, ratio(image, np.broadcast_to(beta, right.shape)), beta
    return solution


def _orthonormal(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``old``."""
    for _ in range(2):
        new = new - old @ (old.T @ new)
        new = new / np.maximum(np.sqrt((new * new).sum(axis=0)), np.finfo(float).tiny)
    basis, weights, _ = np.linalg.svd(new, full_matrices=False)
    basis = basis[:, weights > 1e-8]
    return np.linalg.qr(basis - old @ (old.T @ basis))[0]


def leading_components(product: Product, dimensions: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit eigenvectors, by Jacobi-Davidson.

    ``product`` multiplies the matrix with a block of columns. All wanted
    pairs are corrected together, so a round takes ``INNER_STEPS`` + 1
    products whatever ``k`` is.
    """
    k = min(k, dimensions)
    space = np.linalg.qr(np.random.default_rng(12).normal(size=(dimensions, min(dimensions, k + 4))))[0]
    images, locked, values = product(space), np.zeros((dimensions, 0)), np.zeros(0)
    best, idle = np.inf, 0
    while True:
        small = space.T @ images
        found, turn = np.linalg.eigh((small + small.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        wanted = min(k - len(values), space.shape[1])
        residual = images[:, :wanted] - space[:, :wanted] * found[:wanted]
        residual -= locked @ (locked.T @ residual)
        sizes, scale = np.sqrt((residual**2).sum(axis=0)), max(abs(found[0]), *abs(values), np.finfo(float).tiny)
        # Once the subspace is the whole space, only rounding errors are left.
        complete = space.shape[1] + len(values) >= dimensions
        done = 0
        while done < wanted and (complete or sizes[done] <= (STALLED if idle > 2 else PRECISION) * scale):
            done += 1
        locked, values = np.hstack([locked, space[:, :done]]), np.concatenate([values, found[:done]])
        if len(values) >= k:
            return values, locked
        idle = 0 if done or sizes[0] < best / 2 else idle + 1
        best = np.inf if done else min(best, sizes[0])
        space, images, residual, shifts = space[:, done:], images[:, done:], residual[:, done:], found[done:wanted]
        aims = space[:, : len(shifts)]

        def projected(block: np.ndarray, aims: np.ndarray = aims) -> np.ndarray:
            block = block - locked @ (locked.T @ block)
            return block - aims * (aims * block).sum(axis=0)

        def shifted(block: np.ndarray, shifts: np.ndarray = shifts, projected: Callable = projected) -> np.ndarray:
            block = projected(block)
            return projected(product(block) - shifts * block)

        corrections = _orthonormal(projected(minres(shifted, -residual, INNER_STEPS)), np.hstack([locked, space]))
        if space.shape[1] > 4 * k + 16:  # restart from the best estimates
            space, images = space[:, : 2 * k], images[:, : 2 * k]
        space, images = np.hstack([space, corrections]), np.hstack([images, product(corrections)])


def _cells(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return pc.list_flatten(batch["x"]).to_numpy().reshape(-1, dimensions)


def _centred(cells: np.ndarray, whole: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Cells less their means, given as whole numbers and fractions, so that no digit is lost."""
    return (cells - whole) - part


def _passed(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], dimensions: int) -> list[np.ndarray]:
    """The sum of ``work`` over the vectors of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                one = work(_cells(batch, dimensions))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    rows = vectors.select("x").coalesce(TASKS).mapInArrow(run, "total binary").collect()
    return [np.frombuffer(r["total"], np.dtype(int) if work is _sums else float) for r in rows]


def _sums(cells: np.ndarray) -> np.ndarray:
    return cells.sum(axis=0)


def _exact_deviation(cells: np.ndarray, n: int, whole: np.ndarray, rest: np.ndarray) -> list[int | None]:
    """Sum of the squares of ``n`` times each cell less its column's sum; None where it passes 63 bits."""
    apart = cells - whole
    rough = ((apart * float(n) - rest) ** 2).sum(axis=1)
    exact = ((apart * n - rest) ** 2).sum(axis=1)
    return [int(e) if r < 2.0**62 else _long_sum(a, n, rest) for r, e, a in zip(rough, exact, apart, strict=True)]


def _long_sum(apart: np.ndarray, n: int, rest: np.ndarray) -> int | None:
    total = sum((int(a) * n - int(r)) ** 2 for a, r in zip(apart, rest, strict=True))
    return total if total < 2**63 else None


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Coordinates of every vector along the ``k`` leading components, with variance 1 each.

    Cells become the whole numbers floor(``scale`` * cell) + ``shift``. The
    covariance is that of the distinct vectors, so copies do not weigh more.
    Output, one row per input row and component: ``id_col``, ``component``
    (from 1, by falling variance), ``n`` (distinct vectors), ``deviation``
    (squared distance from the mean times n squared, exact; null past 63
    bits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (largest difference of the whitened
    vectors' covariance from the identity).

    Left out: vectors that are null or hold nulls or non-finite cells, and
    those of another length than most (of equally common lengths the larger
    counts). Components without variance are left out too, so a table of
    equal vectors gives no rows. Other columns are ignored; null ids and
    repeated rows stay.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda c: F.coalesce(c - c == 0, F.lit(False)))
    valid = rows.select(F.col(id_col).alias("id"), vector.alias("v")).filter(F.coalesce(finite, F.lit(False)) & (F.size("v") > 0))

    def cell(c):
        return (F.floor(F.greatest(F.least(c * scale, F.lit(LARGEST)), F.lit(-LARGEST))) + shift).cast("long")

    cells = staged(valid.select("id", F.transform("v", cell).alias("x")), "cells")
    id_type = cells.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = cells.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if lengths is None:
        return cells.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    dimensions = lengths["length"]
    cells = cells.filter(F.size("x") == dimensions)
    fit = staged(cells.select("x").distinct(), "fit-list")
    n = fit.count()
    sums = [sum(map(int, column)) for column in zip(*_passed(fit, _sums, dimensions), strict=True)]
    whole, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])
    part = rest / n

    def product(block: np.ndarray) -> np.ndarray:
        def work(found: np.ndarray) -> np.ndarray:
            centred = _centred(found, whole, part)
            return centred.T @ (centred @ block)

        return sum(_passed(fit, work, dimensions)).reshape(dimensions, -1) / n

    def squares(found: np.ndarray) -> np.ndarray:
        return (_centred(found, whole, part) ** 2).sum(axis=0)

    trace = float(sum(_passed(fit, squares, dimensions)).sum()) / n
    values, components = leading_components(product, dimensions, k) if trace else (np.zeros(0), np.zeros((dimensions, 0)))
    real = values > trace * dimensions * np.finfo(float).eps
    values, components = values[real], components[:, real]
    axes = components / np.sqrt(values)

    def spread(found: np.ndarray) -> np.ndarray:
        white = _centred(found, whole, part) @ axes
        return white.T @ white

    covariance = sum(_passed(fit, spread, dimensions)).reshape(len(values), -1) / n if len(values) else np.zeros((0, 0))
    error = float(abs(covariance - np.eye(len(values))).max(initial=0))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            found = _cells(batch, dimensions)
            deviation = pa.array(_exact_deviation(found, n, whole, rest), pa.int64())
            each = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(len(each), n)),
                "deviation": deviation.take(pa.array(each)),
                "whitened": pa.array((_centred(found, whole, part) @ axes).ravel()),
                "explained": pa.array(np.tile(values / trace if trace else values, len(batch))),
                "identity_error": pa.array(np.full(len(each), error)),
            })

    return cells.mapInArrow(projected, schema).withColumnRenamed("id", id_col)
