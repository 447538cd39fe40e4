"""Whitening of embeddings along their leading principal components, by Jacobi-Davidson.

The covariance matrix is never built. All the method needs of it are products
with a few vectors, and each is one pass over the centred points, summed where
they lie. A round

1. finds the best approximate components within a small subspace (Rayleigh-Ritz),
2. locks those whose residuals have reached double precision, and
3. solves a projected correction equation for each of the others with a few
   steps of MINRES, all in the same passes, and adds the corrections to the subspace.

Only vectors of the points' length come to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadstats.llm.staging import stage

# Approximate components that are improved beside the wanted ones, so that none is overlooked.
GUARDS = 2


@dataclass(frozen=True)
class Whitening:
    """Components by falling variance: one column of ``axes`` and one of ``variances`` each."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.axes / np.sqrt(self.variances)


def sum_over(blocks: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """The sum, over all blocks of points, of the ``size`` numbers that ``measure`` finds in one."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block, length in zip(batch["block"], batch["length"].to_pylist()):
                total = total + measure(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, length)).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(size, dtype=np.int32), "value": total})

    sums = blocks.mapInArrow(measured, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.zeros(size, np.int64 if kind == "bigint" else np.float64)
    for place, value in sums.collect():
        found[place] = value
    return found


def minres(multiply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int, enough: float = 0.02) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``right``.

    ``multiply`` maps a column of every system at once. It is called up to
    ``steps`` times, fewer if all residuals fall to ``enough`` of their size.
    """
    tiny = np.finfo(float).tiny
    before, earlier, direction = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    start = np.linalg.norm(right, axis=0)
    now, left, link = right / np.maximum(start, tiny), start.copy(), np.zeros_like(start)
    cosine, old_cosine, sine, old_sine = np.ones_like(start), np.ones_like(start), np.zeros_like(start), np.zeros_like(start)
    solution = np.zeros_like(right)
    for _ in range(steps):
        image = multiply(now)
        own = (now * image).sum(axis=0)
        image -= own * now + link * before
        next_link = np.linalg.norm(image, axis=0)
        diagonal = cosine * own - old_cosine * sine * link
        length = np.maximum(np.hypot(diagonal, next_link), tiny)
        second, third = sine * own + old_cosine * cosine * link, old_sine * link
        earlier, direction = direction, (now - third * earlier - second * direction) / length
        old_cosine, cosine, old_sine, sine = cosine, diagonal / length, sine, next_link / length
        solution += cosine * left * direction
        left = -sine * left
        before, now, link = now, image / np.maximum(next_link, tiny), next_link
        if (np.abs(left) <= enough * start).all():
            break
    return solution


def orthonormal(columns: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """A basis of what ``columns`` add to the orthonormal ``others``."""
    for _ in range(2):
        for other in others:
            columns = columns - other @ (other.T @ columns)
        columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
        left, sizes, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, sizes > 1e-8]
    return columns


def leading_axes(
    multiply: Callable[[np.ndarray], np.ndarray],
    length: int,
    wanted: int,
    precision: float,
    inner_steps: int = 4,
    most_columns: int = 48,
    most_rounds: int = 200,
) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors and eigenvalues, largest first, of a symmetric matrix without negative eigenvalues.

    ``multiply`` gives the matrix's product with some columns. Every pair's
    residual is at most ``precision``; the search fails after ``most_rounds``.
    """
    wanted = min(wanted, length)
    locked, values = np.zeros((length, 0)), np.zeros(0)
    basis = orthonormal(np.random.default_rng(0).normal(size=(length, min(length, wanted + GUARDS))))
    images = multiply(basis)
    for _ in range(most_rounds):
        product = basis.T @ images
        ritz, mix = np.linalg.eigh((product + product.T) / 2)
        ritz, mix = ritz[::-1], mix[:, ::-1]
        basis, images = basis @ mix, images @ mix
        sizes = np.linalg.norm(images - basis * ritz, axis=0)
        done = int(np.argmax(np.append(sizes > precision, True)))
        done = min(done, wanted - len(values))
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        basis, images, ritz, sizes = basis[:, done:], images[:, done:], ritz[done:], sizes[done:]
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return locked[:, order], values[order]
        near = min(wanted - len(values) + GUARDS, basis.shape[1])
        if basis.shape[1] > most_columns:
            basis, images = basis[:, : most_columns // 2], images[:, : most_columns // 2]
        known = np.hstack([locked, basis[:, :near]])
        # Some eigenvalue lies within a residual's size; aiming above it leads to the largest ones.
        aims = ritz[:near] + sizes[:near]

        def correct(columns: np.ndarray) -> np.ndarray:
            columns = columns - known @ (known.T @ columns)
            columns = multiply(columns) - aims * columns
            return columns - known @ (known.T @ columns)

        residuals = images[:, :near] - basis[:, :near] * ritz[:near]
        added = orthonormal(minres(correct, known @ (known.T @ residuals) - residuals, inner_steps), locked, basis)
        basis, images = np.hstack([basis, added]), np.hstack([images, multiply(added)])
    raise RuntimeError(f"No {wanted} components to a precision of {precision} after {most_rounds} rounds")


def usable_vectors(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """The rows whose vectors have finite numbers only and the length that most of these have."""
    vector = F.col(f"`{vector_column}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    lengths = usable.groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size(vector) == (usual["length"] if usual else 0))


def fit_whitening(points: DataFrame, components: int = 4) -> Whitening:
    """The leading components of ``points``, whose one column holds vectors of whole numbers.

    Each row counts once, repeated ones each time. All vectors have the same
    length and no nulls. Components without variance are left out, so a table
    that is empty or holds a single point has none.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(0)
            if len(vectors):
                values = vectors.flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict(
                    {"block": [values.tobytes()], "length": pa.array([len(values) // len(vectors)], pa.int32())}
                )

    numbers = points.select(F.col(f"`{points.columns[0]}`").cast("array<bigint>"))
    # The passes to come read whole blocks rather than single numbers.
    blocks = stage(numbers.mapInArrow(pack, "block binary, length int"), "points")
    length = (blocks.agg(F.max("length")).first()[0]) or 0
    *sums, count = sum_over(blocks, lambda rows: np.append(rows.sum(axis=0), len(rows)), length + 1, "bigint")
    sums, count = np.array(sums, np.int64), int(count)
    mean = sums / max(count, 1)
    total_variance = float(sum_over(blocks, lambda rows: np.square(rows - mean).sum(keepdims=True), 1)[0]) / max(count, 1)

    def multiply(columns: np.ndarray) -> np.ndarray:
        if not columns.shape[1]:
            return columns

        def product(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ columns)

        return sum_over(blocks, product, columns.size).reshape(columns.shape) / count

    precision = 4 * np.finfo(float).eps * total_variance
    axes, variances = leading_axes(multiply, length, components, precision) if total_variance else (np.zeros((length, 0)), np.zeros(0))
    kept = variances > length * precision
    fitted = Whitening(count, sums, axes[:, kept], variances[kept], total_variance, 0.0)
    found = int(kept.sum())
    squares = sum_over(blocks, lambda rows: fitted.apply(rows).T @ fitted.apply(rows), found**2).reshape(found, found)
    error = float(np.abs(squares / max(count, 1) - np.eye(found)).max(initial=0))
    return Whitening(count, sums, axes[:, kept], variances[kept], total_variance, error)


def whiten(vectors: DataFrame, fitted: Whitening, vector_column: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``: each vector's place along every component, in standard deviations.

    Null vectors give null; all others must be as long as the fitted points. A
    column ``whitened`` of ``vectors`` is replaced.
    """

    @F.pandas_udf("array<double>")
    def apply(found: pd.Series) -> pd.Series:
        known = found.dropna()
        rows = np.stack(known.to_list()) if len(known) else np.zeros((0, len(fitted.sums)))
        placed = dict(zip(known.index, fitted.apply(rows)))
        return pd.Series([placed.get(i) for i in found.index], dtype=object)

    return vectors.withColumn("whitened", apply(F.col(f"`{vector_column}`")))
