"""Whitening of embeddings: uncorrelated components of unit variance.

The components are the leading eigenvectors of the covariance matrix, found by
the Jacobi-Davidson method. The matrix is never built: Spark multiplies it with
a few vectors at a time, in one pass over the centred rows. The driver holds
only a small subspace. In each round the best approximations within it
(Rayleigh-Ritz) are locked once their residuals are down to rounding; for the
others the projected correction equation is solved by MINRES, all of them
together, and the corrections widen the subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitmart.session import shared_dir

SCALE = 64
OFFSET = 1_000_000
#: Steps of MINRES for one correction. More steps mean fewer rounds, but each costs a pass over the rows.
INNER_STEPS = 6
#: A residual of so many roundings of the largest eigenvalue counts as zero.
ROUNDINGS = 64
#: Rows that make a task of a pass worth its own partial sums.
ROWS_PER_TASK = 20_000
#: Components with a smaller share of the variance than this are rounding, not data.
LEAST_SHARE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


def whole_numbers(vector: Column) -> Column:
    """Entries in 64ths, rounded down and moved by a million, so that sums are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~odd


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as rows."""
    flat = lists.flatten().to_numpy()
    return flat.reshape(len(lists), -1) if len(lists) else flat.reshape(0, 0)


@dataclass(frozen=True)
class Centre:
    """Number of rows and the exact sum of each dimension."""

    n: int
    sums: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n times the distance of each entry from its mean, exactly."""
        return self.n * x - self.sums


def summed(rows: DataFrame, partial: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """Add up an array of fixed size over all rows; each partition gives one."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            if batch.num_rows:
                total += partial(matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["at", "value"])

    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for at, value in rows.select("x").mapInArrow(part, f"at long, value {kind}").groupBy("at").agg(F.sum("value")).collect():
        out[at] = value
    return out


def covariance_product(rows: DataFrame, centre: Centre) -> Product:
    """The covariance matrix times the columns of a block, by one pass over the rows."""

    def times(block: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            y = centre.deviations(x) / centre.n
            return (y.T @ (y @ block)).ravel()

        return summed(rows, partial, block.size, "double").reshape(block.shape) / centre.n

    return times


def minres(times: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve a symmetric system for each column of ``right`` apart, with one product a step for all of them.

    Each step makes the residual as small as the directions so far allow.
    """
    x, r = np.zeros_like(right), right.copy()
    directions: list[tuple[np.ndarray, np.ndarray]] = []
    p, image = r, times(r)
    for step in range(steps):
        length = np.sqrt((image**2).sum(axis=0))
        scale = np.divide(1, length, out=np.zeros_like(length), where=length > 0)
        p, image = p * scale, image * scale
        share = (r * image).sum(axis=0)
        x, r = x + share * p, r - share * image
        if step + 1 < steps:
            directions = [*directions[-1:], (p, image)]
            p, image = image, times(image)
            # The matrix is symmetric, so only the last two images are not orthogonal yet.
            for old, old_image in directions:
                part = (image * old_image).sum(axis=0)
                p, image = p - part * old, image - part * old_image
    return x


def orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """A basis of the block's columns without what lies in ``against``; directions that are all rounding are dropped."""
    for _ in range(2):
        block = block - against @ (against.T @ block)
        lengths = np.linalg.norm(block, axis=0)
        block = block[:, lengths > 1e-14] / lengths[lengths > 1e-14]
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-8]
    return block


def leading_eigenvectors(times: Product, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors, largest first.

    The subspace starts with a few more vectors than wanted. It never has to be
    cut back, as it stays within the few hundred dimensions of an embedding;
    once it holds all of them, the approximations are exact.
    """
    wanted = min(wanted, dimensions)
    random = np.random.default_rng(0)
    basis = orthonormal(random.standard_normal((dimensions, min(dimensions, wanted + 4))), np.zeros((dimensions, 0)))
    images = times(basis)
    while True:
        inner = basis.T @ images
        values, inside = np.linalg.eigh((inner + inner.T) / 2)
        best = np.argsort(-values)[:wanted]
        values, inside = values[best], inside[:, best]
        vectors = basis @ inside
        residuals = images @ inside - vectors * values
        rounding = ROUNDINGS * np.finfo(float).eps * max(values[0], 0.0)
        open_ = np.linalg.norm(residuals, axis=0) > rounding
        if not open_.any() or basis.shape[1] == dimensions:
            return values, vectors

        def project(block: np.ndarray) -> np.ndarray:
            # Locked vectors and the approximations themselves are left out of the corrections.
            return block - vectors @ (vectors.T @ block)

        shifts = values[open_]
        corrections = minres(
            lambda block: project(times(project(block)) - project(block) * shifts), -project(residuals[:, open_]), INNER_STEPS
        )
        added = orthonormal(np.hstack([corrections, residuals[:, open_]]), basis)[:, : dimensions - basis.shape[1]]
        if not added.shape[1]:
            return values, vectors
        basis, images = np.hstack([basis, added]), np.hstack([images, times(added)])


def whiten(
    embeddings: DataFrame, components: int = 16, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per vector and component: ``whitened`` is the vector's value on it.

    Vectors that are null, empty or hold an entry that is null or not finite
    are left out, and so are vectors of another length than most. Entries are
    taken in 64ths, rounded down. The components are fitted to the different
    vectors, each counted once: ``n`` is their number, ``explained`` a
    component's share of their variance, and ``identity_error`` the largest
    deviation of the whitened covariance from the identity. ``deviation`` is
    the vector's exact squared distance from the mean, times n squared; it must
    fit into a long. Components without variance are left out, so a table of
    equal vectors gives no rows. Repeated rows and null ids are kept.
    """
    spark = embeddings.sparkSession
    shared_dir(spark)  # names the folder for checkpoints
    empty = spark.createDataFrame([], (
        f"{id_column} {embeddings.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    ))
    good = embeddings.filter(usable(F.col(vector))).select(F.col(id_column).alias("id"), F.col(vector).alias("v"))
    usual = good.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return empty
    own = good.filter(F.size("v") == usual.length).select("id", whole_numbers(F.col("v")).alias("x"))
    fitted = own.select("x").distinct().checkpoint()
    n = fitted.count()
    fitted = fitted.coalesce(n // ROWS_PER_TASK + 1)
    centre = Centre(n, summed(fitted, lambda x: x.sum(axis=0), usual.length, "long"))
    times = covariance_product(fitted, centre)
    variances = summed(fitted, lambda x: ((centre.deviations(x) / centre.n) ** 2).sum(axis=0), usual.length, "double")
    trace = float(variances.sum()) / centre.n
    if not trace:
        return empty
    values, vectors = leading_eigenvectors(times, usual.length, components)
    real = values > LEAST_SHARE * trace
    values, vectors = values[real], vectors[:, real]
    whitener = vectors / np.sqrt(values)
    error = float(np.abs(whitener.T @ times(whitener) - np.eye(len(values))).max())

    @F.arrow_udf("deviation long, whitened array<double>")
    def measured(lists: pa.Array) -> pa.Array:
        d = centre.deviations(matrix(lists)) if len(lists) else np.zeros((0, len(whitener)), np.int64)
        on_components = (d / centre.n) @ whitener
        ends = pa.array(np.arange(len(d) + 1) * len(values), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array((d**2).sum(axis=1)), pa.ListArray.from_arrays(ends, pa.array(on_components.ravel()))],
            ["deviation", "whitened"],
        )

    shares = F.array(*(F.lit(float(share)) for share in values / trace))
    return (
        own.select("id", measured("x").alias("m"))
        .select("id", F.col("m.deviation").alias("deviation"), F.posexplode("m.whitened").alias("at", "whitened"))
        .select(
            F.col("id").alias(id_column),
            (F.col("at") + 1).cast("int").alias("component"),
            F.lit(centre.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            shares[F.col("at")].alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
