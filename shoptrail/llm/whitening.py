"""Whitening of embeddings with their leading principal components.

The covariance matrix is never built.  A block of trial directions Q goes
through Chebyshev polynomials of it, one distributed pass over the centred
vectors (X'XQ) per degree: a polynomial that stays small over the unwanted part
of the spectrum and grows fast above it.  QR and a Rayleigh-Ritz step then
give the components, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.session import materialize

COMPONENTS = 4
# Vectors are put on a grid of this many steps per unit, so that their sums are exact.
STEPS = 256
SPARE = 28  # trial directions beside the wanted ones; they widen the gap that the filter works on
DEGREE = 12
CERTIFIED = 1e-13  # largest residual of a component, as a share of the largest eigenvalue
ROUNDS = 100
_GROWTH = 20.0  # the filter lifts no direction by more than exp(this), or rounding would drown the others
_BLOCK_BYTES = 64_000_000  # bytes of vectors in a partition at least


def on_grid(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``vec_id, x``: every vector without null or non-finite entries, in whole grid steps."""
    finite = F.forall(F.col("v"), lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    return rows.where(F.coalesce(finite, F.lit(False)) & (F.size("v") > 0)).select("vec_id", F.transform("v", lambda c: F.floor(c * STEPS).cast("long")).alias("x"))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


class FitList:
    """Distinct vectors as matrices in the checkpoint folder, and sums over them."""

    def __init__(self, distinct: DataFrame, dims: int, rows: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0), dims).tobytes()], pa.binary())], ["block"])

        parts = max(distinct.sparkSession.sparkContext.defaultParallelism, -(-rows * dims * 8 // _BLOCK_BYTES))
        self.blocks, self.dims = materialize(distinct.coalesce(parts).mapInArrow(pack, "block binary")), dims
        self.rows, self.sums, self.largest = self._total(
            lambda x: (len(x), _exact_sums(x), int(np.abs(x.astype(float)).max())), (0, np.zeros(dims, dtype=object), 0),
            lambda a, b: (a[0] + b[0], a[1] + b[1], max(a[2], b[2])))
        self.mean = (self.sums / self.rows).astype(np.float64)

    def _total(self, of_block, zero, add=lambda a, b: a + b):
        dims = self.dims

        def total(rows):
            out = zero
            for row in rows:
                out = add(out, of_block(np.frombuffer(row.block, dtype=np.int64).reshape(-1, dims)))
            yield out

        return self.blocks.rdd.mapPartitions(total).treeReduce(add)

    def times(self, q: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``q``, in one pass."""
        mean = self.mean
        return self._total(lambda x: (x - mean).T @ ((x - mean) @ q), np.zeros(q.shape)) / self.rows

    def covariance_of(self, q: np.ndarray) -> np.ndarray:
        """Covariance of the vectors projected on ``q``."""
        mean = self.mean

        def of_block(x: np.ndarray) -> np.ndarray:
            y = (x - mean) @ q
            return y.T @ y

        return self._total(of_block, np.zeros((q.shape[1],) * 2)) / self.rows

    def variance(self) -> float:
        """Total variance over all dimensions."""
        mean = self.mean
        return float(self._total(lambda x: ((x - mean) ** 2).sum(), 0.0) / self.rows)


def _exact_sums(x: np.ndarray) -> np.ndarray:
    small = np.abs(x.astype(float)).max() < 2**40  # then a block's sums stay within 64 bits
    return x.sum(axis=0).astype(object) if small else x.astype(object).sum(axis=0)


def leading_components(times, dims: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and unit eigenvectors (columns) of a positive semidefinite matrix.

    ``times`` multiplies the matrix by a block of columns.  Eigenvalues of
    zero are left out, so fewer than ``wanted`` may come back.
    """
    wanted = min(wanted, dims)
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, min(dims, wanted + SPARE))))[0]
    vq = times(q)
    best, stalled = np.inf, 0
    for _ in range(ROUNDS):
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        off = np.linalg.norm(vq - q * values, axis=0)[:wanted]
        # Rounding sets a floor under the residuals: at 1e-11 three rounds without gain end the search too.
        stalled = stalled + 1 if off.max() > best / 2 else 0
        best = min(best, off.max())
        if off.max() <= CERTIFIED * values[0] or (stalled >= 3 and off.max() <= 1e-11 * values[0]):
            there = values[:wanted] > 1e-12 * max(values[0], 0)
            return values[:wanted][there], q[:, :wanted][:, there]
        done = int(np.argmax(np.append(off > CERTIFIED * values[0], True)))  # leading ones already certified
        fixed, moving, product, edge = q[:, :done], q[:, done:], vq[:, done:], values[-1]
        if edge > 1e-12 * values[0]:
            lift = np.arccosh(max(2 * values[done] / edge - 1, 1 + 1e-9))
            half, before = edge / 2, moving
            moving = product / half - before
            for _ in range(int(np.clip(_GROWTH // lift, 2, DEGREE)) - 1):
                moving -= fixed @ (fixed.T @ moving)
                before, moving = moving, 2 * (times(moving) / half - moving) - before
        else:  # fewer directions vary than are tried: one product spans them all
            moving = product
        moving -= fixed @ (fixed.T @ moving)
        q = np.linalg.qr(np.hstack((fixed, moving / np.maximum(np.linalg.norm(moving, axis=0), 1e-300))))[0]
        vq = times(q)
    raise RuntimeError(f"principal components not certified: residual {best:.1e}")


@dataclass
class Whitening:
    """``axes`` maps a centred vector to components of unit variance."""

    rows: int
    sums: np.ndarray
    largest: int
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(grid: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector ``x`` once; None where nothing varies."""
    distinct = materialize(grid.select("x").distinct())
    size = distinct.agg(F.max(F.size("x")).alias("dims"), F.count(F.lit(1)).alias("n")).first()
    if size["n"] < 2:
        return None
    data = FitList(distinct, size["dims"], size["n"])
    values, vectors = leading_components(data.times, size["dims"], components)
    if not len(values):
        return None
    axes = vectors / np.sqrt(values)
    error = np.abs(data.covariance_of(axes) - np.eye(len(values))).max()
    return Whitening(data.rows, data.sums, data.largest, axes, values / data.variance(), float(error))


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's leading whitened components.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``: one row per vector and component, numbered from 1 by
    falling variance.  ``n`` is the number of distinct vectors fitted on and
    ``deviation`` the exact squared distance between n times the vector and
    their sum (null beyond 64 bits); vectors count in grid steps.

    Vectors that are null, empty or hold null or non-finite entries are left
    out, as are those shorter than the longest.  Repeated ids give rows each.
    Directions without variance are no components, so a table of fewer than
    two distinct vectors gives no rows.  Other columns are not read.
    """
    grid = on_grid(vectors, key, vector)
    dims = grid.agg(F.max(F.size("x"))).first()[0]
    grid = grid.where(F.size("x") == F.lit(dims))
    kind = grid.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(grid, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    names = [part.split()[0] for part in schema.split(", ")]
    within = (model.rows * model.largest + max(map(abs, model.sums))) ** 2 * dims < 2**63

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = model.axes.shape[1]
        for batch in batches:
            x = _matrix(batch.column(1), dims)
            gap = model.rows * (x if within else x.astype(object)) - (model.sums.astype(np.int64) if within else model.sums)
            deviation = [int(d) if d < 2**63 else None for d in (gap * gap).sum(axis=1)]
            white = (x - (model.sums / model.rows).astype(np.float64)) @ model.axes
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.rows, dtype=np.int64)), pa.array(deviation, pa.int64()).take(pa.array(each)), pa.array(white.ravel()),
                pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(each), model.identity_error))], names)

    return grid.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of all ``embeddings``."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
