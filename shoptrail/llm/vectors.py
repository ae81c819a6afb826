"""Helpers shared by the embedding operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.session import materialize

SAMPLE_ROWS = 10_000  # vectors that rotations and codebooks are fitted on


def usable(vector: Column) -> Column:
    """Not null, not all zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def numbered(rows: DataFrame) -> DataFrame:
    """Rows with a lasting number ``row``, so that repeated ids stay apart."""
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()))


def sample(rows: DataFrame, size: int = SAMPLE_ROWS) -> np.ndarray:
    """At most ``size`` vectors, those with the lowest hash of their row number, as a matrix."""
    picked = rows.select("vector").orderBy(F.xxhash64("row"), "row").limit(size).toPandas()["vector"]
    return matrix(picked)


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors]) if len(vectors) else np.zeros((0, 0))


def principal_axes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A rotation (columns are axes) onto directions of falling variance, and the variances."""
    if len(vectors) < 2:
        return np.eye(vectors.shape[1]), np.ones(vectors.shape[1])
    variance, axes = np.linalg.eigh(np.cov(vectors.T).reshape(vectors.shape[1], -1))
    return axes[:, ::-1], np.maximum(variance[::-1], 1e-12)
