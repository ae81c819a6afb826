"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors whose cosine reaches the threshold lie within a known squared
distance.  The vectors are rotated onto their principal axes and split into
blocks of a few dimensions; the distance budget is shared among the blocks in
proportion to their variance.  If a pair keeps the whole budget, it keeps the
share of at least one block, so a range join inside each block finds every
such pair.  Each pair found is verified with the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.components import connected_components
from shoptrail.llm.vectors import matrix, numbered, principal_axes, sample, usable
from shoptrail.session import materialize

BLOCK = 8  # dimensions of a block
GRID = 3  # dimensions of a block that its range join is laid out on
CELL = 3.0  # width of a grid cell in search radii
TILE = 1500  # vectors compared at once; fuller cells are split


class Blocks:
    """Rotation, blocks and their shares of the distance budget."""

    def __init__(self, vectors: np.ndarray, threshold: float):
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.threshold = threshold
        self.axes, variance = principal_axes(unit)
        count = -(-len(variance) // BLOCK)
        self.dims = [np.arange(b, len(variance), count) for b in range(count)]
        share = np.array([variance[d].sum() for d in self.dims])
        # A hair more than the exact budget, for rounding.
        self.budget = (2 - 2 * threshold) * share / share.sum() * (1 + 1e-6) + 1e-9
        self.radius = np.sqrt(self.budget)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.axes

    def low_cells(self, rotated: np.ndarray, block: int) -> np.ndarray:
        """Lowest grid cell that each vector's neighbourhood touches, per grid dimension."""
        near = rotated[:, self.dims[block][:GRID]]
        return np.floor((near - self.radius[block] / 2) / (CELL * self.radius[block])).astype(np.int64)


def _cells(blocks: Blocks):
    """Rows ``row, block, cell``: every cell within half a radius of the vector, in each block."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = batch.column(0).to_numpy(), []
            if not len(rows):
                continue
            rotated = blocks.rotate(matrix(batch.column(1).to_pandas()))
            for b, dims in enumerate(blocks.dims):
                low = blocks.low_cells(rotated, b)
                high = np.floor((rotated[:, dims[:GRID]] + blocks.radius[b] / 2) / (CELL * blocks.radius[b])).astype(np.int64)
                for corner in np.ndindex(*[2] * low.shape[1]):
                    step = np.array(corner)
                    touched = ((high > low) | (step == 0)).all(axis=1)
                    found.append((rows[touched], np.full(touched.sum(), b), _cell_name(low[touched] + step)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["row", "block", "cell"])

    return place


def _cell_name(cell: np.ndarray) -> np.ndarray:
    name = np.zeros(len(cell), dtype=np.int64)
    for column in cell.T:
        name = name * (1 << 20) + column
    return name


def _compare(blocks: Blocks):
    """All links of one tile: how many each vector has here, and the smallest vector it reaches."""

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        block, cell = int(tile["block"].iloc[0]), tile["cell"].iloc[0]
        rows, part = tile["row"].to_numpy(), tile["part"].to_numpy()
        vectors = matrix(tile["vector"])
        length = np.linalg.norm(vectors, axis=1)
        linked = vectors @ vectors.T / np.outer(length, length) >= blocks.threshold
        np.fill_diagonal(linked, False)
        if tile["first"].iloc[0] != tile["second"].iloc[0]:
            linked &= part[:, None] != part[None, :]  # pairs of one part are compared in its own tile
        a, b = np.nonzero(np.triu(linked))
        rotated = blocks.rotate(vectors)
        # A pair counts once: in the first block whose budget it keeps, in the lowest cell both touch.
        for earlier in range(block + 1):
            gap = rotated[:, blocks.dims[earlier]]
            kept = np.zeros(len(a), dtype=bool)
            for i in range(0, len(a), 1 << 17):
                s = slice(i, i + (1 << 17))
                kept[s] = ((gap[a[s]] - gap[b[s]]) ** 2).sum(axis=1) <= blocks.budget[earlier]
            keep = kept if earlier == block else ~kept
            a, b = a[keep], b[keep]
        low = blocks.low_cells(rotated, block)
        here = _cell_name(np.maximum(low[a], low[b])) == cell
        a, b = a[here], b[here]
        links = np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows))
        reach = np.arange(len(rows))
        while True:
            before = reach.copy()
            np.minimum.at(reach, a, reach[b])
            np.minimum.at(reach, b, reach[a])
            reach = reach[reach]
            if (reach == before).all():
                break
        some = links > 0
        return pd.DataFrame({"row": rows[some], "links": links[some], "reaches": rows[reach[some]]})

    return compare


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links between vectors of one label whose cosine is ``threshold`` or more.

    Returns per row ``vec_id, n_links, component_id, kept``.  Rows with a null
    label or a vector that is null, zero or has null or non-finite components
    link with nothing; so do vectors of another length than their label's
    others.  Repeated ids are separate vectors.
    """
    rows = numbered(vectors.select(F.col(key).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector")))
    alone = rows.select("row", "vec_id")
    fit = rows.where(F.col("label").isNotNull() & usable(F.col("vector"))).withColumn("dims", F.size("vector"))
    sizes = [r["dims"] for r in fit.select("dims").distinct().collect()]
    tiles = []
    for dims in sizes:
        same = fit.where(F.col("dims") == dims)
        blocks = Blocks(sample(same), threshold)
        placed = same.select("row", "vector").mapInArrow(_cells(blocks), "row long, block long, cell long").join(same, "row")
        place = ["label", "block", "cell"]
        full = placed.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
        split = placed.join(full.where("n > 1"), place).withColumn("part", F.pmod(F.hash("row"), F.col("parts")))
        # Every two parts of a full cell meet in one tile.
        split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        split = split.withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
        tiles.append(split.select("row", "vector", "part", "first", "second", *place).groupBy(*place, "first", "second").applyInPandas(
            _compare(blocks), "row long, links long, reaches long"))
    if not tiles:
        return alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    found = tiles[0]
    for more in tiles[1:]:
        found = found.union(more)
    found = materialize(found)
    links = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("row").alias("a"), F.col("reaches").alias("b")).distinct())
    joined = alone.join(links, "row", "left").join(groups.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    smallest = joined.groupBy("component").agg(F.min("vec_id").cast("long").alias("component_id"))
    return joined.join(smallest, "component").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
