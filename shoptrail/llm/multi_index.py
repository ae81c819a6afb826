"""Approximate nearest neighbours with an inverted multi-index.

The two halves of every vector are quantised separately, so a pair of
centroids is a cell.  A query walks the cells in order of summed distance,
with a heap over the two sorted centroid lists, until the cells hold the
wanted share of all vectors.  The vectors of those cells are ranked by exact
distance.

Queries and vectors meet in blocks: every block of queries with every block
of vectors, each of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.vectors import matrix, numbered, sample, usable
from shoptrail.session import materialize

CENTROIDS = 64  # per half; 4,096 cells
# Share of all vectors that a query ranks.  Vectors without structure, such as
# evenly spread directions, need this much for a recall over 0.9.
SHARE = 0.45
LEAST_RANKED = 2000  # and never fewer than this many vectors
QUERY_BLOCK, VECTOR_BLOCK = 500, 5000


def fit_centroids(points: np.ndarray, count: int = CENTROIDS, rounds: int = 12) -> np.ndarray:
    """K-means centroids; fewer when there are fewer different points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        filled = np.bincount(nearest, minlength=len(centres)) > 0
        for i in np.flatnonzero(filled):
            centres[i] = points[nearest == i].mean(axis=0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)[None, :]


def nearest_cells(left: np.ndarray, right: np.ndarray, held: np.ndarray, wanted: int) -> list[int]:
    """Cells by rising ``left[i] + right[j]`` until they hold ``wanted`` vectors."""
    rows, columns = np.argsort(left), np.argsort(right)
    heap, found, total = [(left[rows[0]] + right[columns[0]], 0, 0)], [], 0
    while heap and total < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(right) + int(columns[j])
        found.append(cell)
        total += int(held[cell])
        if j + 1 < len(right):
            heapq.heappush(heap, (left[rows[i]] + right[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heapq.heappush(heap, (left[rows[i + 1]] + right[columns[0]], i + 1, 0))
    return found


def _rank(k: int):
    """The ``k`` nearest vectors of one block for each query of another."""

    def rank(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            points, cell = matrix(vectors["vector"]), vectors["cell"].to_numpy()
            ids, rows = vectors["vec_id"].to_numpy(), vectors["row"].to_numpy()
            for query in queries.itertuples(index=False):
                visited = np.unpackbits(np.frombuffer(query.cells, dtype=np.uint8)).astype(bool)
                near = np.flatnonzero(visited[cell] & (rows != query.row))
                score = np.sqrt(((points[near] - np.asarray(query.vector, dtype=np.float64)) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k]
                found.append(pd.DataFrame({"query": query.row, "query_id": query.vec_id, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})

    return rank


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, share: float = SHARE, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each row that satisfies ``is_query``.

    Returns ``query_id, rank, vec_id, score`` with the Euclidean distance as
    score; ties go to the smaller id.  Vectors that are null, zero or hold
    null or non-finite components take no part, nor do vectors of another
    length than the most frequent one, nor null ids.  Repeated ids are separate rows.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    rows = numbered(vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("asks")))
    usual = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == usual["dims"])
    fitted, half = sample(rows), usual["dims"] // 2
    books = [fit_centroids(fitted[:, :half]), fit_centroids(fitted[:, half:])]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = matrix(batch.column(1).to_pandas())
                left, right = _distances(points[:, :half], books[0]).argmin(axis=1), _distances(points[:, half:], books[1]).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(left * len(books[1]) + right)], ["row", "cell"])

    cells = rows.select("row", "vector").mapInArrow(assign, "row long, cell long")
    index = materialize(rows.join(cells, "row"))
    held = np.zeros(len(books[0]) * len(books[1]), dtype=np.int64)
    for r in index.groupBy("cell").count().collect():  # one row per cell
        held[r["cell"]] = r["count"]
    total = int(held.sum())

    @F.pandas_udf("binary")
    def visits(queries: pd.Series) -> pd.Series:
        points, out = matrix(queries), []
        for left, right in zip(_distances(points[:, :half], books[0]), _distances(points[:, half:], books[1])) if len(points) else ():
            visited = np.zeros(len(held), dtype=bool)
            visited[nearest_cells(left, right, held, max(int(np.ceil(share * total)), LEAST_RANKED) + k)] = True
            out.append(np.packbits(visited).tobytes())
        return pd.Series(out, dtype=object)

    asking = index.where("asks").select("row", "vec_id", "vector", visits("vector").alias("cells"))
    query_blocks, vector_blocks = -(-index.where("asks").count() // QUERY_BLOCK), -(-total // VECTOR_BLOCK)
    if not query_blocks:
        return vectors.sparkSession.createDataFrame([], schema)
    part = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = asking.withColumn("q", part(query_blocks)).withColumn("v", every(vector_blocks))
    stored = index.select("row", "vec_id", "vector", "cell").withColumn("v", part(vector_blocks)).withColumn("q", every(query_blocks))
    found = queries.groupBy("q", "v").cogroup(stored.groupBy("q", "v")).applyInPandas(_rank(k), "query long, query_id long, vec_id long, score double")
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth row of ``embeddings``."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
