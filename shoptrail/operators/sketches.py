"""Bounded-memory summaries: distinct-count sketches and heavy-hitter counters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.session import materialize

# HLL sketch size (log2 of buckets): 2^14 buckets give about 0.8% relative
# standard error; sketches of this size merge with ``hll_union_agg``.
HLL_LG_K = 14


def distinct_sketch(col: Column) -> Column:
    """A mergeable HLL sketch of the distinct values of ``col`` (binary).

    The sketch passes over empty texts, so every value gets a prefix.
    """
    return F.hll_sketch_agg(F.concat(F.lit("="), col.cast("string")), HLL_LG_K)


def sketch_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch).cast("long")


def _misra_gries_partition(k: int):
    """Per-partition Misra–Gries: at most ``k`` counters, updated batch by batch.

    Each Arrow batch is counted exactly (vectorised), added to the running
    counters, and when more than ``k`` keys are held every counter is
    lowered by the (k+1)-th largest value and non-positive ones dropped.
    The result underestimates each key by at most (rows seen) / (k + 1).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            counts = batch["key"].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"key": counters.index.astype(object), "count": counters.values.astype("int64"), "rows": 0})
        yield pd.concat([out, pd.DataFrame({"key": [None], "count": [0], "rows": [seen]})], ignore_index=True)

    return run


def heavy_hitters(df: DataFrame, key: str, k: int, min_share: float) -> DataFrame:
    """Keys whose estimated count is at least ``min_share`` of all rows.

    Every partition keeps a Misra–Gries summary of at most ``k`` counters;
    summaries are merged by summing counters per key (a distributed
    aggregation) and lowering all by the (k+1)-th largest merged counter,
    which keeps the merged error within N / (k + 1) for N rows.  Output:
    ``key``, ``estimate`` (never above the true count) and ``total`` (N).
    """
    summaries = materialize(df.select(F.col(key).cast("string").alias("key")).mapInPandas(
        _misra_gries_partition(k), "key string, count long, rows long"
    ))
    total = summaries.agg(F.sum("rows")).first()[0] or 0
    merged = materialize(summaries.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("count").alias("count")))
    # The (k+1)-th largest merged counter: a bounded top-k.
    top = merged.orderBy(F.col("count").desc()).limit(k + 1).agg(F.min("count"), F.count(F.lit(1))).first()
    cut = top[0] if top[1] == k + 1 else 0
    estimates = merged.select("key", (F.col("count") - F.lit(cut)).alias("estimate"))
    return estimates.where(F.col("estimate") >= F.lit(min_share * total)).withColumn("total", F.lit(total))
