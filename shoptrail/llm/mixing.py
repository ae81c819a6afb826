"""Mixing document sources to target weights by systematic sampling.

Every source gets a word budget (:func:`source_targets`).  Within a source
all documents expect the same number of copies, budget / source size.  The
documents stand in order of size, the expected copies are summed along that
order, one random offset is added, and a document is emitted once for each
integer boundary its stretch of the sum crosses.  Ordering by size makes the
words taken follow the budget closely, because small and large documents are
taken in their true proportion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.text import word_count

# A position within (source, size) is found in two steps, over hash buckets
# and then inside one bucket, so equal-sized documents of one source never
# meet in a single task.
SIZE_BUCKETS = 4096
# Offsets drawn per source; the one whose sample lies nearest the budget is used.
OFFSET_DRAWS = 16


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeat: float = 2.0
) -> DataFrame:
    """Word budget of each source.

    ``sizes`` has one row per source: ``source`` (may be null) and
    ``source_size``.  Sources in code-point order, null last, take
    ``weights`` in turn and divide ``share`` times all words by weight.  No
    budget exceeds ``max_repeat`` times its source; what is cut off is
    divided again among the others by weight.  Adds ``target``.  An empty
    table stays empty.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("w", F.get(cycle, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
    weighted = weighted.withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
    # Sources reach their cap in order of cap / weight.  With the first i
    # sources capped, the rest get `level` words per unit of weight; the
    # first source that stays below its cap at that level settles it.
    by_fill = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("w").over(onward)
    levelled = weighted.withColumn("level", level)
    settled = F.min(F.when(F.col("level") * F.col("w") <= F.col("cap"), F.struct(F.col("cap") / F.col("w"), F.col("level")))).over(everything)
    return levelled.select("source", "source_size", F.coalesce(F.least("cap", settled["level"] * F.col("w")), F.col("cap")).alias("target"))


def _copies(rank: Column, rate: Column, offset: Column) -> Column:
    """Integer boundaries crossed between the sums before and after a document."""
    crossed = F.floor(rank * rate + offset) - F.floor((rank - 1) * rate + offset)
    return F.least(crossed, F.ceil(rate)).cast("long")


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeat: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns ``row`` (the whole input row as a struct, so no column name can
    clash), ``size``, ``source_size``, ``target`` and ``copies``.  ``size``
    defaults to the words of ``text``; a null size counts as 0.  Null sources
    form one source; null keys and repeated rows are documents like any
    other.  The same rows and seed give the same copies.
    """
    size = word_count(F.col("text")) if size is None else size
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col(source).isNull().alias("no_source"),
        F.coalesce(F.col(source), F.lit("")).alias("name"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(SIZE_BUCKETS)).cast("int").alias("bucket"),
        F.col(key).alias("key"),
    )
    group = ["no_source", "name", "size", "bucket"]
    counts = sized.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    by_size = counts.groupBy("no_source", "name", "size").agg(F.sum("n").alias("n"))
    sources = by_size.groupBy("no_source", "name").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(
        sources.select(F.when(~F.col("no_source"), F.col("name")).alias("source"), "source_size"), weights, share, max_repeat
    ).select(
        F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("name"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
    )
    earlier = (Window.unboundedPreceding, -1)
    sizes_before = Window.partitionBy("no_source", "name").orderBy("size").rowsBetween(*earlier)
    by_size = by_size.withColumn("before", F.coalesce(F.sum("n").over(sizes_before), F.lit(0)))
    rated = by_size.join(targets, ["no_source", "name"])
    offsets = rated.groupBy("no_source", "name").agg(*[F.sum(_words_taken(seed, i)).alias(f"taken{i}") for i in range(OFFSET_DRAWS)],
                                                     F.first("target").alias("target"))
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken{i}") - F.col("target")).alias("miss"), _offset(seed, i).alias("offset")) for i in range(OFFSET_DRAWS)
    ]))
    offsets = offsets.select("no_source", "name", nearest["offset"].alias("offset"))
    rated = rated.join(offsets, ["no_source", "name"]).drop("n")
    buckets_before = Window.partitionBy("no_source", "name", "size").orderBy("bucket").rowsBetween(*earlier)
    starts = counts.withColumn("in_size", F.coalesce(F.sum("n").over(buckets_before), F.lit(0))).drop("n").join(rated, ["no_source", "name", "size"])
    inside = F.row_number().over(Window.partitionBy(*group).orderBy("key"))
    ranked = sized.join(starts, group).withColumn("rank", F.col("before") + F.col("in_size") + inside)
    return ranked.select("row", "size", "source_size", "target", _copies(F.col("rank"), F.col("rate"), F.col("offset")).alias("copies"))


def _offset(seed: int, draw: int) -> Column:
    """A repeatable uniform number in [0, 1) for one source and draw."""
    return F.pmod(F.xxhash64(F.col("no_source"), F.col("name"), F.lit(seed), F.lit(draw)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _words_taken(seed: int, draw: int) -> Column:
    """Words taken from the ``n`` documents of one size that start at rank ``before + 1``."""
    offset = _offset(seed, draw)
    crossed = F.floor((F.col("before") + F.col("n")) * F.col("rate") + offset) - F.floor(F.col("before") * F.col("rate") + offset)
    return crossed * F.col("size")


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mixed documents themselves: each input row as many times as it was taken."""
    return mixed.where(F.col("copies") > 0).select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the 5:2:1 mix takes from each document of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(sized, size=F.col("size")).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", F.col("target"),
        (F.col("copies") * F.col("size")).alias("taken"), "copies", F.col("row.source").alias("source"),
    )
