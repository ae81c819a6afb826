"""Approximate queries: sketches for distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.operators import engagement as E
from shoptrail.operators import paths as P
from shoptrail.operators import sketches as S
from shoptrail.plans.common import section_events, track_events, user_events
from shoptrail.functions.times import utc_day

# Heavy hitters: report keys holding at least this share of all occurrences.
# Misra–Gries with 4,000 counters underestimates by at most N / 4,001, so
# every key at twice this share is reported and none below it.
HEAVY_SHARE = 0.0005
HEAVY_COUNTERS = 4000


def approx_distinct_visitors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per UTC day, from a mergeable HLL sketch per day."""
    events = track_events(spark, tables_dir).where(F.col("received_at").isNotNull() & F.col("anonymous_id").isNotNull())
    per_day = events.groupBy(utc_day("received_at").alias("day")).agg(S.distinct_sketch(F.col("anonymous_id")).alias("sketch"))
    return per_day.select("day", S.sketch_estimate(F.col("sketch")).alias("visitors"))


def approx_distinct_users_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct logged-in users per product, from an HLL sketch per product."""
    attributed = E.attributable_events(track_events(spark, tables_dir))
    per_product = attributed.groupBy("product_id").agg(S.distinct_sketch(F.col("user_id")).alias("sketch"))
    return per_product.select("product_id", S.sketch_estimate(F.col("sketch")).alias("users"))


def approx_engagement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p50, p90 and p99 of each engagement counter over all user-product rows."""
    counts = E.user_product_engagement(user_events(spark, tables_dir))
    qs = [0.5, 0.9, 0.99]
    row = counts.agg(*[F.percentile_approx(c, qs, 10000).alias(c) for c in schema.COUNTER_COLUMNS])
    stacked = row.unpivot([], list(schema.COUNTER_COLUMNS), "counter", "q")
    return stacked.select(
        "counter",
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_heavy_hitter_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent section paths, found with a bounded-memory summary."""
    paths = P.section_paths(section_events(spark, tables_dir)).select(F.to_json("steps").alias("key"))
    hits = S.heavy_hitters(paths, "key", HEAVY_COUNTERS, HEAVY_SHARE)
    return hits.select(F.from_json("key", schema.STEPS_TYPE).alias("steps"), F.col("estimate").cast("long").alias("frequency"))


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with the most impressions in scroll lists, found with a bounded-memory summary."""
    events = track_events(spark, tables_dir).where(F.col("event") == F.lit(schema.PLP_SCROLLED))
    ids = events.select(F.explode("product_list").alias("product_id")).where(
        F.col("product_id").isNotNull() & (F.col("product_id") != F.lit(""))
    )
    hits = S.heavy_hitters(ids, "product_id", HEAVY_COUNTERS, HEAVY_SHARE)
    return hits.select(F.col("key").alias("product_id"), F.col("estimate").cast("long").alias("impressions"))
