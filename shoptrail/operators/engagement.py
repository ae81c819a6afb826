"""Engagement counting: impressions, views, cart adds and orders per user and product.

The ids of an event are: for a list scroll (``plp_scrolled``) its
``product_list`` as it is, repeats and empty ids kept; for a view, cart add
or order its ``product_id`` alone unless it is null or empty; for any other
name, none.  Events count when they have a ``user_id`` (the empty text is a
user) and at least one id.  Time and section play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import schema

_SINGLE_ID_EVENTS = (schema.PRODUCT_VIEWED, schema.PRODUCT_ADDED_TO_CART, schema.PRODUCT_ORDERED)


def event_product_ids(event: Column, product_id: Column, product_list: Column) -> Column:
    """The list of product ids an event touches (null when none)."""
    return F.when(event == F.lit(schema.PLP_SCROLLED), product_list).when(
        event.isin(*_SINGLE_ID_EVENTS) & product_id.isNotNull() & (product_id != F.lit("")),
        F.array(product_id),
    )


def attributable_events(events: DataFrame) -> DataFrame:
    """One row per kept event and id (``element_no`` is 1-based)."""
    ids = event_product_ids(F.col("event"), F.col("product_id"), F.col("product_list"))
    kept = events.select("file_name", "line_no", "user_id", "event", "received_at", ids.alias("_ids")).where(
        F.col("user_id").isNotNull() & (F.size("_ids") > 0)
    )
    return kept.select(
        "file_name",
        "line_no",
        "user_id",
        "event",
        "received_at",
        F.posexplode("_ids").alias("_pos", "product_id"),
    ).select(
        "file_name",
        "line_no",
        (F.col("_pos") + 1).cast("long").alias("element_no"),
        "user_id",
        "product_id",
        "event",
        "received_at",
    )


def counter_aggregates() -> list[Column]:
    e = F.col("event")
    return [
        F.count_if(e == F.lit(schema.PLP_SCROLLED)).cast("long").alias("impression_count"),
        F.count_if(e == F.lit(schema.PRODUCT_VIEWED)).cast("long").alias("product_view_count"),
        F.count_if(e == F.lit(schema.PRODUCT_ADDED_TO_CART)).cast("long").alias("added_to_cart_count"),
        F.count_if(e == F.lit(schema.PRODUCT_ORDERED)).cast("long").alias("product_order_count"),
    ]


def count_engagement(attributed: DataFrame, keys: tuple[str, ...] = ("user_id", "product_id")) -> DataFrame:
    """Per key, the four counters.  Partial aggregation runs before the shuffle,
    so a user or product holding much of the log costs no more than others."""
    return attributed.groupBy(*keys).agg(*counter_aggregates())


def sum_counters() -> list[Column]:
    return [F.sum(c).cast("long").alias(c) for c in schema.COUNTER_COLUMNS]


def user_product_engagement(events: DataFrame) -> DataFrame:
    return count_engagement(attributable_events(events))


def add_counters(stored: DataFrame, new: DataFrame, keys: tuple[str, ...] = ("user_id", "product_id")) -> DataFrame:
    """Full outer merge of two counter tables; a missing side counts 0 and null keys are equal."""
    s = stored.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in schema.COUNTER_COLUMNS], *(
        [F.col("updated_at").alias("_s_updated_at")] if "updated_at" in stored.columns else []))
    n = new.select(*[F.col(k).alias(f"_n_{k}") for k in keys], *[F.col(c).alias(f"_n_{c}") for c in schema.COUNTER_COLUMNS]).withColumn("_new", F.lit(True))
    merged = s.withColumn("_stored", F.lit(True)).join(n, [F.col(k).eqNullSafe(F.col(f"_n_{k}")) for k in keys], "full_outer")
    return merged.select(
        *[F.when(F.col("_stored"), F.col(k)).otherwise(F.col(f"_n_{k}")).alias(k) for k in keys],
        *[(F.coalesce(F.col(f"_s_{c}"), F.lit(0)) + F.coalesce(F.col(f"_n_{c}"), F.lit(0))).cast("long").alias(c)
          for c in schema.COUNTER_COLUMNS],
        *([F.col("_s_updated_at")] if "updated_at" in stored.columns else []),
        F.coalesce(F.col("_new"), F.lit(False)).alias("_changed"),
    )
