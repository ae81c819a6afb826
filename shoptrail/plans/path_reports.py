"""Path queries: section paths, view-anchored paths and reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import render
from shoptrail.operators import paths as P
from shoptrail.operators import ranking, timeline
from shoptrail.plans.common import parsed_all, section_events, stored, track_events
from shoptrail.plans import dedupe as D
from shoptrail.session import materialize, scratch_path
from shoptrail.sources import tables
from shoptrail.functions.times import utc_day

# What path reports read of an event.
PATH_COLUMNS = ("anonymous_id", *timeline.LOG_ORDER, "event", "section", "product_id", "product_type")


# ---- section paths ---------------------------------------------------------

def section_path_frequency_of(events: DataFrame) -> DataFrame:
    """Section path counts of any typed events table."""
    return P.count_paths(P.section_paths(events))


def section_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section path counts of the live log, computed where they are used."""
    return section_path_frequency_of(section_events(spark, tables_dir))


def section_path_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each browse path of views, optionally ending in a cart add,
    occurs among events tagged with a page section.  Written as a table and read back."""
    return stored(section_path_counts(spark, tables_dir), "section-paths")


def section_path_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write section path counts as text lines and return them: ``[p1, shoe] -> [p2, bag, Cart] : 3``."""
    counts = section_path_counts(spark, tables_dir)
    lines = materialize(counts.select(render.path_line(F.col("steps"), F.col("frequency")).alias("line")))
    tables.write_lines(lines, scratch_path(spark, "section-path-report"))
    return lines


def section_path_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section path counts as record lines: ``ProductSeqFrequency(List([p1, shoe]),3)``."""
    counts = section_path_counts(spark, tables_dir)
    return counts.select(render.path_record(F.col("steps"), F.col("frequency")).alias("line"))


def section_visitor_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every section path occurrence per visitor, numbered in time order."""
    paths = P.numbered_paths(P.section_paths(section_events(spark, tables_dir)))
    return paths.select("anonymous_id", "path_no", "steps", "first_at", "last_at")


def section_path_frequency_full_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section path counts over the live log and its redelivery as one log."""
    return section_path_frequency_of(parsed_all(spark, tables_dir))


def section_path_frequency_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section path counts after collector retries are reduced to one copy."""
    parsed = parsed_all(spark, tables_dir).select(*PATH_COLUMNS, "ingested_at", "message_id")
    return section_path_frequency_of(D.keep_first_copies(parsed))


def heavy_visitor_ids(events: DataFrame, share: float) -> DataFrame:
    """Non-null visitors holding more than ``share`` of all accepted lines.

    The total is one number, read back to the driver, so the filter is a
    plain comparison with a literal.
    """
    per_visitor = materialize(events.groupBy("anonymous_id").agg(F.count(F.lit(1)).alias("events")))
    total = per_visitor.agg(F.sum("events")).first()[0] or 0
    return per_visitor.where(F.col("anonymous_id").isNotNull() & (F.col("events") > F.lit(total * share))).select("anonymous_id")


def section_path_frequency_without_crawlers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Section path counts after removing every visitor with more than ``share`` of the log."""
    events = materialize(track_events(spark, tables_dir).select(*PATH_COLUMNS))
    # At most 1/share visitors can hold more than share of the lines, so the
    # crawler list is bounded and safe to broadcast.
    crawlers = heavy_visitor_ids(events, share)
    kept = events.join(F.broadcast(crawlers), "anonymous_id", "left_anti")
    return section_path_frequency_of(kept)


def path_frequency_per_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path counts within each section, as if the log held only that section's events."""
    events = P.timed(section_events(spark, tables_dir))
    # Each (section, visitor) is cut on its own, so sections never mix.
    paths = P.visitor_paths(events, extra_keys=("section",))
    return paths.groupBy("section", "steps").agg(F.count(F.lit(1)).alias("frequency"))


def path_frequency_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section path counts per UTC day of the path's first step."""
    paths = P.section_paths(section_events(spark, tables_dir))
    return paths.groupBy(utc_day("first_at").alias("day"), "steps").agg(F.count(F.lit(1)).alias("frequency"))


def path_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long section paths are and how often each length ends in a cart add."""
    paths = P.section_paths(section_events(spark, tables_dir))
    shaped = paths.select(
        F.size("steps").cast("long").alias("length"),
        F.element_at("steps", -1)["in_cart"].alias("ends_in_cart"),
        *timeline.VISITOR,
    )
    return shaped.groupBy("length", "ends_in_cart").agg(
        F.count(F.lit(1)).alias("paths"),
        F.count_distinct(*timeline.VISITOR).alias("visitors"),
    )


def top_section_paths(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The most frequent section paths: every row at or above the k-th largest frequency."""
    counts = section_path_counts(spark, tables_dir)
    return ranking.top_with_ties(counts, "frequency", k).select("rank", "steps", "frequency")


def distinct_visitors_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct visitors of each section path."""
    paths = P.section_paths(section_events(spark, tables_dir))
    return paths.groupBy("steps").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.count_distinct(*timeline.VISITOR).alias("visitors"),
    )


def visitor_path_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor: number of section paths, cart paths, steps, longest path and time span."""
    paths = P.section_paths(section_events(spark, tables_dir))
    return paths.groupBy(*timeline.VISITOR).agg(
        F.first("anonymous_id").alias("anonymous_id"),
        F.count(F.lit(1)).alias("paths"),
        F.count_if(F.element_at("steps", -1)["in_cart"]).cast("long").alias("cart_paths"),
        F.sum(F.size("steps")).cast("long").alias("step_count"),
        F.max(F.size("steps")).cast("long").alias("longest"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ).drop(*timeline.VISITOR)


# ---- transitions -----------------------------------------------------------

def product_view_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one step directly following another within section paths."""
    paths = P.section_paths(section_events(spark, tables_dir))
    return P.path_transitions(paths).groupBy("from_product_id", "to_product_id", "to_in_cart").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def transition_probabilities_of(transitions: DataFrame) -> DataFrame:
    pairs = materialize(transitions.where(F.col("from_product_id").isNotNull() & F.col("to_product_id").isNotNull()).groupBy(
        "from_product_id", "to_product_id"
    ).agg(F.sum("transitions").cast("long").alias("transitions")))
    out_total = pairs.groupBy("from_product_id").agg(F.sum("transitions").alias("_out"))
    return pairs.join(out_total, "from_product_id").select(
        "from_product_id", "to_product_id", "transitions",
        (F.col("transitions") / F.col("_out")).cast("double").alias("probability"),
    )


def product_transition_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-order browse model: the chance of moving from one product to the next."""
    return transition_probabilities_of(product_view_transitions(spark, tables_dir))


def next_product_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the three products most often browsed right after it."""
    probs = product_transition_probabilities(spark, tables_dir)
    top = ranking.top_n_per_group(
        probs, ["from_product_id"], [F.col("transitions").desc(), F.col("to_product_id").asc()], 3, salt_col="to_product_id"
    )
    return top.select("from_product_id", "rank", "to_product_id", "transitions", "probability")


def product_path_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: section paths that view it, that end by carting it, and both."""
    paths = P.section_paths(section_events(spark, tables_dir)).withColumn("_pid", F.monotonically_increasing_id())
    steps = paths.select("_pid", F.explode("steps").alias("s"), F.element_at("steps", -1).alias("_last"))
    per_path = steps.where(F.col("s.product_id").isNotNull()).groupBy("_pid", F.col("s.product_id").alias("product_id")).agg(
        F.max(~F.col("s.in_cart")).alias("viewed"),
        F.max(F.col("_last.in_cart") & (F.col("_last.product_id") == F.col("s.product_id"))).alias("carted"),
    )
    return per_path.groupBy("product_id").agg(
        F.count_if("viewed").cast("long").alias("viewed_paths"),
        F.count_if("carted").cast("long").alias("carted_paths"),
        F.count_if(F.col("viewed") & F.col("carted")).cast("long").alias("viewed_then_carted"),
    )


# ---- view-anchored paths ---------------------------------------------------

def view_anchored_counts_of(events: DataFrame) -> DataFrame:
    """Cart-blind view-anchored path counts with their first-seen position ``seen``."""
    paths = P.view_anchored(P.visitor_paths(P.timed(events), with_first_line=True))
    return P.count_paths_ignoring_cart(P.first_seen_order(paths))


def view_anchored_path_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View-anchored path counts over all events, cart flag ignored in the key,
    ranked in first-seen order."""
    counts = view_anchored_counts_of(track_events(spark, tables_dir))
    ranked = ranking.global_row_number(counts, [F.col("seen")], "rank")
    return stored(ranked.select("rank", "steps", "frequency"), "view-anchored-paths")


def view_anchored_path_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write view-anchored counts as quoted lines to one text file in rank order and return them with their rank."""
    ranked = view_anchored_path_frequency(spark, tables_dir)
    lines = ranked.select("rank", render.path_line_quoted(F.col("steps"), F.col("frequency")).alias("line"))
    tables.write_lines(lines.coalesce(1).sortWithinPartitions("rank"), scratch_path(spark, "view-anchored-path-report"), single_file=True)
    return lines


def view_anchored_path_frequency_exact_of(events: DataFrame) -> DataFrame:
    return P.count_paths(P.view_anchored_paths(events))


def view_anchored_path_frequency_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View-anchored path counts with the cart flag as part of the key."""
    return view_anchored_path_frequency_exact_of(track_events(spark, tables_dir))


def view_anchored_visitor_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every view-anchored path occurrence per visitor, numbered in time order."""
    paths = P.numbered_paths(P.view_anchored_paths(track_events(spark, tables_dir)))
    return paths.select("anonymous_id", "path_no", "steps", "first_at", "last_at")


def path_report_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section and view-anchored (cart-aware) counts side by side."""
    events = materialize(track_events(spark, tables_dir).select(*PATH_COLUMNS))
    a = section_path_frequency_of(events).withColumnRenamed("frequency", "section_frequency")
    b = view_anchored_path_frequency_exact_of(events).withColumnRenamed("frequency", "view_anchored_frequency")
    both = a.join(b, "steps", "full_outer")
    s = F.coalesce(F.col("section_frequency"), F.lit(0)).cast("long")
    v = F.coalesce(F.col("view_anchored_frequency"), F.lit(0)).cast("long")
    return both.select("steps", s.alias("section_frequency"), v.alias("view_anchored_frequency"), (s == v).alias("same"))


# ---- timelines -------------------------------------------------------------

def visitor_event_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's timed events numbered 1, 2, ... in log order."""
    events = P.timed(track_events(spark, tables_dir)).select("anonymous_id", *timeline.LOG_ORDER, "event")
    numbered = timeline.visitor_positions(events)
    return numbered.select("file_name", "line_no", "anonymous_id", "position", "received_at", "event")


def orphan_cart_adds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, cart adds and the cart adds not directly preceded by a view."""
    events = timeline.with_visitor_key(P.timed(track_events(spark, tables_dir)).select("anonymous_id", *timeline.LOG_ORDER, "event", "product_id"))
    prev = timeline.last_before(events, F.coalesce(F.col("event"), F.lit("")), "_prev_event")
    carts = prev.where(F.col("event") == F.lit(schema.PRODUCT_ADDED_TO_CART))
    orphan = F.col("_prev_event").isNull() | (F.col("_prev_event") != F.lit(schema.PRODUCT_VIEWED))
    return carts.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("cart_adds"),
        F.count_if(orphan).cast("long").alias("orphans"),
    )


def visitor_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions cut at gaps of more than ``gap_minutes`` between a visitor's events."""
    events = timeline.with_visitor_key(P.timed(track_events(spark, tables_dir)).select("anonymous_id", *timeline.LOG_ORDER, "event"))
    sessions = timeline.scan(events, session=("session_no", gap_minutes * 60))
    return sessions.groupBy(*timeline.VISITOR, "session_no").agg(
        F.first("anonymous_id").alias("anonymous_id"),
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event") == F.lit(schema.PRODUCT_VIEWED)).cast("long").alias("views"),
        F.count_if(F.col("event") == F.lit(schema.PRODUCT_ADDED_TO_CART)).cast("long").alias("cart_adds"),
    ).select("anonymous_id", "session_no", "started_at", "ended_at", "events", "views", "cart_adds")


def heavy_visitors(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The visitors with the most events (ties at the k-th kept), with their share of the log."""
    per_visitor = materialize(track_events(spark, tables_dir).groupBy("anonymous_id").agg(F.count(F.lit(1)).alias("events")))
    total = per_visitor.agg(F.sum("events")).first()[0] or 0
    named = per_visitor.where(F.col("anonymous_id").isNotNull())
    top = ranking.top_with_ties(named, "events", k)
    return top.select("anonymous_id", "rank", "events", (F.col("events") / F.lit(float(total))).cast("double").alias("share"))


def session_path_frequency(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Section path counts where a gap of more than ``gap_minutes`` also ends a path.

    Same events and order as section paths; a path is cut at every non-view
    event (a cart add still joins the path it closes) and before any event
    that comes more than ``gap_minutes`` after the visitor's previous one.
    """
    events = P.timed(section_events(spark, tables_dir))
    return P.count_paths(P.visitor_paths(events, session_seconds=gap_minutes * 60))
