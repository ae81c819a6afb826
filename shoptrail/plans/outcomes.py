"""What visits lead to: ordered funnels, time to order, searches that work, returning visitors, credit of page sections."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import json_fields as J
from shoptrail.functions.times import utc_day
from shoptrail.operators import timeline
from shoptrail.plans.common import parsed_all
from shoptrail.plans.dedupe import keep_first_copies
from shoptrail.session import materialize

SEARCH_PERFORMED = "search_performed"
SESSION_GAP_SECONDS = 1800
_VISITOR_PRODUCT = (*timeline.VISITOR, "product_id")
_HOUR_MICROS = 3_600 * 1_000_000


def _is(event: str) -> Column:
    return F.col("event").eqNullSafe(event)


def _timed_events(spark: SparkSession, tables_dir: str, *fields: Column | str) -> DataFrame:
    """All timed events, retries removed, with the visitor key, log position, ``event`` and ``fields``."""
    parsed = parsed_all(spark, tables_dir).select("ingested_at", "message_id", "anonymous_id", "event", *timeline.LOG_ORDER, *fields)
    kept = keep_first_copies(parsed).where("received_at is not null")
    return timeline.with_visitor_key(kept).drop("ingested_at", "message_id", "anonymous_id")


def purchase_funnel(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Per product, the visitors who saw it in a list, then viewed, carted and ordered it, all within ``hours``.

    Every step carries the latest list event that a chain to it can start
    from, which is the best start for whatever follows.  A step is looked up
    only among the events that the step before left over, so the scans get
    smaller from step to step.
    """
    funnel = (schema.PLP_SCROLLED, schema.PRODUCT_VIEWED, schema.PRODUCT_ADDED_TO_CART, schema.PRODUCT_ORDERED)
    events = materialize(_timed_events(spark, tables_dir, "product_id", "product_list").where(F.col("event").isin(*funnel)))
    ids = F.when(_is(schema.PLP_SCROLLED), F.array_distinct("product_list")).when(
        F.col("event").isin(schema.PRODUCT_VIEWED, schema.PRODUCT_ADDED_TO_CART, schema.PRODUCT_ORDERED), F.array("product_id"))
    touched = events.select(*timeline.VISITOR, *timeline.LOG_ORDER, "event", F.explode(ids).alias("product_id")).where("product_id <> ''")
    in_time = F.unix_micros("received_at") - F.unix_micros("started_at") <= hours * _HOUR_MICROS
    later = touched.where(~_is(schema.PLP_SCROLLED) & ~_is(schema.PRODUCT_VIEWED)).withColumn("started_at", F.lit(None).cast("timestamp"))

    seen = touched.where(_is(schema.PLP_SCROLLED) | _is(schema.PRODUCT_VIEWED))
    seen = timeline.last_before(seen, F.when(_is(schema.PLP_SCROLLED), F.col("received_at")), "started_at", part=_VISITOR_PRODUCT)
    reached = [seen.where(_is(schema.PLP_SCROLLED)), materialize(seen.where(_is(schema.PRODUCT_VIEWED) & in_time))]
    for step in (schema.PRODUCT_ADDED_TO_CART, schema.PRODUCT_ORDERED):
        both = reached[-1].unionByName(later.where(_is(step))).withColumnRenamed("started_at", "_start")
        found = timeline.last_before(both, F.col("_start"), "started_at", part=_VISITOR_PRODUCT).drop("_start")
        reached.append(materialize(found.where(_is(step) & in_time)))

    steps = ("listed", "viewed", "carted", "ordered")
    visitors = [rows.select(*_VISITOR_PRODUCT).distinct().select("product_id", F.lit(name).alias("step")) for name, rows in zip(steps, reached)]
    every = visitors[0].union(visitors[1]).union(visitors[2]).union(visitors[3])
    return every.groupBy("product_id").agg(*[F.count_if(F.col("step") == name).alias(name) for name in steps])


def time_to_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of viewed products not yet ordered, by whole hours since a visitor's first view (a survival curve).

    Views without an order count as open until the end of the log, so recent
    ones do not make orders look rarer than they are.
    """
    events = materialize(_timed_events(spark, tables_dir, "product_id"))
    end = events.agg(F.max(F.unix_micros("received_at"))).first()[0]
    named = events.where("product_id <> ''")
    at = timeline.order_key()
    viewed = named.where(_is(schema.PRODUCT_VIEWED)).groupBy(*_VISITOR_PRODUCT).agg(F.min(at).alias("viewed"))
    ordered = named.where(_is(schema.PRODUCT_ORDERED)).select(*_VISITOR_PRODUCT, at.alias("ordered"))
    cases = viewed.join(ordered, [*_VISITOR_PRODUCT], "left").groupBy(*_VISITOR_PRODUCT).agg(
        F.min("viewed.received_at").alias("viewed_at"), F.min(F.when(F.col("ordered") > F.col("viewed"), F.col("ordered.received_at"))).alias("ordered_at"))
    lasted = F.coalesce(F.unix_micros("ordered_at"), F.lit(end)) - F.unix_micros("viewed_at")
    by_hour = cases.groupBy(F.floor(lasted / _HOUR_MICROS).alias("hours")).agg(F.count(F.lit(1)).alias("cases"), F.count("ordered_at").alias("orders"))
    # One row per hour of the log's span from here on.
    longest_first = Window.orderBy(F.desc("hours"))
    at_risk = by_hour.select("hours", F.sum("cases").over(longest_first).alias("at_risk"), "orders").where("orders > 0")
    left = F.product(1 - F.col("orders") / F.col("at_risk")).over(Window.orderBy("hours"))
    return at_risk.withColumn("not_ordered", left)


def search_term_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term, how many searches lead to a product view or a cart add.

    A search leads to what its visitor does before the next search and before
    a break of more than 30 minutes.  Terms differ neither by case nor by
    white space around or between their words.
    """
    query = J.scalar_text(J.field(J.wrapped_parse(F.col("line")), "$[0].properties.query"))
    term = F.btrim(F.regexp_replace(F.lower(query), r"[ \t\r\n]+", " "))
    events = _timed_events(spark, tables_dir, F.when(_is(SEARCH_PERFORMED), term).alias("term"))
    scanned = timeline.scan(events, count={"before": _is(SEARCH_PERFORMED)}, session=("session", SESSION_GAP_SECONDS))
    search = F.col("before") + F.when(_is(SEARCH_PERFORMED), 1).otherwise(0)
    searches = scanned.groupBy(*timeline.VISITOR, "session", search.alias("search")).agg(
        F.max("term").alias("term"), F.max(_is(schema.PRODUCT_VIEWED)).alias("viewed"), F.max(_is(schema.PRODUCT_ADDED_TO_CART)).alias("carted"))
    return searches.where("term <> ''").groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if("viewed").alias("viewed"), F.count_if("carted").alias("carted"))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day on which visitors first came, how many of them come on each later day.

    A visitor is reduced to the set of its days before anything is shuffled,
    so repeated lines and busy visitors add nothing.
    """
    visits = parsed_all(spark, tables_dir).where("received_at is not null and anonymous_id is not null")
    days = visits.groupBy("anonymous_id").agg(F.collect_set(utc_day("received_at")).alias("days"))
    visited = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counted = visited.groupBy("first_day", F.datediff("day", "first_day").cast("long").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    everyone = F.max("visitors").over(Window.partitionBy("first_day"))  # all of them come on the first day
    return counted.withColumn("share", F.col("visitors") / everyone)


def _removal_effects(sections: list[str], visits: np.ndarray, carts: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Share of successes lost when a section always leads to failure, per section of an absorbing Markov chain.

    ``moves[i, j]`` counts moves from section i to j, ``visits`` all moves
    out of a section, ``carts`` those to success, ``starts`` those into it
    from the start.  Without section s, the journeys lost are those that
    reach s and would have succeeded from there.
    """
    passes = np.linalg.inv(np.eye(len(sections)) - moves / visits[:, None])  # expected visits of j after i
    success = passes @ (carts / visits)
    start = starts / starts.sum()
    reach = (start @ passes) / np.diag(passes)
    return reach * success / (start @ success)


def section_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit for cart adds per page section, by how many would be lost without the section.

    A journey is a visitor's sections up to a cart add or to the last event.
    Spark counts the moves between sections; only that table, whose size is
    the square of the number of page sections of the shop, is solved on the
    driver.
    """
    events = _timed_events(spark, tables_dir, "section").where("section is not null")
    cart = _is(schema.PRODUCT_ADDED_TO_CART)
    scanned = timeline.last_before(events, F.struct("section", cart.alias("cart")), "before")
    # After a cart add, and at a visitor's first event, a journey starts.
    came_from = F.when(~F.col("before.cart"), F.col("before.section"))
    counted = scanned.groupBy(came_from.alias("source"), "section").agg(F.count(F.lit(1)).alias("n"), F.count_if(cart).alias("carts")).collect()
    sections = sorted({r.section for r in counted})
    place = {s: i for i, s in enumerate(sections)}
    visits, carts, starts = np.zeros((3, len(sections)))
    moves = np.zeros((len(sections), len(sections)))
    for r in counted:
        to = place[r.section]
        visits[to] += r.n
        carts[to] += r.carts
        if r.source is None:
            starts[to] += r.n
        else:
            moves[place[r.source], to] += r.n
    rows = [(s, None, None) for s in sections]
    if carts.sum():
        effects = _removal_effects(sections, visits, carts, starts, moves)
        credits = carts.sum() * effects / effects.sum()
        rows = list(zip(sections, effects.tolist(), credits.tolist()))
    return spark.createDataFrame(rows, "section string, removal_effect double, credit double")
