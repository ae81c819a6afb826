"""Browse paths: cutting visitor timelines into product paths and counting them.

A visitor's events, in log order, are walked like this: a product view adds
the step ``(product_id, product_type, in_cart=false)`` to the open path; a
cart add adds ``(product_id, product_type, in_cart=true)`` and closes the
path; any other event, or one without a name, closes the path without
joining it.  Every non-empty path counts, including one still open at the
end.  There is no time-out and no length limit.

Two rows belong to the same path exactly when the same non-view event is the
latest one before both of them, so the path of a row is identified by the
log position of that event (its *segment*).  This is a running scan, which
:mod:`shoptrail.operators.timeline` computes without putting a whole visitor
into one task.

*Section paths* apply this to the events that carry a page section.
*View-anchored paths* apply it to all events and keep only paths that start
with a view: a cart add with no view directly before it forms a one-step
segment, which is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.operators import timeline
from shoptrail.operators.timeline import LOG_ORDER, VISITOR

VIEW = "view"
CART = "cart"
OTHER = "other"


def event_kind(event: Column) -> Column:
    """'view', 'cart' or 'other'.  Names match exactly; a null name is 'other'."""
    return (
        F.when(event == F.lit(schema.PRODUCT_VIEWED), F.lit(VIEW))
        .when(event == F.lit(schema.PRODUCT_ADDED_TO_CART), F.lit(CART))
        .otherwise(F.lit(OTHER))
    )


def timed(events: DataFrame) -> DataFrame:
    """Events with a receipt time; path jobs cannot place the others."""
    return events.where(F.col("received_at").isNotNull())


def with_section(events: DataFrame) -> DataFrame:
    """Events tagged with any page section, the empty one included."""
    return events.where(F.col("section").isNotNull())


def visitor_paths(events: DataFrame, split_seconds: int = timeline.SPLIT_SECONDS,
                  extra_keys: tuple[str, ...] = (), with_first_line: bool = False, session_seconds: int = 0) -> DataFrame:
    """One row per path occurrence.

    Input: events with ``anonymous_id, received_at, file_name, line_no,
    event, product_id, product_type`` and non-null ``received_at``.
    Output columns: ``_visitor_null, _visitor, anonymous_id, _segment,
    steps, first_key, first_at, last_at``, where ``first_key`` is the log
    position of the first step.  ``extra_keys`` cut each (key, visitor)
    timeline separately and are kept in the output.  ``with_first_line``
    adds ``visitor_first``, the visitor's earliest ``(file_name, line_no)``
    among all input events, taken from the same materialised timeline.
    With ``session_seconds``, a longer time without events also ends a path.
    """
    part = (*extra_keys, *VISITOR)
    cols = [*extra_keys, "anonymous_id", *LOG_ORDER, "event", "product_id", "product_type"]
    keyed = timeline.with_visitor_key(events.select(*cols)).withColumn("_kind", event_kind(F.col("event")))
    breaker = F.when(F.col("_kind") != F.lit(VIEW), timeline.order_key())
    first_line = {"visitor_first": F.struct("file_name", "line_no")} if with_first_line else None
    scanned = timeline.scan(keyed, last={"_segment": breaker}, smallest=first_line, part=part, split_seconds=split_seconds,
                            session=("_session", session_seconds) if session_seconds else None)
    # A path ends where its session does.
    segmented = scanned.withColumn("_segment", F.struct("_session", "_segment")).drop("_session") if session_seconds else scanned
    step_rows = segmented.where(F.col("_kind") != F.lit(OTHER))
    item = F.struct(
        *[F.col(c) for c in LOG_ORDER],
        F.col("product_id"),
        F.col("product_type"),
        (F.col("_kind") == F.lit(CART)).alias("in_cart"),
    )
    grouped = step_rows.groupBy(*part, "_segment").agg(
        F.first("anonymous_id").alias("anonymous_id"),
        F.sort_array(F.collect_list(item)).alias("_items"),
        *([F.first("visitor_first").alias("visitor_first")] if with_first_line else []),
    )
    first = F.col("_items")[0]
    last = F.element_at(F.col("_items"), -1)
    return grouped.select(
        *(["visitor_first"] if with_first_line else []),
        *part,
        "anonymous_id",
        "_segment",
        F.transform("_items", lambda x: F.struct(x["product_id"], x["product_type"], x["in_cart"])).cast(schema.STEPS_TYPE).alias("steps"),
        F.struct(first["received_at"].alias("received_at"), first["file_name"].alias("file_name"), first["line_no"].alias("line_no")).alias("first_key"),
        first["received_at"].alias("first_at"),
        last["received_at"].alias("last_at"),
    )


def view_anchored(paths: DataFrame) -> DataFrame:
    """Keep paths that start with a view; a lone cart add is not a path."""
    return paths.where(~F.col("steps")[0]["in_cart"])


def section_paths(events: DataFrame, split_seconds: int = timeline.SPLIT_SECONDS) -> DataFrame:
    return visitor_paths(with_section(timed(events)), split_seconds)


def view_anchored_paths(events: DataFrame, split_seconds: int = timeline.SPLIT_SECONDS) -> DataFrame:
    return view_anchored(visitor_paths(timed(events), split_seconds))


def numbered_paths(paths: DataFrame, split_seconds: int = timeline.SPLIT_SECONDS) -> DataFrame:
    """Add ``path_no``: each visitor's paths numbered 1, 2, ... in time order."""
    flat = paths.withColumn("_fa", F.col("first_key.received_at")).withColumn("_ff", F.col("first_key.file_name")).withColumn(
        "_fl", F.col("first_key.line_no")
    )
    out = timeline.count_before(flat, F.lit(True), "_before", order=("_fa", "_ff", "_fl"), split_seconds=split_seconds)
    return out.withColumn("path_no", F.col("_before") + 1).drop("_before", "_fa", "_ff", "_fl")


def count_paths(paths: DataFrame) -> DataFrame:
    """Occurrences of each whole path, keyed on ids, types and cart flags."""
    return paths.groupBy("steps").agg(F.count(F.lit(1)).alias("frequency"))


def cart_blind_key(steps: Column) -> Column:
    """A path's (product_id, product_type) pairs, ignoring the cart flag."""
    return F.transform(steps, lambda s: F.struct(s["product_id"].alias("product_id"), s["product_type"].alias("product_type")))


def first_seen_order(paths: DataFrame) -> DataFrame:
    """Add ``seen``: where a path stands in first-seen order.

    Visitors are ordered by their earliest line in the log ``(file_name,
    line_no)``, then each visitor's paths by time.  ``paths`` must come from
    :func:`visitor_paths` with ``with_first_line``.
    """
    return paths.withColumn("seen", F.struct(F.col("visitor_first"), F.col("first_key").alias("path_first")))


def count_paths_ignoring_cart(seen_paths: DataFrame) -> DataFrame:
    """Count paths by their cart-blind key; the first-seen member labels the group.

    Output: ``steps`` (first-seen member), ``frequency`` (all members) and
    ``seen`` (the first member's position in first-seen order).
    """
    return seen_paths.groupBy(cart_blind_key(F.col("steps")).alias("_key")).agg(
        F.min_by("steps", "seen").alias("steps"),
        F.count(F.lit(1)).alias("frequency"),
        F.min("seen").alias("seen"),
    ).drop("_key")


def path_transitions(paths: DataFrame, *extra: Column) -> DataFrame:
    """One row per pair of consecutive steps of a path occurrence, with the path's ``extra`` values."""
    steps = F.col("steps")
    pairs = F.transform(
        F.sequence(F.lit(1), F.size(steps) - 1),
        lambda i: F.struct(F.get(steps, i - 1).alias("a"), F.get(steps, i).alias("b")),
    )
    exploded = paths.where(F.size("steps") > 1).select(*extra, F.explode(pairs).alias("p"))
    return exploded.select(
        *[F.col(c) for c in exploded.columns[:-1]],
        F.col("p.a.product_id").alias("from_product_id"),
        F.col("p.b.product_id").alias("to_product_id"),
        F.col("p.b.in_cart").alias("to_in_cart"),
    )

