"""The steps of the three core jobs, each runnable on its own over the tables.

Each function returns the intermediate result one step of the section-path,
view-anchored-path or engagement job produces, so the step can be inspected
or reused: the raw lines with their class, the extracted fields, the parsed
receipt time, the section filter, event kinds and steps, product id lists,
the attributable events, the per-event path segment, the first-seen order,
and a written report read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import render
from shoptrail.operators import engagement as E
from shoptrail.operators import paths as P
from shoptrail.operators import timeline
from shoptrail.plans.common import parsed_track, section_events, spread_lines, track_events
from shoptrail.plans.path_reports import section_path_counts, view_anchored_counts_of
from shoptrail.operators import ranking
from shoptrail.session import scratch_path
from shoptrail.sources import outputs, parse, tables


def read_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its log position and class (blank, accepted or rejected)."""
    lines = spread_lines(spark, tables.track_lines(spark, tables_dir))
    return parse.classify_lines(lines).select("file_name", "line_no", "ingested_at", "line", "line_class")


def extract_event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines with every field the jobs read, receipt time and message id as text too."""
    return parsed_track(spark, tables_dir).drop("line", "ingested_at")


def parse_received_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt time of each accepted line: the text and the UTC timestamp it gives (null if not in layout)."""
    return parsed_track(spark, tables_dir).select("file_name", "line_no", "received_at_text", "received_at")


def filter_has_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events carrying any page section, the empty one included."""
    return section_events(spark, tables_dir)


def classify_path_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed event as 'view', 'cart' or 'other', with the step a view or cart add contributes."""
    events = P.timed(track_events(spark, tables_dir))
    kind = P.event_kind(F.col("event"))
    step = F.when(kind != F.lit(P.OTHER), F.struct(
        F.col("product_id"), F.col("product_type"), (kind == F.lit(P.CART)).alias("in_cart")))
    return events.select("file_name", "line_no", "anonymous_id", "received_at", "event", kind.alias("kind"), step.alias("step"))


def normalize_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list of product ids each accepted event touches (null when none)."""
    events = track_events(spark, tables_dir)
    ids = E.event_product_ids(F.col("event"), F.col("product_id"), F.col("product_list"))
    return events.select("file_name", "line_no", "user_id", "event", ids.alias("product_ids"))


def filter_attributable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with a user id and at least one product id, the ones engagement counts."""
    ids = normalize_product_ids(spark, tables_dir)
    return ids.where(F.col("user_id").isNotNull() & (F.size("product_ids") > 0))


def segment_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per section event: the log position of the latest earlier non-view event of its visitor.

    Rows with the same visitor and segment form one path (views, then an
    optional closing cart add); a null segment is the visitor's first path.
    """
    events = P.timed(section_events(spark, tables_dir)).select("anonymous_id", *timeline.LOG_ORDER, "event")
    keyed = timeline.with_visitor_key(events).withColumn("kind", P.event_kind(F.col("event")))
    breaker = F.when(F.col("kind") != F.lit(P.VIEW), timeline.order_key())
    segmented = timeline.last_before(keyed, breaker, "segment")
    return segmented.select("file_name", "line_no", "anonymous_id", "received_at", "kind", "segment")


def order_by_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart-blind view-anchored groups in first-seen order, with the sort key as columns."""
    counts = view_anchored_counts_of(track_events(spark, tables_dir))
    ranked = ranking.global_row_number(counts, [F.col("seen")], "rank")
    return ranked.select(
        "rank",
        F.col("seen.visitor_first.file_name").alias("visitor_first_file"),
        F.col("seen.visitor_first.line_no").alias("visitor_first_line"),
        F.col("seen.path_first.received_at").alias("path_first_at"),
        F.col("seen.path_first.file_name").alias("path_first_file"),
        F.col("seen.path_first.line_no").alias("path_first_line"),
        "steps",
        "frequency",
    )


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the section path report as a text folder and read the written lines back."""
    out = scratch_path(spark, "section-report")
    counts = section_path_counts(spark, tables_dir)
    tables.write_lines(counts.select(render.path_line(F.col("steps"), F.col("frequency")).alias("line")), out)
    return outputs.read_current(spark, out, fmt="text").withColumnRenamed("value", "line")
