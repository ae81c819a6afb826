"""Ingest queries: typed events, the quarantine, receipt-time checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.plans.common import parsed_track, spread_lines, stored
from shoptrail.session import scratch_path
from shoptrail.sources import outputs, parse, tables


def ingest_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the live log as an events table and a quarantine table; returns the events.

    One typed row per accepted line, keyed by its log position.
    """
    base = scratch_path(spark, "ingest")
    write_ingest(spark, tables.track_lines(spark, tables_dir), f"{base}/events", f"{base}/quarantine")
    return outputs.read_current(spark, f"{base}/events")


def event_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the live log that are neither blank nor exactly one JSON object."""
    return stored(parse.quarantine(spread_lines(spark, tables.track_lines(spark, tables_dir))), "quarantine")


def write_ingest(spark: SparkSession, lines: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Parse ``lines`` once and write the typed events and the quarantine as new versions."""
    classified = parse.events_and_rejected(spread_lines(spark, lines)).persist()
    try:
        events = parse.typed_events(parse.accepted_of(classified))
        rejected = parse.rejected_of(classified)
        tables.write_table(events, events_path)
        tables.write_table(rejected, quarantine_path)
    finally:
        classified.unpersist()


def received_at_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines without a usable receipt time: 'missing' or 'bad_format'."""
    parsed = parsed_track(spark, tables_dir).where(F.col("received_at").isNull())
    problem = F.when(F.col("received_at_text").isNull(), F.lit("missing")).otherwise(F.lit("bad_format"))
    return parsed.select("file_name", "line_no", F.col("received_at_text").alias("raw"), problem.alias("problem"))
