"""Loading the parsed log for the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.paths import with_section
from shoptrail.session import scratch_path
from shoptrail.sources import outputs, parse, tables

# Session setting: number of tasks to deal raw lines to before parsing.  Unset,
# lines are parsed where they are read, which suits a log of many files.
PARSE_TASKS = "shoptrail.parse.tasks"


def spread_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Deal lines to ``PARSE_TASKS`` tasks, for small logs that lie in one file."""
    tasks = spark.conf.get(PARSE_TASKS, None)
    return lines.repartition(int(tasks)) if tasks else lines


def stored(result: DataFrame, name: str) -> DataFrame:
    """Write a result as a committed table in the shared checkpoint folder and return it as read back."""
    path = scratch_path(result.sparkSession, name)
    outputs.write_version(result, path)
    return outputs.read_current(result.sparkSession, path)


def _holding(lines: DataFrame, texts: tuple[str, ...]) -> DataFrame:
    return lines.where(parse.may_hold(F.col("line"), *texts)) if texts else lines


def parsed_track(spark: SparkSession, tables_dir: str, *texts: str) -> DataFrame:
    """Accepted lines of the live log, typed, with the extra parse columns.

    With ``texts``, lines that hold none of them as a JSON name or value may be missing.
    """
    return parse.parse_lines(spread_lines(spark, _holding(tables.track_lines(spark, tables_dir), texts)))


def parsed_all(spark: SparkSession, tables_dir: str, *texts: str) -> DataFrame:
    """Accepted lines of the live log and its redelivery together; ``texts`` as in :func:`parsed_track`."""
    return parse.parse_lines(spread_lines(spark, _holding(tables.all_lines(spark, tables_dir), texts)))


def track_events(spark: SparkSession, tables_dir: str, *texts: str) -> DataFrame:
    return parse.typed_events(parsed_track(spark, tables_dir, *texts))


def section_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the live log tagged with any page section."""
    return with_section(track_events(spark, tables_dir, "section"))


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the live log that carry a user id."""
    return track_events(spark, tables_dir, "userId").where(F.col("user_id").isNotNull())
