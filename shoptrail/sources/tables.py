"""Reading the input tables of a tables folder and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.sources import outputs


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def track_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schema.TRACK_LINES)


def replay_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schema.REPLAY_LINES)


def all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live log and its later redelivery taken together as one log."""
    cols = list(schema.LINE_COLUMNS)
    return track_lines(spark, tables_dir).select(cols).unionByName(replay_lines(spark, tables_dir).select(cols))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schema.PRODUCTS)


def engagement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schema.ENGAGEMENT_TOTALS)


def read_text_log(spark: SparkSession, path: str, ingested_at=None) -> DataFrame:
    """Read JSON-lines text files, one or a folder of them, into the raw line layout.

    ``file_name`` is the file's path and ``line_no`` the 1-based position of
    the line in its file.  Large files are read in blocks by many tasks: a
    first pass counts the lines of each block, and a line's number is its
    place in the block plus the lines of the blocks before it.  Files must
    not change while they are read.
    """
    numbered = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified_at"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    blocks = numbered.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    stamp = F.col("modified_at") if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    # One row per block of a file, so the list stays short and the lines need not be shuffled.
    return numbered.join(F.broadcast(blocks), ["file_name", "block"]).select(
        "file_name",
        (F.col("id") + F.col("shift") + 1).cast("long").alias("line_no"),
        stamp.alias("ingested_at"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed Parquet version under ``path``; returns the version folder.

    The new version replaces the earlier one for readers
    (:func:`shoptrail.sources.outputs.read_current`); nothing is deleted.
    """
    return outputs.write_version(df, path, partition_by=partition_by)


def write_lines(df: DataFrame, path: str, column: str = "line", single_file: bool = False) -> str:
    """Write one text line per row as a new committed version under ``path``.

    ``single_file`` keeps the DataFrame's order in one file; use it only for
    reports that must be one ordered file.
    """
    return outputs.write_version(df.select(F.col(column)), path, fmt="text", single_file=single_file)
