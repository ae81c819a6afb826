"""Versioned outputs: results replace earlier ones without deleting anything.

Every write goes to a new folder ``<base>/v=<version>`` (the write fails
rather than touch an existing folder) and is then committed by appending a
row to ``<base>/_commits``.  Readers take the latest committed version, so a
new result replaces the old one at the moment of its commit, and a write
that fails before committing is never seen.  Earlier versions stay on disk
until an operator's retention job removes them.

A version may cover several keys (days, batches); each key's current data
is the latest committed version that covers it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def _new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def version_path(base: str, version: str) -> str:
    return f"{base.rstrip('/')}/v={version}"


def write_version(df: DataFrame, base: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  single_file: bool = False, keys: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``base`` and commit it; returns the version's folder.

    ``keys`` names what the version covers (default: one empty key).  With
    ``single_file`` the rows are written in their order to one file; a caller
    that needs an order sorts within the one partition.
    """
    version = _new_version()
    path = version_path(base, version)
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    commit(df.sparkSession, base, version, keys or [""])
    return path


def commit(spark: SparkSession, base: str, version: str, keys: list[str]) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(version, k, now) for k in keys]
    spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/{COMMITS}")


def commits(spark: SparkSession, base: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{base.rstrip('/')}/{COMMITS}")
    except Exception as err:  # nothing committed yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], _COMMIT_SCHEMA)
        raise


def current_versions(spark: SparkSession, base: str) -> dict[str, str]:
    """For each committed key, the latest version covering it (a small table read to the driver)."""
    latest = commits(spark, base).groupBy("key").agg(F.max("version").alias("version")).collect()
    return {r.key: r.version for r in latest}


def current_path(spark: SparkSession, base: str, key: str = "") -> str | None:
    version = current_versions(spark, base).get(key)
    return None if version is None else version_path(base, version)


def read_current(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """The latest committed version of an unkeyed output."""
    path = current_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"nothing committed under {base}")
    return spark.read.format(fmt).load(path)


def read_keyed(spark: SparkSession, base: str, key_col: str, schema: T.StructType) -> DataFrame:
    """Rows of every key's current version; ``key_col`` holds the key (cast to text) in the data.

    All versions are read in one scan (each ``v=`` folder is a partition)
    and joined with the table of current (version, key) pairs, which has one
    row per key.
    """
    current = commits(spark, base).groupBy("key").agg(F.max("version").alias("_v"))
    if current.isEmpty():
        return spark.createDataFrame([], schema)
    data = spark.read.schema(schema).option("basePath", base).parquet(base)
    cond = (data["v"] == current["_v"]) & (data[key_col].cast("string") == current["key"])
    return data.join(current, cond, "left_semi").select(*schema.fieldNames())
