"""Intermediate results free the disk space that nothing needs any more."""

import os
import time

from pyspark.sql import functions as F

from shoptrail.operators.components import connected_components
from shoptrail.session import checkpoint_dir, discard, materialize


def _shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [str(d) for d in disk.localDirs()]
    return {f for d in folders for _, _, files in os.walk(d) for f in files if f.startswith("shuffle_")}


def _checkpoints(spark):
    folder = checkpoint_dir(spark).removeprefix("file:")
    return {os.path.join(d, f) for d, folders, _ in os.walk(folder) for f in folders if f.startswith("rdd-")}


def test_materialized_results_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    end = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < end:  # removed in the background
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert counts.agg(F.sum("count")).first()[0] == 1000


def test_components_keep_only_their_last_step(spark):
    before = _checkpoints(spark)
    chain = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain)
    assert len(_checkpoints(spark) - before) == 1
    assert {(r.node, r.component) for r in found.collect()} == {(n, 1) for n in range(1, 41)}


def test_discard_deletes_only_what_was_materialized(spark):
    own = spark.range(3).checkpoint()
    before = _checkpoints(spark)
    discard(own)
    assert _checkpoints(spark) == before
    discard(materialize(spark.range(3)))
    assert _checkpoints(spark) == before
