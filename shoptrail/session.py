"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew
# handling, and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shoptrail") -> SparkSession:
    """A local-mode session with the settings the jobs expect (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("shoptrail.parse.tasks", str(cores))
        .config("spark.driver.memory", "16g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  Only a local-mode session without that setting gets a
    fresh temporary folder; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="shoptrail-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/shoptrail-{name}-{uuid.uuid4().hex}"


# With it, Spark deletes the shuffle files of a query as soon as the query ends.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Checkpoint folders written by `materialize` and not yet discarded.
_written: set[str] = set()


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within, queries leave no shuffle files behind.

    Otherwise they stay until the driver's garbage collector finds them, so a
    job of many steps fills the disks with the shuffles of all its steps.
    """
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


def _checkpoint_file(df) -> str:
    return df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it back.

    Used where one result feeds several branches or jobs, so the work behind
    it (typically parsing the log) runs once, and a lost executor does not
    force it to be redone.  The written data keeps its partitioning.
    """
    checkpoint_dir(df.sparkSession)
    with shuffles_dropped(df.sparkSession):
        written = df.select("*").checkpoint(eager=True)  # a new query, which takes the setting up
    _written.add(_checkpoint_file(written))
    return written


def discard(*written) -> None:
    """Delete what :func:`materialize` wrote for these DataFrames; nothing may read them, or what was derived from them, again."""
    for df in written:
        file = _checkpoint_file(df)
        if file in _written:
            path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(file)
            path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
            _written.remove(file)
