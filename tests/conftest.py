import os
import sys
import tempfile
import datetime as dt

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("shoptrail.parse.tasks", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shoptrail-test-ckpt-"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark


INGESTED = dt.datetime(2024, 3, 4, 1, 0, 0, tzinfo=dt.timezone.utc)


def lines_frame(spark, text: str, file_name: str = "f.jsonl"):
    """A raw line table from a block of lines (one per text line)."""
    rows = [(file_name, i + 1, INGESTED, line) for i, line in enumerate(text.strip("\n").split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no long, ingested_at timestamp, line string")


def steps_key(steps):
    return tuple((s["product_id"], s["product_type"], s["in_cart"]) for s in steps)
