import os
import tempfile
from shoptrail.sources import outputs, parse, tables


def test_text_log_round_trip(spark, tmp_path):
    # Made-up log lines for the test.
    lines = ['{"event":"product_viewed","anonymousId":"a"}', "", "not json", '{"event":"x"}']
    (tmp_path / "c-1.jsonl").write_text("\n".join(lines) + "\n")
    df = tables.read_text_log(spark, str(tmp_path))
    got = [(r.line_no, r.line) for r in df.orderBy("line_no").collect()]
    assert got == list(enumerate(lines, 1))
    assert [r.line_class for r in parse.classify_lines(df).orderBy("line_no").collect()] == ["accepted", "blank", "rejected", "accepted"]


def test_versioned_outputs_replace_without_deleting(spark):
    base = tempfile.mkdtemp(prefix="versions-") + "/table"
    first = outputs.write_version(spark.createDataFrame([(1,)], "x int"), base)
    second = outputs.write_version(spark.createDataFrame([(2,)], "x int"), base)
    assert [r.x for r in outputs.read_current(spark, base).collect()] == [2]
    assert os.path.isdir(first.replace("file:", "")) and os.path.isdir(second.replace("file:", ""))
    keyed = tempfile.mkdtemp(prefix="keyed-") + "/t"
    outputs.write_version(spark.createDataFrame([("a", 1), ("b", 1)], "k string, x int"), keyed, keys=["a", "b"])
    outputs.write_version(spark.createDataFrame([("b", 2)], "k string, x int"), keyed, keys=["b"])
    got = sorted((r.k, r.x) for r in outputs.read_keyed(spark, keyed, "k", spark.createDataFrame([], "k string, x int").schema).collect())
    assert got == [("a", 1), ("b", 2)]


def test_ingest_writes_both_outputs_once(spark, data_dir):
    from shoptrail.plans import ingest

    out = tempfile.mkdtemp(prefix="ingest-out-")
    ingest.write_ingest(spark, tables.track_lines(spark, f"{data_dir}/sf0.001"), f"{out}/events", f"{out}/quarantine")
    assert outputs.read_current(spark, f"{out}/events").count() == parse.parse_lines(tables.track_lines(spark, f"{data_dir}/sf0.001")).count()
