"""Numbering the lines of text logs."""

from shoptrail.sources import tables


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("x\ny\nz\n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a log of any size
    try:
        log = tables.read_text_log(spark, str(tmp_path))
        assert [(r.line_no, r.line) for r in log.orderBy("line_no").collect()] == [(1, "x"), (2, "y"), (3, "z")]
        assert "SortMergeJoin" not in log._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
