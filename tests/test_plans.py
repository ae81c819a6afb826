"""Physical plan checks: the core jobs stay on Spark's own expressions."""

import pytest

from shoptrail.operators import engagement
from shoptrail.plans import path_reports
from shoptrail.plans.common import track_events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    track_events,
    lambda spark, d: path_reports.section_path_frequency_of(track_events(spark, d)),
    path_reports.view_anchored_path_frequency_exact,
    lambda spark, d: engagement.user_product_engagement(track_events(spark, d)),
])
def test_no_python_in_core_plans(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_engagement_scan_reads_only_the_line(spark, data_dir):
    df = engagement.user_product_engagement(track_events(spark, f"{data_dir}/sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<line:string>" in plan or "struct<file_name:string,line_no:bigint,line:string>" in plan, plan
    assert plan.count("Exchange") <= 3
