import pytest

import sql_compare
from shoptrail.plans import  ingest, path_reports
from shoptrail.plans.result_sql import BY_QUERY

QUERIES = {
    "ingest_event_log": ingest.ingest_event_log,
    "event_log_quarantine": ingest.event_log_quarantine,
    "received_at_validation": ingest.received_at_validation,
    "section_path_frequency": path_reports.section_path_frequency,
    "view_anchored_path_frequency_exact": path_reports.view_anchored_path_frequency_exact,
    "visitor_event_timeline": path_reports.visitor_event_timeline,
    "orphan_cart_adds": path_reports.orphan_cart_adds,
    "visitor_sessions": path_reports.visitor_sessions,
    "heavy_visitors": path_reports.heavy_visitors,
    "path_length_distribution": path_reports.path_length_distribution,
    "section_path_report": path_reports.section_path_report,
    "section_path_records": path_reports.section_path_records,
    "product_view_transitions": path_reports.product_view_transitions,
    "product_transition_probabilities": path_reports.product_transition_probabilities,
    "next_product_top3": path_reports.next_product_top3,
    "product_path_conversion": path_reports.product_path_conversion,
    "visitor_path_summary": path_reports.visitor_path_summary,
}


@pytest.mark.parametrize("name", sorted(BY_QUERY))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_result_sql(spark, data_dir, name, scale):
    d = f"{data_dir}/{scale}"
    df = QUERIES[name](spark, d)
    cols, expected = sql_compare.duck_rows(d, BY_QUERY[name])
    assert list(cols) == df.columns
    assert sql_compare.normalized(df.collect()) == sql_compare.normalized(expected)
