import datetime as dt
import re

import duckdb
import pytest

import brute
import fixtures
from conftest import INGESTED, lines_frame
from shoptrail.functions.times import RECEIVED_AT_PATTERN
from shoptrail.sources import parse


def test_line_classes(spark):
    rows = [("f", i + 1, INGESTED, line) for i, (line, _) in enumerate(fixtures.ODD_LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, ingested_at timestamp, line string")
    got = {r.line_no: r.line_class for r in parse.classify_lines(df).select("line_no", "line_class").collect()}
    assert got == {i + 1: kind for i, (_, kind) in enumerate(fixtures.ODD_LINES)}


def test_field_rules(spark):
    # Made-up log lines for the test, each exercising one field rule.
    text = "\n".join([
        '{"anonymousId":7,"userId":null,"event":"Product Viewed","receivedAt":"2024-03-06T13:05:09.5Z",'
        '"properties":{"section":["s"],"product_id":["p1",7,null,"","p1"],"product_type":" Shoe"}}',
        '{"anonymousId":"a","receivedAt":"2024-03-06T13:05:09.123456Z","properties":"x"}',
        '{"receivedAt":"2024-03-06 13:05:09","properties":{"product_id":"[\\"p1\\"]","section":null}}',
        '{"receivedAt":"yesterday","properties":{"product_id":7}}',
        '{"receivedAt":"2024-03-06T13:05:09Z"}',
    ])
    rows = {r.line_no: r for r in parse.parse_lines(lines_frame(spark, text)).collect()}
    a = rows[1]
    assert (a.anonymous_id, a.user_id, a.event, a.section, a.product_id, a.product_type) == ("7", None, "Product Viewed", None, None, " Shoe")
    assert a.product_list == ["p1", "7", None, "", "p1"]
    assert a.received_at == dt.datetime(2024, 3, 6, 13, 5, 9, 500000)
    assert rows[2].received_at == dt.datetime(2024, 3, 6, 13, 5, 9, 123456)
    assert rows[2].section is None and rows[2].product_id is None
    assert rows[3].product_id == '["p1"]' and rows[3].product_list is None and rows[3].received_at is None
    assert rows[4].product_id == "7" and rows[4].received_at is None
    assert rows[5].received_at is None


@pytest.mark.parametrize("table", ["track_lines", "replay_lines"])
def test_parse_matches_brute_force_on_odd_table(spark, data_dir, table):
    path = f"{data_dir}/odd/{table}.parquet"
    rows = duckdb.sql(f"select file_name, line_no, line from '{path}'").fetchall()
    expected = {(e["file_name"], e["line_no"]): e for e in brute.events_of(rows)}
    lines = spark.read.parquet(path)
    got = {(r.file_name, r.line_no): r.asDict() for r in parse.parse_lines(lines).collect()}
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = got[key]
        for col in ("anonymous_id", "user_id", "event", "section", "product_id", "product_list", "product_type", "message_id"):
            assert g[col] == e[col], (key, col)
        want_ts = e["received_at"].replace(tzinfo=None) if e["received_at"] else None
        assert g["received_at"] == want_ts, key
    rejected = {(r.file_name, r.line_no) for r in parse.quarantine(lines).collect()}
    brute_rejected = {(f, n) for f, n, line in rows if brute.classify(line)[0] == "rejected"}
    assert rejected == brute_rejected


def test_every_line_in_exactly_one_class(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/track_lines.parquet")
    counts = {r.line_class: r.lines for r in parse.line_class_counts(lines).collect()}
    assert sum(counts.values()) == lines.count()
    assert counts["accepted"] == parse.parse_lines(lines).count()


def test_only_rejected_lines_keep_their_text_for_the_cache(spark):
    rows = parse.events_and_rejected(lines_frame(spark, '{"event":"e"}\nnot json')).collect()
    assert {r.line_no: (r.event, r.line) for r in rows} == {1: ("e", None), 2: (None, "not json")}


def test_filters_on_fields_do_not_read_the_line_again(spark):
    events = parse.parse_lines(lines_frame(spark, '{"event":"e"}'))
    kept = events.where("received_at is not null and section is not null and user_id is not null").select("event", "received_at", "section")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    # One conversion of the line's object and one of its properties.
    assert plan.count("StructField(anonymousId") == 1
    assert plan.count("StructField(section") == 1


# Made-up lines; the second spells an event and a name with JSON escapes.
ESCAPED = r"""
{"anonymousId":"a","userId":"u","event":"product_added_to_cart","receivedAt":"2024-03-04T00:00:01.0Z","properties":{"product_id":"p1","section":"PLP"}}
{"anonymousId":"a","userId":"u","event":"product_\u0061dded_to_cart","receivedAt":"2024-03-04T00:00:02.0Z","properties":{"product_id":"p2","s\u0065ction":"PLP"}}
{"anonymousId":"a","userId":"u","event":"product_viewed","receivedAt":"2024-03-04T00:00:03.0Z","properties":{"product_id":"p3"}}
"""


def test_a_filter_on_the_receipt_time_does_not_parse_it_again(spark):
    events = parse.parse_lines(lines_frame(spark, fixtures.F1)).where("received_at is not null").select("received_at")
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert plan.count(RECEIVED_AT_PATTERN) == 1
