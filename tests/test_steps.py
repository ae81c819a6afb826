"""The step queries against hand-traced logs."""

import pytest

import fixtures
from conftest import lines_frame
from shoptrail.plans import steps
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Makes a tables folder whose live log is the given text."""

    def make(text):
        path = str(tmp_path_factory.mktemp("tables"))
        lines_frame(spark, text).write.parquet(f"{path}/track_lines.parquet")
        return path

    return make


@pytest.fixture(scope="module")
def f1(folder):
    return folder(fixtures.F1)


def by_line(df, *columns):
    return {r.line_no: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_raw_lines_and_their_class(spark, folder):
    texts = [text for text, _ in fixtures.ODD_LINES]
    got = by_line(steps.read_event_log(spark, folder("\n".join(["first", *texts, "last"]))), "line", "line_class")
    assert [got[i] for i in range(2, len(texts) + 2)] == fixtures.ODD_LINES
    assert len(got) == len(texts) + 2


def test_fields_and_receipt_times(spark, folder):
    # Made-up lines: each odd form of a field once.
    log = folder("""
{"anonymousId":"a","userId":7,"receivedAt":"2024-03-04T00:00:01.5Z","event":"e","messageId":"m","properties":{"section":null,"product_id":["p1",2],"product_type":"Shoe"}}
{"receivedAt":"2024-03-04 00:00:01.5Z","properties":"x"}
{"anonymousId":null,"receivedAt":"2024-03-04T00:00:01Z","properties":{"section":"","product_id":7}}
not json
{"receivedAt":"2024-02-30T00:00:01.123456Z"}
""")
    fields = {r.line_no: r for r in steps.extract_event_fields(spark, log).collect()}
    assert sorted(fields) == [1, 2, 3, 5]
    one, two, three = fields[1], fields[2], fields[3]
    assert (one.anonymous_id, one.user_id, one.event, one.message_id, one.section, one.product_type) == ("a", "7", "e", "m", None, "Shoe")
    assert one.product_id is None and one.product_list == ["p1", "2"]
    assert two.section is two.product_id is two.product_type is two.event is None
    assert (three.anonymous_id, three.section, three.product_id) == (None, "", "7")
    times = by_line(steps.parse_received_at(spark, log).withColumn("micros", F.unix_micros("received_at")), "received_at_text", "micros")
    assert times == {1: ("2024-03-04T00:00:01.5Z", 1709510401_500000), 2: ("2024-03-04 00:00:01.5Z", None),
                     3: ("2024-03-04T00:00:01Z", None), 5: ("2024-02-30T00:00:01.123456Z", None)}


def test_section_filter_and_kinds(spark, f1):
    assert sorted(by_line(steps.filter_has_section(spark, f1), "section")) == [1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, 15]
    kinds = by_line(steps.classify_path_events(spark, f1), "kind", "step")
    assert "".join(kinds[i][0][0] for i in range(1, 16)) == "vvccvovvvovvvvc"
    assert kinds[3][1].asDict() == {"product_id": "p2", "product_type": "bag", "in_cart": True}
    assert kinds[2][1].in_cart is False and kinds[6][1] is kinds[10][1] is None


def test_product_ids_and_attribution(spark, folder):
    log = folder(fixtures.F3)
    ids = by_line(steps.normalize_product_ids(spark, log), "product_ids")
    assert [ids[i] or None for i in range(1, 14)] == [["p1", "p2", "p1"], ["p1"], ["p1"], ["p1"], ["p1"], None, None, ["", "p3"], ["p1"], None, ["p2"], None, None]
    assert sorted(by_line(steps.filter_attributable(spark, log), "user_id")) == [1, 2, 3, 4, 5, 8, 11]


def test_segments_name_the_last_breaker(spark, f1):
    got = by_line(steps.segment_paths(spark, f1), "segment")
    breaker = {i: s and s.line_no for i, s in got.items()}
    assert breaker == {1: None, 2: None, 3: None, 4: 3, 5: 4, 7: 4, 8: None, 9: None, 10: None, 11: 10, 12: 10, 13: 10, 15: None}


def test_the_written_report_reads_back(spark, f1, folder):
    assert {r.line for r in steps.write_report(spark, f1).collect()} == fixtures.F1_SECTION_PATHS
    assert steps.write_report(spark, folder("no json")).count() == 0
