import collections
import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
import fixtures
from conftest import lines_frame, steps_key
from shoptrail.operators import paths as P
from shoptrail.operators import timeline
from shoptrail.plans import path_reports as R
from shoptrail.sources import parse


def _events(spark, text):
    return parse.typed_events(parse.parse_lines(lines_frame(spark, text)))


def _lines(df, expr):
    return [r.line for r in df.select(expr.alias("line")).collect()]


@pytest.mark.parametrize("split_seconds", [1, 900, 10**7])
def test_two_level_scan_gives_the_same_paths(spark, split_seconds):
    events = _events(spark, fixtures.F1 + fixtures.F2)
    counts = P.count_paths(P.section_paths(events, split_seconds=split_seconds))
    base = P.count_paths(P.section_paths(events))
    assert sorted(map(str, counts.collect())) == sorted(map(str, base.collect()))


def test_scans_match_brute_force(spark, data_dir):
    d = f"{data_dir}/odd"
    ev = _brute_events(data_dir, "odd")
    events = parse.typed_events(parse.parse_lines(spark.read.parquet(f"{d}/track_lines.parquet")))
    got = {steps_key(r.steps): r.frequency for r in P.count_paths(P.section_paths(events)).collect()}
    assert got == dict(brute.count(brute.section_visitor_paths(ev)))
    paths = P.numbered_paths(P.view_anchored_paths(events))
    got = {(r.anonymous_id, r.path_no): steps_key(r.steps) for r in paths.collect()}
    expected = {(v, i): tuple(s for s, _ in p) for v, ps in brute.view_anchored_visitor_paths(ev).items() for i, p in enumerate(ps, 1)}
    assert got == expected


def _brute_events(data_dir, scale):
    rows = duckdb.sql(f"select file_name, line_no, line from '{data_dir}/{scale}/track_lines.parquet'").fetchall()
    return brute.events_of(rows)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_path_counts_match_brute_force(spark, data_dir, scale):
    ev = _brute_events(data_dir, scale)
    d = f"{data_dir}/{scale}"
    got = {steps_key(r.steps): r.frequency for r in R.section_path_frequency(spark, d).collect()}
    assert got == dict(brute.count(brute.section_visitor_paths(ev)))
    got = {steps_key(r.steps): r.frequency for r in R.view_anchored_path_frequency_exact(spark, d).collect()}
    assert got == dict(brute.count(brute.view_anchored_visitor_paths(ev)))


def test_visitor_paths_numbered_in_time_order(spark, data_dir):
    d = f"{data_dir}/odd"
    ev = _brute_events(data_dir, "odd")
    expected = {}
    for visitor, paths in brute.section_visitor_paths(ev).items():
        for i, p in enumerate(paths, 1):
            expected[(visitor, i)] = tuple(s for s, _ in p)
    got = {(r.anonymous_id, r.path_no): steps_key(r.steps) for r in R.section_visitor_paths(spark, d).collect()}
    assert got == expected


def test_merged_view_anchored_matches_brute_force_order(spark, data_dir):
    d = f"{data_dir}/odd"
    ev = [e for e in _brute_events(data_dir, "odd") if e["received_at"] is not None]
    first_line = {}
    for e in ev:
        k = (e["file_name"], e["line_no"])
        first_line[e["anonymous_id"]] = min(first_line.get(e["anonymous_id"], k), k)
    groups, order = {}, []
    by_visitor = brute.view_anchored_visitor_paths(ev)
    for visitor in sorted(by_visitor, key=lambda v: first_line[v]):
        for p in by_visitor[visitor]:
            steps = tuple(s for s, _ in p)
            key = tuple((a, b) for a, b, _ in steps)
            if key not in groups:
                groups[key] = [steps, 0]
                order.append(key)
            groups[key][1] += 1
    expected = [(i + 1, groups[k][0], groups[k][1]) for i, k in enumerate(order)]
    got = [(r["rank"], steps_key(r.steps), r.frequency) for r in R.view_anchored_path_frequency(spark, d).orderBy("rank").collect()]
    assert got == expected


def test_path_laws(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    counts = R.section_path_frequency(spark, d)
    total_steps = counts.select(F.sum(F.col("frequency") * F.size("steps"))).first()[0]
    events = P.with_section(P.timed(parse.typed_events(parse.parse_lines(spark.read.parquet(f"{d}/track_lines.parquet")))))
    steps = events.where(F.col("event").isin("product_viewed", "product_added_to_cart")).count()
    assert total_steps == steps
    # A cart step is only ever the last step.
    bad = counts.where(F.exists(F.slice("steps", 1, F.size("steps") - 1), lambda s: s["in_cart"])).count()
    assert bad == 0
    merged = R.view_anchored_path_frequency(spark, d).agg(F.sum("frequency")).first()[0]
    exact = R.view_anchored_path_frequency_exact(spark, d).agg(F.sum("frequency")).first()[0]
    assert merged == exact


def test_partition_count_does_not_change_results(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    base = sorted(map(str, R.section_path_frequency(spark, d).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(str, R.section_path_frequency(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_sessions_and_orphans_match_brute_force(spark, data_dir):
    d = f"{data_dir}/odd"
    ev = [e for e in _brute_events(data_dir, "odd") if e["received_at"] is not None]
    tl = collections.defaultdict(list)
    for e in ev:
        tl[e["anonymous_id"]].append(e)
    sessions, orphans = {}, collections.Counter()
    carts = collections.Counter()
    for v, events in tl.items():
        events.sort(key=lambda e: (e["received_at"], e["file_name"], e["line_no"]))
        n, prev = 0, None
        for e in events:
            if prev is None or (e["received_at"] - prev["received_at"]).total_seconds() > 1800:
                n += 1
                sessions[(v, n)] = 0
            sessions[(v, n)] += 1
            if e["event"] == "product_added_to_cart":
                carts[e["product_id"]] += 1
                if prev is None or prev["event"] != "product_viewed":
                    orphans[e["product_id"]] += 1
            prev = e
    got = {(r.anonymous_id, r.session_no): r.events for r in R.visitor_sessions(spark, d).collect()}
    assert got == sessions
    got = {r.product_id: (r.cart_adds, r.orphans) for r in R.orphan_cart_adds(spark, d).collect()}
    assert got == {p: (carts[p], orphans[p]) for p in carts}


def test_segments_regroup_into_the_counted_paths(spark, data_dir):
    from shoptrail.plans import steps

    d = f"{data_dir}/sf0.001"
    seg = steps.segment_paths(spark, d).where("kind <> 'other'")
    per_path = seg.groupBy(F.col("anonymous_id").isNull().alias("n"), "anonymous_id", "segment").count()
    assert per_path.count() == R.section_path_frequency(spark, d).agg(F.sum("frequency")).first()[0]


def test_crowded_buckets_are_cut_until_they_fit(spark):
    start = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    # Made up: a visitor with bursts inside one second beside a slow one.
    rows = [("fast", start + dt.timedelta(microseconds=i * 40), i) for i in range(3000)] + [("slow", start + dt.timedelta(minutes=i), i) for i in range(50)]
    events = spark.createDataFrame([(v, at, "f", i, f"{v}{i}") for v, at, i in rows], "anonymous_id string, received_at timestamp, file_name string, line_no long, name string")
    for most in (20, 500, 10**6):
        buckets = timeline.with_buckets(events, ["anonymous_id"], "received_at", most=most).groupBy("anonymous_id", "_bucket").count()
        assert buckets.agg(F.max("count")).first()[0] <= max(most, 15)
        scanned = timeline.scan(timeline.with_visitor_key(events), last={"before": F.col("name")}, count={"earlier": F.lit(True)}, most=most,
                                smallest={"first": F.col("line_no")}, session=("visit", 59))
        for r in scanned.collect():
            assert r.earlier == r.line_no and r.first == 0 and r.before == (f"{r.anonymous_id}{r.line_no - 1}" if r.line_no else None)
            assert r.visit == (r.line_no + 1 if r.anonymous_id == "slow" else 1)


@pytest.mark.parametrize("split_seconds", [1, 900, 10**7])
def test_busy_visitors_get_the_same_values_as_small_ones(spark, split_seconds):
    events = timeline.with_visitor_key(_events(spark, fixtures.F1 + fixtures.F2).where("received_at is not null"))
    values = dict(last={"before": F.col("event")}, count={"earlier": F.lit(True)}, smallest={"first": F.col("line_no")}, session=("visit", 60))
    cut = timeline.scan(events, most=2, split_seconds=split_seconds, **values)
    whole = timeline.scan(events, **values)
    assert cut.columns == whole.columns
    assert sorted(map(str, cut.collect())) == sorted(map(str, whole.collect()))


def test_small_visitors_are_scanned_without_a_join(spark):
    events = timeline.with_visitor_key(_events(spark, fixtures.F1).where("received_at is not null"))
    scanned = timeline.last_before(events, F.col("event"), "before")
    assert "Join" not in scanned._jdf.queryExecution().executedPlan().toString()
