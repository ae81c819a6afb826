import collections
import math

import duckdb
import pytest

import brute
from conftest import steps_key
from shoptrail.plans import approx, path_reports as R

SCALE = "odd"


@pytest.fixture(scope="module")
def log(data_dir):
    d = f"{data_dir}/{SCALE}"
    live = duckdb.sql(f"select file_name, line_no, line, epoch_us(ingested_at) from '{d}/track_lines.parquet'").fetchall()
    replay = duckdb.sql(f"select file_name, line_no, line, epoch_us(ingested_at) from '{d}/replay_lines.parquet'").fetchall()
    events = brute.events_of([r[:3] for r in live])
    return {"dir": d, "live": live, "replay": replay, "events": events,
            "section": brute.section_visitor_paths(events)}


def _occurrences(paths_by_visitor):
    for visitor, paths in paths_by_visitor.items():
        for p in paths:
            yield visitor, [s for s, _ in p], [e for _, e in p]


def test_per_section(spark, log):
    by_section = collections.defaultdict(list)
    for e in log["events"]:
        if e["section"] is not None:
            by_section[e["section"]].append(e)
    expected = collections.Counter()
    for section, evs in by_section.items():
        for steps, n in brute.count(brute.section_visitor_paths(evs)).items():
            expected[(section, steps)] += n
    got = {(r.section, steps_key(r.steps)): r.frequency for r in R.path_frequency_per_section(spark, log["dir"]).collect()}
    assert got == dict(expected)


def test_per_day_length_and_visitors(spark, log):
    per_day, lengths, visitors = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    distinct = collections.defaultdict(set)
    for v, steps, evs in _occurrences(log["section"]):
        per_day[(evs[0]["received_at"].date(), tuple(steps))] += 1
        key = (len(steps), steps[-1][2])
        lengths[key] += 1
        visitors[key].add(v)
        distinct[tuple(steps)].add(v)
    got = {(r.day, steps_key(r.steps)): r.frequency for r in R.path_frequency_per_day(spark, log["dir"]).collect()}
    assert got == dict(per_day)
    got = {(r.length, r.ends_in_cart): (r.paths, r.visitors) for r in R.path_length_distribution(spark, log["dir"]).collect()}
    assert got == {k: (n, len(visitors[k])) for k, n in lengths.items()}
    got = {steps_key(r.steps): r.visitors for r in R.distinct_visitors_per_path(spark, log["dir"]).collect()}
    assert got == {k: len(v) for k, v in distinct.items()}


def test_transitions_and_next_products(spark, log):
    trans = collections.Counter()
    for _, steps, _ in _occurrences(log["section"]):
        for a, b in zip(steps, steps[1:]):
            trans[(a[0], b[0], b[2])] += 1
    got = {(r.from_product_id, r.to_product_id, r.to_in_cart): r.transitions for r in R.product_view_transitions(spark, log["dir"]).collect()}
    assert got == dict(trans)
    pairs = collections.Counter()
    for (a, b, _), n in trans.items():
        if a is not None and b is not None:
            pairs[(a, b)] += n
    out = collections.Counter()
    for (a, _), n in pairs.items():
        out[a] += n
    got = {(r.from_product_id, r.to_product_id): (r.transitions, round(r.probability, 12)) for r in R.product_transition_probabilities(spark, log["dir"]).collect()}
    assert got == {k: (n, round(n / out[k[0]], 12)) for k, n in pairs.items()}
    top = set()
    by_from = collections.defaultdict(list)
    for (a, b), n in pairs.items():
        by_from[a].append((-n, b))
    for a, lst in by_from.items():
        for i, (_, b) in enumerate(sorted(lst)[:3], 1):
            top.add((a, i, b))
    assert {(r.from_product_id, r["rank"], r.to_product_id) for r in R.next_product_top3(spark, log["dir"]).collect()} == top


def test_conversion_and_visitor_summary(spark, log):
    conv = collections.defaultdict(lambda: [0, 0, 0])
    summary = {}
    for v, steps, evs in _occurrences(log["section"]):
        viewed = {s[0] for s in steps if not s[2] and s[0] is not None}
        last = steps[-1]
        carted = {last[0]} if last[2] and last[0] is not None else set()
        for pid in {s[0] for s in steps if s[0] is not None}:
            c = conv[pid]
            c[0] += pid in viewed
            c[1] += pid in carted
            c[2] += pid in viewed and pid in carted
        s = summary.setdefault(v, [0, 0, 0, 0, evs[0]["received_at"], evs[-1]["received_at"]])
        s[0] += 1
        s[1] += last[2]
        s[2] += len(steps)
        s[3] = max(s[3], len(steps))
        s[4] = min(s[4], evs[0]["received_at"])
        s[5] = max(s[5], evs[-1]["received_at"])
    got = {r.product_id: [r.viewed_paths, r.carted_paths, r.viewed_then_carted] for r in R.product_path_conversion(spark, log["dir"]).collect()}
    assert got == {k: v for k, v in conv.items()}
    got = {r.anonymous_id: [r.paths, r.cart_paths, r.step_count, r.longest, r.first_at, r.last_at]
           for r in R.visitor_path_summary(spark, log["dir"]).collect()}
    assert got == {v: s[:4] + [s[4].replace(tzinfo=None), s[5].replace(tzinfo=None)] for v, s in summary.items()}


def test_top_paths_keep_ties(spark, log):
    counts = brute.count(log["section"])
    values = sorted(counts.values(), reverse=True)
    threshold = values[min(100, len(values)) - 1]
    expected = {k: 1 + sum(v > n for v in values) for k, n in counts.items() if n >= threshold}
    got = {steps_key(r.steps): r["rank"] for r in R.top_section_paths(spark, log["dir"]).collect()}
    assert got == expected


def test_comparison_and_crawler_filter(spark, log):
    a = brute.count(log["section"])
    b = brute.count(brute.view_anchored_visitor_paths(log["events"]))
    got = {steps_key(r.steps): (r.section_frequency, r.view_anchored_frequency, r.same) for r in R.path_report_comparison(spark, log["dir"]).collect()}
    assert got == {k: (a[k], b[k], a[k] == b[k]) for k in set(a) | set(b)}
    per_visitor = collections.Counter(e["anonymous_id"] for e in log["events"])
    total = len(log["events"])
    crawlers = {v for v, n in per_visitor.items() if v is not None and n > 0.01 * total}
    kept = [e for e in log["events"] if e["anonymous_id"] not in crawlers]
    got = {steps_key(r.steps): r.frequency for r in R.section_path_frequency_without_crawlers(spark, log["dir"]).collect()}
    assert got == dict(brute.count(brute.section_visitor_paths(kept)))


def test_heavy_hitter_products_and_user_estimates(spark, log):
    imps = collections.Counter(i for e in log["events"] if e["event"] == brute.SCROLL for i in (e["product_list"] or []) if i not in (None, ""))
    n = sum(imps.values())
    got = {r.product_id: r.impressions for r in approx.approx_heavy_hitter_products(spark, log["dir"]).collect()}
    assert all(k in got for k, v in imps.items() if v >= 0.001 * n)
    assert all(imps[k] >= 0.0005 * n and abs(v - imps[k]) <= 0.0005 * n for k, v in got.items())
    users = collections.defaultdict(set)
    for (u, p), _ in brute.engagement(log["events"]).items():
        users[p].add(u)
    got = {r.product_id: r.users for r in approx.approx_distinct_users_per_product(spark, log["dir"]).collect()}
    assert got.keys() == users.keys()
    assert all(abs(got[p] - len(u)) <= (2 if len(u) < 40 else math.floor(0.05 * len(u))) for p, u in users.items())


def test_session_paths_cut_at_gaps(spark, log):
    expected = collections.Counter()
    by_visitor = collections.defaultdict(list)
    for e in log["events"]:
        if e["section"] is not None and e["received_at"] is not None:
            by_visitor[e["anonymous_id"]].append(e)
    for evs in by_visitor.values():
        evs.sort(key=lambda e: (e["received_at"], e["file_name"], e["line_no"]))
        cur, prev = [], None
        for e in evs:
            if prev is not None and (e["received_at"] - prev["received_at"]).total_seconds() > 1800 and cur:
                expected[tuple(cur)] += 1
                cur = []
            prev = e
            if e["event"] == brute.VIEW:
                cur.append((e["product_id"], e["product_type"], False))
            elif e["event"] == brute.CART:
                cur.append((e["product_id"], e["product_type"], True))
                expected[tuple(cur)] += 1
                cur = []
            else:
                if cur:
                    expected[tuple(cur)] += 1
                cur = []
        if cur:
            expected[tuple(cur)] += 1
    got = {steps_key(r.steps): r.frequency for r in R.session_path_frequency(spark, log["dir"]).collect()}
    assert got == dict(expected)
