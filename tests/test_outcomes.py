"""What visits lead to, against plain-Python versions of the rules."""

import collections
import datetime as dt
import math
import re

import duckdb
import numpy as np
import pytest

import brute
from shoptrail.plans import erasure, outcomes
from shoptrail.sources import outputs, tables
from test_journeys import SCALES, _accepted, _clean, _in_order

DAY = dt.timedelta(days=1)


def _visitors(data_dir, scale, keep=lambda e: True):
    by = collections.defaultdict(list)
    for e in _in_order(_clean(data_dir, scale)):
        if keep(e):
            by[e["anonymous_id"]].append(e)
    return by


@pytest.mark.parametrize("scale", SCALES)
def test_funnel_steps_follow_one_another_within_a_day(spark, data_dir, scale):
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for events in _visitors(data_dir, scale).values():
        touches = collections.defaultdict(list)
        for e in events:
            for p in set(e["product_list"] or []) if e["event"] == brute.SCROLL else {e["product_id"]}:
                if p:
                    touches[p].append((e["event"], e["received_at"]))
        for product, steps in touches.items():
            starts, best = [i for i, (name, _) in enumerate(steps) if name == brute.SCROLL], 0
            for first in starts:  # from every list event, take each next step as early as possible
                reached = 1
                for name, at in steps[first + 1 :]:
                    if reached < 4 and name == (brute.VIEW, brute.CART, brute.ORDER)[reached - 1] and at - steps[first][1] <= DAY:
                        reached += 1
                best = max(best, reached)
            for i in range(best):
                want[product][i] += 1
    got = {r.product_id: [r.listed, r.viewed, r.carted, r.ordered] for r in outcomes.purchase_funnel(spark, f"{data_dir}/{scale}").collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_time_to_order_counts_open_cases(spark, data_dir, scale):
    by = _visitors(data_dir, scale)
    end = max(e["received_at"] for events in by.values() for e in events)
    cases = {}
    for who, events in by.items():
        for e in events:
            key = (who, e["product_id"])
            if e["product_id"] and e["event"] == brute.VIEW:
                cases.setdefault(key, [e["received_at"], None])
            elif e["event"] == brute.ORDER and key in cases and cases[key][1] is None:
                cases[key][1] = e["received_at"]
    hours = [(((done or end) - start) // dt.timedelta(hours=1), done is not None) for start, done in cases.values()]
    want, left = {}, 1.0
    for hour in sorted({h for h, done in hours if done}):
        orders, at_risk = hours.count((hour, True)), sum(h >= hour for h, _ in hours)
        left *= 1 - orders / at_risk
        want[hour] = (at_risk, orders, pytest.approx(left))
    assert {r.hours: (r.at_risk, r.orders, r.not_ordered) for r in outcomes.time_to_order(spark, f"{data_dir}/{scale}").collect()} == want


@pytest.mark.parametrize("scale", SCALES)
def test_searches_reach_to_the_next_search_or_break(spark, data_dir, scale):
    want = collections.defaultdict(lambda: [0, 0, 0])
    for events in _visitors(data_dir, scale).values():
        for i, e in enumerate(events):
            term = re.sub(r"[ \t\r\n]+", " ", (e["query"] or "").lower()).strip(" ")
            if e["event"] != outcomes.SEARCH_PERFORMED or not term:
                continue
            led, before = set(), e
            for later in events[i + 1 :]:
                if later["event"] == outcomes.SEARCH_PERFORMED or later["received_at"] - before["received_at"] > dt.timedelta(minutes=30):
                    break
                led.add(later["event"])
                before = later
            row = want[term]
            row[0], row[1], row[2] = row[0] + 1, row[1] + (brute.VIEW in led), row[2] + (brute.CART in led)
    got = {r.term: [r.searches, r.viewed, r.carted] for r in outcomes.search_term_outcomes(spark, f"{data_dir}/{scale}").collect()}
    assert got == dict(want) and got


@pytest.mark.parametrize("scale", SCALES)
def test_retention_counts_visitors_once_a_day(spark, data_dir, scale):
    days = collections.defaultdict(set)
    for e in _accepted(data_dir, scale):
        if e["received_at"] is not None and e["anonymous_id"] is not None:
            days[e["anonymous_id"]].add(e["received_at"].date())
    counts = collections.Counter((min(seen), (day - min(seen)).days) for seen in days.values() for day in seen)
    got = {(r.first_day, r.days_later): (r.visitors, r.share) for r in outcomes.visitor_retention(spark, f"{data_dir}/{scale}").collect()}
    assert got == {(first, later): (n, n / counts[first, 0]) for (first, later), n in counts.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_section_credit_equals_chains_with_the_section_cut(spark, data_dir, scale):
    moves, successes, journeys = collections.Counter(), 0, 0
    for events in _visitors(data_dir, scale, lambda e: e["section"] is not None).values():
        at = "start"
        for e in events:
            journeys += at == "start"
            moves[at, ("in", e["section"])] += 1
            at = ("in", e["section"])
            if e["event"] == brute.CART:
                moves[at, "success"] += 1
                successes, at = successes + 1, "start"
        if at != "start":
            moves[at, "failure"] += 1
    states = ["start", *sorted({b for _, b in moves if isinstance(b, tuple)})]

    def chance(without=None):
        a, b = np.eye(len(states)), np.zeros(len(states))
        for i, s in enumerate(states):
            out = sum(n for (x, _), n in moves.items() if x == s)
            for (x, y), n in moves.items():
                if x == s and s != without:
                    if y == "success":
                        b[i] += n / out
                    elif y != "failure":
                        a[i, states.index(y)] -= n / out
        return np.linalg.solve(a, b)[0]

    assert math.isclose(chance(), successes / journeys)
    effects = {s[1]: 1 - chance(s) / chance() for s in states[1:]}
    got = {r.section: (r.removal_effect, r.credit) for r in outcomes.section_removal_effect(spark, f"{data_dir}/{scale}").collect()}
    total = sum(effects.values())
    assert got == {s: (pytest.approx(x, abs=1e-9), pytest.approx(successes * x / total, abs=1e-6)) for s, x in effects.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_erased_users_leave_no_trace(spark, data_dir, scale, tmp_path):
    folder, out = f"{data_dir}/{scale}", str(tmp_path)
    logs = {name: tables.read_table(spark, folder, name) for name in ("track_lines", "replay_lines")}
    counters = tables.engagement_totals(spark, folder)
    got = {r.user_id: (r.log_lines, r.counter_rows) for r in erasure.erase_users(counters.where("user_id like '%7'"), logs, counters, out).collect()}

    stored = [u for (u,) in duckdb.sql(f"select user_id from '{folder}/engagement_totals.parquet'").fetchall()]
    asked = {u for u in stored if u is not None and u.endswith("7")}
    users = collections.defaultdict(set)
    for e in _accepted(data_dir, scale):
        if e["user_id"] and e["anonymous_id"]:
            users[e["anonymous_id"]].add(e["user_id"])
    erased = collections.Counter()
    for name in logs:
        left = collections.Counter()
        for e in _accepted(data_dir, scale, (name,)):
            only = users.get(e["anonymous_id"], ()) if not e["user_id"] else ()
            owner = e["user_id"] or (next(iter(only)) if len(only) == 1 else None)
            if owner in asked:
                erased[owner] += 1
            else:
                left[e["file_name"], e["line_no"]] += 1
        kept = outputs.read_current(spark, f"{out}/{name}")
        assert kept.columns == ["file_name", "line_no", "ingested_at", "line"]
        assert collections.Counter((r.file_name, r.line_no) for r in kept.collect()) == left
    assert got == {u: (erased[u], stored.count(u)) for u in asked} and asked
    assert outputs.read_current(spark, f"{out}/counters").count() == sum(u not in asked for u in stored)
