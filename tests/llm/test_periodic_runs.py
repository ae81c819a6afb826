"""Periodic runs against a search of all periods."""

import numpy as np

from shoptrail.llm import periodic_runs


def search(words):
    """Every run as (start, length, period), by trying all periods at all places."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            shorter = any(all(words[i] == words[i - p] for i in range(start + p, at)) for p in range(1, period))
            if at - start >= max(24, 3 * period) and not shorter:
                found.append((start, at - start, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.integers(0, 6)):
        unit = rng.integers(0, rng.integers(1, 6), rng.integers(1, 12)).tolist()
        words += (unit * int(rng.integers(1, 12)))[: -int(rng.integers(1, 3))]
        words += ["alone"] * int(rng.integers(0, 2))
    return [str(w) for w in words]


def test_runs_equal_a_search_of_all_periods(spark):
    rng = np.random.default_rng(0)
    texts = [repetitive(rng) for _ in range(300)]
    docs = spark.createDataFrame([(i, " \n"[i % 2].join(words), "clash") for i, words in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.key: r for r in periodic_runs.periodic_runs(docs.repartition(3)).collect()}
    many = 0
    for i, words in enumerate(texts):
        runs = search(words)
        many += len(runs) > 1
        gone = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert [tuple(run) for run in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for place, w in enumerate(words) if place not in gone)
    assert many > 20


def test_long_periods_take_sorting_time(spark):
    words = [f"w{i}" for i in range(100_000)] * 3 + ["end"]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "a " * 500_000)], "doc_id long, text string")
    got = {r.key: ([tuple(run) for run in r.runs], len(r.collapsed.split())) for r in periodic_runs.periodic_runs(docs).collect()}
    assert got == {1: ([(0, 300_000, 100_000)], 100_001), 2: ([(0, 500_000, 1)], 1)}


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "a b"), (None, "a b"), (4, "x " * 23), (5, "x " * 24), (5, "x " * 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.key or 0, len(r.runs), r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()))
    assert got == [(0, 0, "a b")] * 2 + [(1, 0, ""), (2, 0, ""), (3, 0, ""), (4, 0, " ".join("x" * 23)), (5, 1, "x"), (5, 1, "x")]
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_the_most_repetitive_run_leads(spark):
    text = " ".join(["a", "b", "c"] * 10 + ["-"] + ["d", "e"] * 20 + ["+"] + ["f"] * 24 + ["*"] + ["g"] * 24)
    row = periodic_runs.run_digests(spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (4, 72, 24, 1, 24_000)
    assert row[1].n_runs == 0 and row[1].start is row[1].length is row[1].period is row[1].exponent_milli is None
    assert row[1].runs_sha256.startswith("e3b0c442")
