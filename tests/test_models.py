import math

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import steps_key
from shoptrail.operators import engagement as E
from shoptrail.plans import approx, mining
from shoptrail.plans import path_reports as R
from shoptrail.plans.common import track_events


def test_heavy_hitter_paths_bounds(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    exact = {steps_key(r.steps): r.frequency for r in R.section_path_frequency(spark, d).collect()}
    n = sum(exact.values())
    got = {steps_key(r.steps): r.frequency for r in approx.approx_heavy_hitter_paths(spark, d).collect()}
    assert all(k in got for k, v in exact.items() if v >= 0.001 * n)
    assert all(exact[k] >= 0.0005 * n and abs(v - exact[k]) <= 0.0005 * n for k, v in got.items())


def test_distinct_estimates_within_bounds(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    ev = track_events(spark, d).where("received_at is not null and anonymous_id is not null")
    exact = {r.day: r.n for r in ev.groupBy(F.to_date("received_at").alias("day")).agg(F.count_distinct("anonymous_id").alias("n")).collect()}
    got = {r.day: r.visitors for r in approx.approx_distinct_visitors_per_day(spark, d).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= (2 if v < 40 else 0.05 * v) for k, v in exact.items())


def test_quantiles_rank_rule(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    counts = E.user_product_engagement(track_events(spark, d)).collect()
    n = len(counts)
    for r in approx.approx_engagement_quantiles(spark, d).collect():
        values = [getattr(c, r.counter) for c in counts]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def _contains(path, seq):
    it = iter(path)
    return all(any(x == s for x in it) for s in seq)


def test_frequent_sequences_match_level_wise_search(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    paths = [[s.product_id for s in r.steps if s.product_id is not None] for r in R.section_visitor_paths(spark, d).collect()]
    min_count = math.ceil(0.005 * len(paths))
    items = sorted({i for p in paths for i in p})
    expected, level = {}, [()]
    for _ in range(5):
        nxt = []
        for prefix in level:
            for i in items:
                seq = prefix + (i,)
                support = sum(_contains(p, seq) for p in paths)
                if support >= min_count:
                    expected[seq] = support
                    nxt.append(seq)
        level = nxt
    got = {tuple(r.sequence): r.support for r in mining.frequent_view_sequences(spark, d).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    probs = R.product_transition_probabilities(spark, d).collect()
    ids = sorted({p.from_product_id for p in probs} | {p.to_product_id for p in probs})
    ix = {v: i for i, v in enumerate(ids)}
    m = len(ids)
    w = np.zeros((m, m))
    for p in probs:
        w[ix[p.from_product_id], ix[p.to_product_id]] += p.probability
    has_out = w.sum(1) > 0
    r = np.full(m, 1.0 / m)
    for _ in range(2000):
        r = 0.15 / m + 0.85 * (w.T @ r + r[~has_out].sum() / m)
    got = {row.product_id: row.rank for row in mining.product_transition_pagerank(spark, d).collect()}
    assert set(got) == set(ids)
    assert max(abs(got[k] - r[ix[k]]) / r[ix[k]] for k in ids) < 1e-3


def test_propensity_beats_chance_on_held_out_pairs(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    data = mining.propensity_features(E.user_product_engagement(track_events(spark, d)))
    split = F.pmod(F.xxhash64("user_id", "product_id"), F.lit(10)) < 7
    model = mining.fit_propensity(data.where(split))
    scored = model.transform(data.where(~split))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.6


def test_recommendations_are_unseen(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    recs = mining.implicit_feedback_recommendations(spark, d)
    week = E.user_product_engagement(track_events(spark, d)).select("user_id", "product_id")
    stored = spark.read.parquet(f"{d}/engagement_totals.parquet").select("user_id", "product_id")
    seen = week.unionByName(stored)
    assert recs.join(seen, ["user_id", "product_id"], "left_semi").count() == 0
    # Every user with ratings gets min(10, unseen items) products, ranked 1..n.
    stored_all = spark.read.parquet(f"{d}/engagement_totals.parquet")
    rated = E.add_counters(stored_all, E.user_product_engagement(track_events(spark, d))).where(
        "product_id <> '' and (impression_count + product_view_count + added_to_cart_count + product_order_count) > 0"
    ).select("user_id", "product_id")
    n_items = rated.select("product_id").distinct().count()
    per_user = {r.user_id: r.n for r in rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.user_id: (r.n, r.m) for r in recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("m")).collect()}
    assert got == {u: (min(10, n_items - n), min(10, n_items - n)) for u, n in per_user.items() if n_items > n}


def test_embeddings_and_segments_cover_inputs(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    vecs = mining.product_embeddings_from_paths(spark, d).collect()
    ids = {s.product_id for r in R.section_visitor_paths(spark, d).collect() for s in r.steps if s.product_id is not None}
    assert {v.product_id for v in vecs} == ids and all(len(v.vector) == 32 for v in vecs)
    seg = mining.visitor_segments(spark, d)
    visitors = track_events(spark, d).select("anonymous_id").distinct().count()
    assert seg.count() == visitors
    assert seg.where("segment < 0 or segment > 4").count() == 0
