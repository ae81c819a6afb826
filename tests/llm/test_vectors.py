"""Embedding operators against brute force on small tables with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import embedding_dedup, multi_index

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 16))
    vectors[200:250] = vectors[0] + rng.normal(scale=0.05, size=(50, 16))
    usual = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(vectors)]
    return usual + [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] + [1.0] * 15, 0), (904, usual[0][1], None)]


def test_links_equal_brute_force(spark, rows):
    good = rows[:300]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2) & ~np.eye(300, dtype=bool)
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i].n_links for i in range(300)] == linked.sum(axis=1).tolist() and linked.any()
    assert all(got[i].kept and got[i].n_links == 0 for i in range(900, 905)) and len(got) == len(rows)


def test_nearest_rows(spark, rows):
    found = multi_index.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    points = {r[0]: np.array(r[1]) for r in rows[:300] + rows[304:]}
    for query in (0, 100, 200):
        order = sorted((float(np.sqrt(((points[query] - p) ** 2).sum())), i) for i, p in points.items() if i != query)[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [i for _, i, _ in mine] == [i for _, i in order] and [s for *_, s in mine] == pytest.approx([s for s, _ in order])
