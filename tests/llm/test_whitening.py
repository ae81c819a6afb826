"""Whitened components against a full eigendecomposition."""

import numpy as np
import pytest

from shoptrail.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("spectrum", [
    [5, 4, 3, *[0] * 97], [1] * 100, [3, 3, 3, 2, *np.linspace(1.9, 0, 60)], [2, 1, 0.5], [1e6, 1.2, 1.1, 1.05, *np.linspace(1, 0.5, 96)],
])
def test_components_of_any_spectrum(spectrum):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[0]
    matrix = (axes * np.array(spectrum, dtype=float)) @ axes.T
    values, vectors = whitening.leading_components(lambda q: matrix @ q, len(spectrum), 4)
    want = np.array([v for v in spectrum[:4] if v], dtype=float)
    assert values == pytest.approx(want, rel=1e-9)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * spectrum[0] * len(spectrum)
    assert np.abs(vectors.T @ vectors - np.eye(len(want))).max() < 1e-12


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(2)
    made = rng.normal(size=(400, 50)) * np.linspace(3, 0.5, 50)
    made[300:] = made[7]  # a large group of copies counts once
    odd = [(900, None), (901, []), (902, [float("nan")] * 50), (903, [None] + [1.0] * 49), (904, [float("inf")] * 50), (905, [1.0] * 3)]
    rows = [(i if i != 5 else None, [float(np.float32(x)) for x in v], "clash") for i, v in enumerate(made)] + [(*r, "clash") for r in odd]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    x = np.floor(256 * made.astype(np.float32).astype(float))
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 4 * 400 and set(got["n"]) == {n} and got["vec_id"].isna().sum() == 4
    for component, rows_of in got.dropna().groupby("component"):
        at = rows_of["vec_id"].to_numpy(dtype=int)
        want = (x[at] - sums / n) @ vectors[:, component - 1] / np.sqrt(values[component - 1])
        mine = rows_of["whitened"].to_numpy()
        assert np.abs(mine * np.sign(mine @ want) - want).max() < 1e-9
        assert rows_of["explained"].iloc[0] == pytest.approx(values[component - 1] / values.sum(), rel=1e-12)
        assert (rows_of["deviation"].to_numpy() == ((n * x[at] - sums) ** 2).sum(axis=1)).all()
    assert got["identity_error"].max() < 1e-12


def test_sums_stay_exact_for_huge_entries(spark):
    rows = [(1, [1e12, 0.0], ""), (2, [-1e12, 1.0], ""), (3, [1.0, 2.0], "")]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    # The second direction varies by less than rounding, so it is no component.
    assert len(got) == 3 and [r.deviation for r in got if r.vec_id == 1] == [None]


def test_tables_without_variance_have_no_components(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    for table in (one, one.limit(0), spark.createDataFrame([(1, None, "")], SCHEMA)):
        assert whitening.whiten(table).count() == 0
