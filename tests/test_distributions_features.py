"""Box plots, histograms, scaling, buckets, one-hot codes and PCA against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from sensorlab.operators import correlation, distributions, features


def test_box_stats_match_numpy(spark):
    rnd = np.random.default_rng(3)
    vals = np.concatenate([rnd.integers(220, 240, 500), [251, 274, 150, 210, 250]]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    row = distributions.box_stats(df, "v").first()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    assert row["n"] == len(vals)
    assert (row["q1"], row["median"], row["q3"]) == (q1, med, q3)
    assert row["whisker_low"] == vals[vals >= lo].min()
    assert row["whisker_high"] == vals[vals <= hi].max()
    assert row["n_outliers"] == int(((vals < lo) | (vals > hi)).sum())
    out = distributions.box_outliers(df, "v").collect()
    assert len(out) == row["n_outliers"]
    assert all((r["side"] == "low") == (r["v"] < lo) for r in out)


def test_box_stats_empty_and_fence_values(spark):
    empty = distributions.box_stats(spark.createDataFrame([(None,)], "v double"), "v").first()
    assert empty["n"] == 0 and empty["n_outliers"] == 0 and empty["q1"] is None
    # 0 and 4 sit exactly on the fences (q1 = 1, q3 = 2, iqr = 1.5 * 1 = 1.5 → -0.5 .. 3.5).
    df = spark.createDataFrame([(v,) for v in [1.0, 1.0, 2.0, 2.0, 3.5, -0.5]], "v double")
    row = distributions.box_stats(df, "v").first()
    assert row["n_outliers"] == 0 and row["whisker_high"] == 3.5


def test_box_stats_approx_ranks(spark):
    vals = list(range(10000))
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    row = distributions.box_stats_approx(df, "v").first()
    for name, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
        assert abs(row[name] - p * len(vals)) <= 0.001 * len(vals) + 1
    assert row["lower_fence"] == row["q1"] - 1.5 * (row["q3"] - row["q1"])


def test_histogram_matches_numpy(spark):
    rnd = np.random.default_rng(5)
    vals = np.concatenate([rnd.integers(60, 80, 300), [100, 200, 200]]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    rows = distributions.histogram(df, "v", 10).orderBy("bin").collect()
    counts, edges = np.histogram(vals, bins=10)
    assert [r["n"] for r in rows] == counts.tolist()
    assert np.allclose([r["lower"] for r in rows], edges[:-1])
    assert np.allclose([r["upper"] for r in rows], edges[1:])
    const = distributions.histogram(spark.createDataFrame([(5.0,), (5.0,)], "v double"), "v", 10)
    got = const.orderBy("bin").collect()
    assert sum(r["n"] for r in got) == 2 and got[0]["lower"] == 4.5 and got[-1]["upper"] == pytest.approx(5.5)
    none = distributions.histogram(spark.createDataFrame([(None,)], "v double"), "v", 10)
    assert none.count() == 0


def test_correlation_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.1, 7.0), (3.0, 5.9, 7.0)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("c", "c")] == 1.0 and got[("a", "c")] is None and got[("c", "b")] is None
    assert got[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1])
    assert got[("a", "b")] == got[("b", "a")]


def test_min_max_scale_and_normalize(spark):
    df = spark.createDataFrame([(0, 5, -2), (10, 5, 2), (5, 5, 0)], "x int, y int, z int")
    rows = features.min_max_scale(df, ["x", "y", "z"]).orderBy("x").collect()
    assert [r["features_minmax"] for r in rows] == [[0.0, 0.5, 0.0], [0.5, 0.5, 0.5], [1.0, 0.5, 1.0]]
    norm = df.select(*[c.alias(n) for c, n in zip(features.l1_normalized(["x", "y", "z"]), "abc")])
    got = sorted(tuple(r) for r in norm.collect())
    assert got[0] == pytest.approx((0.0, 5 / 7, -2 / 7))
    zero = spark.createDataFrame([(0, 0, 0)], "x int, y int, z int")
    assert tuple(zero.select(*features.l1_normalized(["x", "y", "z"])).first()) == (0.0, 0.0, 0.0)


def test_feature_pipeline_zero_vector_and_codes(spark):
    df = spark.createDataFrame(
        [("a", 0, 0, 0), ("a", 1, -1, 2), ("b", 3, 0, 1), ("c", 1, 1, 1), ("c", 2, 2, 2), ("c", 0, 0, 1)],
        "class string, x int, y int, z int",
    )
    table, model = features.feature_table(df, "class", ["x", "y", "z"])
    rows = {(r["class"], r["x"], r["y"], r["z"]): r for r in table.collect()}
    assert rows[("a", 0, 0, 0)]["features_norm"] == [0.0, 0.0, 0.0]
    assert rows[("a", 1, -1, 2)]["features_norm"] == pytest.approx([0.25, -0.25, 0.5])
    assert rows[("c", 1, 1, 1)]["classIndex"] == 0.0 and rows[("c", 1, 1, 1)]["categoryVec"] == [1.0, 0.0]
    assert rows[("a", 0, 0, 0)]["classIndex"] == 1.0 and rows[("a", 0, 0, 0)]["categoryVec"] == [0.0, 1.0]
    assert rows[("b", 3, 0, 1)]["categoryVec"] == [0.0, 0.0]


def test_bucketize_and_one_hot(spark):
    vals = [0.0, 179.9, 180.0, 360.0, -1.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    b = features.bucketize("d", [0.0, 180.0, float("inf")])
    got = [r["b"] for r in df.select(b.alias("b")).collect()]
    assert got == [0.0, 0.0, 1.0, 1.0, None, None, None]
    ohe = df.select(features.one_hot_drop_last(b, 2).alias("o")).collect()
    assert [r["o"] for r in ohe] == [[1.0], [1.0], [0.0], [0.0], None, None, None]


def test_pca_matches_numpy_eigh(spark):
    rnd = np.random.default_rng(11)
    base = rnd.normal(size=(400, 3))
    mix = rnd.normal(size=(3, 5))
    data = base @ mix + rnd.normal(scale=0.1, size=(400, 5)) + 50
    cols = [f"f{i}" for i in range(5)]
    df = spark.createDataFrame([tuple(float(v) for v in row) for row in data], ", ".join(f"{c} double" for c in cols))
    comps = features.principal_components(df, cols, 3)
    cov = np.cov(data, rowvar=False)
    w, v = np.linalg.eigh(cov)
    want = v[:, np.argsort(w)[::-1][:3]]
    for j in range(3):
        col = want[:, j] * np.sign(want[np.argmax(np.abs(want[:, j])), j])
        assert np.allclose(comps[:, j], col, atol=1e-6)
        assert comps[np.argmax(np.abs(comps[:, j])), j] > 0
    scored = features.pca_project(df, cols, 3)
    assert scored.count() == 400
    first = scored.first()
    x = np.array([first[c] for c in cols])
    assert first["pc1"] == pytest.approx(float(x @ comps[:, 0]))
