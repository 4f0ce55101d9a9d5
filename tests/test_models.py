"""Clustering, silhouettes and supervised models on planted structure."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlab.operators import clustering


def _blobs(spark, n=300, seed=2):
    rnd = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [40, 0, 10], [0, 40, 30]])
    rows = []
    for i in range(n):
        c = i % 3
        p = centres[c] + rnd.normal(scale=2.0, size=3)
        rows.append((i, f"g{c}", *[float(v) for v in p]))
    return spark.createDataFrame(rows, "id long, label string, x double, y double, z double")


def test_kmeans_recovers_blobs_and_assigns_nearest(spark):
    df = _blobs(spark).unionByName(_blobs(spark))  # every point twice: weighted fit on distinct points
    scored, model = clustering.kmeans_assign(df, ["x", "y", "z"], k=3, seed=1)
    pairs = scored.groupBy("label").agg(F.count_distinct("cluster").alias("k")).collect()
    assert all(r["k"] == 1 for r in pairs)
    centres = np.array(model.clusterCenters())
    for r in scored.collect():
        d = ((centres - np.array([r["x"], r["y"], r["z"]])) ** 2).sum(axis=1)
        assert int(np.argmin(d)) == r["cluster"]


def _brute_silhouette(points, labels):
    points = np.asarray(points)
    labels = np.asarray(labels)
    scores = []
    for i, p in enumerate(points):
        d = ((points - p) ** 2).sum(axis=1)
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[labels == c].mean() for c in set(labels) if c != labels[i])
        m = max(a, b)
        scores.append(0.0 if m == 0 else (b - a) / m)
    return float(np.mean(scores))


def test_kmeans_is_the_same_on_any_layout(spark):
    rows = [(i, i % 61, i * 7 % 53, i * 13 % 47) for i in range(15_000)]
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (3, 32):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = spark.createDataFrame(rows, "id int, x int, y int, z int").repartition(parts)
            scored, _ = clustering.kmeans_assign(df, ["x", "y", "z"], k=5, seed=1)
            found.append({r["id"]: r["cluster"] for r in scored.collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_silhouette_matches_brute_force(spark):
    rows = [(0.0, 0.0, 0.0, 0.0), (1.0, 0.0, 0.0, 0.0), (0.0, 1.0, 0.0, 0.0), (5.0, 5.0, 0.0, 1.0),
            (6.0, 5.0, 0.0, 1.0), (9.0, 9.0, 9.0, 2.0), (1.0, 0.0, 0.0, 0.0)]  # a copy; cluster 2 is a singleton
    df = spark.createDataFrame(rows, "x double, y double, z double, c double")
    got = clustering.silhouette(df, ["x", "y", "z"], "c")
    want = _brute_silhouette([r[:3] for r in rows], [r[3] for r in rows])
    assert got == pytest.approx(want, rel=1e-9)
    weighted = clustering.point_weights(df, ["x", "y", "z"], ["c"])
    assert weighted.count() == 6
    assert clustering.silhouette(weighted, ["x", "y", "z"], "c", clustering.WEIGHT) == pytest.approx(want, rel=1e-9)
    one = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (1.0, 1.0, 1.0, 0.0)], "x double, y double, z double, c double")
    assert clustering.silhouette(one, ["x", "y", "z"], "c") is None


def test_silhouette_agrees_with_spark_evaluator(spark):
    from pyspark.ml.evaluation import ClusteringEvaluator

    df = _blobs(spark, 200).withColumn("c", F.substring("label", 2, 1).cast("double"))
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="c", distanceMeasure="squaredEuclidean")
    want = evaluator.evaluate(clustering.assemble(df, ["x", "y", "z"]))
    assert clustering.silhouette(df, ["x", "y", "z"], "c") == pytest.approx(want, rel=1e-9)


def test_clustering_cost_formula(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0), (2.0, 0.0, 0), (10.0, 10.0, 1)], "x double, y double, cluster int")
    assert clustering.clustering_cost(df, ["x", "y"]).first()["cost"] == pytest.approx(2.0)
    score, cost = clustering.silhouette_and_cost(df, ["x", "y"])
    assert cost == pytest.approx(2.0) and score == pytest.approx(clustering.silhouette(df, ["x", "y"]))


def test_gaussian_mixture_probabilities(spark):
    out = clustering.gaussian_mixture(_blobs(spark), ["x", "y", "z"], k=3, seed=1)
    for r in out.collect():
        p = r["probability"]
        assert len(p) == 3 and min(p) >= 0 and abs(sum(p) - 1) < 1e-6
        assert r["cluster"] == int(np.argmax(p))


def test_mixture_returns_equal_points_side_by_side(spark):
    df = spark.range(400).selectExpr("cast(id % 5 as double) AS x", "cast(id % 3 as double) AS y").coalesce(1)
    found = [(r["x"], r["y"]) for r in clustering.gaussian_mixture(df, ["x", "y"], k=2, max_iter=2).collect()]
    assert len(found) == 400 and found == sorted(found)
