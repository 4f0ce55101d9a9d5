"""Recording catalogue and outliers, scoring with a saved model, machine states, loadings and cleaning losses."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlab.operators import distributions, profile, relational
from sensorlab.plans import activity, telemetry
from sensorlab.sources.tables import ACCEL_SAMPLES, accel_samples
from sensorlab.streaming import ingest


def samples(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, ACCEL_SAMPLES).write.parquet(f"{folder}/accel_samples.parquet")
    return folder


def test_catalog_of_odd_names(spark):
    good = "acc-20280229-235959-jog-u1-r1.txt"
    odd = ["acc-20270229-000000-jog-u1-r1.txt", "acc-20280229-240000-jog-u1-r1.txt", "acc-20280229-235959-jog-u1-.txt",
           "acc-20280229-235959-jog-u1-r-1.txt", " " + good, good + "\n", "acc-٢0280229-235959-jog-u1-r1.txt", ""]
    rows = [(good, 0, 1, 1, 1, "jog"), (good, 0, 1, 1, 1, "jog"), (good, 1, 1, 1, 1, "Jog"), *((n, 0, 1, 1, 1, "jog") for n in odd)]
    got = {r["source"]: tuple(r)[1:] for r in activity.activity_recording_catalog(spark, samples(spark, rows)).collect()}
    assert got.pop(good) == (dt.datetime(2028, 2, 29, 23, 59, 59), "jog", "u1", 2, False)
    assert got == {name: (None, None, None, 1, None) for name in odd}


def test_catalog_takes_another_function(spark):
    base = samples(spark, [("walk/7", 0, 1, 1, 1, "walk"), ("run/8", 0, 1, 1, 1, "walk")])
    found = activity.activity_recording_catalog(spark, base, lambda name: (None, *name.split("/"))).collect()
    assert {(r["source"], r["person"], r["label_agrees"]) for r in found} == {("walk/7", "7", True), ("run/8", "8", False)}


def test_repeated_files_change_no_outlier(spark, odd):
    rows = accel_samples(spark, odd)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows.union(rows).write.parquet(f"{base}/accel_samples.parquet")
    twice, once = (activity.activity_recording_outliers(spark, d).drop(*activity.MEASURES) for d in (base, odd))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_group_quartiles(spark):
    rng = np.random.default_rng(2)
    values = {"hot": rng.normal(size=3_001), "two": np.array([1.0, 2.0]), "one": np.array([7.0]), "ties": np.ones(50)}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("hot", None), ("none", None)]
    got = distributions.group_quartiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()
    assert {r["g"] for r in got} == set(values)
    for r in got:
        assert (r["q1"], r["q3"]) == pytest.approx(tuple(np.quantile(values[r["g"]], [0.25, 0.75])))


def test_machine_states_follow_from_the_written_table(spark, sf001):
    rows = telemetry.telemetry_machine_states(spark, sf001).toPandas()
    points = telemetry.window_features_pca(spark, sf001).toPandas()
    table = rows.merge(points, on="doc_id", validate="one_to_one")
    assert len(table) == len(points) == len(rows) and set(table.state) == {0, 1}
    scores = table[["pc1", "pc2", "pc3"]].to_numpy()
    means = np.stack([scores[table.state == s].mean(axis=0) for s in (0, 1)])
    distances = np.linalg.norm(scores[:, None] - means, axis=2)
    own = distances[np.arange(len(table)), table.state]
    assert np.allclose(own, table.distance)
    assert (own <= distances.min(axis=1) * (1 + 1e-9)).mean() >= 0.99
    for s in (0, 1):
        q1, q3 = np.quantile(own[table.state == s], [0.25, 0.75])
        clear = np.abs(own - (q3 + 1.5 * (q3 - q1))) > 1e-6 * own
        here = (table.state == s) & clear
        assert (table.is_anomaly[here] == (own[here] > q3 + 1.5 * (q3 - q1))).all()


def test_loadings_explain_the_scores(spark, sf001):
    rows = telemetry.window_feature_loadings(spark, sf001).toPandas()
    loadings = rows.pivot(index="feature", columns="component", values="loading").loc[telemetry.FEATURES].to_numpy()
    assert loadings.shape == (12, 3) and np.allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    features = telemetry.window_feature_rows(spark, sf001).toPandas().set_index("doc_id")
    scores = telemetry.window_features_pca(spark, sf001).toPandas().set_index("doc_id").loc[features.index]
    assert np.allclose(features[telemetry.FEATURES].to_numpy() @ loadings, scores[["pc1", "pc2", "pc3"]])
    values = np.sort(np.linalg.eigvalsh(np.cov(features[telemetry.FEATURES].to_numpy().T)))[::-1]
    assert np.allclose(rows.groupby("component").variance_share.first(), values[:3] / values.sum())


def test_condition_losses_do_not_depend_on_order_except_what_is_left(spark):
    df = spark.createDataFrame([(1, None), (0, "x"), (5, "y"), (None, None), (5, "y")], "a int, b string")
    rules = ["a > 1", "b IS NOT NULL -- kept as text", "b <> 'x,)'"]
    got = {r["rule"]: tuple(r) for r in relational.condition_losses(df, rules).collect()}
    assert [got[r] for r in rules] == [(1, rules[0], 3, 1, 2), (2, rules[1], 2, 0, 2), (3, rules[2], 2, 0, 2)]
    back = {r["rule"]: tuple(r) for r in relational.condition_losses(df, rules[::-1]).collect()}
    assert all(back[r][2:4] == got[r][2:4] for r in rules)
    assert [r["n_left"] for r in relational.condition_losses(df.limit(0), rules).collect()] == [0, 0, 0]


def test_stream_scores_every_point_once_across_a_stop(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A class that only a recording kept back has.
    odd_one = next(f"new-{k}" for k in range(99) if not spark.range(1).select(F.lit(f"new-{k}").alias("source")).select(activity.is_seen()).first()[0])
    rows = accel_samples(spark, odd).union(spark.createDataFrame([(odd_one, 0, 30, 30, 30, "juggle")], ACCEL_SAMPLES))
    rows.write.parquet(f"{folder}/accel_samples.parquet")
    activity.train_recording_classifier(spark, folder, f"{folder}/model", trees=5)
    first = F.pmod(F.xxhash64("source"), F.lit(2)) == 0
    for part in (first, ~first):
        rows.where(part).repartition(2).write.mode("append").parquet(f"{folder}/in")
        scored = ingest.stream_activity_scores(
            spark, f"{folder}/in", f"{folder}/model", f"{folder}/out", f"{folder}/checkpoint", files_per_batch=1
        )
    points = activity.points(rows)
    same = scored.select(*points.columns)
    assert same.exceptAll(points).isEmpty() and points.exceptAll(same).isEmpty()
    assert scored.groupBy("source").agg(F.count_distinct("seen").alias("n")).where("n <> 1").isEmpty()
    assert scored.groupBy("x", "y", "z").agg(F.count_distinct("predicted").alias("n")).where("n <> 1").isEmpty()
    known = {r[0] for r in scored.where("seen").select("class").distinct().collect()}
    assert {r[0] for r in scored.select("predicted").distinct().collect()} <= known and "juggle" not in known
    assert scored.where("class = 'juggle'").count() == 1


def test_minority_size(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "class string")
    assert profile.minority_size(df).first()["m"] == 1


def test_windows_send_every_sample_around_once(spark):
    rows = [("a", i % 60, i % 7, i % 5, i % 3, "jog") for i in range(120)]  # every sample twice
    df = spark.createDataFrame(rows, "source string, seq long, x int, y int, z int, class string")
    found = activity.movement_windows(df)
    assert sorted((r["window_no"], r["n_rows"]) for r in found.collect()) == [(0, 50), (1, 10)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    prepared = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert prepared.count("Exchange") == 1, plan
