"""Clustering variants, movement windows, wind forecasts, forest tuning and machine snapshots."""

from __future__ import annotations

import numpy as np
import pytest

from sensorlab.operators import windows
from sensorlab.plans import activity, telemetry
from sensorlab.sources.tables import accel_samples
from tests.compare import check


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshots_match_reference_sql(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    check(telemetry.telemetry_machine_snapshots(spark, base), base, telemetry.MACHINE_SNAPSHOTS_SQL)


@pytest.mark.parametrize("block_rows", [1, 3, 100])
def test_last_known_values_cross_blocks(spark, block_rows):
    rows = [("a", 1, 5, None), ("a", 2, None, None), ("a", 3, None, "x"), ("a", 4, 6, None), ("a", 9, None, None),
            ("b", 2, None, None), ("b", 3, None, "y"), (None, 1, 8, None), (None, 2, None, None)]
    df = spark.createDataFrame(rows, "key string, ts int, v int, w string")
    got = windows.last_known(df, ["v", "w"], "ts", ["key", "ts"], ["key"], block_rows, 3)
    assert {tuple(r) for r in got.collect()} == {
        ("a", 1, 5, None, 1), ("a", 2, 5, None, 1), ("a", 3, 5, "x", 1), ("a", 4, 6, "x", 3), ("a", 9, 6, "x", 3),
        ("b", 2, None, None, None), ("b", 3, None, "y", 3), (None, 1, 8, None, 1), (None, 2, 8, None, 1),
    }


def test_clustering_variants(spark, sf001):
    got = {r["variant"]: r for r in activity.activity_clustering_comparison(spark, sf001).collect()}
    assert list(got) == ["raw", "normalized", "rescaled", "mixture"]
    n = activity.points(accel_samples(spark, sf001)).count()
    for name, r in got.items():
        assert r["n_points"] == n and 2 <= r["n_clusters"] <= 14
        same = name in ("raw", "mixture")
        assert r["silhouette_raw"] == r["silhouette_fitted"] if same else r["silhouette_raw"] < r["silhouette_fitted"]
    assert got["raw"]["silhouette_raw"] > activity.activity_class_silhouette(spark, sf001).first()["silhouette"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_movement_windows_are_told_by_other_recordings(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    got = activity.activity_window_classifier(spark, base).toPandas()
    rows = accel_samples(spark, base).toPandas().drop_duplicates(["source", "seq"])
    whole = rows.assign(window_no=rows["seq"] // 50).groupby(["source", "class", "window_no"])
    want = whole["x"].agg(["mean", "std"]).join(whole[["y", "z"]].std()).join(whole.size().rename("n")).dropna()
    joined = got.set_index(["source", "class", "window_no"]).join(want, how="outer")
    assert len(joined) == len(got) == len(want)
    assert np.allclose(joined["mean"], joined["mean_x"]) and np.allclose(joined["std"], joined["stddev_x"])
    assert (joined["n"] == joined["n_rows"]).all()
    assert (got.groupby("source")["fold"].nunique() == 1).all()
    for fold, part in got.groupby("fold"):
        assert set(part["predicted"].dropna()) <= set(got[got["fold"] != fold]["class"])
    if scale == "sf0.01":
        assert (got["predicted"] == got["class"]).sum() > got["class"].value_counts().iloc[0]
