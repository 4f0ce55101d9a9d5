"""Filters, totals, class profiles and label indexes on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlab.operators import profile, relational


def test_count_sum_and_open_range(spark):
    nums = spark.range(100).select(F.col("id").cast("int").alias("v"))
    total = relational.count_and_sum(nums, "v").first()
    assert (total["n_rows"], total["sum_v"]) == (100, 4950)
    kept = relational.filter_open_range(nums, "v", 50, 75)
    row = relational.count_and_sum(kept, "v").first()
    assert (row["n_rows"], row["sum_v"]) == (24, 1500)
    above = relational.filter_open_range(nums, "v", lo=50)
    assert above.count() == 49


def test_empty_sum_is_zero(spark):
    empty = spark.createDataFrame([], "v int")
    row = relational.count_and_sum(empty, "v").first()
    assert (row["n_rows"], row["sum_v"]) == (0, 0)


def test_filter_equals_matches_quotes_literally(spark):
    df = spark.createDataFrame([("it's",), ("its",), (None,), ("it's ",)], "c string")
    assert relational.filter_equals(df, "c", "it's").count() == 1


def test_filter_callable_sees_none(spark):
    df = spark.createDataFrame([(4,), (51,), (None,), (50,)], "x int")
    seen_none = relational.filter_callable(df, lambda v: v is None, "x")
    assert seen_none.count() == 1
    big = relational.filter_callable(df, lambda v: v is not None and v > 50, "x")
    assert [r.x for r in big.collect()] == [51]


def test_first_rows_and_lookup(spark):
    df = spark.createDataFrame([(1, "value1"), (2, "value2")], "id long, value string")
    assert relational.filter_equals(df, "id", 2).first()["value"] == "value2"
    assert [r.id for r in relational.first_rows(df, 1, ["id"]).collect()] == [1]


def test_class_imbalance_edges(spark):
    df = spark.createDataFrame(
        [("a",), ("a",), ("b",), (None,), (None,), (None,), ("q'x",)], "class string"
    )
    row = profile.class_imbalance(df).first()
    assert row["n_classes"] == 4
    assert (row["min_count"], row["max_count"]) == (1, 3)
    assert row["mean_count"] == 7 / 4
    assert abs(row["minmaxratio"] - 3.0) < 1e-12
    one = profile.class_imbalance(spark.createDataFrame([("a",), ("a",)], "class string")).first()
    assert one["stddev_count"] is None and one["minmaxratio"] == 1.0
    empty = profile.class_imbalance(spark.createDataFrame([], "class string")).first()
    assert empty["n_classes"] == 0 and empty["minmaxratio"] is None


def test_ranked_counts_break_ties_by_class(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("B",)], "class string")
    rows = profile.ranked_class_counts(df).collect()
    assert [(r["class"], r["n_rows"], r["rank"]) for r in rows] == [
        ("B", 1, 1),
        ("a", 1, 2),
        ("b", 1, 3),
        ("c", 2, 4),
    ]


def test_label_index_by_descending_frequency(spark):
    df = spark.createDataFrame([("z",), ("z",), ("y",), ("x",)], "class string")
    got = {r["class"]: r["class_index"] for r in profile.label_index(df).collect()}
    assert got == {"z": 0.0, "x": 1.0, "y": 2.0}
