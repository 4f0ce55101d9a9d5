"""Inline sources, SQL over views and the small helper operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from sensorlab.operators import distributions, features, relational
from sensorlab.sources.inline import source_range, source_rows, sql_over_view


def test_range_counts_and_sums(spark):
    nums = source_range(spark, 100)
    assert nums.count() == 100
    assert relational.sum_values(nums, "value").first()[0] == 4950
    assert relational.sum_values(nums, "value", "value > 50 AND value < 75").first()[0] == 1500
    assert relational.sum_values(nums, "value", "value > 1000").first()[0] == 0
    above = relational.filter_callable(nums, lambda v: v > 50, "value")
    assert above.count() == 49


def test_rows_views_and_sql(spark):
    rows = source_rows(spark, [(1, "value1"), (2, "value2")], "id long, value string")
    got = sql_over_view(spark, "SELECT value FROM pairs WHERE id = 2", pairs=rows).first()["value"]
    assert got == "value2"
    assert sql_over_view(spark, "SELECT count(*) AS n FROM pairs", pairs=rows).first()["n"] == 2
    # Nested unaliased derived tables, a named window and a comment, as the workflow's SQL uses.
    q = """
    SELECT * FROM (
      SELECT id, max(id) OVER w AS top -- the largest id in the frame
      FROM pairs WINDOW w AS (ORDER BY id ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING)
    ) WHERE top IS NOT NULL
    """
    assert [r["top"] for r in sql_over_view(spark, q, pairs=rows).orderBy("id").collect()] == [2, 2]


def test_filter_expression_and_dropped_rows(spark):
    df = spark.createDataFrame([(1, "a"), (0, "b"), (2, None)], "v int, s string")
    kept = relational.filter_expression(df, "v <> 0 AND s IS NOT NULL")
    assert kept.count() == 1
    row = relational.dropped_rows(df, kept).first()
    assert (row["rows_in"], row["rows_out"], row["rows_dropped"]) == (3, 1, 2)


@pytest.mark.parametrize("kind", ["long", "timestamp", "timestamp_ntz"])
def test_time_range_bounds(spark, kind):
    base = [(0, 1.0), (10, 2.0), (20, None), (30, 4.0), (40, 5.0)]
    df = spark.createDataFrame(base, "ts long, v double")
    if kind != "long":
        df = df.withColumn("ts", F.timestamp_seconds("ts").cast(kind))
        start, end = dt.datetime(1970, 1, 1, 0, 0, 10), dt.datetime(1970, 1, 1, 0, 0, 30)
        if kind == "timestamp":
            start = start.replace(tzinfo=dt.timezone.utc)
            end = end.replace(tzinfo=dt.timezone.utc)
    else:
        start, end = 10, 30
    got = [r["v"] for r in relational.filter_time_range(df, "ts", start, end, "v").collect()]
    assert got == [4.0]  # start excluded, end included, NULL value dropped


def test_map_callable_and_vectors(spark):
    df = spark.createDataFrame([(1, 2), (3, None)], "a int, b int")
    pairs = relational.map_callable(df, lambda a, b: (a * 2, None if b is None else b + 1), ["a", "b"], "p long, q long")
    assert sorted(tuple(r) for r in pairs.collect()) == [(2, 3), (6, None)]
    single = relational.map_callable(df, lambda a: float(a) / 2, ["a"], "h double")
    assert sorted(r["h"] for r in single.collect()) == [0.5, 1.5]
    money = relational.map_callable(df, lambda a: (Decimal(a) / 4, a), ["a"], "d decimal(10,2), a int")
    assert sorted(tuple(r) for r in money.collect()) == [(Decimal("0.25"), 1), (Decimal("0.75"), 3)]
    vec = spark.createDataFrame([(Vectors.dense([1.0, 2.0, 3.0]),), (Vectors.sparse(3, [1], [5.0]),)], ["v"])
    got = features.vector_elements(vec, "v", ["d1", "d2"]).select("d1", "d2").collect()
    assert [tuple(r) for r in got] == [(1.0, 2.0), (0.0, 5.0)]


def test_rescale_column_moves_last(spark):
    df = spark.createDataFrame([(1, 2, 3)], "x int, y int, z int")
    out = features.rescale_column(df, "x", 10)
    assert out.columns == ["y", "z", "x"] and out.first()["x"] == 10


def test_run_series_and_scatter(spark):
    df = spark.range(5000).select(
        F.col("id").alias("k"),
        (F.col("id") * 3 % 1000).alias("ts"),
        F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id")).alias("v"),
        F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id")).alias("w"),
    )
    run = distributions.run_series(df, "ts", "v", ["k"], 42, 0.1)
    rows = run.collect()
    assert run.columns == ["ts", "k", "v"]
    assert all(r["v"] is not None for r in rows)
    assert [(r["ts"], r["k"]) for r in rows] == sorted((r["ts"], r["k"]) for r in rows)
    assert abs(len(rows) - 400) <= 4 * (4000 * 0.09) ** 0.5 + 1
    pts = distributions.scatter_points(df, ["v", "w"], ["k"], 42, 0.1)
    assert pts.columns == ["k", "v", "w"] and pts.where("v IS NULL OR w IS NULL").count() == 0
