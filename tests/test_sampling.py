"""Repeatable sampling, splitting and exact undersampling."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sensorlab.operators import sampling


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bernoulli_is_repeatable_and_partition_independent(spark):
    df = spark.range(20000).withColumn("k", F.col("id") * 7)
    a = sampling.bernoulli_sample(df, 0.1, 42, ["id"])
    b = sampling.bernoulli_sample(df.repartition(13), 0.1, 42, ["id"])
    assert _rows(a) == _rows(b)
    n = a.count()
    assert abs(n - 2000) <= 4 * math.sqrt(20000 * 0.09) + 1
    other = sampling.bernoulli_sample(df, 0.1, 7, ["id"])
    assert _rows(other) != _rows(a)


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(10000)
    marked = sampling.split_column(df, 42, ["id"])
    again = sampling.split_column(df.repartition(5), 42, ["id"])
    assert _rows(marked) == _rows(again)
    counts = {r["split"]: r["count"] for r in marked.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == 10000
    assert abs(counts["test"] - 2000) <= 4 * math.sqrt(0.16 * 10000) + 1
    train, test = sampling.train_test_split(df, 42, ["id"])
    assert train.join(test, "id").count() == 0
    assert train.count() + test.count() == 10000


def test_undersample_exact_per_class(spark):
    # One hot class holding most rows, a NULL class, and repeated copies of rows.
    rows = [("hot", i) for i in range(30000)] + [("mid", i) for i in range(900)]
    rows += [("rare", i) for i in range(300)] + [(None, i) for i in range(450)]
    rows += [("rare", 5)] * 3
    df = spark.createDataFrame(rows, "class string, k long")
    out = sampling.undersample(df, "class", 42, ["class", "k"])
    counts = {r["class"]: r["count"] for r in out.groupBy("class").count().collect()}
    assert counts == {"hot": 303, "mid": 303, "rare": 303, None: 303}
    # A sub-multiset of the input: no row appears more often than it was given.
    given = {tuple(r): c for r, c in [(r[:2], r[2]) for r in df.groupBy("class", "k").count().collect()]}
    for r in out.groupBy("class", "k").count().collect():
        assert r["count"] <= given[(r["class"], r["k"])]
    again = sampling.undersample(df.repartition(7), "class", 42, ["class", "k"])
    assert _rows(out) == _rows(again)


def test_undersample_to_target_keeps_small_classes_whole(spark):
    rows = [("a", i) for i in range(500)] + [("b", i) for i in range(40)]
    df = spark.createDataFrame(rows, "class string, k long")
    out = sampling.undersample(df, "class", 3, ["k"], target=100)
    counts = {r["class"]: r["count"] for r in out.groupBy("class").count().collect()}
    assert counts == {"a": 100, "b": 40}
