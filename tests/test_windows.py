"""Block-split rolling windows equal Spark's plain window in every case."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorlab.operators import windows

CH = ["a", "b"]


def _plain(df, order, part):
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(0, 10)
    return df.select(
        "dev", "id", "ts", *[getattr(F, k)(c).over(w).alias(f"{k}_{c}") for c in CH for k in ("min", "max")]
    )


def _data(spark, n, devices, seed=1, nulls=0.3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ts = rnd.randrange(0, n // 3 + 1)  # many tied timestamps
        a = None if rnd.random() < nulls else rnd.randrange(100)
        b = None if rnd.random() < 0.9 else rnd.randrange(100)  # long runs of NULL
        rows.append((f"d{rnd.randrange(devices)}", i, ts, a, b))
    return spark.createDataFrame(rows, "dev string, id long, ts long, a int, b int")


@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("block_rows,ranges", [(100_000, None), (11, 7), (25, 3)])
def test_equals_plain_window(spark, keyed, block_rows, ranges):
    df = _data(spark, 2000, 3 if keyed else 1)
    order = ["dev", "ts", "id"] if keyed else ["ts", "dev", "id"]
    part = ["dev"] if keyed else []
    got = windows.rolling_min_max(df, CH, order, part, 10, block_rows, ranges).select(
        "dev", "id", "ts", *[f"{k}_{c}" for c in CH for k in ("min", "max")]
    )
    want = _plain(df, order, part)
    assert got.count() == df.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_short_series_and_hot_device(spark):
    rows = [("hot", i, i, i % 7, None) for i in range(500)] + [("tiny", i, i, i, i) for i in range(4)]
    df = spark.createDataFrame(rows, "dev string, id long, ts long, a int, b int")
    got = windows.rolling_min_max(df, CH, ["dev", "ts", "id"], ["dev"], 10, block_rows=13, num_ranges=9)
    want = _plain(df, ["dev", "ts", "id"], ["dev"])
    assert got.select(want.columns).exceptAll(want).count() == 0
    tiny = {r["id"]: (r["min_a"], r["max_a"]) for r in got.where("dev = 'tiny'").collect()}
    assert tiny == {0: (0, 3), 1: (1, 3), 2: (2, 3), 3: (3, 3)}


def test_positions_are_complete(spark):
    df = spark.range(1000).select((F.col("id") % 17).alias("g"), F.col("id"))
    pos = windows.sequence_positions(df, ["g", "id"], 5)
    got = sorted(r["_pos"] for r in pos.collect())
    assert got == list(range(1000))
    first = pos.orderBy("_pos").first()
    assert (first["g"], first["id"]) == (0, 0)
