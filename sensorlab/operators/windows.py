"""Forward-looking rolling minima and maxima over row frames, without a hot task.

A frame of "this reading and the next ``following`` readings" is a plain Spark
window, ``rowsBetween(0, following)``. Left to itself Spark shuffles all rows of
one partition key into one task, and with no key it moves the whole table into a
single task. Both break at scale: one machine may carry a third of all readings.

This module splits every series into blocks of consecutive rows instead:

1. ``repartitionByRange`` on the full ordering (series key, time, tie-breaker)
   samples the data and cuts it into balanced, contiguous ranges; a hot series is
   spread over many ranges.
2. Inside each sorted range a row's index plus the range's starting offset (a
   running sum over the per-range counts, one row per range) is its global
   position.
3. Positions are cut into blocks of ``B`` rows. The first ``following`` rows of
   each block are also copied to the block before it, so every frame lies inside
   one block.
4. The window runs per (series key, block); copies are dropped afterwards.

Rows of different series never share a window partition, so frames stop at the
end of their series exactly as a per-key window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlab.session import checkpoint_root

_LOCAL_BITS = 33


def sequence_positions(df: DataFrame, order_by: Sequence[str], num_ranges: int | None = None) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row in the total order ``order_by``.

    ``order_by`` must identify rows uniquely, otherwise tied rows get an arbitrary
    (but complete and gap-free) order. Only one row per range reaches the running
    sum, so nothing but the sort touches all rows.

    Range boundaries come from sampling, and a sample of shuffled input can differ
    between two evaluations. The sorted, numbered rows are therefore written once
    as a reliable checkpoint (in the session's checkpoint folder) and both the
    per-range counts and the rows are read from it: they always agree, and a lost
    executor re-reads the checkpoint instead of re-sampling.
    """
    spark = df.sparkSession
    n = int(num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    checkpoint_root(spark)
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_rng", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    starts = (
        ordered.groupBy("_rng")
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn(
            "_start",
            F.coalesce(
                F.sum("_cnt").over(Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_rng", "_start")
    )
    # At most ``n`` rows, one per range: safe to broadcast.
    return (
        ordered.join(F.broadcast(starts), "_rng")
        .withColumn("_pos", F.col("_start") + F.col("_local"))
        .drop("_mid", "_rng", "_local", "_start")
    )


def rolling_frames(
    df: DataFrame,
    aggregates: dict[str, Column],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    following: int = 10,
    block_rows: int = 100_000,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add each named aggregate over the frame ``[current row, current + following]``.

    ``aggregates`` maps output names to aggregate expressions such as
    ``F.min("voltage")``. Frames look forward, shrink at the end of a series and
    never cross series of ``partition_by``. ``order_by`` must put the series key
    first when one is given and must identify rows uniquely. A window task holds
    at most ``block_rows + following`` rows whatever the data's skew.
    """
    positioned = sequence_positions(df, order_by, num_ranges)
    size = F.lit(max(int(block_rows), following + 1)).cast("long")
    block = F.floor(F.col("_pos") / size).cast("long")
    head = (F.col("_pos") % size) < F.lit(following)
    with_blocks = positioned.withColumn("_blk", block).withColumn(
        "_copy",
        F.explode(
            F.when(head & (F.col("_blk") > 0), F.array(F.lit(False), F.lit(True))).otherwise(
                F.array(F.lit(False))
            )
        ),
    )
    with_blocks = with_blocks.withColumn(
        "_blk", F.when(F.col("_copy"), F.col("_blk") - 1).otherwise(F.col("_blk"))
    )
    frame = (
        Window.partitionBy(*partition_by, "_blk")
        .orderBy("_pos")
        .rowsBetween(Window.currentRow, following)
    )
    out = with_blocks.select(
        "*", *[expr.over(frame).alias(name) for name, expr in aggregates.items()]
    )
    return out.where(~F.col("_copy")).drop("_copy", "_blk", "_pos")


def min_max_aggregates(channels: Sequence[str]) -> dict[str, Column]:
    """``min_<c>`` and ``max_<c>`` for each channel, in channel order (min before max)."""
    aggs: dict[str, Column] = {}
    for c in channels:
        aggs[f"min_{c}"] = F.min(c)
        aggs[f"max_{c}"] = F.max(c)
    return aggs


def rolling_min_max(
    df: DataFrame,
    channels: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    following: int = 10,
    block_rows: int = 100_000,
    num_ranges: int | None = None,
) -> DataFrame:
    """Forward rolling ``min_<c>`` / ``max_<c>`` of each channel; NULL readings are skipped."""
    return rolling_frames(
        df, min_max_aggregates(channels), order_by, partition_by, following, block_rows, num_ranges
    )


def last_known(
    df: DataFrame,
    cols: Sequence[str],
    time: str,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    block_rows: int = 100_000,
    num_ranges: int | None = None,
) -> DataFrame:
    """Replace each of ``cols`` by its last non-null value up to and including the row, per series.

    Adds ``oldest_<time>``, the least ``time`` among the rows that the values come from, null if
    there are none. ``order_by`` must put the series key first and identify rows uniquely. A long
    series is worked on in blocks of ``block_rows``: what a block starts with comes from the last
    values of the blocks before it, one row per block, so no task holds a whole series.
    """
    size = F.lit(max(int(block_rows), 1)).cast("long")
    seen = [F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("value"), F.col(time).alias("at"))).alias(f"_{c}") for c in cols]
    placed = sequence_positions(df, order_by, num_ranges).select(
        "*", F.floor(F.col("_pos") / size).cast("long").alias("_blk"), *seen
    )
    ends = placed.groupBy(*partition_by, "_blk").agg(
        *[F.max_by(f"_{c}", F.when(F.col(c).isNotNull(), F.col("_pos"))).alias(f"_{c}") for c in cols]
    )
    before = Window.partitionBy(*partition_by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(partition_by)],
        F.col("_blk").alias("_start_blk"),
        *[F.last(f"_{c}", ignorenulls=True).over(before).alias(f"_start_{c}") for c in cols],
    )
    same = F.col("_blk") == F.col("_start_blk")
    for i, k in enumerate(partition_by):
        same &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    here = Window.partitionBy(*partition_by, "_blk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = placed.join(starts, same).select(
        *[c for c in df.columns if c not in cols],
        *[F.coalesce(F.last(f"_{c}", ignorenulls=True).over(here), F.col(f"_start_{c}")).alias(f"_{c}") for c in cols],
    )
    times = F.array_min(F.array(*[F.col(f"_{c}.at") for c in cols])).alias(f"oldest_{time}")
    return known.select(*[F.col(f"_{c}.value").alias(c) if c in cols else F.col(c) for c in df.columns], times)
