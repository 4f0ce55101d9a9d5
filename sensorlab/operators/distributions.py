"""Box-plot statistics, outliers and histograms computed in Spark.

Chart libraries summarise a collected sample on one machine. Here the numbers
come from aggregations over the whole column, and the chart receives a handful
of rows. The column is first reduced to a table of distinct values and their
counts (:func:`value_counts`), which is small for sensor readings; quantiles,
whiskers, outlier counts and bins are computed from it, and the one-row results
reach later steps as scalar subqueries (constants, no join).

Exact quartiles need every distinct value; for continuous high-cardinality
columns use :func:`box_stats_approx`, whose sketch has a fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.functions.randomness import uniform
from sensorlab.operators.windows import sequence_positions
from sensorlab.session import checkpoint_root


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """``(v, w)``: each distinct non-NULL value of ``col`` as a double with its count.

    One map-side combined aggregation; the result has one row per distinct value
    (a few hundred for sensor readings however large the table) and is written
    once as a reliable checkpoint, so every statistic after it reads that small
    table instead of the input.
    """
    checkpoint_root(df.sparkSession)
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("w"))
        .checkpoint(eager=True)
    )


def box_stats_from_counts(counts: DataFrame, whis: float = 1.5) -> DataFrame:
    """Box-plot statistics from a ``(v, w)`` value-count table (see :func:`value_counts`)."""
    v, w = F.col("v"), F.col("w")
    quart = counts.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("n"),
        (F.sum(v * w) / F.sum(w)).alias("mean"),
        F.percentile(v, F.lit(0.25), w).alias("q1"),
        F.percentile(v, F.lit(0.5), w).alias("median"),
        F.percentile(v, F.lit(0.75), w).alias("q3"),
    )
    fenced = (
        quart.withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower_fence", F.col("q1") - F.lit(whis) * F.col("iqr"))
        .withColumn("upper_fence", F.col("q3") + F.lit(whis) * F.col("iqr"))
    )
    fences = fenced.select(F.struct("lower_fence", "upper_fence").alias("f")).scalar()
    lo, hi = fences["lower_fence"], fences["upper_fence"]
    tails = counts.agg(
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), w)), F.lit(0)).cast("bigint").alias("n_outliers"),
    ).select(F.struct("*").alias("t")).scalar()
    return fenced.select(
        "n",
        "mean",
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        tails["whisker_low"].alias("whisker_low"),
        tails["whisker_high"].alias("whisker_high"),
        tails["n_outliers"].alias("n_outliers"),
    )


def box_stats(df: DataFrame, col: str, whis: float = 1.5) -> DataFrame:
    """One row of box-plot statistics over the non-NULL values of ``col``.

    Quantiles are linearly interpolated at position ``p * (n - 1)``. Whiskers are
    the furthest values inside the fences; ``n_outliers`` counts values strictly
    outside them. Over no values, everything but ``n`` is NULL and
    ``n_outliers`` is 0. The input is read once, into :func:`value_counts`.
    """
    return box_stats_from_counts(value_counts(df, col), whis)


def box_outliers(df: DataFrame, col: str, whis: float = 1.5, stats: DataFrame | None = None) -> DataFrame:
    """Rows whose ``col`` lies strictly outside the box-plot fences, with ``side`` low/high."""
    stats = stats if stats is not None else box_stats(df, col, whis)
    fences = stats.select(F.struct("lower_fence", "upper_fence").alias("f")).scalar()
    lo, hi = fences["lower_fence"], fences["upper_fence"]
    v = F.col(col).cast("double")
    return df.where((v < lo) | (v > hi)).withColumn(
        "side", F.when(v < lo, F.lit("low")).otherwise(F.lit("high"))
    )


def box_stats_approx(df: DataFrame, col: str, whis: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and fences with a fixed-size sketch.

    Each quartile is an input value whose rank is within ``n / accuracy`` of the
    exact one; fences follow from the returned quartiles.
    """
    v = F.col(col).cast("double")
    q = df.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).select(
        "*",
        (F.col("q1") - F.lit(whis) * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + F.lit(whis) * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the least to the greatest value.

    Bins are left-closed; the last also holds the maximum. A constant column is
    widened by 0.5 on each side. Empty bins appear with ``n = 0``; with no values
    there are no rows. The input is read once, into :func:`value_counts`.
    """
    spark = df.sparkSession
    counts = value_counts(df, col)
    v = F.col("v")
    ext = counts.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.sum("w").alias("n")).select(
        F.struct(
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        ).alias("e")
    ).scalar()
    lo, hi, n = ext["lo"], ext["hi"], ext["n"]
    width = (hi - lo) / F.lit(float(bins))
    b = F.least(F.floor((v - lo) / width).cast("int"), F.lit(bins - 1))
    per_bin = counts.groupBy(b.alias("bin")).agg(F.sum("w").alias("n"))
    # The bin frame has exactly ``bins`` rows, fixed by the caller.
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin")).where(n > 0)
    return (
        frame.join(F.broadcast(per_bin), "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("lower"),
            (lo + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def run_series(df: DataFrame, ts: str, value: str, key: Sequence[str], seed: int, fraction: float = 0.1) -> DataFrame:
    """A repeatable random share of the non-NULL ``(ts, value)`` points, in time order."""
    kept = df.where(F.col(value).isNotNull()).where(uniform(seed, key) < F.lit(float(fraction)))
    return kept.select(ts, *[k for k in key if k != ts], value).orderBy(ts, *[k for k in key if k != ts])


def scatter_points(df: DataFrame, cols: Sequence[str], key: Sequence[str], seed: int, fraction: float = 0.1) -> DataFrame:
    """A repeatable random share of the rows whose ``cols`` are all present; all axes in one row."""
    complete = df
    for c in cols:
        complete = complete.where(F.col(c).isNotNull())
    kept = complete.where(uniform(seed, key) < F.lit(float(fraction)))
    return kept.select(*key, *cols)


def group_quartiles(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``q1`` and ``q3`` of the non-null values of every group, linearly interpolated at ``p * (n - 1)``.

    All values are sorted over all tasks and looked up by position, so neither a group that holds
    most rows nor one with only distinct values has to fit in one task. Groups with a null
    among their columns have no quartiles.
    """
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    placed = sequence_positions(rows, [*groups, "_v"])
    extent = placed.groupBy(*groups).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    at = F.col("_pos") - F.col("_first")

    def part_of_quartile(p: float):
        exact = F.lit(p) * (F.col("_n") - 1)
        share = exact - F.floor(exact)
        return F.when(at == F.floor(exact), F.lit(1.0) - share).when(at == F.floor(exact) + 1, share) * F.col("_v")

    wanted = placed.join(extent, list(groups)).select(
        *groups, part_of_quartile(0.25).alias("q1"), part_of_quartile(0.75).alias("q3")
    )
    return wanted.where("q1 IS NOT NULL OR q3 IS NOT NULL").groupBy(*groups).agg(F.sum("q1").alias("q1"), F.sum("q3").alias("q3"))
