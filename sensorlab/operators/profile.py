"""Class profiles: rows per class, their spread, and frequency-ordered label indexes.

All of these are one hash aggregation keyed by the label. Spark combines counts
map-side before the shuffle, so a class holding a large share of the rows costs
no more than any other; everything after the aggregation works on one row per
class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_counts(df: DataFrame, label: str = "class", name: str = "n_rows") -> DataFrame:
    """One row per distinct label value (NULL is its own class) with its row count."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(col).distinct()


def ranked_class_counts(df: DataFrame, label: str = "class") -> DataFrame:
    """Class counts ordered by ascending count, ties by label; ``rank`` is the 1-based position.

    The ranking window runs over the aggregated counts (one row per class), never
    over input rows.
    """
    counts = class_counts(df, label)
    order = Window.orderBy(F.col("n_rows").asc(), F.col(label).asc_nulls_first())
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .orderBy("rank")
    )


def class_imbalance(df: DataFrame, label: str = "class") -> DataFrame:
    """One summary row over the class counts.

    ``stddev_count`` is the sample deviation (NULL for a single class) and
    ``minmaxratio`` is ``max_count / min_count``.
    """
    counts = class_counts(df, label, "cnt")
    return counts.agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.min("cnt").alias("min_count"),
        F.max("cnt").alias("max_count"),
        F.avg("cnt").cast("double").alias("mean_count"),
        F.stddev_samp("cnt").cast("double").alias("stddev_count"),
        F.try_divide(F.max("cnt").cast("double"), F.min("cnt").cast("double")).alias("minmaxratio"),
    )


def minority_size(df: DataFrame, label: str = "class") -> DataFrame:
    """One row with ``m``, the row count of the smallest class."""
    return class_counts(df, label, "cnt").agg(F.min("cnt").alias("m"))


def label_index(df: DataFrame, label: str = "class", index_col: str = "class_index") -> DataFrame:
    """Frequency-ordered label encoding: 0.0 for the most common class, ties by label.

    This is the mapping ``StringIndexer(stringOrderType="frequencyDesc")`` learns.
    """
    counts = class_counts(df, label)
    order = Window.orderBy(F.col("n_rows").desc(), F.col(label).asc())
    return counts.withColumn(index_col, (F.row_number().over(order) - 1).cast("double"))
