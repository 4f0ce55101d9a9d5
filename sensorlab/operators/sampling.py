"""Repeatable sampling, splitting and exact per-class undersampling.

Every row gets a repeatable random number from :mod:`sensorlab.functions.randomness`,
so results depend on the seed and the data, never on partitioning.

Undersampling keeps, per class, the ``m`` rows with the smallest random numbers,
``m`` being the size of the smallest class. Ranking a whole class in one window
would put a class holding a third of the table into one task. Instead the class
is cut by a radix selection on the 53-bit random number: counting rows per
(class, leading bits) gives a small table whose running sums show which bit
prefix holds the m-th row; rows below it are kept outright and only the few rows
sharing the boundary prefix are ranked. Each level is one scan and a map-side
combined aggregation; the per-class cut tables are frozen, counted and broadcast
when small (:func:`sensorlab.operators.joins.small_side`), so the large side is
never shuffled to meet them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlab.functions.randomness import hash_bits, uniform
from sensorlab.operators.joins import small_side


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, keys: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(uniform(seed, keys) < F.lit(float(fraction)))


def split_column(
    df: DataFrame,
    seed: int,
    keys: Sequence[str],
    weights: Sequence[float] = (0.8, 0.2),
    names: Sequence[str] = ("train", "test"),
    col: str = "split",
) -> DataFrame:
    """Add ``col`` naming each row's part of a random split with the given weights."""
    total = float(sum(weights))
    u = uniform(seed, keys)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(col, expr)


def train_test_split(
    df: DataFrame, seed: int, keys: Sequence[str], weights: Sequence[float] = (0.8, 0.2)
) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test parts that together give back every row."""
    marked = split_column(df, seed, keys, weights, ("train", "test"), "_part")
    train = marked.where(F.col("_part") == "train").drop("_part")
    test = marked.where(F.col("_part") == "test").drop("_part")
    return train, test


_DIGIT_BITS = 12
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1


def _boundary(counts: DataFrame, needs: DataFrame, digit: str) -> DataFrame:
    """Per class, the first digit whose running count reaches the need, and what is still needed there.

    ``counts`` has ``(_lab, <digit>, _cnt)``, one row per class and digit value;
    ``needs`` has ``(_c_lab, _need)``. Both are small (classes × 4096 rows at most).
    """
    running = counts.withColumn("_cum", F.sum("_cnt").over(Window.partitionBy("_lab").orderBy(digit)))
    return (
        running.join(needs, F.col("_lab").eqNullSafe(F.col("_c_lab")))
        .where(F.col("_cum") >= F.col("_need"))
        .groupBy("_c_lab")
        .agg(F.min(F.struct(F.col(digit).alias("d"), "_cum", "_cnt", "_need")).alias("_b"))
        .select(
            "_c_lab",
            F.col("_b.d").alias(f"_b{digit}"),
            (F.col("_b._need") - (F.col("_b._cum") - F.col("_b._cnt"))).alias("_need"),
        )
    )


def undersample(
    df: DataFrame,
    label: str,
    seed: int,
    keys: Sequence[str],
    target: int | None = None,
) -> DataFrame:
    """Cut every class to exactly ``target`` rows (default: the smallest class's size).

    Classes are compared as stored; NULL is a class of its own; a class with
    fewer than ``target`` rows keeps them all. The output is a sub-multiset of
    the input: copies of a row are told apart by their position among equals,
    never duplicated.

    Four passes over the input: counts per (class, first 12 hash bits), counts
    per (class, next 12 bits) inside each class's boundary prefix, the rows below
    each class's cut, and the few rows sharing the final 24-bit boundary prefix,
    ranked exactly.
    """
    cols = df.columns
    base = df.select(
        *cols,
        F.col(label).alias("_lab"),
        F.shiftright(hash_bits(seed, keys), 53 - _DIGIT_BITS).alias("_d1"),
        F.shiftright(hash_bits(seed, keys), 53 - 2 * _DIGIT_BITS).bitwiseAND(F.lit(_DIGIT_MASK)).alias("_d2"),
        hash_bits(seed, keys).alias("_h"),
    )
    counts1 = base.groupBy("_lab", "_d1").agg(F.count(F.lit(1)).alias("_cnt"))
    per_class = counts1.groupBy("_lab").agg(F.sum("_cnt").alias("_total"))
    need = per_class.agg(F.min("_total")).scalar() if target is None else F.lit(int(target)).cast("long")
    needs = per_class.select(F.col("_lab").alias("_c_lab"), need.alias("_need"))

    cut1 = small_side(_boundary(counts1, needs, "_d1"))
    in_prefix = base.join(cut1, F.col("_lab").eqNullSafe(F.col("_c_lab")) & (F.col("_d1") == F.col("_b_d1")))
    counts2 = in_prefix.groupBy("_lab", "_d2").agg(F.count(F.lit(1)).alias("_cnt"))
    cut2 = _boundary(counts2, cut1.select("_c_lab", "_need"), "_d2")
    cuts = small_side(
        cut1.select(F.col("_c_lab").alias("_k_lab"), "_b_d1").join(
            cut2.select(F.col("_c_lab").alias("_k2_lab"), "_b_d2", F.col("_need").alias("_k_need")),
            F.col("_k_lab").eqNullSafe(F.col("_k2_lab")),
        )
    )

    marked = base.join(cuts, F.col("_lab").eqNullSafe(F.col("_k_lab")), "left")
    below = (
        F.col("_b_d1").isNull()  # a class smaller than the target keeps every row
        | (F.col("_d1") < F.col("_b_d1"))
        | ((F.col("_d1") == F.col("_b_d1")) & (F.col("_d2") < F.col("_b_d2")))
    )
    direct = marked.where(below).select(*cols)
    at_cut = marked.where((F.col("_d1") == F.col("_b_d1")) & (F.col("_d2") == F.col("_b_d2")))
    ranked = at_cut.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_lab").orderBy("_h", *keys))
    ).where(F.col("_r") <= F.col("_k_need"))
    return direct.unionByName(ranked.select(*cols))
