"""Pearson correlation matrices as long tables ``(col_a, col_b, corr)``.

All pairs come from one aggregation pass: Spark's population covariance and
variance aggregates use numerically stable running moments and combine
map-side. A constant column has zero variance; the division is a
``try_divide`` so its correlations are NULL instead of an error or NaN. The
diagonal is 1.0 by definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Nine rows for three columns: every ordered pair, including each column with itself."""
    cols = list(cols)
    aggs = []
    for c in cols:
        aggs.append(F.var_pop(F.col(c).cast("double")).alias(f"_v_{c}"))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    for a, b in pairs:
        aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_c_{a}_{b}"))
    moments = df.agg(*aggs)

    def corr(a: str, b: str):
        if a == b:
            return F.lit(1.0)
        x, y = (a, b) if cols.index(a) < cols.index(b) else (b, a)
        denom = F.sqrt(F.col(f"_v_{x}") * F.col(f"_v_{y}"))
        value = F.try_divide(F.col(f"_c_{x}_{y}"), F.when(denom > 0, denom))
        # Rounding noise can push |r| a hair past 1; greatest/least skip NULLs, so guard them.
        return F.when(value.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))

    entries = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr(a, b).cast("double").alias("corr"))
        for a in cols
        for b in cols
    ]
    return moments.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
