"""Filters, projections, totals, ordering and previews.

Each is a thin, declarative DataFrame expression so that Catalyst can push the
predicates into the Parquet scan and prune unread columns. Comparisons keep the
raw column on one side and a literal of the same type on the other, which is
what lets the scan skip row groups by their statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlab.sources.inline import sql_over_view


def filter_equals(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Rows whose column equals ``value`` exactly; quotes in ``value`` are plain text."""
    return df.where(F.col(col) == F.lit(value))


def filter_open_range(df: DataFrame, col: str, lo: Any = None, hi: Any = None) -> DataFrame:
    """Rows with ``lo < col < hi`` (both bounds excluded; a missing bound is open)."""
    out = df
    if lo is not None:
        out = out.where(F.col(col) > F.lit(lo))
    if hi is not None:
        out = out.where(F.col(col) < F.lit(hi))
    return out


def all_not_null(cols: Sequence[str]) -> Column:
    """True when every listed column is non-NULL (NaN counts as a value)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    return df.where(all_not_null(cols))


def filter_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows satisfying a SQL predicate text such as ``"a <> 0 AND b IS NOT NULL"``."""
    return df.where(F.expr(predicate))


def filter_time_range(df: DataFrame, ts: str, start: Any, end: Any, value: str | None = None) -> DataFrame:
    """Rows with ``start < ts <= end`` (and a non-NULL ``value``), in time order.

    ``start`` and ``end`` are compared with the raw column, so the range reaches
    the Parquet scan; they may be literals of the column's type or columns (such
    as scalar subqueries).
    """
    lo = start if isinstance(start, Column) else F.lit(start)
    hi = end if isinstance(end, Column) else F.lit(end)
    out = df.where((F.col(ts) > lo) & (F.col(ts) <= hi))
    if value is not None:
        out = out.where(F.col(value).isNotNull())
    return out.orderBy(ts)


def count_and_sum(df: DataFrame, col: str, count_name: str = "n_rows", sum_name: str | None = None) -> DataFrame:
    """One row: the row count and the sum of ``col`` (0, not NULL, over no rows)."""
    sum_name = sum_name or f"sum_{col}"
    return df.agg(
        F.count(F.lit(1)).alias(count_name),
        F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias(sum_name),
    )


def sum_values(df: DataFrame, col: str, where: str | Column | None = None) -> DataFrame:
    """One row: the sum of ``col`` over all rows or those matching ``where`` (0 over none)."""
    kept = df if where is None else df.where(where)
    return kept.agg(F.coalesce(F.sum(col), F.lit(0)).alias(f"sum_{col}"))


def dropped_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row with the row counts before and after a step and how many it removed."""
    b = before.agg(F.count(F.lit(1))).scalar()
    a = after.agg(F.count(F.lit(1))).scalar()
    return before.sparkSession.range(1).select(
        b.alias("rows_in"), a.alias("rows_out"), (b - a).alias("rows_dropped")
    )


def time_extent(df: DataFrame, ts: str = "ts") -> DataFrame:
    """One row: earliest and latest ``ts`` and the row count."""
    return df.agg(
        F.min(ts).alias(f"min_{ts}"),
        F.max(ts).alias(f"max_{ts}"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def sort_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A global ascending order on ``cols`` (range-partitioned sort, no single task)."""
    return df.orderBy(*[F.col(c).asc() for c in cols])


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order.

    Planned as a per-partition top-n followed by a merge of at most
    ``n * partitions`` rows, so the full input is never sorted.
    """
    return df.orderBy(*[F.col(c).asc() for c in order_by]).limit(int(n))


def map_callable(
    df: DataFrame, fn: Callable[..., Any], cols: Sequence[str], schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Map each row's ``cols`` through a Python function returning a value or a tuple.

    ``schema`` is the DDL of the result (``"a double"`` or ``"a double, b string"``);
    a tuple result becomes one column per field, and None gives nulls. The columns ``keep``
    stay in front. The function runs in Arrow-batched Python workers.
    """
    fields = T.StructType.fromDDL(schema)
    if len(fields) == 1:
        mapper = F.udf(fn, fields[0].dataType, useArrow=True)
        return df.select(*keep, mapper(*[F.col(c) for c in cols]).alias(fields[0].name))

    def record(*values: Any) -> tuple | None:
        found = fn(*values)
        return None if found is None else tuple(found)

    mapper = F.udf(record, fields, useArrow=True)
    return df.select(*keep, mapper(*[F.col(c) for c in cols]).alias("_m")).select(*keep, "_m.*")


def filter_callable(df: DataFrame, fn: Callable[[Any], bool], col: str) -> DataFrame:
    """Keep rows for which the Python predicate ``fn(value)`` is true.

    The predicate runs in Arrow-batched Python workers; a NULL arrives as ``None``
    and a ``None`` result drops the row. Prefer a column expression when one can
    state the predicate: it stays inside the JVM and reaches the Parquet scan.
    """
    predicate = F.udf(lambda v: bool(fn(v)), "boolean", useArrow=True)
    return df.where(predicate(F.col(col)))


def condition_losses(df: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """What each of several SQL conditions costs: ``rule_no, rule, n_failed, n_failed_only, n_left``.

    A row passes a condition only if it is true; null fails. ``n_failed_only`` counts the rows that
    fail this condition alone, ``n_left`` those that pass it and all before it. Rows are
    counted per combination of failures in one scan, and the rest works on these counts.
    """
    failures = ", ".join(f"NOT coalesce(({condition}\n), false)" for condition in conditions)
    counts = sql_over_view(
        df.sparkSession, f"SELECT array({failures}) AS failed, count(*) AS n FROM rows_to_test GROUP BY 1", rows_to_test=df
    )
    rules = df.sparkSession.createDataFrame(list(enumerate(conditions, 1)), "rule_no int, rule string")
    tried = counts.select("n", "failed", F.posexplode("failed").alias("k", "fails"))
    alone = F.size(F.filter("failed", lambda f: f)) == 1
    passed = ~F.exists(F.slice("failed", 1, F.col("k") + 1), lambda f: f)
    totals = tried.groupBy((F.col("k") + 1).alias("rule_no")).agg(
        F.sum(F.when(F.col("fails"), F.col("n"))).alias("n_failed"),
        F.sum(F.when(F.col("fails") & alone, F.col("n"))).alias("n_failed_only"),
        F.sum(F.when(passed, F.col("n"))).alias("n_left"),
    )
    return rules.join(totals, "rule_no", "left").na.fill(0, ["n_failed", "n_failed_only", "n_left"])
