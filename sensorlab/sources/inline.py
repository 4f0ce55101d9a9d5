"""Small inline inputs and SQL over named tables.

``source_range`` and ``source_rows`` distribute values that live in the driver
program (a range, a handful of literal records); ``sql_over_view`` runs Spark
SQL over DataFrames registered under the names the query uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def source_range(spark: SparkSession, n: int = 100, name: str = "value") -> DataFrame:
    """The integers ``0 .. n-1`` as one ``bigint`` column, generated on the executors."""
    return spark.range(int(n)).withColumnRenamed("id", name)


def source_rows(spark: SparkSession, rows: Iterable, schema: str | T.StructType) -> DataFrame:
    """A small list of records (tuples) as a DataFrame with the given schema."""
    return spark.createDataFrame(list(rows), schema)


def sql_over_view(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run ``query`` with each keyword's DataFrame registered as a view of that name.

    Views are session-scoped and replaced if they exist, so the same query text can
    be reused over different inputs.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
