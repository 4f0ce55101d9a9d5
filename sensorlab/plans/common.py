"""Small helpers shared by the jobs: landing tables and one-row results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorlab.session import new_location


def land_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as read back.

    Reading back cuts the lineage: later steps start from the written files, and
    a lost executor costs a re-read instead of a recomputation. Without an
    explicit ``path`` the table goes to a fresh folder under the session's
    checkpoint folder. An existing ``path`` is never replaced: the write fails.
    """
    spark = df.sparkSession
    target = path or new_location(spark, "tables", name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def with_result(
    df: DataFrame,
    run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    inputs: list[str],
    name: str,
    kind: T.DataType,
    output: str | None = None,
) -> DataFrame:
    """``df`` with one more column: column ``name`` of what ``run`` makes of the columns ``inputs``.

    It is called ``output`` in the result, by default ``name`` as well.

    ``run`` must yield one batch per batch, with its rows in order. Each result travels with its
    row, so no key is needed: null ids and repeated rows are as good as any.
    """
    columns = df.columns
    places = [columns.index(name) for name in inputs]

    def whole_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = next(run(iter([batch.select(places)])))
            yield pa.RecordBatch.from_arrays([*batch.columns, found.column(name)], [*columns, output or name])

    # Under plain names on the way in, since Spark takes a dot in a name for a field of a struct there.
    return df.toDF(*(f"c{k}" for k in range(len(columns)))).mapInArrow(whole_rows, T.StructType([*df.schema.fields, T.StructField(output or name, kind)]))


def one_row(spark: SparkSession, schema: str | T.StructType, values: tuple) -> DataFrame:
    """A one-row result table of already computed scalars (metrics of a fitted model)."""
    return spark.createDataFrame([values], schema)
