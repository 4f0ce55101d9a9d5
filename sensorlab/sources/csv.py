"""CSV text exports: read with a header line and a declared schema, land as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by writer and reader so that a round trip keeps every value:
# white space inside values survives, an empty field is NULL and an empty string
# stays a quoted empty string.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}


# The reader maps both an unquoted empty field and a quoted "" to its null value.
# Quoted empty strings are read as this marker first and turned back into "".
_EMPTY_MARK = "\u0000empty\u0000"


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV files that start with a header line, typed by ``schema``.

    Column names are checked against the header (``enforceSchema=false``), so a file
    whose columns moved is rejected rather than mis-typed. The header line itself is
    never returned as data. An empty field is NULL; a quoted empty field is "".

    Quoted values may hold line breaks, so each file is read by one task. Where no value does,
    ``multi_line=False`` lets Spark split large files; a value with a line break then fails the read.
    """
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", multi_line)
        .option("enforceSchema", "false")
        .option("emptyValue", _EMPTY_MARK)
        .schema(schema)
        .csv(path)
    )
    fixes = {
        f.name: F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return raw.withColumns(fixes) if fixes else raw


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line, in the format ``scan_csv`` reads back."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "multiLine")}
    opts["ignoreLeadingWhiteSpace"] = "false"
    opts["ignoreTrailingWhiteSpace"] = "false"
    df.write.mode("errorifexists").options(**opts).csv(path)


def csv_to_parquet(
    spark: SparkSession, csv_path: str, schema: T.StructType, out_path: str, multi_line: bool = True
) -> DataFrame:
    """Load CSV with ``schema`` and land it as a Parquet table; returns the landed table."""
    scan_csv(spark, csv_path, schema, multi_line).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(schema).parquet(out_path)
