"""Declared schemas of the three raw sensor tables and their readers.

Jobs never infer a schema: a Parquet, CSV or streaming read is given the table's
declared ``StructType`` so that a drifting file fails loudly instead of silently
changing types, and so that Parquet column pruning and filter pushdown see the
exact columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCEL_SAMPLES = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("z", T.IntegerType()),
        T.StructField("class", T.StringType()),
    ]
)

WASHER_TELEMETRY = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("rev", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("voltage", T.IntegerType()),
        T.StructField("frequency", T.IntegerType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("hardness", T.IntegerType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("flowrate", T.IntegerType()),
        T.StructField("fluidlevel", T.StringType()),
    ]
)

WEATHER_HOURLY = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("report_type", T.StringType()),
        T.StructField("wind_speed", T.StringType()),
        T.StructField("wind_direction", T.StringType()),
        T.StructField("station_pressure", T.StringType()),
        T.StructField("precip", T.StringType()),
        T.StructField("relative_humidity", T.StringType()),
        T.StructField("dry_bulb_temp_c", T.StringType()),
        T.StructField("pressure_tendency", T.IntegerType()),
        T.StructField("sky_conditions", T.StringType()),
        T.StructField("remarks", T.StringType()),
    ]
)

WASHER_DELETIONS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("rev", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "accel_samples": ACCEL_SAMPLES,
    "washer_telemetry": WASHER_TELEMETRY,
    "washer_deletions": WASHER_DELETIONS,
    "weather_hourly": WEATHER_HOURLY,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder holding one Parquet file or folder per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the raw sensor tables with its declared schema."""
    return scan_parquet(spark, table_path(base_dir, name), SCHEMAS[name])


def accel_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "accel_samples")


def washer_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "washer_telemetry")


def washer_deletions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "washer_deletions")


def weather_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_hourly")
