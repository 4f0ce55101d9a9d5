"""Readers of the raw sensor tables (Parquet and CSV) with declared schemas."""

from sensorlab.sources.csv import csv_to_parquet, scan_csv, write_csv
from sensorlab.sources.tables import (
    ACCEL_SAMPLES,
    SCHEMAS,
    WASHER_TELEMETRY,
    WEATHER_HOURLY,
    accel_samples,
    read_table,
    scan_parquet,
    table_path,
    washer_telemetry,
    weather_hourly,
)

__all__ = [
    "ACCEL_SAMPLES",
    "SCHEMAS",
    "WASHER_TELEMETRY",
    "WEATHER_HOURLY",
    "accel_samples",
    "csv_to_parquet",
    "read_table",
    "scan_csv",
    "scan_parquet",
    "table_path",
    "washer_telemetry",
    "weather_hourly",
    "write_csv",
]
