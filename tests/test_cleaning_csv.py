"""Text-to-number cleaning and the CSV round trip."""

from __future__ import annotations

import tempfile
from pyspark.sql import types as T
from sensorlab.sources import csv as csvsrc
from sensorlab.sources.tables import WEATHER_HOURLY


def _report(**kw):
    base = dict(
        station="S", station_name="N", elevation=1.0, latitude=0.0, longitude=0.0, date=None,
        report_type="FM-15", wind_speed="5", wind_direction="180", station_pressure="29.9",
        precip="0.00", relative_humidity="50", dry_bulb_temp_c="1.0", pressure_tendency=1,
        sky_conditions=None, remarks=None,
    )
    base.update(kw)
    return tuple(base[f.name] for f in WEATHER_HOURLY.fields)


def test_csv_round_trip_keeps_values(spark):
    # Made-up reports for the test, with awkward text: quotes, commas, new lines, padding.
    rows = [
        _report(station_name='A "quoted", name\nwith a new line', report_type="SOD  ", remarks="  padded  "),
        _report(sky_conditions="", remarks=None, wind_speed=" 13 "),
        _report(),
        _report(),
    ]
    df = spark.createDataFrame(rows, WEATHER_HOURLY)
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    csvsrc.write_csv(df, f"{d}/csv")
    header = open(next(__import__("glob").iglob(f"{d}/csv/part-*.csv"))).readline().strip()
    assert header.split(",")[:3] == ["station", "station_name", "elevation"]
    back = csvsrc.csv_to_parquet(spark, f"{d}/csv", WEATHER_HOURLY, f"{d}/parquet")
    assert back.count() == 4
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_large_csv_files_split_where_no_value_holds_a_line_break(spark, tmp_path):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("text", T.StringType())])
    rows = spark.range(20_000).selectExpr("id AS n", "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN 'a, \"b\"' END AS text")
    csvsrc.write_csv(rows.coalesce(1), f"{tmp_path}/csv")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        split = csvsrc.scan_csv(spark, f"{tmp_path}/csv", schema, multi_line=False)
        whole = csvsrc.scan_csv(spark, f"{tmp_path}/csv", schema)
        assert split.rdd.getNumPartitions() > 1 == whole.rdd.getNumPartitions()
        assert split.exceptAll(rows).count() == 0 and rows.exceptAll(split).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
