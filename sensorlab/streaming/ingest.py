"""Streaming ingestion: weather files cleaned and appended, activity class counts.

Weather reports use Spark's own exactly-once file sink: the sink records the
files of every committed batch in its metadata log, so a batch interrupted and
replayed after a restart appends its rows once. Class counts are a streaming
aggregation whose running totals live in the checkpointed state store; each
batch logs and commits the classes it updated, once
(see :mod:`sensorlab.streaming.upsert_log`).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlab.plans.activity import is_seen, points
from sensorlab.plans.weather import clean_reports
from sensorlab.sources.tables import ACCEL_SAMPLES, WEATHER_HOURLY
from sensorlab.streaming import upsert_log as log


def stream_clean_weather(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Clean each arriving weather file and append its rows to ``out_dir`` exactly once."""
    reader = spark.readStream.schema(WEATHER_HOURLY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    query = (
        clean_reports(reader.parquet(source_dir))
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(WEATHER_HOURLY_CLEAN).parquet(out_dir)


SCORED_SAMPLES = T.StructType(
    [*ACCEL_SAMPLES.fields, T.StructField("seen", T.BooleanType()), T.StructField("predicted", T.StringType())]
)


def stream_activity_scores(
    spark: SparkSession,
    source_dir: str,
    model_path: str,
    out_dir: str,
    checkpoint: str,
    seed: int = 42,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score arriving accelerometer points with a saved classifier; every point is written once.

    ``seen`` tells whether the recording is one that the model, trained with the same ``seed``,
    learned from. Classes that it never saw are no obstacle.
    """
    reader = spark.readStream.schema(ACCEL_SAMPLES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    arriving = points(reader.parquet(source_dir)).withColumn("seen", is_seen(seed))
    query = (
        PipelineModel.load(model_path)
        .transform(arriving)
        .select(*SCORED_SAMPLES.fieldNames())
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(SCORED_SAMPLES).parquet(out_dir)


WEATHER_HOURLY_CLEAN = T.StructType(
    [
        T.StructField(f.name, T.DoubleType() if f.name in (
            "wind_speed", "wind_direction", "station_pressure", "precip", "relative_humidity", "dry_bulb_temp_c"
        ) else f.dataType)
        for f in WEATHER_HOURLY.fields
    ]
)

COUNT_SCHEMA = T.StructType([T.StructField("class", T.StringType()), T.StructField("n_rows", T.LongType())])


def stream_class_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int | None = 50,
) -> DataFrame:
    """Maintain rows per activity class as sample files arrive; returns counts and shares."""
    reader = spark.readStream.schema(ACCEL_SAMPLES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    counts = reader.parquet(source_dir).groupBy("class").agg(F.count(F.lit(1)).alias("n_rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, f"{out_dir}/counts", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            log.compact(spark, f"{out_dir}/counts", COUNT_SCHEMA, batch_id, keys=["class"])

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return class_counts(spark, out_dir)


def class_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged class counts with each class's share of all rows."""
    merged = log.read_latest(spark, f"{out_dir}/counts", COUNT_SCHEMA, ["class"])
    return log.share_of_total(merged, "n_rows", "share")
