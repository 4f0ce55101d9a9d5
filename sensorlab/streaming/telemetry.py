"""Streaming telemetry: current state, hourly voltage, voltage alerts, window features.

Telemetry documents arrive as files (replicated from a document store) in any
order, late and with corrected revisions. Each job reads them with the declared
schema as a file stream, keeps its progress in a checkpoint, and merges every
micro-batch into keyed tables built on :mod:`sensorlab.streaming.upsert_log`:

* a state log of document versions, whose merge is the current-state table
  (highest revision per document wins, whatever the arrival order);
* an output log per job, whose merge is the job's result.

A batch only writes the keys it changed and commits them once; a batch replayed
after a restart finds its commit and adds nothing, so restarts neither lose nor
repeat anything. Every ``compact_every`` batches the logs are snapshotted, which
keeps reads bounded on a long-running stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlab.operators import windows
from sensorlab.operators.revisions import latest_change, latest_revision, revision_number
from sensorlab.plans.telemetry import CHANNELS, FEATURES
from sensorlab.sources.tables import WASHER_DELETIONS, WASHER_TELEMETRY
from sensorlab.streaming import upsert_log as log

HOUR_MS = 3_600_000


def telemetry_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Telemetry files in ``source_dir`` as a stream with the declared schema."""
    reader = spark.readStream.schema(WASHER_TELEMETRY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source_dir)


def compact_if_due(
    spark: SparkSession, table: str, schema: T.StructType, batch_id: int, every: int | None, merge=None, keys=(), whole=False
) -> None:
    """Snapshot ``table`` after every ``every``-th micro-batch (never when ``every`` is falsy).

    The snapshot folds the latest batches and now and then earlier ones, or always all if ``whole``.
    """
    if every and (int(batch_id) + 1) % int(every) == 0:
        log.compact(spark, table, schema, batch_id, merge, keys, 0 if whole else log.first_to_fold(batch_id, every))


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# -- current state --------------------------------------------------------------


def _state_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/state"


def merge_state(
    batch: DataFrame, out_dir: str, batch_id: int, compact_every: int | None = None, whole: bool = False
) -> DataFrame:
    """Log the batch's newest version of each document; returns those versions."""
    newest = latest_revision(batch.select(*WASHER_TELEMETRY.fieldNames()))
    log.write_batch(newest, _state_path(out_dir), batch_id)
    compact_if_due(
        batch.sparkSession, _state_path(out_dir), WASHER_TELEMETRY, batch_id, compact_every, latest_revision, whole=whole
    )
    return newest


def state_log(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    return log.read_log(spark, _state_path(out_dir), WASHER_TELEMETRY, before).drop(log.BATCH_COL)


def current_state(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The current-state table: the highest revision of every document logged so far."""
    return latest_revision(state_log(spark, out_dir, before))


def stream_current_state(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int | None = 50,
    whole: bool = False,
) -> DataFrame:
    """Keep the current-state table of ``out_dir`` up to date with the files in ``source_dir``.

    Each snapshot on the way folds all batches so far if ``whole``, else mostly the latest ones.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_state(batch, out_dir, batch_id, compact_every, whole)

    run_until_caught_up(telemetry_stream(spark, source_dir, files_per_batch), handle, checkpoint)
    return current_state(spark, out_dir)


def stream_compacted_state(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """The current-state table, with all batches so far folded into one snapshot at the end.

    Snapshots are also taken on the way. Each takes the place of its logs only after both gave the
    same table; after a stop in between, the next call compacts what is left.
    """
    stream_current_state(spark, source_dir, out_dir, checkpoint, files_per_batch, compact_every, whole=True)
    log.compact_all(spark, _state_path(out_dir), WASHER_TELEMETRY, latest_revision)
    return current_state(spark, out_dir)


# -- current state with deletions ---------------------------------------------------

CHANGE_SCHEMA = T.StructType([*WASHER_TELEMETRY.fields, T.StructField("deleted", T.BooleanType())])


def undeleted_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of every document that was not deleted after it."""
    newest = latest_change(log.read_log(spark, f"{out_dir}/changes", CHANGE_SCHEMA).drop(log.BATCH_COL))
    return newest.where(~F.col("deleted")).drop("deleted")


def stream_state_with_deletions(
    spark: SparkSession,
    versions_dir: str,
    deletions_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int | None = 50,
) -> DataFrame:
    """Keep a current-state table in step with a store that also deletes documents.

    Versions and deletions arrive as files in two folders, in any order and batching. The newest
    deletion of a document is kept for good, also if the document has not arrived yet.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", int(files_per_batch)) if files_per_batch else spark.readStream
    versions = reader.schema(WASHER_TELEMETRY).parquet(versions_dir).withColumn("deleted", F.lit(False))
    deletions = reader.schema(WASHER_DELETIONS).parquet(deletions_dir).withColumn("deleted", F.lit(True))
    table = f"{out_dir}/changes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(latest_change(batch.select(*CHANGE_SCHEMA.fieldNames())), table, batch_id)
        compact_if_due(spark, table, CHANGE_SCHEMA, batch_id, compact_every, latest_change)

    run_until_caught_up(versions.unionByName(deletions, allowMissingColumns=True), handle, checkpoint)
    return undeleted_state(spark, out_dir)


# -- hourly voltage --------------------------------------------------------------

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("hour_start", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("min_voltage", T.IntegerType()),
        T.StructField("max_voltage", T.IntegerType()),
        T.StructField("avg_voltage", T.DoubleType()),
    ]
)


def _hour(ts: str = "ts"):
    return (F.floor(F.col(ts) / F.lit(HOUR_MS)) * F.lit(HOUR_MS)).cast("long")


def _current_of_docs(batch: DataFrame, out_dir: str, batch_id: int, channels: Sequence[str]) -> DataFrame:
    """Of every document the version that is current once ``batch`` has arrived, and the one before it.

    ``_now`` has the place and ``channels`` of the current version, and ``_known`` if it was there before the
    batch. ``_before`` has the place of the version that was current then, or is null.
    """
    names = WASHER_TELEMETRY.fieldNames()
    # latest_revision compares the columns in this order, so those after the last channel decide nothing here.
    columns = names[: 1 + max(names.index(c) for c in channels)]
    known = state_log(batch.sparkSession, out_dir, batch_id).select(*columns, F.lit(True).alias("_known"))
    versions = known.unionByName(batch.select(*columns, F.lit(False).alias("_known")))
    order = revision_number("rev").alias("_rn")
    return versions.repartition("doc_id").groupBy("doc_id").agg(
        F.max(F.struct(order, *[c for c in columns if c != "doc_id"], "_known")).alias("_now"),
        F.max(F.when(F.col("_known"), F.struct(order, "rev", "device_id", "ts"))).alias("_before"),
    )


def hourly_voltage_batch(batch: DataFrame, out_dir: str, batch_id: int, compact_every: int | None = None) -> None:
    """Merge a batch and recompute the (machine, hour) groups it touched.

    These are the hours of the documents that it changed, and the hours that those were in before.
    """
    docs = _current_of_docs(batch, out_dir, batch_id, ["voltage"]).where(F.col("doc_id").isNotNull())
    changed = ~F.col("_now._known")

    def reading(version: str, voltage, touched):
        place = F.col(f"{version}.device_id"), _hour(f"{version}.ts").alias("hour_start")
        return F.struct(*place, voltage.alias("voltage"), touched.alias("touched"))

    now = reading("_now", F.col("_now.voltage"), changed)
    left = reading("_before", F.lit(None).cast("int"), F.lit(True))
    replaced = changed & F.col("_before").isNotNull()
    readings = docs.select(F.inline(F.when(replaced, F.array(now, left)).otherwise(F.array(now))))
    # Touched hours left without voltage are written with n = 0, which removes them.
    out = (
        readings.where(F.col("device_id").isNotNull() & F.col("hour_start").isNotNull())
        .groupBy("device_id", "hour_start")
        .agg(
            F.count("voltage").alias("n"),
            F.min("voltage").alias("min_voltage"),
            F.max("voltage").alias("max_voltage"),
            F.avg("voltage").alias("avg_voltage"),
            F.max("touched").alias("touched"),
        )
        .where("touched")
        .drop("touched")
    )
    log.write_batch(out, f"{out_dir}/hourly", batch_id)
    merge_state(batch, out_dir, batch_id, compact_every)
    compact_if_due(
        batch.sparkSession, f"{out_dir}/hourly", HOURLY_SCHEMA, batch_id, compact_every, keys=["device_id", "hour_start"]
    )


def hourly_voltage(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged hourly voltage table."""
    merged = log.read_latest(spark, f"{out_dir}/hourly", HOURLY_SCHEMA, ["device_id", "hour_start"])
    return merged.where(F.col("n") > 0)


def stream_hourly_voltage(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int | None = 50,
) -> DataFrame:
    """Hourly voltage per machine over event time; late rows and revisions update their hour."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        hourly_voltage_batch(batch, out_dir, batch_id, compact_every)

    run_until_caught_up(telemetry_stream(spark, source_dir, files_per_batch), handle, checkpoint)
    return hourly_voltage(spark, out_dir)


# -- voltage alerts ---------------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("voltage", T.IntegerType()),
        T.StructField("rev_n", T.LongType()),
        T.StructField("alert", T.BooleanType()),
    ]
)


def _latest_version(versions: DataFrame) -> DataFrame:
    return log.latest_per_key(versions, ["doc_id"], ["rev_n", log.BATCH_COL])


def voltage_alert_batch(
    batch: DataFrame, out_dir: str, batch_id: int, limit: int = 250, compact_every: int | None = None
) -> None:
    """Log each document's newest version in the batch with its alert state."""
    newest = latest_revision(batch.select(*WASHER_TELEMETRY.fieldNames()))
    out = newest.select(
        "doc_id",
        "device_id",
        "ts",
        "voltage",
        revision_number("rev").alias("rev_n"),
        F.coalesce(F.col("voltage") > F.lit(limit), F.lit(False)).alias("alert"),
    )
    log.write_batch(out, f"{out_dir}/alerts", batch_id)
    compact_if_due(batch.sparkSession, f"{out_dir}/alerts", ALERT_SCHEMA, batch_id, compact_every, _latest_version)


def voltage_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Documents whose current version is above the limit."""
    current = _latest_version(log.read_log(spark, f"{out_dir}/alerts", ALERT_SCHEMA))
    return current.where(F.col("alert")).select("device_id", "doc_id", "ts", "voltage")


def stream_voltage_alerts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    limit: int = 250,
    files_per_batch: int | None = None,
    compact_every: int | None = 50,
) -> DataFrame:
    """Alert on documents whose current voltage exceeds ``limit``; corrections clear alerts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        voltage_alert_batch(batch, out_dir, batch_id, limit, compact_every)

    run_until_caught_up(telemetry_stream(spark, source_dir, files_per_batch), handle, checkpoint)
    return voltage_alerts(spark, out_dir)


# -- window features ---------------------------------------------------------------

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        *[T.StructField(f, T.IntegerType()) for f in FEATURES],
        T.StructField("complete", T.BooleanType()),
    ]
)


def _state_with_changes(batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """The current version of every document once ``batch`` has arrived, and what the batch changed.

    ``_changed`` marks versions that came with the batch. If one of them replaces a version at another
    place, ``_left_device`` and ``_left_ts`` tell which place the document has left.
    """
    merged = _current_of_docs(batch, out_dir, batch_id, CHANNELS)
    moved = ~F.col("_now._known") & (
        (F.col("_before.device_id") != F.col("_now.device_id")) | (F.col("_before.ts") != F.col("_now.ts"))
    )
    return merged.select(
        "doc_id",
        *[F.col(f"_now.{c}").alias(c) for c in ("device_id", "ts", *CHANNELS)],
        (~F.col("_now._known")).alias("_changed"),
        F.when(moved, F.col("_before.device_id")).alias("_left_device"),
        F.when(moved, F.col("_before.ts")).alias("_left_ts"),
    )


def window_feature_batch(
    batch: DataFrame, out_dir: str, batch_id: int, following: int = 10, compact_every: int | None = None
) -> None:
    """Merge a batch and log the features of the readings whose frame it changed.

    For each machine, the earliest touched time is the least ``ts`` among its new versions
    and the places that documents have left. Only readings from the ``following`` readings
    before that time onwards can have a different frame. Of these, the ones are logged whose
    frame holds a new version or may have held a document that left, with ``complete`` telling
    whether their frame saw every channel.
    """
    state = _state_with_changes(batch, out_dir, batch_id).persist()
    left = state.where(F.col("_left_ts").isNotNull())
    start = (
        state.where("_changed")
        .select("device_id", "ts", F.lit(None).cast("long").alias("_left_ts"))
        .unionByName(left.select(F.col("_left_device").alias("device_id"), F.col("_left_ts").alias("ts"), "_left_ts"))
        .groupBy("device_id")
        .agg(F.min("ts").alias("_t_min"), F.min("_left_ts").alias("_t_left"))
    ).persist()
    start.count()  # one row per machine: once Spark knows how few, joins leave the readings where they are
    # The last ``following`` readings before the earliest touched time, per machine.
    preceding = (
        state.join(start, "device_id")
        .where(F.col("ts") < F.col("_t_min"))
        .select(
            "device_id",
            "ts",
            F.row_number()
            .over(Window.partitionBy("device_id").orderBy(F.col("ts").desc(), F.col("doc_id").desc()))
            .alias("_r"),
        )
        .where(F.col("_r") <= following)
        .groupBy("device_id")
        .agg(F.min("ts").alias("_t_from"))
    )
    since = start.join(preceding, "device_id", "left").select(
        "device_id", F.coalesce("_t_from", "_t_min").alias("_t_from"), "_t_left"
    ).persist()
    since.count()
    affected = (
        state.join(since, "device_id")
        .where(F.col("ts") >= F.col("_t_from"))
        .select("device_id", "doc_id", "ts", *CHANNELS, "_changed", "_t_left")
    )
    frames = windows.min_max_aggregates(CHANNELS) | {
        "_new_inside": F.max("_changed"),
        "_last_ts": F.max("ts"),
        "_readings": F.count(F.lit(1)),
    }
    rolled = windows.rolling_frames(affected, frames, ["device_id", "ts", "doc_id"], ["device_id"], following)
    # A frame that ends before the first place left had its readings before as well, unless it is cut short.
    may_have_lost = (F.col("_last_ts") >= F.col("_t_left")) | (F.col("_t_left").isNotNull() & (F.col("_readings") <= following))
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    out = rolled.where(F.col("_new_inside") | may_have_lost).select(
        "device_id", "doc_id", "ts", *FEATURES, complete.alias("complete")
    )
    log.write_batch(out, f"{out_dir}/features", batch_id)
    for used in (since, start, state):
        used.unpersist()
    merge_state(batch, out_dir, batch_id, compact_every)
    compact_if_due(batch.sparkSession, f"{out_dir}/features", FEATURE_SCHEMA, batch_id, compact_every, keys=["doc_id"])


def window_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged feature table: complete rows of each document's latest computation."""
    merged = log.read_latest(spark, f"{out_dir}/features", FEATURE_SCHEMA, ["doc_id"])
    return merged.where(F.col("complete")).select("device_id", "doc_id", "ts", *FEATURES)


def stream_window_features(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int | None = 50,
) -> DataFrame:
    """Per-machine window features kept current as documents (late or revised) stream in."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        window_feature_batch(batch, out_dir, batch_id, compact_every=compact_every)

    run_until_caught_up(telemetry_stream(spark, source_dir, files_per_batch), handle, checkpoint)
    return window_features(spark, out_dir)
