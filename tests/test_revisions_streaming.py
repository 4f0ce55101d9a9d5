"""Latest-revision state and the streaming jobs' final tables."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sensorlab.operators.revisions import latest_revision, merge_latest
from sensorlab.plans import telemetry as batch
from sensorlab.sources.tables import WASHER_TELEMETRY, accel_samples, washer_telemetry
from sensorlab.streaming import ingest, telemetry, upsert_log


def _doc(doc, rev, volt, ts=1):
    # A made-up telemetry document for the tests.
    return (doc, rev, "wm-1", ts, None, volt, None, None, None, None, None, None)


def test_revision_numbers_compare_as_integers(spark):
    rows = [_doc("d1", "9-aaa", 1), _doc("d1", "10-bbb", 2), _doc("d1", "10-bbb", 2), _doc("d2", "1-x", 5)]
    df = spark.createDataFrame(rows, WASHER_TELEMETRY)
    got = {r["doc_id"]: r["voltage"] for r in latest_revision(df).collect()}
    assert got == {"d1": 2, "d2": 5}


def test_merge_is_idempotent_and_order_free(spark):
    a = spark.createDataFrame([_doc("d1", "2-a", 20), _doc("d2", "1-a", 1)], WASHER_TELEMETRY)
    b = spark.createDataFrame([_doc("d1", "1-a", 10), _doc("d3", "1-a", 3)], WASHER_TELEMETRY)
    once = merge_latest(a, b)
    twice = merge_latest(once, b.unionByName(a))
    reverse = merge_latest(b, a)

    def rows(d):
        return sorted(tuple(r) for r in d.select("doc_id", "rev").collect())

    assert rows(once) == rows(twice) == rows(reverse) == [("d1", "2-a"), ("d2", "1-a"), ("d3", "1-a")]


def _deliver_twice(df, order_col, source):
    cut = df.agg(F.percentile_approx(order_col, 0.5)).first()[0]
    early = F.coalesce(F.col(order_col) < F.lit(cut), F.lit(False))
    df.where(early).repartitionByRange(3, order_col).write.mode("append").parquet(source)
    yield
    df.where(~early).repartitionByRange(3, order_col).write.mode("append").parquet(source)
    yield


def _run(spark, df, order_col, job, **kw):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out, ckpt = f"{d}/in", f"{d}/out", f"{d}/ckpt"
    result = None
    for _ in _deliver_twice(df, order_col, source):
        result = job(spark, source, out, ckpt, 1, **kw)
    return result


def _same(a, b):
    a = a.select(sorted(a.columns))
    b = b.select(sorted(b.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_current_state_equals_batch(spark, odd):
    got = _run(spark, washer_telemetry(spark, odd), "received_at", telemetry.stream_current_state, compact_every=2)
    assert _same(got, batch.current_readings(spark, odd))


def test_stream_window_features_equals_batch(spark, odd):
    got = _run(spark, washer_telemetry(spark, odd), "received_at", telemetry.stream_window_features, compact_every=4)
    assert _same(got, batch.window_feature_rows(spark, odd))


def test_stream_hourly_voltage_equals_batch(spark, odd):
    got = _run(spark, washer_telemetry(spark, odd), "received_at", telemetry.stream_hourly_voltage, compact_every=3)
    cur = batch.current_readings(spark, odd).where("voltage IS NOT NULL")
    hour = (F.floor(F.col("ts") / 3600000) * 3600000).cast("long").alias("hour_start")
    want = cur.groupBy("device_id", hour).agg(
        F.count(F.lit(1)).alias("n"), F.min("voltage").alias("min_voltage"),
        F.max("voltage").alias("max_voltage"), F.avg("voltage").alias("avg_voltage"),
    )
    assert _same(got, want)


def test_stream_alerts_follow_corrections(spark):
    rows = [_doc("d1", "1-a", 260), _doc("d2", "1-a", 240), _doc("d3", "1-a", 255)]
    later = [_doc("d1", "2-a", 230), _doc("d2", "2-a", 262), _doc("d3", "1-a", 255)]
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, WASHER_TELEMETRY).write.parquet(f"{d}/in/part1")
    telemetry.stream_voltage_alerts(spark, f"{d}/in/part1", f"{d}/out", f"{d}/ckpt")
    first = {r["doc_id"] for r in telemetry.voltage_alerts(spark, f"{d}/out").collect()}
    assert first == {"d1", "d3"}
    spark.createDataFrame(later, WASHER_TELEMETRY).write.mode("append").parquet(f"{d}/in/part1")
    final = telemetry.stream_voltage_alerts(spark, f"{d}/in/part1", f"{d}/out", f"{d}/ckpt")
    assert {r["doc_id"] for r in final.collect()} == {"d2", "d3"}


def test_stream_class_counts_counts_each_row_once(spark, odd):
    got = _run(spark, accel_samples(spark, odd), "seq", ingest.stream_class_counts, compact_every=2)
    want = accel_samples(spark, odd).groupBy("class").agg(F.count(F.lit(1)).alias("n_rows"))
    assert _same(got.select("class", "n_rows"), want)
    assert abs(sum(r["share"] for r in got.collect()) - 1.0) < 1e-9


def test_batch_log_replay_and_uncommitted_attempts(spark):
    from sensorlab.streaming import upsert_log

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{d}/log"
    schema = "k string, v long"
    upsert_log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), table, 0)
    # A replay of a committed batch adds nothing.
    upsert_log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), table, 0)
    # An attempt that crashed before committing is invisible.
    spark.createDataFrame([("z", 9)], schema).write.parquet(f"{table}/batch_id=1/attempt=crashed")
    upsert_log.write_batch(spark.createDataFrame([("a", 2)], schema), table, 1)
    struct = spark.createDataFrame([], schema).schema
    log = upsert_log.read_log(spark, table, struct)
    assert log.count() == 3
    merged = {r["k"]: r["v"] for r in upsert_log.read_latest(spark, table, struct, ["k"]).collect()}
    assert merged == {"a": 2, "b": 1}
    assert upsert_log.read_log(spark, table, struct, before=1).count() == 2


def test_batch_log_across_epochs_and_snapshots(spark):
    from sensorlab.streaming import upsert_log

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{d}/log"
    schema = "k string, v long"
    struct = spark.createDataFrame([], schema).schema
    for b, rows in [(998, [("a", 1), ("b", 1)]), (999, [("a", 2)]), (1000, [("c", 3)]), (1001, [("b", 4)])]:
        upsert_log.write_batch(spark.createDataFrame(rows, schema), table, b)
        if b == 999:
            upsert_log.compact(spark, table, struct, b, keys=["k"])
    assert sorted(upsert_log.committed(spark, table, since=1000)) == [1000, 1001]
    assert sorted(upsert_log.snapshots(spark, table)) == [999]
    merged = {r["k"]: r["v"] for r in upsert_log.read_latest(spark, table, struct, ["k"]).collect()}
    assert merged == {"a": 2, "b": 4, "c": 3}
    # Reading as of before the snapshot ignores it and uses the batches.
    early = upsert_log.read_log(spark, table, struct, before=999)
    assert sorted((r["k"], r["v"]) for r in early.collect()) == [("a", 1), ("b", 1)]
    # After the snapshot only the snapshot rows and later batches are read.
    assert upsert_log.read_log(spark, table, struct).count() == 2 + 2


def _documents(spark, rows):
    """Telemetry rows of (doc_id, rev, device_id, ts) with every channel filled."""
    df = spark.createDataFrame(rows, "doc_id string, rev string, device_id string, ts long")
    filled = {f.name: F.col("ts").cast(f.dataType) for f in WASHER_TELEMETRY.fields if f.name not in df.columns}
    return df.withColumns(filled).select(*WASHER_TELEMETRY.fieldNames())


def _folder(df):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.write.parquet(f"{base}/washer_telemetry.parquet")
    return base


def test_current_revisions_merge_into_an_existing_table(spark):
    table = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/current"
    first = _folder(_documents(spark, [("a", "2-x", "m", 1), ("b", "1-x", "m", 2)]))
    later = _folder(_documents(spark, [("a", "1-x", "m", 9), ("b", "10-x", "m", 3), ("c", "1-x", "m", 4)]))
    revs = lambda base: sorted((r["doc_id"], r["rev"]) for r in batch.telemetry_current_revisions(spark, base, table).collect())
    assert revs(first) == revs(first) == [("a", "2-x"), ("b", "1-x")]
    # A run that stopped before its commit leaves files that no reader sees.
    _documents(spark, [("z", "1-x", "m", 1)]).write.parquet(f"{table}/batch_id=2/attempt=stopped")
    assert revs(later) == revs(first) == revs(later) == [("a", "2-x"), ("b", "10-x"), ("c", "1-x")]


def test_window_features_follow_a_document_to_another_machine(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(f"{m}{i}", "1-x", m, i) for m in ("m", "n") for i in range(8)]
    moved = [("m3", "2-x", "n", 3)]
    telemetry.window_feature_batch(_documents(spark, rows), out, 0)
    telemetry.window_feature_batch(_documents(spark, moved), out, 1)
    telemetry.window_feature_batch(_documents(spark, [("m9", "1-x", "m", 0)]), out, 2)
    base = _folder(_documents(spark, [*rows, *moved, ("m9", "1-x", "m", 0)]))
    want = batch.telemetry_window_features(spark, base)
    got = telemetry.window_features(spark, out).select(want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_log_raises_on_unreadable_commits(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert upsert_log.committed(spark, table) == {}
    spark.createDataFrame([(1, "x")], "batch_id long, attempt string").write.json(f"{table}/_commits/other=0")
    with pytest.raises(AnalysisException):
        upsert_log.committed(spark, table)


def test_a_late_revision_updates_only_the_frames_that_hold_it(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    telemetry.window_feature_batch(_documents(spark, [(f"m{t:03}", "1-x", "m", t) for t in range(100)]), out, 0)
    telemetry.window_feature_batch(_documents(spark, [("m050", "2-x", "m", 50), ("m070", "1-x", "m", 70)]), out, 1)
    written = upsert_log.read_log(spark, f"{out}/features", telemetry.FEATURE_SCHEMA).where("batch_id = 1")
    assert sorted(r["ts"] for r in written.collect()) == list(range(40, 51))


def test_readings_stay_in_place_when_they_meet_their_machine(spark, monkeypatch):
    plans, rolled = [], telemetry.windows.rolling_frames

    def recorded(readings, *args):
        plans.append(readings._jdf.queryExecution().executedPlan().toString())
        return rolled(readings, *args)

    monkeypatch.setattr(telemetry.windows, "rolling_frames", recorded)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for batch_id in range(2):
        rows = [(f"{m}{batch_id}{t}", "1-x", f"m{m}", t) for m in range(3) for t in range(200)]
        telemetry.window_feature_batch(_documents(spark, rows), out, batch_id)
    assert [re.search(r"\w+Join", plan).group() for plan in plans] == ["BroadcastHashJoin"] * 2


def test_hourly_voltage_follows_documents_and_skips_missing_keys(spark, monkeypatch):
    hour, out = telemetry.HOUR_MS, tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batches = [  # made-up readings
        [_doc("a", "1-x", 10), _doc("b", "1-x", 20), _doc("b", "1-x", 20), _doc("c", "2-x", 30, hour), _doc("f", "1-x", 7, 2 * hour)],
        [_doc("a", "2-x", 12, hour), _doc("c", "1-x", 99, hour), _doc("f", "2-x", None, 2 * hour), _doc("g", "1-x", 5, None)],
        [_doc(None, "1-x", 40), ("d", "1-x", None, 1, None, 50, *[None] * 6), _doc("e", "1-x", None), _doc("b", "10-x", 25, None)],
    ]
    scans, write = [], upsert_log.write_batch

    def recorded(df, table, batch_id):
        if table.endswith("/hourly"):
            scans.append(df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet"))
        write(df, table, batch_id)

    monkeypatch.setattr(upsert_log, "write_batch", recorded)
    found = []
    for batch_id, rows in enumerate(batches):
        telemetry.hourly_voltage_batch(spark.createDataFrame(rows, WASHER_TELEMETRY), out, batch_id)
        found.append(sorted(tuple(r)[1:] for r in telemetry.hourly_voltage(spark, out).collect()))
    assert found == [
        [(0, 2, 10, 20, 15.0), (hour, 1, 30, 30, 30.0), (2 * hour, 1, 7, 7, 7.0)],
        [(0, 1, 20, 20, 20.0), (hour, 2, 12, 30, 21.0)],
        [(hour, 2, 12, 30, 21.0)],
    ]
    assert scans == [0, 1, 1]  # the state is read once a batch


def test_snapshots_seldom_fold_the_same_batch_again(spark):
    table = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/log"
    struct = spark.createDataFrame([], "k string, v long").schema
    for b in range(5):
        upsert_log.write_batch(spark.createDataFrame([(f"k{b}", b), ("all", b)], struct), table, b)
        telemetry.compact_if_due(spark, table, struct, b, 1, keys=["k"])
    folded = spark.read.parquet(f"{table}/snapshot=*/attempt=*")
    assert folded.count() == 2 + 2 + 2 + 5 + 2  # the fourth snapshot folds the first three too
    want = {"all": 4} | {f"k{b}": b for b in range(5)}
    merged = lambda: {r["k"]: r["v"] for r in upsert_log.read_latest(spark, table, struct, ["k"]).collect()}
    assert merged() == want and upsert_log.read_log(spark, table, struct).count() == 5 + 2
    # As of the third batch, its snapshot and those before it count; the log fills in for a range that cuts one.
    assert upsert_log.read_log(spark, table, struct, before=3).count() == 3 * 2
    assert upsert_log.read_log(spark, table, struct, since=2).count() == 3 * 2
    assert upsert_log.compact_all(spark, table, struct, keys=["k"])
    assert merged() == want and upsert_log.read_log(spark, table, struct).count() == 6
