"""Document state under deletions and compaction, with stops in between. All documents are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from sensorlab.operators.revisions import latest_revision
from sensorlab.sources.tables import WASHER_DELETIONS, WASHER_TELEMETRY
from sensorlab.streaming import telemetry, upsert_log

WHEN = dt.datetime(2031, 3, 1)


def version(doc: str, n: int, voltage: int = 230) -> tuple:
    return (doc, f"{n}-{doc}{n}", "m", n, WHEN, voltage, None, None, None, None, None, None)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def deliver(spark, folder, versions=(), deletions=()):
    spark.createDataFrame(list(versions), WASHER_TELEMETRY).coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    gone = [(doc, f"{n}-gone", WHEN) for doc, n in deletions]
    spark.createDataFrame(gone, WASHER_DELETIONS).coalesce(1).write.mode("append").parquet(f"{folder}/deletions")


def state(spark, folder, compact_every=2) -> dict[str, str]:
    paths = (f"{folder}/{name}" for name in ("versions", "deletions", "state", "checkpoint"))
    rows = telemetry.stream_state_with_deletions(spark, *paths, files_per_batch=1, compact_every=compact_every).collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r["rev"].split("-")[0] for r in rows}


def test_deletions_outlive_their_documents(spark, folder):
    deliver(spark, folder, [version("a", 1), version("b", 2), version("c", 1)], [("b", 2), ("c", 2), ("late", 3), ("never", 1)])
    assert state(spark, folder) == {"a": "1", "b": "2"}  # at equal numbers the document stays
    deliver(spark, folder, [version("c", 1), version("late", 2)], [("a", 2), ("a", 2)])
    assert state(spark, folder) == {"b": "2"}  # versions below a deletion bring nothing back
    deliver(spark, folder, [version("c", 3), version("late", 10)], [("late", 9)])
    assert state(spark, folder) == {"b": "2", "c": "3", "late": "10"}  # numbers compare as numbers
    assert state(spark, folder) == {"b": "2", "c": "3", "late": "10"}  # nothing new: same table


def test_any_arrival_order_gives_the_same_state(spark, folder):
    rng = random.Random(8)
    versions = [(f"d{rng.randrange(12)}", rng.randrange(1, 12)) for _ in range(60)]
    deletions = [(f"d{rng.randrange(15)}", rng.randrange(1, 12)) for _ in range(25)]
    for k in range(3):
        deliver(spark, folder, [version(*v) for v in versions[k::3]], deletions[k::3])
        got = state(spark, folder, compact_every=1)
    best, gone = {}, {}
    for table, rows in ((best, versions), (gone, deletions)):
        for doc, n in rows:
            table[doc] = max(n, table.get(doc, 0))
    assert got == {doc: str(n) for doc, n in best.items() if gone.get(doc, 0) <= n}


def log_rows(spark, table) -> dict[str, str]:
    rows = latest_revision(upsert_log.read_log(spark, table, WASHER_TELEMETRY)).collect()
    return {r["doc_id"]: r["rev"] for r in rows}


def write(spark, table, batch, *versions):
    upsert_log.write_batch(spark.createDataFrame([version(*v) for v in versions], WASHER_TELEMETRY), table, batch)


def test_a_snapshot_that_reads_differently_is_not_used(spark, folder):
    table = f"{folder}/log"
    write(spark, table, 0, ("a", 1), ("b", 1))
    write(spark, table, 1, ("a", 2))
    before = log_rows(spark, table)
    calls = []

    def loses_rows_when_written(rows):
        calls.append(1)
        merged = latest_revision(rows)
        return merged.where("doc_id = 'a'") if len(calls) == 1 else merged

    assert not upsert_log.compact(spark, table, WASHER_TELEMETRY, 1, loses_rows_when_written)
    assert upsert_log.snapshots(spark, table) == {} and log_rows(spark, table) == before
    assert upsert_log.compact_all(spark, table, WASHER_TELEMETRY, latest_revision)
    assert set(upsert_log.snapshots(spark, table)) == {1} and log_rows(spark, table) == before


def test_a_stop_during_compaction_loses_nothing(spark, folder, monkeypatch):
    table = f"{folder}/log"
    write(spark, table, 0, ("a", 5), ("b", 1))
    with monkeypatch.context() as patch:
        patch.setattr(upsert_log, "_fingerprint", lambda df: 1 / 0)  # stops after the snapshot was written
        with pytest.raises(ZeroDivisionError):
            upsert_log.compact(spark, table, WASHER_TELEMETRY, 0, latest_revision)
    assert log_rows(spark, table) == {"a": "5-a5", "b": "1-b1"}
    assert upsert_log.compact_all(spark, table, WASHER_TELEMETRY, latest_revision)
    write(spark, table, 1, ("a", 4), ("b", 2))  # an old version after the compaction
    assert log_rows(spark, table) == {"a": "5-a5", "b": "2-b2"}
    assert upsert_log.compact_all(spark, table, WASHER_TELEMETRY, latest_revision)
    assert log_rows(spark, table) == {"a": "5-a5", "b": "2-b2"}
    assert upsert_log.compact_all(spark, table, WASHER_TELEMETRY, latest_revision)  # nothing left to fold


def test_folded_logs_are_no_longer_read(spark, folder):
    table = f"{folder}/log"
    for batch in range(3):
        write(spark, table, batch, ("a", batch + 1))
    upsert_log.compact_all(spark, table, WASHER_TELEMETRY, latest_revision)
    write(spark, table, 3, ("b", 1))
    files = upsert_log.read_log(spark, table, WASHER_TELEMETRY).inputFiles()
    assert files and all("snapshot=2" in f or "batch_id=3" in f for f in files)


def test_compacted_stream_equals_the_current_revisions(spark, folder, odd):
    from sensorlab.plans.telemetry import current_readings
    from sensorlab.sources.tables import washer_telemetry

    washer_telemetry(spark, odd).repartitionByRange(4, "received_at").write.parquet(f"{folder}/in")
    got = telemetry.stream_compacted_state(spark, f"{folder}/in", f"{folder}/out", f"{folder}/checkpoint", 1, compact_every=2)
    want = current_readings(spark, odd)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
