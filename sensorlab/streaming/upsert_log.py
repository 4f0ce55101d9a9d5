"""Idempotent keyed tables for streaming sinks: a log of batches, merged on read.

Each micro-batch writes its rows to a fresh folder
``<table>/batch_id=<n>/attempt=<id>`` and then appends one commit record
``(batch_id, attempt)`` to ``<table>/_commits/epoch=<n div 1000>``. Readers use only committed
attempts, so a batch that failed half-way leaves nothing visible. Structured
Streaming replays an unfinished batch with the same id and the same input after
a restart; if that batch had already committed, the replay is skipped, so rows
are never added twice. Nothing is ever overwritten or deleted.

Readers merge the committed batches: per key, the row of the highest batch wins
(or the highest value of a version column). Writing only the batch keeps every
micro-batch O(batch) on any table size. :func:`compact` writes the merged rows
of a range of batches as a snapshot (``<table>/snapshot=<last>/attempt=<id>``) and
commits it in ``<table>/_snapshots``; readers then take the snapshots and add only
later batches (reading only the commit epochs after them).

A stream that folded its whole table again every few batches would write rows in
proportion to the square of its length. :func:`first_to_fold` lets snapshots grow
in tiers instead: most fold only the latest batches, and every fourth one of a tier
folds the others of its tier too. So a row is written again only a few times
and readers meet few snapshots, however long the stream runs.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

logger = logging.getLogger(__name__)

BATCH_COL = "batch_id"
_COMMIT_SCHEMA = "batch_id long, attempt string"
_SNAPSHOT_SCHEMA = f"{_COMMIT_SCHEMA}, first long"
EPOCH = 1000
SNAPSHOTS_PER_TIER = 4


def _commits_path(table: str) -> str:
    return f"{table.rstrip('/')}/_commits"


def _snapshots_path(table: str) -> str:
    return f"{table.rstrip('/')}/_snapshots"


def _first_attempts(rows) -> dict[int, str]:
    out: dict[int, str] = {}
    for r in sorted(rows, key=lambda r: (r["batch_id"], r["attempt"])):
        out.setdefault(int(r["batch_id"]), r["attempt"])
    return out


def _only_if_missing(error: AnalysisException) -> None:
    """A log that was never written has no records; any other read problem must not look like that."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def committed(spark: SparkSession, table: str, since: int = 0) -> dict[int, str]:
    """Committed attempt per batch id from batch ``since`` on (first commit wins if a batch raced itself).

    Only the commit epochs that can hold those batches are read.
    """
    try:
        records = spark.read.schema(_COMMIT_SCHEMA).option("basePath", _commits_path(table)).json(_commits_path(table))
        rows = records.where(
            (F.col("epoch") >= F.lit(int(since) // EPOCH)) & (F.col("batch_id") >= F.lit(int(since)))
        ).collect()
    except AnalysisException as error:
        _only_if_missing(error)
        return {}
    return _first_attempts(rows)


def _snapshot_ranges(spark: SparkSession, table: str) -> dict[int, tuple[int, str]]:
    """First batch and attempt of the committed snapshots by their last batch; of several the longest."""
    try:
        rows = spark.read.schema(_SNAPSHOT_SCHEMA).json(_snapshots_path(table)).collect()
    except AnalysisException as error:
        _only_if_missing(error)
        return {}
    out: dict[int, tuple[int, str]] = {}
    for last, first, attempt in sorted((r["batch_id"], r["first"] or 0, r["attempt"]) for r in rows):
        out.setdefault(last, (first, attempt))
    return out


def snapshots(spark: SparkSession, table: str) -> dict[int, str]:
    """Committed snapshot attempt per batch id."""
    return {last: attempt for last, (_, attempt) in _snapshot_ranges(spark, table).items()}


def first_to_fold(batch_id: int, every: int) -> int:
    """The first batch of the snapshot that is due after ``batch_id``, if one is due every ``every`` batches."""
    done, length = int(batch_id) + 1, int(every)
    while done % (length * SNAPSHOTS_PER_TIER) == 0:
        length *= SNAPSHOTS_PER_TIER
    return done - length


def _commit(spark: SparkSession, path: str, record: tuple, schema: str = _COMMIT_SCHEMA) -> None:
    spark.createDataFrame([record], schema).coalesce(1).write.mode("append").json(path)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's rows and commit them, unless this batch already committed."""
    spark = df.sparkSession
    if int(batch_id) in committed(spark, table, since=int(batch_id)):
        return
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/{BATCH_COL}={int(batch_id)}/attempt={attempt}")
    _commit(spark, f"{_commits_path(table)}/epoch={int(batch_id) // EPOCH}", (int(batch_id), attempt))


def read_log(
    spark: SparkSession, table: str, schema: T.StructType, before: int | None = None, since: int = 0
) -> DataFrame:
    """Committed rows with their ``batch_id``, of the batches from ``since`` on and below ``before``.

    Snapshots stand for the batches that they fold; their rows keep the ``batch_id`` they were
    first written with. All other batches are read from their logs.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    root = table.rstrip("/")
    folded: list[range] = []
    folders, end = [], before
    for last, (first, attempt) in sorted(_snapshot_ranges(spark, table).items(), reverse=True):
        if first >= since and (end is None or last < int(end)):
            folded.append(range(first, last + 1))
            folders.append(f"{root}/snapshot={last}/attempt={attempt}")
            end = first
    parts = [spark.read.schema(full).parquet(*folders)] if folders else []
    start = int(since)  # becomes the first batch that no snapshot folds
    for batches in reversed(folded):
        start = batches.stop if start in batches else start
    paths = [
        f"{root}/{BATCH_COL}={b}/attempt={a}"
        for b, a in sorted(committed(spark, table, since=start).items())
        if (before is None or b < int(before)) and not any(b in batches for batches in folded)
    ]
    if paths:
        read_schema = T.StructType(list(full.fields) + [T.StructField("attempt", T.StringType())])
        parts.append(spark.read.schema(read_schema).option("basePath", root).parquet(*paths).drop("attempt"))
    if not parts:
        return spark.createDataFrame([], full)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_per_key(log: DataFrame, keys: Sequence[str], order: Sequence[str] = (BATCH_COL,)) -> DataFrame:
    """The row with the greatest ``order`` values per key (an aggregation, map-side combined)."""
    others = [c for c in log.columns if c not in keys]
    order_struct = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    best = F.max(F.struct(*order_struct, *[F.col(c) for c in others]))
    return log.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in others]
    )


def read_latest(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The merged table: per key, the row written by the latest batch."""
    return latest_per_key(read_log(spark, table, schema), keys).select(*schema.fieldNames())


def _fingerprint(df: DataFrame) -> tuple:
    """Row count and two order-independent 64-bit sums over all columns; equal tables have equal ones."""
    cols = sorted(df.columns)
    return tuple(
        df.agg(
            F.count(F.lit(1)),
            F.bit_xor(F.xxhash64(F.lit(1), *cols)),
            F.sum(F.xxhash64(F.lit(2), *cols).cast("decimal(20,0)")),
        ).first()
    )


def compact(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    upto: int,
    merge: Callable[[DataFrame], DataFrame] | None = None,
    keys: Sequence[str] = (),
    since: int = 0,
) -> bool:
    """Snapshot the merged log from batch ``since`` up to ``upto`` for readers to use; tells whether they do.

    ``merge`` reduces the log (rows with ``batch_id``) to the rows that still
    matter, keeping ``batch_id``; by default the latest batch per ``keys``. A
    snapshot already committed for these batches is kept as it is.

    The snapshot replaces its logs only once it has been read back and gives the same merged
    rows as they do. Until then, and if a run stops half-way, readers stay with the logs.
    """
    made = _snapshot_ranges(spark, table).get(int(upto))
    if made and made[0] <= since:
        return True
    merge = merge or (lambda rows: latest_per_key(rows, keys))
    columns = [*schema.fieldNames(), BATCH_COL]
    log = read_log(spark, table, schema, before=int(upto) + 1, since=since)
    attempt = uuid.uuid4().hex
    path = f"{table.rstrip('/')}/snapshot={int(upto)}/attempt={attempt}"
    merge(log).select(*columns).write.mode("errorifexists").parquet(path)
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    written = spark.read.schema(full).parquet(path)
    if _fingerprint(merge(log).select(*columns)) != _fingerprint(merge(written).select(*columns)):
        logger.warning("snapshot %s differs from its logs, which stay in use", path)
        return False
    _commit(spark, _snapshots_path(table), (int(upto), attempt, int(since)), _SNAPSHOT_SCHEMA)
    return True


def compact_all(
    spark: SparkSession, table: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame] | None = None, keys: Sequence[str] = ()
) -> bool:
    """Fold every batch committed so far into one snapshot; true also if there is nothing to fold."""
    done = max(snapshots(spark, table), default=-1)
    newest = max(committed(spark, table, since=done + 1), default=done)
    return newest < 0 or compact(spark, table, schema, newest, merge, keys)


def share_of_total(df: DataFrame, count_col: str, name: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` over the whole (small, aggregated) table."""
    total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(name, F.col(count_col).cast("double") / total)
