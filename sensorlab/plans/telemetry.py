"""Jobs over replicated washing-machine telemetry (``washer_telemetry``).

Most jobs start from the current readings: one row per document, its highest
revision (see :mod:`sensorlab.operators.revisions`). Three sensors share the
table, so each row fills only its own channels and the others are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.operators import clustering, distributions, features, relational, sampling, windows
from sensorlab.operators.revisions import latest_revision, revision_number
from sensorlab.plans.common import land_table
from sensorlab.session import new_location
from sensorlab.sources.tables import WASHER_TELEMETRY, washer_telemetry
from sensorlab.streaming import upsert_log

CHANNELS = ["temperature", "voltage", "flowrate", "frequency", "hardness", "speed"]
FEATURES = [f"{kind}_{c}" for c in CHANNELS for kind in ("min", "max")]
HOUR_MS = 3_600_000


def current_readings(spark: SparkSession, base_dir: str, cols: list[str] | None = None) -> DataFrame:
    """The latest revision of every telemetry document, optionally only some columns.

    Versions tied on the revision number are identical copies, so reducing a
    projection gives the projection of the reduction; projecting first lets the
    Parquet scan read only ``doc_id``, ``rev`` and the requested columns.
    """
    raw = washer_telemetry(spark, base_dir)
    if cols is not None:
        keep = ["doc_id", "rev"] + [c for c in cols if c not in ("doc_id", "rev")]
        raw = raw.select(*keep)
    return latest_revision(raw, "doc_id", "rev")


def telemetry_current_revisions(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Merge the delivered documents into the current-state table and return it.

    The table at ``path`` (a fresh one by default) has one row per document, its highest
    revision. Only documents that are new or have a higher revision than the table are
    written, as one more committed batch; running again adds nothing, and a run that
    stopped half-way leaves nothing that readers see.
    """
    table = path or new_location(spark, "tables", "telemetry_current")
    batches = upsert_log.committed(spark, table)
    cols = WASHER_TELEMETRY.fieldNames()
    newest = current_readings(spark, base_dir)
    if batches:
        known = upsert_log.read_log(spark, table, WASHER_TELEMETRY).groupBy("doc_id").agg(
            F.max(revision_number()).alias("_known")
        )
        newer = F.col("_known").isNull() | (revision_number() > F.col("_known"))
        newest = newest.join(known, "doc_id", "left").where(newer).select(*cols)
    upsert_log.write_batch(newest, table, max(batches, default=-1) + 1)
    return latest_revision(upsert_log.read_log(spark, table, WASHER_TELEMETRY).select(*cols))


def telemetry_time_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest reading time over all rows, and the row count."""
    return relational.time_extent(washer_telemetry(spark, base_dir), "ts")


def telemetry_sorted_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current reading in one global order by time, then document id."""
    return relational.sort_by(current_readings(spark, base_dir), ["ts", "doc_id"])


def telemetry_earliest_readings(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` earliest current readings, in time order."""
    return relational.first_rows(current_readings(spark, base_dir), n, ["ts", "doc_id"])


def voltage_zoom_window(
    spark: SparkSession, base_dir: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Voltage readings with ``start < ts <= end`` in time order (default: the first hour)."""
    cur = current_readings(spark, base_dir, ["device_id", "ts", "voltage"])
    lo = F.lit(start) if start is not None else cur.agg(F.min("ts")).scalar()
    hi = F.lit(end) if end is not None else lo + F.lit(HOUR_MS)
    window = relational.filter_time_range(cur, "ts", lo, hi, "voltage")
    return window.select("device_id", "doc_id", "ts", "voltage").orderBy("ts", "doc_id")


def voltage_run_series_sample(
    spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """A repeatable random share of the voltage readings, time-ordered, for a run chart."""
    cur = current_readings(spark, base_dir, ["ts", "voltage"])
    return distributions.run_series(cur, "ts", "voltage", ["doc_id"], seed, fraction)


def voltage_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of voltage over the current readings."""
    return distributions.box_stats(current_readings(spark, base_dir, ["voltage"]), "voltage")


def voltage_box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current readings outside the voltage box-plot fences, marked low or high."""
    cur = current_readings(spark, base_dir, ["device_id", "ts", "voltage"])
    out = distributions.box_outliers(cur, "voltage")
    return out.select("device_id", "doc_id", "ts", "voltage", "side")


def voltage_box_stats_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate voltage quartiles and fences from a fixed-size sketch."""
    return distributions.box_stats_approx(current_readings(spark, base_dir, ["voltage"]), "voltage")


def hardness_histogram(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of water hardness, empty bins included."""
    return distributions.histogram(current_readings(spark, base_dir, ["hardness"]), "hardness", bins)


DAY_MS = 86_400_000


def telemetry_daily_voltage_profile(spark: SparkSession, base_dir: str, limit: int = 250) -> DataFrame:
    """Per machine and UTC day of ``ts``: voltage quartiles, mean and readings above ``limit``.

    Exact quartiles per group with ``percentile`` (its buffer holds one entry per
    distinct voltage, merged map-side), so a busy machine-day costs no more than
    its distinct values.
    """
    cur = current_readings(spark, base_dir, ["device_id", "ts", "voltage"]).where(F.col("voltage").isNotNull())
    day = (F.floor(F.col("ts") / F.lit(DAY_MS)) * F.lit(DAY_MS)).cast("long").alias("day_start")
    v = F.col("voltage").cast("double")
    return (
        cur.groupBy("device_id", day)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(v).alias("mean"),
            F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
            F.count(F.when(F.col("voltage") > F.lit(limit), F.lit(1))).alias("n_high"),
        )
        .select(
            "device_id", "day_start", "n", "mean",
            F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
            "n_high",
        )
    )


def fluid_scatter_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable random share of complete (hardness, temperature, flowrate) triples."""
    axes = ["hardness", "temperature", "flowrate"]
    return distributions.scatter_points(current_readings(spark, base_dir, axes), axes, ["doc_id"], seed, fraction)


SENSOR_CHANNELS = ["voltage", "frequency", "speed", "hardness", "temperature", "flowrate", "fluidlevel"]


def telemetry_machine_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current reading completed with the last known values of the machine's other sensors.

    ``oldest_ts`` tells how old the oldest of these values is. A late reading counts from its own
    time on, and a corrected one replaces the value that it corrects wherever that was carried on.
    """
    cur = current_readings(spark, base_dir, ["device_id", "ts", *SENSOR_CHANNELS])
    cur = cur.select("device_id", "doc_id", "ts", *SENSOR_CHANNELS)
    return windows.last_known(cur, SENSOR_CHANNELS, "ts", ["device_id", "ts", "doc_id"], ["device_id"])


# -- sliding windows -----------------------------------------------------------


def rolling_features(current: DataFrame, keyed: bool = True) -> DataFrame:
    """Forward 11-reading rolling min/max of the six channels for every current reading.

    Keyed by machine, frames follow each machine's readings in (ts, doc_id)
    order; unkeyed, the whole table is one series in (ts, device_id, doc_id) order.
    """
    if keyed:
        order, part = ["device_id", "ts", "doc_id"], ["device_id"]
    else:
        order, part = ["ts", "device_id", "doc_id"], []
    slim = current.select("device_id", "doc_id", "ts", *CHANNELS)
    rolled = windows.rolling_min_max(slim, CHANNELS, order, part, following=10)
    return rolled.select("device_id", "doc_id", "ts", *FEATURES)


def complete_features(rolled: DataFrame) -> DataFrame:
    """Readings whose frame saw every channel: all 12 features present."""
    return relational.filter_not_null(rolled, FEATURES)


def telemetry_rolling_min_max(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write and return the per-machine rolling min/max table for every current reading."""
    cur = current_readings(spark, base_dir, ["device_id", "ts", *CHANNELS])
    return land_table(rolling_features(cur), "telemetry_rolling", path)


def window_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The complete per-machine window features, not yet written."""
    return complete_features(rolling_features(current_readings(spark, base_dir, ["device_id", "ts", *CHANNELS])))


def telemetry_window_features(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write and return the window feature table: readings whose frame saw every channel."""
    return land_table(window_feature_rows(spark, base_dir), "telemetry_window_features", path)


def telemetry_window_features_unkeyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The window features with the whole table as one series, ignoring machines."""
    cur = current_readings(spark, base_dir, ["device_id", "ts", *CHANNELS])
    return complete_features(rolling_features(cur, keyed=False))


def window_rows_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current readings in, complete feature rows out, and the difference."""
    rolled = rolling_features(current_readings(spark, base_dir, ["device_id", "ts", *CHANNELS]))
    complete = F.when(relational.all_not_null(FEATURES), 1).otherwise(0)
    return rolled.agg(
        F.count(F.lit(1)).alias("rows_in"), F.sum(complete).cast("bigint").alias("rows_out")
    ).select(
        "rows_in",
        F.coalesce(F.col("rows_out"), F.lit(0)).cast("bigint").alias("rows_out"),
        (F.col("rows_in") - F.coalesce(F.col("rows_out"), F.lit(0))).cast("bigint").alias("rows_dropped"),
    )


def window_features_pca(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Scores of every complete feature row on the first three principal components."""
    feats = land_table(window_feature_rows(spark, base_dir), "telemetry_window_features")
    scored = features.pca_project(feats, FEATURES, k, "pc")
    return scored.select("device_id", "doc_id", "ts", *[f"pc{j + 1}" for j in range(k)])


def window_feature_loadings(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """What the principal components are made of: each feature's loading and each component's share of the variance."""
    return features.component_loadings(land_table(window_feature_rows(spark, base_dir), "telemetry_window_features"), FEATURES, k)


def telemetry_machine_states(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Every reading with the machine state it belongs to, and whether it fits that state.

    The two states are clusters of the projected window features. A reading is an anomaly if it
    lies further from the mean of its state than the upper box-plot fence of these distances.
    Writes the table and returns it.
    """
    scores = ["pc1", "pc2", "pc3"]
    projected = land_table(window_features_pca(spark, base_dir), "window_features_pca")
    grouped = clustering.kmeans_assign(projected, scores, k=2, seed=1)[0].withColumnRenamed("cluster", "state")
    placed = land_table(clustering.distance_to_mean(grouped, scores, "state"), "machine_states")
    limits = distributions.group_quartiles(placed, ["state"], "distance")
    limits = limits.select("state", (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_limit"))
    # One row per state.
    flagged = placed.join(F.broadcast(limits), "state").withColumn("is_anomaly", F.col("distance") > F.col("_limit"))
    return land_table(
        flagged.select("device_id", "doc_id", "ts", "state", "distance", "is_anomaly"), "telemetry_machine_states", path
    )


def pca_scatter_sample(spark: SparkSession, base_dir: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """A repeatable random share of the component scores as dimension1 to dimension3."""
    scores = window_features_pca(spark, base_dir)
    kept = sampling.bernoulli_sample(scores, fraction, seed, ["doc_id"])
    return kept.select(
        "doc_id",
        F.col("pc1").alias("dimension1"),
        F.col("pc2").alias("dimension2"),
        F.col("pc3").alias("dimension3"),
    )


# -- reference SQL (DuckDB, over a view named washer_telemetry) -----------------

CURRENT_READINGS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY doc_id
      ORDER BY TRY_CAST(split_part(rev, '-', 1) AS BIGINT) DESC NULLS LAST, rev DESC) AS _rn
  FROM washer_telemetry)
WHERE _rn = 1
"""

TIME_EXTENT_SQL = """
SELECT min(ts) AS min_ts, max(ts) AS max_ts, count(*)::BIGINT AS n_rows FROM washer_telemetry
"""

SORTED_BY_TIME_SQL = f"SELECT * FROM ({CURRENT_READINGS_SQL}) ORDER BY ts, doc_id"

EARLIEST_READINGS_SQL = f"SELECT * FROM ({CURRENT_READINGS_SQL}) ORDER BY ts, doc_id LIMIT 20"

ZOOM_WINDOW_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}), s AS (SELECT min(ts) AS t0 FROM cur)
SELECT device_id, doc_id, ts, voltage FROM cur, s
WHERE voltage IS NOT NULL AND ts > t0 AND ts <= t0 + 3600000
ORDER BY ts, doc_id
"""

BOX_STATS_SQL = f"""
WITH v AS (SELECT voltage::DOUBLE AS v FROM ({CURRENT_READINGS_SQL}) WHERE voltage IS NOT NULL),
q AS (SELECT count(*)::BIGINT AS n, avg(v) AS mean, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5::DOUBLE * (q3 - q1) AS lower_fence,
             q3 + 1.5::DOUBLE * (q3 - q1) AS upper_fence FROM q)
SELECT n, mean, q1, median, q3, iqr, lower_fence, upper_fence,
       (SELECT min(v) FROM v WHERE v >= lower_fence) AS whisker_low,
       (SELECT max(v) FROM v WHERE v <= upper_fence) AS whisker_high,
       (SELECT count(*) FROM v WHERE v < lower_fence OR v > upper_fence)::BIGINT AS n_outliers
FROM f
"""

BOX_OUTLIERS_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
v AS (SELECT voltage::DOUBLE AS v FROM cur WHERE voltage IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v),
f AS (SELECT q1 - 1.5::DOUBLE * (q3 - q1) AS lo, q3 + 1.5::DOUBLE * (q3 - q1) AS hi FROM q)
SELECT device_id, doc_id, ts, voltage, CASE WHEN voltage < lo THEN 'low' ELSE 'high' END AS side
FROM cur, f WHERE voltage < lo OR voltage > hi
"""

HARDNESS_HISTOGRAM_SQL = f"""
WITH v AS (SELECT hardness::DOUBLE AS v FROM ({CURRENT_READINGS_SQL}) WHERE hardness IS NOT NULL),
e0 AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v),
e AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi, n FROM e0),
w AS (SELECT lo, (hi - lo) / 10.0::DOUBLE AS width, n FROM e),
c AS (SELECT least(floor((v - lo) / width)::INT, 9) AS bin, count(*) AS n FROM v, w GROUP BY 1),
b AS (SELECT range::INT AS bin FROM range(10))
SELECT b.bin, lo + b.bin * width AS lower, lo + (b.bin + 1) * width AS upper, coalesce(c.n, 0)::BIGINT AS n
FROM b CROSS JOIN w LEFT JOIN c ON b.bin = c.bin
WHERE w.n > 0
"""


def rolling_sql(keyed: bool, complete_only: bool) -> str:
    """Forward 11-reading min/max per channel as a plain SQL window."""
    if keyed:
        frame = "PARTITION BY device_id ORDER BY ts, doc_id"
    else:
        frame = "ORDER BY ts, device_id, doc_id"
    feats = ",\n       ".join(
        f"{kind}({c}) OVER w AS {kind}_{c}" for c in CHANNELS for kind in ("min", "max")
    )
    sql = f"""
SELECT device_id, doc_id, ts,
       {feats}
FROM ({CURRENT_READINGS_SQL})
WINDOW w AS ({frame} ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING)
"""
    if complete_only:
        cond = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
        sql = f"SELECT * FROM ({sql}) WHERE {cond}"
    return sql


ROLLING_MIN_MAX_SQL = rolling_sql(keyed=True, complete_only=False)
WINDOW_FEATURES_SQL = rolling_sql(keyed=True, complete_only=True)
WINDOW_FEATURES_UNKEYED_SQL = rolling_sql(keyed=False, complete_only=True)

ROWS_DROPPED_SQL = f"""
SELECT i.n AS rows_in, o.n AS rows_out, (i.n - o.n)::BIGINT AS rows_dropped
FROM (SELECT count(*)::BIGINT AS n FROM ({CURRENT_READINGS_SQL})) i,
     (SELECT count(*)::BIGINT AS n FROM ({WINDOW_FEATURES_SQL})) o
"""

DAILY_VOLTAGE_PROFILE_SQL = f"""
SELECT device_id, (floor(ts / 86400000) * 86400000)::BIGINT AS day_start, count(*)::BIGINT AS n,
       avg(voltage::DOUBLE) AS mean,
       quantile_cont(voltage::DOUBLE, 0.25) AS q1, quantile_cont(voltage::DOUBLE, 0.5) AS median,
       quantile_cont(voltage::DOUBLE, 0.75) AS q3,
       count(*) FILTER (WHERE voltage > 250)::BIGINT AS n_high
FROM ({CURRENT_READINGS_SQL})
WHERE voltage IS NOT NULL
GROUP BY 1, 2
"""

_KNOWN_SQL = ", ".join(f"last_value({c} IGNORE NULLS) OVER so_far AS {c}" for c in SENSOR_CHANNELS)
_KNOWN_AT_SQL = ", ".join(
    f"last_value(CASE WHEN {c} IS NOT NULL THEN ts END IGNORE NULLS) OVER so_far" for c in SENSOR_CHANNELS
)
MACHINE_SNAPSHOTS_SQL = f"""
SELECT device_id, doc_id, ts, {_KNOWN_SQL}, least({_KNOWN_AT_SQL}) AS oldest_ts
FROM ({CURRENT_READINGS_SQL})
WINDOW so_far AS (PARTITION BY device_id ORDER BY ts, doc_id ROWS UNBOUNDED PRECEDING)
"""
