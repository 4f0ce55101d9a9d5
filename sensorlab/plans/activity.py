"""Jobs over labelled accelerometer samples (``accel_samples``).

A sample is identified by ``(source, seq)``; repeated ingestion leaves identical
copies, which every job counts as separate rows. "Points" are samples with all
three axes present. Random choices hash ``(source, seq)`` with the seed, so they
repeat on any cluster layout.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.functions.randomness import uniform
from sensorlab.operators import clustering, correlation, distributions, features, profile, relational, sampling
from sensorlab.operators.supervised import classifier, fit_and_score_classifier, fit_class_model
from sensorlab.plans.common import land_table, one_row
from sensorlab.session import new_location
from sensorlab.sources.tables import accel_samples

logger = logging.getLogger(__name__)

AXES = ["x", "y", "z"]
SAMPLE_KEY = ["source", "seq"]
SCORE_SCHEMA = "n_rows bigint, n_train bigint, n_test bigint, accuracy double, majority_rate double"


def points(df: DataFrame) -> DataFrame:
    """Samples whose three axes are all present."""
    return relational.filter_not_null(df, AXES)


# -- profiling ---------------------------------------------------------------


def activity_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How imbalanced the activity classes are: one row over the per-class row counts."""
    return profile.class_imbalance(accel_samples(spark, base_dir), "class")


def activity_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per class, smallest first, with the 1-based ``rank``: the bar chart's data."""
    return profile.ranked_class_counts(accel_samples(spark, base_dir), "class")


def activity_distinct_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct activity classes, compared exactly as stored."""
    return profile.distinct_values(accel_samples(spark, base_dir), "class")


def activity_label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label encoding of the feature jobs: class index by descending point count."""
    return profile.label_index(points(accel_samples(spark, base_dir)), "class", "class_index").select(
        "class", "n_rows", "class_index"
    )


def activity_recording_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data quality per recording file: size, repeated ingestion and sensor dropouts.

    One row per ``source``: its class (and how many classes it carries), rows,
    distinct sample indexes, rows that repeat an earlier ``(source, seq)``, rows
    that lost all three axes and rows that lost only some. One scan: a first
    aggregation keyed by sample spreads a long recording over many tasks, and the
    per-file totals add up its one row per sample. The class is a key until only
    a few rows per file are left: a maximum of text would sort the whole table.
    """
    accel = accel_samples(spark, base_dir)
    missing = sum((F.col(a).isNull().cast("int") for a in AXES), F.lit(0))
    # Rows equal in (source, seq) are copies, so each sample carries one class.
    per_sample = accel.groupBy("source", "seq", "class").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(missing == 3, 1).otherwise(0)).alias("_drop"),
        F.sum(F.when((missing > 0) & (missing < 3), 1).otherwise(0)).alias("_part"),
    )
    per_class = per_sample.groupBy("source", "class").agg(
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_samples"),
        F.sum("_drop").alias("_drop"),
        F.sum("_part").alias("_part"),
    )
    return per_class.groupBy("source").agg(
        F.max("class").alias("class"),
        F.count("class").cast("bigint").alias("n_classes"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.sum("_samples").cast("bigint").alias("n_samples"),
        F.sum(F.col("_n") - F.col("_samples")).cast("bigint").alias("n_repeated"),
        F.sum("_drop").cast("bigint").alias("n_dropout"),
        F.sum("_part").cast("bigint").alias("n_partial"),
    )


# -- filters -----------------------------------------------------------------


def accel_open_range_filter(spark: SparkSession, base_dir: str, lo: int = 50, hi: int = 75) -> DataFrame:
    """Samples with ``lo < x < hi``: their number and the total of x."""
    kept = relational.filter_open_range(accel_samples(spark, base_dir), "x", lo, hi)
    return relational.count_and_sum(kept, "x", "n_rows", "sum_x")


def activity_rows_for_class(spark: SparkSession, base_dir: str, cls: str = "wave_hand") -> DataFrame:
    """All samples of one class, matched literally."""
    return relational.filter_equals(accel_samples(spark, base_dir), "class", cls)


def python_predicate_filter(
    spark: SparkSession,
    base_dir: str,
    fn: Callable[[Any], bool] = lambda value: value is not None and value > 50,
    col: str = "x",
) -> DataFrame:
    """Samples for which a user's Python predicate on one column holds (default: x > 50)."""
    return relational.filter_callable(accel_samples(spark, base_dir), fn, col)


def accel_axis_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of axes over all points."""
    return correlation.correlation_matrix(points(accel_samples(spark, base_dir)), AXES)


# -- sampling ----------------------------------------------------------------


def activity_bernoulli_sample(
    spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """A repeatable sample keeping each sample with probability ``fraction``."""
    return sampling.bernoulli_sample(accel_samples(spark, base_dir), fraction, seed, SAMPLE_KEY)


def activity_train_test_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Every point once, marked ``train`` (about 80%) or ``test``."""
    return sampling.split_column(points(accel_samples(spark, base_dir)), seed, SAMPLE_KEY, (0.8, 0.2))


def balanced_samples(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Every class cut at random to the size of the smallest class."""
    return sampling.undersample(accel_samples(spark, base_dir), "class", seed, SAMPLE_KEY)


def activity_undersample(spark: SparkSession, base_dir: str, seed: int = 42, path: str | None = None) -> DataFrame:
    """Write and return the class-balanced table: exactly m rows per class."""
    return land_table(balanced_samples(spark, base_dir, seed), "activity_balanced", path)


# -- features ----------------------------------------------------------------


def activity_min_max_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each axis scaled to [0, 1] over all points, as ``features_minmax``."""
    return features.min_max_scale(points(accel_samples(spark, base_dir)), AXES, "features_minmax")


def activity_feature_etl(
    spark: SparkSession, base_dir: str, path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Model inputs per point: label index, one-hot class code, features and L1-normalised features.

    Writes the feature table and saves the fitted pipeline (label mapping
    included) for scoring new samples: at ``model_path``, or else in a new folder
    that the log names.
    """
    table, model = features.feature_table(points(accel_samples(spark, base_dir)), "class", AXES)
    model_path = model_path or new_location(spark, "models", "activity_features")
    model.write().save(model_path)
    logger.info("feature pipeline saved to %s", model_path)
    out = table.select(*accel_samples(spark, base_dir).columns, "classIndex", "categoryVec", "features", "features_norm")
    return land_table(out, "activity_features", path)


# -- recordings ---------------------------------------------------------------

RECORDING_NAME = re.compile(r"acc-([0-9]{8})-([0-9]{6})-([^-]+)-([^-]+)-([^-]+)\.txt")
MEASURES = [f"{kind}_{axis}" for kind in ("mean", "stddev") for axis in AXES]
SAMPLES_PER_TASK = 500_000  # distinct samples that a task of the catalogue holds in memory


def recording_details(name: str) -> tuple[datetime, str, str] | None:
    """Time, activity and person from a file name such as ``acc-20300314-091244-jog-u07031-r00012.txt``."""
    parts = RECORDING_NAME.fullmatch(name)
    if parts is None:
        return None
    day, time = parts[1], parts[2]
    try:
        recorded_at = datetime(*(int(x) for x in (day[:4], day[4:6], day[6:], time[:2], time[2:4], time[4:])))
    except ValueError:  # no such date or time of day
        return None
    return recorded_at, parts[3], parts[4]


def activity_recording_catalog(
    spark: SparkSession, base_dir: str, details: Callable[[str], tuple | None] = recording_details
) -> DataFrame:
    """One row per recording file with what its name says and whether its labels agree.

    ``details`` maps a file name to ``(recorded_at, activity, person)`` or None. It runs once per
    file, after the samples have been counted.
    """
    accel = accel_samples(spark, base_dir)
    # Least and greatest text need sorted rows, so they are taken of the few distinct labels of a file.
    labels = accel.select("source", "class").distinct().groupBy(F.col("source").alias("_file")).agg(
        F.min("class").alias("_low"),
        F.max("class").alias("_high"),
        F.count_if(F.col("class").isNull()).alias("_unlabelled"),
    )
    # Dealt out before they are counted, so no task holds the distinct samples of its whole input.
    parts = max(1, accel.count() // SAMPLES_PER_TASK)
    samples = accel.select("source", "seq").repartition(parts, "source", "seq").distinct()
    counts = samples.groupBy("source").agg(F.count("seq").alias("n_samples"))
    files = counts.join(labels, F.col("source").eqNullSafe(F.col("_file"))).drop("_file")
    read = relational.map_callable(
        files, details, ["source"], "recorded_at timestamp_ntz, activity string, person string", keep=files.columns
    )
    same = (F.col("_low") == F.col("activity")) & (F.col("_high") == F.col("activity")) & (F.col("_unlabelled") == 0)
    agrees = F.when(F.col("activity").isNotNull(), F.coalesce(same, F.lit(False)))
    return read.select("source", "recorded_at", "activity", "person", "n_samples", agrees.alias("label_agrees"))


def recording_measures(df: DataFrame) -> DataFrame:
    """Mean and spread of each axis per recording (``source`` and ``class``); repeated samples count once."""
    means = [F.avg(a).alias(f"mean_{a}") for a in AXES]
    spreads = [F.stddev_samp(a).alias(f"stddev_{a}") for a in AXES]
    once = df.dropDuplicates(["source", "seq", "class"])
    return once.groupBy("source", "class").agg(F.count(F.lit(1)).alias("n_rows"), *means, *spreads)


def activity_recording_outliers(spark: SparkSession, base_dir: str, whis: float = 1.5) -> DataFrame:
    """Recordings with a mean or spread beyond the box-plot fences of their class, and which it is."""
    measured = land_table(recording_measures(accel_samples(spark, base_dir)), "recording_measures")
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))
    long = measured.select("class", values.alias("v")).select("class", "v.*")
    fence = F.lit(whis) * (F.col("q3") - F.col("q1"))
    fences = (
        distributions.group_quartiles(long, ["class", "measure"], "value")
        .groupBy("class")
        .pivot("measure", MEASURES)
        .agg(F.first(F.struct((F.col("q1") - fence - 1e-9).alias("low"), (F.col("q3") + fence + 1e-9).alias("high"))))
    )
    fences = fences.select("class", *[F.col(m).alias(f"_{m}") for m in MEASURES])
    outside = [F.when((F.col(m) < F.col(f"_{m}.low")) | (F.col(m) > F.col(f"_{m}.high")), F.lit(m)) for m in MEASURES]
    found = measured.join(fences, "class").withColumn("outside", F.array_compact(F.array(*outside)))
    return found.where(F.size("outside") > 0).select("source", "class", "n_rows", *MEASURES, "outside")


def is_seen(seed: int = 42, unseen: float = 0.2) -> Column:
    """Whether a recording is one to learn from; the others are kept back whole."""
    return uniform(seed, ["source"]) >= F.lit(unseen)


def train_recording_classifier(spark: SparkSession, base_dir: str, model_path: str, seed: int = 42, trees: int = 30) -> None:
    """Fit the activity forest on the recordings to learn from and save it for scoring others."""
    seen = points(accel_samples(spark, base_dir)).where(is_seen(seed))
    estimator = classifier("forest", seed=seed, num_trees=trees, max_depth=5)
    fit_class_model(seen, AXES, estimator, "class", compress=True).write().save(model_path)


RECORDING_OUTLIERS_SQL = f"""
WITH once AS (SELECT DISTINCT source, seq, class, x, y, z FROM accel_samples),
measured AS (
    SELECT source, class, count(*) AS n_rows, {", ".join(f"avg({a}) AS mean_{a}" for a in AXES)},
           {", ".join(f"stddev_samp({a}) AS stddev_{a}" for a in AXES)}
    FROM once GROUP BY source, class
), fences AS (
    SELECT class, {", ".join(f"quantile_cont({m}, 0.25) AS q1_{m}, quantile_cont({m}, 0.75) AS q3_{m}" for m in MEASURES)}
    FROM measured GROUP BY class
), tested AS (
    SELECT source, class, n_rows, {", ".join(MEASURES)}, list_filter([{", ".join(
        f"CASE WHEN {m} < q1_{m} - 1.5 * (q3_{m} - q1_{m}) - 1e-9 OR {m} > q3_{m} + 1.5 * (q3_{m} - q1_{m}) + 1e-9 THEN '{m}' END"
        for m in MEASURES)}], lambda o: o IS NOT NULL) AS outside
    FROM measured JOIN fences USING (class)
)
SELECT * FROM tested WHERE len(outside) > 0
"""

RECORDING_CATALOG_SQL = r"""
WITH files AS (
    SELECT source, count(DISTINCT seq) AS n_samples, list(DISTINCT class) AS classes,
           regexp_extract(source, '^acc-([0-9]{8})-([0-9]{6})-([^-]+)-([^-]+)-([^-]+)\.txt$', ['day', 'time', 'activity', 'person']) AS p
    FROM accel_samples GROUP BY source
), read AS (
    SELECT *, try_strptime(p.day || p.time, '%Y%m%d%H%M%S') AS recorded_at FROM files
)
SELECT source, recorded_at, CASE WHEN recorded_at IS NOT NULL THEN p.activity END AS activity,
       CASE WHEN recorded_at IS NOT NULL THEN p.person END AS person, n_samples,
       CASE WHEN recorded_at IS NOT NULL THEN classes = [p.activity] END AS label_agrees
FROM read
"""


# -- clustering --------------------------------------------------------------


def activity_class_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the classes separate in raw space: mean silhouette with classes as clusters."""
    pts = points(accel_samples(spark, base_dir))
    weighted = clustering.point_weights(pts, AXES, ["class"]).persist()
    try:
        counts = weighted.agg(
            F.sum(clustering.WEIGHT).cast("long").alias("n"), F.count_distinct("class").alias("k")
        ).first()
        score = clustering.silhouette(weighted, AXES, "class", clustering.WEIGHT)
    finally:
        weighted.unpersist()
    return one_row(
        spark,
        "n_points bigint, n_classes bigint, silhouette double",
        (counts["n"] or 0, counts["k"], score),
    )


def activity_kmeans(spark: SparkSession, base_dir: str, k: int = 14, seed: int = 1) -> DataFrame:
    """Cluster raw points into k groups; every point gets its cluster."""
    pts = points(accel_samples(spark, base_dir)).select("source", "seq", *AXES)
    scored, _ = clustering.kmeans_assign(pts, AXES, k, seed)
    return scored.select("source", "seq", *AXES, F.col("cluster").cast("int"))


def activity_kmeans_sweep(spark: SparkSession, base_dir: str, ks: range = range(2, 21), seed: int = 1) -> DataFrame:
    """Silhouette and cost of k-means for each k, over one cached copy of the points."""
    pts = points(accel_samples(spark, base_dir))
    rows = clustering.kmeans_sweep(pts, AXES, ks, seed)
    return spark.createDataFrame(rows, "k int, cost double, silhouette double")


def activity_kmeans_normalized(spark: SparkSession, base_dir: str, k: int = 14, seed: int = 1) -> DataFrame:
    """k-means on L1-normalised points, scored by silhouette in raw space."""
    pts = points(accel_samples(spark, base_dir)).select("source", "seq", *AXES)
    norm = pts.select("*", *[c.alias(f"n{a}") for c, a in zip(features.l1_normalized(AXES), AXES)])
    scored, _ = clustering.kmeans_assign(norm, ["nx", "ny", "nz"], k, seed)
    raw = clustering.point_weights(scored, AXES, ["cluster"])
    score = clustering.silhouette(raw, AXES, "cluster", clustering.WEIGHT)
    out = scored.select("source", "seq", "nx", "ny", "nz", "cluster")
    return out.withColumn("silhouette_raw", F.lit(score).cast("double"))


def activity_kmeans_rescaled(
    spark: SparkSession, base_dir: str, k: int = 14, seed: int = 1, factor: int = 10
) -> DataFrame:
    """k-means after multiplying x by ``factor``; x10 moves to the end of the feature vector."""
    pts = points(accel_samples(spark, base_dir))
    rescaled = features.rescale_column(pts.select("source", "seq", *AXES), "x", factor, "x10")
    scored, _ = clustering.kmeans_assign(rescaled, ["y", "z", "x10"], k, seed)
    return scored.select("source", "seq", "y", "z", "x10", F.col("cluster").cast("int"))


def activity_gaussian_mixture(spark: SparkSession, base_dir: str, k: int = 14, seed: int = 1) -> DataFrame:
    """Soft clustering of raw points: the most likely component and all membership probabilities."""
    pts = points(accel_samples(spark, base_dir)).select("source", "seq", *AXES)
    out = clustering.gaussian_mixture(pts, AXES, k, seed)
    return out.select("source", "seq", "cluster", "probability")


def activity_clustering_comparison(spark: SparkSession, base_dir: str, k: int = 14, seed: int = 1) -> DataFrame:
    """Silhouettes of four ways to cluster the same points: raw, L1-normalised, x times 10, and a Gaussian mixture.

    ``silhouette_raw`` measures the clusters on the axes themselves, ``silhouette_fitted`` on
    the features that the variant was fitted on.
    """
    pts = points(accel_samples(spark, base_dir)).select(*AXES)
    normalized = [c.alias(f"n{a}") for c, a in zip(features.l1_normalized(AXES), AXES)]
    pts = land_table(pts.select("*", *normalized, (F.col("x") * 10).alias("x10")), "clustering_points")
    variants = {"raw": AXES, "normalized": ["nx", "ny", "nz"], "rescaled": ["y", "z", "x10"], "mixture": AXES}
    rows = []
    for variant, cols in variants.items():
        if variant == "mixture":
            assigned = clustering.gaussian_mixture(pts, cols, k, seed)
        else:
            assigned, _ = clustering.kmeans_assign(pts, cols, k, seed)
        weighted = clustering.point_weights(assigned, list(dict.fromkeys([*AXES, *cols])), ["cluster"]).persist()
        try:
            size = weighted.agg(F.sum(clustering.WEIGHT).cast("long"), F.count_distinct("cluster")).first()
            raw = clustering.silhouette(weighted, AXES, "cluster", clustering.WEIGHT)
            fitted = raw if cols == AXES else clustering.silhouette(weighted, cols, "cluster", clustering.WEIGHT)
        finally:
            weighted.unpersist()
        rows.append((variant, size[0] or 0, size[1], raw, fitted))
    return spark.createDataFrame(
        rows, "variant string, n_points bigint, n_clusters int, silhouette_raw double, silhouette_fitted double"
    )


# -- classification ----------------------------------------------------------

WINDOW_SAMPLES = 50
WINDOW_MEASURES = [f"{kind}_{a}" for kind in ("mean", "stddev", "min", "max") for a in AXES]


def movement_windows(df: DataFrame, size: int = WINDOW_SAMPLES) -> DataFrame:
    """Mean, spread and range of each axis over ``size`` consecutive samples of a recording.

    Repeated samples count once. Windows in which an axis has fewer than two values are left out.
    """
    # Copies meet where their window is put together, so samples are sent around a single time.
    once = df.withColumn("_window", F.floor(F.col("seq") / F.lit(size)).cast("long"))
    once = once.repartition("source", "_window").dropDuplicates([*SAMPLE_KEY, "_window"])
    measures = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    found = once.groupBy("source", "class", F.col("_window").alias("window_no")).agg(
        F.count(F.lit(1)).alias("n_rows"), *[f(a).alias(f"{kind}_{a}") for kind, f in measures.items() for a in AXES]
    )
    return relational.filter_not_null(found, WINDOW_MEASURES)


def activity_window_classifier(
    spark: SparkSession, base_dir: str, seed: int = 42, folds: int = 5, trees: int = 30
) -> DataFrame:
    """The activity of every stretch of movement, told by a forest that never saw its recording.

    Recordings are dealt whole into ``folds``; each fold is predicted by a model of the others.
    """
    fold = F.floor(uniform(seed, ["source"]) * folds).cast("int").alias("fold")
    found = land_table(movement_windows(accel_samples(spark, base_dir)).select("*", fold), "movement_windows")
    parts = []
    for k in range(folds):
        others, own = found.where(F.col("fold") != k), found.where(F.col("fold") == k)
        classes = [r["class"] for r in others.select("class").distinct().limit(2).collect()]
        if len(classes) < 2:  # nothing to choose between
            parts.append(own.withColumn("predicted", F.lit(classes[0] if classes else None).cast("string")))
            continue
        estimator = classifier("forest", seed=seed, num_trees=trees, max_depth=5)
        parts.append(fit_class_model(others, WINDOW_MEASURES, estimator, "class").transform(own))
    columns = ["source", "class", "window_no", "n_rows", *WINDOW_MEASURES, "fold", "predicted"]
    return reduce(DataFrame.unionByName, [p.select(*columns) for p in parts])


def _score_classes(spark: SparkSession, pts: DataFrame, estimator, seed: int) -> DataFrame:
    marked = sampling.split_column(pts, seed, SAMPLE_KEY, (0.8, 0.2), ("train", "test"), "_part")
    train = marked.where(F.col("_part") == "train")
    test = marked.where(F.col("_part") == "test")
    n_rows = pts.count()
    score, _ = fit_and_score_classifier(train, test, AXES, estimator, "class", index_labels=True, compress=True)
    return one_row(spark, SCORE_SCHEMA, (n_rows, score.n_train, score.n_test, score.accuracy, score.majority_rate))


def activity_logistic_classifier(
    spark: SparkSession, base_dir: str, seed: int = 42, reg: float = 0.3, l1_ratio: float = 0.8
) -> DataFrame:
    """Elastic-net multinomial logistic regression of the class on x, y, z; test accuracy."""
    est = classifier("logistic", max_iter=10, reg=reg, l1_ratio=l1_ratio, family="multinomial")
    return _score_classes(spark, points(accel_samples(spark, base_dir)), est, seed)


def activity_logistic_unpenalized(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """The multinomial logistic classifier without penalty (up to 100 iterations)."""
    est = classifier("logistic", max_iter=100, reg=0.0, l1_ratio=0.0, family="multinomial")
    return _score_classes(spark, points(accel_samples(spark, base_dir)), est, seed)


def activity_forest_classifier(spark: SparkSession, base_dir: str, seed: int = 42, trees: int = 30) -> DataFrame:
    """A 30-tree random forest of the class on x, y, z; test accuracy."""
    est = classifier("forest", seed=seed, num_trees=trees, max_depth=5)
    return _score_classes(spark, points(accel_samples(spark, base_dir)), est, seed)


def activity_balanced_forest(spark: SparkSession, base_dir: str, seed: int = 42, trees: int = 30) -> DataFrame:
    """Undersample every class, then split, fit and score the 30-tree forest in one job."""
    balanced = land_table(points(balanced_samples(spark, base_dir, seed)), "balanced_points")
    est = classifier("forest", seed=seed, num_trees=trees, max_depth=5)
    return _score_classes(spark, balanced, est, seed + 1)


# -- reference SQL (DuckDB, over a view named accel_samples) --------------------

POINTS_SQL = "SELECT * FROM accel_samples WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL"

CLASS_BALANCE_SQL = """
WITH c AS (SELECT class, count(*) AS n FROM accel_samples GROUP BY class)
SELECT count(*)::BIGINT AS n_classes,
       min(n)::BIGINT AS min_count,
       max(n)::BIGINT AS max_count,
       avg(n)::DOUBLE AS mean_count,
       stddev_samp(n)::DOUBLE AS stddev_count,
       max(n)::DOUBLE / min(n)::DOUBLE AS minmaxratio
FROM c
"""

CLASS_COUNTS_SQL = """
SELECT class, n_rows, (row_number() OVER (ORDER BY n_rows, class))::INT AS rank
FROM (SELECT class, count(*)::BIGINT AS n_rows FROM accel_samples GROUP BY class)
ORDER BY rank
"""

DISTINCT_CLASSES_SQL = "SELECT DISTINCT class FROM accel_samples"

LABEL_INDEX_SQL = f"""
SELECT class, n_rows, (row_number() OVER (ORDER BY n_rows DESC, class) - 1)::DOUBLE AS class_index
FROM (SELECT class, count(*)::BIGINT AS n_rows FROM ({POINTS_SQL}) GROUP BY class)
"""

OPEN_RANGE_SQL = """
SELECT count(*)::BIGINT AS n_rows, coalesce(sum(x), 0)::BIGINT AS sum_x
FROM accel_samples WHERE x > 50 AND x < 75
"""

ROWS_FOR_CLASS_SQL = "SELECT * FROM accel_samples WHERE class = 'wave_hand'"

PREDICATE_FILTER_SQL = "SELECT * FROM accel_samples WHERE x > 50"


def correlation_sql(relation: str, cols: list[str]) -> str:
    """Long-form Pearson matrix; NULL off the diagonal for a constant column."""
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, 1.0::DOUBLE AS corr")
            else:
                value = f"CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END"
                parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {value} AS corr FROM ({relation})")
    return "\nUNION ALL\n".join(parts)


AXIS_CORRELATION_SQL = correlation_sql(POINTS_SQL, AXES)

MIN_MAX_SCALE_SQL = f"""
WITH p AS ({POINTS_SQL}),
e AS (SELECT min(x)::DOUBLE AS lx, max(x)::DOUBLE AS hx, min(y)::DOUBLE AS ly, max(y)::DOUBLE AS hy,
             min(z)::DOUBLE AS lz, max(z)::DOUBLE AS hz FROM p)
SELECT p.*, [CASE WHEN hx = lx THEN 0.5 ELSE (x - lx) / (hx - lx) END,
             CASE WHEN hy = ly THEN 0.5 ELSE (y - ly) / (hy - ly) END,
             CASE WHEN hz = lz THEN 0.5 ELSE (z - lz) / (hz - lz) END] AS features_minmax
FROM p, e
"""

FEATURE_ETL_SQL = f"""
WITH p AS ({POINTS_SQL}),
idx AS (SELECT class, (row_number() OVER (ORDER BY n DESC, class) - 1)::DOUBLE AS ci
        FROM (SELECT class, count(*) AS n FROM p GROUP BY class)),
m AS (SELECT count(*) AS m FROM idx)
SELECT p.*, idx.ci AS classIndex,
       list_transform(range(m.m - 1), lambda i: CASE WHEN i = idx.ci THEN 1.0 ELSE 0.0 END::DOUBLE) AS categoryVec,
       [x::DOUBLE, y::DOUBLE, z::DOUBLE] AS features,
       CASE WHEN abs(x) + abs(y) + abs(z) > 0
            THEN [x / (abs(x) + abs(y) + abs(z))::DOUBLE, y / (abs(x) + abs(y) + abs(z))::DOUBLE,
                  z / (abs(x) + abs(y) + abs(z))::DOUBLE]
            ELSE [0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE] END AS features_norm
FROM p JOIN idx USING (class), m
"""

# Silhouette from per-class counts, vector sums and squared-norm sums: the mean
# squared distance from x to class C is |x|^2 + S_C/N_C - 2 x.Y_C/N_C.
CLASS_SILHOUETTE_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS pid, class, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z
           FROM ({POINTS_SQL})),
s AS (SELECT class, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(z) AS sz,
             sum(x * x + y * y + z * z) AS ss FROM p GROUP BY class),
d AS (SELECT pid, p.class = s.class AS own, s.n AS n,
             (x * x + y * y + z * z) + s.ss / s.n - 2 * (x * s.sx + y * s.sy + z * s.sz) / s.n AS dist
      FROM p CROSS JOIN s),
per AS (SELECT pid,
               max(CASE WHEN own THEN n END) AS n_own,
               max(CASE WHEN own AND n > 1 THEN dist * n / (n - 1) END) AS a,
               min(CASE WHEN NOT own THEN dist END) AS b
        FROM d GROUP BY pid),
sc AS (SELECT CASE WHEN n_own = 1 OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
       FROM per)
SELECT (SELECT count(*) FROM p)::BIGINT AS n_points,
       (SELECT count(*) FROM s)::BIGINT AS n_classes,
       CASE WHEN (SELECT count(*) FROM s) < 2 THEN NULL ELSE avg(s) END::DOUBLE AS silhouette
FROM sc
"""

RECORDING_QUALITY_SQL = """
SELECT source, max(class) AS class, count(DISTINCT class)::BIGINT AS n_classes,
       count(*)::BIGINT AS n_rows, count(DISTINCT seq)::BIGINT AS n_samples,
       (count(*) - count(DISTINCT seq))::BIGINT AS n_repeated,
       sum(CASE WHEN x IS NULL AND y IS NULL AND z IS NULL THEN 1 ELSE 0 END)::BIGINT AS n_dropout,
       sum(CASE WHEN (x IS NULL OR y IS NULL OR z IS NULL) AND NOT (x IS NULL AND y IS NULL AND z IS NULL)
                THEN 1 ELSE 0 END)::BIGINT AS n_partial
FROM accel_samples GROUP BY source
"""
