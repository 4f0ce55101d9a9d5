"""Clustering and its evaluation: k-means, k sweeps, Gaussian mixtures, silhouettes.

Fits are ``pyspark.ml`` estimators: each iteration is one distributed pass that
aggregates per-cluster sums, and only k centres travel to the driver.

Sensor readings repeat: accelerometer axes are small integer counts, so a large
table holds far fewer distinct points than rows. :func:`point_weights` collapses
identical points into one row weighted by its multiplicity (a map-side combined
aggregation). Weighted k-means and mixture fits on those rows optimise exactly
the same objective as on the raw rows, at a cost bounded by the number of
distinct points instead of the table size. Scoring every row afterwards is a
projection with no shuffle.

The silhouette under squared Euclidean distance needs, per cluster, only the
point count N, the vector sum Y and the squared-norm sum S: the mean squared
distance from x to cluster C is ``|x|^2 + S/N - 2 x.Y/N``. Those k rows of
statistics are the only thing collected; each point then scores with plain
column arithmetic, O(n * k) work and no pairs of points.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel, KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT = "_weight"


def assemble(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Add a dense vector column of the given numeric columns, in order."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error").transform(df)


def point_weights(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Identical rows of ``cols`` (and ``extra``) collapsed, with their multiplicity as ``_weight``."""
    return df.groupBy(*cols, *extra).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))


ROWS_PER_PARTITION = 10_000
STARTS = 4  # k-means fits from different starts, of which the most settled is kept


def fit_input(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Weighted distinct points, assembled and persisted, about ``ROWS_PER_PARTITION`` per partition.

    The points alone decide the number of partitions, which point goes where, and the order
    inside. The k-means|| start samples per partition, so a seeded fit starts alike on
    any cluster and with any shuffle settings.
    """
    weighted = point_weights(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = max(1, -(-weighted.count() // ROWS_PER_PARTITION))
        placed = weighted.repartition(parts, *cols).sortWithinPartitions(*cols)
        data = assemble(placed, cols).persist(StorageLevel.MEMORY_AND_DISK)
        data.count()
    finally:
        weighted.unpersist()
    return data


def kmeans_fit(
    df: DataFrame,
    features: str = "features",
    k: int = 14,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
    weight: str | None = None,
) -> KMeansModel:
    """Fit k-means (k-means|| start) under Euclidean distance, optionally weighted."""
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=features, predictionCol="cluster")
    if weight:
        km = km.setWeightCol(weight)
    return km.fit(df)


def _weight(weight: str | None) -> Column:
    return F.col(weight).cast("double") if weight else F.lit(1.0)


def _cluster_stats(df: DataFrame, cols: Sequence[str], prediction: str, weight: str | None) -> list:
    """Per cluster: weighted count ``n``, squared-norm sum ``s`` and vector sums ``y<i>`` (k rows)."""
    w = _weight(weight)
    x = [F.col(c).cast("double") for c in cols]
    sq = reduce(lambda p, q: p + q, [v * v for v in x])
    return (
        df.groupBy(prediction)
        .agg(F.sum(w).alias("n"), F.sum(w * sq).alias("s"), *[F.sum(w * v).alias(f"y{i}") for i, v in enumerate(x)])
        .collect()
    )


def silhouette(
    df: DataFrame, cols: Sequence[str], prediction: str = "cluster", weight: str | None = None
) -> float | None:
    """Mean silhouette under squared Euclidean distance; None with fewer than two clusters.

    Each row stands for ``weight`` identical points (1 without a weight column).
    For a point of cluster A, ``a`` is its mean distance to the other points of A
    (its own copies count, at distance 0) and ``b`` the least mean distance to
    another cluster. A point alone in its cluster scores 0, as does one with
    ``a = b = 0``.
    """
    return silhouette_and_cost(df, cols, prediction, weight)[0]


def silhouette_and_cost(
    df: DataFrame, cols: Sequence[str], prediction: str = "cluster", weight: str | None = None
) -> tuple[float | None, float]:
    """The mean silhouette (as :func:`silhouette`) and the clustering cost, from one set of cluster sums.

    The cost is the sum over points of the squared distance to their own
    cluster's mean, ``S - |Y|^2 / N`` per cluster.
    """
    stats = _cluster_stats(df, cols, prediction, weight)
    dims = range(len(cols))
    cost = float(sum(r["s"] - sum(r[f"y{i}"] ** 2 for i in dims) / r["n"] for r in stats if r["n"]))
    if len(stats) < 2:
        return None, cost
    w = _weight(weight)
    x = [F.col(c).cast("double") for c in cols]
    sq = reduce(lambda p, q: p + q, [v * v for v in x])
    pred = F.col(prediction)
    dists, own_n, a, others = [], None, None, []
    for i, r in enumerate(stats):
        n = float(r["n"])
        dot = reduce(lambda p, q: p + q, [v * F.lit(float(r[f"y{j}"]) / n) for j, v in enumerate(x)])
        dists.append((sq + F.lit(float(r["s"]) / n) - F.lit(2.0) * dot).alias(f"_d{i}"))
        mine = pred.eqNullSafe(F.lit(r[prediction]))
        # Within the own cluster the point itself (distance 0) is not one of "the others".
        within = F.col(f"_d{i}") * F.lit(n / max(n - 1.0, 1.0))
        own_n = F.when(mine, F.lit(n)) if own_n is None else own_n.when(mine, F.lit(n))
        a = F.when(mine, within) if a is None else a.when(mine, within)
        others.append(F.when(~mine, F.col(f"_d{i}")))
    # Distances to every cluster are computed once per row, then combined.
    per_row = df.select(w.alias("_w"), pred.alias(prediction), *dists).select(
        "_w", own_n.alias("_own"), a.alias("_a"), F.least(*others).alias("_b")
    )
    top = F.greatest("_a", "_b")
    score = F.when((F.col("_own") <= 1.0) | (top <= 0.0), F.lit(0.0)).otherwise((F.col("_b") - F.col("_a")) / top)
    row = per_row.agg((F.sum(F.col("_w") * score) / F.sum("_w")).alias("s")).first()
    return (None if row["s"] is None else float(row["s"])), cost


def clustering_cost(
    df: DataFrame, cols: Sequence[str], prediction: str = "cluster", weight: str | None = None
) -> DataFrame:
    """One row: sum over points of squared distance to the mean of their own cluster.

    Per cluster, the cost is ``S - |Y|^2 / N``; only one row per cluster is
    aggregated after the first pass.
    """
    w = _weight(weight)
    sq = sum((F.col(c).cast("double") * F.col(c).cast("double") for c in cols), F.lit(0.0))
    per = df.groupBy(prediction).agg(
        F.sum(w).alias("_n"),
        F.sum(w * sq).alias("_s"),
        *[F.sum(w * F.col(c).cast("double")).alias(f"_y{i}") for i, c in enumerate(cols)],
    )
    ysq = sum((F.col(f"_y{i}") * F.col(f"_y{i}") for i in range(len(cols))), F.lit(0.0))
    return per.agg(F.sum(F.col("_s") - ysq / F.col("_n")).alias("cost"))


def distance_to_mean(df: DataFrame, cols: Sequence[str], prediction: str = "cluster") -> DataFrame:
    """Add ``distance``, the Euclidean distance of every row to the mean of its cluster."""
    means = df.groupBy(prediction).agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in cols])
    squares = [F.pow(F.col(c).cast("double") - F.col(f"_mean_{c}"), F.lit(2.0)) for c in cols]
    # One row per cluster.
    joined = df.join(F.broadcast(means), prediction)
    return joined.withColumn("distance", F.sqrt(reduce(lambda p, q: p + q, squares))).select(*df.columns, "distance")


def _unrest(model: KMeansModel, data: DataFrame, cols: Sequence[str]) -> float:
    """How far one more step would move the centres: squared distances, each weighted by its cluster's points."""
    centres = model.clusterCenters()
    return sum(
        r["n"] * sum((r[f"y{i}"] / r["n"] - centres[r["cluster"]][i]) ** 2 for i in range(len(cols)))
        for r in _cluster_stats(model.transform(data), cols, "cluster", WEIGHT)
    )


def kmeans_assign(
    df: DataFrame, cols: Sequence[str], k: int = 14, seed: int = 1, max_iter: int = 20, tol: float = 1e-4
) -> tuple[DataFrame, KMeansModel]:
    """Fit weighted k-means on the distinct points of ``cols``; add ``cluster`` (int) to every row.

    Some starts are still moving when the iterations end, which leaves points nearer to
    another cluster's mean. Of ``STARTS`` fits the one that moves least is kept.
    """
    distinct = fit_input(df, cols)
    try:
        fits = (kmeans_fit(distinct, "features", k, seed + i, max_iter, tol, WEIGHT) for i in range(STARTS))
        model = min(fits, key=lambda fit: _unrest(fit, distinct, cols))
    finally:
        distinct.unpersist()
    scored = model.transform(assemble(df, cols)).drop("features")
    return scored.withColumn("cluster", F.col("cluster").cast("int")), model


def kmeans_sweep(
    df: DataFrame,
    cols: Sequence[str],
    ks: Sequence[int] = range(2, 21),
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> list[tuple[int, float, float | None]]:
    """(k, cost, silhouette) for each k, all fitted on one cached copy of the weighted points."""
    data = fit_input(df, cols)
    try:
        rows = []
        for k in ks:
            model = kmeans_fit(data, "features", k, seed, max_iter, tol, WEIGHT)
            score, cost = silhouette_and_cost(model.transform(data), cols, "cluster", WEIGHT)
            rows.append((int(k), cost, score))
        return rows
    finally:
        data.unpersist()


def gaussian_mixture_fit(
    df: DataFrame, cols: Sequence[str], k: int = 14, seed: int = 1, max_iter: int = 100, tol: float = 0.01
) -> GaussianMixtureModel:
    """Fit a full-covariance Gaussian mixture on the weighted distinct points of ``cols``."""
    distinct = fit_input(df, cols)
    try:
        gm = GaussianMixture(
            k=k,
            seed=seed,
            maxIter=max_iter,
            tol=tol,
            featuresCol="features",
            predictionCol="cluster",
            probabilityCol="_prob",
            weightCol=WEIGHT,
        )
        return gm.fit(distinct)
    finally:
        distinct.unpersist()


def gaussian_mixture(
    df: DataFrame,
    cols: Sequence[str],
    k: int = 14,
    seed: int = 1,
    max_iter: int = 100,
    tol: float = 0.01,
) -> DataFrame:
    """Fit a Gaussian mixture; add ``cluster`` and ``probability`` (array<double>) to every row."""
    model = gaussian_mixture_fit(df, cols, k, seed, max_iter, tol)
    # Equal points get equal probabilities; side by side they take little room in files.
    return (
        model.transform(assemble(df.sortWithinPartitions(*cols), cols))
        .withColumn("probability", vector_to_array(F.col("_prob"), "float64"))
        .withColumn("cluster", F.col("cluster").cast("int"))
        .drop("_prob", "features")
    )
