"""Feature engineering: label indexes, one-hot codes, vectors, scaling, buckets, PCA.

Fitted steps are ``pyspark.ml`` stages, so the learned state (label order,
principal components) is computed by distributed aggregations and kept in a
``PipelineModel`` that can be saved and reused for scoring. Vectors leave the
job as ``array<double>`` columns so that any engine can read the result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Normalizer,
    OneHotEncoder,
    PCA,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_indexer(label: str, output: str = "classIndex", handle_invalid: str = "error") -> StringIndexer:
    """Frequency-ordered label encoder: most common class 0.0, ties alphabetical."""
    return StringIndexer(
        inputCol=label, outputCol=output, stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    )


def feature_pipeline(label: str, cols: Sequence[str], normalize_p: float = 1.0) -> Pipeline:
    """Label index → one-hot code → assembled vector → row-normalised vector.

    Adds ``classIndex``, ``categoryVec`` (last category dropped), ``features`` and
    ``features_norm`` (each vector divided by its own p-norm; a zero vector stays zero).
    """
    return Pipeline(
        stages=[
            label_indexer(label, "classIndex"),
            OneHotEncoder(inputCols=["classIndex"], outputCols=["categoryVec"], dropLast=True),
            VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="error"),
            Normalizer(inputCol="features", outputCol="features_norm", p=normalize_p),
        ]
    )


def vectors_to_arrays(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace ML vector columns by ``array<double>`` columns of the same name."""
    return df.withColumns({c: vector_to_array(F.col(c), "float64") for c in cols})


def feature_table(df: DataFrame, label: str, cols: Sequence[str]) -> tuple[DataFrame, PipelineModel]:
    """Fit :func:`feature_pipeline` on ``df`` and return its output with array columns."""
    model = feature_pipeline(label, cols).fit(df)
    out = model.transform(df)
    return vectors_to_arrays(out, ["categoryVec", "features", "features_norm"]), model


def vector_elements(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """Add one double column per leading element of an ML vector column, by zero-based index."""
    arr = vector_to_array(F.col(col), "float64")
    return df.withColumns({name: arr[i] for i, name in enumerate(names)})


def rescale_column(df: DataFrame, col: str, factor: float = 10, name: str | None = None) -> DataFrame:
    """Replace ``col`` by ``col * factor``; the rescaled column moves to the end."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, (F.col(col) * F.lit(factor)).alias(name or col))


def l1_normalized(cols: Sequence[str]) -> list[Column]:
    """Each column divided by the row's L1 norm; a zero row stays zero."""
    norm = sum((F.abs(F.col(c).cast("double")) for c in cols), F.lit(0.0))
    return [
        F.when(norm > 0, F.col(c).cast("double") / norm).otherwise(F.col(c).cast("double") * 0.0)
        for c in cols
    ]


def min_max_scale(df: DataFrame, cols: Sequence[str], output: str = "features_minmax") -> DataFrame:
    """Scale each column to [0, 1] by its least and greatest value; a constant column gives 0.5.

    All extremes come from one aggregation, read as a single scalar subquery.
    """
    ext = df.agg(
        F.struct(
            *[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
            *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols],
        ).alias("e")
    ).scalar()
    scaled = []
    for c in cols:
        lo, hi = ext[f"lo_{c}"], ext[f"hi_{c}"]
        v = F.col(c).cast("double")
        scaled.append(F.when(hi == lo, F.lit(0.5)).otherwise((v - lo) / (hi - lo)))
    return df.withColumn(output, F.array(*scaled))


def bucketize(c: str | Column, splits: Sequence[float]) -> Column:
    """Left-closed buckets ``[s_i, s_{i+1})`` numbered 0.0, 1.0, …; the last also holds its upper end.

    Values outside the splits (and NULL or NaN) give NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(None).cast("double")
    last = len(splits) - 2
    for i in reversed(range(len(splits) - 1)):
        lo, hi = splits[i], splits[i + 1]
        upper = (col <= F.lit(hi)) if i == last else (col < F.lit(hi))
        expr = F.when((col >= F.lit(lo)) & upper & ~F.isnan(col), F.lit(float(i))).otherwise(expr)
    return expr


def one_hot_drop_last(index: str | Column, size: int) -> Column:
    """``array<double>`` of ``size - 1`` entries, 1.0 at the index; the last category is all zeros."""
    idx = F.col(index) if isinstance(index, str) else index
    return F.when(
        idx.isNotNull(),
        F.array(*[F.when(idx == F.lit(float(i)), F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(size - 1)]),
    )


def principal_components(df: DataFrame, cols: Sequence[str], k: int = 3) -> np.ndarray:
    """The ``len(cols) × k`` matrix of :func:`components_and_shares`."""
    return components_and_shares(df, cols, k)[0]


def components_and_shares(df: DataFrame, cols: Sequence[str], k: int = 3) -> tuple[np.ndarray, list[float]]:
    """Fit PCA on the columns: the ``len(cols) × k`` component matrix and each component's share of the variance.

    Components are unit eigenvectors of the sample covariance, largest variance
    first, each signed so that its largest-magnitude loading is positive. The
    covariance is a distributed aggregation; only the small matrix reaches the
    driver.
    """
    assembled = VectorAssembler(inputCols=list(cols), outputCol="_pca_in").transform(
        df.select(*[F.col(c).cast("double") for c in cols])
    )
    model = PCA(k=k, inputCol="_pca_in", outputCol="_pca_out").fit(assembled)
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return pc, [float(share) for share in model.explainedVariance]


def component_loadings(df: DataFrame, cols: Sequence[str], k: int = 3) -> DataFrame:
    """``component, feature, loading, variance_share``: what each principal component is made of."""
    pc, shares = components_and_shares(df, cols, k)
    rows = [(j + 1, c, float(pc[i, j]), shares[j]) for j in range(k) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "component int, feature string, loading double, variance_share double")


def project(df: DataFrame, cols: Sequence[str], components: np.ndarray, names: Sequence[str]) -> DataFrame:
    """Add one score column per component: the dot product with the raw, uncentred features.

    Scores are plain column arithmetic, so projection stays in generated code.
    """
    scores = {}
    for j, name in enumerate(names):
        terms = [F.col(c).cast("double") * F.lit(float(components[i, j])) for i, c in enumerate(cols)]
        scores[name] = sum(terms[1:], terms[0])
    return df.withColumns(scores)


def pca_project(df: DataFrame, cols: Sequence[str], k: int = 3, prefix: str = "pc") -> DataFrame:
    """Fit principal components on ``df`` and add ``pc1`` … ``pck`` scores to every row."""
    comps = principal_components(df, cols, k)
    return project(df, cols, comps, [f"{prefix}{j + 1}" for j in range(k)])
