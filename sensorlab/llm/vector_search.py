"""Nearest vectors by inner product, through collision-counting hashing.

Each of a few dozen random projections keeps its vectors in one sorted array. Around a
query's own projections windows open in all arrays and widen step by step, which
amounts to hashing anew with wider buckets without rebuilding anything. A vector that
has come into enough windows is a candidate; once there are enough candidates, they are
compared with the query exactly.

Vectors get one extra component that makes all of them equally long, so that the
largest inner product is also the smallest distance. Vectors and queries meet in blocks
of bounded size: each block indexes its own vectors, and every vector is in one block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlab.plans.common import land_table
from sensorlab.sources.tables import scan_parquet, table_path

NEIGHBOURS = 20
BLOCK_VECTORS = 4096  # places in a sorted array are 16-bit numbers, which allows 65,535 at most
BLOCK_QUERIES = 4096
PROJECTIONS = 96
LEAST_COLLISIONS = 60  # windows, of all projections, that a candidate must be in
CANDIDATE_SHARE = 0.2  # candidates to find before comparing, as a share of the block, besides 5 per neighbour
FIRST_WINDOW, WIDENING = 1.0, 1.08  # half width of the first windows, in vector lengths, and its growth

_RESULT = "query_id long, vec_id long, score double"


def _extended(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, longest: float
) -> pd.DataFrame:
    """The nearest vectors of one block for every query."""
    n, dims = vectors.shape
    directions = np.random.default_rng(17).standard_normal((dims + 1, PROJECTIONS))
    projected = _extended(vectors, longest) @ directions
    order = np.argsort(projected, axis=0, kind="stable").T
    arrays = np.take_along_axis(projected.T, order, axis=1)
    place = np.empty((PROJECTIONS, n), np.uint16)  # where each vector stands in each sorted array
    np.put_along_axis(place, order, np.arange(n, dtype=np.uint16)[None, :], axis=1)
    # Queries are brought to the common length; this does not change which vector is nearest.
    scaled = queries * (longest / np.sqrt((queries**2).sum(axis=1)))[:, None]
    centres = np.column_stack([scaled, np.zeros(len(queries))]) @ directions
    wanted = min(n, 5 * NEIGHBOURS + int(CANDIDATE_SHARE * n))
    searching, half, found = np.arange(len(queries)), FIRST_WINDOW * longest, []
    while len(searching):
        low = np.stack([np.searchsorted(a, c - half) for a, c in zip(arrays, centres[searching].T)], axis=1)
        high = np.stack([np.searchsorted(a, c + half, "right") for a, c in zip(arrays, centres[searching].T)], axis=1)
        first, width = low.astype(np.uint16), (high - low).astype(np.uint16)
        still = []
        for q, a, w in zip(searching.tolist(), first, width):
            # Unsigned places before the window wrap around to large numbers, so one comparison is enough.
            collisions = ((place - a[:, None]) < w[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
            near = np.flatnonzero(collisions >= LEAST_COLLISIONS)
            if len(near) < wanted:
                still.append(q)
                continue
            near = near[ids[near] != query_ids[q]]
            scores = (vectors[near] * queries[q]).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:NEIGHBOURS]
            found.append((np.full(len(best), query_ids[q]), ids[near][best], scores[best]))
        searching = np.array(still, dtype=np.int64)
        half *= WIDENING
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _search(longest: float):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        data = [np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (vectors, queries)]
        return search_block(vectors["id"].to_numpy(), data[0], queries["id"].to_numpy(), data[1], longest)

    return run


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows that can be compared: of the most frequent dimension, finite, not null or zero."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.when(finite, vector).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def nearest_vectors(table: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its nearest vectors of ``table``, itself left out.

    ``score`` is the inner product in double precision; ties go to the smaller id. Rows
    whose vector is null, zero, or not finite take no part. Ids must be unique.
    """
    vectors = land_table(usable_vectors(table, id_col, vector_col), "vectors")
    asked = land_table(vectors.join(queries.select(F.col(id_col).cast("long").alias("id")), "id", "left_semi"), "queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size = vectors.agg(F.count("*").alias("n"), F.max(norm).alias("longest")).first()
    blocks = -(-size["n"] // BLOCK_VECTORS) or 1
    shares = -(-asked.count() // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long")))
        )

    left = dealt(vectors, "block", blocks, "share", shares).groupBy("block", "share")
    right = dealt(asked, "share", shares, "block", blocks).groupBy("block", "share")
    found = left.cogroup(right).applyInPandas(_search(size["longest"] or 1.0), _RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= NEIGHBOURS)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth embedding, searched among all of them."""
    table = scan_parquet(spark, table_path(base_dir, "embeddings"))
    return nearest_vectors(table, table.where(F.col("vec_id") % 20 == 0))
