"""Connected components of a table of links, by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.plans.common import land_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``, same integer type).

    ``component`` is the smallest node reachable. Each round gives every node a new
    random priority and moves it to the best one among itself and its neighbours; the
    moved links keep the graph connected while a constant share of the nodes
    disappears, so the number of rounds grows with the logarithm of the graph, also for
    long chains. Rounds are written to shared storage: links never reach Spark's driver,
    and a lost executor costs one round at most. An empty input gives an empty table;
    repeated links, links in both directions and self-links are harmless, and rows
    with a null end are ignored.
    """
    links = links.select("a", "b").where("a <> b").distinct()
    links = land_table(links, "links")
    moves: list[DataFrame] = []
    left = links
    while not left.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(moves))), F.col(c).alias("id"))
        near = left.select("a", rank("b").alias("r")).union(left.select("b", rank("a"))).groupBy("a").agg(F.min("r").alias("r"))
        move = near.select(F.col("a").alias("node"), F.least("r", rank("a"))["id"].alias("target"))
        move = land_table(move, "moves")
        moves.append(move)
        left = (
            left.join(move.select(F.col("node").alias("a"), F.col("target").alias("ta")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("target").alias("tb")), "b")
            .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b"))
            .where("a <> b")
            .distinct()
        )
        left = land_table(left, "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0].select("node", F.col("target").alias("root"))
    for move in moves[1:]:
        found = found.join(move.select(F.col("node").alias("root"), "target"), "root", "left").select(
            "node", F.coalesce("target", "root").alias("root")
        )
    found = land_table(found, "roots")
    names = land_table(found.groupBy("root").agg(F.min("node").alias("component")), "names")
    return found.join(names, "root").select("node", "component")
