"""Joins against small tables: broadcast only after checking the size.

A broadcast join ships the small side to every executor and leaves the large
side where it is, with no shuffle. It is only safe when the small side is known
to be small, so :func:`small_side` first materialises the table once (a reliable
checkpoint in the session's checkpoint folder, which also spares recomputing it
for each use), counts it, and marks it for broadcast only when it has at most
``max_rows`` rows. Beyond that the join is left to Spark's regular shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.session import checkpoint_root

MAX_BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` frozen once, with a broadcast hint if it has at most ``max_rows`` rows."""
    checkpoint_root(df.sparkSession)
    frozen = df.checkpoint(eager=True)
    return F.broadcast(frozen) if frozen.count() <= max_rows else frozen
