"""Latest-revision state of replicated documents.

A replicated document store delivers every version of a document, sometimes
twice, sometimes out of order. Revision ids look like ``<n>-<hash>``; the version
with the greatest integer ``n`` is current. Reducing to current documents is a
single aggregation keyed by document id, with one shuffle and one sort, and
arrival order never matters. The same reduction merges new batches into an
existing state table, which makes the merge idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def revision_number(rev: str | Column = "rev") -> Column:
    """The integer before the first dash of a revision id (NULL if not a number)."""
    c = F.col(rev) if isinstance(rev, str) else rev
    return F.substring_index(c, "-", 1).try_cast("bigint")


def latest_revision(df: DataFrame, key: str = "doc_id", rev: str = "rev") -> DataFrame:
    """One row per ``key``: the row with the greatest revision number, all columns unchanged.

    Rows tied on the revision number are identical copies, so which copy wins does
    not matter; ties on the number alone fall back to the full revision id and
    then to the other columns, keeping the choice deterministic. Rows are dealt by
    key first: few documents repeat, so combining before the shuffle would sort
    the whole table once more for little.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    best = F.max(F.struct(revision_number(rev).alias("_rn"), *[F.col(c) for c in others]))
    return df.repartition(key).groupBy(key).agg(best.alias("_best")).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in others]
    ).select(*cols)


def merge_latest(state: DataFrame, updates: DataFrame, key: str = "doc_id", rev: str = "rev") -> DataFrame:
    """Upsert ``updates`` into ``state``: a lower or equal revision never replaces a higher one."""
    return latest_revision(state.unionByName(updates), key, rev)


def latest_change(changes: DataFrame, key: str = "doc_id", rev: str = "rev", deleted: str = "deleted") -> DataFrame:
    """One row per ``key``: its newest version or, if that is newer still, its deletion.

    ``deleted`` is true on deletions, whose other columns may be null. At equal revision numbers
    the version wins. A deletion stays as a row, so a late older version cannot bring the
    document back, while a newer one does.
    """
    cols = changes.columns
    others = [c for c in cols if c != key]
    order = F.struct(revision_number(rev).alias("_rn"), (~F.col(deleted)).alias("_live"), *[F.col(c) for c in others])
    return changes.groupBy(key).agg(F.max(order).alias("_best")).select(*[c if c == key else F.col(f"_best.{c}") for c in cols])
