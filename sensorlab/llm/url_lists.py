"""URL lists that change over time, applied to captures as they stood when each was fetched.

Dated list entries (a host or URL prefix is added or removed) become validity intervals.
A capture is then matched with the entries of its host, of all parent domains, and of
every path prefix, and only entries active at its fetch time count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_URL = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``key, category, valid_from, valid_to`` from dated ``key, category, action, changed_at``.

    ``action`` is ``add`` or ``remove``; anything else, and rows with a null, are ignored. An
    entry is active from its addition up to, but not including, the next removal; a null
    ``valid_to`` means that it still is. Repeated additions change nothing, and where both
    actions bear the same time the removal wins. Keys are hosts (``example.com``) or host
    and path (``example.com/a/b``), in lower case for the host part.
    """
    dated = entries.select("key", "category", "action", "changed_at").where(F.col("action").isin("add", "remove"))
    last = F.max("action").alias("action")  # "remove" sorts after "add"
    steps = dated.dropna().groupBy("key", "category", "changed_at").agg(last)
    order = Window.partitionBy("key", "category").orderBy("changed_at")
    changes = steps.withColumn("before", F.lag("action", 1, "remove").over(order)).where("action <> before")
    spans = changes.withColumn("valid_to", F.lead("changed_at").over(order)).where("action = 'add'")
    return spans.select("key", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def lookup_keys(url: Column) -> Column:
    """The host with its parent domains, and the host with every leading part of the path."""
    host = F.lower(F.regexp_extract(url, _URL, 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    parts = F.array_remove(F.split(F.regexp_extract(url, _URL, 2), "/"), "")
    paths = F.transform(
        parts, lambda _, k: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), k + 1), "/"))
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``capture_id, url, fetched_at, categories, blocked`` for every capture.

    ``captures`` has ``capture_id`` (unique), ``url`` and ``fetched_at``. ``categories`` are those
    of all entries active at ``fetched_at``, sorted and without repeats; ``blocked`` says that
    there are any. Captures without a readable URL or time match nothing and stay.

    Only ids, keys and times are joined. A host with very many captures is a key with very
    many rows; both sides of the join are plain exchanges, so Spark can split it.
    """
    keyed = captures.where("fetched_at IS NOT NULL").select("capture_id", "fetched_at", F.explode(lookup_keys(F.col("url"))).alias("key"))
    spans = validity_intervals(entries)
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = keyed.join(spans, "key").where(active)
    found = hits.groupBy("capture_id").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    none = F.array().cast("array<string>")
    return captures.select("capture_id", "url", "fetched_at").join(found, "capture_id", "left").select(
        "capture_id", "url", "fetched_at", F.coalesce("categories", none).alias("categories"),
        F.col("categories").isNotNull().alias("blocked"),
    )
