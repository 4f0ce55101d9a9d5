"""What every filter removes in every order, from one count per combination of failures.

Filters that run one after another hide each other: what the second removes depends on
the first. Each document is therefore tested once against all filters, and its failures
become bits of a mask. Documents are counted per mask, and every order of the filters
follows from these few counts, without another look at the texts.

Four filters look at one text alone. The fifth removes repeated texts, which takes a
comparison with the whole table. A counting Bloom filter comes first: every text adds one
to two counters, and the counts of all tasks are summed. A text that is alone on one of its
counters cannot be repeated. Only the others are grouped by text to find the smallest id.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlab.llm.bitmaps import bitmaps, place, where_set
from sensorlab.plans.common import land_table
from sensorlab.sources.tables import scan_parquet, table_path

#: Filters on one text, as conditions on its measurements that are true where it fails.
TEXT_FILTERS: dict[str, str] = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "has_symbol",
}
REPEATED = "E"  #: the filter on texts that stand under a smaller id as well
COUNTERS_PER_TEXT = 16
MOST_COUNTERS = 2**29  # 64 MB of marks at most; beyond 30 million texts, more of them are grouped for nothing


def failures(docs: DataFrame, filters: Mapping[str, str] = TEXT_FILTERS) -> DataFrame:
    """``doc_id, part, mask, digest``: a bit per failed filter, and the SHA-256 digest that stands for the text."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
    )
    measured = split.select(
        "doc_id",
        "part",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.length("text").cast("long").alias("n_chars"),
        F.col("text").rlike("[#$%&*|]").alias("has_symbol"),
    )
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0) for k, rule in enumerate(filters.values())]
    return measured.select("doc_id", "part", sum(bits, F.lit(0)).alias("mask"), "digest")


def possible_repeats(texts: DataFrame, n_texts: int) -> DataFrame:
    """The rows whose ``digest`` may occur again; rows left out are certainly alone."""
    counters = min(MOST_COUNTERS, 1 << (COUNTERS_PER_TEXT * max(n_texts, 1)).bit_length())
    first, second = (place(F.col("digest"), counters, seed) for seed in (1, 2))
    counts = texts.select(F.explode(F.array(first, second)).alias("place")).groupBy("place").agg(F.count("*").alias("n"))
    shared = land_table(bitmaps(counts.where("n > 1")), "shared_counters")
    return where_set(where_set(texts, first, shared), second, shared)


def mask_counts(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str] = TEXT_FILTERS) -> DataFrame:
    """Documents per part, failures and label: ``part, mask, good, toxic, n``.

    The filter on repeated texts has the bit after all others. Rows without an id are neither
    repeats nor first copies, and repeated rows with one id are all first copies.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marked = failures(docs, filters).join(known, "doc_id", "left").na.fill(False, ["good", "toxic"])
    marked = land_table(marked, "failures")
    possible = possible_repeats(marked, marked.count())
    first = possible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Joined by id as well as text, so the copies of one text are spread over all tasks.
    repeats = possible.where("doc_id IS NOT NULL").join(first, ["doc_id", "digest"], "left_anti")

    group = ["part", "mask", "good", "toxic"]
    moved = land_table(repeats.groupBy(*group).agg(F.count("*").alias("n")), "repeats")
    bit = F.lit(1 << len(filters))
    parts = [
        marked.groupBy(*group).agg(F.count("*").alias("n")),
        moved.withColumn("n", -F.col("n")),
        moved.withColumn("mask", F.col("mask").bitwiseOR(bit)),
    ]
    return parts[0].union(parts[1]).union(parts[2]).groupBy(*group).agg(F.sum("n").alias("n")).where("n > 0")


def audit(counts: DataFrame, names: str) -> DataFrame:
    """What each filter does at each place of each order, for every part.

    ``names`` has one letter per bit of ``mask``. Columns: ``part, filter_order, step``; then, in
    documents, ``kept`` after the step, ``removed`` by it, ``redundant`` (removed before, would
    fail here too), ``unique_fails`` (fail this filter only), ``good_lost`` and ``toxic_lost``
    among the removed, and ``shapley``, what the filter removes summed over all orders.
    An empty table gives no rows.
    """
    spark = counts.sparkSession
    bits = {name: 1 << k for k, name in enumerate(names)}
    steps = [
        ("".join(order), k + 1, bits[name], sum(bits[before] for before in order[:k]))
        for order in permutations(names)
        for k, name in enumerate(order)
    ]
    cases = sorted({(bit, before) for _, _, bit, before in steps})
    case = F.explode(F.array(*(F.struct(F.lit(b).alias("bit"), F.lit(e).alias("before")) for b, e in cases)))
    fails = F.col("mask").bitwiseAND(F.col("bit")) != 0
    gone = F.col("mask").bitwiseAND(F.col("before")) != 0

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    per_case = (
        counts.select("*", case.alias("case"))
        .select("part", "mask", "good", "toxic", "n", "case.bit", "case.before")
        .groupBy("part", "bit", "before")
        .agg(
            total(~fails & ~gone).alias("kept"),
            total(fails & ~gone).alias("removed"),
            total(fails & gone).alias("redundant"),
            total(F.col("mask") == F.col("bit")).alias("unique_fails"),
            total(fails & ~gone & F.col("good")).alias("good_lost"),
            total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        )
    )
    order = spark.createDataFrame(steps, "filter_order string, step int, bit int, before int")
    over_all_orders = Window.partitionBy("part", "bit")
    return per_case.join(F.broadcast(order), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(over_all_orders).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five filters over the whole ``documents`` table in all 120 orders, per source."""
    docs, labels = (scan_parquet(spark, table_path(base_dir, name)) for name in ("documents", "labels"))
    return audit(mask_counts(docs, labels), "".join(TEXT_FILTERS) + REPEATED)


#: The same for DuckDB, with every order applied document by document.
FILTER_AUDIT_SQL = r"""
WITH words AS (
    SELECT d.doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id
), fails AS (
    SELECT part, good, toxic, {
        'A': len(w) < 50,
        'B': 100 * len(list_distinct(w)) < 65 * len(w),
        'C': 100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': doc_id > min(doc_id) OVER (PARTITION BY text)} AS f
    FROM words
), bits AS (
    SELECT part, good, toxic,
           (CASE WHEN f.A THEN 'A' ELSE '' END) || (CASE WHEN f.B THEN 'B' ELSE '' END) ||
           (CASE WHEN f.C THEN 'C' ELSE '' END) || (CASE WHEN f.D THEN 'D' ELSE '' END) ||
           (CASE WHEN f.E THEN 'E' ELSE '' END) AS failed, count(*) AS n
    FROM fails GROUP BY ALL
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS x, filter_order[1:step - 1] AS before
    FROM orders, range(1, 6) r(step)
), tried AS (
    SELECT part, filter_order, step, x, n, good, toxic, failed, contains(failed, x) AS fails_here,
           regexp_matches(failed, '[' || before || '0]') AS gone
    FROM bits, steps
), summed AS (
    SELECT part, filter_order, step::INT AS step, x,
           sum(n) FILTER (NOT fails_here AND NOT gone) AS kept, sum(n) FILTER (fails_here AND NOT gone) AS removed,
           sum(n) FILTER (fails_here AND gone) AS redundant, sum(n) FILTER (failed = x) AS unique_fails,
           sum(n) FILTER (fails_here AND NOT gone AND good) AS good_lost,
           sum(n) FILTER (fails_here AND NOT gone AND toxic) AS toxic_lost
    FROM tried GROUP BY ALL
)
SELECT part, filter_order, step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, x), 0)::BIGINT AS shapley
FROM summed
"""
