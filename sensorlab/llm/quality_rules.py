"""Quality rules kept as a ledger of failure bits, with versioned policies on top.

Every rule is evaluated once per document. The ledger stores the measurements and one
bit per failed rule; deciding under another policy, or asking what a rule costs, only
touches these integers and never the texts again. Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.sources.tables import scan_parquet, table_path

#: Rules in bit order; each is true where a document fails. New rules go to the end.
RULES: dict[str, str] = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_long": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
#: Which rules each version of the policy enforces.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("too_short", "repeated_phrases"),
    "v2": tuple(RULES),
}
BASE = POLICIES["v1"]

LOOKUP_WINDOWS = 200  # how many distinct repeated windows are looked up one by one; either way counts the same
_SPACE = r"[\x20\x09-\x0D]"


def _covered(places: Column) -> Column:
    """Words covered by three-word windows that start at the given places, which are in order."""
    gaps = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def measurements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the rules look at, for every document.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an
    earlier one; ``n_repeat_words``, words in three-word windows found twice or more. Null
    and empty texts measure 0 throughout. Repeated rows give repeated results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.array_remove(F.split(text, _SPACE + "+"), "").alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    # Each step names an array that the next uses more than once, so that none is computed twice.
    sized = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(
            F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
        ).alias("windows"),
    )
    unique = F.size(F.array_distinct("windows")) == F.size("windows")
    ordered = sized.withColumn("ordered", F.when(~unique, F.sort_array("windows")))
    again = ordered.withColumn(
        "again", F.array_distinct(F.filter("ordered", lambda h, k: h == F.get("ordered", k + 1)))
    )
    few = F.filter(F.transform("windows", lambda h, i: F.when(F.array_contains("again", h), i)), lambda i: i.isNotNull())
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    many = F.transform(F.array(placed), lambda p: F.sort_array(F.transform(F.filter(
        p, lambda w, k: w["h"].eqNullSafe(F.get(p, k + 1)["h"]) | w["h"].eqNullSafe(F.get(p, k - 1)["h"])
    ), lambda w: w["i"])))[0]
    # Looking up every window in a short list is cheaper than ordering windows with their places.
    places = F.when(F.size("again") <= LOOKUP_WINDOWS, few).otherwise(many)
    covered = F.transform(F.array(places), _covered)[0]
    return again.withColumn(
        "n_repeat_words", F.when(F.col("again").isNull(), F.lit(0).cast("long")).otherwise(covered)
    ).drop("windows", "ordered", "again")


def ledger(measured: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """The measurements plus ``failures``: bit k is set where rule k fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(rules.values())]
    failures = F.lit(0)
    for bit in bits:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def mask(names: tuple[str, ...], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the named rules."""
    return sum(1 << k for k, name in enumerate(rules) if name in names)


def passes(policy: tuple[str, ...]) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(entries: DataFrame, policy: tuple[str, ...]) -> DataFrame:
    """What each rule of a policy costs: ``rule, failed, failed_alone``.

    ``failed_alone`` counts the documents that would be kept without that rule. Documents
    are first counted per set of failures, so the rest works on a few rows.
    """
    sets = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("f")).count()
    named = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(mask((n,))).cast("long").alias("bit")) for n in policy)))
    hit = F.col("f").bitwiseAND(F.col("r.bit")) != 0
    zero = F.lit(0).cast("long")
    return (
        sets.select("f", "count", named.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("count"))), zero).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("f") == F.col("r.bit"), F.col("count"))), zero).alias("failed_alone"),
        )
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger of every document, with the verdicts of the base rules and the full policy."""
    entries = ledger(measurements(scan_parquet(spark, table_path(base_dir, "documents"))))
    base_failed = ~passes(BASE)
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & passes(POLICIES["v2"])).alias("kept"), "n_lines", "failures",
    )
