"""What each quality rule costs per part of a corpus, before it is kept or dropped.

Every text is measured once and leaves one integer with a bit per failed rule. Documents
are counted per set of failures, so all figures come from a few rows per part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.llm.quality_rules import ledger
from sensorlab.sources.tables import scan_parquet, table_path

#: Conditions under which a text fails, over the columns of :func:`text_measures`.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "repeated_lines": "100 * n_repeated_lines > 30 * n_lines",
}
_SPACE = r"\p{IsWhite_Space}"
# Starts at the beginning of a word only, so a long word without letters is read once.
_LETTER_WORD = rf"(?<![^{_SPACE}])[^{_SPACE}\p{{L}}]*+\p{{L}}[^{_SPACE}]*+"


def text_measures(docs: DataFrame, by: Sequence[str], text_col: str = "text") -> DataFrame:
    """Words, words with a letter, lines with a word, and those equal to an earlier line; null texts are empty.

    Words end at Unicode white space. The columns ``by`` come along as ``part0``, ``part1`` and so on.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(
        *[F.col(c).alias(f"part{k}") for k, c in enumerate(by)],
        F.regexp_count(text, F.lit(f"[^{_SPACE}]++")).cast("long").alias("n_words"),
        F.regexp_count(text, F.lit(_LETTER_WORD)).cast("long").alias("n_letter_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias("lines"),
    )
    repeated = F.size("lines") - F.size(F.array_distinct("lines"))
    return read.select(
        "*", F.size("lines").cast("long").alias("n_lines"), repeated.cast("long").alias("n_repeated_lines")
    ).drop("lines")


def rule_ablations(
    docs: DataFrame, by: Sequence[str] = ("source", "lang"), rules: Mapping[str, str] = RULES, text_col: str = "text"
) -> DataFrame:
    """One row per part of the corpus and rule, also where no document fails it.

    ``n_docs`` and ``n_kept`` describe the part; ``n_failed`` fail the rule, ``n_failed_only`` no
    other one, and ``n_failed_both`` counts, for every rule in order, who fails both. Null is a
    part of its own; repeated rows count each time; an empty table gives no rows.
    """
    parts = [f"part{k}" for k in range(len(by))]
    sets = ledger(text_measures(docs, by, text_col), rules).groupBy(*parts, "failures").agg(F.count("*").alias("n"))
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, name in enumerate(rules)
    ])).alias("r")
    fails = F.col("failures").bitwiseAND(F.col("bit")) != 0

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0).cast("long")))

    both = [total(fails & (F.col("failures").bitwiseAND(F.lit(1 << k)) != 0)) for k in range(len(rules))]
    return (
        sets.select(*parts, "failures", "n", each)
        .select(*parts, "failures", "n", "r.*")
        .groupBy(*parts, "rule")
        .agg(
            F.sum("n").alias("n_docs"),
            total(F.col("failures") == 0).alias("n_kept"),
            total(fails).alias("n_failed"),
            total(F.col("failures") == F.col("bit")).alias("n_failed_only"),
            F.array(*both).alias("n_failed_both"),
        )
        .withColumnsRenamed(dict(zip(parts, by)))
    )


def corpus_quality_ablations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cost of every rule per source and language of the documents."""
    return rule_ablations(scan_parquet(spark, table_path(base_dir, "documents")))


_SPACE_SQL = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
CORPUS_QUALITY_ABLATIONS_SQL = rf"""
WITH read AS (
    SELECT source, lang,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[{_SPACE_SQL}]+'), lambda w: w <> '') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda x: regexp_matches(x, '[^{_SPACE_SQL}]')) AS lines
    FROM documents
), tested AS (
    SELECT source, lang, [
        len(words) < 50,
        100 * len(list_filter(words, lambda w: regexp_matches(w, '\p{{L}}'))) < 80 * len(words),
        100 * (len(lines) - len(list_distinct(lines))) > 30 * len(lines)] AS f
    FROM read
)
SELECT source, lang, rule, count(*) AS n_docs, count(*) FILTER (NOT list_contains(f, true)) AS n_kept,
       count(*) FILTER (f[k]) AS n_failed, count(*) FILTER (f[k] AND len(list_filter(f, lambda x: x)) = 1) AS n_failed_only,
       [count(*) FILTER (f[k] AND f[1]), count(*) FILTER (f[k] AND f[2]), count(*) FILTER (f[k] AND f[3])] AS n_failed_both
FROM tested, (VALUES (1, 'few_words'), (2, 'few_letters'), (3, 'repeated_lines')) AS rules(k, rule)
GROUP BY source, lang, k, rule
"""
