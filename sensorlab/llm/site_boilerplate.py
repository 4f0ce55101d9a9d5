"""Removal of lines that a site repeats on many of its pages.

A line is boilerplate of a site when more than ``MAX_SHARE`` of the site's pages contain
it. What counts is the share within the site, so a menu of a small site goes and a
sentence that many large sites quote stays. Two pages seldom share a long line by chance,
so for those the much lower ``MAX_SHARE_LONG`` holds. Only pages that differ otherwise
count towards it: the lines of an article that a site shows several times are its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.plans.common import land_table
from sensorlab.sources.tables import scan_parquet, table_path

MAX_SHARE = 0.1
MIN_PAGES = 5  # a line on fewer pages is never boilerplate, so tiny sites keep their text
LONG_LINE = 20  # characters from which a line counts as long
MAX_SHARE_LONG = 0.001
MIN_PAGES_LONG = 3

_SITE, _LINES, _SEEN = "__site", "__boilerplate", "__site_text"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _mark(line: Column) -> Column:
    """What makes two lines equal: their text without surrounding spaces."""
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site_col: str, text_col: str) -> DataFrame:
    """One row per site with the marks of its boilerplate lines.

    A site has at most (mean lines per page / ``MAX_SHARE_LONG``) of them, however many pages it has.
    Pages count as different when the least or greatest mark of their other lines differs.
    """
    site = F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site")
    pages = docs.select(site).groupBy("site").agg(F.count("*").alias("pages"))
    written = F.filter(_lines(F.col(text_col)), lambda x: F.trim(x) != "")
    marked = F.transform(
        written, lambda x: F.struct(_mark(x).alias("mark"), (F.length(F.trim(x)) >= LONG_LINE).alias("long"))
    )
    lines = docs.select(site, F.array_sort(F.array_distinct(marked)).alias("lines"))
    ends = [F.get("lines", k)["mark"] for k in (F.lit(0), F.lit(1), F.size("lines") - 1, F.size("lines") - 2)]
    lines = lines.select("site", F.array(*ends).alias("ends"), F.explode("lines").alias("line"))
    least, second, greatest, last_but_one = (F.col("ends")[k] for k in range(4))
    mark = F.col("line.mark")
    rest = F.xxhash64(
        F.when(mark == least, second).otherwise(least), F.when(mark == greatest, last_but_one).otherwise(greatest)
    )
    alike = lines.select("site", "line.mark", "line.long", rest.alias("rest")).groupBy("site", "mark", "long", "rest")
    counted = (
        alike.agg(F.count("*").alias("n"))
        .groupBy("site", "mark", "long")
        .agg(F.sum("n").alias("n"), F.count("*").alias("different"))
    )
    often = (F.col("n") >= MIN_PAGES) & (F.col("n") > MAX_SHARE * F.col("pages"))
    long_often = F.col("long") & (F.col("different") >= MIN_PAGES_LONG)
    long_often &= F.col("different") > MAX_SHARE_LONG * F.col("pages")
    common = counted.where(f"n >= {min(MIN_PAGES, MIN_PAGES_LONG)}").join(pages, "site").where(often | long_often)
    return common.groupBy("site").agg(F.collect_list("mark").alias("marks"))


def without_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text") -> DataFrame:
    """The same rows and columns with boilerplate lines taken out of the text.

    All other lines, blank ones included, stay as they are and in order. A page of
    boilerplate only becomes an empty text; null texts stay null. Rows without a site form
    one site. Repeated rows count as pages of their own.
    """
    found = land_table(boilerplate_lines(docs, site_col, text_col), "boilerplate")
    found = found.select(F.col("site").alias(_SITE), F.col("marks").alias(_LINES))
    # Read back from storage, the table has a known size: Spark broadcasts it only if that is small.
    joined = docs.withColumn(_SEEN, F.coalesce(F.col(site_col).cast("string"), F.lit(""))).join(
        found, F.col(_SEEN) == F.col(_SITE), "left"
    )
    kept = F.filter(_lines(F.col(text_col)), lambda x: ~F.array_contains(_LINES, _mark(x)) | (F.trim(x) == ""))
    text = F.when(F.col(_LINES).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(text_col, text).select(*(F.col(f"`{c}`") for c in docs.columns))


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the boilerplate lines of its source removed."""
    return without_boilerplate(scan_parquet(spark, table_path(base_dir, "documents")))
