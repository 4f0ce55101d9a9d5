"""From raw documents to packed training sequences.

Each stage reads what its predecessor kept and writes its own result, so a run can
resume after any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.llm import language_id, near_duplicates, sequence_packing, site_boilerplate, toxicity
from sensorlab.plans.common import land_table
from sensorlab.sources.tables import scan_parquet, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, does not reject."""
    labels = scan_parquet(spark, table_path(base_dir, "labels"))
    model = toxicity.fit(toxicity.labelled_documents(docs, labels))
    return toxicity.with_score(docs, model, output="__score").where(F.col("__score") < toxicity.THRESHOLD).drop("__score")


def drop_undetermined_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told, with ``lang`` as their text shows it, whatever it said before."""
    model = language_id.fit(docs.where(~language_id.held_out(4, 2)))
    told = language_id.with_language(docs, model, output="__lang").where(F.col("__lang") != language_id.UNDETERMINED)
    return told.withColumn("lang", F.col("__lang")).drop("__lang")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without the lines that their source repeats on many pages."""
    return site_boilerplate.without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first row of every group of near-duplicates; rows may repeat or lack a ``doc_id``."""
    # Written once, since a key made by position could differ when the rows are computed again.
    rows = land_table(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    repeated = near_duplicates.near_duplicates(rows, "__row").where(~F.col("kept"))
    return rows.join(repeated.select(F.col("doc_id").alias("__row")), "__row", "left_anti").drop("__row")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training sequence and position of every remaining text."""
    return sequence_packing.packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined_language),
    ("boilerplate_lines", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table; each result is written and read back."""
    docs = scan_parquet(spark, table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = land_table(stage(spark, docs, base_dir), name)
    return docs
