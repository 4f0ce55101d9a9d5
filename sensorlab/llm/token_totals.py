"""Token totals by source, language and tokenizer version, kept current by signed changes.

A batch of changes says for every document what its count was and what it is now. An
insert has only the new side, a deletion only the old one, a revision both. The batch is
summed into a few signed rows per group and stored under its id; totals are the sums of
all stored batches. No document is read again, and a batch that is delivered twice counts once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_STORED = "source string, lang string, tokenizer string, documents long, tokens long, batch_id string"


def signed_changes(changes: DataFrame) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` with the net effect of a batch.

    ``changes`` has the group columns, ``old_tokens`` and ``new_tokens``; null means that the
    document was not, or is no longer, there under that group. A document that moves
    to another group needs a row for each. Null group values form groups of their own.
    """
    old, new = F.col("old_tokens"), F.col("new_tokens")
    return changes.groupBy(*GROUP).agg(
        F.sum(new.isNotNull().cast("long") - old.isNotNull().cast("long")).alias("documents"),
        F.sum(F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).cast("long").alias("tokens"),
    )


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_STORED).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORED)


def commit_batch(changes: DataFrame, batch_id: str, path: str) -> bool:
    """Add a batch to the totals at ``path``; false if it was there already.

    The batch appears as a whole or not at all: it is a single file, moved into place when
    complete. It has one row per group, so one file is enough for any number of documents.
    A table takes one writer at a time.
    """
    spark = changes.sparkSession
    if not _stored(spark, path).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    marker = spark.createDataFrame([(None, None, None, 0, 0)], "source string, lang string, tokenizer string, documents long, tokens long")
    # An empty batch is remembered by a row that adds nothing.
    rows = signed_changes(changes).union(marker).withColumn("batch_id", F.lit(batch_id))
    rows.coalesce(1).write.mode("append").parquet(path)
    return True


def totals(spark: SparkSession, path: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches; empty groups are left out."""
    summed = _stored(spark, path).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents <> 0 OR tokens <> 0")


def _counts(file_name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        with open(SparkFiles.get(file_name), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        encoding = tiktoken.Encoding(file_name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            counts = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column("text")]
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts, pa.int64()))

    return run


def counted_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id, source, lang, n_tokens`` under a byte-pair vocabulary; null texts have no tokens.

    ``ranks_path`` is a file that Spark's driver can read, by default from ``TOKENIZER_DIR``.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs.sparkSession.sparkContext.addFile(path)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text")
    return rows.mapInArrow(_counts(os.path.basename(path)), "doc_id long, source string, lang string, n_tokens long")
