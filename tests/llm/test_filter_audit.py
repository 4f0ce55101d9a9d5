"""Filters in every order, against the same filters applied document by document."""

from __future__ import annotations

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from sensorlab.llm import filter_audit
from tests.llm.corpus import check_sql

DOCS = "doc_id long, text string, source string, n long"
LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    check_sql(filter_audit.document_filter_audit(spark, base), filter_audit.FILTER_AUDIT_SQL, base)


def test_odd_rows_against_filters_one_after_another(spark):
    """Repeated rows, null ids, texts and sources, and a column with the name of a result."""
    words = " ".join(f"w{i}" for i in range(60))
    docs = [
        (1, words, "a", 7), (2, words, "a", 7), (3, words, "b", 7), (3, words, "b", 7), (1, words, "a", 7),
        (None, words, "a", 7), (4, None, None, 7), (5, "", "", 7), (6, "A#B " * 80, "a", 7), (7, "Short", "b", 7),
    ]
    labels = [(1, 1, 0), (6, 0, 1), (6, 0, 1), (None, 1, 1)]
    counts = filter_audit.mask_counts(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit(counts, "ABCDE").collect()}

    def fails(row, name):
        doc_id, text, _, _ = row
        text = text or ""
        found = text.split()
        return {
            "A": len(found) < 50,
            "B": 100 * len(set(found)) < 65 * len(found),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any(o[0] is not None and o[0] < doc_id and (o[1] or "") == text for o in docs),
        }[name]

    assert len(got) == 3 * 120 * 5
    for part in ("a", "b", ""):
        for order in permutations("ABCDE"):
            left = [d for d in docs if (d[2] or "") == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if fails(d, name)]
                left = [d for d in left if not fails(d, name)]
                row = got[part, "".join(order), step]
                assert (row["kept"], row["removed"]) == (len(left), len(gone))
                assert row["toxic_lost"] == sum(d[0] == 6 for d in gone)
                assert row["good_lost"] == sum(d[0] == 1 for d in gone)


def test_texts_left_out_by_the_counters_are_alone(spark):
    texts = spark.range(20_000).select("id", F.sha2((F.col("id") % 15_000).cast("string"), 256).alias("digest"))
    kept = filter_audit.possible_repeats(texts, 20_000)
    ids = {r["id"] for r in kept.select("id").collect()}
    assert set(range(5_000)) | set(range(15_000, 20_000)) <= ids
    assert len(ids) < 11_500  # most texts that are alone never reach the exact comparison


def test_empty_table(spark):
    counts = filter_audit.mask_counts(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert filter_audit.audit(counts, "ABCDE").count() == 0
