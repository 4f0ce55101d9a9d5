"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import numpy as np
import pytest

from sensorlab.llm import lexical_search
from tests.llm.corpus import check_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    check_sql(lexical_search.benchmark_documents(spark, base), lexical_search.RANKED_DOCUMENTS_SQL, base)


def test_items_in_several_blocks_give_the_same(spark, sf001, monkeypatch):
    whole = {tuple(r) for r in lexical_search.benchmark_documents(spark, sf001).collect()}
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 4_000)
    monkeypatch.setattr(lexical_search, "MATRIX_VALUES", 20_000)
    assert {tuple(r) for r in lexical_search.benchmark_documents(spark, sf001).collect()} == whole


def test_trees_prune_without_losing_results():
    rng = np.random.default_rng(5)
    items = []
    for k in range(64):
        terms = np.unique(rng.integers(k % 8 * 50, k % 8 * 50 + 50, 12))
        items.append((terms, rng.integers(1, 9_000, len(terms))))
    impact = np.zeros((400, 2_000))
    for d in range(2_000):
        terms = rng.integers(d // 250 * 50, d // 250 * 50 + 50, 10)
        impact[terms, d] = rng.integers(1, 1_000_000, 10)
    best = lexical_search._Best(np.zeros(64, np.int64), 10)
    scored = sum(
        lexical_search._search_batch(lexical_search._item_tree(items), impact[:, k : k + 500], np.arange(k, k + 500), best)
        for k in range(0, 2_000, 500)
    )
    assert scored < 0.2 * 64 * 2_000
    for (terms, weights), (scores, ids) in zip(items, best.rows):
        exact = weights @ impact[terms].astype(np.int64)
        order = np.lexsort((np.arange(2_000), -exact))[:10]
        assert ids.tolist() == order[exact[order] > 0].tolist() and scores.tolist() == exact[ids].tolist()


def test_odd_rows(spark):
    """Null and empty texts, rows without an id, ties, repeated rows and columns that clash with the result's."""
    docs = spark.createDataFrame(
        [(5, "red fox", 1), (4, "Red FOX", 1), (4, "Red FOX", 1), (6, "blue", 1), (7, None, 1), (8, "", 1), (None, "red fox", 1)],
        "doc_id long, text string, score int",
    )
    items = spark.createDataFrame([(1, "fox"), (1, "fox"), (2, None), (3, "green"), (4, "...")], "item_id long, text string")
    rows = lexical_search.ranked_documents(docs, items).collect()
    assert sorted((r["item_id"], r["rank"], r["doc_id"]) for r in rows) == [(1, 1, 4), (1, 2, 4), (1, 3, 5)]
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
