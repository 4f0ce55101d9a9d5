"""Vector search, connected components, URL lists and token totals against plain Python."""

from __future__ import annotations

import numpy as np

from sensorlab.llm import components, token_totals, url_lists, vector_search
from sensorlab.session import new_location


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    data = centres[rng.integers(0, 12, 1500)] + 0.5 * rng.standard_normal((1500, 16))
    data *= rng.uniform(0.8, 1.2, (1500, 1))
    data[40:80] = data[40]  # repeated vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0] * 15 + [None]), (2080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0")).toPandas()
    assert set(got["query_id"]) == set(range(0, 1500, 20))
    hits = 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        scores = (data * data[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        hits += len(set(best) & set(found["vec_id"]))
        assert np.allclose(found["score"], scores[found["vec_id"]], rtol=1e-12)
        assert found["rank"].tolist() == list(range(1, 21)) and query not in set(found["vec_id"])
    assert hits / (75 * 20) >= 0.9
    assert vector_search.nearest_vectors(table.where("false"), table).count() == 0


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(5, 3), (3, 5), (9, 9), (None, 1)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 240)]} | {3: 3, 5: 3}
    assert {r["node"]: r["component"] for r in got} == want


def test_lists_apply_as_they_stood_when_fetched(spark):
    entries = [("bad.com", "spam", "add", 10), ("bad.com", "spam", "add", 12), ("bad.com", "spam", "remove", 20),
               ("bad.com", "spam", "add", 30), ("ok.org/x/y", "adult", "add", 5), (None, "spam", "add", 1), ("ok.org", "spam", "other", 1)]
    listed = spark.createDataFrame(entries, "key string, category string, action string, changed_at long")
    captures = [(1, "http://a.BAD.com/p", 9), (2, "http://a.bad.com:80/p?q", 10), (3, "https://bad.com", 20), (4, "http://bad.com/", 99),
                (5, "http://notbad.com", 15), (6, "http://ok.org/x/y/z", 6), (7, "http://ok.org/x/yz", 6), (8, None, 6), (9, "http://bad.com", None), (10, "?", 6)]
    table = spark.createDataFrame(captures, "capture_id long, url string, fetched_at long")
    got = {r["capture_id"]: r["categories"] for r in url_lists.listed_captures(table, listed).collect()}
    assert got == {k: [] for k in range(1, 11)} | {2: ["spam"], 4: ["spam"], 6: ["adult"]}


def test_totals_count_every_batch_once(spark):
    path = new_location(spark, "tables", "totals")
    schema = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "en", "v1", None, 3)], schema)
    second = spark.createDataFrame([("a", "en", "v1", 10, 4), ("a", "en", "v1", 5, None), (None, "en", "v1", 3, None)], schema)
    assert token_totals.commit_batch(first, "1", path)
    assert token_totals.commit_batch(second, "2", path)
    assert not token_totals.commit_batch(second, "2", path)
    assert token_totals.commit_batch(second.where("false"), "3", path)
    assert not token_totals.commit_batch(second, "3", path)
    assert [tuple(r) for r in token_totals.totals(spark, path).collect()] == [("a", "en", "v1", 1, 4)]
