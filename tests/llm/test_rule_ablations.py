"""The cost of quality rules equals its reference SQL, in any order of the rules."""

from __future__ import annotations

import pytest

from sensorlab.llm import rule_ablations
from tests.compare import check


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_costs_match_reference_sql(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    sql = rule_ablations.CORPUS_QUALITY_ABLATIONS_SQL.replace("FROM documents", f"FROM '{base}/documents.parquet'")
    check(rule_ablations.corpus_quality_ablations(spark, base), base, sql)


def test_odd_texts_and_other_orders(spark):
    texts = [None, "", " \u2003\n\u00a0", "7" * 200_000, "\u4e2d\u3000" * 60, "a1 " * 50 + "\nx\nx\nx\n\n\n", "1 b " * 30]
    docs = spark.createDataFrame([(None, t, 1) for t in texts], "site string, text string, n int")
    got = {r["rule"]: tuple(r)[2:] for r in rule_ablations.rule_ablations(docs, ["site"]).collect()}
    assert got == {
        "few_words": (7, 1, 4, 3, [4, 1, 0]),
        "few_letters": (7, 1, 2, 1, [1, 2, 0]),
        "repeated_lines": (7, 1, 1, 1, [0, 0, 1]),
    }
    turned = dict(reversed(rule_ablations.RULES.items()))
    again = {r["rule"]: r for r in rule_ablations.rule_ablations(docs, ["site"], turned).collect()}
    assert again["few_words"]["n_failed_both"] == [0, 1, 4]
    assert rule_ablations.rule_ablations(docs.limit(0), ["site"]).count() == 0
