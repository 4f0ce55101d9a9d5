"""Stages of the corpus pipeline on rows whose ids are missing or repeat."""

from __future__ import annotations

import corpus_pipeline
from sensorlab.llm import language_id, toxicity
from tests.llm.test_text_operators import DOCS, words


def test_rows_without_or_with_repeated_ids(spark):
    texts = [" ".join(words(k, 40)) for k in range(12)]
    rows = [(k, t, "en", "s", 0) for k, t in enumerate(texts[:8])]
    rows += [(None, texts[8], None, "s", 0), (None, texts[9], "en", "s", 0), (None, "123", None, "s", 0)]
    rows += [(50, texts[10], "en", "s", 0)] * 3 + [(50, texts[11], None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    told = corpus_pipeline.drop_undetermined_language(spark, docs, "")
    assert told.columns == docs.columns
    assert sorted(r["text"] for r in told.collect()) == sorted(r[1] for r in rows if r[1] != "123")
    assert told.where("lang IS NULL").count() == 0
    kept = corpus_pipeline.keep_one_of_each_group(spark, told, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)


def test_scores_stay_with_their_rows(spark):
    # Made-up texts; "zork" stands for a toxic word.
    docs = spark.createDataFrame([(None, "zork", "en", "s", 0), (1, "zork", "en", "s", 0), (1, "fine", "en", "s", 0)], DOCS)
    scored = toxicity.with_score(docs, toxicity.ToxicityModel({"zork": 9.0}, -4.0)).collect()
    assert [(r["doc_id"], r["text"], r["score"] > 0.5) for r in scored] == [
        (None, "zork", True), (1, "zork", True), (1, "fine", False)
    ]


def test_the_training_sample_keeps_its_size(spark):
    ids = spark.range(20_000_000)
    assert 60 < ids.where(toxicity.drawn(100_000, 20_000_000_000)).count() < 150  # about 100 of this part of the rows
    assert ids.limit(50).where(toxicity.drawn(100, 50)).count() == 50


def test_columns_with_the_names_of_results_or_dots_stay(spark):
    # Made-up texts; the wrong language of the first is put right.
    rows = [(k, "the cat and the dog" if k % 2 else "der hund und die katze", "de" if k % 2 == 0 else "en", "s", 0) for k in range(12)]
    rows.append((13, "the dog and the cat", "de", "s", 0))
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS score", "2 AS lang_pred", "3 AS `a.b`")
    told = corpus_pipeline.drop_undetermined_language(spark, docs, "")
    assert told.columns == docs.columns
    assert {r["doc_id"]: r["lang"] for r in told.collect()}[13] == "en"


def test_words_of_whole_texts_are_learned(spark):
    texts = spark.createDataFrame([("en", "filler " * 5_000 + "ending")], "lang string, text string")
    assert {r["word"] for r in language_id.common_words(texts).collect()} == {"filler", "ending"}


def _tables(spark, folder, rows, labels) -> str:
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    # Made-up texts; "zork" and "blarg" stand for toxic words.
    menu = "home about contact imprint"
    rows, labels = [], []
    for k in range(240):
        own = words(k, 60)
        if k % 4 == 0:
            own[5::6] = ["zork", "blarg"] * 5
        rows.append((k, f"{menu}\n{' '.join(own)}", "en", "s", 0))
        labels.append((k, 1, int(k % 4 == 0)))
    copy = " ".join(words(1, 60) + ["extra"])
    rows += [(300, f"{menu}\n{copy}", "en", "s", 0), (301, "123 456", "en", "s", 0), (302, None, None, None, None)]
    base = _tables(spark, tmp_path, rows, labels)
    packed = corpus_pipeline.run(spark, base).collect()
    ids = sorted(d for r in packed for d in r["doc_ids"])
    clean = [k for k in range(240) if k % 4]
    assert len(ids) == len(set(ids)) == len(clean)  # no toxic text, no text without a letter, no second copy
    assert set(ids) <= {*clean, 300} and len({1, 300} & set(ids)) == 1
    docs = spark.createDataFrame(rows, DOCS)
    left = corpus_pipeline.drop_boilerplate_lines(spark, docs, base)
    assert left.columns == docs.columns
    assert left.where(left.text.contains(menu)).count() == 0
    assert left.where("text IS NOT NULL AND n_chars <> length(text)").count() == 0


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [])).count() == 0
