"""Operators on whole texts, against brute force, exact round trips and held-out rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from sensorlab.llm import (
    language_id,
    near_duplicates,
    piece_tokenizer,
    quality_rules,
    sequence_packing,
    site_boilerplate,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "one", "One two", "!!! 123", "a b c d e", "x" * 5000, "▁ ▁▁  é 😀\x00", "w " * 3000]


def words(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices(letters, k=rnd.randint(2, 8))) for _ in range(n)]


def table(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i], 0)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def shingles(text: str | None) -> set:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def brute_components(texts: list[str | None]) -> list[int]:
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_brute_force(spark):
    texts = list(ODD_TEXTS)
    for seed in range(12):
        base = words(seed, 90)
        texts += [" ".join(base), " ".join(base).upper()]
        for k in range(seed):  # a growing number of edits, so that some copies are linked only through others
            copy = list(base)
            copy[(k * 17) % 90] = f"edit{k}"
            copy[(k * 29) % 90] = f"edit{k % 3}"
            texts.append(" ".join(copy))
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == brute_components(texts)
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_links_that_the_forest_misses_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_candidates", lambda sets, window: spark.createDataFrame([], "a long, b long"))
    texts, template = list(ODD_TEXTS), words(500, 80)
    for k in range(30):  # pages of one template; every third one has a copy with one word changed
        page = template + words(600 + k, 25)
        texts.append(" ".join(page))
        if k % 3 == 0:
            texts.append(" ".join([*page[:50], "changed", *page[51:]]))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_components(texts)


def test_a_passage_that_many_documents_share_brings_no_pairs(spark):
    passage = words(900, 30)
    own = [[f"word{k}x{i}" for i in range(100)] for k in range(400)]
    texts = [" ".join(o[:50] + passage + o[50:]) for o in own]
    docs = table(spark, texts).select(F.col("doc_id").alias("id"), "text", F.col("doc_id").alias("component"))
    rows = near_duplicates._shared_beginnings(docs, docs.select("id", "text"), 50_000)
    assert near_duplicates._left_between_groups(docs, rows).count() == 0


@pytest.mark.parametrize("n_own", [9, 14])
def test_texts_that_are_mostly_one_passage_meet_only_where_they_may_be_linked(spark, n_own):
    passage = words(900, 60)
    texts = [" ".join(passage + [f"word{k}x{i}" for i in range(n_own if k % 40 else 4)]) for k in range(200)]
    docs = table(spark, texts).select(F.col("doc_id").alias("id"), "text", F.col("doc_id").alias("component"))
    rows = near_duplicates._shared_beginnings(docs, docs.select("id", "text"), 15_000)
    found = {(r["a"], r["b"]) for r in near_duplicates._left_between_groups(docs, rows).collect()}
    sets = [shingles(t) for t in texts]
    linked = {(a, b) for b in range(200) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert linked <= found
    assert len(found) < len(linked) + 1_000


def test_repeated_shingles_are_marked(spark):
    texts = [" ".join(words(k % 40, 60)) for k in range(60)]  # twenty texts stand twice
    bitmap = near_duplicates._repeated_shingles(table(spark, texts).select("text"), 2, 3_000, lambda s: s)
    sets = [s for _, s in near_duplicates.distinct_shingles(pa.array(texts), 5)]
    assert all(near_duplicates._is_set(bitmap, s).all() == (k % 40 < 20) for k, s in enumerate(sets))


def test_no_pair_at_the_limit_is_dropped_unseen():
    rng, rows = np.random.default_rng(3), []
    for k in range(20_000):
        larger = rng.integers(0, 2**64, 80, dtype=np.uint64)
        rows.append((k, -k, 60, 80, near_duplicates._parity(larger[:60]), near_duplicates._parity(larger)))
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["a", "b", "na", "nb", "pa", "pb"])
    assert sum(len(b) for b in near_duplicates._possible(iter([batch]))) == len(rows)


def measured(text: str | None) -> tuple:
    text = text or ""
    found, windows, covered = WORD.findall(text), Counter(), set()
    windows.update(zip(found, found[1:], found[2:]))
    for i in range(len(found) - 2):
        if windows[tuple(found[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measurements_and_policies(spark):
    rnd = random.Random(3)
    texts = ODD_TEXTS + ["".join(rnd.choices("ab \n#\x0b|", k=rnd.randint(0, 200))) for _ in range(150)]
    texts.append(" ".join(words(1, 900, "abc") * 2))  # more repeated windows than are looked up one by one
    entries = quality_rules.ledger(quality_rules.measurements(table(spark, texts))).cache()
    for r in entries.collect():
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == measured(texts[r["doc_id"]])
        assert bool(r["failures"] & 1) == (r["n_words"] < 50)
    costs = {r["rule"]: r for r in quality_rules.ablations(entries, quality_rules.BASE).collect()}
    assert costs["too_short"]["failed"] == sum(measured(t)[0] < 50 for t in texts)
    assert costs["too_short"]["failed_alone"] <= costs["too_short"]["failed"]


def test_token_ids_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_tokenizer.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rnd = random.Random(5)
    texts = ODD_TEXTS + ["".join(rnd.choices("ab the in  er▁\nt0<s>é日", k=rnd.randint(1, 80))) for _ in range(300)]
    for r in piece_tokenizer.encode_and_decode(table(spark, texts), path).collect():
        ids = [1, *library.encode(texts[r["doc_id"]] or ""), 2]
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids)


def test_language_of_unseen_texts(spark):
    alphabets = {"aa": "abcde", "bb": "cdefg", "cc": "xyzéñ"}
    texts, langs = [], []
    for k, (lang, letters) in enumerate(sorted(alphabets.items()) * 20):
        texts.append(" ".join(words(k, 60, letters)))
        langs.append(lang)
    docs = table(spark, texts, lang=langs)
    model = language_id.fit(docs.where("doc_id < 30"))
    got = {r["doc_id"]: r for r in language_id.predict(docs, model).collect()}
    assert all(got[i]["lang_pred"] == langs[i] and 0 <= got[i]["score"] <= 1 for i in range(len(texts)))
    odd = language_id.predict(table(spark, ODD_TEXTS), model).orderBy("doc_id").collect()
    letters = [any(c.isalpha() for c in t or "") for t in ODD_TEXTS]
    assert [r["lang_pred"] != "und" for r in odd] == letters
    nothing = language_id.fit(docs.where("false"))
    assert {r["lang_pred"] for r in language_id.predict(docs, nothing).collect()} == {"und"}


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; every third one carries made-up words with a common beginning.
    texts = [" ".join(words(k, 40) + [f"zork{w}" for w in words(k + 1000, 3)] * (k % 3 == 0)) for k in range(360)]
    rows = [(i, t, int(i % 3 == 0)) for i, t in enumerate(texts)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.where("doc_id < 240"))
    got = toxicity.predict(labelled, model).collect()
    assert all(r["predicted"] == (r["doc_id"] % 3 == 0) for r in got)
    odd = toxicity.predict(table(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(r["predicted"] == 0 for r in odd)
    assert toxicity.fit(labelled.where("false")).weights == {}


def test_boilerplate_is_relative_to_the_site(spark):
    texts = [f"Menu\n\npage {i}\nquoted" for i in range(20)] + [f"page {i}\nMenu" if i == 0 else f"page {i}" for i in range(80)]
    docs = table(spark, texts + [None, "Menu"], source=["a"] * 20 + ["b"] * 80 + ["a", None]).withColumnRenamed("n_chars", "site")
    got = site_boilerplate.without_boilerplate(docs)
    assert got.columns == docs.columns
    text = {r["doc_id"]: r["text"] for r in got.collect()}
    assert text[3] == "\npage 3" and text[20] == "page 0\nMenu" and text[100] is None and text[101] == "Menu"


def test_rare_long_lines_are_boilerplate_unless_their_page_is_copied(spark):
    notice, article = " ".join(words(1, 12)), [" ".join(words(k, 12)) for k in range(2, 8)]
    texts = [" ".join(words(k, 9)) + "\nshort" * (k % 50 == 0) + f"\n{notice}" * (k % 50 == 0) for k in range(100, 300)]
    docs = table(spark, texts + ["\n".join(article)] * 4)
    text = {r["doc_id"]: r["text"] for r in site_boilerplate.without_boilerplate(docs).collect()}
    assert [text[i] for i in range(200)] == [t.removesuffix(f"\n{notice}") for t in texts]
    assert all(text[i] == "\n".join(article) for i in range(200, 204))


def test_packing_places_every_token_once(spark):
    rnd = random.Random(9)
    texts = ODD_TEXTS + [" ".join(words(k, rnd.randint(0, 900))) for k in range(200)] + ["long " * 40_000]
    docs = table(spark, texts)
    ids = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in piece_tokenizer.encode_and_decode(docs).collect()}
    found = {k: {} for k in ids}
    used = 0
    for r in sequence_packing.packed_sequences(docs).collect():
        assert sum(r["lengths"]) == len(r["tokens"])
        assert r["capacity"] == next(c for c in sequence_packing.CAPACITIES if c >= len(r["tokens"]))
        used += r["capacity"]
        at = 0
        for doc_id, start, length in zip(r["doc_ids"], r["starts"], r["lengths"]):
            assert start not in found[doc_id]
            found[doc_id][start] = r["tokens"][at : at + length]
            at += length
    assert {k: sum((part for _, part in sorted(parts.items())), []) for k, parts in found.items()} == ids
    assert sum(map(len, ids.values())) / used > 0.97


def test_packing_rows_without_or_with_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "GROUP_TOKENS", 500)
    docs = spark.createDataFrame([(None, "one two", "en", "s", 0)] * 300 + [(7, None, None, None, None)] * 200, DOCS)
    rows = sequence_packing.packed_sequences(docs).collect()
    assert len({r["sequence"] for r in rows}) == len(rows) > 1
    packed = [d for r in rows for d in r["doc_ids"]]
    assert (packed.count(None), packed.count(7)) == (300, 200)


@pytest.mark.parametrize(
    "job",
    [near_duplicates.near_duplicates, quality_rules.measurements, site_boilerplate.without_boilerplate,
     sequence_packing.packed_sequences],
)
def test_empty_table(spark, job):
    assert job(table(spark, [])).count() == 0


def test_marks_keep_every_wanted_row(spark):
    rows = spark.createDataFrame([(i, str(i)) for i in [-(2**63), *range(-500, 500), 2**63 - 1]], "id long, text string")
    wanted = rows.where("id % 7 = 0 OR id NOT BETWEEN -1000 AND 1000").select("id")
    passed = {r["id"] for r in near_duplicates._marked(rows, wanted).collect()}
    assert passed >= {r["id"] for r in wanted.collect()} and len(passed) < 300
    assert near_duplicates._marked(rows, wanted.where("false")).count() == 0
