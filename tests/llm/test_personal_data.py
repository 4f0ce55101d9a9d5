"""Personal data: plain forms against the bare patterns, disguised forms by their places.

All addresses, cards and numbers are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from sensorlab.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in match.group().split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits or "0"),
                "phone": 8 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((kind, *match.span()))
    return found


@pytest.mark.parametrize("letters", ["a@.-_ ", "1.2 -+()5a", "ab@@..1_", "01234567 -9", "+12345(). -", "12."])
def test_plain_forms_equal_the_patterns(letters):
    rng = random.Random(3)
    for _ in range(5_000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 45)))
        assert [tuple(f) for f in pd.plain_identifiers(text)] == by_pattern(text), text


@pytest.mark.parametrize(
    ("text", "kind", "part"),
    [
        ("write to jane (at) example dot com today", "email", "jane (at) example dot com"),
        ("jane at mail dot example dot com", "email", "jane at mail dot example dot com"),
        ("mail jаne@exаmple.com", "email", "jаne@exаmple.com"),  # Cyrillic a
        ("mail ja​ne@example.com", "email", "ja​ne@example.com"),
        ("call plus four four two zero seven nine four six zero nine five eight now", "phone",
         "plus four four two zero seven nine four six zero nine five eight"),
        ("from one nine two dot one six eight dot 0 dot 1 again", "ip", "one nine two dot one six eight dot 0 dot 1"),
        ("paid by 4O12 8888 8888 1881 yesterday", "card", "4O12 8888 8888 1881"),
        ("paid by ４012 8888 8888 1881 yesterday", "card", "４012 8888 8888 1881"),
    ],
)
def test_disguised_forms_are_found_at_their_place(text, kind, part):
    _, disguised = pd.identifiers(text)
    assert [(f.kind, text[f.start : f.stop]) for f in disguised] == [(kind, part)]


def test_ordinary_text_is_left_alone():
    text = "One or two of the three looked at five dots. We met at school (at noon), plus six or seven others: 1 O 2."
    assert pd.identifiers(text) == ([], [])
    assert pd.redact(text) == text


def test_redact():
    assert pd.redact("a@b.org or a (at) b dot org, 10.0.0.1") == "[email] or [email], [ip]"
    assert pd.redact(None) is None and pd.redact("") == ""


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", " ", "+1 ", "one ", "( ", "a dot ", "at b dot "])
def test_time_grows_in_proportion_to_the_text(unit):
    started = time.perf_counter()
    pd.identifiers(unit * (1_000_000 // len(unit)))
    assert time.perf_counter() - started < 30


def test_table_with_nulls_repeats_and_clashing_names(spark):
    rows = [(1, "x a@b.org 10.0.0.1", "s"), (1, "x a@b.org 10.0.0.1", "s"), (None, "a (at) b dot org", None), (2, None, ""), (3, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = pd.personal_data(docs)
    got = sorted(((r["doc_id"], [tuple(s) for s in r["spans"]]) for r in found.collect()), key=str)
    plain = [("email", 2, 9, False), ("ip", 10, 18, False)]
    assert got == sorted([(1, plain), (1, plain), (None, [("email", 0, 16, True)]), (2, []), (3, [])], key=str)
    assert pd.personal_data(docs.limit(0)).count() == 0


def test_whole_table(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = pd.document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = ",".join(f"{k}:{a}:{b}" for k, a, b in by_pattern(texts[row["doc_id"]] or ""))
        assert row["base_sha256"] == hashlib.sha256(found.encode()).hexdigest()
        assert row["n_email"] == row["spans"].count("email")
