"""Language and boilerplate results against plain searches over small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sensorlab.llm import language_id, site_boilerplate
from tests.llm.test_text_operators import DOCS


def _fewest_pieces(sample: list[str], word: str) -> int:
    """Pieces of a word, borders included, if each is the longest one that a sample word contains."""
    known, word, pieces = [f"^{w}$" for w in sample], f"^{word}$", 0
    while word:
        size = 1
        while size < len(word) and any(word[: size + 1] in k for k in known):
            size += 1
        word, pieces = word[size:], pieces + 1
    return pieces


def test_entropy_counts_longest_matches(spark):
    rnd = random.Random(4)

    def word(letters: str) -> str:
        return "".join(rnd.choices(letters, k=rnd.randint(1, 9)))

    samples = {"one": {word("abcd") for _ in range(60)}, "two": {word("cdeé") for _ in range(60)}}
    model = language_id.fit(
        spark.createDataFrame([(k, " ".join(sorted(s)), lang) for k, (lang, s) in enumerate(samples.items())], "doc_id long, text string, lang string")
    )
    texts = ["", "12 !", "z", "azb", *(" ".join(word("abcdeéz") for _ in range(rnd.randint(1, 30))) for _ in range(80))]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    letters, entropy = language_id._parse(model, "\n".join([*texts, ""]), offsets)
    for text, n, found in zip(texts, letters, entropy):
        own = re.findall(r"[a-zé]+", text)
        assert n == sum(map(len, own))
        for lang, value in zip(model.names, found):
            size = math.log(sum(len(w) + 2 for w in samples[lang]) + 1)
            assert value == pytest.approx(sum(_fewest_pieces(sorted(samples[lang]), w) for w in own) * size / max(n, 1))


def test_lines_go_by_their_share_of_a_site(spark):
    rnd = random.Random(8)
    lines = [f"line {k}" for k in range(40)]  # short lines, for which only the share counts
    pages = [("big" if k % 3 else None, [rnd.choice(lines[: rnd.randint(1, 40)]) for _ in range(6)]) for k in range(300)]
    rows = [(k, "\n".join(text), "en", site, 0) for k, (site, text) in enumerate(pages)]
    total = Counter(site for site, _ in pages)
    having = Counter((site, line) for site, text in pages for line in set(text))
    common = {key for key, n in having.items() if n >= site_boilerplate.MIN_PAGES and n > site_boilerplate.MAX_SHARE * total[key[0]]}
    assert 0 < len(common) < len(having)
    found = site_boilerplate.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {
        k: "\n".join(line for line in text if (site, line) not in common) for k, (site, text) in enumerate(pages)
    }
