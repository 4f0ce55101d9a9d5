"""Unbroken texts get the library's ids, in time that grows with their length."""

from __future__ import annotations

import os
import random
import time

import pyarrow as pa
import pytest
import sentencepiece

from sensorlab.llm import piece_tokenizer, sequence_packing

# Made-up texts without spaces: random letters, one repeated character, and words around the limit for long parts.
_draw = random.Random(3)
TEXTS = {
    "letters": "".join(_draw.choices("etaoinshr", k=200_000)),
    "any": "".join(_draw.choices("abcXYZ019+/=é中", k=200_000)),
    "repeated": "z" * 200_000,
    "symbols": "#" * 200_001,
    "mixed": " ".join("".join(_draw.choices("etaoz#é", k=k)) for k in (1, 499, 500, 501, 502, 3000) * 5),
}


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], piece_tokenizer.MODEL_FILE)


@pytest.mark.parametrize("name", TEXTS)
def test_ids_of_unbroken_texts(model_path, name):
    tokenizer = piece_tokenizer.PieceTokenizer(model_path)
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    start = time.monotonic()
    ids = tokenizer.encode([TEXTS[name]])[0].tolist()
    assert time.monotonic() - start < 60
    assert ids == library.encode(TEXTS[name], add_bos=True, add_eos=True)


def test_common_words_stay_known_when_the_cache_is_full(model_path, monkeypatch):
    monkeypatch.setattr(piece_tokenizer, "CACHED_WORDS", 300)
    tokenizer = piece_tokenizer.PieceTokenizer(model_path)
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    learned, learn = [], tokenizer._learn
    monkeypatch.setattr(tokenizer, "_learn", lambda words: (learned.extend(words), learn(words)))
    draw = random.Random(4)
    for _ in range(20):  # made-up words, most of which never come again
        rare = ["".join(draw.choices("etaoinshr", k=12)) for _ in range(100)]
        text = " ".join(f"common {w},\nsame" for w in rare)
        assert tokenizer.encode([text, ""])[0].tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert len(tokenizer.cache) <= 300
    assert learned.count(b" common") == learned.count(b"same") == 1


def test_hundreds_of_thousands_of_words_stay_known(model_path, monkeypatch):
    tokenizer = piece_tokenizer.PieceTokenizer(model_path)
    learned, learn = [], tokenizer._learn
    monkeypatch.setattr(tokenizer, "_learn", lambda words: (learned.append(len(words)), learn(words)))
    draw = random.Random(5)  # made-up words
    texts = [" ".join("".join(draw.choices("etaoinshr", k=9)) for _ in range(120_000)) for _ in range(2)]
    first = [tokenizer.encode([text])[0].tolist() for text in texts]
    new = sum(learned)
    assert [tokenizer.encode([text])[0].tolist() for text in texts] == first
    assert sum(learned) - new < new / 4


def test_packing_frees_the_tokenizer_of_its_worker(model_path):
    piece_tokenizer._tokenizer(str(model_path))
    piece = {"part": 0, "row": 0, "doc_id": 7, "start": 0, "length": 3, "tokens": [1, 5, 2]}
    packed = sequence_packing._pack_group(pa.Table.from_pylist([piece])).to_pylist()
    assert [(p["doc_ids"], p["lengths"], p["tokens"]) for p in packed] == [([7], [3], [1, 5, 2])]
    assert not piece_tokenizer._loaded
