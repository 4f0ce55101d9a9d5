"""Word and shingle hashes of whole texts, computed on Arrow string buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z. Nothing here creates Python strings, so the
cost per text byte is a few numpy passes, and texts are handled in slices of bounded
size whatever their number per Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000  # texts are hashed in slices of about this size; one longer text is a slice of its own

_BASE = 0x9E3779B97F4A7C15
_WINDOW = np.uint64(0xD6E8FEB86659FD93)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTE_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept up to the slice size."""
    if n > SLICE_BYTES * 2:
        return _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
    if not _tables:
        _tables["up"] = _powers(_BASE, SLICE_BYTES * 2)
        _tables["down"] = _powers(pow(_BASE, -1, 2**64), SLICE_BYTES * 2)
    return _tables["up"], _tables["down"]


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column and the n + 1 offsets between them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``size`` bytes each, at least one text per range."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_spans(
    data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = _IS_WORD
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each text the index of its first word (n + 1 entries).

    ``is_word`` says for each of the 256 byte values whether words are made of it.
    """
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = is_word[data]
    start = word[1:-1] & ~word[:-2]
    end = word[1:-1] & ~word[2:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    start[inner] = word[1:-1][inner]  # a word never runs on into the next text
    end[inner - 1] = word[1:-1][inner - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, independent of where it stands."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and for each text the index of its first run (n + 1 entries).

    A text with fewer words has one run of all its words; a text without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    n_words = np.diff(first)
    n_runs = np.where(n_words == 0, 0, np.maximum(n_words - width + 1, 1))
    at = np.concatenate([[0], np.cumsum(n_runs)])
    begin = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], n_runs)
    stop = np.repeat(first[1:], n_runs)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    run = np.zeros(at[-1], dtype=np.uint64)
    for k in range(width):
        here = padded[begin + k]
        here[begin + k >= stop] = 0
        run = run * _WINDOW + here
    return mix(run), at


def distinct_shingles(column: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """For each text in turn, its position and the sorted distinct hashes of its shingles."""
    data, offsets = utf8_buffer(column)
    for i, j in slices(offsets):
        runs, at = shingle_hashes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], width)
        for k in range(j - i):
            yield i + k, np.unique(runs[at[k] : at[k + 1]])
