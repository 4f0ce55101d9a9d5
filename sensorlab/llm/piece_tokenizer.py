"""Encoding and decoding whole texts with a SentencePiece BPE vocabulary, in numpy.

Byte-pair merging usually runs word by word with a queue. Here the symbols of all new
words of a batch lie in flat arrays and merge together: each round finds the
best-ranked pair of every word, merges it everywhere in the word from the left, closes
the gaps, and looks up only the pairs that changed. Words that are done leave the
arrays. Very long words are cut where no piece can cross. Words seen before are looked up all at
once in a table of bounded size, for which texts are also cut between letters and punctuation that
no piece has side by side.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.llm.shingles import mix, slices, utf8_buffer
from sensorlab.sources.tables import scan_parquet, table_path

CACHED_WORDS = 700_000  # per Python worker, in 2**CACHE_BITS places of 32 bytes
CACHE_BITS = 20
CACHED_IDS = 4_000_000  # of all these words together, at 4 bytes each
SLICE_BYTES = 250_000  # texts encoded together, which bounds the arrays for new words
LONG_PART = 500  # characters from which an unbroken part of a word merges by itself
MODEL_FILE = "piece_bpe_32k.model"

_SPACE = "▁"  # stands for a space in the vocabulary
_NONE = np.int32(2**31 - 1)
_GONE = -(2**31)  # a symbol that became part of the one before it
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_LETTER, _MARK, _BLANK = 1, 2, 4  # kinds of bytes between which texts are cut
_KEY_BYTES = 23  # longer words are known by a digest of this size
_LOWEST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_FACTORS = tuple(map(np.uint64, (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)))


def _ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``begin, begin + 1, ...`` of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _word_keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Three integers per word that no other word has: its bytes and their number, or a digest of a long word."""
    padded = np.append(data, np.zeros(24, np.uint8))
    eight_from = np.ndarray(len(data) + 17, "<u8", padded, strides=(1,))  # the eight bytes from every place on
    keys = np.zeros((3, len(starts)), np.uint64)
    for k, key in enumerate(keys):
        reach = np.flatnonzero(lengths > 8 * k)
        key[reach] = eight_from[starts[reach] + 8 * k] & _LOWEST_BYTES[np.minimum(lengths[reach] - 8 * k, 8)]
    keys[2] |= lengths.astype(np.uint64) << np.uint64(56)
    for i in np.flatnonzero(lengths > _KEY_BYTES).tolist():
        word = data[starts[i] : starts[i] + lengths[i]]
        keys[:, i] = np.frombuffer(hashlib.blake2b(word, digest_size=_KEY_BYTES).digest() + b"\xff", "<u8")
    return keys


def _spread(keys: np.ndarray) -> np.ndarray:
    """A hash of every key."""
    return mix(keys[0] * _FACTORS[0] + keys[1] * _FACTORS[1] + keys[2] * _FACTORS[2])


class _WordCache:
    """The ids of words seen before, found for many words at once.

    Every word has one place, which the latest word with that place takes. An entry is the word's
    key, then where its ids begin in ``ids`` and their number, as one integer.
    """

    def __init__(self):
        self.table = np.zeros((1 << CACHE_BITS, 4), np.uint64)
        self.ids = np.empty(CACHED_IDS, np.uint32)
        self.n_words = self.n_ids = 0
        self.latest = np.zeros(0, np.uint64)  # entries of the words added last

    def __len__(self) -> int:
        return self.n_words

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (_spread(keys) >> np.uint64(64 - CACHE_BITS)).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Begin and number of the ids of each word, 0 for unknown words."""
        there = self.table[self._places(keys)]
        same = (there[:, 0] == keys[0]) & (there[:, 1] == keys[1]) & (there[:, 2] == keys[2])
        return np.where(same, there[:, 3], np.uint64(0))

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        begins = self.n_ids + np.cumsum(counts) - counts
        self.ids[self.n_ids : self.n_ids + len(ids)] = ids
        self.latest = (begins << 32 | counts).astype(np.uint64)
        self.table[self._places(keys)] = np.column_stack([*keys, self.latest])
        self.n_ids += len(ids)
        self.n_words += len(counts)

    def ids_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all these words one after the other, and their number per word."""
        begins, counts = (entries >> np.uint64(32)).view(np.int64), (entries & _LOWEST_BYTES[4]).view(np.int64)
        return self.ids[_ranges(begins, counts)], counts

    def make_room(self, words: int, ids: int, keys: np.ndarray) -> bool:
        """If so many more would be too many, forget all words but the known ones with these keys; tells whether it did."""
        if self.n_words + words <= CACHED_WORDS and self.n_ids + ids <= len(self.ids):
            return False
        kept = self.table[np.unique(self._places(keys))]
        kept_ids, counts = self.ids_of(kept[:, 3])
        self.table[:] = 0
        self.ids = np.empty(max(CACHED_IDS, len(kept_ids) + ids), np.uint32)
        self.n_words = self.n_ids = 0
        self.add(kept[:, :3].T, kept_ids, counts)
        return True


class _PairTable:
    """Numbers known for some pairs of numbers, which may be any from 0 to 2**31 - 1; looked up many at once."""

    def __init__(self, left: np.ndarray, right: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - 3 - len(values).bit_length())  # at least four places per pair
        self.pairs = np.full((1 << 64 - int(self.shift)) + len(values), -1, np.int64)
        self.values = np.full(len(self.pairs), _NONE, np.int32)
        pairs = left.astype(np.int64) << 31 | right
        place = self._first_place(pairs)
        while len(pairs):  # each goes to the first free place from its own on
            free = self.pairs[place] < 0
            self.pairs[place[free]] = pairs[free]
            left_over = self.pairs[place] != pairs
            self.values[place[~left_over]] = values[~left_over]
            pairs, values, place = pairs[left_over], values[left_over], place[left_over] + 1

    def _first_place(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * _FACTORS[0] >> self.shift).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The value of each pair, or ``_NONE``, also for negative numbers."""
        pairs = left.astype(np.int64) << 31 | right
        place = self._first_place(pairs)
        there = self.pairs[place]
        found = np.where(there == pairs, self.values[place], _NONE)
        open_ = np.flatnonzero((there != pairs) & (there >= 0))
        while len(open_):
            place[open_] += 1
            there = self.pairs[place[open_]]
            hit = there == pairs[open_]
            found[open_[hit]] = self.values[place[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return found


class PieceTokenizer:
    """A BPE vocabulary with byte fallback, identity normalisation and a leading space."""

    def __init__(self, model_path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        settings = model.normalizer_spec
        pieces = [p.piece for p in model.pieces]
        types = [p.type for p in model.pieces]
        if (
            model.trainer_spec.model_type != 2
            or set(types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
            or settings.precompiled_charsmap
            or settings.remove_extra_whitespaces
            or not settings.add_dummy_prefix
            or types.count(_BYTE) != 256
            or any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces)
        ):
            raise ValueError("only plain BPE vocabularies with byte fallback are supported")
        self.begin, self.end = pieces.index("<s>"), pieces.index("</s>")
        self.ids = {p: i for i, (p, t) in enumerate(zip(pieces, types)) if t == _NORMAL}
        byte_ids = [i for i, t in enumerate(types) if t == _BYTE]
        self.byte_ids = dict(zip((int(pieces[i][3:5], 16) for i in byte_ids), byte_ids))
        self.texts = [p.replace(_SPACE, " ").encode() if t == _NORMAL else b"" for p, t in zip(pieces, types)]
        for value, i in self.byte_ids.items():
            self.texts[i] = bytes([value])
        scores = np.array([p.score for p in model.pieces])
        _, self.rank, ties = np.unique(-scores, return_inverse=True, return_counts=True)
        # Characters outside the vocabulary get negative symbols, which never merge.
        self.letters = -1 - np.arange(0x110000, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self._prepare(ties[self.rank] > 1)
        self.kinds = self._kinds_of_bytes()
        self.cache = _WordCache()

    def _kinds_of_bytes(self) -> np.ndarray:
        """ASCII letters, the blank, and the ASCII characters that stand beside a letter in no piece; 0 for all others."""
        kinds = np.zeros(256, np.uint8)
        letters = np.array([c for c in range(128) if chr(c).isalpha()])
        kinds[letters] = _LETTER
        for c in set(range(128)) - set(letters.tolist()):
            mark = np.full(len(letters), c)
            if not (self._are_neighbours(letters, mark) | self._are_neighbours(mark, letters)).any():
                kinds[c] = _MARK
        kinds[ord(" ")] = _BLANK
        return kinds

    def _prepare(self, tied: np.ndarray) -> None:
        """Sorted pairs of symbols that merge, and the pieces that may only merge one at a time.

        Merging a piece everywhere at once equals merging one by one unless a longer piece
        that begins or ends with it ranks as high or higher.
        """
        size = len(self.texts)
        single = tied.copy()
        found: dict[int, int] = {}
        for piece, whole in self.ids.items():
            for k in range(1, len(piece)):
                left, right = self.ids.get(piece[:k]), self.ids.get(piece[k:])
                if left is not None and right is not None:
                    found[left * size + right] = whole
                for part in (left, right):
                    if part is not None and self.rank[whole] <= self.rank[part]:
                        single[part] = True
        neighbours = np.array(sorted({(ord(a), ord(b)) for piece in self.ids for a, b in zip(piece, piece[1:])}))
        self.neighbours = _PairTable(*neighbours.T, np.ones(len(neighbours), np.int32))
        pairs = np.fromiter(found.keys(), np.int64, len(found))
        self.pairs = _PairTable(pairs // size, pairs % size, np.fromiter(found.values(), np.int32, len(found)))
        self.single = single
        self.found = found
        self.size = size

    def _are_neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether some piece has these two characters side by side."""
        return self.neighbours.find(left, right) != _NONE

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words to the end; returns final symbols with their words, words kept together."""
        rank = np.append(self.rank, _NONE).astype(np.int32)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        into = np.full(len(symbols), _NONE, np.int32)
        inside = np.flatnonzero(word[:-1] == word[1:])
        into[inside] = self.pairs.find(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            order = rank[np.where(into == _NONE, self.size, into)]
            best = np.minimum.reduceat(order, starts)
            lengths = np.diff(np.append(starts, len(symbols)))
            best_here = np.repeat(best, lengths)
            over = best_here == _NONE
            if over.any():
                done.append((symbols[over], word[over]))
                keep = ~over
                symbols, word, into = symbols[keep], word[keep], into[keep]
                order, best_here = order[keep], best_here[keep]
                if not len(symbols):
                    break
            at = np.flatnonzero(order == best_here)
            # Of overlapping pairs (three equal symbols in a row) every second one merges.
            fresh = np.concatenate([[True], np.diff(at) != 1])
            nth = np.arange(len(at)) - np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
            at = at[np.where(self.single[into[at]], first, nth % 2 == 0)]
            symbols[at] = into[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))  # where the merged symbols stand once the gaps are closed
            symbols, word, into = symbols[keep], word[keep], into[keep]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            last = changed + 1 >= len(symbols)
            into[changed[last]] = _NONE
            changed = changed[~last]
            new = self.pairs.find(symbols[changed], symbols[changed + 1])
            into[changed] = np.where(word[changed] == word[changed + 1], new, _NONE)
        return np.concatenate([s for s, _ in done]), np.concatenate([w for _, w in done])

    def _merge_in_order(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long part with a queue, best-ranked and leftmost pair first."""
        now = symbols.tolist()
        after, before = list(range(1, len(now) + 1)), list(range(-1, len(now) - 1))
        rank, find, size = self.rank, self.found.get, self.size
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(now) and now[i] >= 0 and now[j] >= 0:
                whole = find(now[i] * size + now[j])
                if whole is not None:
                    heappush(queue, (int(rank[whole]), i, now[i], now[j], whole))

        for i in range(len(now) - 1):
            offer(i, i + 1)
        while queue:
            _, i, left, right, whole = heappop(queue)
            j = after[i]
            if now[i] != left or j >= len(now) or now[j] != right:
                continue  # one of the two has merged with another since
            now[i], now[j] = whole, _GONE
            after[i] = after[j]
            if after[j] < len(now):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return np.array([x for x in now if x != _GONE], np.int32)

    def _merge_parts(self, symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all parts, short ones together and each of the few long ones by itself.

        Pieces that may only merge one at a time would cost a long part a round over all its
        symbols for each of them.
        """
        long = np.bincount(part) > LONG_PART
        short = ~long[part]
        merged = [self._merge(symbols[short], part[short])] if short.any() else []
        for k in np.flatnonzero(long):
            begin, end = np.searchsorted(part, [k, k + 1])
            found = self._merge_in_order(symbols[begin:end])
            merged.append((found, np.full(len(found), k)))
        return np.concatenate([s for s, _ in merged]), np.concatenate([w for _, w in merged])

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words together and keep their ids in the cache."""
        joined = b"".join(words)
        text, lengths = np.frombuffer(joined, np.uint8), np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
        codes = np.where(codes == ord(" "), np.uint32(ord(_SPACE)), codes)
        begins_character = text & 0xC0 != 0x80
        word = np.repeat(np.arange(len(lengths)), lengths)[begins_character]
        # No merge crosses two characters that are neighbours in no piece, so long words fall into short parts.
        cut = (word[1:] != word[:-1]) | ~self._are_neighbours(codes[:-1], codes[1:])
        part = np.concatenate([[0], np.cumsum(cut)])
        word_of = word[np.concatenate([[True], cut])]
        symbols, part = self._merge_parts(self.letters[codes], part)
        order = np.argsort(part, kind="stable")
        symbols, word = symbols[order], word_of[part[order]]
        unknown = np.flatnonzero(symbols < 0)
        if len(unknown):
            as_bytes = [[self.byte_ids[b] for b in chr(-1 - s).encode()] for s in symbols[unknown].tolist()]
            times = np.ones(len(symbols), int)
            times[unknown] = [len(b) for b in as_bytes]
            begin = np.cumsum(times) - times
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            for at, values in zip(begin[unknown], as_bytes):
                symbols[at : at + len(values)] = values
        counts = np.bincount(word, minlength=len(lengths))
        self.cache.add(_word_keys(text, np.cumsum(lengths) - lengths, lengths), symbols, counts)

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and their number per word."""
        keys = _word_keys(data, starts, lengths)
        entries = self.cache.find(keys)
        new = np.flatnonzero(entries == 0)
        if len(new):
            new = new[np.argsort(_spread(keys[:, new]))]  # equal words side by side
            first = np.concatenate([[True], (keys[:, new[1:]] != keys[:, new[:-1]]).any(axis=0)])
            words = new[first]
            if self.cache.make_room(len(words), int(lengths[words].sum()), keys[:, entries > 0]):
                entries = self.cache.find(keys)  # what is left has moved
            text = data.tobytes()
            self._learn([text[i:j] for i, j in zip(starts[words].tolist(), (starts + lengths)[words].tolist())])
            entries[new] = self.cache.latest[np.cumsum(first) - 1]
        return self.cache.ids_of(entries)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the words of all texts start.

        Words may be longer than they need to be, but no piece crosses from one to the next.
        """
        kind = self.kinds[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = kind[1:] | kind[:-1] == _LETTER | _MARK
        # A space may also be written as the character that stands for it, which ends in 0x81 and joins the blanks after it.
        cut[1:-1] |= (kind[1:] == _BLANK) & (kind[:-1] != _BLANK) & (data[:-1] != 0x81)
        cut[offsets] = True
        return np.flatnonzero(cut[:-1])

    def encode_utf8(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, begin and end ids included, and the n + 1 offsets between texts."""
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], ord(" "))  # every text but an empty one gets a blank before it
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        starts = self._word_starts(data, offsets)
        inside, counts = self._encode_words(data, starts, np.diff(starts, append=len(data)))
        ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        at = ends + 2 * np.arange(len(ends))
        ids = np.empty(at[-1], "<u4")
        ids[at[:-1]], ids[at[1:] - 1] = self.begin, self.end
        between = np.ones(len(ids), bool)
        between[at[:-1]] = between[at[1:] - 1] = False
        ids[between] = inside
        return ids, at

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, begin and end ids included."""
        ids, at = self.encode_utf8(*utf8_buffer(pa.array(texts, pa.string())))
        return [ids[i:j] for i, j in zip(at[:-1], at[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; control ids vanish, and so does the leading space."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


_loaded: dict[str, PieceTokenizer] = {}


def _tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of this worker process, loaded once."""
    if path not in _loaded:
        _loaded[path] = PieceTokenizer(path)
    return _loaded[path]


def forget_vocabularies() -> None:
    """Free the tokenizers of this worker process with their known words; the next text to encode loads its own again."""
    _loaded.clear()


def _encoded(
    file_name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[PieceTokenizer, pa.Array, np.ndarray, np.ndarray]]:
    """Tokenizer, document ids, token ids and their offsets for one slice of a batch after the other."""
    tokenizer = _tokenizer(SparkFiles.get(file_name))
    for batch in batches:
        data, offsets = utf8_buffer(batch.column(1))
        for i, j in slices(offsets, SLICE_BYTES):
            here = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            yield tokenizer, batch.column(0).slice(i, j - i), *tokenizer.encode_utf8(*here)


def _round_trips(file_name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokenizer, doc_ids, all_ids, at in _encoded(file_name, batches):
            ids = [all_ids[i:j] for i, j in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids,
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                    pa.array([tokenizer.decode(x) for x in ids], pa.string()),
                ],
                ["doc_id", "ids", "decoded"],
            )

    return run


def _parts(file_name: str, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc_ids, ids, at in _encoded(file_name, batches):
            parts = -(-np.diff(at) // longest)
            doc = np.repeat(np.arange(len(parts)), parts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * longest
            begins = np.append(at[doc] + start, len(ids))
            tokens = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(doc)), pa.array(start), tokens], ["doc_id", "start", "tokens"])

    return run


def _with_vocabulary(docs: DataFrame, model_path: str | None, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """The columns to encode, and the name under which executors find the vocabulary file."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs.sparkSession.sparkContext.addFile(path)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return rows, os.path.basename(path)


def encode_in_parts(
    docs: DataFrame, longest: int, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, start, tokens``: the token ids of every text, in parts of at most ``longest`` ids.

    ``start`` is the place of a part's first id in its text. Begin and end ids are included, so a
    null or empty text has two ids. ``model_path`` is as for :func:`encode_and_decode`.
    """
    rows, file_name = _with_vocabulary(docs, model_path, id_col, text_col)
    return rows.mapInArrow(_parts(file_name, longest), "doc_id long, start long, tokens array<int>")


def encode_and_decode(
    docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, ids, decoded`` for every document.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, begin and end
    ids included; ``decoded`` is the text they stand for. Null counts as empty: only the
    begin and end ids. ``model_path`` is a vocabulary file that Spark's driver can read, by
    default the one in the folder named by ``TOKENIZER_DIR``; Spark hands it to the executors.
    """
    rows, file_name = _with_vocabulary(docs, model_path, id_col, text_col)
    return rows.mapInArrow(_round_trips(file_name), "doc_id long, ids binary, decoded string")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    tokens = encode_and_decode(scan_parquet(spark, table_path(base_dir, "documents")))
    return tokens.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"),
    )
