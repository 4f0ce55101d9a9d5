"""Language of whole texts by cross-parsing entropy.

For each language a suffix automaton holds every part of every word in a bounded
sample of labelled text. A text is then parsed greedily, word by word, into the longest
pieces that a language's sample contains. Text of the same language needs few long
pieces, other text many short ones. The number of pieces times the logarithm of the
sample's size, per letter, estimates the cross entropy; the lowest wins.

All words of a batch walk through an automaton side by side, one letter per numpy step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlab.llm.shingles import slices, utf8_buffer
from sensorlab.plans.common import with_result
from sensorlab.sources.tables import scan_parquet, table_path

DOCS_PER_LANGUAGE = 80
LETTERS_PER_LANGUAGE = 25_000  # size of each automaton's sample; more letters, more memory per executor
UNDETERMINED = "und"

_RUN = 48  # longer runs of letters are parsed in parts, which bounds the number of steps
_EDGE = 1  # letter codes: 0 no letter, 1 word edge, 2 letter of no sample, then the samples' letters


@dataclass(frozen=True)
class LanguageModel:
    """Letter codes and, per language, the automaton's moves and the log of its sample size."""

    codes: np.ndarray
    names: list[str]
    moves: list[np.ndarray]
    log_sizes: list[float]


def suffix_automaton(words: list[list[int]], n_codes: int) -> np.ndarray:
    """``moves[state, code]`` of the automaton of all parts of ``words``; 0 (the start) means no move."""
    moves: list[dict[int, int]] = [{}]
    longest, parent = [0], [-1]

    def shortened(state: int, code: int) -> int:
        """The state for exactly ``state``'s text plus ``code``, split off a longer one if need be."""
        target = moves[state][code]
        if longest[target] == longest[state] + 1:
            return target
        moves.append(dict(moves[target]))
        longest.append(longest[state] + 1)
        parent.append(parent[target])
        parent[target] = copy = len(moves) - 1
        while state != -1 and moves[state].get(code) == target:
            moves[state][code] = copy
            state = parent[state]
        return copy

    for word in words:
        last = 0
        for code in word:
            if code in moves[last]:
                last = shortened(last, code)
                continue
            moves.append({})
            longest.append(longest[last] + 1)
            parent.append(0)
            new, state = len(moves) - 1, last
            while state != -1 and code not in moves[state]:
                moves[state][code] = new
                state = parent[state]
            if state != -1:
                parent[new] = shortened(state, code)
            last = new
    table = np.zeros((len(moves), n_codes), np.int32)
    for state, row in enumerate(moves):
        table[state, list(row)] = list(row.values())
    return table


def _letter_codes(alphabet: list[str]) -> np.ndarray:
    """A code for every code point; both cases of a letter share one."""
    codes = np.fromiter((2 * chr(c).isalpha() for c in range(0x110000)), np.uint16, 0x110000)
    for code, letter in enumerate(alphabet, start=3):
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                codes[ord(form)] = code
    return codes


def common_words(known: DataFrame) -> DataFrame:
    """``lang, word``: per language the words that most texts have, up to ``LETTERS_PER_LANGUAGE`` letters.

    ``known`` has ``lang`` and ``text``; texts are read whole.
    """
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    counted = known.select("lang", words).where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), F.xxhash64("word"), "word")
    # Every word has a letter, so no more words than letters are wanted, and tasks keep no more of them.
    first = counted.withColumn("r", F.row_number().over(order)).where(F.col("r") <= LETTERS_PER_LANGUAGE)
    length = F.sum(F.length("word")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return first.withColumn("before", F.coalesce(length, F.lit(0))).where(
        F.col("before") < LETTERS_PER_LANGUAGE
    ).select("lang", "word", "r")


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from a bounded sample: per language ``DOCS_PER_LANGUAGE`` whole texts, and of their
    words the commonest up to ``LETTERS_PER_LANGUAGE`` letters.

    Rows without text or language are ignored. Without any row every text is undetermined.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
        .distinct()
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= DOCS_PER_LANGUAGE)
        .select("id")
    )
    texts = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # At most DOCS_PER_LANGUAGE ids per language, so the broadcast is bounded, as are the words collected.
    samples: dict[str, list[str]] = {}
    for row in common_words(texts.join(F.broadcast(chosen), "id", "left_semi")).orderBy("lang", "r").collect():
        samples.setdefault(row["lang"], []).append(row["word"])
    alphabet = sorted({c for found in samples.values() for w in found for c in w})
    codes = _letter_codes(alphabet)
    names = sorted(samples)
    coded = {
        lang: [[_EDGE, *(int(codes[ord(c)]) for c in w), _EDGE] for w in samples[lang]] for lang in names
    }
    return LanguageModel(
        codes=codes,
        names=names,
        moves=[suffix_automaton(coded[lang], len(alphabet) + 3) for lang in names],
        log_sizes=[float(np.log(sum(map(len, coded[lang])) + 1)) for lang in names],
    )


def _pieces(moves: np.ndarray, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Longest-match pieces that each run ``codes[start : start + length]`` needs; runs sorted by falling length."""
    flat, width = moves.ravel(), moves.shape[1]
    pieces = np.ones(len(starts), np.int32)
    state = np.zeros(len(starts), np.int64)
    for step in range(int(lengths[0]) if len(lengths) else 0):
        active = int(np.searchsorted(-lengths, -step, side="left"))
        code = codes[starts[:active] + step]
        moved = flat[state[:active] * width + code]
        stuck = np.flatnonzero(moved == 0)
        if step:
            pieces[:active] += (moved == 0) | (state[:active] == 0)  # a letter that no sample has ends its own piece
        moved[stuck] = flat[code[stuck]]
        state[:active] = moved
    return pieces


def _parse(model: LanguageModel, text: str, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text of a slice: letters, and the estimated cross entropy under every language."""
    codes = np.concatenate([[0], model.codes[np.frombuffer(text.encode("utf-32-le"), np.uint32)], [0]])
    letter = codes > 0
    starts = np.flatnonzero(letter[1:] & ~letter[:-1])  # the edge before the first letter
    ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 2  # behind the edge after the last letter
    codes[~letter] = _EDGE
    doc = np.searchsorted(offsets, starts, side="right") - 1
    parts = -(-(ends - starts) // _RUN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(starts, parts) + nth * _RUN
    length = np.minimum(np.repeat(ends, parts) - begin, _RUN)
    doc = np.repeat(doc, parts)
    order = np.argsort(-length, kind="stable")
    begin, length, doc = begin[order], length[order], doc[order]
    n = len(offsets) - 1
    letters = np.diff(np.concatenate([[0], np.cumsum(letter[1:-1])])[offsets])
    entropy = np.stack(
        [
            np.bincount(doc, _pieces(moves, codes, begin, length), n) * log_size / np.maximum(letters, 1)
            for moves, log_size in zip(model.moves, model.log_sizes)
        ],
        axis=1,
    )
    return letters, entropy


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(1))
            names, scores = [], []
            for i, j in slices(offsets):
                # A separator behind each text keeps its last word apart from the next text.
                texts = [data[offsets[k] : offsets[k + 1]].tobytes().decode("utf-8", "replace") for k in range(i, j)]
                at = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
                if not model.names:
                    names += [UNDETERMINED] * (j - i)
                    scores += [0.0] * (j - i)
                    continue
                letters, entropy = _parse(model, "\n".join([*texts, ""]), at)
                best = entropy.argmin(axis=1)
                lowest = np.sort(entropy, axis=1)
                second = lowest[:, 1] if len(model.names) > 1 else np.full(j - i, np.inf)
                margin = 1 - lowest[:, 0] / np.maximum(second, 1e-12)
                names += [model.names[b] if n else UNDETERMINED for b, n in zip(best, letters)]
                scores += np.where(letters > 0, np.clip(margin, 0, 1), 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["id", "lang_pred", "score"],
            )

    return run


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every document; ``score`` is the lead over the second language.

    Null texts and texts without a letter are ``und`` with score 0. Ties go to the first
    language by name. Letters that no sample knows count as pieces of their own. Other
    columns are not read, and repeated rows give repeated results.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_predict(model), "id long, lang_pred string, score double").withColumnRenamed("id", "doc_id")


def with_language(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", output: str = "lang_pred"
) -> DataFrame:
    """Every row of ``docs`` with the language of its text as column ``output``; ids may be null or repeat."""
    return with_result(docs, _predict(model), [id_col, text_col], "lang_pred", T.StringType(), output)


def held_out(parts: int, part: int, id_col: str = "doc_id"):
    """Whether a document belongs to the part that models never learn from."""
    return F.crc32(F.col(id_col).cast("string")) % parts == part


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = scan_parquet(spark, table_path(base_dir, "documents"))
    model = fit(docs.where(~held_out(4, 2)))
    return predict(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
