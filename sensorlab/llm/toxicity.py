"""Toxicity scores by weak supervision.

Many small voters look at a text: word lists, patterns of address, and word beginnings
found to be typical of toxic texts. Each either fires or stays silent. A generative
label model estimates how often each voter fires on toxic and on clean texts and which
voters repeat each other, and turns every text's votes into the probability that it is
toxic. A linear classifier over word beginnings then learns from these probabilities;
it also knows the evidence that no voter looks at, and scores all texts in one pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlab.functions.randomness import uniform
from sensorlab.llm.language_id import held_out
from sensorlab.plans.common import land_table, with_result
from sensorlab.sources.tables import scan_parquet, table_path

TRAINING_ROWS = 16_000  # about so many labelled texts are learned from, drawn by a hash of their id
TERMS = 400  # word beginnings that the classifier knows
TERM_VOTERS = 40  # of these, how many vote on their own
CHANCE_FINDS = 0.05  # expected number of these that are typical of toxic texts by chance only
MODEL_WEIGHT = 5.0
THRESHOLD = 0.7

#: Insults by kind and language; each list is one voter.
WORD_LISTS = {
    "en_persons": "idiot moron loser clown scum fool imbecile cretin bastard pig",
    "en_contempt": "stupid pathetic worthless disgusting trash garbage useless dumb ugly vile",
    "de": "idiot dumm dummkopf arschloch abschaum versager widerlich wertlos trottel",
    "fr": "idiot stupide connard salaud minable ordure imbécile dégoûtant nul",
    "es": "idiota estúpido imbécil basura asqueroso inútil escoria payaso tonto",
}
#: Ways of addressing or shouting at someone; each pattern is one voter.
PATTERNS = {
    "address": r"\b(?:you are|you're|du bist|tu es|eres)\s+(?:an?\s+|ein\s+|une?\s+|una?\s+)?\w+\s*!",
    "get_lost": r"\b(?:shut up|get lost|go away|halt die klappe|ta gueule|cállate)\b",
    "shouting": r"!{3,}",
}
_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6)


def beginnings(text: str | None) -> set[str]:
    """The first 4, 5 and 6 letters of every word of at least four letters, in lower case."""
    words = set(_WORD.findall(text.lower())) if text else ()
    return {w[:k] for w in words if len(w) > 3 for k in _BEGINNINGS}


class TermFinder:
    """Finds which of some word beginnings a text has, without forming those of every word."""

    def __init__(self, terms: list[str]):
        self.place = {t: i for i, t in enumerate(terms)}
        self.stems = {t[: _BEGINNINGS[0]] for t in terms}

    def __call__(self, text: str | None) -> list[int]:
        words = set(_WORD.findall(text.lower())) if text else ()
        near = [w for w in words if w[: _BEGINNINGS[0]] in self.stems]
        return sorted({self.place[w[:k]] for w in near for k in _BEGINNINGS if w[:k] in self.place})


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word beginning of these texts, in how many toxic and clean ones it stands."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update(beginnings(text))
    terms = list(counts[0].keys() | counts[1].keys())
    for i in range(0, len(terms), 50_000):
        part = terms[i : i + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.string()), *(pa.array([counts[k][t] for t in part], pa.int64()) for k in (1, 0))],
            ["term", "toxic", "clean"],
        )


def _surprise(part: Column, n_part: int, rate: Column) -> Column:
    """How unlikely ``part`` of ``n_part`` texts are if each has the term with probability ``rate`` (log scale)."""
    share = part / n_part
    having = F.when(part > 0, part * F.log(share / rate)).otherwise(0.0)
    return having + F.when(share < 1, (n_part - part) * F.log((1 - share) / (1 - rate))).otherwise(0.0)


def typical_terms(sample: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """The word beginnings most typical of toxic texts, best first.

    Ranked by how unlikely their counts are if toxic and clean texts had them equally often. Among
    many beginnings some look typical by chance, so the limit rises with their number: fewer than
    ``CHANCE_FINDS`` of those are expected to be kept. Of beginnings that contain each other
    only the best is kept.
    """
    if not n_toxic or not n_clean:
        return []
    counts = sample.select("text", "toxic").mapInArrow(_term_counts, "term string, toxic long, clean long")
    counts = land_table(
        counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "term_counts"
    )
    limit = float(np.log(max(counts.count(), 1) / CHANCE_FINDS))
    rate = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    surprise = _surprise(F.col("toxic"), n_toxic, rate) + _surprise(F.col("clean"), n_clean, rate)
    best = (
        counts.where((rate < 1) & (F.col("toxic") / n_toxic >= 5 * F.col("clean") / n_clean))
        .withColumn("surprise", surprise)
        .where(F.col("surprise") >= limit)
        .orderBy(F.desc("surprise"), F.length("term"), "term")
        .limit(10 * TERMS)
    )
    kept: list[str] = []
    for term in (r["term"] for r in best.collect()):
        if not any(term.startswith(t) or t.startswith(term) for t in kept):
            kept.append(term)
    return kept[:TERMS]


def _voters(terms: list[str]) -> int:
    """Number of voters: typical terms, then word lists, then patterns."""
    return min(len(terms), TERM_VOTERS) + len(WORD_LISTS) + len(PATTERNS)


def _votes(terms: list[str]):
    """Per text: a bit per voter that fires, and a 0/1 feature for every term."""
    lists = [{w[:6] for w in words.split() if len(w) > 3} for words in WORD_LISTS.values()]
    patterns = [re.compile(p) for p in PATTERNS.values()]
    own, listed = TermFinder(terms), TermFinder(sorted(set().union(*lists)))
    names = list(listed.place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, features = [], []
            for text in batch.column(0).to_pylist():
                found, words = own(text), {names[i] for i in listed(text)}
                features.append(np.isin(np.arange(len(terms)), found).astype(float))
                fired = features[-1][:TERM_VOTERS].tolist() + [not words.isdisjoint(x) for x in lists]
                fired += [bool(p.search(text.lower())) if text else False for p in patterns]
                votes.append(sum(1 << k for k, x in enumerate(fired) if x))
            yield pa.RecordBatch.from_arrays(
                [pa.array(votes, pa.int64()), batch.column(1), pa.array(features, pa.list_(pa.float64()))],
                ["votes", "toxic", "features"],
            )

    return run


def label_model(votes: np.ndarray, toxic: np.ndarray, count: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that texts with each pattern of votes are toxic.

    ``votes`` is 0/1, one row per distinct pattern; ``toxic`` the share of its ``count``
    texts labelled so, where the estimate starts. Each round estimates every voter's rate
    of firing in both classes, and how strongly voters are correlated within a class:
    where correlated voters fire together, each counts for less. Silence of a single voter
    says nothing, silence of all of them does. The estimate counts as much as ``MODEL_WEIGHT``
    labels: it decides on rare patterns, and the labels on common ones, so a voter that
    often fires on clean texts cannot talk the model into calling them toxic.
    """
    belief = toxic.astype(float)
    silent = votes.sum(axis=1) == 0
    for _ in range(rounds):
        weights = [count * belief, count * (1 - belief)]
        totals = [w.sum() for w in weights]
        rates = [(w @ votes + 0.5) / (t + 1) for w, t in zip(weights, totals)]
        quiet = [(w[silent].sum() + 0.5) / (t + 1) for w, t in zip(weights, totals)]
        repeated = np.zeros((votes.shape[1],) * 2)
        for w, t, r in zip(weights, totals, rates):
            spread = votes - r
            covariance = (spread * w[:, None]).T @ spread / max(t, 1)
            scale = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
            repeated = np.maximum(repeated, covariance / np.outer(scale, scale))
        np.fill_diagonal(repeated, 0)
        evidence = (votes * np.log(rates[0] / rates[1]) / (1 + votes @ repeated)).sum(axis=1)
        evidence[silent] = np.log(quiet[0] / quiet[1])
        evidence += np.log((totals[0] + 0.5) / (totals[1] + 0.5))
        modelled = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        belief = (count * toxic + MODEL_WEIGHT * modelled) / (count + MODEL_WEIGHT)
    return belief


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    intercept: float


def drawn(wanted: int, n_rows: int):
    """Whether a row is in a sample of about ``wanted`` of ``n_rows``, by its ``id``; exact for any number of rows."""
    return (uniform(5, ["id"]) < F.lit(wanted / max(n_rows, 1))) | F.lit(n_rows <= wanted)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from labelled texts (1 toxic, 0 clean; others are ignored).

    At most about ``TRAINING_ROWS`` of them are used, drawn by a hash of the id. Without
    toxic or without clean texts the model gives every text the share of toxic ones.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")
    )
    rows = rows.where(drawn(TRAINING_ROWS, rows.count()))
    sample = land_table(rows.select("text", "toxic").repartition(12), "labelled_texts")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    terms = typical_terms(sample, n_toxic, n_clean)
    if not terms:
        return ToxicityModel({}, float(np.log((n_toxic + 0.5) / (n_clean + 0.5))) if n_clean + n_toxic else -20.0)
    voted = land_table(
        sample.mapInArrow(_votes(terms), "votes long, toxic int, features array<double>"), "votes"
    )
    seen = voted.groupBy("votes").agg(F.avg("toxic").alias("toxic"), F.count("*").alias("n")).toPandas()
    bits = (seen["votes"].to_numpy()[:, None] >> np.arange(_voters(terms))) & 1
    belief = label_model(bits.astype(float), seen["toxic"].to_numpy(), seen["n"].to_numpy())
    beliefs = sample.sparkSession.createDataFrame(
        [(int(v), float(b)) for v, b in zip(seen["votes"], belief)], "votes long, belief double"
    )
    both = voted.join(beliefs, "votes").select(
        array_to_vector("features").alias("features"),
        F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("belief").alias("weight")),
                          F.struct(F.lit(0.0).alias("label"), (1 - F.col("belief")).alias("weight")))).alias("side"),
    )
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=40).fit(
        both.select("features", "side.label", "side.weight")
    )
    return ToxicityModel(dict(zip(terms, fitted.coefficients.toArray().tolist())), float(fitted.intercept))


def _scores(model: ToxicityModel):
    find, weights = TermFinder(list(model.weights)), np.array([*model.weights.values(), 0.0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = [model.intercept + weights[np.array(find(text.as_py()), int)].sum() for text in batch.column(1)]
            score = 1 / (1 + np.exp(-np.clip(np.array(total, dtype=float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return run


def predict(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every document, from its whole text.

    Null and empty texts get the score of a text without evidence. Other columns are not
    read, and repeated rows give repeated results.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(_scores(model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def with_score(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", output: str = "score"
) -> DataFrame:
    """Every row of ``docs`` with its score as column ``output``; ids may be null or repeat."""
    return with_result(docs, _scores(model), [id_col, text_col], "score", T.DoubleType(), output)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that models may learn from, with their label: two thirds of the labelled ones."""
    known = labels.select("doc_id", "toxic").where(~held_out(3, 1))
    return docs.select("doc_id", "text").join(known, "doc_id")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = scan_parquet(spark, table_path(base_dir, "documents"))
    model = fit(labelled_documents(docs, scan_parquet(spark, table_path(base_dir, "labels"))))
    return predict(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")
