"""Ranked search for the documents that share the most telling words with each query text.

Two trees meet. One holds the query texts (items), the other the documents of a batch; every
node knows the greatest value of each term below it. The product of two nodes is therefore
at least the score of any item with any document below them. Where it is less than the
weakest score still needed by the items of the node, all these pairs are settled at once.
The result is the same as if every document had been scored for every item.

A first share of the documents is searched alone. It gives each item a score that its results
must reach, so later tasks prune from the start and return few rows, however many there are.

Items are handled in blocks of bounded size. Each block is one pass over the documents, and
only its terms, their weights and the scores to reach are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlab.llm.shingles import slices, utf8_buffer, word_hashes, word_spans
from sensorlab.plans.common import land_table
from sensorlab.session import new_location
from sensorlab.sources.tables import scan_parquet, table_path

BLOCK_CHARS = 1_000_000  # text of the items searched for in one pass
FIRST_SHARE = 64  # one document in so many sets the first scores to reach
ITEM_FANOUT = 8
DOC_FANOUT = 16
MATRIX_VALUES = 4_000_000  # values of a batch of documents held at once: 32 MB

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_IS_TERM = np.zeros(256, bool)
_IS_TERM[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_HITS = "doc_id long, n_terms long, terms binary, counts binary"
_FOUND = "item int, doc_id long, score long"


def _term_hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of texts ``i`` to ``j``, the hashes of all terms and where each text's terms begin."""
    data, offsets = utf8_buffer(column)
    for i, j in slices(offsets):
        part = data[offsets[i] : offsets[j]]
        starts, ends, first = word_spans(part, offsets[i : j + 1] - offsets[i], _IS_TERM)
        yield i, j, word_hashes(part, starts, ends), first


def _hits(vocabulary: np.ndarray):
    """The terms of each document that occur in any item, with their numbers of occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for i, j, hashes, first in _term_hashes(batch.column(1)):
                lengths += np.diff(first).tolist()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == hashes)
                text = np.searchsorted(first, known, side="right") - 1
                pairs, n = np.unique(text * len(vocabulary) + at[known], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(j - i + 1) * len(vocabulary))
                term, n = (pairs % len(vocabulary)).astype("<i4"), n.astype("<i4")
                terms += [term[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                counts += [n[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                ["doc_id", "n_terms", "terms", "counts"],
            )

    return run


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], ["term", "n"])


class _Node(NamedTuple):
    """A part of the items: their terms, and per term the greatest weight of any of them."""

    items: np.ndarray
    terms: np.ndarray
    most: np.ndarray
    below: list
    weights: np.ndarray | None  # of each item for each term, in a node without others below


def _item_tree(items: list[tuple[np.ndarray, np.ndarray]]) -> _Node:
    """The tree over items given as terms and weights; those with the same heaviest term stand together."""
    order = sorted(range(len(items)), key=lambda i: int(items[i][0][np.argmax(items[i][1])]))
    nodes = []
    for k in range(0, len(order), ITEM_FANOUT):
        group = np.array(order[k : k + ITEM_FANOUT])
        terms = np.unique(np.concatenate([items[i][0] for i in group]))
        weights = np.zeros((len(group), len(terms)), np.int64)
        for row, i in enumerate(group):
            weights[row, np.searchsorted(terms, items[i][0])] = items[i][1]
        nodes.append(_Node(group, terms, weights.max(axis=0).astype(float), [], weights))
    while len(nodes) > 1:
        parents = []
        for k in range(0, len(nodes), ITEM_FANOUT):
            below = nodes[k : k + ITEM_FANOUT]
            terms = np.unique(np.concatenate([n.terms for n in below]))
            most = np.zeros(len(terms))
            for n in below:
                at = np.searchsorted(terms, n.terms)
                most[at] = np.maximum(most[at], n.most)
            parents.append(_Node(np.concatenate([n.items for n in below]), terms, most, below, None))
        nodes = parents
    return nodes[0]


class _Best:
    """The best documents so far of every item, and the score that a further one must reach."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.needed = k, np.maximum(least, 1)
        self.rows = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in least]

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = (np.concatenate(x) for x in zip(self.rows[item], (scores, ids)))
        top = np.lexsort((ids, -scores))[: self.k]
        self.rows[item] = scores[top], ids[top]
        if len(top) == self.k:
            self.needed[item] = max(self.needed[item], scores[top[-1]])


def _search_batch(tree: _Node, impact: np.ndarray, ids: np.ndarray, best: _Best) -> int:
    """Look for better documents among the columns of ``impact``; returns how many pairs were scored."""
    levels = [impact]  # per level, the greatest value of each term among the documents below a node
    while levels[-1].shape[1] > DOC_FANOUT:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, levels[-1].shape[1], DOC_FANOUT), axis=1))
    scored = 0
    todo = [(tree, len(levels) - 1, np.arange(levels[-1].shape[1]))]
    while todo:
        node, level, places = todo.pop()
        values = levels[level][np.ix_(node.terms, places)]
        # A little is added for rounding, so that no document is lost to it.
        places_left = (node.most @ values) * (1 + 1e-9) >= best.needed[node.items].min()
        places = places[places_left]
        if len(places) == 0:
            continue
        if level > 0:
            inside = (places[:, None] * DOC_FANOUT + np.arange(DOC_FANOUT)).ravel()
            inside = inside[inside < levels[level - 1].shape[1]]
            todo += [(n, level - 1, inside) for n in node.below or [node]]
        elif node.below:
            todo += [(n, 0, places) for n in node.below]
        else:
            values = values[:, places_left]
            about = node.weights.astype(float) @ values
            scored += about.size
            for row, item in enumerate(node.items):
                near = np.flatnonzero(about[row] * (1 + 1e-9) >= best.needed[item])
                exact = node.weights[row] @ values[:, near].astype(np.int64)
                enough = exact >= best.needed[item]
                if enough.any():
                    best.add(item, exact[enough], ids[places[near[enough]]])
    return scored


def _searcher(items, weight: np.ndarray, least: np.ndarray, n_docs: int, n_words: int, k: int):
    """The best documents of a task for every item that have at least the item's score to reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, best = _item_tree(items), _Best(least, k)
        size = max(DOC_FANOUT, MATRIX_VALUES // len(weight))
        for whole in batches:
            for begin in range(0, len(whole), size):
                batch = whole.slice(begin, size)
                term, count = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<i4") for c in ("terms", "counts"))
                held = np.array([len(t) // 4 for t in batch.column("terms").to_pylist()])
                norm = [25 + 75 * n * n_docs // n_words for n in batch.column("n_terms").to_pylist()]
                doc, count = np.repeat(np.arange(len(batch)), held), count.astype(np.int64)
                value = 1_000_000_000 * count // (1000 * count + 8 * np.repeat(np.array(norm, np.int64), held))
                # Documents with the same most telling term stand together, which keeps the bounds close.
                telling = np.full(len(batch), -1)
                by_worth = np.lexsort((value * weight[term], doc))
                telling[doc[by_worth]] = term[by_worth]
                order = np.argsort(telling, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                impact = np.zeros((len(weight), len(batch)))
                impact[term, place[doc]] = value
                _search_batch(tree, impact, batch.column("doc_id").to_numpy()[order], best)
        rows = [(item, i, s) for item, (scores, ids) in enumerate(best.rows) for s, i in zip(scores.tolist(), ids.tolist())]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], ["item", "doc_id", "score"]
        )

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, block: list[tuple[int, str]], k: int) -> DataFrame:
    """Results of the items ``(id, text)`` of one block, written out."""
    spark = docs.sparkSession
    hashes = []
    for i, j, found, first in _term_hashes(pa.array([text for _, text in block], pa.string())):
        hashes += [found[a:b] for a, b in zip(first, first[1:])]
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    if len(vocabulary) == 0:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    path = new_location(spark, "tables", "term_hits")
    first = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0, F.lit(False))
    docs.mapInArrow(_hits(vocabulary), _HITS).withColumn("first", first).write.partitionBy("first").parquet(path)
    hits = spark.read.schema(f"{_HITS}, first boolean").parquet(path)

    n_docs, n_words = hits.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    per_term = hits.select("terms").mapInArrow(_document_counts, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    weight = np.zeros(len(vocabulary), np.int64)
    for term, n in per_term.collect():  # one row per term of the block at most
        weight[term] = floor(1000 * log((2 * n_docs + 2) / (2 * n + 1)))
    used, items = [], []
    for number, found in enumerate(hashes):
        terms, times = np.unique(np.searchsorted(vocabulary, found), return_counts=True)
        if len(terms):
            used.append(number)
            items.append((terms, times * weight[terms]))

    def search(share: DataFrame, least: np.ndarray) -> DataFrame:
        run = _searcher(items, weight, least, n_docs, n_words, k)
        rows = share.where("doc_id IS NOT NULL").select("doc_id", "n_terms", "terms", "counts")
        return land_table(_best(rows.mapInArrow(run, _FOUND), k).drop("rank"), "found")

    least = np.zeros(len(items), np.int64)
    early = search(hits.where("first"), least)
    for item, score in early.groupBy("item").agg(F.min("score"), F.count("*").alias("n")).where(F.col("n") == k).drop("n").collect():
        least[item] = score
    found = _best(early.union(search(hits.where("NOT first"), least)), k)
    names = spark.createDataFrame([(n, block[u][0]) for n, u in enumerate(used)], "item int, item_id long")
    return land_table(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "ranked")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for every item, best first.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are not read.
    Rare terms weigh more, and repeats in one document count ever less, the longer it is.
    Equal scores go by smaller ``doc_id``. Documents without a common term are never returned,
    so an item can have fewer results or none, as one without terms has. Null texts have no terms;
    documents without an id count in the statistics only. Repeated documents are ranked each.
    Equal rows of ``items`` count once; different texts under one id are ranked separately.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    results = None
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).orderBy("item_id", "text").collect()
        found = _search_block(docs, [tuple(row) for row in block], k)
        results = found if results is None else results.union(found)
    return results


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents closest to every item of ``benchmark``, which is where its text may have leaked."""
    docs, items = (scan_parquet(spark, table_path(base_dir, name)) for name in ("documents", "benchmark"))
    return ranked_documents(docs, items)


#: The same for DuckDB: every document scored for every item.
RANKED_DOCUMENTS_SQL = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), size AS (
    SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id
), total AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM size
), tf AS (
    SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY doc_id, term
), weight AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM tf, total GROUP BY term
), scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // words))))::BIGINT AS score
    FROM item_terms JOIN tf USING (term) JOIN weight USING (term) JOIN size USING (doc_id), total
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
