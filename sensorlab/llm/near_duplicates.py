"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents are sets of five-word shingles. Two documents are linked when
``100 * |common| >= 75 * |either|``, and linked documents form groups.

The forest is a number of sorted orders: each lists the documents by a different
arrangement of signature values, so that documents which agree on many leading values
stand side by side. Neighbours with the longest common prefix become candidates.
The depth adapts to each region by itself: where an order is sparse, neighbours share
only the least allowed prefix; where thousands of similar documents crowd, they
share most of it. Every candidate is confirmed on the full shingle sets.

Bounds at scale: identical shingle sets are merged before any search, orders are cut
by range with their full key, so a crowd spreads over tasks, and each document meets
its next neighbour per order instead of its whole group. The first two orders alone join
nearly all groups; the others look only at neighbours that are still in another group.

The forest only saves work: an exact search then finds every link that is left between
two groups. Listed in any common order, two linked sets share a shingle among the first
quarter of each. Shingles that many documents of the table have come last in that order,
so passages that stand in many different documents do not bring these together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.llm.bitmaps import bitmaps, place, where_set
from sensorlab.llm.components import connected_components
from sensorlab.llm.shingles import distinct_shingles, mix
from sensorlab.plans.common import land_table
from sensorlab.sources.tables import scan_parquet, table_path

SHINGLE_WORDS = 5
MIN_PERCENT = 75
HASHES = 128  # values per signature
ORDER_VALUES = 8  # signature values that each sorted order uses
PASSES = ((0, 1), (2, 3, 4, 5, 6, 7))  # the sorted orders; groups are merged after each pass
MIN_DEPTH = 3  # leading values that neighbours must share at least
PARITY_BITS = 2048
SAMPLE_SHARE = 8  # one document in so many is counted to tell how frequent shingles are
FREQUENT = 3  # counted occurrences that make a shingle frequent, so about 24 in the table
PART_SHINGLES = 4_000_000  # shingles counted in one task, about
BITMAP_BITS = 2**26  # marks for ids or shingles: 8 MB, whatever their number

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ARRANGEMENTS = np.stack([_rng.permutation(HASHES)[:ORDER_VALUES] for _ in range(max(map(max, PASSES)) + 1)])
_SIGNATURE = "id long, n_shingles long, set_a long, set_b long, signature binary, parity binary"


def _signature(shingles: np.ndarray) -> bytes:
    """16 bits of the smallest value of each hash function over the set."""
    low = shingles.astype(np.uint32)
    parts = range(0, len(low), 4096)  # all hash functions at once, over a part of the set that fits a CPU cache
    least = np.min([np.multiply.outer(_FACTORS, low[k : k + 4096]).min(axis=1) for k in parts], axis=0)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(">u2").tobytes()


def _parity(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    places = (shingles >> np.uint64(53)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=PARITY_BITS) % 2 == 1).tobytes()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, a, b, signatures, parities = [], [], [], [], []
        for _, s in distinct_shingles(batch.column(1), SHINGLE_WORDS):
            n.append(len(s))
            a.append(int(s.sum(dtype=np.uint64).view(np.int64)))
            b.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
            signatures.append(_signature(s) if len(s) else None)
            parities.append(_parity(s) if len(s) else None)
        columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(signatures, pa.binary()), pa.array(parities, pa.binary())],
            ["id", "n_shingles", "set_a", "set_b", "signature", "parity"],
        )


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles``, a 128-bit fingerprint of the shingle set, its MinHash signature and its parity.

    Null texts and texts without words have no shingle, and null signature and parity.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _signatures, _SIGNATURE
    )


def _order_rows(orders: tuple[int, ...]):
    """One row per document and order: the order's values, packed in two integers that sort alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if n == 0:
                continue
            values = np.frombuffer(b"".join(batch.column(2).to_pylist()), ">u2").reshape(n, HASHES)
            keys = values[:, _ARRANGEMENTS[list(orders)]].astype(">u2").reshape(n * len(orders), ORDER_VALUES)
            packed = np.ascontiguousarray(keys).view(">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.tile(np.array(orders, np.int32), n)),
                    pa.array(packed[:, 0]),
                    pa.array(packed[:, 1]),
                    pa.array(np.repeat(batch.column(0).to_numpy(), len(orders))),
                    pa.array(np.repeat(batch.column(1).to_numpy(), len(orders))),
                ],
                ["order", "head", "tail", "id", "component"],
            )

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows side by side in a sorted run that share the least prefix.

    The first and last row of each partition come back with a null ``b``, so that
    neighbours on either side of a cut can meet in a later step.
    """
    names = ["order", "head", "tail", "id", "component"]
    shift = 16 * (4 - MIN_DEPTH)

    def batch_of(columns: list[np.ndarray], a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        n = len(a)
        empty = [pa.nulls(n, pa.int32()), *(pa.nulls(n, pa.int64()) for _ in range(3))]
        rest = [pa.array(columns[k]) for k in (0, 1, 2, 4)] if b is None else empty
        return pa.RecordBatch.from_arrays(
            [pa.array(a), pa.nulls(n, pa.int64()) if b is None else pa.array(b), *rest],
            ["a", "b", "order", "head", "tail", "component"],
        )

    last = None
    for batch in batches:
        rows = [batch.column(name).to_numpy() for name in names]
        if len(rows[0]) == 0:
            continue
        if last is None:
            yield batch_of([r[:1] for r in rows], rows[3][:1], None)
        else:
            rows = [np.concatenate(x) for x in zip(last, rows)]
        order, head, _, ids, component = rows
        same = (order[:-1] == order[1:]) & (head[:-1] >> shift == head[1:] >> shift) & (component[:-1] != component[1:])
        left, right = ids[:-1][same], ids[1:][same]
        yield batch_of(rows, np.minimum(left, right), np.maximum(left, right))
        last = [r[-1:] for r in rows]
    if last is not None:
        yield batch_of(last, last[3], None)


_PAIRS = "a long, b long, order int, head long, tail long, component long"


def _candidates(sets: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """Distinct pairs ``a < b`` of neighbours in any of the orders that are in different components."""
    rows = sets.select("id", "component", "signature").mapInArrow(
        _order_rows(orders), "order int, head long, tail long, id long, component long"
    )
    key = ["order", "head", "tail", "id"]
    found = rows.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(_neighbours, _PAIRS)
    found = land_table(found, "neighbours")
    # A few rows from each end of every partition: their number follows the partitions, not the documents.
    cuts = found.where("b IS NULL").select("order", "head", "tail", F.col("a").alias("id"), "component").distinct()
    across = cuts.repartition(1).sortWithinPartitions(*key).mapInArrow(_neighbours, _PAIRS)
    return found.union(across).where("b IS NOT NULL").select("a", "b").distinct()


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs without those whose sizes or parities differ more than those of linked sets can."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8) for k in ("pa", "pb"))
        differ = np.bitwise_count(left ^ right).reshape(len(batch), PARITY_BITS // 8).sum(axis=1, dtype=np.int64)
        m, n = (batch.column(k).to_numpy() for k in ("na", "nb"))
        keep = (100 + MIN_PERCENT) * differ <= (100 - MIN_PERCENT) * (m + n)
        keep &= 100 * np.minimum(m, n) >= MIN_PERCENT * np.maximum(m, n)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _only_possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    ends = [
        sets.select(F.col("id").alias(k), F.col("n_shingles").alias(f"n{k}"), F.col("parity").alias(f"p{k}")) for k in "ab"
    ]
    joined = pairs.join(ends[0], "a").join(ends[1], "b")
    return joined.select("a", "b", "na", "nb", "pa", "pb").mapInArrow(_possible, "a long, b long")


def _place(shingles: np.ndarray) -> np.ndarray:
    """The bit that stands for a shingle in a bitmap."""
    return (shingles >> np.uint64(64 - BITMAP_BITS.bit_length() + 1)).astype(np.int64)


def _is_set(bitmap: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    place = _place(shingles)
    return bitmap[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 == 1


def _beginning(s: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int]:
    """The first shingles of a set in the common order, of which linked sets share one, and how many are rare."""
    often = _is_set(frequent, s)
    return np.concatenate([s[~often], s[often]])[: len(s) - -(-MIN_PERCENT * len(s) // 100) + 1], int((~often).sum())


def _repeated_shingles(texts: DataFrame, least: int, n_shingles: int, pick) -> np.ndarray:
    """A bitmap of the shingles that ``pick`` takes from at least ``least`` texts.

    A few other shingles share their bits. Shingles are dealt by their leading bits; a task sends
    none more than ``least`` times per batch, so a frequent one makes no task long.
    """
    part_bits = min(16, max(5, (n_shingles // PART_SHINGLES).bit_length()))
    bits = BITMAP_BITS >> part_bits

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pick(s) for _, s in distinct_shingles(batch.column(0), SHINGLE_WORDS) if len(s)]
            if not found:
                continue
            found = np.sort(np.concatenate(found))
            found = found[np.concatenate([np.ones(min(least, len(found)), bool), found[least:] != found[:-least]])]
            part = (found >> np.uint64(64 - part_bits)).astype(np.int32)
            value = (found << np.uint64(part_bits) >> np.uint64(32)).astype("<u4")
            begin = np.flatnonzero(np.diff(part, prepend=-1))
            pieces = [v.tobytes() for v in np.split(value, begin[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(part[begin]), pa.array(pieces, pa.binary())], ["part", "shingles"])

    def counted(table: pa.Table) -> pa.Table:
        found = np.sort(np.frombuffer(b"".join(table.column("shingles").to_pylist()), "<u4"))
        often = found[: len(found) - least + 1][found[: len(found) - least + 1] == found[least - 1 :]]
        marks = np.zeros(bits, bool)
        marks[often >> np.uint32(33 - bits.bit_length())] = True
        return pa.table({"part": table.column("part")[:1], "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    found = texts.mapInArrow(dealt, "part int, shingles binary").groupBy("part").applyInArrow(counted, "part int, marks binary")
    bitmap = np.zeros((1 << part_bits, bits // 8), np.uint8)
    for part, marks in found.collect():  # as many bytes as the bitmap has, at any scale
        bitmap[part] = np.frombuffer(marks, np.uint8)
    return bitmap.ravel()


def _beginnings(frequent: np.ndarray, shared: np.ndarray):
    """Shared shingles at the beginning of each set, with their places in the common order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_pylist(), []
            for k, s in distinct_shingles(batch.column(1), SHINGLE_WORDS):
                first, rare = _beginning(s, frequent) if len(s) else (s, 0)
                place = np.flatnonzero(_is_set(shared, first))
                found.append((first[place], *(np.full(len(place), x) for x in (ids[k], len(s), rare)), place))
            if found:
                shingle, *rest = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingle.view(np.int64)), *(pa.array(r, pa.int64()) for r in rest)], ["shingle", "id", "n", "rare", "place"]
                )

    return run


def _shared_beginnings(placed: DataFrame, texts: DataFrame, n_shingles: int) -> DataFrame:
    """``shingle, id, n, rare, place`` of the shingles at the beginning of each set that other sets may have too.

    A few rows of copies that are not in ``placed`` come along; joining with ``placed`` drops them.
    """
    bit = place(F.col("id"), BITMAP_BITS)
    texts = where_set(texts, bit, land_table(bitmaps(placed.select(bit.alias("place"))), "distinct_sets"))
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE_SHARE)) == 0).select("text")
    frequent = _repeated_shingles(sample, FREQUENT, n_shingles // SAMPLE_SHARE, lambda s: s)
    shared = _repeated_shingles(texts.select("text"), 2, n_shingles // 4, lambda s: _beginning(s, frequent)[0])
    rows = texts.mapInArrow(_beginnings(frequent, shared), "shingle long, id long, n long, rare long, place long")
    return land_table(rows, "beginnings")


def _with_purest(rows: DataFrame, placed: DataFrame) -> DataFrame:
    """Each set with a frequent shingle, paired with the set that has least besides the frequent ones.

    Where many texts are variants of one, nearly all are linked with the purest of them, so groups
    merge at a cost in proportion to their size before any search within them.
    """
    rows = rows.where("place >= rare").join(placed.select("id", "component"), "id")
    order = F.struct("rare", "n", "id", "component")
    purest = rows.groupBy("shingle").agg(F.min(order).alias("p"))
    met = rows.join(purest, "shingle").where("component <> p.component")
    met = met.where(f"100 * least(n, p.n) >= {MIN_PERCENT} * greatest(n, p.n)")
    return met.select(F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b")).distinct()


def _left_between_groups(placed: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs ``a < b`` in different components, among them all that are linked."""
    rows = rows.join(placed.select("id", "component"), "id")
    groups = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rows = land_table(rows.join(groups.where("low < high").select("shingle"), "shingle"), "shared_beginnings")

    def meeting(left: DataFrame, right: DataFrame, before: str, condition: str) -> DataFrame:
        a, b = (side.select("shingle", *(F.col(c).alias(f"{c}_{k}") for c in rows.columns[1:])) for side, k in ((left, "a"), (right, "b")))
        # Common shingles stand before this one in both sets or behind it in both.
        most = f"({before} + least(n_a - place_a, n_b - place_b))"
        sizes = f"{100 + MIN_PERCENT} * {most} >= {MIN_PERCENT} * (n_a + n_b)"
        return a.join(b, "shingle").where(f"component_a <> component_b AND {sizes} AND {condition}")

    rare, frequent = rows.where("place < rare"), rows.where("place >= rare")
    # Sets without a common rare shingle can only be linked by what is frequent in both, and then the
    # rare shingles of the two are at most a third of that: one of the two has few. Only such sets look for
    # partners here, so documents that share one common passage and differ otherwise do not all meet.
    few = f"rare_{{0}} * {2 * MIN_PERCENT} <= {100 - MIN_PERCENT} * (n_{{0}} - rare_{{0}})"
    looking = frequent.where(few.format("a").replace("_a", ""))
    met = meeting(rare, rare, "least(place_a, place_b)", "id_a < id_b").union(
        meeting(looking, frequent, "least(place_a - rare_a, place_b - rare_b)", f"(id_a < id_b OR NOT {few.format('b')})")
    )
    shared = met.groupBy(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).agg(
        F.count("*").alias("common"),
        F.min(F.col("n_a") + F.col("n_b")).alias("sizes"),
        F.min(F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) - 1).alias("rest"),
    )
    # Up to the last shared place all common shingles are counted; behind it there are at most ``rest``.
    return shared.where(f"{100 + MIN_PERCENT} * (common + rest) >= {MIN_PERCENT} * sizes").select("a", "b")


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for (_, s), (_, t) in zip(*(distinct_shingles(batch.column(k), SHINGLE_WORDS) for k in (2, 3))):
            common = len(np.intersect1d(s, t, assume_unique=True))
            keep.append(100 * common >= MIN_PERCENT * (len(s) + len(t) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in ``ids``, and a few others.

    The bitmaps have a fixed size and can be sent to every task at any scale, and most other
    rows need not be shuffled. None that is wanted is ever left out.
    """
    bit = place(F.col("id"), BITMAP_BITS)
    return where_set(rows, bit, bitmaps(ids.select(bit.alias("place"))))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough; only texts of paired documents are moved."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # A semi join would be pushed below the bitmaps; the ids are distinct, so an inner join keeps the same rows.
    texts = land_table(_marked(texts, involved).join(involved, "id"), "paired_texts")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long")


def _merged(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` with components joined where a link connects them; links inside the earlier ones are not walked again."""
    ends = placed.select("id", "component")
    between = links.join(ends.select(F.col("id").alias("a"), F.col("component").alias("ca")), "a").join(
        ends.select(F.col("id").alias("b"), F.col("component").alias("cb")), "b"
    )
    joined = connected_components(between.select(F.col("ca").alias("a"), F.col("cb").alias("b")))
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("smallest"))
    return placed.join(joined, "component", "left").select(
        "id", "signature", F.coalesce("smallest", "component").alias("component")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest id reachable over links, the document's own
    included; ``kept`` marks the one document of each group whose id that is. A text
    shorter than five words is one shingle of all its words. Null texts and texts
    without words have no shingle and stand alone. Ids must be unique and not null;
    other columns are not read. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = land_table(signatures(docs, id_col, text_col), "signatures")
    fingerprint = ["n_shingles", "set_a", "set_b"]
    same = signed.where("n_shingles > 0").groupBy(*fingerprint).agg(F.min("id").alias("first_id"))
    same = land_table(same, "same_sets")
    sets = signed.select("id", "n_shingles", "signature", "parity").join(same.select(F.col("first_id").alias("id")), "id", "left_semi")
    sets = land_table(sets, "sets")

    placed = sets.select("id", "signature", F.col("id").alias("component"))
    tested = spark.createDataFrame([], "a long, b long")

    def merge_linked(pairs: DataFrame) -> None:
        nonlocal placed, tested
        new = land_table(_only_possible(pairs.join(tested, ["a", "b"], "left_anti"), sets), "candidates")
        placed = land_table(_merged(placed, _confirmed(new, texts)), "placed")
        tested = tested.union(new)

    for orders in PASSES:
        merge_linked(_candidates(placed, orders))
    rows = _shared_beginnings(placed, texts, sets.agg(F.sum("n_shingles")).first()[0] or 0)
    merge_linked(_with_purest(rows, placed))
    merge_linked(_left_between_groups(placed, rows))

    named = same.join(placed.select(F.col("id").alias("first_id"), "component"), "first_id").select(
        *fingerprint, "component"
    )
    named = land_table(named, "named_sets")
    return (
        signed.select("id", *fingerprint)
        .join(named, fingerprint, "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("component", "id") == F.col("id")).alias("kept"),
        )
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(scan_parquet(spark, table_path(base_dir, "documents")))
