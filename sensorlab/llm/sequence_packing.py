"""Packing documents into training sequences of several permitted lengths.

Texts are encoded first, so lengths are numbers of tokens, begin and end ids included, and
the result holds the token ids that a model trains on. Pieces are placed by falling length into the open sequence that they fill best. When none
has room, a new one opens in the size that costs least per token of what would go into
it, looking ahead over the pieces still to come. In the end every sequence shrinks to the
smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.llm.piece_tokenizer import encode_in_parts, forget_vocabularies
from sensorlab.plans.common import land_table
from sensorlab.sources.tables import scan_parquet, table_path

CAPACITIES = (2048, 4096, 8192, 16384)
ATTENTION_TOKENS = 131_072  # a sequence of this length costs twice its length, as attention grows with the square
GROUP_TOKENS = 4_000_000  # tokens packed together in one task


def cost(capacity: int) -> float:
    """Relative cost of training on one sequence."""
    return capacity * (1 + capacity / ATTENTION_TOKENS)


def _cheapest(lengths: np.ndarray, first: int, capacities: tuple[int, ...]) -> int:
    """The capacity with the least cost per token if filled with ``first`` and what follows it."""
    best, chosen = np.inf, capacities[-1]
    for capacity in capacities:
        room, k = capacity - int(lengths[first]), first + 1
        if room < 0:
            continue
        while k < len(lengths) and room >= lengths[-1]:
            k = max(k, int(np.searchsorted(-lengths, -room)))  # the longest piece that still fits
            room -= int(lengths[k])
            k += 1
        price = cost(capacity) / (capacity - room)
        if price <= best:
            best, chosen = price, capacity
    return chosen


def pack(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number, offset in it, and final capacity for each length; lengths must not rise."""
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    opened: list[int] = []
    rooms: list[tuple[int, int]] = []  # (room left, sequence), tightest first
    for i, length in enumerate(lengths.tolist()):
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:
            b = len(filled)
            filled.append(0)
            opened.append(_cheapest(lengths, i, capacities))
            room = opened[b]
        bins[i], offsets[i] = b, filled[b]
        filled[b] += length
        if room > length:
            insort(rooms, (room - length, b))
    sizes = np.array(capacities)[np.searchsorted(capacities, filled)] if filled else np.zeros(0, np.int64)
    return bins, offsets, sizes[bins]


def _pack_group(pieces: pa.Table) -> pa.Table:
    """One row per sequence of a group, with the ids of its pieces one after the other."""
    forget_vocabularies()  # all texts are encoded by now, and Spark keeps this worker for later jobs
    lengths = pieces["length"].to_numpy()
    falling = np.lexsort([pieces["start"].to_numpy(), pieces["row"].to_numpy(), -lengths])
    bins, offsets, capacity = pack(lengths[falling])
    placed = np.lexsort([offsets, bins])
    first = np.flatnonzero(np.diff(bins[placed], prepend=-1))  # the first piece of each sequence
    inside = pieces.take(pa.array(falling[placed])).combine_chunks()
    tokens = pa.concat_arrays(inside["tokens"].chunks).flatten()
    ends = np.concatenate([[0], np.cumsum(inside["length"].to_numpy())])
    pieces_from = np.append(first, len(placed))

    def lists(name: str) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(pieces_from, pa.int32()), pa.concat_arrays(inside[name].chunks))

    return pa.table(
        {
            "sequence": (pieces["part"][0].as_py() << 32) + np.arange(len(first)),
            "capacity": capacity[placed][first].astype(np.int64),
            "doc_ids": lists("doc_id"),
            "starts": lists("start"),
            "lengths": lists("length"),
            "tokens": pa.ListArray.from_arrays(pa.array(ends[pieces_from], pa.int32()), tokens),
        }
    )


def packed_sequences(
    docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Training sequences: ``sequence, capacity, doc_ids, starts, lengths, tokens``.

    ``tokens`` holds the ids of all pieces in a sequence, in order; ``capacity`` is the permitted
    length to pad them to. The k-th piece has ``lengths[k]`` ids, the first of which is number
    ``starts[k]`` of the text of ``doc_ids[k]``. Only texts longer than the largest capacity are
    cut into several pieces. Null and empty texts are just their begin and end ids. Ids may be
    null or repeat: each row is packed on its own.

    Pieces are dealt at random to groups of about ``GROUP_TOKENS``, which are packed apart from
    each other; a sequence never spans two. An empty table gives an empty result.
    """
    # Written once: texts are encoded a single time, and the row numbers stay as they are.
    encoded = encode_in_parts(docs, CAPACITIES[-1], model_path, id_col, text_col)
    pieces = land_table(encoded.withColumn("row", F.monotonically_increasing_id()), "pieces")
    pieces = pieces.withColumn("length", F.size("tokens").cast("long"))
    groups = -(-(pieces.agg(F.sum("length")).first()[0] or 1) // GROUP_TOKENS)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(
        _pack_group,
        "sequence long, capacity long, doc_ids array<long>, starts array<long>, lengths array<long>, tokens array<int>",
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table encoded and packed into training sequences."""
    return packed_sequences(scan_parquet(spark, table_path(base_dir, "documents")))
