"""Repeatable per-row randomness.

``Dataset.sample`` and ``randomSplit`` draw from a per-partition random stream, so
the rows they pick change when the input is partitioned differently (another file
split, another executor count). Sampling jobs here instead derive each row's
random number from its own content: a 64-bit hash of the seed and the row's key
columns, cut to 53 bits and scaled to [0, 1). The same seed and rows give the same
choice on any cluster, and exact copies of a row share their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 53
_SCALE = float(1 << _BITS)


def hash_bits(seed: int, keys: Sequence[str | Column]) -> Column:
    """A non-negative 53-bit integer drawn from ``seed`` and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), *cols).bitwiseAND(F.lit((1 << _BITS) - 1))


def uniform(seed: int, keys: Sequence[str | Column]) -> Column:
    """A repeatable uniform number in [0, 1) for each row."""
    return hash_bits(seed, keys) / F.lit(_SCALE)
