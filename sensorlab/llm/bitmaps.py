"""Sets of hashed keys as bitmaps of a fixed size, small enough to send to every task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def place(key: Column, bits: int, seed: int = 42) -> Column:
    """The bit, from 1, that stands for a key."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits)) + 1


def bitmaps(places: DataFrame) -> DataFrame:
    """``bucket, bitmap`` with a bit set for every value of column ``place``."""
    return places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")
    )


def where_set(rows: DataFrame, place_col: Column, marks: DataFrame) -> DataFrame:
    """The rows whose place is set in ``marks``, which are sent to every task."""
    bit = F.bitmap_bit_position(place_col).cast("int")
    byte = F.substring("__bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))
    named = marks.select(F.col("bucket").alias("__bucket"), F.col("bitmap").alias("__bitmap"))
    return (
        rows.join(F.broadcast(named), F.bitmap_bucket_number(place_col) == F.col("__bucket"))
        .where(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1)
        .select(rows.columns)
    )
