"""A bitmap of fixed size that drops most rows with unwanted keys before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25


def _bit(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << BITS)) + 1


def marked(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with a flag ``_maybe`` that is true wherever ``key`` occurs in ``wanted``."""
    maps = wanted.select(_bit(key).alias("_h")).groupBy(F.bitmap_bucket_number("_h").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_h")).alias("_map"))
    at = F.bitmap_bit_position(_bit(key))
    byte = F.conv(F.hex(F.substring(F.col("_map"), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    joined = rows.join(F.broadcast(maps), F.bitmap_bucket_number(_bit(key)) == F.col("_part"), "left")
    return joined.select(*rows.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias("_maybe"))


def maybe_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key`` may occur in the same column of ``wanted``; none that does is lost.

    The bitmap has at most 4 MB, whatever the number of keys, so it can be broadcast.
    With more keys than it can tell apart it keeps more rows, never fewer.
    """
    return marked(rows, key, wanted).where("_maybe").drop("_maybe")
