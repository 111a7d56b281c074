"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY_SPREAD = 1024


def left_join_nonnull(left: DataFrame, right: DataFrame, key: str, spread_by: str,
                      spread: int = NULL_KEY_SPREAD) -> DataFrame:
    """Left join on ``key`` that keeps rows with a NULL key from piling into one task.

    A NULL key never matches, yet a shuffle sends every such row to the same
    partition. The join is made on (key, salt): rows with a key use salt 0 on
    both sides; NULL-key rows get a salt from the hash of ``spread_by`` (a column
    that varies between rows, such as the row id), so they spread over
    ``spread`` partitions and still come out with NULL right-side columns. The
    right-side salt is written as an expression of the key so the optimizer
    keeps it as a join key instead of folding it into a filter.
    """
    salt = F.when(F.col(key).isNull(),
                  F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread)) + 1).otherwise(F.lit(0))
    l = left.withColumn("_null_salt", salt.cast("long"))
    r = right.withColumn("_null_salt",
                         F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long"))
    return l.join(r, [key, "_null_salt"], "left").drop("_null_salt")


def left_join_keyed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` alone for a right side that is already partitioned by it.

    Rows with a NULL key never match; they skip the join and come back with NULLs, so
    they neither pile into one task nor force a shuffle of the right side by another key.
    """
    joined = left.where(F.col(key).isNotNull()).join(right, key, "left")
    return joined.unionByName(left.where(F.col(key).isNull()), allowMissingColumns=True)
