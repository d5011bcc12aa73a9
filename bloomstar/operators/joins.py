"""Joins that stay balanced when one key carries a large share of the rows.

Adaptive execution already splits oversized shuffle partitions of a sort-
merge join.  ``salted_join`` does the same explicitly, for clusters or join
shapes where that is not enough: rows of the few hot keys are spread over
``salt_buckets`` sub-keys, and the matching rows of the (one-row-per-key)
right side are copied once per sub-key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, max_keys: int = 1000) -> DataFrame:
    """Keys holding at least 1/max_keys of ``df``'s rows: at most ``max_keys`` rows.

    Counted with map-side partial aggregation; the bound follows from the
    threshold (more than ``max_keys`` keys cannot each hold that share), so
    the result may be broadcast.
    """
    total = df.agg(F.count("*")).scalar()
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    return per_key.where(F.col("_rows") * F.lit(max_keys) >= total).select(key)


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str, hot: DataFrame,
                salt_buckets: int = 32) -> DataFrame:
    """``left.join(right, key, how)`` with the rows of hot keys spread over sub-keys.

    ``right`` must hold at most one row per key (a dimension); ``hot`` is a
    small set of keys (see ``hot_keys``) and is broadcast.  A left row of a
    hot key gets a salt from a hash of its columns; every right row of a hot
    key is copied once per salt.  Cold keys keep salt 0, so their rows are
    neither copied nor moved differently.  The result equals the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    marks = F.broadcast(hot.select(F.col(key).alias("_hot_key")).distinct().withColumn("_is_hot", F.lit(True)))
    left_marked = left.join(marks, left[key] == marks["_hot_key"], "left").drop("_hot_key")
    left_salted = left_marked.withColumn(
        "_salt",
        F.when(F.col("_is_hot"), F.pmod(F.xxhash64(*left.columns), F.lit(salt_buckets))).otherwise(F.lit(0)),
    ).drop("_is_hot")
    right_marked = right.join(marks, right[key] == marks["_hot_key"], "left").drop("_hot_key")
    right_salted = right_marked.withColumn(
        "_salt",
        F.explode(F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                  .otherwise(F.array(F.lit(0)))),
    ).drop("_is_hot")
    return left_salted.join(right_salted, [key, "_salt"], how).drop("_salt")
