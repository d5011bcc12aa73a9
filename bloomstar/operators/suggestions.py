"""Which known key an unknown one was probably mistyped from.

Keys are compared in lower case without white space around them. Two keys lie
within two edits of each other only if deleting at most two characters from each
can give the same text, so an index of deletion variants finds every pair worth
measuring, without comparing all keys. Unknown keys that have a neighbour at one
edit are settled first; only the others need the larger index of two deletions.
The variants of a long key would be too many. Long keys are cut into five
parts instead: two edits touch four of them at most, so one part stands
unchanged within two places of where it was.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from bloomstar.functions import strip_text
from bloomstar.operators.quality import orphan_keys
from bloomstar.session import materialize

MAX_EDITS = 2
#: Keys of more characters are found by their parts. Those at most ``MAX_EDITS`` longer are found both ways.
LONG_KEY = 60
_PARTS = 2 * MAX_EDITS + 1


def edit_distance(a: list[str], b: list[str], limit: int = MAX_EDITS) -> np.ndarray:
    """Edits between each two texts, or ``limit`` + 1 if there are more.

    An edit inserts, deletes or replaces a character or swaps two neighbours,
    and no character is edited twice. All pairs are worked out side by side.
    """
    far = limit + 1

    def codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(t) for t in texts])
        out = np.zeros((len(texts), int(lengths.max(initial=0)) + 1), np.int64)
        for row, text in zip(out, texts):
            row[: len(text)] = [*map(ord, text)]
        return out, lengths

    (left, n), (right, m) = codes(a), codes(b)
    before = np.full((len(a), right.shape[1]), far)
    row = np.minimum(np.broadcast_to(np.arange(right.shape[1]), before.shape), far)
    out = np.where(n == 0, np.minimum(m, far), far)
    for i in range(1, left.shape[1]):
        last, before, row = before, row, np.full_like(row, far)
        row[:, 0] = min(i, far)
        for j in range(max(1, i - limit), min(right.shape[1], i + far)):
            changed = left[:, i - 1] != right[:, j - 1]
            best = np.minimum(np.minimum(before[:, j], row[:, j - 1]) + 1, before[:, j - 1] + changed)
            if i > 1 and j > 1:
                swapped = (left[:, i - 1] == right[:, j - 2]) & (left[:, i - 2] == right[:, j - 1])
                best = np.where(swapped, np.minimum(best, last[:, j - 2] + 1), best)
            row[:, j] = np.minimum(best, far)
        ended = n == i
        out[ended] = row[ended, np.minimum(m[ended], right.shape[1] - 1)]
    return out


@F.pandas_udf(IntegerType())
def _edits(a: pd.Series, b: pd.Series) -> pd.Series:
    a, b = a.tolist(), b.tolist()
    # A few rows at a time, as one long key makes the whole table of characters wide.
    return pd.Series([d for i in range(0, len(a), 1000) for d in edit_distance(a[i : i + 1000], b[i : i + 1000])], dtype="int32")


def _without_one(text: Column) -> Column:
    """All texts that deleting one character gives."""
    at = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text))))


def _variants(text: Column, deletions: int) -> Column:
    found = last = F.array(text)
    for _ in range(deletions):
        last = F.array_distinct(F.flatten(F.transform(last, _without_one)))
        found = F.concat(found, last)
    return F.transform(F.array_distinct(found), lambda v: F.xxhash64(v))


def _parts(text: Column, lengths: Column, shifts: list[int]) -> Column:
    """The parts that a key of each of ``lengths`` has, read from ``text`` at their places moved by each of ``shifts``."""

    def part(length: Column, i: int, shift: int) -> Column:
        start, end = F.floor(length * i / _PARTS).cast("int"), F.floor(length * (i + 1) / _PARTS).cast("int")
        return F.xxhash64(length, F.lit(i), F.substring(text, start + 1 + shift, end - start))

    return F.array_distinct(F.flatten(F.transform(lengths, lambda n: F.array(*[part(n, i, s) for i in range(_PARTS) for s in shifts]))))


def _indexed(keys: DataFrame, name: str, deletions: int, unknown: bool) -> DataFrame:
    """``keys`` (folded) as ``name``, once for each entry under which another key may find it."""
    text = F.col("folded")
    size = F.length(text)
    lengths = F.sequence(size - MAX_EDITS, size + MAX_EDITS) if unknown else F.array(size)
    shifts = list(range(-MAX_EDITS, MAX_EDITS + 1)) if unknown else [0]
    none = F.array().cast("array<bigint>")
    entries = F.concat(F.when(size <= LONG_KEY + MAX_EDITS, _variants(text, deletions)).otherwise(none),
                       F.when(size > LONG_KEY, _parts(text, lengths, shifts)).otherwise(none))
    return keys.select("folded", F.explode(entries).alias("entry")).withColumnRenamed("folded", name)


def _nearest(unknown: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """(folded, distance, n_candidates, suggested) for the unknown keys with a known one within ``edits``."""
    # A key has many entries, which Spark's estimate leaves out: unless told to merge, it would collect the index to broadcast it.
    pairs = (_indexed(unknown, "folded", edits, True).join(_indexed(known, "near", edits, False).hint("merge"), "entry")
             .select("folded", "near").distinct().withColumn("distance", _edits("folded", "near")))
    stored = known.select(F.col("folded").alias("near"), "n_keys", "one_key")
    return (pairs.where(F.col("distance") <= edits).join(stored.hint("merge"), "near").groupBy("folded", "distance")
            .agg(F.sum("n_keys").alias("n"), F.min("one_key").alias("key"))
            .groupBy("folded").agg(F.min(F.struct("distance", "n", "key")).alias("best"))
            .select("folded", "best.distance", F.col("best.n").alias("n_candidates"),
                    F.when(F.col("best.n") == 1, F.col("best.key")).alias("suggested_key")))


def _suggest(order_lines: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    folded = F.lower(strip_text(key)).alias("folded")
    unknown = orphan_keys(order_lines.where(F.col(key).isNotNull()), keys, key)
    orphans = materialize(unknown.select(F.col(key).alias("orphan_key"), folded, "n_lines"), "orphan-keys")
    known = keys.select(key, folded).groupBy("folded").agg(F.count("*").alias("n_keys"), F.min(key).alias("one_key"))
    wanted = orphans.select("folded").distinct()
    close = materialize(_nearest(wanted, known, 1), "close-keys")
    rest = _nearest(wanted.join(close, "folded", "left_anti"), known, MAX_EDITS)
    return orphans.join(close.unionByName(rest), "folded", "left").select(
        F.lit(key).alias("key_column"), "orphan_key", "n_lines", "distance",
        F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"), "suggested_key")


def key_suggestions(order_lines: DataFrame, customer_keys: DataFrame, sku_keys: DataFrame) -> DataFrame:
    """For each customer id and sku of the order lines that is not known, the known key at the fewest edits.

    ``customer_keys`` and ``sku_keys`` hold each known key once. Columns:
    key_column, orphan_key, n_lines (order lines with it), distance,
    n_candidates (known keys at that distance) and suggested_key, if there is
    only one. Beyond two edits there is no suggestion.
    """
    return _suggest(order_lines, customer_keys, "customer_id").unionByName(_suggest(order_lines, sku_keys, "sku"))
