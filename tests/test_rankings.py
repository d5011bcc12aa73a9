"""Two-round top-k per group against a brute-force sort, with a hot group."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bloomstar.operators.rankings import top_n_per_group


def brute_force(rows, n):
    out = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:n]
        for i, r in enumerate(members):
            out[(g, r[1])] = i + 1
    return out


def test_hot_group_holds_a_third(spark):
    rng = random.Random(7)
    rows = [("hot" if i % 3 == 0 else f"g{i % 11}" if i % 5 else None, f"c{i:05d}", rng.randint(0, 50))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, key string, v int")
    got = top_n_per_group(df, "grp", [F.desc("v"), F.asc("key")], 10, salt_buckets=8)
    assert {(r.grp, r.key): r["rank"] for r in got.collect()} == brute_force(rows, 10)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.integers(-3, 3)),
                max_size=60, unique_by=lambda t: (t[0], t[1])),
       st.integers(1, 5), st.integers(1, 6))
def test_matches_brute_force(spark, raw, n, buckets):
    rows = [(g, f"k{k:03d}", v) for g, k, v in raw]
    df = spark.createDataFrame(rows, "grp string, key string, v int")
    got = top_n_per_group(df, "grp", [F.desc("v"), F.asc("key")], n, salt_buckets=buckets)
    assert {(r.grp, r.key): r["rank"] for r in got.collect()} == brute_force(rows, n)
