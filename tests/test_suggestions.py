"""Suggestions for mistyped keys against a comparison of all keys, on keys made up for the tests."""

import functools
import random

import pytest

from bloomstar.operators.suggestions import edit_distance, key_suggestions
from bloomstar.sources.schemas import ORDER_LINES


def plain_distance(a, b):
    """Edits between two texts by trying every way, no character edited twice."""

    @functools.cache
    def rest(i, j):
        if i == 0 or j == 0:
            return i + j
        options = [rest(i - 1, j) + 1, rest(i, j - 1) + 1, rest(i - 1, j - 1) + (a[i - 1] != b[j - 1])]
        if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
            options.append(rest(i - 2, j - 2) + 1)
        return min(options)

    return rest(len(a), len(b))


def mistyped(pick, key, edits):
    for _ in range(edits):
        i = pick.randrange(len(key) + 1)
        key = pick.choice([key[:i] + pick.choice("c01") + key[i:], key[:i] + key[i + 1 :], key[:i] + pick.choice("c01") + key[i + 1 :],
                           key[:i] + key[i + 1 : i + 2] + key[i : i + 1] + key[i + 2 :]])
    return key


def test_edit_distance():
    pick = random.Random(1)
    words = ["", "a", "ca", "abc", *("".join(pick.choice("abc") for _ in range(pick.randint(0, 7))) for _ in range(60))]
    pairs = [(a, b) for a in words for b in words]
    assert edit_distance(*map(list, zip(*pairs))).tolist() == [min(3, plain_distance(a, b)) for a, b in pairs]


@pytest.fixture(scope="module")
def keys():
    pick = random.Random(2)
    known = ["C" + "".join(pick.choice("01") for _ in range(8)) for _ in range(40)] + ["C" + "".join(pick.choice("01") for _ in range(n)) for n in range(56, 68)]
    known = sorted({*known, "C1", " C1", "Ünï", "x" * 300})
    typed = [mistyped(pick, k, pick.randint(0, 3)) for k in known for _ in range(3)] + [" c1 ", "", "zzz", "ÜNI", "x" * 298 + "yx", "x" * 304]
    return known, typed


def test_suggestions_equal_a_comparison_of_all_keys(spark, keys):
    known, typed = keys
    lines = spark.createDataFrame([("O", k, None, 1, None, None, None) for k in [*typed, *typed[:50], None, *known]], ORDER_LINES)
    got = {r.orphan_key: (r.n_lines, r.distance, r.n_candidates, r.suggested_key)
           for r in key_suggestions(lines, spark.createDataFrame([(k,) for k in known], "customer_id string"), spark.createDataFrame([], "sku string")).collect()}
    orphans = set(typed) - set(known)
    assert set(got) == orphans
    for key in orphans:
        distances = {k: plain_distance(key.strip().lower(), k.strip().lower()) for k in known if abs(len(k.strip()) - len(key.strip())) < 3}
        nearest = min(distances.values(), default=3)
        near = [k for k, d in distances.items() if d == nearest] if nearest < 3 else []
        expected = ([*typed, *typed[:50]].count(key), nearest if near else None, len(near), near[0] if len(near) == 1 else None)
        assert got[key] == expected, key


def test_the_index_is_not_broadcast(spark, keys, monkeypatch, scratch_dir):
    """However small the known keys look, their index entries are joined by a shuffle."""
    plans = []
    monkeypatch.setattr("bloomstar.operators.suggestions.materialize", lambda df, purpose: plans.append(df) or df)
    lines = spark.createDataFrame([("O", k, None, 1, None, None, None) for k in keys[1]], ORDER_LINES)
    none = spark.createDataFrame([], "sku string")
    spark.createDataFrame([(k,) for k in keys[0]], "customer_id string").write.parquet(f"{scratch_dir}/known")
    plans.append(key_suggestions(lines, spark.read.parquet(f"{scratch_dir}/known"), none))
    text = "\n".join(p._jdf.queryExecution().executedPlan().toString() for p in plans)
    assert "entry" in text and not [x for x in text.splitlines() if "BroadcastHashJoin [entry" in x]
