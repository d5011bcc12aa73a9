"""Nearest neighbours and whitening against plain numpy statements of their results, on small rows made up for the tests."""

import math
import random

import numpy as np
import pytest

from bloomstar.llm import neighbours
from bloomstar.llm.neighbours import nearest_neighbours
from bloomstar.llm.whitening import products_from_bits, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, score string, x int"


def made_up_vectors(seed, count, width=24):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    return [[float(np.float32(c + pick.gauss(0, 0.2))) for c in pick.choice(centres)] for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Vectors of which a third are equal, with nulls, holes, infinities, zeros, a short one and a repeated row."""
    good = made_up_vectors(1, 700)
    rows = [(i, good[0] if i % 3 == 0 else v) for i, v in enumerate(good)]
    odd = [None, [None] + good[1][1:], [math.nan] + good[1][1:], [math.inf] + good[1][1:], [0.0] * 24, [], good[5][:7], [1e30] + [0.0] * 23]
    return [*rows, *((1000 + i, v) for i, v in enumerate(odd)), rows[20]]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(i, v, None, "x", "y", "z", 1) for i, v in rows], SCHEMA).repartition(5)


def usable(rows, zeros):
    kept = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v) and (zeros or any(v))]
    return [i for i, _ in kept], np.array([v + [0.0] * (24 - len(v)) for _, v in kept])


def test_nearest_neighbours_equal_an_exhaustive_search(table, rows, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 90)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    ids, vectors = usable(list(dict((i, (i, v)) for i, v in rows).values()), zeros=False)
    expected = []
    for i, v in zip(ids, vectors):
        if i % 10 == 0:
            others = sorted((d, j) for d, j in zip(np.sqrt(((vectors - v) ** 2).sum(axis=1)).tolist(), ids) if j != i)
            expected += [(i, place + 1, j, d) for place, (d, j) in enumerate(others[:10])]
    got = nearest_neighbours(table, table.where("vec_id % 10 = 0"), 10)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_fewer_vectors_than_asked_for(spark):
    few = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(few, few.where("vec_id = 1"), 10).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(0, 1.0), (2, 1.0), (3, 2.0)]
    assert nearest_neighbours(few.limit(0), few, 10).count() == 0
    assert nearest_neighbours(few, few.limit(0), 10).count() == 0


def test_vectors_wider_than_one_exact_product(spark):
    wide = made_up_vectors(2, 40, 1500)
    table = spark.createDataFrame(list(enumerate(wide)), "vec_id long, embedding array<double>")
    vectors = np.array(wide)
    got = {(r.query_id, r.rank): r.vec_id for r in nearest_neighbours(table, table, 3).collect()}
    for i, v in enumerate(vectors):
        nearest = sorted((d, j) for j, d in enumerate(np.sqrt(((vectors - v) ** 2).sum(axis=1))) if j != i)[:3]
        assert [got[i, r] for r in (1, 2, 3)] == [j for _, j in nearest]


@pytest.mark.parametrize("bits", [1, 9, 30])
def test_products_from_bits_are_exact(bits):
    pick = random.Random(bits)
    x = np.array([[pick.randrange(1 << bits) for _ in range(5)] for _ in range(130)], dtype=np.uint64)
    exact = x.astype(object)
    assert (products_from_bits(x, bits) == np.triu(exact.T @ exact)).all()


def check_whitening(got, ids, x):
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.astype(object).sum(axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert {r.n for r in got} == {n}
    assert max(r.identity_error for r in got) < 1e-4
    for component in range(1, 5):
        mine = sorted((r.vec_id, r.deviation, r.whitened) for r in got if r.component == component)
        plain = (x - distinct.mean(axis=0)) @ vectors[:, -component] / math.sqrt(values[-component])
        expected = sorted((i, sum((n * int(a) - b) ** 2 for a, b in zip(row, sums)), w) for i, row, w in zip(ids, x, plain))
        assert [m[:2] for m in mine] == [e[:2] for e in expected]
        a, b = np.array([m[2] for m in mine]), np.array([e[2] for e in expected])
        assert min(np.abs(a - b).max(), np.abs(a + b).max()) < 1e-6
        assert [r.explained for r in got if r.component == component] == pytest.approx([values[-component] / values.sum()] * len(ids), rel=1e-6)


def test_whitening_equals_plain_statistics(table, rows):
    rows = [(i, v) for i, v in rows if not v or v[0] != np.float32(1e30)]
    got = whiten(table.where("vec_id <> 1007"))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    ids, vectors = usable([r for r in rows if r[0] != 1007], zeros=True)
    check_whitening(got.collect(), ids, np.floor(vectors * 256).astype(np.int64))


def test_whitening_without_spread_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, float(i % 2)]) for i in range(6)], "vec_id long, embedding array<double>")
    got = whiten(same).collect()
    assert len(got) == 12 and {r.n for r in got} == {2}
    assert {r.whitened for r in got if r.component == 2} == {None}
    assert {abs(r.whitened) for r in got if r.component == 1} == {1.0}
    assert whiten(same.limit(0)).count() == 0
    assert {r.whitened for r in whiten(same.where("vec_id = 0")).collect()} == {None}
