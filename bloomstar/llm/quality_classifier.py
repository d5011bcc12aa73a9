"""A quality classifier that learns from few labels by co-training.

Two classifiers look at different sides of a document: one at the words of its
text, the other at its page: source, language, length and layout. Both start
from labelled documents. Then, in each round, each labels those of all unlabelled documents
that it is most sure of for the other one, and both are fitted again. The
documents that get such labels stay where they are: Spark adds up how they would
change each weight, and the fit uses these sums as a quadratic approximation of
their loss. Together they weigh a fixed share of the given labels, whatever the
size of the corpus. Each classifier's scores are calibrated on labelled documents that it was not
fitted on, where the weights of the two views in the final score are set too.

At most ``LABELLED`` labelled documents, drawn at random, are gathered for
fitting. Every document takes part in the exchange and is scored.

A null or empty text has no words, and its page has no layout; it is scored all
the same. Null sources and languages are values like any other. Repeated rows
get equal scores. Without labels of both kinds nothing can be learnt, and every
document is kept with a null score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomstar.llm.words import Words, slices

LABELLED = 6000
ROUNDS = 2

#: How sure a classifier must be to label a document for the other one.
SURE = 0.97
#: Weight of all such labels together against all given ones.
EXCHANGED_WEIGHT = 0.3

#: A feature that so many labelled documents have counts half.
RARE = 3

WORD_CELLS = 1 << 17
NAME_CELLS = 256
LAYOUT = 9


@dataclass
class Features:
    """Non-zero features of documents: row, column and value of each."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    size: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, self.size)

    def take(self, rows: np.ndarray) -> Features:
        place = np.full(self.size, -1)
        place[rows] = np.arange(len(rows))
        inside = place[self.row] >= 0
        return Features(place[self.row[inside]], self.column[inside], self.value[inside], len(rows))


def word_features(words: Words) -> Features:
    """Which words a text has, as hashed cells, each once; the last column is the constant."""
    cells = (words.hashes(lower_ascii=True) & np.uint64(WORD_CELLS - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(words.begins)), np.diff(words.first))
    found = np.unique(text * WORD_CELLS + cells)
    every = np.arange(len(words.begins))
    row, column = np.concatenate([found // WORD_CELLS, every]), np.concatenate([found % WORD_CELLS, np.full(len(every), WORD_CELLS)])
    return Features(row, column, np.ones(len(row)), len(every))


def page_features(words: Words, sources: list[str | None], languages: list[str | None]) -> Features:
    """Source and language as hashed cells, and measures of length and layout."""
    size = len(words.begins)
    ends = np.append(words.begins, len(words.data))

    def share(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends]) / np.maximum(np.diff(ends), 1)

    data = words.data
    length = np.log1p(np.diff(ends))
    symbol = (data > 32) & (data < 127) & ~np.isin(data, np.frombuffer(b".,'-", np.uint8)) & ~((data | 32) - 97 < 26) & ~((data >= 48) & (data < 58))
    layout = np.stack([
        np.ones(size), length / 10, (length / 10) ** 2, np.log1p(np.diff(words.first)) / 10,
        *(np.minimum(1, x) for x in (20 * share(data == 10), 5 * share((data >= 65) & (data < 91)), 5 * share((data >= 48) & (data < 58)), 10 * share(symbol), 10 * share((data == 44) | (data == 46)))),
    ], axis=1)
    names = [[hash_name(kind, x) for x in values] for kind, values in (("source", sources), ("language", languages))]
    row = np.concatenate([np.repeat(np.arange(size), LAYOUT), np.arange(size), np.arange(size)])
    column = np.concatenate([np.tile(np.arange(LAYOUT), size), *(LAYOUT + np.array(n, dtype=np.int64) for n in names)])
    return Features(row, column, np.concatenate([layout.ravel(), np.full(2 * size, 0.3)]), size)


def hash_name(kind: str, name: str | None) -> int:
    """A cell for a source or language."""
    return zlib.crc32(f"{kind}={name}".encode()) % NAME_CELLS


@dataclass
class Exchanged:
    """Documents labelled by the other view, as an approximation of their mean loss around the weights ``at``."""

    slope: np.ndarray
    curve: np.ndarray
    at: np.ndarray

    def slope_at(self, weights: np.ndarray) -> np.ndarray:
        return self.slope + self.curve * (weights - self.at)


def fit(features: Features, good: np.ndarray, columns: int, start: np.ndarray | None = None, exchanged: Exchanged | None = None, penalty: float = 1e-3, steps: int = 120) -> np.ndarray:
    """Logistic regression with a quadratic penalty, by gradient steps with momentum and per-weight scaling.

    Features that few documents have count less, so that they need more support.
    """
    common = np.bincount(features.column, minlength=columns) + 0.01
    common /= common + RARE
    features = Features(features.row, features.column, features.value * common[features.column], features.size)
    weights = np.zeros(columns) if start is None else start / common
    mean, square = np.zeros(columns), np.zeros(columns)
    for step in range(1, steps + 1):
        error = (chance(features.scores(weights)) - good) / len(good)
        slope = np.bincount(features.column, error[features.row] * features.value, columns) + penalty * weights
        if exchanged is not None:
            slope += EXCHANGED_WEIGHT * common * exchanged.slope_at(weights * common)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights * common


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def calibrate(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights (for each column of ``scores``, then the constant) that turn scores into log-odds."""
    size, columns = len(scores), scores.shape[1] + 1
    features = Features(np.repeat(np.arange(size), columns), np.tile(np.arange(columns), size), np.column_stack([scores, np.ones(size)]).ravel(), size)
    return fit(features, good, columns, steps=300)


@dataclass
class QualityModel:
    """Weights of both views and of their calibrated combination."""

    text: np.ndarray
    page: np.ndarray
    text_scale: np.ndarray
    page_scale: np.ndarray
    both: np.ndarray

    def log_odds(self, text: Features, page: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Calibrated log-odds of good quality: by the text, by the page, and by both."""
        a = text.scores(self.text) * self.text_scale[0] + self.text_scale[1]
        b = page.scores(self.page) * self.page_scale[0] + self.page_scale[1]
        return a, b, a * self.both[0] + b * self.both[1] + self.both[2]


#: Columns of the text view and of the page view.
COLUMNS = (WORD_CELLS + 1, LAYOUT + NAME_CELLS)


def fit_views(text: Features, page: Features, good: np.ndarray, before: QualityModel | None = None, exchanged: tuple[Exchanged | None, ...] = (None, None)) -> QualityModel:
    """Fit both views to the labels ``good`` (0 or 1), going on from ``before``; every fourth document calibrates them."""
    held_out = np.arange(0, len(good), 4)
    known = np.setdiff1d(np.arange(len(good)), held_out)
    weights, scales, odds = [], [], []
    for features, columns, start, more in zip((text, page), COLUMNS, (before.text, before.page) if before else (None, None), exchanged):
        weights.append(fit(features.take(known), good[known], columns, start, more))
        scores = features.scores(weights[-1])[held_out]
        scales.append(calibrate(scores[:, None], good[held_out]))
        odds.append(scores * scales[-1][0] + scales[-1][1])
    return QualityModel(*weights, *scales, calibrate(np.column_stack(odds), good[held_out]))


def _texts_as_features(texts: pa.Array, sources: list, languages: list) -> Iterator[tuple[int, int, Features, Features]]:
    for a, b, words in slices(texts):
        yield a, b, word_features(words), page_features(words, sources[a:b], languages[a:b])


def _labelled_features(docs: DataFrame, labels: DataFrame) -> tuple[list, np.ndarray, Features, Features]:
    """Ids, labels and both views of at most ``LABELLED`` labelled documents, in an order that no partitioning changes."""
    picked = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED).dropDuplicates(["doc_id"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, *views in _texts_as_features(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                lists = []
                for view in views:
                    order = np.argsort(view.row, kind="stable")
                    cuts = pa.array(np.searchsorted(view.row[order], np.arange(b - a + 1)), pa.int32())
                    lists += [pa.ListArray.from_arrays(cuts, pa.array(view.column[order], pa.int32())), pa.ListArray.from_arrays(cuts, pa.array(view.value[order]))]
                yield pa.RecordBatch.from_arrays([batch.column(3).slice(a, b - a), batch.column(4).slice(a, b - a), *lists], names=["doc_id", "good", "words", "ones", "page", "values"])

    known = docs.select("text", "source", "lang", "doc_id").join(F.broadcast(picked), "doc_id")  # at most LABELLED rows
    rows = known.select("text", "source", "lang", "doc_id", "good").mapInArrow(
        features, "doc_id long, good int, words array<int>, ones array<double>, page array<int>, values array<double>").toArrow().combine_chunks()
    ids = rows["doc_id"].to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (hash_name("doc", str(ids[i])), ids[i]))
    rows = rows.take(order).combine_chunks()

    def unfold(columns: str, values: str) -> Features:
        if not len(order):
            return Features(*(np.zeros(0, np.int64),) * 3, 0)
        cells = rows[columns].chunk(0)
        return Features(np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy())), cells.flatten().to_numpy(), rows[values].chunk(0).flatten().to_numpy(), len(cells))

    return [ids[i] for i in order], rows["good"].to_numpy(), unfold("words", "ones"), unfold("page", "values")


def exchange_labels(docs: DataFrame, model: QualityModel, labelled: list) -> tuple[Exchanged, ...]:
    """What each view learns from the other: sums over all documents but the ``labelled`` ones, a row for each weight."""
    shared, sure = docs.sparkSession.sparkContext.broadcast((model, np.unique(np.array(labelled, dtype=np.int64)))), np.log(SURE / (1 - SURE))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, given = shared.value
        sums = [np.zeros((2, columns + 1)) for columns in COLUMNS]
        for batch in batches:
            unlabelled = ~np.isin(batch.column(3).fill_null(-1).to_numpy(), given)
            for a, b, *views in _texts_as_features(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                odds = model.log_odds(*views)[:2]
                for total, features, weights, other in zip(sums, views, (model.text, model.page), odds[::-1]):
                    picked = features.take(np.flatnonzero((np.abs(other) > sure) & unlabelled[a:b]))
                    label = other[(np.abs(other) > sure) & unlabelled[a:b]] > 0
                    found = chance(picked.scores(weights))
                    size = np.bincount(picked.row, np.abs(picked.value), picked.size)
                    # Features of one document move together, which adds to the curvature of each.
                    columns = total.shape[1] - 1
                    total[0, :-1] += np.bincount(picked.column, (found - label)[picked.row] * picked.value, columns)
                    total[1, :-1] += np.bincount(picked.column, (found * (1 - found) * np.sqrt(size))[picked.row] * np.abs(picked.value), columns)
                    total[:, -1] += picked.size
        for view, total in enumerate(sums):
            column = np.flatnonzero(total.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(column), view), pa.int32()), pa.array(column, pa.int32()), *map(pa.array, total[:, column])], names=["view", "column", "slope", "curve"])

    # Rounded, so that the order in which tasks end does not show.
    rows = (docs.select("text", "source", "lang", F.col("doc_id").cast("long")).mapInArrow(add_up, "view int, column int, slope double, curve double")
            .groupBy("view", "column").agg(*(F.round(F.sum(c), 6).alias(c) for c in ("slope", "curve"))).toArrow())
    out = []
    for view, (columns, at) in enumerate(zip(COLUMNS, (model.text, model.page))):
        own = rows.filter(pc.equal(rows["view"], view))
        total = np.zeros((2, columns + 1))
        total[:, own["column"].to_numpy()] = [own[c].to_numpy() for c in ("slope", "curve")]
        out.append(Exchanged(*(total[:, :-1] / np.maximum(total[:, -1:], 1)), at))
    return tuple(out)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on ``labels`` (doc_id, good) and all other documents of ``docs``."""
    ids, good, text, page = _labelled_features(docs, labels)
    if len(np.unique(good)) < 2:
        return None
    model = fit_views(text, page, good)
    for _ in range(ROUNDS):
        model = fit_views(text, page, good, model, exchange_labels(docs, model, ids))
    return model


SCHEMA = "doc_id long, text_score double, page_score double, score double, kept boolean"


def classify_quality(docs: DataFrame, labels: DataFrame, least: float = 0.25) -> DataFrame:
    """One row for each of ``docs``: doc_id, the probability of good quality by text, by page and by both (score), and kept (score >= least)."""
    model = train_quality_model(docs, labels)
    if model is None:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(c) for c in ("text_score", "page_score", "score")), F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, text, page in _texts_as_features(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                chances = [1 / (1 + np.exp(-np.clip(x, -50, 50))) for x in shared.value.log_odds(text, page)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *map(pa.array, chances), pa.array(chances[2] >= least)],
                                                 names=["doc_id", "text_score", "page_score", "score", "kept"])

    return docs.select("doc_id", "text", "source", "lang").mapInArrow(score, SCHEMA)


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.25) -> DataFrame:
    """``docs`` without those that the classifier rejects."""
    model = train_quality_model(docs, labels)
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text, source, language = (docs.columns.index(c) for c in ("text", "source", "lang"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = np.log(least / (1 - least))
        for batch in batches:
            for a, b, words, page in _texts_as_features(batch.column(text), batch.column(source).to_pylist(), batch.column(language).to_pylist()):
                yield batch.slice(a, b - a).filter(pa.array(shared.value.log_odds(words, page)[2] >= bound))

    return docs.mapInArrow(keep, docs.schema)
