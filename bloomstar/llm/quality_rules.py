"""Rules that reject unusable texts: fixed ones, and how well a public vocabulary fits.

Fixed rules count words, repeated lines and repeated passages. The others look
at a text through a public vocabulary: characters per token, the share of
tokens that are single bytes, and the entropy of its tokens against the most
that so many tokens could have. Text that was not written as prose of its
language breaks into more tokens than usual. What is usual is measured over
all texts of the language: a value beyond ``REACH`` times the spread between
the quartiles, counted from the nearer quartile, fails. Short texts vary more and
get wider bands.

A null or empty text has no words, so it fails. The fewer texts a language has,
the more the values of all texts count for it; texts without language are held
to those alone. Repeated rows are judged alike; texts are read whole.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomstar.llm.words import WordCodes, Words, mix, runs_of, slices
from bloomstar.session import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"

REACH = 1.5
#: Bands are wider for short texts: by two fifths for one of so many tokens, and ten times for one of a tenth.
SHORT = 100
#: The values of all texts count as so many texts of each language.
USUAL_TEXTS = 50
#: Spreads are taken to be at least this wide.
LEAST_SPREAD = {"chars_per_token": 0.1, "byte_share": 0.01, "evenness": 0.02}

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[cuts])


def repeated_lines(words: Words, ends: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate([words.begins, breaks + 1]))
    stops = np.sort(np.concatenate([ends, breaks]))
    wordy = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[wordy], stops[wordy]
    text = np.searchsorted(words.begins, starts, side="right") - 1
    lines = Words(words.data, words.begins, starts, stops, words.first).hashes()
    _, first = np.unique(mix(lines + text.astype(np.uint64)), return_index=True)
    again = np.ones(len(lines), dtype=np.int64)
    again[first] = 0
    return np.bincount(text, again, len(words.begins)).astype(np.int64)


def repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a window of ``WINDOW`` words found twice or more in it."""
    runs, start = runs_of(words.hashes(), words.first, WINDOW)
    text = np.searchsorted(words.first, start, side="right") - 1
    _, which, times = np.unique(mix(runs + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    found = start[times[which] > 1] if len(start) else start
    edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + WINDOW, -1)
    return _per_text(np.cumsum(edges[:-1]) > 0, words.first)


class Fertility:
    """How a SentencePiece vocabulary splits texts."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self._byte = np.array([model.is_byte(i) for i in range(self.size)])
        self._codes = WordCodes(lambda words: model.encode(words, num_threads=1))

    def measure(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, single-byte tokens and entropy in bits of each text."""
        ids, begins = self._codes.of(words)
        cuts = begins[words.first]
        tokens = np.diff(cuts)
        text = np.repeat(np.arange(len(tokens)), tokens)
        cells, times = np.unique(text * self.size + ids, return_counts=True)
        share = times / tokens[cells // self.size]
        entropy = np.bincount(cells // self.size, -share * np.log2(share), len(tokens))
        return tokens, _per_text(self._byte[ids], cuts), entropy


@functools.cache
def load_fertility(path: str) -> Fertility:
    """The vocabulary at ``path``, read once by each Python process."""
    return Fertility(path)


def measure_quality(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, lang, the counts behind the fixed rules, and the three measures of the vocabulary (null for texts without tokens)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = load_fertility(vocabulary)
        for batch in batches:
            for a, b, words in slices(batch.column(2)):
                ends = np.append(words.begins[1:], len(words.data))
                text_cuts = np.append(words.begins, len(words.data))
                point = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)])
                chars = np.concatenate([[0], np.cumsum(point[words.ends] - point[words.starts])])
                word_chars = np.diff(chars[words.first])
                tokens, bytes_, entropy = fertility.measure(words)
                none = tokens == 0
                some = np.maximum(tokens, 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                    pa.array(np.diff(words.first), pa.int64()), pa.array(word_chars, pa.int64()),
                    pa.array(_per_text(_IS_SYMBOL[words.data], text_cuts)),
                    pa.array(repeated_lines(words, ends)), pa.array(repeated_words(words)),
                    pa.array(word_chars / some, mask=none), pa.array(bytes_ / some, mask=none),
                    pa.array(entropy / np.log2(some + 1), mask=none), pa.array(tokens, pa.int64()),
                ], names=["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *LEAST_SPREAD, "n_tokens"])

    return docs.select("doc_id", "lang", "text").mapInArrow(
        measure, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        + ", ".join(f"{m} double" for m in LEAST_SPREAD) + ", n_tokens long")


def _quartiles(suffix: str) -> list:
    return [F.percentile_approx(m, [0.25, 0.75], 1000).alias(m + suffix) for m in LEAST_SPREAD]


def usual_values(measured: DataFrame) -> DataFrame:
    """For each language, NULL too, the quartiles of each measure, drawn towards those of all texts the fewer texts it has."""
    own = measured.groupBy("lang").agg(F.when(F.col("lang").isNotNull(), F.count("n_tokens")).otherwise(0).alias("texts"), *_quartiles("_own"))
    both = own.crossJoin(measured.agg(*_quartiles("_all")))  # a single row

    def blend(m: str):
        return F.coalesce(F.zip_with(f"{m}_own", f"{m}_all", lambda x, y: (x * F.col("texts") + y * USUAL_TEXTS) / (F.col("texts") + USUAL_TEXTS)), f"{m}_all")

    return both.select(F.col("lang").alias("of_lang"), *(blend(m).alias(f"{m}_usual") for m in LEAST_SPREAD))


def judge_quality(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row for each of ``docs``: doc_id, the counts, base_failed, kept, and the measures behind the verdict."""
    measured = materialize(measure_quality(docs, vocabulary), "quality")
    usual = materialize(usual_values(measured), "usual-values")
    base_failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    fits, wider = F.lit(True), F.sqrt(1 + (SHORT / F.greatest("n_tokens", F.lit(1))) ** 2)
    for m in LEAST_SPREAD:
        low, high = F.col(f"{m}_usual")[0], F.col(f"{m}_usual")[1]
        reach = F.greatest(high - low, F.lit(LEAST_SPREAD[m])) * REACH * wider
        fits &= F.coalesce(F.col(m).between(low - reach, high + reach), F.lit(True))
    return (measured.join(usual, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
            .withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & fits)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *LEAST_SPREAD))
