"""How much better a target model than a background model predicts each document.

Both are bigram models over one vocabulary, all distinct words of the corpus,
and are smoothed alike: the target model counts the documents given as the
target, the background model all documents. A word's loss is its negative
log-probability after the word before it. A document's score is the mean
difference of both losses over its words: below zero, it reads like the target.

Documents are dealt into two halves by doc_id, and each half is scored by the
models of the other, so that no document is judged by its own words. Smoothing
is in proportion to what a model has counted, so that a word that neither model
knows says nothing.

Every distinct word and pair of words has its own count. The counts grow with
the corpus, so no process holds them all: texts are put together in chunks,
each chunk sends its distinct words and pairs to the ranges of hashes that they
belong to, and each range adds up its counts and sends them back. A chunk names
a word once however often it has it, so common words weigh on no range.

A null or empty text has no words, and its losses and score are null. Repeated
rows count as often as they occur and get equal scores. An empty target gives
a uniform target model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomstar.llm.words import Words, mix, slices
from bloomstar.session import materialize

#: Share of a model's words that is spread evenly over the vocabulary.
UNSEEN = 0.05

#: The vocabulary is taken to have so many words besides those of the corpus, so that an unknown word is unlikely in a small corpus, too.
FURTHER_VOCABULARY = 1 << 18

#: Weight of the single-word model, in occurrences of the word before among a million words.
PRIOR = 5.0

#: Words of the corpus for each range of hashes, which bounds the memory that a range takes.
RANGE_WORDS = 1_000_000
FEWEST_RANGES = 64

HALF = "CAST(pmod(xxhash64(doc_id), 2) AS INT)"


def keys_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key of each word (even), key of the pair that it ends (odd), and whether it has a word before it in its text."""
    hashes = words.hashes(lower_ascii=True)
    follows = np.ones(len(hashes), dtype=bool)
    follows[words.first[:-1][np.diff(words.first) > 0]] = False
    with np.errstate(over="ignore"):
        pair = mix(hashes + np.roll(hashes, 1) * np.uint64(3)) | np.uint64(1)
    return hashes & ~np.uint64(1), pair, follows


def _pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(packed: pa.Scalar) -> tuple[pa.RecordBatch, Words]:
    """Documents of a chunk and their words."""
    batch = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
    text = batch.column("text")
    (_, _, words), = slices(text, max(1, text.nbytes))
    return batch, words


def chunks_of(docs: DataFrame) -> DataFrame:
    """chunk, half, n_words, doc_ids and documents: consecutive documents of one half, packed."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            halves = batch.column("half").to_numpy()
            for half in (0, 1):
                own = batch.select(["doc_id", "text"]).filter(pa.array(halves == half))
                for a, b, words in slices(own.column("text")):
                    documents = own.slice(a, b - a)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([chunk]), pa.array([half], pa.int32()), pa.array([len(words.starts)]),
                         pa.array([documents.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([_pack(documents)], pa.binary())],
                        names=["chunk", "half", "n_words", "doc_ids", "documents"])
                    chunk += 1

    return (docs.select("doc_id", "text", F.expr(HALF).alias("half"))
            .mapInArrow(gather, "chunk long, half int, n_words long, doc_ids array<long>, documents binary"))


def _cut(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` (an integer for each column) between consecutive ``cuts``, compressed with equal bytes of the integers side by side."""
    planes = values.view(np.uint8).reshape(*values.shape, values.itemsize)
    return pa.array([pa.compress(np.moveaxis(planes[..., a:b, :], -1, 0).tobytes(), "zstd", asbytes=True) for a, b in zip(cuts, cuts[1:])], pa.binary())


def _joined(column: pa.ChunkedArray, sizes: list[int], kind: type, rows: int = 1) -> np.ndarray:
    """What ``_cut`` has cut, put together again; ``sizes`` are the lengths of the pieces."""
    width = np.dtype(kind).itemsize
    pieces = []
    for packed, size in zip(column, sizes):
        planes = np.frombuffer(pa.decompress(packed.as_buffer(), size * rows * width, "zstd"), np.uint8)
        pieces.append(np.ascontiguousarray(np.moveaxis(planes.reshape(width, rows, size), 0, -1)).view(kind).reshape(rows, size))
    return np.concatenate(pieces, axis=1)


def count_keys(chunks: DataFrame, ranges: int) -> DataFrame:
    """For each chunk and each of ``ranges`` (a power of two) ranges of keys, what the models of the other half have counted.

    ``chunks`` also have ``inside``, the doc_ids that are in the target. ``counts``
    hold the target's and the background's counts of the chunk's ``size`` distinct
    keys in order, ``totals`` those of all words in the range, and ``vocabulary`` is
    the number of distinct words in it, in both halves.
    """
    starts = np.arange(ranges, dtype=np.uint64) << np.uint64(65 - ranges.bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, half, packed, inside in zip(*batch.columns):
                documents, words = _unpack(packed)
                word, pair, follows = keys_of(words)
                chosen = pc.is_in(documents.column("doc_id"), inside.values if inside.is_valid else pa.array([], pa.int64()))
                chosen = np.repeat(chosen.to_numpy(zero_copy_only=False), np.diff(words.first))
                keys, place, times = np.unique(np.concatenate([word, pair[follows]]), return_inverse=True, return_counts=True)
                target = np.bincount(place[np.concatenate([chosen, chosen[follows]])], minlength=len(keys))
                cuts = np.append(np.searchsorted(keys, starts), len(keys))
                steps = np.diff(keys, prepend=np.uint64(0))
                begins = cuts[:-1][np.diff(cuts) > 0]
                steps[begins] = keys[begins]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(ranges, dtype=np.int32)), pa.repeat(chunk, ranges), pa.repeat(half, ranges), pa.array(np.diff(cuts)),
                     _cut(steps, cuts), _cut(np.stack([target, times]).astype(np.int32), cuts)],
                    names=["range", "chunk", "half", "size", "steps", "times"])

    def add_up(asked: pa.Table) -> pa.Table:
        sizes, half = asked["size"].to_pylist(), asked["half"].to_numpy()
        cuts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        # Sums wrap around at 2^64, so differences of running sums give back each piece's keys.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_joined(asked["steps"], sizes, np.uint64)[0])])
        keys, place = np.unique(sums[1:] - np.repeat(sums[cuts[:-1]], sizes), return_inverse=True)
        second = np.repeat(half, sizes) == 1
        is_word = keys & np.uint64(1) == 0
        answers, totals = [], []
        for times in _joined(asked["times"], sizes, np.int32, 2):
            of_half = [np.bincount(place[own], times[own], len(keys)).astype(np.int64) for own in (~second, second)]
            answers.append(np.where(second, of_half[0][place], of_half[1][place]))
            totals.append([int(x[is_word].sum()) for x in of_half])
        return pa.table({"chunk": asked["chunk"], "range": asked["range"], "size": asked["size"], "counts": _cut(np.stack(answers), cuts),
                         "totals": pa.array([[of_half[1 - h] for of_half in totals] for h in half], pa.list_(pa.int64())),
                         "vocabulary": pa.array(np.full(len(half), is_word.sum(), dtype=np.int64))})

    return (chunks.select("chunk", "half", "documents", "inside").mapInArrow(ask, "range int, chunk long, half int, size long, steps binary, times binary")
            .groupBy("range").applyInArrow(add_up, "chunk long, range int, size long, counts binary, totals array<long>, vocabulary long"))


def losses(counts: np.ndarray, total: int, vocabulary: int, word: np.ndarray, pair: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Negative log-probability of each word; a text's first word is judged by the single-word model."""
    total = max(1, total)
    single = (1 - UNSEEN) * counts[word] / total + UNSEEN / (FURTHER_VOCABULARY + vocabulary)
    before, prior = counts[np.roll(word, 1)], PRIOR * total / 1e6
    after = (counts[pair] + prior * single) / (before + prior)
    return -np.log(np.where(follows, after, single))


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """One row for each of ``docs``: doc_id, n_words, target_loss, background_loss and score; ``target`` holds the doc_ids of the target."""
    chunks = materialize(chunks_of(docs), "scoring")
    chosen = target.select("doc_id").where("doc_id IS NOT NULL").distinct()
    inside = (chunks.select("chunk", F.explode("doc_ids").alias("doc_id")).join(chosen, "doc_id")
              .groupBy("chunk").agg(F.collect_list("doc_id").alias("inside")))
    # Dealt out by chunk here, so that both uses share one exchange.
    texts = chunks.select("chunk", "half", "documents").repartition("chunk")
    marked = texts.join(inside.hint("shuffle_hash"), "chunk", "left")
    n_words = chunks.agg(F.sum("n_words")).first()[0] or 0
    ranges = max(FEWEST_RANGES, 1 << (n_words // RANGE_WORDS).bit_length())

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        documents, words = _unpack(chunk["documents"][0])
        word, pair, follows = keys_of(words)
        _, place = np.unique(np.concatenate([word, pair[follows]]), return_inverse=True)
        of_word, of_pair = place[: len(word)], np.zeros(len(word), dtype=np.int64)
        of_pair[follows] = place[len(word) :]
        answers = answers.sort_by("range")
        totals, vocabulary = np.sum(answers["totals"].to_pylist(), axis=0), sum(answers["vocabulary"].to_pylist())
        size = np.diff(words.first)
        means = []
        for counts, total in zip(_joined(answers["counts"], answers["size"].to_pylist(), np.int64, 2), totals.tolist()):
            each = losses(counts, total, vocabulary, of_word, of_pair, follows)
            means.append(np.diff(np.concatenate([[0.0], np.cumsum(each)])[words.first]) / np.maximum(size, 1))
        return pa.table([documents.column("doc_id"), pa.array(size, pa.int64()), *(pa.array(x, mask=size == 0) for x in (*means, means[0] - means[1]))],
                        names=["doc_id", "n_words", "target_loss", "background_loss", "score"])

    return (texts.groupBy("chunk").cogroup(count_keys(marked, ranges).groupBy("chunk"))
            .applyInArrow(score, "doc_id long, n_words long, target_loss double, background_loss double, score double"))
