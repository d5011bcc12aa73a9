"""Documents that contain an item of a benchmark, whole or nearly so.

An item is compared with the windows of a document that have as many words as
the item. Both are multisets of five-word shingles; a window matches if the
weighted Jaccard similarity is at least ``SIMILAR``.

A window at that similarity lacks at most a ninth of an item's shingles. So
each item is listed under just enough of its shingles, the rarest first, for
every match to hold one of them, and a window meets the items listed under its
own shingles. Of these it keeps those whose SimHash fingerprints equal its own
in at least one block: a fingerprint has one block more than the number of bits
that may differ. The whole fingerprint and then the exact similarity decide.

An item of fewer than five words is a single shingle, found where its words
follow each other. Case of A-Z is ignored. Null and empty items or texts match
nothing; repeated documents each get their own row, repeated items change
nothing. Of several items, the most similar is reported, the smallest item_id
on ties.

The benchmark is searched for in blocks of at most ``BLOCK_BYTES`` of text, so
what is sent to the executors at once is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomstar.llm.words import runs_of, slices

SHINGLE = 5
SIMILAR = 0.8

#: Bits of a fingerprint, and how many may differ. Multisets with a similarity
#: of 0.8 differ in 10 of 64 bits on average, with a standard deviation of 3.
BITS = 64
RADIUS = 24

BLOCK_BYTES = 32 << 20

#: Windows whose fingerprints are worked out at a time.
PART = 4096

_SHIFTS = np.arange(BITS, dtype=np.uint64)


def signs(shingles: np.ndarray) -> np.ndarray:
    """What each shingle adds to each bit of a fingerprint: 1 or -1."""
    return ((shingles[:, None] >> _SHIFTS) & np.uint64(1)).astype(np.int32) * 2 - 1


def blocks_of(prints: np.ndarray) -> np.ndarray:
    """The value of each block of each fingerprint."""
    cuts = np.linspace(0, BITS, RADIUS + 2).astype(int)
    return np.stack([prints[:, a:b] @ (1 << np.arange(b - a)) for a, b in zip(cuts, cuts[1:])], axis=1)


class Items:
    """Items of one length with their fingerprints, also cut into blocks."""

    def __init__(self, ids: list[int], shingles: list[np.ndarray]) -> None:
        self.ids, self.size = np.array(ids), len(shingles[0])
        self.shingles = [np.unique(s, return_counts=True) for s in shingles]
        self.prints = np.array([signs(s).sum(axis=0) > 0 for s in shingles])
        self._blocks = blocks_of(self.prints)

    def near(self, item: int, prints: np.ndarray) -> np.ndarray:
        """Which of the fingerprints differ from the item's in at most ``RADIUS`` bits."""
        some = np.flatnonzero((blocks_of(prints) == self._blocks[item]).any(axis=1))
        return some[(prints[some] != self.prints[item]).sum(axis=1) <= RADIUS]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity: the smaller of both counts of each shingle over the larger."""
        (mine, counts), (theirs, times) = self.shingles[item], np.unique(window, return_counts=True)
        _, i, j = np.intersect1d(mine, theirs, assume_unique=True, return_indices=True)
        common = int(np.minimum(counts[i], times[j]).sum())
        return common / (self.size + len(window) - common)


class Benchmark:
    """Items to search for."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        by_length: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        short: dict[int, dict[int, int]] = {}
        for a, _, words in slices(pa.array(texts, pa.string())):
            hashes, length = words.hashes(lower_ascii=True), np.diff(words.first)
            for size in range(1, SHINGLE):
                runs, start = runs_of(hashes, words.first, size)
                for i in np.flatnonzero(length == size):
                    known, key = short.setdefault(size, {}), int(runs[np.searchsorted(start, words.first[i])])
                    known[key] = min(ids[a + i], known.get(key, ids[a + i]))
            runs, start = runs_of(hashes, words.first, SHINGLE)
            cuts = np.searchsorted(start, words.first)
            for i in np.flatnonzero(np.diff(cuts)):
                group = by_length.setdefault(int(cuts[i + 1] - cuts[i]), ([], []))
                group[0].append(ids[a + i])
                group[1].append(runs[cuts[i] : cuts[i + 1]])
        self._short = {size: (np.array(sorted(known), np.uint64), np.array([known[k] for k in sorted(known)], np.int64)) for size, known in short.items()}
        self.lengths = {size: Items(*group) for size, group in sorted(by_length.items())}
        self._list_items()

    def _list_items(self) -> None:
        """List every item under its rarest shingles, so many that no match can lack them all."""
        every = [(size, i, *found) for size, items in self.lengths.items() for i, found in enumerate(items.shingles)]
        known, holders = np.unique(np.concatenate([e[2] for e in every] or [np.zeros(0, np.uint64)]), return_counts=True)
        keys, sizes, places = [], [], []
        for size, i, shingles, counts in every:
            order = np.argsort(holders[np.searchsorted(known, shingles)], kind="stable")
            may_lack = int(size * (1 - SIMILAR) / (1 + SIMILAR) + 1e-9)
            listed = order[: np.searchsorted(np.cumsum(counts[order]), may_lack, side="right") + 1]
            keys.append(shingles[listed])
            sizes.append(np.full(len(listed), size))
            places.append(np.full(len(listed), i))
        keys, sizes, places = (np.concatenate([np.zeros(0, kind), *x]).astype(kind) for x, kind in ((keys, np.uint64), (sizes, np.int64), (places, np.int64)))
        order = np.argsort(keys, kind="stable")
        self._keys, self._sizes, self._places = keys[order], sizes[order], places[order]
        self._maybe = np.zeros(1 << 22, dtype=bool)
        self._maybe[self._keys & np.uint64(len(self._maybe) - 1)] = True

    def search(self, texts: pa.Array) -> tuple[list[int | None], list[float | None]]:
        """The most similar item of each text, if any is similar enough, and its similarity."""
        best: list[tuple[float, int] | None] = [None] * len(texts)
        for a, b, words in slices(texts):
            hashes = words.hashes(lower_ascii=True)
            for size, (keys, ids) in self._short.items():
                runs, start = runs_of(hashes, words.first, size)
                place = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
                hits = np.flatnonzero(keys[place] == runs)
                least = np.full(b - a, np.iinfo(np.int64).max)
                np.minimum.at(least, np.searchsorted(words.first, start[hits], side="right") - 1, ids[place[hits]])
                for text in np.flatnonzero(least < np.iinfo(np.int64).max):
                    best[a + text] = max(best[a + text] or (0.0, 0), (1.0, -int(least[text])))
            if not len(self._keys):
                continue
            runs, start = runs_of(hashes, words.first, SHINGLE)
            cuts = np.searchsorted(start, words.first)
            hits = np.flatnonzero(self._maybe[runs & np.uint64(len(self._maybe) - 1)])
            hits = hits[self._keys[np.minimum(np.searchsorted(self._keys, runs[hits]), len(self._keys) - 1)] == runs[hits]]
            owner = np.searchsorted(cuts, hits, side="right") - 1
            for text in np.unique(owner):
                found = self._in_text(runs[cuts[text] : cuts[text + 1]], hits[owner == text] - cuts[text])
                best[a + text] = max((x for x in (best[a + text], found) if x), default=None)
        return [None if x is None else -x[1] for x in best], [None if x is None else x[0] for x in best]

    def _in_text(self, runs: np.ndarray, hits: np.ndarray) -> tuple[float, int] | None:
        """(similarity, minus item_id) of the best match; ``hits``: where shingles are that items are listed under."""
        best = None
        low, high = (np.searchsorted(self._keys, runs[hits], side=side) for side in ("left", "right"))
        at = np.repeat(hits, high - low)
        listed = np.concatenate([np.arange(i, j) for i, j in zip(low, high)])
        for size in np.unique(self._sizes[listed]):
            last = len(runs) - size
            if last < 0:
                continue
            items, mine = self.lengths[int(size)], self._sizes[listed] == size
            for item in np.unique(self._places[listed[mine]]):
                match = self._in_windows(items, item, runs, at[mine][self._places[listed[mine]] == item])
                if match >= SIMILAR:
                    best = max(best or (0.0, 0), (match, -int(items.ids[item])))
        return best

    def _in_windows(self, items: Items, item: int, runs: np.ndarray, at: np.ndarray) -> float:
        """The highest similarity of an item and a window that holds a shingle at one of the places ``at``."""
        best, done = 0.0, 0
        for place in at:
            first, end = max(place - items.size + 1, done), min(place, len(runs) - items.size) + 1
            for start in range(first, end, PART):
                size = min(PART, end - start)
                sums = np.cumsum(signs(runs[start : start + size + items.size - 1]), axis=0)
                sums = np.concatenate([np.zeros((1, BITS), sums.dtype), sums])
                for i in items.near(item, sums[items.size :] - sums[: -items.size] > 0):
                    best = max(best, items.similarity(item, runs[start + i : start + i + items.size]))
                    if best == 1:
                        return best
            done = max(done, end)
        return best


def benchmark_blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """ids and texts of the items, in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").toLocalIterator():
        if ids and size + len(row.text) > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    yield ids, texts


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each of ``docs``: doc_id, kept (no item was found), item_id and similarity of the best match."""
    found = docs.select("doc_id", "text", F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("double").alias("similarity"))
    for ids, texts in benchmark_blocks(benchmark):
        block = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            items = Benchmark(*block.value)
            for batch in batches:
                now = zip(*items.search(batch.column(1)))
                best = [max(((s, -i) for i, s in (old, new) if s is not None), default=(None, None))
                        for old, new in zip(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()), now)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), pa.array([None if i is None else -i for _, i in best], pa.int64()), pa.array([s for s, _ in best], pa.float64()),
                ], names=["doc_id", "text", "item_id", "similarity"])

        found = found.mapInArrow(search, "doc_id long, text string, item_id long, similarity double")
    return found.select("doc_id", F.col("item_id").isNull().alias("kept"), "item_id", "similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain an item of ``benchmark``."""
    at = docs.columns.index("text")
    for ids, texts in benchmark_blocks(benchmark):
        block = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def keep(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            items = Benchmark(*block.value)
            for batch in batches:
                yield batch.filter(pa.array([i is None for i in items.search(batch.column(at))[0]], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
