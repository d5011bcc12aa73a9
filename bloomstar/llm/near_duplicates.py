"""Groups of documents whose sets of word shingles are nearly equal.

1. Each text's set is condensed into HyperMinHash registers: a shingle falls
   into one bucket, and a bucket keeps its smallest hash as the number of
   leading zeros and ten more bits. An empty bucket borrows from others.
2. Bands of registers are the keys under which similar sets meet. There, two
   bits of every register, corrected for chance agreement, estimate the
   similarity of distinct sets. This gives families: no link leaves a family.
3. Within each family, links are confirmed on the full sets. Large families
   are cut into blocks, and every pair of blocks is compared in its own task.
4. Connected links form the groups.

Texts with equal sets are one node from the start, and only links that connect
something new are written, so copies are never expanded into pairs.

A null or empty text has an empty set and is linked with nothing. A text with
fewer words than a shingle has one shingle, the whole sequence. Rows with the
same doc_id are one document. A row without doc_id is linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomstar.llm.components import connected_components
from bloomstar.llm.words import mix, ngrams, slices
from bloomstar.session import materialize

#: Registers in a band.
BAND = 5

#: Members of a family compared with each other in one task are at most about twice as many.
BLOCK = 512

#: Slots into which doc_ids are hashed to tell which texts are worth moving; bounds what is broadcast.
SLOTS = 1 << 20

#: Of the estimated similarity, how many standard deviations are allowed for.
CAUTION = 5

_AGREEING = np.array([sum((x >> s) & 3 == 0 for s in (0, 2, 4, 6)) for x in range(256)], dtype=np.uint8)


def bands_for(percent: int, missed: float = 1e-6) -> int:
    """Bands needed for two sets that are just similar enough to share none with probability ``missed`` only."""
    return math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** BAND))


def shingle_sets(words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted within the text, and where each text's begin (with the end appended)."""
    shingles, owner = ngrams(words.hashes(lower_ascii=True), words.first, size, short=True)
    texts = len(words.first) - 1
    cuts = np.searchsorted(owner, np.arange(texts + 1))
    for a, b in zip(cuts, cuts[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(texts + 1))


def registers(shingles: np.ndarray, cuts: np.ndarray, count: int) -> np.ndarray:
    """HyperMinHash registers of each set: leading zeros and ten bits of the smallest hash in each bucket."""
    texts = len(cuts) - 1
    hashes = mix(shingles + np.uint64(count))
    bucket = ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
    smallest = np.full(texts * count, 1 << 32, dtype=np.int64)
    np.minimum.at(smallest, np.repeat(np.arange(texts), np.diff(cuts)) * count + bucket, (hashes & np.uint64(0xFFFFFFFF)).astype(np.int64))
    smallest = smallest.reshape(texts, count)
    found = smallest < 1 << 32
    value = np.maximum(smallest, 1).astype(np.float64)
    # A float's exponent and first bits are the leading zeros and the mantissa.
    packed = ((value.view(np.int64) >> 42) & 0xFFFF).astype(np.uint16)
    rows = np.flatnonzero(~found.all(axis=1) & found.any(axis=1))
    if len(rows):
        random = np.random.default_rng(count)
        turns = np.argsort(random.random((count, count)), axis=1).T
        source, there = packed[rows].copy(), found[rows].copy()
        full = there.copy()
        for turn in turns:
            take = ~full & there[:, turn]
            at, column = np.nonzero(take)
            packed[rows[at], column] = source[at, turn[column]]
            full |= take
            if full.all():
                break
    return packed


def sketches(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the set, null if empty), keys (of the bands) and bits (two of each register)."""
    count = bands * BAND

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in slices(batch.column(1)):
                shingles, cuts = shingle_sets(words, size)
                sizes = np.diff(cuts)
                with np.errstate(over="ignore"):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
                    node = mix(sums[cuts[1:]] - sums[cuts[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                    packed = registers(shingles, cuts, count)
                    keys = np.arange(1, bands + 1, dtype=np.uint64)[None, :]
                    for i in range(BAND):
                        keys = mix(keys + packed[:, i::BAND].astype(np.uint64) + np.uint64(i + 1) * np.uint64(0x9E3779B97F4A7C15))
                low = packed & 3
                bits = np.packbits(np.stack([low >> 1, low & 1], axis=2).reshape(b - a, -1).astype(np.uint8), axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a),
                    pa.array(sizes, pa.int64()),
                    pa.array(node, mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1) * bands, pa.int32()), pa.array(keys.view(np.int64).ravel())),
                    pa.array([row.tobytes() for row in bits], pa.binary()),
                ], names=["doc_id", "n_shingles", "node", "keys", "bits"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, node long, keys array<long>, bits binary")


def estimate(one: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """Similarity of one set to others from two bits of each register; a quarter of unequal registers agree by chance."""
    agreeing = _AGREEING[np.bitwise_xor(others, one)].sum(axis=1, dtype=np.int64) - (others.shape[1] * 4 - count)
    return (agreeing / count - 0.25) / 0.75


class _Meeting:
    """Sets that met under one key, compared as they arrive.

    A set joins every earlier leader it may be linked to, or to whose followers
    it may be linked, and leads itself unless it nearly equals a leader.
    """

    def __init__(self, similar: float, count: int) -> None:
        self._count, self._follow = count, 0.95
        least = similar + self._follow - 1
        self._least = least - CAUTION * math.sqrt((least * 0.75 + 0.25) * (1 - least) * 0.75 / count) / 0.75
        self.key = None
        self.start(None)

    def start(self, key: int | None) -> None:
        self.key, self._nodes, self._roots, self._bits, self._size = key, [], [], np.zeros((0, 0), np.uint8), 0

    def join(self, node: int, bits: np.ndarray) -> Iterator[tuple[int, int]]:
        if not self._size:
            self._lead(node, node, bits)
            return
        similar = estimate(bits, self._bits[: self._size], self._count)
        near = np.flatnonzero(similar >= self._least)
        root = node
        if len(near):
            roots = {self._roots[i] for i in near}
            root = min(roots)
            yield node, root
            for other in roots - {root}:
                yield other, root
            if len(roots) > 1:
                self._roots = [root if r in roots else r for r in self._roots]
        if similar.max() < self._follow:
            self._lead(node, root, bits)

    def _lead(self, node: int, root: int, bits: np.ndarray) -> None:
        if self._size == len(self._bits):
            grown = np.zeros((max(4, 2 * self._size), len(bits)), np.uint8)
            grown[: self._size] = self._bits[: self._size] if self._size else 0
            self._bits = grown
        self._bits[self._size] = bits
        self._size += 1
        self._nodes.append(node)
        self._roots.append(root)


def family_links(sketched: DataFrame, percent: int, bands: int) -> DataFrame:
    """Links (a, b) between nodes that may be similar enough, as many as connect each family and no more under one key."""
    count = bands * BAND

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, held = _Meeting(percent / 100, count), None
        for batch in batches:
            keys, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            links: list[tuple[int, int]] = []
            same = np.concatenate([keys[1:] == keys[:-1], [True]])
            same[1:] |= keys[1:] == keys[:-1]
            same[0] = True
            sets = batch.column(2)
            for i in np.flatnonzero(same):
                if keys[i] != meeting.key:
                    meeting.start(keys[i])
                    held = None
                if nodes[i] != held:
                    held = nodes[i]
                    links += meeting.join(int(held), np.frombuffer(sets[i].as_buffer(), np.uint8))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    # Equal sets are one member, or a common text would send all its copies to each of its keys.
    members = sketched.where("node IS NOT NULL").dropDuplicates(["node"]).select(F.explode("keys").alias("key"), "node", "bits")
    return members.repartition("key").sortWithinPartitions("key", "node").mapInArrow(meet, "a long, b long")


def confirmed_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that hold on the full sets; ``members``: doc_id, node, family and the blocks each family is cut into."""

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in slices(batch.column(0)):
                shingles, cuts = shingle_sets(words, size)
                sets = [shingles[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(a, b - a) for i in (1, 2, 3)), pa.array(sets, pa.binary())], names=["node", "family", "blocks", "shingles"])

    def compare(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        group = linked_groups([np.frombuffer(x.as_buffer(), np.uint64) for x in tile["shingles"]], percent)
        apart = group != np.arange(len(group))
        return pa.table({"a": nodes[apart], "b": nodes[group[apart]]})

    # Only texts that may belong to a member are moved. The slots are at most ``SLOTS`` rows.
    slots = members.select(id_slot()).distinct()
    maybe = docs.select("doc_id", "text", id_slot()).join(F.broadcast(slots), "doc_id_slot", "left_semi")
    texts = maybe.join(members.hint("merge"), "doc_id").select("text", "node", "family", "blocks")
    sets = texts.mapInArrow(read_sets, "node long, family long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tiles = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (tiles.select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "shingles")
            .groupBy("family", "i", "j").applyInArrow(compare, "a long, b long"))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first one that it is linked to, directly or through others."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    order = np.argsort(number[column[keep]], kind="stable")
    column, owner = number[column[keep]][order], owner[keep][order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    group = np.full(len(sets), -1)
    for i in range(len(sets)):
        if group[i] < 0:
            group[i] = i
            edge = np.array([i])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & (group < 0))
                group[edge] = i
    return group


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row for each of ``docs``: doc_id, n_shingles, component_id (the group's smallest doc_id) and kept (whether it is that one).

    Two documents are linked if their sets of ``size``-word shingles have at
    least ``percent`` hundredths of their union in common.
    """
    bands = bands_for(percent)
    sketched = materialize(sketches(docs, size, bands), "sketches")
    families = connected_components(family_links(sketched, percent, bands)).withColumnsRenamed({"component": "family"})
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    one_each = sketched.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    members = materialize(families.join(sizes, "family").join(one_each, "node").select("doc_id", "node", "family", "blocks"), "families")
    groups = connected_components(confirmed_links(docs, members, size, percent))
    rows = (sketched.join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component")))
    # Stored, so that Spark deals out both sides for the join itself and can split a large group.
    smallest = materialize(rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least")), "smallest-ids")
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), (F.coalesce("least", "doc_id").eqNullSafe(F.col("doc_id"))).alias("kept"))


def id_slot(ids: str = "doc_id"):
    """The slot of a doc_id."""
    return F.pmod(F.xxhash64(ids), F.lit(SLOTS)).alias("doc_id_slot")


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that are near copies of a document with a smaller doc_id in their group."""
    copies = materialize(near_duplicate_groups(docs, size, percent).where("NOT kept").select("doc_id").distinct(), "near-copies")
    slots = F.broadcast(copies.select(id_slot()).distinct())  # at most SLOTS rows
    in_slot = F.pmod(F.xxhash64(docs["doc_id"]), F.lit(SLOTS)) == slots["doc_id_slot"]
    # Documents in a slot without copies stay where they are; only the others are looked up.
    return docs.join(slots, in_slot, "left_semi").join(copies.hint("merge"), "doc_id", "left_anti").select(docs.columns).union(docs.join(slots, in_slot, "left_anti"))
