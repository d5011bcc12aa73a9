"""Token ids of documents packed into rows of one length, ready to be read as matrices.

A document longer than a row is cut into pieces that fill rows, and a rest; no
token is lost. Pieces are packed by best fit, longest first: each goes into the
row with the least room that still holds it. That row is found in a segment
tree over the amounts of free room.

Rows are packed within pools of ``POOL`` tokens, so a task's memory is bounded
and tasks don't depend on each other; each pool leaves a few rows part empty.

A null or empty text has no tokens and is in no row. Repeated rows are packed
as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bloomstar.llm.bpe import load_bpe

#: Tokens packed together.
POOL = 4_000_000


class RoomTree:
    """Rows by their free room; finds the fullest one that still has a given room."""

    def __init__(self, most: int) -> None:
        self._leaves = 1 << most.bit_length()
        self._filled = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, row: int, room: int) -> None:
        self._rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._filled[node] += by
            node //= 2

    def take(self, room: int) -> tuple[int, int] | None:
        """(row, its free room) with the least room of at least ``room``; the row is removed."""
        node = room + self._leaves
        if not self._filled[node]:
            while node > 1 and (node % 2 or not self._filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._filled[2 * node] else 2 * node + 1
        found = node - self._leaves
        self._change(found, -1)
        return self._rows[found].pop(), found


def best_fit(lengths: np.ndarray, width: int) -> list[list[int]]:
    """Rows of ``width``, each a list of the pieces in it; ``lengths`` are at most ``width``."""
    rows: list[list[int]] = []
    tree = RoomTree(width)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        row, room = tree.take(length) or (len(rows), width)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > length:
            tree.add(row, room - length)
    return rows


SCHEMA = "ids binary, cu_lengths array<int>, positions binary, doc_ids array<long>, parts array<int>"


def pack_documents(docs: DataFrame, vocabulary: str, width: int = 2048, padding: int = 0) -> DataFrame:
    """Rows of ``width`` token ids.

    ids: the row as little-endian unsigned integers of 16 bits, or of 32 if the
    vocabulary needs them, filled up with ``padding``. cu_lengths: where each
    piece ends, beginning with 0. positions: place of each token in its piece,
    as unsigned 16- or 32-bit integers. doc_ids and parts: which document each
    piece is from, and the how-manieth piece of it.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        number = "<u2" if max(bpe.size, width) <= 1 << 16 else "<u4"
        ids: list[np.ndarray] = []
        docs: list[pa.Array] = []
        lengths: list[np.ndarray] = []
        held = 0
        for batch in batches:
            tokens = bpe.encode(batch.column(1))
            offsets = tokens.offsets.to_numpy()
            ids.append(tokens.values.to_numpy().astype(number))
            docs.append(batch.column(0))
            lengths.append(np.diff(offsets).astype(np.int64))
            held += len(ids[-1])
            if held >= POOL:
                yield from _rows(np.concatenate(ids), pa.concat_arrays(docs), np.concatenate(lengths), width, padding)
                ids, docs, lengths, held = [], [], [], 0
        if held:
            yield from _rows(np.concatenate(ids), pa.concat_arrays(docs), np.concatenate(lengths), width, padding)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def _rows(ids: np.ndarray, docs: pa.Array, lengths: np.ndarray, width: int, padding: int) -> Iterator[pa.RecordBatch]:
    pieces = -(-lengths // width)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = (np.cumsum(lengths) - lengths)[owner] + part * width
    size = np.minimum(lengths[owner] - part * width, width)
    packed = best_fit(size, width)
    for at in range(0, len(packed), 1000):
        rows = packed[at : at + 1000]
        order = np.concatenate([np.array(r) for r in rows])
        counts = np.array([len(r) for r in rows])
        matrix = np.full((len(rows), width), padding, dtype=ids.dtype)
        places = np.zeros((len(rows), width), dtype=ids.dtype)
        ends = []
        for row, held in enumerate(rows):
            filled = 0
            ends.append(0)
            for i in held:
                matrix[row, filled : filled + size[i]] = ids[begin[i] : begin[i] + size[i]]
                places[row, filled : filled + size[i]] = np.arange(size[i])
                filled += int(size[i])
                ends.append(filled)
        cuts = np.concatenate([[0], np.cumsum(counts)])
        yield pa.RecordBatch.from_arrays([
            pa.array([r.tobytes() for r in matrix], pa.binary()),
            pa.ListArray.from_arrays(pa.array(cuts + np.arange(len(cuts)), pa.int32()), pa.array(ends, pa.int32())),
            pa.array([r.tobytes() for r in places], pa.binary()),
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), docs.take(pa.array(owner[order]))),
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(part[order], pa.int32())),
        ], names=["ids", "cu_lengths", "positions", "doc_ids", "parts"])
