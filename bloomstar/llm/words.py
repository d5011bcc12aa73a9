"""Words, word hashes and word n-gram hashes of a whole Arrow column at once.

A text's words are its longest runs of characters other than space, tab, line
feed, vertical tab, form feed and carriage return. They are found and hashed on
the column's UTF-8 bytes with numpy, so no Python object is made per word.
A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text is hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            with np.errstate(over="ignore"):
                self.up = np.concatenate([self.up[:1], np.cumprod(np.full(size - 1, _BASE))])
                self.down = np.concatenate([self.down[:1], np.cumprod(np.full(size - 1, _INVERSE))])
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of consecutive texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those numbered ``first[i]`` up to ``first[i + 1]``; ``begins``
    holds where each text begins in ``data``.
    """

    data: np.ndarray
    begins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower_ascii: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, optionally with A-Z in lower case."""
        up, down = _POWERS.upto(len(self.data) + 1)
        data = _LOWER[self.data] if lower_ascii else self.data
        with np.errstate(over="ignore"):
            sums = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
            return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


class WordCodes:
    """Integers that belong to each distinct word, worked out once and then looked up.

    ``work_out`` gets words not seen before and returns a list of integers for
    each. At most about ``limit`` words are kept; then it starts anew, which
    costs time but changes no result.
    """

    def __init__(self, work_out: Callable[[list[str]], list[list[int]]], limit: int = 2_000_000) -> None:
        self._work_out, self._limit = work_out, limit
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._at = self._length = np.zeros(0, np.int64)
        self._codes = np.zeros(0, np.int32)

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All words' integers one after the other, and where each word's begin (with the end appended)."""
        hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self._known) > self._limit:
            self._forget()
        place = np.searchsorted(self._known, hashes)
        new = place == len(self._known)
        new[~new] = self._known[place[~new]] != hashes[~new]
        if new.any():
            data = words.data.tobytes()
            codes = self._work_out([data[a:b].decode() for a, b in zip(words.starts[first[new]], words.ends[first[new]])])
            length = np.fromiter(map(len, codes), np.int64, len(codes))
            at = len(self._codes) + np.cumsum(length) - length
            self._codes = np.concatenate([self._codes, np.fromiter((x for c in codes for x in c), np.int32, int(length.sum()))])
            self._known, self._at, self._length = (np.insert(x, place[new], y) for x, y in ((self._known, hashes[new]), (self._at, at), (self._length, length)))
        at = np.searchsorted(self._known, hashes)[which] if len(which) else np.zeros(0, np.int64)
        begins = np.concatenate([[0], np.cumsum(self._length[at])])
        return self._codes[np.repeat(self._at[at] - begins[:-1], self._length[at]) + np.arange(begins[-1])], begins


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(from row, to row, words) for consecutive row ranges of about ``size`` bytes; a longer text is one range."""
    if not len(column):
        return
    offsets, data = _buffers(column)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, to, find_words(data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row])
        row = to


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts that lie one after the other in ``data``; none crosses a text's end."""
    inside = ~_SPACE[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    begins = offsets[:-1]
    before[begins[begins < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    after[last] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, begins, starts, ends, np.searchsorted(starts, offsets))


def runs_of(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the number of each run's first word."""
    size = max(0, len(hashes) - n + 1)
    with np.errstate(over="ignore"):
        runs = np.zeros(size, dtype=np.uint64)
        for i in range(n):
            runs = (runs + hashes[i : size + i]) * _BASE
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.flatnonzero(text[:size] == text[n - 1 :][:size])
    return mix(runs[start]), start


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and the number of the text each lies in.

    With ``short``, a text with fewer words (but at least one) has one run: all of them.
    """
    runs, start = runs_of(hashes, first, n)
    owner = np.searchsorted(first, start, side="right") - 1
    counts = np.diff(first)
    few = np.flatnonzero((counts > 0) & (counts < n)) if short else []
    if len(few):
        own = np.zeros(len(few), dtype=np.uint64)
        with np.errstate(over="ignore"):
            for i in range(n - 1):
                there = counts[few] > i
                own[there] = (own[there] + hashes[first[few[there]] + i]) * _BASE
        runs, owner = np.concatenate([runs, mix(own + np.uint64(1))]), np.concatenate([owner, few])
        order = np.argsort(owner, kind="stable")
        runs, owner = runs[order], owner[order]
    return runs, owner
