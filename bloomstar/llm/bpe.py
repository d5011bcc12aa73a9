"""Byte-pair encoding and decoding of whole text columns.

Words are encoded by proposing and checking instead of merging: the longest
vocabulary entries are taken from left to right, and every pair of neighbours
is checked for compatibility, for all words of a batch at once. Two tokens are
compatible if no merge between parts of the left token's right edge and parts
of the right token's left edge would have come before those parts were merged
away. A sequence of compatible tokens is what merging returns, so only words
with an incompatible pair are merged step by step.

A null or empty text has no tokens; a text of any length is encoded whole.
Each row is treated on its own, so repeated rows give repeated results.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from bloomstar.llm.words import WordCodes, slices

#: Words of more characters than this are merged with a heap.
SHORT_WORD = 200

_LATE = 1 << 40
_NEVER = np.int64(_LATE)
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ a-z0-9]+")


class WordBpe:
    """A vocabulary with word-end tokens, read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        library = Tokenizer.from_file(path)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        names = [""] * self.size
        for name, i in [*vocab.items(), *self.special.items()]:
            names[i] = name
        self.names = pa.array(names)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._ranks = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in reversed(list(enumerate(merges)))}
        self._last = {n.removesuffix(suffix): i for n, i in vocab.items() if n.endswith(suffix)}
        self._inner = {n: i for n, i in vocab.items() if not n.endswith(suffix)}
        # How long a token can be that begins with given characters.
        self._reach: dict[str, int] = {}
        for name in self._inner:
            for head in {name[:3], name[:2], name[:1]}:
                self._reach[head] = max(self._reach.get(head, 1), len(name) if len(name) >= len(head) else 1)
        self._outcome = {rank: out for rank, out in self._ranks.values()}
        self._rank = {pair: rank for pair, (rank, _) in self._ranks.items()}
        self._prepare_edges(vocab, suffix)
        self._codes = WordCodes(self._encode_words)

    def _prepare_edges(self, vocab: dict[str, int], suffix: str) -> None:
        """For every token: what stands at its edges while it is merged, and until which merge."""
        made: dict[int, tuple[int, int, int]] = {}
        for (a, b), (rank, out) in self._ranks.items():
            if out not in made or rank < made[out][2]:
                made[out] = (a, b, rank)
        keys = np.array([a * self.size + b for a, b in self._ranks], dtype=np.int64)
        order = np.argsort(keys)
        self._pair_keys = keys[order]
        self._pair_ranks = np.array([rank for rank, _ in self._ranks.values()], dtype=np.int64)[order]
        edges = []
        for side in (1, 0):
            chains = []
            for token in range(self.size):
                chain, until = [(token, _NEVER)], token
                while until in made:
                    chain.append((made[until][side], made[until][2]))
                    until = made[until][side]
                chains.append(chain)
            depth = max(map(len, chains))
            nodes, ends = np.full((self.size, depth), -1, dtype=np.int64), np.zeros((self.size, depth), dtype=np.int64)
            for token, chain in enumerate(chains):
                nodes[token, : len(chain)], ends[token, : len(chain)] = zip(*chain)
            edges.append((nodes, ends))
        self._right_edge, self._left_edge = edges
        # A token that merging its own characters does not give can never be proposed safely.
        self._reachable = np.ones(self.size, dtype=bool)
        for name, i in vocab.items():
            last = name.endswith(suffix)
            word = name.removesuffix(suffix)
            if word:
                self._reachable[i] = self._merge(word, last) == [i]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging could leave each pair of neighbouring tokens as it is."""
        good = self._reachable[left] & self._reachable[right]
        (a_nodes, a_ends), (b_nodes, b_ends) = self._right_edge, self._left_edge
        for i in range(a_nodes.shape[1]):
            at = np.flatnonzero(good & (a_nodes[left, i] >= 0))
            if not len(at):
                break
            for j in range(b_nodes.shape[1]):
                at = at[b_nodes[right[at], j] >= 0]
                if not len(at):
                    break
                key = a_nodes[left[at], i] * self.size + b_nodes[right[at], j]
                found = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
                rank = np.where(self._pair_keys[found] == key, self._pair_ranks[found], _NEVER)
                # Equal merges go from left to right, hence the different comparisons.
                good[at[(rank < a_ends[left[at], i]) & (rank <= b_ends[right[at], j]) & (rank < _NEVER)]] = False
        return good

    def _propose(self, word: str) -> list[int]:
        out, start, size = [], 0, len(word)
        last, inner, reach = self._last, self._inner, self._reach
        while True:
            token = last.get(word[start:])
            if token is not None:
                out.append(token)
                return out
            end = start + (reach.get(word[start : start + 3]) or reach.get(word[start : start + 2], 1))
            if end >= size:
                end = size - 1
            while (token := inner.get(word[start:end])) is None:
                end -= 1
            out.append(token)
            start = end

    def _merge(self, word: str, last: bool = True) -> list[int]:
        """Merge step by step: always the earliest learnt pair, the leftmost first."""
        ids = [self._inner[c] for c in word]
        if last:
            ids[-1] = self._last[word[-1]]
        ranks, size = self._ranks, len(ids)
        if size <= SHORT_WORD:
            rank, outcome = self._rank.get, self._outcome
            pairs = [rank(p, _LATE) for p in zip(ids, ids[1:])]
            while pairs and (first := min(pairs)) != _LATE:
                i = pairs.index(first)
                ids[i : i + 2] = [outcome[first]]
                del pairs[i]
                if i < len(pairs):
                    pairs[i] = rank((ids[i], ids[i + 1]), _LATE)
                if i:
                    pairs[i - 1] = rank((ids[i - 1], ids[i]), _LATE)
            return ids
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[p][0], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= size or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = ranks[pair][1], -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (p := (ids[i], ids[k])) in ranks:
                    heapq.heappush(heap, (ranks[p][0], i, p))
            if (h := before[i]) >= 0 and (p := (ids[h], ids[i])) in ranks:
                heapq.heappush(heap, (ranks[p][0], h, p))
        return [i for i in ids if i >= 0]

    def _pieces(self, text: str) -> list[str | int]:
        """What is encoded separately within a text: pieces of words, and ids of special tokens."""
        if self._special and "<" in text and len(parts := self._special.split(text)) > 1:
            return [x for i, part in enumerate(parts) for x in ([self.special[part]] if i % 2 else self._pieces(part))]
        if text.isascii() and text.isprintable():
            return _PLAIN_PIECES.findall(text.lower())
        return [piece for piece, _ in self._split(self._normalize(text))]

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        proposed = [self._propose(piece) for piece in pieces]
        counts = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(counts.sum()))
        word = np.repeat(np.arange(len(pieces)), counts)
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        bad = np.zeros(len(pieces), dtype=bool)
        bad[word[~self._reachable[flat]]] = True
        bad[word[inside[~self.compatible(pairs // self.size, pairs % self.size)[which]]]] = True
        for i in np.flatnonzero(bad):
            proposed[i] = self._merge(pieces[i])
        return proposed

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        split = [self._pieces(word) for word in words]
        distinct = list(dict.fromkeys(p for pieces in split for p in pieces if isinstance(p, str)))
        of = dict(zip(distinct, self._encode_pieces(distinct))) if distinct else {}
        return [[t for p in pieces for t in (of[p] if isinstance(p, str) else (p,))] for pieces in split]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text."""
        parts = []
        for _, _, words in slices(texts):
            ids, begins = self._codes.of(words)
            parts.append(pa.ListArray.from_arrays(pa.array(begins[words.first], pa.int32()), pa.array(ids, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' names with a space between, which is what the file's missing decoder stands for."""
        named = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self.names.cast(pa.large_string()).take(ids.values))
        return pc.binary_join(named, pa.scalar(" ", pa.large_string()))


@functools.cache
def load_bpe(path: str) -> WordBpe:
    """The vocabulary at ``path``, read once by each Python process."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in column ``out``; a column of that name is replaced."""
    docs = docs.drop(out)
    schema = StructType([*docs.schema, StructField(out, ArrayType(IntegerType()))])
    at = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, bpe.encode(batch.column(at))], names=[*batch.schema.names, out])

    return docs.mapInArrow(encode, schema)


def decode_documents(docs: DataFrame, vocabulary: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the ids of ``ids`` decoded to text in column ``out``; null ids give an empty text."""
    docs = docs.drop(out)
    schema = StructType([*docs.schema, StructField(out, StringType())])
    at = docs.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            column = pa.array([x or [] for x in batch.column(at).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, bpe.decode(column).cast(pa.string())], names=[*batch.schema.names, out])

    return docs.mapInArrow(decode, schema)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text in one pass and return what identifies both results.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded text in UTF-8).
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            for a, b, _ in slices(batch.column(1)):
                ids = bpe.encode(batch.column(1).slice(a, b - a))
                offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
                decoded = bpe.decode(ids)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array([hashlib.sha256(values[i:j]).hexdigest() for i, j in zip(offsets, offsets[1:])]),
                    pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in decoded]),
                ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
