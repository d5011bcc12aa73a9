"""Number of tokens of whole texts under a unigram tokeniser.

The distinct words of a batch are put into a trie. Each node stores the best
score of any split of its prefix into vocabulary pieces, and how many pieces
that split has, so a prefix that many words share is scored once; a word's
count is read where it ends. A text's count is the sum over its words.

The vocabulary is that of a SentencePiece file. Such files for byte-pair
encoding hold an order of pieces but no probabilities; a piece's
log-probability is then taken from its place in that order by Zipf's law.
A character without a piece counts as its UTF-8 bytes.

A null or empty text has no words and no tokens; repeated rows give repeated
results; texts are counted whole.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bloomstar.llm.words import WordCodes, slices

WORD_START = "▁"

#: Nodes that a trie may have before it is started anew.
MAX_NODES = 700_000


def piece_scores(path: str) -> tuple[dict[str, float], float]:
    """Log-probability of each piece of a SentencePiece file, and that of one byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    by_rank = sorted(pieces, key=lambda i: (-model.get_score(i), i))
    total = sum(1 / (rank + 1) for rank in range(len(pieces)))
    return {model.id_to_piece(i): -math.log((rank + 1) * total) for rank, i in enumerate(by_rank)}, -math.log((len(pieces) + 1) * total)


class UnigramTrie:
    """Token counts of words, with the scores of shared prefixes stored once."""

    def __init__(self, scores: dict[str, float], byte_score: float) -> None:
        self._scores, self._byte_score = scores, byte_score
        self._reach: dict[str, int] = {}
        for piece in scores:
            for tail in {piece[-2:], piece[-1:]}:
                self._reach[tail] = max(self._reach.get(tail, 1), len(piece))
        self._clear()

    def _clear(self) -> None:
        self._next: dict[tuple[int, str], int] = {}
        self._best, self._count = [0.0], [0]

    def count(self, word: str) -> int:
        """Tokens in the most probable split of ``word``; of equally probable ones, in that with the shortest last piece."""
        if len(self._best) > MAX_NODES:
            self._clear()
        following, best, count, scores, reach = self._next, self._best, self._count, self._scores, self._reach
        path, node = [0], 0
        for end, char in enumerate(word, 1):
            child = following.get((node, char))
            if child is None:
                child = following[node, char] = len(best)
                top, tokens = -math.inf, 0
                if char not in scores:
                    size = len(char.encode("utf-8", "surrogatepass"))
                    top, tokens = best[node] + size * self._byte_score, count[node] + size
                for start in range(end - 1, max(-1, end - 1 - (reach.get(word[max(0, end - 2) : end]) or reach.get(char, 0))), -1):
                    score = scores.get(word[start:end])
                    if score is not None and (total := best[path[start]] + score) > top:
                        top, tokens = total, count[path[start]] + 1
                best.append(top)
                count.append(tokens)
            node = child
            path.append(node)
        return count[node]


class TokenCounter:
    """Token counts of text columns."""

    def __init__(self, path: str) -> None:
        trie = UnigramTrie(*piece_scores(path))
        self._codes = WordCodes(lambda words: [[trie.count(WORD_START + word)] for word in words])

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text."""
        words, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, _, found in slices(texts):
            upto = np.concatenate([[0], np.cumsum(self._codes.of(found)[0], dtype=np.int64)])
            words.append(np.diff(found.first))
            tokens.append(np.diff(upto[found.first]))
        return np.concatenate(words), np.concatenate(tokens)


@functools.cache
def load_counter(path: str) -> TokenCounter:
    """The counter for the file at ``path``, made once by each Python process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row for each of ``docs``: doc_id, n_words, n_tokens."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(vocabulary)
        for batch in batches:
            words, tokens = counter.count(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(tokens)], names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counts, "doc_id long, n_words long, n_tokens long")
