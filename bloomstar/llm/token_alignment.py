"""Which tokens of two vocabularies cover the same text, and how often each pair does so in the corpus.

Both vocabularies encode a space followed by the text. Neither has an entry that
goes on past the last character of a word into a space, so the text is cut
there, and each distinct stretch of an Arrow batch is encoded and aligned once:
the token lists are flattened with their parents' indices, running sums of the
tokens' bytes within each stretch give where every token ends, and a hash join
on stretch and end finds where tokens of both sides end together. Two tokens are
linked if their bytes overlap.

Each chunk of texts counts its pairs of linked tokens; Spark adds up the counts,
works out each token's best partner and hands the figures back to the chunks.
Between the two passes a chunk keeps numbers of stretches instead of texts.

A text has no tokens if it is null or empty, or if the bytes of one side's
tokens differ from its own (the vocabulary changed a character). Texts of any
length are aligned whole. Repeated rows are counted and returned each. An empty
table gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomstar.llm.words import WordCodes, Words
from bloomstar.session import materialize

#: Texts are aligned in chunks of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1 << 20

#: How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK = ("chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
         "stretches binary, n_stretches array<int>, links binary, stretch_links array<int>, pairs array<long>, counts array<long>")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

#: A pair of token ids is one number: the first times this, plus the second.
_SHIFT = 1 << 32

# A space begins a new stretch after any byte but these: white space, and what ends a white-space character in UTF-8.
_JOINED = np.zeros(256, dtype=bool)
_JOINED[[*range(9, 14), 32, *(c.encode()[-1] for c in map(chr, range(0x80, 0x3001)) if c.isspace())]] = True


class ByteVocabulary:
    """Byte-level BPE, read from a ``tokenizers`` JSON file; strings of special tokens count as plain text.

    The file must number its tokens in the order of their merges, as such files do.
    """

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Bytes that are printable characters stand for themselves, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = model["vocab"]
        made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError(f"the tokens of {path} are not numbered in the order of their merges")
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if i <= made[-1]}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self._library = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return list(map(self._library.encode_ordinary, stretches))


class PieceVocabulary:
    """A ``sentencepiece`` model that puts a space before what it encodes."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_file=path)
        ids = range(self._library.get_piece_size())
        self.bytes = [bytes([int(p[3:5], 16)]) if self._library.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in zip(ids, self._library.id_to_piece(list(ids)))]

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return self._library.encode([s[1:] for s in stretches], num_threads=1)


class Side:
    """One vocabulary's tokens of the stretches of a chunk."""

    def __init__(self, vocabulary: ByteVocabulary | PieceVocabulary) -> None:
        self._codes = WordCodes(vocabulary.encode, limit=300_000)
        self._bytes = pa.array(vocabulary.bytes, pa.large_binary())
        self._lengths = pa.array([len(b) for b in vocabulary.bytes], pa.int64())
        self._names = pa.array([str(i) for i in range(len(vocabulary.bytes))], pa.large_string())

    def encode(self, stretches: Words) -> pa.LargeListArray:
        ids, begins = self._codes.of(stretches)
        return pa.LargeListArray.from_arrays(pa.array(begins, pa.int64()), pa.array(ids, pa.int32()))

    def spelled(self, tokens: pa.LargeListArray) -> pa.Array:
        """The bytes that the tokens of each stretch stand for."""
        return pc.binary_join(pa.LargeListArray.from_arrays(tokens.offsets, self._bytes.take(tokens.values)), pa.scalar(b"", pa.large_binary()))

    def ends(self, tokens: pa.LargeListArray, name: str, kept: pa.Array) -> pa.Table:
        """Each token of the ``kept`` stretches with its stretch and the number of bytes from there to the token's end."""
        stretch = pc.list_parent_indices(tokens)
        total = pc.cumulative_sum(self._lengths.take(tokens.values))
        before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(tokens.offsets[:-1])
        return pa.table({"stretch": stretch, "end": pc.subtract(total, before.take(stretch)), name: tokens.values}).filter(kept.take(stretch))

    def written(self, tokens: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The ids up to each of ``ends``, joined by commas."""
        return _joined(self._names.take(pa.array(tokens)), np.concatenate([[0], ends]), ",")


def _joined(texts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), texts), pa.scalar(separator, pa.large_string()))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two ``offsets``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _packed(numbers: np.ndarray) -> bytes:
    """Small integers, compressed with equal bytes of each side by side."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * size, "zstd"), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_stretches(texts: pa.Array) -> Words:
    """Stretches of a space followed by each text, cut before every space that follows a word, but not before a last one."""
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    data, offsets = np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    cut = data == 32
    cut[1:] &= ~_JOINED[data[:-1]]
    cut[offsets[1:] - 1] = False
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    return Words(data, offsets[:-1], starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))


class Aligner:
    """Aligns the tokens of two vocabularies, a chunk of texts at a time."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str) -> None:
        self._a, self._b = Side(ByteVocabulary(byte_vocabulary)), Side(PieceVocabulary(piece_vocabulary))

    def align(self, ids: pa.Array, texts: pa.Array) -> dict[str, np.ndarray | list]:
        """The columns of ``CHUNK`` but the first."""
        texts = texts.cast(pa.large_string()).fill_null("")
        found = find_stretches(texts)
        _, first, which = np.unique(found.hashes(), return_index=True, return_inverse=True)
        distinct = Words(found.data, found.begins, found.starts[first], found.ends[first], np.array([0, len(first)]))
        a, b = self._a.encode(distinct), self._b.encode(distinct)
        own = pa.array([found.data[i:j].tobytes() for i, j in zip(distinct.starts, distinct.ends)], pa.large_binary())
        same = pc.and_(pc.equal(self._a.spelled(a), own), pc.equal(self._b.spelled(b), own))
        usable = (_sums(~same.to_numpy(zero_copy_only=False)[which], found.first) == 0) & (pc.binary_length(texts).to_numpy() > 0)

        # Every place where a token of either side ends; a token without an end there goes on to the next.
        ends = self._a.ends(a, "a", same).join(self._b.ends(b, "b", same), keys=["stretch", "end"], join_type="full outer", use_threads=False).sort_by([("stretch", "ascending"), ("end", "ascending")]).combine_chunks()
        stretch = ends["stretch"].to_numpy()
        a_ends, b_ends = (ends[x].is_valid().to_numpy() for x in "ab")
        a_token, b_token = (pc.fill_null(pc.fill_null_backward(ends[x]), 0).to_numpy().astype(np.int64) for x in "ab")
        together = a_ends & b_ends
        groups = pc.binary_join_element_wise(self._a.written(a_token[a_ends], np.cumsum(a_ends)[together]), self._b.written(b_token[b_ends], np.cumsum(b_ends)[together]), pa.scalar("|", pa.large_string()))

        size = len(first)
        n_groups, n_links = np.bincount(stretch[together], minlength=size), np.bincount(stretch, minlength=size)
        written = _joined(groups, _offsets(n_groups), ";")
        kept = np.repeat(usable, np.diff(found.first))
        stretches = which[kept]
        per_text = np.where(usable, np.diff(found.first), 0)
        offsets = _offsets(per_text)
        texts_written = _joined(written.take(pa.array(stretches)), offsets, ";")

        times = np.bincount(stretches, minlength=size)[stretch]
        links = pa.table({"pair": a_token * _SHIFT + b_token, "times": times}).filter(pa.array(times > 0))
        counted = links.group_by("pair", use_threads=False).aggregate([("times", "sum")]).sort_by("pair")
        pairs = counted["pair"].to_numpy()
        return {
            "doc_id": ids,
            "n_a": _sums(np.diff(a.offsets.to_numpy())[stretches], offsets), "n_b": _sums(np.diff(b.offsets.to_numpy())[stretches], offsets),
            "n_groups": _sums(n_groups[stretches], offsets), "n_links": _sums(n_links[stretches], offsets),
            "groups_sha256": [hashlib.sha256(x.as_buffer()).hexdigest() if n else "" for x, n in zip(texts_written, per_text)],
            "stretches": stretches, "n_stretches": per_text,
            "links": np.searchsorted(pairs, links["pair"].to_numpy()), "stretch_links": np.bincount(stretch[times > 0], minlength=size),
            "pairs": pairs, "counts": counted["times_sum"].to_numpy(),
        }


@functools.cache
def load_aligner(byte_vocabulary: str, piece_vocabulary: str) -> Aligner:
    """The aligner of two vocabularies, made once by each Python process."""
    return Aligner(byte_vocabulary, piece_vocabulary)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``CHUNK_BYTES`` of text, or one longer text."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(total, (total[row - 1] if row else 0) + CHUNK_BYTES, side="right")))
        yield row, to
        row = to


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level (a) and a piece vocabulary (b) cover each text of ``docs``.

    Columns: ``id``; n_a and n_b, the tokens; n_groups, the shortest runs of
    tokens of both sides that cover the same bytes; n_links, the pairs of
    tokens that overlap; n_best, the links to the partner that the b token has
    most often in all texts, ties included; count_sum, the sum over links of how
    often their pair of ids is linked in all texts; groups_sha256, the digest
    of the groups written as ``a1,a2|b1;a3|b2,b3``, or an empty text.
    """
    schema = RESULT
    names = [f.split()[0] for f in CHUNK.split(", ")]
    types = {"binary": pa.binary(), "array<long>": pa.int64(), "array<int>": pa.int32(), "array<string>": pa.string()}
    kinds = {f.split()[0]: types[f.split()[1]] for f in CHUNK.split(", ")[1:]}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = load_aligner(byte_vocabulary, piece_vocabulary), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in _chunks(batch.column(1)):
                columns = aligner.align(*(c.slice(start, end - start) for c in batch.columns))
                row = [pa.array([_packed(columns[name])]) if kinds[name] == pa.binary() else pa.ListArray.from_arrays(pa.array([0, len(columns[name])], pa.int32()), pa.array(columns[name], kinds[name]))
                       for name in names[1:]]
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *row], names=names)
                number += 1
                pa.default_memory_pool().release_unused()

    chunks = materialize(docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(align, CHUNK), "aligned-chunks")
    counted = chunks.select(F.col("chunk").alias("of"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "x")).select("of", "at", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("n"))
    totals = counted.groupBy("pair").agg(F.sum("n").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(_SHIFT - 1))))  # at most one row for each a token
    marked = counted.drop("n").join(totals.withColumn("best", F.col("total") == most), "pair").select("of", "at", "total", "best")

    def finish(chunk: pa.Table, pairs: pa.Table) -> pa.Table:
        def column(name: str) -> np.ndarray:
            return pc.list_flatten(chunk[name]).to_numpy()

        pairs = pairs.sort_by("at")
        stretch_offsets, text_offsets = _offsets(column("stretch_links")), _offsets(column("n_stretches"))
        links, stretches = _unpacked(chunk["links"][0], stretch_offsets[-1]), _unpacked(chunk["stretches"][0], text_offsets[-1])
        sums = [_sums(_sums(pairs[x].to_numpy().astype(np.int64)[links], stretch_offsets)[stretches], text_offsets) for x in ("best", "total")]
        kept = [pc.list_flatten(chunk[name]) for name in names[1:6]]
        return pa.table([*kept, pa.array(sums[0]), pa.array(sums[1]), pc.list_flatten(chunk["groups_sha256"])],
                        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    per_text = chunks.drop("pairs", "counts")
    return per_text.groupBy("chunk").cogroup(marked.groupBy("of")).applyInArrow(finish, schema).withColumnRenamed("doc_id", id)
