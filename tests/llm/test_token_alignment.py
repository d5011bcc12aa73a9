"""Token alignment against a plain statement of its result with the vocabularies' own libraries, on texts made up for the test."""

import collections
import hashlib
import os
import random

import pyarrow as pa
import pytest

from bloomstar.llm import token_alignment
from bloomstar.llm.token_alignment import align_tokens, load_aligner

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [None, "", " ", "  \n ", "one", "a  b", " lead", "trail  ", "x" * 5000, "İstanbul ΣΑΣ é ½ 你好 😀", "it's <|endoftext|> they'RE </s> <s>", "a▁b", "plain text",
       "non  breaking 　 space  x", "tab\t next\r\n {\r\n  }\r", " ", "plain text", "ﬁ ｈ é é", "word " * 3000]


def plain_alignment(texts):
    """Every figure from the byte ranges of the tokens, one text after the other."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    aligner_bytes = [token_alignment.ByteVocabulary(BYTES).bytes, token_alignment.PieceVocabulary(PIECES).bytes]
    found, count = [], collections.Counter()
    for text in texts:
        sides = [a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)] if text else [[], []]
        spelled = [b"".join(table[i] for i in ids) for table, ids in zip(aligner_bytes, sides)]
        if not text or any(s != (" " + text).encode() for s in spelled):
            found.append(([], [], [], []))
            continue
        spans = []
        for table, ids in zip(aligner_bytes, sides):
            end, side = 0, []
            for i in ids:
                side.append((end, end + len(table[i]), i))
                end += len(table[i])
            spans.append(side)
        links, at = [], 0
        for start, end, b in spans[1]:
            while spans[0][at][1] <= start:
                at += 1
            i = at
            while i < len(spans[0]) and spans[0][i][0] < end:
                links.append((spans[0][i][2], b))
                i += 1
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups, before = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for s, e, i in side if before < e <= cut) for side in spans) if len(cuts) < 500 else "")
            before = cut
        count.update(links)
        found.append((*sides, links, groups))
    best = collections.defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(len(a), len(b), len(groups), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
             None if len(groups) >= 500 else hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for a, b, links, groups in found]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    made_up = ["".join(pick.choice(["the ", "in", "ing ", "é", " ", "\n", "1", "23 ", "'s", "ß", " ", "garden", "Über", ".", ", "]) for _ in range(pick.randint(1, 80))) for _ in range(400)]
    return ODD + made_up


def test_alignment_equals_the_plain_statement(spark, texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 20_000)
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], "doc_id long, text string, chunk string, pair int, a string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, BYTES, PIECES).collect()}
    assert len(got) == len(texts)
    for i, expected in enumerate(plain_alignment(texts)):
        assert got[i][:6] == expected[:6], texts[i]
        assert expected[6] is None or got[i][6] == expected[6], texts[i]
    assert align_tokens(docs.limit(0), BYTES, PIECES).count() == 0


def test_texts_of_no_words():
    columns = load_aligner(BYTES, PIECES).align(pa.array([1, 2]), pa.array(["", None], pa.string()))
    assert columns["n_a"].tolist() == [0, 0] and columns["groups_sha256"] == ["", ""] and not len(columns["pairs"])
