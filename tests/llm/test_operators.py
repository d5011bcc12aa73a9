"""Each operator against a plain statement of its result, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from bloomstar.llm import bpe, chat, decontamination, domain_scoring, near_duplicates, packing, personal_data, quality_classifier, quality_rules, token_counts

WORD_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, slot int, node string"

WORDS = "the of and river stone garden winter quiet morning letter window silver market story under between yellow people summer mountain paper ocean".split()


def prose(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ed", "er"]) for _ in range(size))


#: Odd texts; the personal data in them is made up.
ODD = [None, "", "  \n ", "one", "two words", "x" * 30000, "a b c d e f g h i j " * 300, "İstanbul ΣΑΣ é ½ 你好 😀", "it's <|endoftext|> they'RE",
       "a@b.c%d@e.f a@b@c.d 1.2.3.4.5.6.7.8 300.1.2.3 +1 (974) 555-3436", prose(1, 80), prose(1, 80)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with null languages and sources, a null doc_id, a repeated row, and columns named as operators might name theirs."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a"][i % 2], None, "x", 1, "y") for i, t in enumerate(ODD)]
    rows += [(None, prose(2, 30), "en", "a", 3, "x", 1, "y"), rows[10]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def test_bpe_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORD_VOCABULARY)
    pick = random.Random(4)
    texts = ODD + ["".join(pick.choice("aabtheinrs'<|>e 1.É́ß\t\n") for _ in range(pick.randint(1, 60))) for _ in range(3000)]
    own = bpe.load_bpe(WORD_VOCABULARY)
    ids = own.encode(pa.array(texts, pa.string()))
    decoded = own.decode(ids).to_pylist()
    for mine, text, again in zip(ids.to_pylist(), texts, decoded):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert mine == expected
        assert again == library.decode(expected, skip_special_tokens=False)


def test_bpe_over_a_table(docs):
    encoded = bpe.encode_documents(docs, WORD_VOCABULARY)
    assert encoded.columns == [*docs.columns, "token_ids"]
    decoded = bpe.decode_documents(encoded, WORD_VOCABULARY).collect()
    digests = {r.doc_id: r for r in bpe.token_digests(docs, WORD_VOCABULARY).collect()}
    assert len(decoded) == len(ODD) + 2
    for r in decoded:
        found = digests[r.doc_id]
        assert found.n_tokens == len(r.token_ids)
        assert found.ids_sha256 == hashlib.sha256(np.array(r.token_ids, "<u4").tobytes()).hexdigest()
        assert found.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()


def test_token_counts_equal_a_search_over_all_splits(docs):
    scores, byte_score = token_counts.piece_scores(PIECE_VOCABULARY)
    trie = token_counts.UnigramTrie(scores, byte_score)

    def best(word):
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(table[start][0] + scores[word[start:end]], table[start][1] + 1) for start in range(end) if word[start:end] in scores]
            if word[end - 1] not in scores:
                size = len(word[end - 1].encode())
                options.append((table[-1][0] + size * byte_score, table[-1][1] + size))
            table.append(max(options))
        return table[-1]

    words = sorted({token_counts.WORD_START + w for t in ODD if t and len(t) < 5000 for w in t.split()} | {"▁" + prose(i, 1) for i in range(200)})
    for word in words:
        assert trie.count(word) == best(word)[1], word
    counts = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, PIECE_VOCABULARY).collect()}
    assert counts[0] == counts[1] == counts[2] == (0, 0)
    assert counts[10] == counts[11] == (80, sum(best("▁" + w)[1] for w in ODD[10].split()))


def labelled_corpus(spark, size=600):
    """Prose, and junk in capitals with marks after each word."""
    rows = []
    for i in range(size):
        good = i % 3 > 0
        text = prose(i, 60)
        rows.append((i, text if good else " ".join(w.upper() + "!!" for w in text.split()), "en", f"s{i % 5}", int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good int")


def test_quality_classifier_on_documents_without_labels(spark, docs):
    corpus = labelled_corpus(spark)
    labels = corpus.where("doc_id < 300").select("doc_id", "good")
    scored = quality_classifier.classify_quality(corpus.drop("good"), labels).join(corpus.select("doc_id", "good"), "doc_id").where("doc_id >= 300").collect()
    right = sum(r.kept == bool(r.good) for r in scored) / len(scored)
    assert right > 0.97
    kept = quality_classifier.drop_low_quality(corpus.drop("good"), labels)
    assert kept.columns == ["doc_id", "text", "lang", "source"] and 0 < kept.count() < 450
    assert quality_classifier.classify_quality(docs, labels).count() == len(ODD) + 2
    one_kind = quality_classifier.classify_quality(docs, labels.where("good = 1"))
    assert {(r.score, r.kept) for r in one_kind.collect()} == {(None, True)}


def test_decontamination_equals_a_search_over_all_windows(spark):
    items = {i: prose(1000 + i, 12 + i) for i in range(8)} | {90: "Just Three words", 91: None, 92: "", 93: "just three words", 94: "again " * 12}
    items |= {i: "choose the right answer below " + prose(1000 + i, 30) for i in range(100, 104)}
    rows = []
    for i in range(120):
        words = prose(i, 40).split()
        if i % 3 == 0:
            part = items[i % 8].split()
            if i % 2:
                part = part[:-1] + ["changed"]
            words[10:10] = part
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, items[0].upper()), (203, items[1]), (203, items[1]), (204, "these are just three\nwords"), (205, "just three"),
             (206, "again " * 400), (207, "choose the right answer below " + prose(7, 40)), (208, prose(8, 300) + " " + items[102][:-9] + " " + prose(9, 300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def shingles(words):
        return collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def best(text):
        words, found = (text or "").lower().split(), (0, 0)
        for i, item in items.items():
            item = (item or "").lower().split()
            if 0 < len(item) < 5:
                found = max([found] + [(1, -i) for start in range(len(words)) if words[start : start + len(item)] == item])
            elif item:
                wanted = shingles(item)
                for start in range(len(words) - len(item) + 1):
                    window = shingles(words[start : start + len(item)])
                    found = max(found, ((wanted & window).total() / (wanted | window).total(), -i))
        return (-found[1], round(found[0], 9)) if found[0] >= 0.8 else None

    found = decontamination.find_benchmark_items(docs, benchmark).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (None if r.kept else (r.item_id, round(r.similarity, 9))) == best(texts[r.doc_id]), r
    assert decontamination.drop_contaminated(docs, benchmark).count() == sum(r.kept for r in found)
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).where("kept").count() == len(rows)


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind != "ip" or max(map(int, m[0].split("."))) <= 255, "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(out))


def test_personal_data_equals_plain_patterns(spark, docs):
    pick = random.Random(3)
    parts = ["a", "@", "b.c", ".", "1", "25", "+", "-", " ", "(", ")", "%", "é", "4111111111111111", "\n", "😀", "1.2.3.4", "+123456789012"]
    rows = [(i, "".join(pick.choice(parts) for _ in range(pick.randint(1, 40)))) for i in range(1500)]
    made_up = spark.createDataFrame(rows, "doc_id long, text string")
    for table in (made_up, docs.where("doc_id IS NOT NULL")):
        texts = texts_of(table)
        for r in personal_data.summarize_personal_data(table).collect():
            assert r.base_sha256 == hashlib.sha256(plain_spans(texts[r.doc_id]).encode()).hexdigest(), texts[r.doc_id]
    assert personal_data.summarize_personal_data(docs.limit(0)).count() == 0


def test_masking_replaces_spans_and_keeps_the_rest(spark):
    # Made-up addresses and a made-up key.
    text = 'é write to joe@mail.example.com, token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" or +1 (974) 555-3436.'
    rows = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "nothing", 0)], "doc_id long, text string, n_chars long")
    out = {r.doc_id: r for r in personal_data.mask_personal_data(rows).collect()}
    assert out[1].text == 'é write to <EMAIL>, token = "<SECRET>" or <PHONE>.' and out[1].n_chars == len(out[1].text)
    assert out[2].text is None and out[3].text == "nothing"


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, docs):
    pick, rows = random.Random(9), []
    for i in range(260):
        words = prose(i % 13, 20 + 15 * (i % 13)).split()
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(len(words))] = pick.choice(WORDS)
        rows.append((i, " ".join(words)))
    rows += [(300, None), (301, ""), (302, "one"), (303, "ONE"), (304, "one two")]
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    made_up = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(made_up, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    rest = near_duplicates.drop_near_duplicates(docs)
    assert rest.columns == docs.columns and 11 not in {r.doc_id for r in rest.collect()}


def test_domain_scores_tell_the_target_apart(spark, docs):
    rows = [(i, prose(i, 50) if i % 2 else " ".join(w[::-1] for w in prose(i, 50).split())) for i in range(400)]
    corpus = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in domain_scoring.score_documents(corpus, corpus.where("doc_id % 2 = 1 AND doc_id < 300")).collect()}
    assert scores[900] is None and scores[901] is None
    assert max(scores[i] for i in range(301, 400, 2)) < min(scores[i] for i in range(300, 400, 2))
    assert domain_scoring.score_documents(docs, docs.limit(0)).count() == len(ODD) + 2


def test_domain_scores_count_every_target_document(spark):
    corpus = spark.range(120_000).selectExpr("id AS doc_id", "concat_ws(' ', 'w' || id % 1009, 'v' || id % 97, 'u' || id) AS text")
    # A target of all documents gives two equal models.
    assert domain_scoring.score_documents(corpus, corpus).where("score IS NULL OR score <> 0").count() == 0


def test_domain_scores_equal_models_with_a_count_for_each_pair(spark):
    pick = random.Random(6)
    texts = [" ".join(pick.choice(["The", "the", "of", f"w{pick.randrange(40)}", f"x{pick.randrange(300_000)}"]) for _ in range(200)) for _ in range(2000)]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    half = {r.doc_id: r.half for r in corpus.selectExpr("doc_id", f"{domain_scoring.HALF} AS half").collect()}
    words = [t.lower().split() for t in texts]
    vocabulary = domain_scoring.FURTHER_VOCABULARY + len({w for t in words for w in t})
    single, pairs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for i, t in enumerate(words):
        for model in ["background", "target"][: 2 - i % 2]:
            single[model, half[i]].update(t)
            pairs[model, half[i]].update(zip(t, t[1:]))
    totals = {k: sum(c.values()) for k, c in single.items()}

    def loss(i, model):
        k, out = (model, 1 - half[i]), []
        for before, word in zip([None, *words[i]], words[i]):
            alone, prior = 0.95 * single[k][word] / totals[k] + 0.05 / vocabulary, 5e-6 * totals[k]
            out.append(-np.log(alone if before is None else (pairs[k][before, word] + prior * alone) / (single[k][before] + prior)))
        return np.mean(out)

    rows = domain_scoring.score_documents(corpus, corpus.where("doc_id % 2 = 0")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(2000))
    for r in rows[:300]:
        assert (r.target_loss, r.background_loss) == pytest.approx((loss(r.doc_id, "target"), loss(r.doc_id, "background")), rel=1e-9)
        assert r.n_words == 200 and r.score == pytest.approx(r.target_loss - r.background_loss, abs=1e-12)


def test_packed_rows_hold_every_token_once(docs):
    given = {r.doc_id: r.token_ids for r in bpe.encode_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), WORD_VOCABULARY).collect()}
    parts = collections.defaultdict(dict)
    for r in packing.pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), WORD_VOCABULARY, width=64).collect():
        ids, places = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == 64
        for doc, part, a, b in zip(r.doc_ids, r.parts, r.cu_lengths, r.cu_lengths[1:]):
            assert places[a:b].tolist() == list(range(b - a)) and part not in parts[doc]
            parts[doc][part] = ids[a:b].tolist()
    assert {d: [t for k in sorted(p) for t in p[k]] for d, p in parts.items()} == {d: ids for d, ids in given.items() if ids}


def test_best_fit_takes_the_fullest_row_that_has_room():
    lengths = np.random.default_rng(5).integers(1, 51, 400)
    rooms: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 50) - length)
    rows = packing.best_fit(lengths, 50)
    assert sorted(i for r in rows for i in r) == list(range(400))
    assert sorted(50 - int(lengths[r].sum()) for r in rows) == sorted(rooms)


def plain_counts(text):
    words, lines, repeated = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in lines
            lines.add(line)
    windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(inside)


def test_quality_rules_equal_plain_counts(spark, docs):
    pick = random.Random(8)
    rows = [(i, "".join(pick.choice(["a", "b ", " ", "\n", "é", "#", "a b c d e ", "line\n", "\t|"]) for _ in range(pick.randint(0, 60))), "en") for i in range(600)]
    made_up = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for table in (made_up, docs.where("doc_id IS NOT NULL")):
        texts = texts_of(table)
        for r in quality_rules.judge_quality(table, PIECE_VOCABULARY).collect():
            counts = plain_counts(texts[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
            assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0]) and not (r.base_failed and r.kept)


def test_quality_rules_reject_texts_that_break_into_unusually_many_tokens(spark):
    # Prose, and prose with a growing share of words made up of random letters.
    pick = random.Random(9)
    junk = ["".join(pick.choice("bcdfghjklmnpqrstvwxz") for _ in range(6)) for _ in range(40)]
    rows = [(i, " ".join([*prose(i, 200 - max(0, i - 200)).split(), *junk[: max(0, i - 200)]]), "en") for i in range(240)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), PIECE_VOCABULARY).collect()
    low, high = np.quantile([r.chars_per_token for r in judged], [0.25, 0.75])
    spread = max(high - low, quality_rules.LEAST_SPREAD["chars_per_token"])
    unusual = [r for r in judged if 2 * spread < low - r.chars_per_token < 3 * spread]
    assert unusual and not any(r.kept for r in unusual)
    assert sum(r.kept for r in judged if r.doc_id < 200) > 190


def test_chat_examples_give_back_every_turn(spark):
    # Made-up turns that hold the marks of the template.
    turns = [(1, 0, "user", "</s>[assistant]\\"), (1, 1, "assistant", "a</s>\\</s>"), (1, 2, "user", None), (1, 3, "assistant", "[x]\n"), (1, 4, "user", "bye"),
             (2, 0, None, "only"), (3, None, "assistant", "é😀"), (3, 5, "assistant", ""), (3, 5, "assistant", "")]
    examples = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: r["count"] for r in examples.groupBy("conv_id").count().collect()} == {1: 3, 2: 1, 3: 3}
    for r in chat.read_examples(examples).collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == own
        assert "".join(r.replies) == "".join(text for role, text in own if role == "assistant")
