"""The whole chain of stages over a folder of documents made up for the test."""

import random

import corpus_pipeline
from bloomstar.llm.personal_data import mask_personal_data
from tests.llm.test_operators import prose


def test_masking_keeps_columns_of_any_name(spark):
    # The address is made up.
    row = ("write to ann@example.org now", "a", "b", 7, "c")
    docs = spark.createDataFrame([row], "text string, spans string, value_email string, row int, base_spans string")
    assert [tuple(r) for r in mask_personal_data(docs).collect()] == [("write to <EMAIL> now", *row[1:])]


def test_pipeline_drops_copies_leaks_and_junk(spark, scratch_dir):
    pick = random.Random(3)
    texts = {i: prose(5000 + i, 60 + i % 40) for i in range(160)}
    texts |= {200 + i: texts[i] for i in range(5)}
    texts |= {300 + i: texts[10 + i] + " end" for i in range(5)}
    item = prose(1, 30)
    texts |= {400 + i: f"{prose(7000 + i, 40)} {item} {prose(8000 + i, 40)}" for i in range(5)}
    texts |= {500 + i: " ".join("".join(pick.choice("QXZ#!") for _ in range(5)) for _ in range(60)) for i in range(60)}
    texts[150] += " write to ann@example.org"  # made up
    rows = [(i, t, "en", "junk" if 500 <= i else "web", len(t)) for i, t in texts.items()]
    spark.createDataFrame([*rows, (900, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 500), 0) for i in texts if i % 2 == 0], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir)
    assert got.columns == ["doc_id", "lang", "source", "token_ids"]
    kept = {r.doc_id for r in got.where("doc_id < 900").collect()}
    assert len(kept & set(range(160))) >= 155
    assert not kept & {i for i in texts if 200 <= i < 500}
    assert len(kept & set(range(500, 560))) <= 3
