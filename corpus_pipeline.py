"""Documents made ready for training: good ones only, no copies, no benchmark items, no personal data, as token ids.

Each stage takes (spark, docs, folder) and gets what the stage before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bloomstar.llm.bpe import encode_documents
from bloomstar.llm.decontamination import drop_contaminated
from bloomstar.llm.near_duplicates import drop_near_duplicates
from bloomstar.llm.personal_data import mask_personal_data
from bloomstar.llm.quality_classifier import drop_low_quality
from bloomstar.llm.queries import good_documents, table, vocabulary
from bloomstar.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, good_documents(spark, folder))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked."""
    return mask_personal_data(docs)


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, lang, source and token_ids of every document."""
    return encode_documents(docs, vocabulary("word_bpe_49k.json")).select("doc_id", "lang", "source", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", hide_personal_data),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is written to the shared checkpoint folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
