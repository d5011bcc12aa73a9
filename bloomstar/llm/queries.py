"""The operators over a folder of tables: documents, labels, benchmark and embeddings, each a Parquet table.

Vocabularies are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomstar.llm.bpe import token_digests
from bloomstar.llm.decontamination import find_benchmark_items
from bloomstar.llm.domain_scoring import score_documents
from bloomstar.llm.near_duplicates import near_duplicate_groups
from bloomstar.llm.neighbours import nearest_neighbours
from bloomstar.llm.packing import pack_documents
from bloomstar.llm.personal_data import summarize_personal_data
from bloomstar.llm.quality_classifier import classify_quality
from bloomstar.llm.quality_rules import judge_quality
from bloomstar.llm.token_alignment import align_tokens
from bloomstar.llm.token_counts import count_tokens
from bloomstar.llm.whitening import whiten


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id and good: whether a labelled document is of good quality and not toxic."""
    return table(spark, folder, "labels").select("doc_id", F.expr("CAST(quality = 1 AND coalesce(toxic, 0) = 0 AS INT)").alias("good"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    return token_digests(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, and whether it is kept."""
    return classify_quality(table(spark, folder, "documents"), good_documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, whether it is free of benchmark items, or else which one it contains."""
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has personal data."""
    return summarize_personal_data(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents"), size=3, percent=85)


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like labelled good documents than like the whole corpus."""
    return score_documents(table(spark, folder, "documents"), good_documents(spark, folder).where("good = 1"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents in rows of 2048."""
    return pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed rules and the vocabulary's verdict on every document."""
    return judge_quality(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings nearest to every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four main directions of all, scaled to variance 1."""
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level vocabulary's tokens line up with those of a piece vocabulary in every document."""
    return align_tokens(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
