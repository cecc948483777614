"""Prepare a corpus for training: drop poor documents and copies, mask secrets, pack what is left.

Each stage takes the documents that the stage before it kept and returns
documents; the last returns token pieces with their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdesk.llm.exact_copies import keep_first_copies
from claimdesk.llm.packing import default_ranks_file, pack_documents
from claimdesk.llm.quality_rules import keep_good_documents
from claimdesk.llm.secret_tagger import mask_secrets, train_tagger
from claimdesk.llm.similar_texts import keep_one_of_similar
from claimdesk.llm.stored import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base test and the rules learned from the labels."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of documents with equal texts."""
    return keep_first_copies(docs)


def similarity_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_similar(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return mask_secrets(docs, train_tagger(docs))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a sequence."""
    return pack_documents(docs, default_ranks_file())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("similarity join", similarity_join),
    ("secret scan", secret_scan),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
