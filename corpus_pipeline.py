"""Prepare the documents table for training: filter, deduplicate and pack, one stage after the other.

Each stage reads what the one before it wrote and returns the documents it
keeps; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultforge.context import run_dir
from vaultforge.llm import jobs, ngram_join, packing, rule_quality, toxicity


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return rule_quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return toxicity.civil_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.one_of_each_group(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_documents(spark, docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality", keep_good), ("toxicity", keep_civil), ("near duplicates", keep_one_copy), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    path = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{place}")
        docs = spark.read.parquet(f"{path}/{place}")
    return docs
