"""The corpus jobs with their production parameters, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaultforge.llm import (
    embedding_copies,
    merge_dropout,
    ngram_join,
    packing,
    piece_counts,
    rank_bpe,
    repetition,
    rule_quality,
    source_divergence,
    token_files,
    toxicity,
)


def tokenizer_file(name: str) -> str:
    """A public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return token_files.token_file_digests(spark, folder, tokenizer_file("byte_bpe_50k.json"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    return packing.packed_documents(spark, folder, tokenizer_file("word_bpe_49k.json"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return ngram_join.documents_near_duplicates(spark, folder)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.documents_toxicity(spark, folder)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return rule_quality.documents_quality(spark, folder)


def repetition_job(spark: SparkSession, folder: str) -> DataFrame:
    return repetition.documents_repetition(spark, folder)


def piece_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return piece_counts.documents_piece_counts(spark, folder, tokenizer_file("piece_bpe_32k.model"))


def merge_dropout_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_dropout.documents_pieces(spark, folder, tokenizer_file("piece_bpe_32k.model"))


def embedding_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    return embedding_copies.all_embedding_copies(spark, folder)


def rank_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    return rank_bpe.documents_ranks(spark, folder, tokenizer_file("byte_bpe_50k.tiktoken"))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    return source_divergence.documents_source_divergence(spark, folder)
