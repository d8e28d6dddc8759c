"""Runs of the operators over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.byte_tokens import decode_bytes, encode_bytes
from tripmart.llm.fill_in_middle import cut_documents, digest_documents, in_output_order, restore_documents
from tripmart.llm.language_model import score_documents
from tripmart.llm.line_quality import score_quality
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.packing import pack_documents
from tripmart.llm.posting_lists import nearest_vectors
from tripmart.llm.repeats import remove_repeats
from tripmart.llm.source_words import compare_sources
from tripmart.llm.token_counts import count_tokens
from tripmart.llm.toxicity import score_toxicity
from tripmart.llm.vector_links import linked_vectors
from tripmart.llm.word_table import decode_documents, encode_documents

#: Most tokens that a model's context takes.
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> Path:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of up to 1024 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json").read_text())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one context."""
    counts = count_tokens(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model").read_bytes())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    vocabulary = _vocabulary("word_bpe_49k.json").read_text()
    decoded = decode_documents(encode_documents(_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), size=5, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one's passage of 50 words, and a digest of the others."""
    left = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a word-pair model of six in seven of them."""
    documents = _table(spark, folder, "documents")
    held_out = _held_out(7, 2)
    scored = score_documents(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of 0.93 or more."""
    return linked_vectors(_table(spark, folder, "embeddings"), least=0.93)


def _decided(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model of two in three of the labelled ones."""
    documents, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _held_out(3, 1)
    return _decided(score_quality(documents, _table(spark, folder, "labels").where(~held_out)), held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model of four in five of the labelled ones."""
    documents, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _held_out(5, 0)
    return _decided(score_toxicity(documents, _table(spark, folder, "labels").where(~held_out)), held_out)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that stand out in each."""
    return compare_sources(_table(spark, folder, "documents"), least_documents=30, most_terms=50)


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fill-in-the-middle output and the text restored from it, as digests."""
    output = in_output_order(cut_documents(_table(spark, folder, "documents"), seed=42, rate=50, suffix_first=80))
    return digest_documents(restore_documents(output)).withColumnRenamed("sha256", "restored_sha256")


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into byte-level tokens and decoded again, as counts and digests."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken").read_bytes()
    decoded = decode_bytes(encode_bytes(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.call_function("div", F.octet_length("ids"), F.lit(4)).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
