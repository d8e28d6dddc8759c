"""Turns a folder of documents into packed training sequences.

Each stage takes what the one before it kept, as a DataFrame read back from
Parquet, and returns the documents that it keeps (with the columns of
``documents``); the last one returns the packed sequences' pieces.  ``run``
applies all stages to the folder's ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.line_quality import score_quality
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.packing import pack_documents
from tripmart.llm.repeats import remove_repeats
from tripmart.llm.toxicity import score_toxicity
from tripmart.sources.workspace import new_workspace

#: Documents with a toxicity from here on go, and so do those with a quality below this.
TOXIC, GOOD = 0.5, 0.5


def _carried(docs: DataFrame) -> DataFrame:
    """doc_id, text and, out of the operators' way, all other columns as one."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("carried"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select([F.col("text") if c == "text" else F.col(f"carried.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the folder's labels don't teach to be toxic."""
    scored = score_toxicity(_carried(docs), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.where(F.col("score") < TOXIC).transform(_restored, docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that mostly consist of good lines."""
    scored = score_quality(_carried(docs), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.where(F.col("score") >= GOOD).transform(_restored, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its word runs; repeated rows stay once."""
    gone = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has too; documents of which nothing is left go."""
    cut = remove_repeats(_carried(docs))
    left = _restored(cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of up to 1024 tokens."""
    return pack_documents(docs, Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over ``documents`` and return the pieces of the packed sequences.

    What each stage keeps is written below the session's shared checkpoint folder.
    """
    docs, place = spark.read.parquet(f"{folder}/documents.parquet"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
