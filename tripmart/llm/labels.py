"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, text and ``label`` (as int) of up to ``most`` labelled documents, picked by a hash of doc_id.

    Only the picked labels are sent to all tasks, so the texts stay where they
    are.  Null labels and texts are left out, and a doc_id counts once.
    """
    chosen = labels.select("doc_id", F.col(label).cast("int")).dropna().orderBy(F.xxhash64("doc_id"), label).limit(most)
    texts = docs.select("doc_id", F.col("text").cast("string")).where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def release_memory() -> None:
    """Give memory that a finished fit no longer needs back to the system, since Spark's driver runs on for long."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries hold on to it
        trim(0)
