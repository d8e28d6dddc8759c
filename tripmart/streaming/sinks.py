"""An update log for streaming aggregates, and reading its current state.

An aggregating stream in update mode emits, per batch, the groups whose value
changed.  :func:`update_log_writer` writes each batch's rows under its own
``batch_id=N`` folder with an overwrite, so a batch retried after a failure
replaces its own earlier attempt and nothing else.  :func:`current_state`
reads the log and keeps, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def update_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed rows to the log at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def current_state(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Latest row per key across all batches of an update log.

    A grouped ``max_by`` on the batch id, which Spark combines map-side, so a
    key changed in many batches costs one partial row per task rather than a
    window partition holding its whole history.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_latest")
    return log.groupBy(*keys).agg(latest).select([F.col(f"_latest.{c}").alias(c) if c in values else F.col(c) for c in log.columns if c != BATCH])
