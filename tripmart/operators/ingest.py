"""Bronze stamping: lineage columns and the month key.

Bronze keeps every raw row as delivered and appends three columns: the load
time of the run, the URI of the file the row came from, and the pickup month
used as the partition key.  Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.config import MONTH, PICKUP
from tripmart.functions.features import month_key
from tripmart.sources.raw import source_name

LINEAGE = ("ingested_at", "source_file")


def file_uri(df: DataFrame) -> Column:
    """URI of the file each row was read from (the scan's hidden file metadata)."""
    return df["_metadata.file_path"]


def delivery_uri(df: DataFrame) -> Column:
    """URI of the delivery each row was read from: the file, or the ``.parquet`` folder that its part files are in."""
    return F.regexp_replace(file_uri(df), r"\.parquet/.*$", ".parquet")


def stamp(df: DataFrame, source_file: Column | None = None, loaded_at: Column | None = None) -> DataFrame:
    """Append ``ingested_at``, ``source_file`` and ``pickup_month`` to raw rows.

    ``df`` must be a file scan (or a column-wise transform of one) unless
    ``source_file`` is given.  ``ingested_at`` defaults to the time of the
    query, one value for every row it writes.
    """
    src = source_file if source_file is not None else file_uri(df)
    at = loaded_at if loaded_at is not None else F.current_timestamp()
    return df.select(
        *[F.col(f"`{c}`") for c in df.columns if c not in (*LINEAGE, MONTH)],
        at.alias("ingested_at"),
        src.alias("source_file"),
        month_key(PICKUP).alias(MONTH),
    )


def ingest_summary(bronze: DataFrame) -> DataFrame:
    """Per source file: rows stamped, distinct load times, rows missing a stamp."""
    return (
        bronze.groupBy(source_name("source_file").alias("source_name"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("ingested_at").alias("n_load_times"),
            F.count_if(F.col("ingested_at").isNull() | F.col("source_file").isNull()).alias("null_stamps"),
        )
        .orderBy("source_name")
    )
