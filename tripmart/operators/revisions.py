"""Comparing deliveries: duplicates, out-of-period rows and revisions.

Rows have no key, so two rows are the same trip only when every raw column
is equal (null equal to null, NaN equal to NaN, which is how Spark groups).
Copies are counted with a grouped aggregate on all columns; partial
aggregation collapses a heavily repeated row inside each task before the
shuffle, so a row delivered millions of times costs one shuffled record per
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.config import MONTH, PICKUP
from tripmart.functions.exact import exact, round2
from tripmart.functions.features import month_key


def duplicate_rows(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies."""
    cols = list(columns or raw.columns)
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def delivered_month(source: str = "source_name"):
    """``yyyy-MM`` named by a delivery's ``_YYYY_MM`` part."""
    c = F.col(source)
    y = F.regexp_extract(c, r"(\d{4})_(\d{2})", 1)
    m = F.regexp_extract(c, r"(\d{4})_(\d{2})", 2)
    return F.when(y != "", F.concat(y, F.lit("-"), m))


def out_of_period(raw_with_source: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from the month their delivery is for (or is null)."""
    df = raw_with_source.select("source_name", month_key(PICKUP).alias(MONTH), delivered_month().alias("_for"))
    return (
        df.where(F.col(MONTH).isNull() | (F.col(MONTH) != F.col("_for")))
        .groupBy("source_name", MONTH)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("source_name", F.col(MONTH).asc_nulls_last())
    )


def revision_diff(original: DataFrame, revised: DataFrame) -> DataFrame:
    """Per pickup date: rows in each version, rows removed and added, and the fare change.

    Both versions must share one schema.  Rows are compared as multisets on
    all columns in one grouped aggregate over the union of the two versions;
    each distinct row then adds its surplus copies, and their fares, to its date.
    """
    cols = original.columns
    tagged = original.withColumn("_v", F.lit(0)).unionByName(revised.select(*cols).withColumn("_v", F.lit(1)))
    per_row = tagged.groupBy(*cols).agg(
        F.count_if(F.col("_v") == 0).alias("_a"),
        F.count_if(F.col("_v") == 1).alias("_b"),
    )
    surplus = F.col("_b") - F.col("_a")
    diff = per_row.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        F.sum("_a").alias("original_rows"),
        F.sum("_b").alias("revised_rows"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("removed_rows"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("added_rows"),
        F.sum(exact("fare_amount") * surplus).alias("_change"),
    )
    return (
        diff.select(
            "pickup_date",
            F.col("original_rows").cast("bigint"),
            F.col("revised_rows").cast("bigint"),
            F.col("removed_rows").cast("bigint"),
            F.col("added_rows").cast("bigint"),
            round2(F.coalesce(F.col("_change"), F.lit(0))).alias("fare_change"),
        )
        .orderBy(F.col("pickup_date").asc_nulls_last())
    )
