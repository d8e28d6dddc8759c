"""Approximate and sampled summaries of silver.

These use Spark's mergeable sketches, which are combined map-side before the
shuffle: a quantile summary for fares and HyperLogLog++ for distinct zone
pairs.  Heavy hitters are found with an exact partial-aggregated count,
since zone IDs form a bounded key set; the total is the sum of those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.config import MONTH
from tripmart.functions.exact import exact_sum

# Rank error of the quantile summary is about 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation requested from HyperLogLog++.
DISTINCT_RSD = 0.01


def fare_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per month."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        silver.groupBy(MONTH)
        .agg(q.alias("_q"))
        .select(MONTH, *[F.col("_q")[i].alias(n) for i, n in enumerate(("fare_p50", "fare_p90", "fare_p99"))])
        .orderBy(MONTH)
    )


def distinct_zone_pairs(silver: DataFrame) -> DataFrame:
    """Estimated number of distinct (pickup zone, dropoff zone) pairs per month."""
    pair = F.struct("PULocationID", "DOLocationID")
    return (
        silver.groupBy(MONTH)
        .agg(F.approx_count_distinct(pair, DISTINCT_RSD).alias("n_pairs"))
        .orderBy(MONTH)
    )


def heavy_hitter_zones(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of all trips, with their trip counts."""
    total = F.sum("est_trips").over(Window.partitionBy())  # over one row per zone
    return (
        silver.groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("est_trips"))
        .withColumn("total", total)
        .where(F.col("est_trips") >= F.col("total") * F.lit(share))
        .drop("total")
        .orderBy(F.col("est_trips").desc(), "PULocationID")
    )


def sampled_kpis(silver: DataFrame, rate: float = 0.1, seed: int = 17) -> DataFrame:
    """Total trips and revenue estimated from a Bernoulli sample of silver rows."""
    sample = silver.sample(withReplacement=False, fraction=rate, seed=seed)
    return sample.agg(
        F.round(F.count(F.lit(1)) / F.lit(rate)).cast("bigint").alias("est_total_trips"),
        (F.coalesce(exact_sum("fare_amount"), F.lit(0)).cast("double") / F.lit(rate)).alias("est_total_revenue"),
    )
