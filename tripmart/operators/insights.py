"""Analyses of silver beyond the five gold tables.

Each groups silver by a small set of keys with the exact gold measures.
Lookups against the zone table happen after the trips are aggregated, so
the join sees at most one row per zone and month instead of every trip, and
a hot pickup zone never concentrates trips in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.config import MONTH
from tripmart.functions.exact import exact, exact_sum, round2, value_count
from tripmart.operators.marts import count, finish, grouped_measures, mean, merged_partials, partials, total
from tripmart.sources.raw import source_name


def speed_by_time_of_day(silver: DataFrame) -> DataFrame:
    """Trips, mean speed and mean duration for each part of the day."""
    return grouped_measures(
        silver,
        ["time_of_day"],
        [count(), mean("avg_speed_mph", "speed_mph"), mean("avg_duration_min", "trip_duration_min")],
        order=[F.col("time_of_day")],
    )


def zone_pair_flows(silver: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, revenue and mean duration per zone pair."""
    return grouped_measures(
        silver,
        ["PULocationID", "DOLocationID"],
        [count(), total("total_revenue", "fare_amount"), mean("avg_duration_min", "trip_duration_min")],
        order=[F.col("PULocationID"), F.col("DOLocationID")],
    )


def weekday_hour_matrix(silver: DataFrame) -> DataFrame:
    """Trips and mean fare for each day of week and pickup hour."""
    return grouped_measures(
        silver,
        ["pickup_dayofweek", "pickup_hour"],
        [count(), mean("avg_fare", "fare_amount")],
        order=[F.col("pickup_dayofweek"), F.col("pickup_hour")],
    )


def borough_metrics(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough (trimmed name, null if unknown) and month.

    Trips are first reduced to one row per (zone, month); only that bounded
    table meets the zone lookup.
    """
    per_zone = silver.groupBy("PULocationID", MONTH).agg(
        F.count(F.lit(1)).alias("_rows"),
        exact_sum("fare_amount").alias("_fare"),
        value_count("fare_amount").alias("_n_fare"),
    )
    # Leading and trailing white space of any kind is removed; case and accents stay.
    borough = F.regexp_replace(F.col("Borough"), r"^\s+|\s+$", "")
    lookup = zones.select(F.col("LocationID").alias("PULocationID"), borough.alias("borough"))
    joined = per_zone.join(lookup, "PULocationID", "left")
    return (
        joined.groupBy("borough", MONTH)
        .agg(F.sum("_rows").alias("_rows"), F.sum("_fare").alias("_fare"), F.sum("_n_fare").alias("_n_fare"))
        .select(
            "borough",
            MONTH,
            F.col("_rows").cast("bigint").alias("total_trips"),
            F.when(F.col("_n_fare") > 0, round2("_fare")).alias("total_revenue"),
        )
        .orderBy(F.col("borough").asc_nulls_last(), MONTH)
    )


def name_zones(top: DataFrame, zones: DataFrame) -> DataFrame:
    """Top zones with their borough and zone names exactly as stored, in the same order."""
    lookup = zones.select(F.col("LocationID").alias("PULocationID"), "Borough", "Zone")
    return (
        top.join(lookup, "PULocationID", "left")
        .select("PULocationID", "Borough", "Zone", "total_revenue")
        .orderBy(F.col("total_revenue").desc(), F.col("PULocationID").asc())
    )


# Amount columns that make up a trip's total_amount.
TOTAL_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
)


def fare_component_audit(bronze: DataFrame) -> DataFrame:
    """Per source file and month: rows whose total differs from the sum of its parts.

    Parts that are null count as zero; a row without a total is counted
    apart.  The gap is exact decimal arithmetic, and a row is off when the
    gap is at least one cent either way.
    """
    parts = None
    for c in TOTAL_COMPONENTS:
        term = F.coalesce(exact(c), F.lit(0).cast("decimal(24,6)"))
        parts = term if parts is None else parts + term
    gap = exact("total_amount") - parts
    off = F.abs(gap) >= F.lit(0.01).cast("decimal(24,6)")
    return (
        bronze.groupBy(source_name("source_file").alias("source_name"), MONTH)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.coalesce(off, F.lit(False))).alias("n_mismatched"),
            F.count_if(exact("total_amount").isNull()).alias("n_without_total"),
            F.sum(F.when(off, gap)).alias("_gap"),
        )
        .select(
            "source_name",
            MONTH,
            "n_rows",
            "n_mismatched",
            "n_without_total",
            round2(F.coalesce(F.col("_gap"), F.lit(0))).alias("total_gap"),
        )
        .orderBy("source_name", F.col(MONTH).asc_nulls_last())
    )


def airport_trip_metrics(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips to and from airport zones per month: counts, revenue and mean fare, distance, duration.

    Airport zones are those whose service zone reads ``Airport`` once trimmed
    and compared without case.  Trips are first reduced to one row per
    (month, pickup zone, dropoff zone); a trip between two airports counts in
    both directions.
    """
    measures = [
        count(),
        total("total_revenue", "fare_amount"),
        mean("avg_fare", "fare_amount"),
        mean("avg_distance", "trip_distance"),
        mean("avg_duration_min", "trip_duration_min"),
    ]
    pairs = silver.groupBy(MONTH, "PULocationID", "DOLocationID").agg(*partials(measures))
    service = F.lower(F.regexp_replace(F.col("service_zone"), r"^\s+|\s+$", ""))
    airports = zones.where(service == "airport").select(
        F.col("LocationID").alias("_zone"), F.lit(True).alias("_airport")
    )
    from_airport = airports.withColumnsRenamed({"_zone": "PULocationID", "_airport": "_from"})
    to_airport = airports.withColumnsRenamed({"_zone": "DOLocationID", "_airport": "_to"})
    flagged = pairs.join(from_airport, "PULocationID", "left").join(to_airport, "DOLocationID", "left")
    directions = F.filter(
        F.array(
            F.when(F.col("_from"), F.lit("pickup")),
            F.when(F.col("_to"), F.lit("dropoff")),
        ),
        lambda d: d.isNotNull(),
    )
    return (
        flagged.withColumn("direction", F.explode(directions))
        .groupBy(MONTH, "direction")
        .agg(*merged_partials(measures))
        .select(MONTH, "direction", *[finish(m) for m in measures])
        .orderBy(MONTH, "direction")
    )
