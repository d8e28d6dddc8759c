"""Reviews of the trips in a folder of deliveries, each a function of (spark, folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import reviews
from tripmart.plans.folder import ORIGINAL_FEBRUARY, REVISED_FEBRUARY, Folder, raw, selected, silver, table_path, zones
from tripmart.sources.raw import RAW_SCHEMA, read_deliveries
from tripmart.sources.workspace import new_workspace

#: The period that the default deliveries are for.
PERIOD = dt.date(2024, 1, 1), dt.date(2024, 3, 1)


def route_fare_outliers(spark: SparkSession, folder: Folder, factor: float = 3) -> DataFrame:
    """Trips that cost more than ``factor`` times their route's median fare."""
    return reviews.route_fare_outliers(silver(spark, folder, lineage=False), factor)


def fare_corrections(spark: SparkSession, folder: Folder, path: str | None = None) -> DataFrame:
    """Trips whose fare the revised February delivery corrected.

    They are stored below ``path`` (a new work folder by default) as
    ``corrections``; trips that can't be paired go to ``ambiguous`` there.
    """
    path = path or new_workspace(spark, "fare-corrections")
    versions = [read_deliveries(spark, [table_path(folder, name)]) for name in (ORIGINAL_FEBRUARY, REVISED_FEBRUARY)]
    compared = reviews.compare_fares(*versions).where("old_fare <> new_fare or old_fare < old_highest or new_fare < new_highest")
    compared.write.mode("overwrite").parquet(f"{path}/compared")
    compared = spark.read.parquet(f"{path}/compared")
    reviews.ambiguous_fares(compared).write.mode("overwrite").parquet(f"{path}/ambiguous")
    reviews.fare_corrections(compared).write.mode("overwrite").parquet(f"{path}/corrections")
    return spark.read.parquet(f"{path}/corrections")


def airport_flat_fare_check(spark: SparkSession, folder: Folder) -> DataFrame:
    """Flat-rate airport trips with another fare than the month's usual one, from January and the revised February."""
    trips = read_deliveries(spark, [table_path(folder, name) for name in ("yellow_2024_01", REVISED_FEBRUARY)])
    return reviews.airport_flat_fares(trips, zones(spark, folder), selected(folder).rules.months)


def active_trips_peak(spark: SparkSession, folder: Folder) -> DataFrame:
    """Each date's largest number of trips under way at once."""
    return reviews.active_trips_peak(silver(spark, folder, lineage=False))


def zone_hour_balance(spark: SparkSession, folder: Folder) -> DataFrame:
    """Trips ending minus trips starting, per zone and hour of day."""
    return reviews.zone_hour_balance(silver(spark, folder, lineage=False))


def missing_hours(spark: SparkSession, folder: Folder) -> DataFrame:
    """Stretches of January and February 2024 for which a vendor delivered no trips."""
    return reviews.missing_hours(raw(spark, folder), *PERIOD)


def private_trip_release(spark: SparkSession, folder: Folder, least: int = 10) -> DataFrame:
    """Trip figures that each rest on at least ``least`` trips, as fine in place and time as that allows."""
    return reviews.private_trip_release(silver(spark, folder, lineage=False), zones(spark, folder), RAW_SCHEMA.names, least)


def fare_per_mile_by_borough(spark: SparkSession, folder: Folder) -> DataFrame:
    """Mean fare per mile and per minute by pickup borough and month."""
    return reviews.fare_rates_by_borough(silver(spark, folder, lineage=False), zones(spark, folder))


def ride_sharing_potential(spark: SparkSession, folder: Folder, wait: int = 5, seats: int = 6) -> DataFrame:
    """Per day, the rides and miles saved if trips on a route within ``wait`` minutes shared a taxi."""
    return reviews.shared_rides(silver(spark, folder, lineage=False), wait, seats)
