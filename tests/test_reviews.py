"""Each review against its DuckDB statement, and edge cases on a few made-up trips."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import diff, duck, duck_columns, duck_rows, spark_rows
from tripmart.operators import reviews as ops
from tripmart.plans import folder, reviews
from tripmart.plans.reviews_sql import named_sql
from tripmart.sources.workspace import new_workspace


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
@pytest.mark.parametrize("name", sorted(named_sql()))
def test_review_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    result, con, sql = getattr(reviews, name)(spark, path), duck(path), named_sql()[name]
    assert result.dtypes == duck_columns(con, sql)
    problem = diff(duck_rows(con, sql), spark_rows(result))
    assert problem is None, problem


def trips(spark, *rows):
    """Trips from (pickup, dropoff, fare), all on one route."""
    at = lambda text: dt.datetime.fromisoformat(f"2024-{text}")
    schema = "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double, fare_amount double"
    return spark.createDataFrame([(1, at(a), at(b), 1, 2, 1.0, fare) for a, b, fare in rows], schema)


def test_peak_counts_trips_past_midnight(spark):
    rows = [("02-01 23:50", "02-02 00:20", 1.0), ("02-01 23:55", "02-02 00:00", 1.0), ("02-02 00:20", "02-02 00:30", 1.0), ("02-29 23:59", "03-01 00:05", 1.0)]
    found = {r.active_date.isoformat(): (r.peak_trips, r.peak_at.isoformat(" ", "minutes")) for r in ops.active_trips_peak(trips(spark, *rows)).collect()}
    assert found == {
        "2024-02-01": (2, "2024-02-01 23:55"),
        "2024-02-02": (1, "2024-02-02 00:00"),
        "2024-02-29": (1, "2024-02-29 23:59"),
        "2024-03-01": (1, "2024-03-01 00:00"),
    }


def test_exactly_three_times_the_median_is_no_outlier(spark):
    fares = [10.1, 10.1, 10.1, 30.3, 30.31, 30.31]
    found = ops.route_fare_outliers(trips(spark, *(("02-01 10:00", "02-01 10:10", f) for f in fares))).collect()
    assert [(r.fare_amount, r.median_fare, r.route_trips) for r in found] == [(30.31, 10.1, 6)] * 2


def test_trips_with_several_fares_go_to_another_table(spark, odd_folder):
    old = trips(spark, ("02-01 10:00", "02-01 10:10", 5.0), ("02-01 11:00", "02-01 11:10", 5.0), ("02-01 11:00", "02-01 11:10", 6.0))
    new = trips(spark, ("02-01 10:00", "02-01 10:10", 7.5), ("02-01 11:00", "02-01 11:10", 5.0), ("02-01 12:00", "02-01 12:10", 5.0))
    compared = ops.compare_fares(old, new)
    assert [(r.old_fare, r.new_fare, r.fare_change) for r in ops.fare_corrections(compared).collect()] == [(5.0, 7.5, 2.5)]
    assert [(r.old_fare, r.old_highest, r.new_fare) for r in ops.ambiguous_fares(compared).collect()] == [(5.0, 6.0, 5.0)]
    path = new_workspace(spark, "test-corrections")
    listed = reviews.fare_corrections(spark, odd_folder, path)
    apart = spark.read.parquet(f"{path}/ambiguous")
    assert listed.count() and apart.columns == compared.columns
    assert listed.join(apart, list(ops.TRIP), "semi").isEmpty()


def rides_one_by_one(rows, wait, seats):
    """Trips, rides and saved miles per day, going through each route's trips in order."""
    days, open_rides = {}, {}
    for r in sorted(rows, key=lambda r: (r.tpep_pickup_datetime, -r.passenger_count, -r.trip_distance)):
        route = r.PULocationID, r.DOLocationID
        ride = open_rides.get(route)
        late = not ride or r.tpep_pickup_datetime - ride["start"] > dt.timedelta(minutes=wait)
        if late or ride["passengers"] + r.passenger_count > seats:
            ride = open_rides[route] = {"start": r.tpep_pickup_datetime, "passengers": 0, "miles": []}
            days.setdefault(ride["start"].date(), []).append(ride)
        ride["passengers"] += r.passenger_count
        ride["miles"].append(Decimal(repr(r.trip_distance)))
    saved = lambda rides: float(sum(sum(r["miles"]) - max(r["miles"]) for r in rides).quantize(Decimal("0.01"), ROUND_HALF_UP))
    return {day: (sum(len(r["miles"]) for r in rides), len(rides), saved(rides)) for day, rides in days.items()}


@pytest.mark.parametrize("wait, seats", [(5, 6), (12, 4), (0, 6)])
def test_shared_rides_equal_those_found_one_by_one(spark, small_folder, wait, seats):
    silver = folder.silver(spark, small_folder, lineage=False).select("tpep_pickup_datetime", "PULocationID", "DOLocationID", "passenger_count", "trip_distance")
    # Made-up trips on one busy route without a pause, so that rides depend on those long before; some are alike.
    second = F.make_dt_interval(secs=F.floor(F.col("id") / 2) * 37)
    busy = spark.range(9000).select(
        (F.lit("2024-02-01 20:00").cast("timestamp_ntz") + second).alias("tpep_pickup_datetime"),
        F.lit(1).alias("PULocationID"),
        F.lit(None).cast("int").alias("DOLocationID"),
        (1 + F.pmod(F.xxhash64("id"), F.lit(4))).cast("int").alias("passenger_count"),
        (1 + F.pmod(F.xxhash64("id"), F.lit(700)) / 100).alias("trip_distance"),
    )
    trips = silver.unionByName(busy).cache()
    found = {r.ride_date: (r.total_trips, r.rides, r.saved_miles) for r in ops.shared_rides(trips, wait, seats).collect()}
    assert found == rides_one_by_one(trips.collect(), wait, seats)
