"""Reviews of trips: overcharged routes, corrected and flat fares, taxis under way or shared, gaps in deliveries, figures to release.

Trips are reduced to counts per distinct value before any ordering, so medians,
most common values and peaks are exact without gathering a busy route, day or
month in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripmart.config import DROPOFF, MONTH, PICKUP
from tripmart.functions.exact import exact, exact_sum, half_up_mean, half_up_ratio, round2
from tripmart.functions.features import month_key

#: What makes rows without a key the same trip.
TRIP = ("VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance")
_ROUTE = ["PULocationID", "DOLocationID"]
_FARE = DecimalType(30, 15)


def _named(zones: DataFrame, column: str) -> Column:
    return F.regexp_replace(zones[column], r"^\s+|\s+$", "")


def _at(date: Column, hours: Column | int = 0) -> Column:
    """Wall-clock time so many hours after a date's midnight."""
    return date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hours) if isinstance(hours, int) else hours)


def route_fare_outliers(silver: DataFrame, factor: float = 3) -> DataFrame:
    """Trips whose fare is more than ``factor`` times the median of their route (the lower middle value).

    Medians come from counts per distinct fare, so a route's trips are never sorted.
    """
    fares = silver.groupBy(*_ROUTE, "fare_amount").agg(F.count("*").alias("n"))
    up_to = Window.partitionBy(*_ROUTE).orderBy("fare_amount")
    counted = fares.select("*", F.sum("n").over(up_to).alias("below"), F.sum("n").over(Window.partitionBy(*_ROUTE)).alias("all"))
    routes = counted.groupBy(*_ROUTE).agg(
        F.min(F.when(F.col("below") * 2 >= F.col("all"), F.col("fare_amount"))).alias("median_fare"), F.sum("n").alias("route_trips")
    )
    usual = F.col("median_fare").cast(_FARE) * F.lit(Decimal(str(factor)))
    dear = silver.join(routes, _ROUTE).where(F.col("fare_amount").cast(_FARE) > usual)
    return dear.select("VendorID", PICKUP, DROPOFF, *_ROUTE, "trip_distance", "fare_amount", "median_fare", "route_trips")


def compare_fares(original: DataFrame, revised: DataFrame) -> DataFrame:
    """Trips of both versions of a delivery with their lowest and highest fare in each.

    Rows are the same trip when all of :data:`TRIP` are equal, null equal to
    null and NaN to NaN.  Rows without a fare are ignored.  Columns: those of
    the trip, old_fare, old_highest, new_fare, new_highest.
    """
    versions = [df.where(F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount")) for df in (original, revised)]
    both = versions[0].select(*TRIP, F.col("fare_amount").alias("old"), F.lit(None).cast("double").alias("new"))
    both = both.unionByName(versions[1].select(*TRIP, F.lit(None).cast("double").alias("old"), F.col("fare_amount").alias("new")))
    ends = [f(side).alias(f"{side}_{name}") for side in ("old", "new") for f, name in ((F.min, "fare"), (F.max, "highest"))]
    return both.groupBy(*TRIP).agg(*ends).where("old_fare is not null and new_fare is not null")


def fare_corrections(compared: DataFrame) -> DataFrame:
    """Of compared trips, those with one fare in each version where the two differ, and by how much."""
    one = (F.col("old_fare") == F.col("old_highest")) & (F.col("new_fare") == F.col("new_highest"))
    change = round2(exact("new_fare") - exact("old_fare")).alias("fare_change")
    return compared.where(one & (F.col("old_fare") != F.col("new_fare"))).select(*TRIP, "old_fare", "new_fare", change)


def ambiguous_fares(compared: DataFrame) -> DataFrame:
    """Of compared trips, those with several fares in one version, which can't be paired."""
    return compared.where((F.col("old_fare") < F.col("old_highest")) | (F.col("new_fare") < F.col("new_highest")))


def airport_flat_fares(raw: DataFrame, zones: DataFrame, months: tuple[str, ...], rate_code: int = 2) -> DataFrame:
    """Per month, flat-rate airport trips whose fare isn't the month's most common one (of equals, the lowest)."""
    fare = F.col("fare_amount")
    flat = raw.where((F.col("RatecodeID") == rate_code) & (fare >= 0) & ~F.isnan(fare)).withColumn(MONTH, month_key(PICKUP))
    counts = flat.where(F.col(MONTH).isin(*months)).groupBy(MONTH, *_ROUTE, "fare_amount").agg(F.count("*").alias("n"))
    airports = zones.where(F.lower(_named(zones, "service_zone")) == "airport").select("LocationID")
    ends = [airports.select(F.col("LocationID").alias(column), F.lit(True).alias(f"at_{column}")) for column in _ROUTE]
    served = counts.join(ends[0], _ROUTE[0], "left").join(ends[1], _ROUTE[1], "left").where("at_PULocationID or at_DOLocationID")
    per_fare = served.groupBy(MONTH, "fare_amount").agg(F.sum("n").alias("n"))
    per_month = per_fare.groupBy(MONTH).agg(
        F.sum("n").alias("flat_trips"), F.max_by("fare_amount", F.struct("n", -fare)).alias("flat_fare"), F.max("n").alias("usual")
    )
    off = F.col("flat_trips") - F.col("usual")
    return per_month.select(MONTH, "flat_trips", "flat_fare", off.alias("off_flat_trips"), half_up_ratio(off, "flat_trips", 100, 2).alias("off_flat_pct"))


def active_trips_peak(silver: DataFrame) -> DataFrame:
    """Each date's largest number of trips under way at once, and when it is first reached.

    A trip counts from its pickup up to, but not including, its dropoff.  Its
    part on each date adds one at its start there and takes one off at its end.
    Changes are added up per instant, then along each hour, and hours carry
    their sums over to the next ones, so no task orders a day's trips.
    """
    day = F.explode(F.sequence(F.to_date(PICKUP), F.to_date(DROPOFF))).alias("active_date")
    parts = silver.where(F.col(DROPOFF) > F.col(PICKUP)).select(PICKUP, DROPOFF, day)
    midnight, end = _at(F.col("active_date")), F.col(DROPOFF)
    parts = parts.where(end > midnight)
    start = F.struct(F.greatest(F.col(PICKUP), midnight).alias("at"), F.lit(1).alias("change"))
    stop = F.when(F.to_date(DROPOFF) == F.col("active_date"), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    changes = parts.select("active_date", F.explode(F.array(start, stop)).alias("c")).where("c is not null")
    instants = changes.groupBy("active_date", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change")).withColumn("hour", F.hour("at"))

    hours = instants.groupBy("active_date", "hour").agg(F.sum("change").alias("net"))
    carried = F.sum("net").over(Window.partitionBy("active_date").orderBy("hour")) - F.col("net")
    within = F.sum("change").over(Window.partitionBy("active_date", "hour").orderBy("at"))
    running = instants.withColumn("within", within).join(hours.withColumn("carried", carried), ["active_date", "hour"])
    count, left = F.col("within") + F.col("carried"), _at(F.date_add("active_date", 1)) - F.col("at")
    return running.groupBy("active_date").agg(F.max(count).alias("peak_trips"), F.max_by("at", F.struct(count, left)).alias("peak_at"))


def zone_hour_balance(silver: DataFrame) -> DataFrame:
    """Trips that start and end in each zone and hour of day, and the difference."""
    end = lambda zone, time, out: F.struct(F.col(zone).alias("zone_id"), F.hour(time).alias("hour_of_day"), F.lit(out).alias("out"))
    ends = silver.select(F.explode(F.array(end("PULocationID", PICKUP, 1), end("DOLocationID", DROPOFF, 0))).alias("e")).select("e.*")
    counted = ends.groupBy("zone_id", "hour_of_day").agg(F.sum("out").alias("trips_out"), F.sum(1 - F.col("out")).alias("trips_in"))
    return counted.withColumn("net_trips", F.col("trips_in") - F.col("trips_out"))


def missing_hours(raw: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Per vendor, the runs of hours from ``first`` up to ``end`` in which it delivered no trip at all.

    Hours are numbered; each vendor has at most as many distinct ones as the period.
    """
    number = F.datediff(F.to_date(PICKUP), F.lit(first)) * 24 + F.hour(PICKUP)
    hours = (end - first).days * 24
    seen = raw.select("VendorID", F.when((number >= 0) & (number < hours), number).alias("hour")).distinct()
    edges = seen.select("VendorID").distinct().select("VendorID", F.explode(F.array(F.lit(-1), F.lit(hours))).alias("hour"))
    following = F.lead("hour").over(Window.partitionBy("VendorID").orderBy("hour"))
    gaps = seen.where("hour is not null").unionByName(edges).withColumn("next", following).where("next > hour + 1")
    return gaps.select(
        "VendorID",
        _at(F.lit(first), F.col("hour") + 1).alias("gap_start"),
        _at(F.lit(first), F.col("next")).alias("gap_end"),
        (F.col("next") - F.col("hour") - 1).cast("long").alias("n_hours"),
    )


def private_trip_release(silver: DataFrame, zones: DataFrame, raw_columns: list[str], least: int = 10) -> DataFrame:
    """Trip figures for outside use, none of which rests on fewer than ``least`` trips.

    Trips are released per hour and pair of zones; those in smaller groups per
    hour and pair of boroughs, and what is then left per date and pair of
    boroughs.  The rest is withheld.  Repeated rows count as one trip.  Only the
    first level groups trips; the others merge its groups.
    """
    distinct = silver.dropDuplicates(raw_columns)
    hour = _at(F.to_date(PICKUP), F.hour(PICKUP)).alias("period_start")
    groups = distinct.groupBy(hour, *_ROUTE).agg(F.count("*").alias("n"), exact_sum("fare_amount").alias("fares"), exact_sum("trip_distance").alias("miles"))
    sums, enough = [F.sum(c).alias(c) for c in ("n", "fares", "miles")], F.col("n") >= least

    def released(level: int, rows: DataFrame, *areas: str) -> DataFrame:
        named = [F.col(a).cast("string").alias(b) for a, b in zip(areas, ("pickup_area", "dropoff_area"))]
        means = [half_up_mean("fares", "n").alias("avg_fare"), half_up_mean("miles", "n").alias("avg_distance")]
        return rows.where(enough).select(F.lit(level).alias("level"), "period_start", *named, F.col("n").alias("total_trips"), *means)

    out = released(1, groups, *_ROUTE)
    boroughs = [zones.select(zones["LocationID"].alias(zone), _named(zones, "Borough").alias(name)) for zone, name in zip(_ROUTE, ("origin", "goal"))]
    small = groups.where(~enough).join(boroughs[0], _ROUTE[0], "left").join(boroughs[1], _ROUTE[1], "left")
    for level, period in ((2, F.col("period_start")), (3, _at(F.to_date("period_start")))):
        merged = small.groupBy(period.alias("period_start"), "origin", "goal").agg(*sums)
        out, small = out.unionByName(released(level, merged, "origin", "goal")), merged.where(~enough)
    return out


def fare_rates_by_borough(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Fares per mile and per minute driven, by pickup borough and month."""
    sums = {"fares": "fare_amount", "miles": "trip_distance", "minutes": "trip_duration_min"}
    per_zone = silver.groupBy("PULocationID", MONTH).agg(F.count("*").alias("n"), *(exact_sum(c).alias(name) for name, c in sums.items()))
    named = per_zone.join(zones.select(zones["LocationID"].alias("PULocationID"), _named(zones, "Borough").alias("borough")), "PULocationID", "left")
    merged = named.groupBy("borough", MONTH).agg(F.sum("n").alias("total_trips"), *(F.sum(name).alias(name) for name in sums))
    rates = [half_up_ratio("fares", over, 1, 2).alias(f"fare_per_{unit}") for over, unit in (("miles", "mile"), ("minutes", "minute"))]
    return merged.select("borough", MONTH, "total_trips", *rates)


def shared_rides(silver: DataFrame, wait: int = 5, seats: int = 6) -> DataFrame:
    """Rides and miles saved per day if trips on the same route at nearly the same time shared a taxi.

    A trip joins its route's latest ride if it starts within ``wait`` minutes of
    the ride's first pickup and ``seats`` passengers suffice; otherwise it opens
    one.  Each trip carries a passenger at least, as in silver, so a ride has
    ``seats`` trips at most.

    Whether a trip opens a ride depends on all before it on its route, but only
    through how many trips the ride under way still takes.  So routes are cut
    into short periods.  Each tells how many trips a ride takes over from it,
    for every number it may have been left with itself; these small tables are
    chained along the route, and then all periods are worked through apart.
    """
    length = max(wait * 60, 600)
    second = F.datediff(F.to_date(PICKUP), F.lit(dt.date(1970, 1, 1))).cast("long") * 86400
    second = second + F.hour(PICKUP) * 3600 + F.minute(PICKUP) * 60 + F.floor(F.second(PICKUP))
    trips = silver.select(F.struct(*_ROUTE).alias("route"), F.col(PICKUP).alias("at"), "passenger_count", "trip_distance", second.alias("second"))
    period = F.floor(F.col("second") / length)
    # A ride can run on into the start of the next period, so trips there are seen by both.
    seen_by = F.when(F.col("second") - period * length < wait * 60, F.array(period, period - 1)).otherwise(F.array(period))
    seen = trips.select("*", F.posexplode(seen_by).alias("ahead", "period"))

    order = Window.partitionBy("route", "period").orderBy("at", F.desc("passenger_count"), F.desc("trip_distance"))
    latest = F.col("at") + F.make_dt_interval(mins=F.lit(wait))
    joins = [(F.lead("at", k).over(order) <= latest) & (F.sum("passenger_count").over(order.rowsBetween(0, k)) <= seats) for k in range(1, seats)]
    size = sum((F.coalesce(j, F.lit(False)).cast("int") for j in joins), F.lit(1))
    miles = F.collect_list("trip_distance").over(order.rowsBetween(0, seats - 1))
    rides = seen.select("*", F.row_number().over(order).alias("n"), size.alias("size"), miles.alias("miles")).where("ahead = 0")

    sizes = F.transform(F.sort_array(F.collect_list(F.struct("n", "size"))), lambda trip: trip["size"])
    step = lambda left, size: F.when(left > 0, left - 1).otherwise(size - 1)
    onward = F.transform(F.sequence(F.lit(0), F.lit(seats - 1)), lambda left: F.aggregate("sizes", left, step))
    periods = rides.groupBy("route", "period").agg(sizes.alias("sizes")).select("route", "period", onward.alias("onward"))
    kind = silver.select(F.struct(*_ROUTE).alias("route")).schema["route"].dataType.simpleString()
    chained = periods.repartition("route").sortWithinPartitions("route", "period")
    chained = chained.mapInArrow(_taken_over, f"route {kind}, period long, left int")

    ordered = rides.join(chained, ["route", "period"]).select("route", "period", "n", "left", "at", "size", "miles")
    opened = ordered.repartition("route", "period").sortWithinPartitions("route", "period", "n").mapInArrow(_opening_trips, "at timestamp_ntz, size int, miles array<double>")
    # All but the longest trip of each ride are saved.
    saved = F.slice(F.array_sort(F.slice("miles", 1, F.col("size"))), F.lit(1), F.col("size") - 1)
    parts = opened.select(F.to_date("at").alias("ride_date"), "size", F.posexplode_outer(saved).alias("part", "saved"))
    first = F.coalesce("part", F.lit(0)) == 0
    return parts.groupBy("ride_date").agg(
        F.sum(F.when(first, F.col("size"))).alias("total_trips"), F.count_if(first).alias("rides"), F.coalesce(round2(exact_sum("saved")), F.lit(0.0)).alias("saved_miles")
    )


def _taken_over(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many trips at the start of each period belong to a ride from before; periods come in order, route by route."""
    before, left = None, 0
    for batch in batches:
        out = []
        for route, period, onward in zip(*(batch[c].to_pylist() for c in ("route", "period", "onward"))):
            here = (*route.values(), period)
            left = left if before == (*here[:-1], period - 1) else 0
            out.append(left)
            before, left = here, onward[left]
        yield pa.RecordBatch.from_arrays([batch["route"], batch["period"], pa.array(out, pa.int32())], ["route", "period", "left"])


def _opening_trips(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trips that open a ride; trips come in order, period by period."""
    left = 0
    for batch in batches:
        opens = []
        for i, (n, taken, size) in enumerate(zip(*(batch[c].to_pylist() for c in ("n", "left", "size")))):
            left = taken if n == 1 else left
            if not left:
                opens.append(i)
            left = (left or size) - 1
        yield batch.select(["at", "size", "miles"]).take(pa.array(opens, pa.int64()))
