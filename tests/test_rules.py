"""Cleaning rules and derived columns on hand-made rows on each side of every threshold.

All rows here are made up for the test: one base trip, varied one field at a time.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.operators import quality
from tripmart.operators.ingest import stamp
from tripmart.sources.raw import RAW_SCHEMA

BASE = {
    "VendorID": 2,
    "tpep_pickup_datetime": dt.datetime(2024, 1, 8, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 8, 8, 15, 0),
    "passenger_count": 1,
    "trip_distance": 3.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 132,
    "DOLocationID": 48,
    "payment_type": 1,
    "fare_amount": 20.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 4.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 25.5,
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
}

T0 = BASE["tpep_pickup_datetime"]


def after(seconds, start=T0):
    return start + dt.timedelta(seconds=seconds)


# (case id, changes to the base trip, expected reject stage or None when kept)
CASES = [
    ("base", {}, None),
    ("pickup null", {"tpep_pickup_datetime": None}, "months"),
    ("pickup december", {"tpep_pickup_datetime": dt.datetime(2023, 12, 31, 23, 0), "tpep_dropoff_datetime": dt.datetime(2023, 12, 31, 23, 10)}, "months"),
    ("pickup march", {"tpep_pickup_datetime": dt.datetime(2024, 3, 1, 0, 5), "tpep_dropoff_datetime": dt.datetime(2024, 3, 1, 0, 20)}, "months"),
    ("leap day into march", {"tpep_pickup_datetime": dt.datetime(2024, 2, 29, 23, 50), "tpep_dropoff_datetime": dt.datetime(2024, 3, 1, 0, 5)}, None),
    ("dropoff null", {"tpep_dropoff_datetime": None}, "required"),
    ("distance null", {"trip_distance": None}, "required"),
    ("fare null", {"fare_amount": None}, "required"),
    ("fare nan", {"fare_amount": float("nan")}, "required"),
    ("pickup zone null", {"PULocationID": None}, "required"),
    ("dropoff zone null", {"DOLocationID": None}, "required"),
    ("distance 0", {"trip_distance": 0.0}, "ranges"),
    ("distance 200", {"trip_distance": 200.0}, "ranges"),
    ("distance 199.99 over 3 hours", {"trip_distance": 199.99, "tpep_dropoff_datetime": after(10800)}, None),
    ("fare negative", {"fare_amount": -5.0}, "ranges"),
    ("fare 0", {"fare_amount": 0.0}, "ranges"),
    ("fare 1000", {"fare_amount": 1000.0}, "ranges"),
    ("fare 999.99", {"fare_amount": 999.99}, None),
    ("passengers null", {"passenger_count": None}, "ranges"),
    ("passengers 0", {"passenger_count": 0}, "ranges"),
    ("passengers 7", {"passenger_count": 7}, "ranges"),
    ("passengers 6", {"passenger_count": 6}, None),
    ("dropoff 2025", {"tpep_dropoff_datetime": dt.datetime(2025, 1, 2, 8, 0)}, "year"),
    ("negative duration", {"tpep_dropoff_datetime": after(-120)}, "plausible"),
    ("zero duration", {"tpep_dropoff_datetime": after(0)}, "plausible"),
    ("one minute", {"tpep_dropoff_datetime": after(60), "trip_distance": 0.2}, "plausible"),
    ("61 seconds", {"tpep_dropoff_datetime": after(61), "trip_distance": 0.2}, None),
    ("fractional seconds", {"tpep_pickup_datetime": dt.datetime(2024, 1, 8, 8, 0, 0, 900000), "tpep_dropoff_datetime": dt.datetime(2024, 1, 8, 8, 1, 1, 100000), "trip_distance": 0.2}, None),
    ("17999 seconds", {"tpep_dropoff_datetime": after(17999)}, None),
    ("18000 seconds", {"tpep_dropoff_datetime": after(18000)}, "plausible"),
    ("99.98 mph", {"tpep_dropoff_datetime": after(1800), "trip_distance": 50.0}, None),
    ("100 mph", {"tpep_dropoff_datetime": after(1800), "trip_distance": 50.01}, "plausible"),
    ("tip null", {"tip_amount": None}, None),
    ("tip negative", {"tip_amount": -2.0}, None),
    ("tiny fare", {"fare_amount": 0.01, "tip_amount": 5.0}, None),
    ("payment null", {"payment_type": None}, None),
    ("payment 0", {"payment_type": 0}, None),
    ("payment 5", {"payment_type": 5}, None),
]


@pytest.fixture(scope="module")
def bronze(spark):
    names = [f.name for f in RAW_SCHEMA.fields]
    rows = [tuple({**BASE, **changes}[n] for n in names) + (case,) for case, changes, _ in CASES]
    rows.append(rows[0][:-1] + ("base copy",))
    schema = StructType([*RAW_SCHEMA.fields, StructField("case", StringType())])
    df = spark.createDataFrame(rows, schema)
    return stamp(df, source_file=F.lit("file:/made-up/yellow_2024_01.parquet"))


def test_each_row_fails_at_the_expected_stage(bronze):
    got = {r["case"]: r["reject_stage"] for r in quality.tag_rejects(bronze).collect()}
    for case, _, stage in CASES:
        assert got.get(case) == stage, case
    assert "base copy" not in got


def test_kept_rows_and_derived_values(bronze):
    kept = {r["case"]: r for r in quality.clean(bronze).collect()}
    assert set(kept) == {c for c, _, s in CASES if s is None} | {"base copy"}
    base = kept["base"]
    assert (base["trip_duration_min"], base["speed_mph"], base["tip_pct"]) == (15.0, 12.0, 20.0)
    assert (base["pickup_hour"], base["pickup_dayofweek"], base["time_of_day"], base["is_weekend"]) == (8, 2, "Morning", False)
    assert kept["leap day into march"]["pickup_month"] == "2024-02"
    assert (kept["61 seconds"]["trip_duration_min"], kept["61 seconds"]["speed_mph"]) == (1.02, 11.7)
    assert kept["fractional seconds"]["trip_duration_min"] == 1.02
    assert kept["17999 seconds"]["trip_duration_min"] == 299.98
    assert kept["99.98 mph"]["speed_mph"] == 99.98
    assert kept["tip null"]["tip_pct"] is None
    assert kept["tip negative"]["tip_pct"] == -10.0
    assert kept["tiny fare"]["tip_pct"] == 49504.95


def test_rejected_derived_values_are_finite(bronze):
    enriched, _ = quality.stage_flags(bronze)
    rows = {r["case"]: r for r in enriched.collect()}
    assert (rows["negative duration"]["trip_duration_min"], rows["negative duration"]["speed_mph"]) == (-2.0, -90.27)
    assert rows["zero duration"]["speed_mph"] == 30000.0
    assert rows["one minute"]["trip_duration_min"] == 1.0
    assert rows["18000 seconds"]["trip_duration_min"] == 300.0
    assert rows["100 mph"]["speed_mph"] == 100.0


def test_funnel_on_made_up_rows(bronze):
    f = quality.quality_funnel(bronze).first()
    stages = [s for _, _, s in CASES]
    n = len(CASES) + 1
    assert f["bronze_rows"] == n
    assert f["after_months"] == n - stages.count("months")
    assert f["silver_rows"] == stages.count(None) + 1
    assert f["bronze_rows"] >= f["after_months"] >= f["after_required"] >= f["after_ranges"] >= f["after_year"] >= f["silver_rows"]


@pytest.mark.parametrize(
    "hour, label",
    [(0, "Late Night"), (5, "Late Night"), (6, "Morning"), (11, "Morning"), (12, "Afternoon"), (16, "Afternoon"),
     (17, "Evening"), (20, "Evening"), (21, "Night"), (23, "Night")],
)
def test_time_of_day_buckets(spark, hour, label):
    from tripmart.functions.features import time_of_day

    assert spark.range(1).select(time_of_day(F.lit(hour))).first()[0] == label


def test_weekend_flag_by_date(spark):
    from tripmart.functions.features import day_of_week, is_weekend

    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 5, 12),), (dt.datetime(2024, 1, 6, 12),), (dt.datetime(2024, 1, 7, 12),)],
        "t timestamp_ntz",
    )
    rows = df.select(day_of_week("t"), is_weekend(day_of_week("t"))).collect()
    assert [tuple(r) for r in rows] == [(6, False), (7, True), (1, True)]


def test_rule_counts_include_zero_cells(bronze):
    rows = quality.rule_violations(bronze).collect()
    assert len(rows) == 14
    cells = {(r["rule"], r["pickup_month"]): r["n_rows"] for r in rows}
    assert cells[("passenger_range", "2024-01")] == 3
    assert cells[("required_fields", "2024-02")] == 0
