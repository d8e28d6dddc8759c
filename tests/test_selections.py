"""Reports over deliveries and rules other than the defaults."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.config import MONTH, TripRules
from tripmart.plans import folder, warehouse
from tripmart.sources.workspace import new_workspace

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


@pytest.fixture(scope="module")
def march(spark, tiny_folder):
    """A made-up March delivery: January's trips 60 days later."""
    path = new_workspace(spark, "test-selections")
    later = {c: F.col(c) + F.expr("INTERVAL 60 DAYS") for c in (PICKUP, DROPOFF)}
    january = folder.raw(spark, tiny_folder, ["yellow_2024_01"]).where(f"{PICKUP} < '2024-01-30'")
    january.withColumns(later).write.parquet(f"{path}/yellow_2024_03.parquet")
    folder.zones(spark, tiny_folder).write.parquet(f"{path}/taxi_zones.parquet")
    return folder.TripFolder(path, ("yellow_2024_03",), TripRules(months=("2024-03",)))


def test_reports_read_the_selected_deliveries(spark, tiny_folder, march):
    january = folder.silver(spark, tiny_folder, lineage=False).where(f"{MONTH} = '2024-01' AND {PICKUP} < '2024-01-30'")
    trips = january.count()
    assert trips > 0
    assert [r[0] for r in folder.available_months(spark, march).collect()] == ["2024-03"]
    assert folder.quality_funnel(spark, march).first()["silver_rows"] == trips
    assert folder.filter_plausible(spark, march).count() == trips
    assert folder.borough_metrics(spark, march).agg(F.sum("total_trips")).first()[0] == trips


def test_warehouse_runs_read_the_selected_deliveries(spark, march):
    trips = folder.silver(spark, march).count()
    assert warehouse.silver_trips(spark, march).count() == trips
    assert {r["total_trips_sum"] for r in warehouse.gold_publish(spark, march).collect()} == {trips}


def test_stricter_rules_keep_fewer_trips(spark, tiny_folder):
    short = folder.TripFolder(tiny_folder, rules=TripRules(max_distance=2.0))
    expected = folder.silver(spark, tiny_folder).where("trip_distance < 2.0").count()
    assert folder.silver(spark, short).count() == expected
