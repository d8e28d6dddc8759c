"""Physical plans: filters reach the scan, months prune partitions, no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from tripmart.operators import quality
from tripmart.plans import folder, jobs
from tripmart.sources.tables import read_by_month
from tripmart.sources.workspace import new_workspace

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cleaning_filters_reach_the_parquet_scan(spark, small_folder):
    text = plan(folder.daily_metrics(spark, small_folder))
    for pushed in ("GreaterThan(trip_distance,0.0)", "LessThan(fare_amount,1000.0)", "LessThanOrEqual(passenger_count,6)",
                   "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)", "LessThan(tpep_dropoff_datetime,2025-01-01T00:00)"):
        assert pushed in text, pushed


def test_month_filter_prunes_bronze_partitions(spark, tiny_folder):
    layout = jobs.Layout(new_workspace(spark, "test-plans"))
    jobs.run_bronze(spark, [folder.table_path(tiny_folder, n) for n in folder.DELIVERIES], layout.bronze)
    text = plan(quality.keep_months(read_by_month(spark, layout.bronze)))
    partition_filters = [line for line in text.splitlines() if line.startswith("PartitionFilters:")]
    assert partition_filters and "IN (2024-01,2024-02)" in partition_filters[0]


def test_gold_scan_reads_only_needed_columns(spark, small_folder):
    text = plan(folder.payment_metrics(spark, small_folder))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("store_and_fwd_flag", "tolls_amount", "congestion_surcharge", "RatecodeID"):
        assert unused not in read_schema


@pytest.mark.parametrize(
    "name",
    ["daily_metrics", "zone_metrics", "quality_funnel", "rule_violation_counts", "revision_diff", "duplicate_trips",
     "borough_metrics", "top_zones_by_month", "payment_share_by_month", "daily_revenue_rolling", "kpis_sampled",
     "fare_quantiles_approx", "distinct_zone_pairs_approx", "heavy_hitter_zones", "table_profile"],
)
def test_no_python_evaluation(spark, small_folder, name):
    text = plan(getattr(folder, name)(spark, small_folder))
    assert not any(node in text for node in PYTHON_NODES)


CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

IN_MEMORY = [
    "daily_metrics_from_raw", "raw_scan", "table_profile", "duplicate_trips", "out_of_period_trips", "revision_diff",
    "ingest_metadata", "partition_inventory", "filter_plausible", "quality_funnel", "rule_violation_counts",
    "rule_violation_drift", "vendor_reject_rates", "silver_summary", "hourly_metrics", "weekday_metrics",
    "monthly_kpis", "kpi_cards", "daily_summary", "hourly_profile", "weekday_totals", "payment_labels",
    "payment_revenue_share", "payment_share_by_month", "available_months", "daily_revenue_trend",
    "daily_revenue_rolling", "top_zones", "top_zones_by_month", "top_zones_named", "peak_hour_ratio",
    "weekend_weekday_split", "zone_month_change", "speed_by_time_of_day", "zone_pair_flows",
    "weekday_hour_matrix", "borough_metrics", "airport_trip_metrics", "fare_component_audit",
    "fare_quantiles_approx", "distinct_zone_pairs_approx", "heavy_hitter_zones", "kpis_sampled",
    "demand_forecast_hourly",
]


@pytest.mark.parametrize("name", IN_MEMORY)
def test_no_cross_joins_or_python(spark, tiny_folder, name):
    text = plan(getattr(folder, name)(spark, tiny_folder))
    assert not any(node in text for node in CROSS_NODES + PYTHON_NODES)
