"""No rows in the allowed months: zero counts and null percentages, never a division error."""

from __future__ import annotations

from tripmart.config import TripRules
from tripmart.operators import marts, quality, reports
from tripmart.plans import folder, jobs
from tripmart.sources.workspace import new_workspace


def test_funnel_and_kpis_of_nothing(spark, tiny_folder):
    none_allowed = TripRules(months=("2031-05",))
    bronze = folder.bronze(spark, tiny_folder, lineage=False)
    funnel = quality.quality_funnel(bronze, none_allowed).first()
    assert funnel["after_months"] == 0 and funnel["silver_rows"] == 0
    assert funnel["dropped_cleaning_pct"] is None
    assert funnel["dropped_total_pct"] == 100.0
    daily = marts.daily_metrics(quality.clean(bronze, none_allowed))
    k = reports.kpis(daily).first()
    assert (k["total_trips"], k["total_revenue"], k["avg_fare"]) == (0, 0.0, None)


def test_silver_job_with_no_rows_in_period(spark, tiny_folder):
    layout = jobs.Layout(new_workspace(spark, "test-empty-silver"))
    jobs.run_bronze(spark, [folder.table_path(tiny_folder, n) for n in folder.DELIVERIES], layout.bronze)
    report = jobs.run_silver(spark, layout.bronze, layout.silver, TripRules(months=("2031-05",)))
    assert report.metrics["after_months"] == 0 and report.metrics["silver_rows"] == 0
    assert report.metrics["dropped_cleaning_pct"] is None
    assert all(v is None for v in report.metrics["summary"].values())
