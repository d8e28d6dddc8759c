"""Dashboard reports over a published gold folder.

Reports read the five stored gold tables (small: one row per group), never
silver, so a dashboard refresh costs a few tiny scans whatever the trip
volume.  A month of ``"All"`` keeps every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import ALL_MONTHS, GOLD_TABLES
from tripmart.operators import reports
from tripmart.sources.tables import read_gold


def load_gold(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """The five gold tables of a gold folder by name; a missing table is an error."""
    return {name: read_gold(spark, gold_root, name) for name in GOLD_TABLES}


def kpis(spark: SparkSession, gold_root: str, month: str = ALL_MONTHS) -> DataFrame:
    return reports.kpis(read_gold(spark, gold_root, "daily_metrics"), month)


def top_zones(spark: SparkSession, gold_root: str, month: str = ALL_MONTHS) -> DataFrame:
    return reports.top_zones(read_gold(spark, gold_root, "zone_metrics"), month)


def payment_revenue_share(spark: SparkSession, gold_root: str, month: str = ALL_MONTHS) -> DataFrame:
    return reports.payment_revenue_share(read_gold(spark, gold_root, "payment_metrics"), month)


def hourly_profile(spark: SparkSession, gold_root: str, month: str = ALL_MONTHS) -> DataFrame:
    return reports.hourly_profile(read_gold(spark, gold_root, "hourly_metrics"), month)


def weekday_totals(spark: SparkSession, gold_root: str, month: str = ALL_MONTHS) -> DataFrame:
    return reports.weekday_totals(read_gold(spark, gold_root, "weekday_metrics"), month)


def snapshot(spark: SparkSession, gold_root: str, month: str = ALL_MONTHS) -> DataFrame:
    """Every dashboard report for one month as (report, position, JSON row)."""
    return reports.dashboard_snapshot(load_gold(spark, gold_root), month)
