"""Warehouse runs over a folder of deliveries: write the tables, return what was written.

Each function builds a fresh warehouse below the session's shared checkpoint
folder (see :mod:`tripmart.sources.workspace`), runs the jobs of
:mod:`tripmart.plans.jobs` in order and returns the resulting table read back
from storage, so the answer reflects what is on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import GOLD_TABLES, MONTH
from tripmart.functions.features import TRIP_FEATURES
from tripmart.operators import marts
from tripmart.plans import jobs, maintenance, releases
from tripmart.plans.folder import (
    ORIGINAL_FEBRUARY,
    REVISED_FEBRUARY,
    Folder,
    bronze,
    delivery_paths,
    selected,
    silver,
    table_path,
)
from tripmart.sources.tables import read_by_month, read_gold
from tripmart.sources.workspace import new_workspace


def _layout(spark: SparkSession, label: str) -> jobs.Layout:
    return jobs.Layout(new_workspace(spark, label))


def silver_columns(df: DataFrame) -> DataFrame:
    """Silver in its defined column order: bronze columns (month last), then the derived ones."""
    base = [c for c in df.columns if c not in TRIP_FEATURES and c != MONTH]
    return df.select(*base, MONTH, *TRIP_FEATURES)


def _build_bronze(spark: SparkSession, folder: Folder, layout: jobs.Layout) -> None:
    jobs.run_bronze(spark, delivery_paths(folder), layout.bronze)


def _build_silver(spark: SparkSession, folder: Folder, layout: jobs.Layout) -> None:
    _build_bronze(spark, folder, layout)
    jobs.run_silver(spark, layout.bronze, layout.silver, selected(folder).rules)


def _build_gold(spark: SparkSession, folder: Folder, layout: jobs.Layout) -> DataFrame:
    _build_silver(spark, folder, layout)
    return jobs.run_gold(spark, layout.silver, layout.gold)


def _publish_gold(spark: SparkSession, folder: Folder, layout: jobs.Layout) -> DataFrame:
    """Gold straight from the deliveries, for runs that need neither bronze nor silver on disk."""
    return jobs.publish_gold(silver(spark, folder, lineage=False), layout.gold, preview_rows=0)


def bronze_ingest(spark: SparkSession, folder: Folder) -> DataFrame:
    """Bronze written by the ingest job and read back."""
    layout = _layout(spark, "bronze-ingest")
    _build_bronze(spark, folder, layout)
    return read_by_month(spark, layout.bronze)


def partitioned_roundtrip(spark: SparkSession, folder: Folder) -> DataFrame:
    """Bronze written partitioned by month and read back with the month from the layout."""
    return bronze_ingest(spark, folder)


def silver_trips(spark: SparkSession, folder: Folder) -> DataFrame:
    """Silver written by the refine job from written bronze, read back."""
    layout = _layout(spark, "silver-trips")
    _build_silver(spark, folder, layout)
    return silver_columns(read_by_month(spark, layout.silver))


def gold_publish(spark: SparkSession, folder: Folder) -> DataFrame:
    """Rows and trip sums of the five gold tables as written."""
    layout = _layout(spark, "gold-publish")
    return _publish_gold(spark, folder, layout)


def gold_row_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Rows of each published gold table, read back from storage."""
    layout = _layout(spark, "gold-counts")
    _publish_gold(spark, folder, layout)
    return jobs.gold_row_counts(spark, layout.gold)


def gold_reconcile(spark: SparkSession, folder: Folder) -> DataFrame:
    """Gold totals checked against silver."""
    layout = _layout(spark, "gold-reconcile")
    _build_gold(spark, folder, layout)
    return jobs.gold_reconcile(spark, layout.silver, layout.gold)


def gold_preview(spark: SparkSession, folder: Folder, table: str = "zone_metrics", n: int = 5) -> DataFrame:
    """First rows of a stored gold table in its defined order."""
    layout = _layout(spark, "gold-preview")
    _publish_gold(spark, folder, layout)
    return jobs.preview(spark, layout.gold, table, n)


def raw_to_gold_refresh(spark: SparkSession, folder: Folder) -> DataFrame:
    """The whole chain raw -> bronze -> silver -> gold; rows written per table."""
    layout = _layout(spark, "refresh")
    bronze_report = jobs.run_bronze(spark, delivery_paths(folder), layout.bronze)
    silver_report = jobs.run_silver(spark, layout.bronze, layout.silver, selected(folder).rules)
    gold_counts = jobs.run_gold(spark, layout.silver, layout.gold)
    head = spark.createDataFrame(
        [
            ("bronze", "bronze", int(bronze_report.metrics["raw_rows"])),
            ("silver", "silver", int(silver_report.metrics["silver_rows"])),
        ],
        "stage string, table_name string, n_rows bigint",
    )
    return head.unionByName(gold_counts.select(F.lit("gold").alias("stage"), "table_name", "n_rows"))


def trip_rejects(spark: SparkSession, folder: Folder) -> DataFrame:
    """Quarantined rows: everything bronze holds that silver drops, with the failing stage."""
    layout = _layout(spark, "rejects")
    jobs.run_rejects(spark, bronze(spark, folder, lineage=False), layout.quarantine, selected(folder).rules)
    return jobs.read_rejects(spark, layout.quarantine)


def _revised_bronze(spark: SparkSession, folder: Folder, layout: jobs.Layout) -> None:
    jobs.replace_delivery(
        spark,
        layout.bronze,
        ORIGINAL_FEBRUARY,
        table_path(folder, REVISED_FEBRUARY),
        f"{layout.staging}/bronze",
    )


def bronze_replace_file(spark: SparkSession, folder: Folder) -> DataFrame:
    """Bronze after the revised February delivery replaced the original one."""
    layout = _layout(spark, "replace-file")
    _build_bronze(spark, folder, layout)
    _revised_bronze(spark, folder, layout)
    return read_by_month(spark, layout.bronze)


def silver_reprocess_month(spark: SparkSession, folder: Folder, months=("2024-02",)) -> DataFrame:
    """Silver after the listed months were recomputed from revised bronze."""
    layout = _layout(spark, "reprocess")
    _build_silver(spark, folder, layout)
    _revised_bronze(spark, folder, layout)
    jobs.reprocess_months(spark, layout.bronze, layout.silver, months, selected(folder).rules)
    return silver_columns(read_by_month(spark, layout.silver))


def gold_month_refresh(spark: SparkSession, folder: Folder, months=("2024-02",)) -> DataFrame:
    """Daily gold after the listed months were refreshed from reprocessed silver."""
    layout = _layout(spark, "gold-refresh")
    _build_gold(spark, folder, layout)
    _revised_bronze(spark, folder, layout)
    jobs.reprocess_months(spark, layout.bronze, layout.silver, months, selected(folder).rules)
    jobs.refresh_gold_months(spark, layout.silver, layout.gold, months)
    return read_gold(spark, layout.gold, "daily_metrics").orderBy(*marts.DAILY.sort_columns())


def _load_in_steps(spark: SparkSession, folder: Folder, layout: jobs.Layout) -> None:
    """Load the first delivery, then all of them, then all again, as scheduled loads of a growing folder do."""
    paths = delivery_paths(folder)
    for run, seen in enumerate((paths[:1], paths, paths)):
        maintenance.load_new_deliveries(spark, seen, layout.bronze, f"{layout.staging}/load-{run}")


def bronze_ingest_incremental(spark: SparkSession, folder: Folder) -> DataFrame:
    """Bronze after loads that each took only the deliveries it didn't have yet."""
    layout = _layout(spark, "ingest-incremental")
    _load_in_steps(spark, folder, layout)
    return read_by_month(spark, layout.bronze)


def bronze_compact(spark: SparkSession, folder: Folder, target: int = 128 << 20) -> DataFrame:
    """Rows and files of each bronze month, before and after the files that loads left were merged."""
    layout = _layout(spark, "compact")
    _load_in_steps(spark, folder, layout)
    return maintenance.compact_months(spark, layout.bronze, target)


def revision_rollout(spark: SparkSession, folder: Folder) -> DataFrame:
    """The days whose published figures changed as the revised February delivery went through all tables."""
    layout = _layout(spark, "rollout")
    _build_gold(spark, folder, layout)
    revised = table_path(folder, REVISED_FEBRUARY)
    return maintenance.roll_out_revision(spark, layout, ORIGINAL_FEBRUARY, revised, f"{layout.staging}/bronze", selected(folder).rules)


def folder_refresh(spark: SparkSession, folder: Folder, months=("2024-01", "2024-02", "2024-03")) -> DataFrame:
    """Rows and trips of every table and month, built from all trip deliveries that the folder holds."""
    layout, chosen = _layout(spark, "folder-refresh"), selected(folder)
    return maintenance.refresh_from_folder(spark, chosen.path, layout, months, chosen.rules)


def _arrivals(folder: Folder) -> list[tuple[str, str | None]]:
    """The deliveries in the order they arrive in, the revised February last, with what each supersedes."""
    return [*((path, None) for path in delivery_paths(folder)), (table_path(folder, REVISED_FEBRUARY), ORIGINAL_FEBRUARY)]


def gated_publish(spark: SparkSession, folder: Folder, max_reject_pct: float = 12) -> DataFrame:
    """What became of each delivery when only those with few enough rejected rows are published."""
    layout, rules = _layout(spark, "gated"), selected(folder).rules
    results = [releases.publish_if_clean(spark, layout, path, old, max_reject_pct, rules) for path, old in _arrivals(folder)]
    schema = "source_name string, in_rows bigint, rejected_rows bigint, accepted boolean, published_trips bigint"
    return spark.createDataFrame(results, schema)


def gold_as_of(spark: SparkSession, folder: Folder, table: str = "daily_metrics") -> DataFrame:
    """A gold table as it stood after each load: the deliveries one by one, then the revised February."""
    layout = _layout(spark, "as-of")
    for path, old in _arrivals(folder):
        releases.publish(spark, layout, path, old, selected(folder).rules)
    return releases.gold_history(spark, layout, table)


__all__ = [
    "GOLD_TABLES",
    "bronze_compact",
    "bronze_ingest",
    "bronze_ingest_incremental",
    "bronze_replace_file",
    "folder_refresh",
    "gated_publish",
    "gold_as_of",
    "gold_month_refresh",
    "gold_preview",
    "gold_publish",
    "gold_reconcile",
    "gold_row_counts",
    "partitioned_roundtrip",
    "raw_to_gold_refresh",
    "revision_rollout",
    "silver_reprocess_month",
    "silver_trips",
    "trip_rejects",
]
