"""Loads that are checked before they are published, with the gold tables of every load kept.

A load takes one delivery through bronze and silver and writes its own five
gold tables beside those of earlier loads; months that it doesn't touch are
carried over from the load before.  A line in a log makes the load count, so
readers see all of its gold tables or none, and later loads change nothing
that was published.  Gold tables are small (a row for each hour, day or zone
of a month), so a copy for each load costs little.

Loads of one warehouse run one after the other.  One that broke off is
finished by running it again.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES, MONTH, PICKUP, TripRules
from tripmart.functions.features import month_key
from tripmart.operators import quality
from tripmart.plans import jobs
from tripmart.plans.maintenance import load_new_deliveries
from tripmart.sources.raw import delivery_name, read_deliveries, source_name
from tripmart.sources.tables import read_by_month, read_gold, read_names, stored_months, write_names

#: Folders beside the loads' gold tables: the log of complete loads, and the months that a load under way changes.
LOG, CHANGING = "_log", "_changing"


def release_path(layout: jobs.Layout, load_no: int) -> str:
    """Folder of the gold tables that a load published."""
    return f"{layout.releases}/load_no={load_no}"


def published_loads(spark: SparkSession, layout: jobs.Layout) -> dict[int, str]:
    """The complete loads in order, each with the name of its delivery."""
    names = read_names(spark, f"{layout.releases}/{LOG}")
    return dict(sorted((int(number), name) for number, name in (entry.split(" ", 1) for entry in names)))


def reject_counts(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> tuple[int, int]:
    """Of a delivery's rows: those picked up in the months of the rules, and how many of them cleaning drops."""
    counts = quality.quality_funnel(raw.withColumn(MONTH, month_key(PICKUP)), rules).first()
    return counts["after_months"], counts["after_months"] - counts["silver_rows"]


def acceptable(in_rows: int, rejected_rows: int, max_reject_pct: float) -> bool:
    """Whether a delivery has rows at all and at most so many percent of them are rejected, without rounding."""
    return in_rows > 0 and 100 * rejected_rows <= Fraction(str(max_reject_pct)) * in_rows


def publish(spark: SparkSession, layout: jobs.Layout, path: str, supersedes: str | None = None, rules: TripRules = DEFAULT_RULES) -> int:
    """Take a delivery into bronze, silver and new gold tables; returns the number of its load.

    ``supersedes`` names the delivery whose rows it replaces, if bronze has
    any.  A delivery that was published before isn't loaded again.
    """
    name, loads = delivery_name(path), published_loads(spark, layout)
    for number, published in loads.items():
        if published == name:
            return number
    number, staging = max(loads, default=0) + 1, f"{layout.staging}/load-{max(loads, default=0) + 1}"
    # Months that lose rows are noted first: once the rows are gone, bronze doesn't tell.
    noted = f"{layout.releases}/{CHANGING}"
    months = read_names(spark, noted)
    if supersedes and stored_months(spark, layout.bronze):
        months |= _months_of(spark, layout, supersedes)
        write_names(spark, noted, months)
        jobs.replace_delivery(spark, layout.bronze, supersedes, path, staging)
    else:
        load_new_deliveries(spark, [path], layout.bronze, staging)
    months = sorted((months | _months_of(spark, layout, name)) & set(rules.months))
    if stored_months(spark, layout.silver):
        jobs.reprocess_months(spark, layout.bronze, layout.silver, months, rules)
    else:
        jobs.run_silver(spark, layout.bronze, layout.silver, rules)
    target = release_path(layout, number)
    if loads:
        jobs.refresh_gold_months(spark, layout.silver, release_path(layout, max(loads)), months, target)
    else:
        jobs.run_gold(spark, layout.silver, target, preview_rows=0)
    write_names(spark, f"{layout.releases}/{LOG}", {f"{n} {delivery}" for n, delivery in (loads | {number: name}).items()})
    if supersedes:
        write_names(spark, noted, set())
    return number


def _months_of(spark: SparkSession, layout: jobs.Layout, name: str) -> set[str]:
    """Months in which bronze has rows of a delivery."""
    ledger = jobs.read_ledger(spark, layout.bronze)
    rows = jobs.rebuild_ledger(spark, layout.bronze) if ledger is None else ledger
    found = rows.where((source_name("source_file") == name) & F.col(MONTH).isNotNull()).select(MONTH).distinct()
    return {r[0] for r in found.collect()}


def publish_if_clean(
    spark: SparkSession, layout: jobs.Layout, path: str, supersedes: str | None = None, max_reject_pct: float = 12, rules: TripRules = DEFAULT_RULES
) -> dict:
    """Publish a delivery (:func:`publish`) only if cleaning rejects few enough of its rows.

    A refused delivery changes no table.  Returns source_name, in_rows,
    rejected_rows, accepted and published_trips (silver's rows afterwards).
    """
    in_rows, rejected = reject_counts(read_deliveries(spark, [path]), rules)
    accepted = acceptable(in_rows, rejected, max_reject_pct)
    if accepted:
        publish(spark, layout, path, supersedes, rules)
    trips = read_by_month(spark, layout.silver).count() if stored_months(spark, layout.silver) else 0
    return {"source_name": delivery_name(path), "in_rows": in_rows, "rejected_rows": rejected, "accepted": accepted, "published_trips": trips}


def gold_as_of(spark: SparkSession, layout: jobs.Layout, name: str, load_no: int | None = None) -> DataFrame:
    """A gold table as a load left it; as it is now, without a number."""
    loads = published_loads(spark, layout)
    number = max(loads, default=0) if load_no is None else load_no
    if number not in loads:
        raise ValueError(f"{layout.root} has no load {number}; loads: {list(loads)}")
    return read_gold(spark, release_path(layout, number), name)


def gold_history(spark: SparkSession, layout: jobs.Layout, name: str) -> DataFrame:
    """The rows of a gold table as of every load, with the load's number as ``load_no``; read in one scan."""
    rows = spark.read.parquet(*(f"{release_path(layout, n)}/{name}" for n in published_loads(spark, layout)))
    number = F.regexp_extract(rows["_metadata.file_path"], r"/load_no(?:=|%3D)(\d+)/[^/]+/[^/]+$", 1).cast("int")
    return rows.select(number.alias("load_no"), *rows.columns)
