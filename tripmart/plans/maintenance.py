"""Jobs that keep a warehouse up to date: loads of new deliveries, revisions, merged files.

Each can be run again after it failed, and changes nothing where nothing is to
be done.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES, GOLD_TABLES, MONTH, TripRules
from tripmart.operators.ingest import stamp
from tripmart.plans import jobs
from tripmart.sources.raw import RAW_SCHEMA, delivery_name, find_deliveries, read_deliveries, source_name
from tripmart.sources.tables import (
    NULL_MONTH,
    month_files,
    read_by_month,
    read_gold,
    read_names,
    replace_months,
    stored_months,
    union_all,
    write_by_month,
    write_names,
)

#: Folder beside bronze's months with the deliveries whose load has begun but not ended.
LOADING = "_loading"


# ------------------------------------------------------------------- loads


def load_new_deliveries(spark: SparkSession, raw_paths: Sequence[str], bronze_path: str, staging_path: str) -> list[str]:
    """Append the deliveries that bronze doesn't have yet, and return their names.

    The ledger tells which ones it has, so bronze isn't read.  The names of
    those being loaded are noted first: after a load that failed, the next one
    takes out what had arrived of them and loads them again.
    """
    noted = f"{bronze_path}/{LOADING}"
    broken = read_names(spark, noted)
    if broken and stored_months(spark, bronze_path):
        jobs.rebuild_ledger(spark, bronze_path)
        jobs.exchange_rows(spark, bronze_path, broken, None, staging_path)
    ledger = jobs.read_ledger(spark, bronze_path)
    if ledger is None and stored_months(spark, bronze_path):
        ledger = jobs.rebuild_ledger(spark, bronze_path)
    # One name for each delivery ever loaded.
    known = set() if ledger is None else {r[0] for r in ledger.select(source_name("source_file")).distinct().collect()}
    new = [path for path in dict.fromkeys(raw_paths) if delivery_name(path) not in known]
    if new:
        raw = read_deliveries(spark, new)
        rows = stamp(raw, source_file=F.col("source_file"))
        write_names(spark, noted, {delivery_name(path) for path in new})
        write_by_month(rows, bronze_path, mode="append")
        jobs.ledger_rows(rows).write.mode("append").parquet(jobs.ledger_path(bronze_path))
    if new or broken:
        write_names(spark, noted, set())
    return [delivery_name(path) for path in new]


# ------------------------------------------------------------ merged files


def _wanted(sizes: Sequence[int], target: int) -> int:
    """How many files a month with files of these sizes should have; as many as it has, if merging isn't worth it."""
    total = sum(sizes)
    if total <= target:
        return min(len(sizes), 1)
    # Files of half the target on average stay, so that merged months aren't merged again.
    return len(sizes) if 2 * total >= target * len(sizes) else -(-total // target)


def compact_months(spark: SparkSession, bronze_path: str, target: int = 128 << 20) -> DataFrame:
    """Merge the small files of bronze's months into files of about ``target`` bytes, without changing a row.

    A month whose files together are no larger than the target gets one file.
    Months with nothing to merge aren't touched.  Each other month is written
    beside the table and takes the old files' place when it is complete, so if
    the run fails, every month reads as before.

    Returns pickup_month, n_rows, files_before and files_after for each month.
    """
    jobs.refuse_rewrites(spark, bronze_path)
    before = after = month_files(spark, bronze_path)

    def merge(month: str) -> None:
        own = F.col(MONTH).isNull() if month == NULL_MONTH else F.col(MONTH) == month
        # Neighbouring parts of the scan are read by one task, so no row is shuffled.
        replace_months(read_by_month(spark, bronze_path).where(own).coalesce(_wanted(after[month], target)), bronze_path)

    while todo := [month for month, sizes in after.items() if _wanted(sizes, target) < len(sizes)]:
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(merge, todo))
        left = month_files(spark, bronze_path)
        # Merging can make files smaller, so that they fit into fewer; it ends as their number falls.
        if all(len(left[month]) >= len(after[month]) for month in todo):
            break
        after = left
    counts = read_by_month(spark, bronze_path).groupBy(MONTH).agg(F.count("*").alias("n_rows"))
    files = [(None if m == NULL_MONTH else m, len(before[m]), len(after[m])) for m in before]
    listed = spark.createDataFrame(files, f"month string, files_before long, files_after long")
    return counts.join(listed, F.col(MONTH).eqNullSafe(F.col("month"))).select(MONTH, "n_rows", "files_before", "files_after")


# --------------------------------------------------------------- revisions


def roll_out_revision(
    spark: SparkSession, layout: jobs.Layout, superseded: str, revised_path: str, staging_path: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Carry a revised delivery through bronze, silver and gold, and return the days that it changed.

    Every month in which either version has rows is brought up to date.  A row
    for each pickup_date whose trips, revenue or tips in the daily gold table
    differ: old_trips, new_trips, old_revenue, new_revenue, old_tips, new_tips.
    """
    figures = {"total_trips": "trips", "total_revenue": "revenue", "total_tips": "tips"}
    daily = read_gold(spark, layout.gold, "daily_metrics").select("pickup_date", *figures)
    # The table is replaced below, so its old figures (a row a day) are kept apart.
    old = daily.withColumnsRenamed({c: f"old_{name}" for c, name in figures.items()}).checkpoint()
    touched = jobs.replace_delivery(spark, layout.bronze, superseded, revised_path, staging_path).metrics["months"]
    months = sorted(m for m in touched if m in rules.months)
    jobs.reprocess_months(spark, layout.bronze, layout.silver, months, rules)
    jobs.refresh_gold_months(spark, layout.silver, layout.gold, months)
    new = read_gold(spark, layout.gold, "daily_metrics").select("pickup_date", *figures)
    both = old.join(new.withColumnsRenamed({c: f"new_{name}" for c, name in figures.items()}), "pickup_date", "full")
    both = both.na.fill(0, ["old_trips", "new_trips"])
    same = [F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in figures.values()]
    columns = [f"{side}_{name}" for name in figures.values() for side in ("old", "new")]
    return both.where(~(same[0] & same[1] & same[2])).select("pickup_date", *columns).orderBy("pickup_date")


# --------------------------------------------------------- whole refreshes


def refresh_from_folder(spark: SparkSession, folder: str, layout: jobs.Layout, months: Sequence[str], rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rebuild bronze, silver and gold from whatever trip deliveries a folder holds.

    Revised deliveries take the place of those they supersede, and schemas that
    drifted are unified.  Silver and gold hold ``months``.  Returns
    table_name, pickup_month, n_rows and total_trips of every table as stored.
    """
    found = find_deliveries(spark, folder)
    if not found:
        raise ValueError(f"no trip deliveries in {folder}")
    stamped = stamp(read_deliveries(spark, found), source_file=F.col("source_file"))
    jobs.write_bronze(stamped, RAW_SCHEMA, layout.bronze)
    jobs.run_silver(spark, layout.bronze, layout.silver, replace(rules, months=tuple(months)))
    jobs.run_gold(spark, layout.silver, layout.gold, preview_rows=0)
    return rows_by_month(spark, layout)


def rows_by_month(spark: SparkSession, layout: jobs.Layout) -> DataFrame:
    """Rows and trips of every table and month of a warehouse, read back from storage."""
    tables = {"bronze": read_by_month(spark, layout.bronze), "silver": read_by_month(spark, layout.silver)}
    tables |= {name: read_gold(spark, layout.gold, name) for name in GOLD_TABLES}
    rows = F.count("*").alias("n_rows")
    return union_all(
        [
            table.groupBy(MONTH)
            .agg(rows, (F.sum("total_trips") if name in GOLD_TABLES else F.count("*")).alias("total_trips"))
            .select(F.lit(name).alias("table_name"), "*")
            for name, table in tables.items()
        ]
    )
