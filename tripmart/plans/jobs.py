"""Batch jobs that write the bronze, silver, quarantine and gold tables.

Each job reads its input by path, transforms it with the operators and writes
Parquet.  Row counts are gathered with ``DataFrame.observe`` during the write
itself, so no job re-runs its plan just to count.  Jobs that replace months of
a table they read write each month once: the old files stay until every task
of the write has finished, so a retried task still finds them.  Bronze carries a small
ledger of rows per source file and month, which tells a delivery
replacement which months to rewrite without scanning bronze.  Tables written
by a streaming sink are refused by the rewriting jobs, since their readers
follow the sink's commit log; so are tables that a stream reads, since it
would take rewritten rows as new ones.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from decimal import ROUND_HALF_UP, Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.config import DEFAULT_RULES, GOLD_TABLES, MONTH, TripRules
from tripmart.functions.exact import exact_sum, round2, value_count
from tripmart.operators import marts, quality
from tripmart.operators.ingest import stamp
from tripmart.sources.raw import delivery_name, read_deliveries, read_raw, source_name
from tripmart.sources.tables import (
    NULL_MONTH,
    clear_months,
    months_held,
    read_by_month,
    read_by_stream,
    read_gold,
    replace_months,
    stored_months,
    stored_schema,
    union_all,
    write_by_month,
    written_by_stream,
    write_gold,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """Where the tables of one warehouse live."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def releases(self) -> str:
        return f"{self.root}/releases"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def staging(self) -> str:
        return f"{self.root}/_staging"


@dataclass
class JobReport:
    """Counts a job observed while writing."""

    metrics: dict = field(default_factory=dict)


# ------------------------------------------------------------------ bronze

# Folder beside the bronze partitions holding rows per source file and month. Spark's file
# listing skips names starting with an underscore, so readers of bronze never see it.
LEDGER = "_ledger"


def ledger_path(bronze_path: str) -> str:
    return f"{bronze_path}/{LEDGER}"


def read_ledger(spark: SparkSession, bronze_path: str) -> DataFrame | None:
    """Rows per (source file, month) of bronze, as recorded by the batch jobs; None if absent or empty.

    It is empty while bronze is being changed, and stays so if that fails.
    """
    try:
        ledger = spark.read.parquet(ledger_path(bronze_path))
    except AnalysisException:
        return None
    return None if ledger.isEmpty() else ledger


def _empty_ledger(spark: SparkSession, bronze_path: str) -> None:
    rows = spark.range(0).selectExpr("'' AS source_file", f"'' AS {MONTH}", "id AS n_rows")
    rows.write.mode("overwrite").parquet(ledger_path(bronze_path))


def ledger_rows(bronze: DataFrame) -> DataFrame:
    """Rows per (source file, month) of stamped rows, as the ledger holds them."""
    return bronze.groupBy("source_file", MONTH).agg(F.count(F.lit(1)).alias("n_rows"))


def rebuild_ledger(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Recount a batch-written bronze into its ledger (for bronze written without one); returns it."""
    _refuse_stream_table(spark, bronze_path)
    ledger_rows(read_by_month(spark, bronze_path)).write.mode("overwrite").parquet(ledger_path(bronze_path))
    return read_ledger(spark, bronze_path)



def run_bronze(
    spark: SparkSession, raw_paths: Sequence[str], bronze_path: str, balance_files: bool = False
) -> JobReport:
    """Stamp every raw row and write bronze partitioned by pickup month, replacing it.

    Fails before writing when a required column is missing.  Reports the raw
    row and column counts, the schema and the month partitions written (a
    null month is listed as ``None``), and records rows per source file and
    month in the ledger beside bronze (:func:`read_ledger`).
    """
    raw = read_raw(spark, raw_paths)
    return write_bronze(stamp(raw), raw.schema, bronze_path, balance_files)


def write_bronze(stamped: DataFrame, schema: StructType, bronze_path: str, balance_files: bool = False) -> JobReport:
    """Write stamped rows as the whole of bronze (see :func:`run_bronze`); ``schema`` is that of the raw rows."""
    spark = stamped.sparkSession
    _refuse_streamed(spark, bronze_path)
    obs = Observation("bronze")
    observed = stamped.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(MONTH).alias("months"),
        F.count_if(F.col(MONTH).isNull()).alias("null_month_rows"),
    )
    if read_ledger(spark, bronze_path) is not None:
        _empty_ledger(spark, bronze_path)
    write_by_month(observed, bronze_path, balance_files=balance_files)
    # The ledger reads only the file and month columns of what was just written.
    ledger_rows(read_by_month(spark, bronze_path)).write.mode("overwrite").parquet(ledger_path(bronze_path))
    got = obs.get
    rows = got["rows"]
    # The months written, observed during the write (a set bounded by the number of months).
    partitions = sorted(got["months"]) + ([None] if got["null_month_rows"] else [])
    report = JobReport(
        {
            "raw_rows": rows,
            "raw_columns": len(schema),
            "schema": schema.simpleString(),
            "partitions": partitions,
        }
    )
    log.info("bronze: %s rows, %s columns, partitions %s", rows, len(schema), partitions)
    return report


def replace_delivery(
    spark: SparkSession,
    bronze_path: str,
    superseded: str,
    revised_path: str,
    staging_path: str,
) -> JobReport:
    """Swap the rows of a superseded delivery in bronze for those of its revision.

    Only month partitions holding rows of either delivery are rewritten, each
    once; rows of other deliveries in them are kept as they are.  Rows already
    taken from the revision are replaced too, so applying the same revision
    again leaves bronze unchanged.  ``superseded`` is the delivery's name (its
    file name without ``.parquet``).  The months to rewrite come from the
    ledger when bronze has one, so finding them does not scan bronze; the
    ledger is then brought up to date, by way of ``staging_path``.
    """
    current = read_by_month(spark, bronze_path)
    target = StructType([f for f in current.schema.fields if f.name not in (MONTH, "ingested_at", "source_file")])
    revision = read_deliveries(spark, [revised_path], target)
    stamped = stamp(revision, source_file=F.col("source_file"))
    revised_name = delivery_name(revised_path)
    return exchange_rows(spark, bronze_path, {superseded, revised_name}, stamped, staging_path)


def exchange_rows(
    spark: SparkSession, bronze_path: str, gone: set[str], stamped: DataFrame | None, staging_path: str
) -> JobReport:
    """Take the rows of the deliveries ``gone`` out of bronze and put others in, rewriting each month concerned once."""
    refuse_rewrites(spark, bronze_path)
    current = read_by_month(spark, bronze_path)
    stamped = current.limit(0) if stamped is None else stamped
    leaves = source_name("source_file").isin(*gone)
    # Months holding rows of these deliveries: bounded by the number of months, so the
    # list comes to the driver and prunes partitions in the reads below.
    ledger = read_ledger(spark, bronze_path)
    holding = (ledger if ledger is not None else current).where(leaves)
    touched = [r[MONTH] for r in holding.select(MONTH).union(stamped.select(MONTH)).distinct().collect()]
    in_touched = F.col(MONTH).isin(*[m for m in touched if m is not None])
    if None in touched:
        in_touched = in_touched | F.col(MONTH).isNull()
    merged = current.where(in_touched & ~leaves).withColumn("_new", F.lit(False))
    merged = merged.unionByName(stamped.select(*current.columns, F.lit(True).alias("_new")))
    obs = Observation("replace")
    observed = merged.observe(obs, F.count_if("_new").alias("revised_rows"), months_held().alias("written"))
    if ledger is not None:
        # Entries of the deliveries that go are replaced by those of the new rows.
        updated = ledger.where(~leaves).unionByName(ledger_rows(stamped))
        updated.write.mode("overwrite").parquet(f"{staging_path}/{LEDGER}")
        _empty_ledger(spark, bronze_path)
    replace_months(observed.drop("_new"), bronze_path)
    clear_months(spark, bronze_path, current.schema, {m or NULL_MONTH for m in touched} - set(obs.get["written"]))
    if ledger is not None:
        spark.read.parquet(f"{staging_path}/{LEDGER}").write.mode("overwrite").parquet(ledger_path(bronze_path))
    return JobReport({"revised_rows": obs.get["revised_rows"], "months": touched})


def refuse_rewrites(spark: SparkSession, path: str) -> None:
    """Fail if a stream writes or reads a table, so that a batch job mustn't rewrite its months."""
    _refuse_stream_table(spark, path)
    _refuse_streamed(spark, path)


def _refuse_stream_table(spark: SparkSession, path: str) -> None:
    """Batch rewrites of a stream-written table would be invisible to its readers; refuse them."""
    if written_by_stream(spark, path):
        raise ValueError(f"{path} was written by a streaming sink; rewrite it with the stream, not a batch job")


def _refuse_streamed(spark: SparkSession, path: str) -> None:
    """Streams take files they have not seen as new rows, so a table they read must only grow."""
    if read_by_stream(spark, path):
        raise ValueError(
            f"a stream reads {path} and would take replaced rows as new ones; "
            "write the changed table to a new folder and start the stream there, with a new output and checkpoint"
        )


# ------------------------------------------------------------------ silver


def _observed_silver(in_period: DataFrame, rules: TripRules, obs: Observation) -> DataFrame:
    enriched, flags = quality.stage_flags(in_period, rules)
    req = flags["required"]
    rng = req & flags["ranges"]
    yr = rng & flags["year"]
    keep = yr & flags["plausible"]
    observed = enriched.observe(
        obs,
        F.count(F.lit(1)).alias("after_months"),
        F.count_if(req).alias("after_required"),
        F.count_if(rng).alias("after_ranges"),
        F.count_if(yr).alias("after_year"),
        F.count_if(keep).alias("silver_rows"),
        *[exact_sum(F.when(keep, F.col(c))).alias(f"sum_{c}") for c in SUMMARY_COLUMNS.values()],
        *[value_count(F.when(keep, F.col(c))).alias(f"n_{c}") for c in SUMMARY_COLUMNS.values()],
    )
    cols = [c for c in enriched.columns if c != MONTH] + [MONTH]
    return observed.where(keep).select(*cols)


# The five per-trip means reported after a silver write, and the columns they average.
SUMMARY_COLUMNS = {
    "avg_distance_miles": "trip_distance",
    "avg_fare_usd": "fare_amount",
    "avg_duration_min": "trip_duration_min",
    "avg_speed_mph": "speed_mph",
    "avg_tip_pct": "tip_pct",
}


def _half_up(total: Decimal | None, n: int, places: str) -> float | None:
    if not n:
        return None
    return float((Decimal(total) / Decimal(n)).quantize(Decimal(places), rounding=ROUND_HALF_UP))


def _silver_report(obs: Observation) -> JobReport:
    """Stage counts, the cleaning drop and the five means, from sums observed during the write."""
    got = obs.get
    counts = {k: got[k] for k in ("after_months", "after_required", "after_ranges", "after_year", "silver_rows")}
    dropped = counts["after_months"] - counts["after_year"]
    summary = {
        name: _half_up(got[f"sum_{col}"], got[f"n_{col}"], "0.01") for name, col in SUMMARY_COLUMNS.items()
    }
    metrics = dict(
        counts,
        dropped_cleaning=dropped,
        dropped_cleaning_pct=_half_up(Decimal(dropped * 100), counts["after_months"], "0.1"),
        summary=summary,
    )
    log.info("silver: %s", metrics)
    return JobReport(metrics)


def run_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    rules: TripRules = DEFAULT_RULES,
    balance_files: bool = False,
) -> JobReport:
    """Clean and enrich bronze into silver, replacing it, partitioned by month.

    The month filter prunes bronze partitions; the stage counts and the exact
    sums behind the five per-trip means are observed while silver is written,
    so the report needs no second pass.
    """
    _refuse_streamed(spark, silver_path)
    in_period = quality.keep_months(read_by_month(spark, bronze_path), rules)
    obs = Observation("silver")
    write_by_month(_observed_silver(in_period, rules, obs), silver_path, balance_files=balance_files)
    return _silver_report(obs)


def reprocess_months(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    months: Sequence[str],
    rules: TripRules = DEFAULT_RULES,
) -> JobReport:
    """Recompute silver for the listed months from current bronze, replacing only those partitions.

    The new rows go straight into silver by dynamic partition overwrite: the
    job reads bronze, not silver, so nothing it reads is replaced, and the
    overwrite commits only when every task has finished.  A listed month with
    no valid rows is emptied.  Other months' files are not touched, and gold
    is left alone.
    """
    refuse_rewrites(spark, silver_path)
    months = tuple(months)
    unknown = [m for m in months if m not in rules.months]
    if unknown:
        raise ValueError(f"months outside the silver rules: {unknown}")
    scoped = replace(rules, months=months)
    in_period = quality.keep_months(read_by_month(spark, bronze_path), scoped)
    obs = Observation("reprocess")
    fresh = _observed_silver(in_period, scoped, obs)
    months_obs = Observation("reprocess_months")
    replace_months(fresh.observe(months_obs, months_held().alias("written")), silver_path)
    emptied = set(months) & set(stored_months(spark, silver_path)) - set(months_obs.get["written"])
    clear_months(spark, silver_path, stored_schema(fresh), emptied)
    return JobReport(dict(_silver_report(obs).metrics, months=list(months)))


# -------------------------------------------------------------------- gold


def run_gold(spark: SparkSession, silver_path: str, gold_path: str, preview_rows: int = 5) -> DataFrame:
    """Build the five gold tables from stored silver (see :func:`publish_gold`)."""
    return publish_gold(read_by_month(spark, silver_path), gold_path, preview_rows)


def publish_gold(silver: DataFrame, gold_path: str, preview_rows: int = 5) -> DataFrame:
    """Build the five gold tables from one scan of silver and write each, sorted.

    Silver is reduced once to :func:`marts.trip_rollup`, whose size is bounded
    by its keys; it is checkpointed and every gold table is a re-aggregation
    of it.  Returns one row per table with the rows written and the sum of
    its trip counts.
    """
    spark = silver.sparkSession
    rollup = marts.trip_rollup(silver).checkpoint(eager=True)

    def publish(name: str) -> tuple[str, int, int]:
        spec = marts.GOLD_SPECS[name]
        written = write_gold(marts.gold_from_rollup(rollup, spec), f"{gold_path}/{name}")
        got = written.agg(F.count(F.lit(1)).alias("n"), F.sum("total_trips").alias("trips")).first()
        if preview_rows:
            head = preview(spark, gold_path, name, preview_rows).collect()
            log.info("gold %s: %s rows; first rows %s", name, got["n"], head)
        return name, int(got["n"]), int(got["trips"] or 0)

    # The five tables are independent small jobs over the checkpointed rollup; they run concurrently.
    with ThreadPoolExecutor(max_workers=len(GOLD_TABLES)) as pool:
        rows = list(pool.map(publish, GOLD_TABLES))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, total_trips_sum bigint")


def preview(spark: SparkSession, gold_path: str, name: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a stored gold table in its defined order."""
    spec = marts.GOLD_SPECS[name]
    return read_gold(spark, gold_path, name).orderBy(*spec.sort_columns()).limit(n)


def refresh_gold_months(
    spark: SparkSession, silver_path: str, gold_path: str, months: Sequence[str], target_path: str | None = None
) -> None:
    """Replace the listed months' rows in every gold table from the current silver.

    Rows of other months are carried over unchanged.  New gold rows are
    computed from the listed months of silver only (partition pruning).  With
    ``target_path`` the tables are written there, and those read stay as they are.
    """
    target_path = target_path or gold_path
    months = list(months)
    silver = read_by_month(spark, silver_path).where(F.col(MONTH).isin(*months))
    rollup = marts.trip_rollup(silver).checkpoint(eager=True)

    def refresh(name: str) -> None:
        spec = marts.GOLD_SPECS[name]
        old = read_gold(spark, gold_path, name)
        fresh = marts.gold_from_rollup(rollup, spec, sort=False).select(*old.columns)
        kept = old.where(~F.col(MONTH).isin(*months) | F.col(MONTH).isNull())
        write_gold(kept.unionByName(fresh).orderBy(*spec.sort_columns()), f"{target_path}/{name}")

    with ThreadPoolExecutor(max_workers=len(GOLD_TABLES)) as pool:
        list(pool.map(refresh, GOLD_TABLES))


def gold_row_counts(spark: SparkSession, gold_path: str) -> DataFrame:
    """Rows of each published gold table, read back from storage."""
    parts = [
        read_gold(spark, gold_path, name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in GOLD_TABLES
    ]
    return union_all(parts)


def gold_reconcile(spark: SparkSession, silver_path: str, gold_path: str) -> DataFrame:
    """Check that each gold table's trips add up to silver's rows and its revenue to silver's fares."""
    totals = read_by_month(spark, silver_path).agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"), round2(exact_sum("fare_amount")).alias("revenue")
        ).alias("silver")
    )
    # One scalar subquery over silver, evaluated once and attached to every table row.
    silver = totals.scalar()
    parts = []
    for name in GOLD_TABLES:
        g = read_gold(spark, gold_path, name)
        revenue = round2(exact_sum("total_revenue")) if "total_revenue" in g.columns else F.lit(None).cast("double")
        parts.append(
            g.agg(
                F.coalesce(F.sum("total_trips"), F.lit(0)).cast("bigint").alias("total_trips_sum"),
                revenue.alias("revenue_sum"),
                F.count(F.lit(1)).alias("_rows"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    gold = union_all(parts)
    with_silver = gold.select(
        "*", silver.getField("rows").alias("silver_rows"), silver.getField("revenue").alias("silver_revenue")
    )
    ok = (F.col("total_trips_sum") == F.col("silver_rows")) & (
        F.col("revenue_sum").isNull()
        | (F.abs(F.col("revenue_sum") - F.col("silver_revenue")) <= F.col("_rows") * 0.005 + 1e-9)
    )
    return with_silver.select(
        "table_name",
        "total_trips_sum",
        "silver_rows",
        "revenue_sum",
        "silver_revenue",
        F.coalesce(ok, F.lit(False)).alias("ok"),
    ).orderBy("table_name")


# -------------------------------------------------------------- quarantine


def run_rejects(spark: SparkSession, bronze: DataFrame, quarantine_path: str, rules: TripRules = DEFAULT_RULES) -> None:
    """Write every bronze row that silver drops, tagged with its first failing stage."""
    quality.tag_rejects(bronze, rules).write.mode("overwrite").partitionBy("reject_stage").parquet(quarantine_path)


def read_rejects(spark: SparkSession, quarantine_path: str) -> DataFrame:
    df = spark.read.parquet(quarantine_path)
    cols = [c for c in df.columns if c != "reject_stage"] + ["reject_stage"]
    return df.select(*cols)
