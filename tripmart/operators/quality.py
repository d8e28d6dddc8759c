"""Cleaning rules from bronze to silver, as named predicates.

The five stages run in a fixed order (months, required, ranges, year,
plausible).  The same predicate columns drive the stage filters, the quality
funnel, the reject tags and the per-rule violation counts, so they cannot
drift apart.  Predicates compare bare columns with constants so that Spark
pushes them into the Parquet scan; the month stage also adds the equivalent
pickup-time ranges, which lets row groups be skipped when the input is not
partitioned by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.config import DEFAULT_RULES, DROPOFF, MONTH, PICKUP, TripRules
from tripmart.functions.features import with_trip_features
from tripmart.functions.exact import half_up_ratio

STAGES = ("months", "required", "ranges", "year", "plausible")
# Row counts of the quality funnel: bronze, then after each stage.
STAGE_COUNTS = ("bronze_rows", "after_months", "after_required", "after_ranges", "after_year", "silver_rows")


def _ts(df: DataFrame, column: str, when: dt.datetime) -> Column:
    """A timestamp literal of the column's own type (wall-clock for ``timestamp_ntz``)."""
    dtype = df.schema[column].dataType
    return F.lit(when.strftime("%Y-%m-%d %H:%M:%S")).cast(dtype)


def _month_start(month: str) -> dt.datetime:
    year, mon = (int(x) for x in month.split("-"))
    return dt.datetime(year, mon, 1)


def _next_month(start: dt.datetime) -> dt.datetime:
    return dt.datetime(start.year + start.month // 12, start.month % 12 + 1, 1)


def month_ranges(months: tuple[str, ...]) -> list[tuple[dt.datetime, dt.datetime]]:
    """Half-open pickup ranges covering the months, adjacent months merged."""
    spans = sorted((_month_start(m), _next_month(_month_start(m))) for m in months)
    merged: list[list[dt.datetime]] = []
    for lo, hi in spans:
        if merged and lo <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], hi)
        else:
            merged.append([lo, hi])
    return [(lo, hi) for lo, hi in merged]


def in_months(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> Column:
    """Month stage: the stored month is allowed, and so is the pickup time behind it."""
    ranges = None
    for lo, hi in month_ranges(rules.months):
        r = (F.col(PICKUP) >= _ts(df, PICKUP, lo)) & (F.col(PICKUP) < _ts(df, PICKUP, hi))
        ranges = r if ranges is None else ranges | r
    return F.col(MONTH).isin(*rules.months) & ranges


def has_required(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> Column:
    """Required stage: none of the needed fields is null, nor NaN where it is a double."""
    cond = None
    for name in rules.required:
        c = F.col(name).isNotNull()
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            c = c & ~F.isnan(F.col(name))
        cond = c if cond is None else cond & c
    return cond


def in_ranges(rules: TripRules = DEFAULT_RULES) -> Column:
    """Range stage: distance, fare and passengers within bounds (null fails)."""
    d, f, p = F.col("trip_distance"), F.col("fare_amount"), F.col("passenger_count")
    return (
        (d > rules.min_distance)
        & (d < rules.max_distance)
        & (f > rules.min_fare)
        & (f < rules.max_fare)
        & (p > rules.min_passengers)
        & (p <= rules.max_passengers)
    )


def rule_columns(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> dict[str, Column]:
    """The cleaning rules as separate tests, each failing on null or NaN input."""
    d, f, p = F.col("trip_distance"), F.col("fare_amount"), F.col("passenger_count")
    return {
        "required_fields": has_required(df, rules),
        "distance_range": (d > rules.min_distance) & (d < rules.max_distance),
        "fare_range": (f > rules.min_fare) & (f < rules.max_fare),
        "passenger_range": (p > rules.min_passengers) & (p <= rules.max_passengers),
        f"year_{rules.year}": in_year(df, rules),
        "duration_range": (F.col("trip_duration_min") > rules.min_duration_min)
        & (F.col("trip_duration_min") < rules.max_duration_min),
        "speed_limit": F.col("speed_mph") < rules.max_speed_mph,
    }


def in_year(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> Column:
    """Year stage: pickup and dropoff both inside the calendar year, as pushable ranges."""
    lo, hi = dt.datetime(rules.year, 1, 1), dt.datetime(rules.year + 1, 1, 1)
    pick, drop = F.col(PICKUP), F.col(DROPOFF)
    return (
        (pick >= _ts(df, PICKUP, lo))
        & (pick < _ts(df, PICKUP, hi))
        & (drop >= _ts(df, DROPOFF, lo))
        & (drop < _ts(df, DROPOFF, hi))
    )


def is_plausible(rules: TripRules = DEFAULT_RULES) -> Column:
    """Plausible stage, on the rounded derived values: strict duration bounds, speed limit."""
    dur, speed = F.col("trip_duration_min"), F.col("speed_mph")
    return (dur > rules.min_duration_min) & (dur < rules.max_duration_min) & (speed < rules.max_speed_mph)


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# ---------------------------------------------------------------- filters


def keep_months(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Bronze rows picked up in the allowed months; the null month is dropped."""
    return bronze.where(in_months(bronze, rules))


def drop_incomplete(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows with every required field present (no null, no NaN)."""
    return df.where(has_required(df, rules))


def keep_in_ranges(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows with plausible distance, fare and passenger count."""
    return df.where(in_ranges(rules))


def keep_year(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose pickup and dropoff both fall in the rule year."""
    return df.where(in_year(df, rules))


def keep_plausible(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Add the derived trip columns and keep plausible durations and speeds."""
    return with_trip_features(df).where(is_plausible(rules))


def clean(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Silver rows: all five stages in order, with the derived columns added."""
    df = keep_months(bronze, rules)
    df = drop_incomplete(df, rules)
    df = keep_in_ranges(df, rules)
    df = keep_year(df, rules)
    return keep_plausible(df, rules)


# ------------------------------------------------------- funnel and rejects


def stage_flags(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> tuple[DataFrame, dict[str, Column]]:
    """Bronze with derived columns, and one never-null boolean per stage (true = passes)."""
    enriched = with_trip_features(bronze)
    flags = {
        "months": _true(in_months(bronze, rules)),
        "required": _true(has_required(bronze, rules)),
        "ranges": _true(in_ranges(rules)),
        "year": _true(in_year(bronze, rules)),
        "plausible": _true(is_plausible(rules)),
    }
    return enriched, flags


def quality_funnel(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows left after each cleaning stage and the drops, in a single scan of bronze."""
    enriched, flags = stage_flags(bronze, rules)
    passed = []
    cond = None
    for stage in STAGES:
        cond = flags[stage] if cond is None else cond & flags[stage]
        passed.append(cond)
    counts = enriched.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        *[F.count_if(c).alias(n) for c, n in zip(passed, STAGE_COUNTS[1:])],
    )
    return funnel_from_counts(counts)


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """Add the drop columns to a row of stage counts."""
    b, m, y, s = (F.col(c) for c in ("bronze_rows", "after_months", "after_year", "silver_rows"))
    return counts.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in STAGE_COUNTS],
        (m - y).cast("bigint").alias("dropped_cleaning"),
        (b - s).cast("bigint").alias("dropped_total"),
        half_up_ratio(m - y, m, 100, 1).alias("dropped_cleaning_pct"),
        half_up_ratio(b - s, b, 100, 1).alias("dropped_total_pct"),
    )


def tag_rejects(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Bronze rows that silver does not keep, with the first stage each one fails."""
    enriched, flags = stage_flags(bronze, rules)
    stage = None
    for name in STAGES:
        fails = ~flags[name]
        stage = F.when(fails, name) if stage is None else stage.when(fails, name)
    keep = [c for c in bronze.columns if c not in ("ingested_at", "source_file")]
    return enriched.select(*keep, stage.alias("reject_stage")).where(F.col("reject_stage").isNotNull())


def rule_violations(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Per month and rule, in-period rows breaking the rule; each rule tested on every row."""
    return _violation_cells(bronze, rules).drop("in_rows")


def _violation_cells(bronze: DataFrame, rules: TripRules) -> DataFrame:
    """Per month and rule, rows breaking the rule (``n_rows``) and all rows of the month (``in_rows``).

    One pass computes all counts as conditional aggregates; months and rules
    with no violations get a zero row, since every (rule, month) cell is an
    aggregate of its own.
    """
    in_period = keep_months(bronze, rules)
    enriched = with_trip_features(in_period)
    tests = rule_columns(in_period, rules)
    cells = [F.count_if(F.col(MONTH) == month).alias(month) for month in rules.months]
    for rule, ok in tests.items():
        for month in rules.months:
            broken = (F.col(MONTH) == month) & ~_true(ok)
            cells.append(F.count_if(broken).alias(f"{rule}|{month}"))
    wide = enriched.agg(*cells)
    keys = [(rule, month) for rule in tests for month in rules.months]
    rows = ", ".join(f"'{rule}', '{month}', `{rule}|{month}`, `{month}`" for rule, month in keys)
    return wide.selectExpr(f"stack({len(keys)}, {rows}) as (rule, {MONTH}, n_rows, in_rows)")


def rule_violation_drift(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Per rule and month: rows breaking it, in-period rows, their share and its change since the prior month.

    ``share_pct`` is rounded half up to 2 decimals; ``change_pct_points`` is
    the share minus the previous listed month's share (null for the first
    month, or when either month has no rows).  The window runs per rule over
    the listed months only.
    """
    share = half_up_ratio(F.col("n_rows"), F.col("in_rows"), 100, 2)
    by_rule = Window.partitionBy("rule").orderBy(MONTH)
    return (
        _violation_cells(bronze, rules)
        .withColumn("share_pct", share)
        .withColumn(
            "change_pct_points",
            F.round(F.col("share_pct") - F.lag("share_pct").over(by_rule), 2),
        )
        .orderBy("rule", MONTH)
    )


def silver_predicate(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> Column:
    """Whether a bronze row reaches silver, as one never-null boolean over the enriched row."""
    _, flags = stage_flags(df, rules)
    cond = None
    for stage in STAGES:
        cond = flags[stage] if cond is None else cond & flags[stage]
    return cond


def vendor_reject_rates(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Per meter vendor: in-period rows, rows kept in silver, rejected rows and their share."""
    in_period = keep_months(bronze, rules)
    enriched = with_trip_features(in_period)
    kept = silver_predicate(in_period, rules)
    return (
        enriched.groupBy("VendorID")
        .agg(F.count(F.lit(1)).alias("in_rows"), F.count_if(kept).alias("silver_rows"))
        .select(
            "VendorID",
            "in_rows",
            F.col("silver_rows").cast("bigint").alias("silver_rows"),
            (F.col("in_rows") - F.col("silver_rows")).cast("bigint").alias("rejected_rows"),
            half_up_ratio(F.col("in_rows") - F.col("silver_rows"), F.col("in_rows"), 100, 2).alias("reject_pct"),
        )
        .orderBy("VendorID")
    )

