"""Queries over a folder of raw deliveries, computed in memory without writing.

A folder holds one Parquet file per monthly delivery (``yellow_2024_01.parquet``
...) and the zone lookup ``taxi_zones.parquet``.  Each function here reads
the deliveries, builds bronze and silver as lazy DataFrames and returns the
requested table; Spark plans the whole chain as one query, so filters reach
the Parquet scan and only the needed columns are read.

Given a path, the queries read the deliveries in :data:`DELIVERIES` under the
default rules.  For other months, deliveries or bounds they take a
:class:`TripFolder` in its place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import ALL_MONTHS, DEFAULT_RULES, DROPOFF, MONTH, PICKUP, TripRules
from tripmart.functions import features
from tripmart.functions.features import month_key
from tripmart.operators import approx, graph, insights, learning, marts, quality, reports, revisions
from tripmart.operators.ingest import ingest_summary, stamp
from tripmart.sources.raw import read_raw, read_unified, schema_report, source_name
from tripmart.sources.tables import months_present
from tripmart.sources.workspace import new_workspace

# The two monthly deliveries the default rules cover, and the later revision of February.
DELIVERIES = ("yellow_2024_01", "yellow_2024_02")
ORIGINAL_FEBRUARY = "yellow_2024_02"
REVISED_FEBRUARY = "yellow_2024_02_rev"
ZONES = "taxi_zones"


@dataclass(frozen=True)
class TripFolder:
    """A folder, the deliveries in it to read and the rules that clean them."""

    path: str
    deliveries: tuple[str, ...] = DELIVERIES
    rules: TripRules = DEFAULT_RULES


Folder = str | TripFolder


def selected(folder: Folder) -> TripFolder:
    """What to read of a folder: as it says itself, or the defaults for a plain path."""
    return folder if isinstance(folder, TripFolder) else TripFolder(folder)


def table_path(folder: Folder, name: str) -> str:
    """Path of a delivery or lookup table named ``name`` in ``folder``."""
    return f"{selected(folder).path.rstrip('/')}/{name}.parquet"


def delivery_paths(folder: Folder) -> list[str]:
    """Paths of the deliveries to read of a folder."""
    return [table_path(folder, n) for n in selected(folder).deliveries]


def raw(spark: SparkSession, folder: Folder, names: Sequence[str] | None = None) -> DataFrame:
    """All rows of the named deliveries, or else of the folder's selected ones, as one table."""
    return read_raw(spark, delivery_paths(folder) if names is None else [table_path(folder, n) for n in names])


def bronze(spark: SparkSession, folder: Folder, names: Sequence[str] | None = None, lineage: bool = True) -> DataFrame:
    """Raw rows stamped with load time, source file and pickup month.

    With ``lineage=False`` only the month is added: queries that do not
    return the lineage columns then read no file metadata at all.
    """
    rows = raw(spark, folder, names)
    if lineage:
        return stamp(rows)
    return rows.withColumn(MONTH, month_key(PICKUP))


def silver(spark: SparkSession, folder: Folder, lineage: bool = True) -> DataFrame:
    """Valid, enriched trips of the rule months (lineage columns optional, as for :func:`bronze`)."""
    return quality.clean(bronze(spark, folder, lineage=lineage), selected(folder).rules)


def zones(spark: SparkSession, folder: Folder) -> DataFrame:
    """The zone lookup table of the folder."""
    return spark.read.parquet(table_path(folder, ZONES))


def gold(spark: SparkSession, folder: Folder, name: str, sort: bool = True) -> DataFrame:
    """One gold table computed from the folder's silver.

    Reports that aggregate or order the table again take it unsorted
    (``sort=False``), which saves the global sort's range shuffle.
    """
    return marts.gold_table(silver(spark, folder, lineage=False), marts.GOLD_SPECS[name], sort=sort)


def _unsorted(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    return gold(spark, folder, name, sort=False)


def daily_metrics_from_raw(spark: SparkSession, folder: Folder) -> DataFrame:
    """Trips and revenue per pickup date straight from the raw files, writing nothing."""
    return marts.daily_metrics(silver(spark, folder, lineage=False))


# ------------------------------------------------------------- raw tables


def raw_scan(spark: SparkSession, folder: Folder) -> DataFrame:
    """The monthly deliveries read as one table with their own schema."""
    return raw(spark, folder)


def raw_with_source(spark: SparkSession, folder: Folder, names: Sequence[str] | None = None) -> DataFrame:
    """Raw rows with the name of the delivery each came from."""
    df = raw(spark, folder, names)
    return df.select("*", source_name(df["_metadata.file_path"]).alias("source_name"))


def table_profile(spark: SparkSession, folder: Folder) -> DataFrame:
    """One row per raw column: position, name, type, and the table's row and column counts."""
    df = raw(spark, folder)
    fields = df.schema.fields
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return (
        df.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.explode(entries).alias("c"), "n_rows")
        .select("c.ordinal", "c.column_name", "c.data_type", "n_rows", F.lit(len(fields)).alias("n_columns"))
        .orderBy("ordinal")
    )


def raw_schema_check(spark: SparkSession, folder: Folder) -> DataFrame:
    """Required-column check of the original and revised deliveries."""
    names = (*DELIVERIES, REVISED_FEBRUARY)
    return schema_report(spark, {n: table_path(folder, n) for n in names}).orderBy("source_name", "column_name")


def raw_schema_unify(spark: SparkSession, folder: Folder) -> DataFrame:
    """Original and revised deliveries as one table in the original schema."""
    names = (*DELIVERIES, REVISED_FEBRUARY)
    return read_unified(spark, {n: table_path(folder, n) for n in names})


def duplicate_trips(spark: SparkSession, folder: Folder) -> DataFrame:
    """Raw rows delivered more than once, with their number of copies."""
    return revisions.duplicate_rows(raw(spark, folder))


def out_of_period_trips(spark: SparkSession, folder: Folder) -> DataFrame:
    """Raw rows picked up outside the month their delivery is for."""
    return revisions.out_of_period(raw_with_source(spark, folder))


def revision_diff(spark: SparkSession, folder: Folder) -> DataFrame:
    """What the revised February delivery changed, per pickup date."""
    both = read_unified(
        spark,
        {
            ORIGINAL_FEBRUARY: table_path(folder, ORIGINAL_FEBRUARY),
            REVISED_FEBRUARY: table_path(folder, REVISED_FEBRUARY),
        },
    )
    cols = [c for c in both.columns if c != "source_name"]
    original = both.where(F.col("source_name") == ORIGINAL_FEBRUARY).select(*cols)
    revised = both.where(F.col("source_name") == REVISED_FEBRUARY).select(*cols)
    return revisions.revision_diff(original, revised)


# ----------------------------------------------------------- bronze views


def pickup_month(spark: SparkSession, folder: Folder) -> DataFrame:
    """Each raw trip's month key (``yyyy-MM``, null without a pickup)."""
    return raw(spark, folder).select(PICKUP, month_key(PICKUP).alias(MONTH))


def trip_duration(spark: SparkSession, folder: Folder) -> DataFrame:
    """Each raw trip's duration in minutes, from times cut to whole seconds."""
    return raw(spark, folder).select(PICKUP, DROPOFF, features.duration_minutes().alias("trip_duration_min"))


def trip_speed(spark: SparkSession, folder: Folder) -> DataFrame:
    """Each raw trip's speed in miles per hour, from its rounded duration."""
    return raw(spark, folder).select(
        "trip_distance",
        features.duration_minutes().alias("trip_duration_min"),
    ).withColumn("speed_mph", features.speed_mph("trip_distance", "trip_duration_min"))


def calendar_features(spark: SparkSession, folder: Folder) -> DataFrame:
    """Each raw trip's pickup hour, day of week (1 = Sunday) and weekend flag."""
    dow = features.day_of_week()
    return raw(spark, folder).select(
        PICKUP,
        features.pickup_hour().alias("pickup_hour"),
        dow.alias("pickup_dayofweek"),
        features.is_weekend(dow).alias("is_weekend"),
    )


def time_of_day(spark: SparkSession, folder: Folder) -> DataFrame:
    """Each raw trip's pickup hour and named part of the day."""
    hour = features.pickup_hour()
    return raw(spark, folder).select(hour.alias("pickup_hour"), features.time_of_day(hour).alias("time_of_day"))


def tip_pct(spark: SparkSession, folder: Folder) -> DataFrame:
    """Each raw trip's tip as a percentage of its fare."""
    return raw(spark, folder).select("tip_amount", "fare_amount", features.tip_percent().alias("tip_pct"))


def ingest_metadata(spark: SparkSession, folder: Folder) -> DataFrame:
    """Per source file: rows stamped, distinct load times and missing stamps."""
    return ingest_summary(bronze(spark, folder))


def partition_inventory(spark: SparkSession, folder: Folder) -> DataFrame:
    """Rows per bronze month partition, null month last."""
    return months_present(bronze(spark, folder, lineage=False))


# --------------------------------------------------------------- cleaning


def filter_months(spark: SparkSession, folder: Folder, months: Sequence[str] | None = None) -> DataFrame:
    """Bronze rows picked up in the given months, or else in the rule months."""
    rules = selected(folder).rules
    if months is not None:
        rules = replace(rules, months=tuple(months))
    return quality.keep_months(bronze(spark, folder), rules)


def filter_required(spark: SparkSession, folder: Folder) -> DataFrame:
    """In-period rows with every field the cleaning needs."""
    return quality.drop_incomplete(filter_months(spark, folder), selected(folder).rules)


def filter_ranges(spark: SparkSession, folder: Folder) -> DataFrame:
    """Complete rows with plausible distance, fare and passengers."""
    return quality.keep_in_ranges(filter_required(spark, folder), selected(folder).rules)


def filter_year(spark: SparkSession, folder: Folder) -> DataFrame:
    """In-range rows whose pickup and dropoff both fall in the rule year."""
    return quality.keep_year(filter_ranges(spark, folder), selected(folder).rules)


def filter_plausible(spark: SparkSession, folder: Folder) -> DataFrame:
    """Year-filtered rows with the derived columns, keeping plausible duration and speed: silver."""
    return quality.keep_plausible(filter_year(spark, folder), selected(folder).rules)


def quality_funnel(spark: SparkSession, folder: Folder) -> DataFrame:
    """Rows after each cleaning stage and the rows dropped, in one scan."""
    return quality.quality_funnel(bronze(spark, folder, lineage=False), selected(folder).rules)


def rule_violation_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Per rule and month, in-period rows breaking the rule, every rule tested on every row."""
    return quality.rule_violations(bronze(spark, folder, lineage=False), selected(folder).rules).orderBy("rule", MONTH)


def rule_violation_drift(spark: SparkSession, folder: Folder) -> DataFrame:
    """Per rule and month, the share of in-period rows breaking it and its change since the prior month."""
    return quality.rule_violation_drift(bronze(spark, folder, lineage=False), selected(folder).rules)


def vendor_reject_rates(spark: SparkSession, folder: Folder) -> DataFrame:
    """Per meter vendor, in-period rows, rows kept and the share rejected."""
    return quality.vendor_reject_rates(bronze(spark, folder, lineage=False), selected(folder).rules)


def trip_rejects_view(spark: SparkSession, folder: Folder) -> DataFrame:
    """Bronze rows silver does not keep, tagged with the first stage they fail."""
    return quality.tag_rejects(bronze(spark, folder, lineage=False), selected(folder).rules)


def silver_summary(spark: SparkSession, folder: Folder) -> DataFrame:
    """Five per-trip means over silver."""
    return marts.silver_summary(silver(spark, folder, lineage=False))


# ------------------------------------------------------------------- gold


def hourly_metrics(spark: SparkSession, folder: Folder) -> DataFrame:
    """Gold: trips, revenue and means per month and pickup hour."""
    return gold(spark, folder, "hourly_metrics")


def daily_metrics(spark: SparkSession, folder: Folder) -> DataFrame:
    """Gold: trips, revenue, tips and means per pickup date."""
    return gold(spark, folder, "daily_metrics")


def zone_metrics(spark: SparkSession, folder: Folder) -> DataFrame:
    """Gold: trips, revenue and means per pickup zone and month."""
    return gold(spark, folder, "zone_metrics")


def payment_metrics(spark: SparkSession, folder: Folder) -> DataFrame:
    """Gold: trips, revenue and tip rate per payment type and month."""
    return gold(spark, folder, "payment_metrics")


def weekday_metrics(spark: SparkSession, folder: Folder) -> DataFrame:
    """Gold: trips and means per day of week and month, with day names."""
    return gold(spark, folder, "weekday_metrics")


# ---------------------------------------------------------------- reports


def month_slice(spark: SparkSession, folder: Folder, month: str = "2024-02") -> DataFrame:
    """The daily gold table sliced to one month (``"All"`` keeps every month)."""
    return reports.month_slice(daily_metrics(spark, folder), month)


def kpis(spark: SparkSession, folder: Folder) -> DataFrame:
    """Headline KPIs from the daily gold table."""
    return reports.kpis(_unsorted(spark, folder, "daily_metrics"))


def kpi_cards(spark: SparkSession, folder: Folder, month: str = ALL_MONTHS) -> DataFrame:
    """The headline KPIs formatted for display."""
    return reports.kpi_cards(reports.kpis(_unsorted(spark, folder, "daily_metrics"), month))


def daily_summary(spark: SparkSession, folder: Folder, month: str = ALL_MONTHS) -> DataFrame:
    """The daily gold table formatted as the dashboard's summary table."""
    return reports.summary_table(_unsorted(spark, folder, "daily_metrics"), month)


def monthly_kpis(spark: SparkSession, folder: Folder) -> DataFrame:
    """Headline KPIs for every month and for all months together."""
    return reports.monthly_kpis(_unsorted(spark, folder, "daily_metrics"))


def hourly_profile(spark: SparkSession, folder: Folder, month: str = ALL_MONTHS) -> DataFrame:
    """Mean trips per month row for each pickup hour."""
    return reports.hourly_profile(_unsorted(spark, folder, "hourly_metrics"), month)


def hourly_avg_trips(spark: SparkSession, folder: Folder) -> DataFrame:
    """Mean trips per month row for each pickup hour, over all months."""
    return reports.hourly_avg_trips(_unsorted(spark, folder, "hourly_metrics"))


def weekday_totals(spark: SparkSession, folder: Folder, month: str = ALL_MONTHS) -> DataFrame:
    """Trips per day of week summed over months, Sunday first."""
    return reports.weekday_totals(_unsorted(spark, folder, "weekday_metrics"), month)


def payment_labels(spark: SparkSession, folder: Folder) -> DataFrame:
    """Payment gold rows with the label of their code."""
    return reports.payment_labels(payment_metrics(spark, folder))


def payment_revenue_share(spark: SparkSession, folder: Folder, month: str = ALL_MONTHS) -> DataFrame:
    """Revenue per payment label and its share of all revenue."""
    return reports.payment_revenue_share(_unsorted(spark, folder, "payment_metrics"), month)


def payment_share_by_month(spark: SparkSession, folder: Folder) -> DataFrame:
    """Revenue shares per payment label for every month and for all months."""
    return reports.payment_share_by_month(_unsorted(spark, folder, "payment_metrics"))


def available_months(spark: SparkSession, folder: Folder) -> DataFrame:
    """Months the daily gold table covers."""
    return reports.available_months(_unsorted(spark, folder, "daily_metrics"))


def daily_revenue_trend(spark: SparkSession, folder: Folder, month: str = ALL_MONTHS) -> DataFrame:
    """Daily revenue in date order, labelled weekend or weekday."""
    return reports.daily_revenue_trend(_unsorted(spark, folder, "daily_metrics"), month)


def daily_revenue_rolling(spark: SparkSession, folder: Folder) -> DataFrame:
    """Daily revenue with trailing seven-day revenue and mean trips."""
    return reports.daily_revenue_rolling(_unsorted(spark, folder, "daily_metrics"))


def top_zones(spark: SparkSession, folder: Folder, month: str = ALL_MONTHS) -> DataFrame:
    """The 15 pickup zones with the most revenue."""
    return reports.top_zones(_unsorted(spark, folder, "zone_metrics"), month)


def top_zones_by_month(spark: SparkSession, folder: Folder) -> DataFrame:
    """The 15 top revenue zones of every month and of all months, ranked."""
    return reports.top_zones_by_month(_unsorted(spark, folder, "zone_metrics"))


def top_zones_named(spark: SparkSession, folder: Folder) -> DataFrame:
    """The top revenue zones with their borough and zone names."""
    return insights.name_zones(top_zones(spark, folder), zones(spark, folder))


def peak_hour_ratio(spark: SparkSession, folder: Folder) -> DataFrame:
    """Busiest pickup hour, and evening-peak against small-hours volume."""
    return reports.peak_hour_ratio(_unsorted(spark, folder, "hourly_metrics"))


def weekend_weekday_split(spark: SparkSession, folder: Folder) -> DataFrame:
    """Days, trips and revenue of weekend and weekday dates, with per-day means."""
    return reports.weekend_weekday_split(_unsorted(spark, folder, "daily_metrics"))


def zone_month_change(spark: SparkSession, folder: Folder) -> DataFrame:
    """Trips and revenue per zone in January and February and the change in trips."""
    return reports.zone_month_change(_unsorted(spark, folder, "zone_metrics"))


# ------------------------------------------------------- silver analyses


def speed_by_time_of_day(spark: SparkSession, folder: Folder) -> DataFrame:
    """Trips, mean speed and mean duration per part of the day."""
    return insights.speed_by_time_of_day(silver(spark, folder, lineage=False))


def zone_pair_flows(spark: SparkSession, folder: Folder) -> DataFrame:
    """Trips, revenue and mean duration per pickup and dropoff zone pair."""
    return insights.zone_pair_flows(silver(spark, folder, lineage=False))


def weekday_hour_matrix(spark: SparkSession, folder: Folder) -> DataFrame:
    """Trips and mean fare per day of week and pickup hour."""
    return insights.weekday_hour_matrix(silver(spark, folder, lineage=False))


def borough_metrics(spark: SparkSession, folder: Folder) -> DataFrame:
    """Trips and revenue per pickup borough and month."""
    return insights.borough_metrics(silver(spark, folder, lineage=False), zones(spark, folder))


def fare_quantiles_approx(spark: SparkSession, folder: Folder) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per month."""
    return approx.fare_quantiles(silver(spark, folder, lineage=False))


def distinct_zone_pairs_approx(spark: SparkSession, folder: Folder) -> DataFrame:
    """Approximate number of distinct zone pairs per month."""
    return approx.distinct_zone_pairs(silver(spark, folder, lineage=False))


def heavy_hitter_zones(spark: SparkSession, folder: Folder) -> DataFrame:
    """Pickup zones holding at least 1% of all trips, with their counts."""
    return approx.heavy_hitter_zones(silver(spark, folder, lineage=False))


def kpis_sampled(spark: SparkSession, folder: Folder, rate: float = 0.1) -> DataFrame:
    """Total trips and revenue estimated from a Bernoulli sample of silver."""
    return approx.sampled_kpis(silver(spark, folder, lineage=False), rate)


# ----------------------------------------------------------- graph and models


def zone_flow_rank(spark: SparkSession, folder: Folder) -> DataFrame:
    """Rank of each zone in the pickup-to-dropoff flow graph (PageRank)."""
    return graph.flow_rank(silver(spark, folder, lineage=False))


def zone_demand_clusters(spark: SparkSession, folder: Folder) -> DataFrame:
    """Pickup zones clustered by the shape of their hourly demand."""
    return learning.zone_demand_clusters(silver(spark, folder, lineage=False))


def fare_estimate_model(spark: SparkSession, folder: Folder) -> DataFrame:
    """Fare model trained before 22 February and scored after it; the model is saved first."""
    model_path = f"{new_workspace(spark, 'fare-model')}/model"
    return learning.fare_model_report(silver(spark, folder, lineage=False), model_path)


def demand_forecast_hourly(spark: SparkSession, folder: Folder) -> DataFrame:
    """Hourly pickups forecast for the ten busiest zones over the last week of February."""
    return learning.demand_forecast(silver(spark, folder, lineage=False))


def dashboard_snapshot(spark: SparkSession, folder: Folder, month: str = "2024-02") -> DataFrame:
    """All dashboard reports for one month, from gold tables built off a single silver scan."""
    rollup = marts.trip_rollup(silver(spark, folder, lineage=False)).checkpoint(eager=True)
    gold_tables = {name: marts.gold_from_rollup(rollup, spec, sort=False) for name, spec in marts.GOLD_SPECS.items()}
    return reports.dashboard_snapshot(gold_tables, month)


def fare_component_audit(spark: SparkSession, folder: Folder) -> DataFrame:
    """Raw rows whose total_amount disagrees with the sum of its parts, per file and month."""
    return insights.fare_component_audit(bronze(spark, folder))


def airport_trip_metrics(spark: SparkSession, folder: Folder) -> DataFrame:
    """Trips picked up at or dropped at airport zones, per month and direction."""
    return insights.airport_trip_metrics(silver(spark, folder, lineage=False), zones(spark, folder))
