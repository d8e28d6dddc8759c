"""Dashboard reports: second-level queries over the gold tables.

Every report takes gold DataFrames (already small: one row per group) and an
optional month, where ``"All"`` keeps every month.  Sums of stored values are
exact decimal sums, so results do not depend on how the rows are split.
Per-month variants (``monthly_kpis`` ...) emit each gold row once for its
month and once for ``"All"`` and group once, rather than looping over months
on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.config import ALL_MONTHS, MONTH
from tripmart.functions.exact import exact, exact_sum, half_up_ratio, mean_unrounded, value_count
from tripmart.functions.features import payment_label

TOP_ZONES = 15


def month_slice(gold: DataFrame, month: str = ALL_MONTHS) -> DataFrame:
    """Rows of one month, or all rows for ``"All"``; order and columns unchanged."""
    if month == ALL_MONTHS:
        return gold
    return gold.where(F.col(MONTH) == month)


def _with_all(gold: DataFrame) -> DataFrame:
    """Each row twice: under its own month and under ``"All"``."""
    return gold.withColumn("month", F.explode(F.array(F.col(MONTH), F.lit(ALL_MONTHS))))


def _kpi_columns() -> list[Column]:
    return [
        F.coalesce(F.sum("total_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce(exact_sum("total_revenue"), F.lit(0)).alias("_revenue"),
        exact_sum("avg_fare").alias("_s_fare"),
        value_count("avg_fare").alias("_n_fare"),
        exact_sum("avg_distance").alias("_s_dist"),
        value_count("avg_distance").alias("_n_dist"),
        exact_sum("avg_tip_pct").alias("_s_tip"),
        value_count("avg_tip_pct").alias("_n_tip"),
    ]


def _kpi_finish() -> list[Column]:
    return [
        "total_trips",
        F.col("_revenue").cast("double").alias("total_revenue"),
        mean_unrounded("_s_fare", "_n_fare").alias("avg_fare"),
        mean_unrounded("_s_dist", "_n_dist").alias("avg_distance"),
        mean_unrounded("_s_tip", "_n_tip").alias("avg_tip_pct"),
    ]


def kpis(daily: DataFrame, month: str = ALL_MONTHS) -> DataFrame:
    """Headline figures: trip and revenue totals, unweighted means of the daily means."""
    return month_slice(daily, month).agg(*_kpi_columns()).select(*_kpi_finish())


def monthly_kpis(daily: DataFrame) -> DataFrame:
    """:func:`kpis` for every month present and for ``"All"``, which is there even without any trips."""
    always = daily.sparkSession.range(1).select(F.lit(ALL_MONTHS).alias("month"))
    return (
        _with_all(daily)
        .unionByName(always, allowMissingColumns=True)
        .groupBy("month")
        .agg(*_kpi_columns())
        .select("month", *_kpi_finish())
        .orderBy("month")
    )


def hourly_profile(hourly: DataFrame, month: str = ALL_MONTHS) -> DataFrame:
    """Mean trips per month row for each pickup hour; missing months are not zeros."""
    return (
        month_slice(hourly, month)
        .groupBy("pickup_hour", "time_of_day")
        .agg(F.avg("total_trips").alias("avg_trips"))
        .orderBy("pickup_hour")
    )


def hourly_avg_trips(hourly: DataFrame) -> DataFrame:
    """Mean trips per month row for each pickup hour over all months."""
    return hourly.groupBy("pickup_hour").agg(F.avg("total_trips").alias("avg_trips")).orderBy("pickup_hour")


def weekday_totals(weekday: DataFrame, month: str = ALL_MONTHS) -> DataFrame:
    """Trips per day of week summed over months, Sunday first."""
    return (
        month_slice(weekday, month)
        .groupBy("day_name", "pickup_dayofweek", "is_weekend")
        .agg(F.sum("total_trips").cast("bigint").alias("total_trips"))
        .orderBy("pickup_dayofweek")
    )


def payment_labels(payment: DataFrame) -> DataFrame:
    """Payment gold rows with the display label of their code."""
    return payment.select("payment_type", MONTH, payment_label("payment_type").alias("payment_label"))


def _share(rows: DataFrame, partition: list[str]) -> DataFrame:
    # The window spans at most the five labels of one month.
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return rows.withColumn("_all", F.sum("_revenue").over(w)).select(
        *partition,
        "payment_label",
        F.col("_revenue").cast("double").alias("total_revenue"),
        half_up_ratio(F.col("_revenue"), F.col("_all"), 100, 2).alias("revenue_pct"),
    )


def payment_revenue_share(payment: DataFrame, month: str = ALL_MONTHS) -> DataFrame:
    """Revenue per payment label and its percentage of all revenue."""
    rows = (
        month_slice(payment, month)
        .groupBy(payment_label("payment_type").alias("payment_label"))
        .agg(F.coalesce(exact_sum("total_revenue"), F.lit(0)).alias("_revenue"))
    )
    return _share(rows, []).orderBy("payment_label")


def payment_share_by_month(payment: DataFrame) -> DataFrame:
    """:func:`payment_revenue_share` for every month present and for ``"All"``."""
    rows = (
        _with_all(payment)
        .groupBy("month", payment_label("payment_type").alias("payment_label"))
        .agg(F.coalesce(exact_sum("total_revenue"), F.lit(0)).alias("_revenue"))
    )
    return _share(rows, ["month"]).orderBy("month", "payment_label")


def available_months(daily: DataFrame) -> DataFrame:
    """Months covered by the daily table, ascending."""
    return daily.select(MONTH).where(F.col(MONTH).isNotNull()).distinct().orderBy(MONTH)


def daily_revenue_trend(daily: DataFrame, month: str = ALL_MONTHS) -> DataFrame:
    """Daily revenue in date order with the weekend flag as the series label."""
    return month_slice(daily, month).select("pickup_date", "total_revenue", "is_weekend").orderBy("pickup_date")


def _zone_revenue(zone: DataFrame, keys: list[str]) -> DataFrame:
    return zone.groupBy(*keys).agg(exact_sum("total_revenue").alias("_revenue")).select(
        *keys, F.col("_revenue").cast("double").alias("total_revenue")
    )


def top_zones(zone: DataFrame, month: str = ALL_MONTHS, n: int = TOP_ZONES) -> DataFrame:
    """The ``n`` pickup zones with the most revenue, ties to the lower zone ID."""
    return (
        _zone_revenue(month_slice(zone, month), ["PULocationID"])
        .orderBy(F.col("total_revenue").desc(), F.col("PULocationID").asc())
        .limit(n)
    )


def top_zones_by_month(zone: DataFrame, n: int = TOP_ZONES) -> DataFrame:
    """:func:`top_zones` for every month present and for ``"All"``, ranked 1..n.

    The ranking window is partitioned by month and each partition holds at
    most one row per zone.
    """
    w = Window.partitionBy("month").orderBy(F.col("total_revenue").desc(), F.col("PULocationID").asc())
    return (
        _zone_revenue(_with_all(zone), ["month", "PULocationID"])
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("month", "rank", "PULocationID", "total_revenue")
        .orderBy("month", "rank")
    )


def summary_table(daily: DataFrame, month: str = ALL_MONTHS) -> DataFrame:
    """The daily table formatted for display: text dates, thousands separators, currency."""
    return (
        month_slice(daily, month)
        .orderBy("pickup_date")
        .select(
            F.date_format("pickup_date", "yyyy-MM-dd").alias("Date"),
            F.format_number("total_trips", 0).alias("Trips"),
            F.concat(F.lit("$"), F.format_number("total_revenue", 0)).alias("Revenue"),
            F.concat(F.lit("$"), F.format_number("avg_fare", 2)).alias("Avg Fare"),
            F.col("avg_distance").alias("Avg Distance"),
            F.col("avg_tip_pct").alias("Avg Tip %"),
            F.col("is_weekend").alias("Weekend"),
        )
    )


def kpi_cards(kpi_row: DataFrame) -> DataFrame:
    """The five KPIs as display text."""
    return kpi_row.select(
        F.format_number("total_trips", 0).alias("Total Trips"),
        F.concat(F.lit("$"), F.format_number("total_revenue", 0)).alias("Total Revenue"),
        F.concat(F.lit("$"), F.format_number("avg_fare", 2)).alias("Avg Fare"),
        F.concat(F.format_number("avg_distance", 2), F.lit(" mi")).alias("Avg Distance"),
        F.concat(F.format_number("avg_tip_pct", 1), F.lit("%")).alias("Avg Tip"),
    )


def peak_hour_ratio(hourly: DataFrame) -> DataFrame:
    """Busiest hour, and the evening peak (17-20) against the small-hours trough (2-3)."""
    per_hour = hourly.groupBy("pickup_hour").agg(F.sum("total_trips").alias("trips"))
    h = F.col("pickup_hour")
    evening = F.sum(F.when(h.between(17, 20), F.col("trips")).otherwise(0))
    trough = F.sum(F.when(h.isin(2, 3), F.col("trips")).otherwise(0))
    best = F.max_by(F.struct("pickup_hour", "trips"), F.struct(F.col("trips"), -h))
    return per_hour.agg(
        best.alias("_best"), evening.cast("bigint").alias("evening_trips"), trough.cast("bigint").alias("trough_trips")
    ).select(
        F.col("_best.pickup_hour").alias("peak_hour"),
        F.col("_best.trips").cast("bigint").alias("peak_trips"),
        "evening_trips",
        "trough_trips",
        F.try_divide(F.col("evening_trips") / 4.0, F.col("trough_trips") / 2.0).alias("evening_to_trough"),
    )


def weekend_weekday_split(daily: DataFrame) -> DataFrame:
    """Days, trips and revenue of weekend and weekday dates, and their per-day means."""
    return (
        daily.groupBy("is_weekend")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.sum("total_trips").cast("bigint").alias("total_trips"),
            F.coalesce(exact_sum("total_revenue"), F.lit(0)).alias("_revenue"),
        )
        .select(
            "is_weekend",
            "n_days",
            "total_trips",
            F.col("_revenue").cast("double").alias("total_revenue"),
            (F.col("total_trips") / F.col("n_days")).alias("avg_daily_trips"),
            (F.col("_revenue").cast("double") / F.col("n_days")).alias("avg_daily_revenue"),
        )
        .orderBy("is_weekend")
    )


def daily_revenue_rolling(daily: DataFrame) -> DataFrame:
    """Trailing seven-day revenue and mean trips for each date present.

    The window spans the daily table, one row per date, so it stays small.
    """
    day = F.unix_date("pickup_date")
    w = Window.orderBy(day).rangeBetween(-6, 0)
    return (
        daily.select(
            "pickup_date",
            "total_revenue",
            exact_sum("total_revenue").over(w).alias("_rev7"),
            F.avg("total_trips").over(w).alias("avg_trips_7d"),
        )
        .select("pickup_date", "total_revenue", F.col("_rev7").cast("double").alias("revenue_7d"), "avg_trips_7d")
        .orderBy("pickup_date")
    )


def zone_month_change(zone: DataFrame, before: str = "2024-01", after: str = "2024-02") -> DataFrame:
    """Trips and revenue per zone in two months and the change in trips, in percent."""
    a, b = before.replace("-", "_"), after.replace("-", "_")
    m = F.col(MONTH)
    out = zone.groupBy("PULocationID").agg(
        F.sum(F.when(m == before, F.col("total_trips")).otherwise(0)).cast("bigint").alias(f"trips_{a}"),
        F.sum(F.when(m == after, F.col("total_trips")).otherwise(0)).cast("bigint").alias(f"trips_{b}"),
        F.coalesce(F.sum(F.when(m == before, exact("total_revenue"))), F.lit(0)).alias("_ra"),
        F.coalesce(F.sum(F.when(m == after, exact("total_revenue"))), F.lit(0)).alias("_rb"),
        F.count_if(m.isin(before, after)).alias("_n"),
    )
    return (
        out.where(F.col("_n") > 0)
        .select(
            "PULocationID",
            f"trips_{a}",
            f"trips_{b}",
            F.col("_ra").cast("double").alias(f"revenue_{a}"),
            F.col("_rb").cast("double").alias(f"revenue_{b}"),
            half_up_ratio(F.col(f"trips_{b}") - F.col(f"trips_{a}"), F.col(f"trips_{a}"), 100, 1).alias(
                "trips_change_pct"
            ),
        )
        .orderBy("PULocationID")
    )


def dashboard_snapshot(gold: dict[str, DataFrame], month: str = ALL_MONTHS) -> DataFrame:
    """Every dashboard report for one month as one long table.

    One row per report row: ``report`` (its name), ``position`` (1-based, in
    the report's own order) and ``row`` (the report row as JSON).  The
    reports are the KPI cards, daily revenue trend, hourly profile, weekday
    totals, payment revenue shares, top zones and the daily summary table;
    each is small, so numbering its rows with a window is cheap.
    """
    daily = gold["daily_metrics"]
    parts = {
        "kpi_cards": (kpi_cards(kpis(daily, month)), []),
        "daily_revenue_trend": (daily_revenue_trend(daily, month), ["pickup_date"]),
        "hourly_profile": (hourly_profile(gold["hourly_metrics"], month), ["pickup_hour"]),
        "weekday_totals": (weekday_totals(gold["weekday_metrics"], month), ["pickup_dayofweek"]),
        "payment_revenue_share": (payment_revenue_share(gold["payment_metrics"], month), ["payment_label"]),
        "top_zones": (top_zones(gold["zone_metrics"], month), [F.col("total_revenue").desc(), "PULocationID"]),
        "summary_table": (summary_table(daily, month), ["Date"]),
    }
    frames = []
    for report, (df, order) in parts.items():
        w = Window.orderBy(*order) if order else Window.orderBy(F.lit(1))
        frames.append(
            df.select(
                F.lit(report).alias("report"),
                F.row_number().over(w).alias("position"),
                F.to_json(F.struct(*df.columns)).alias("row"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
