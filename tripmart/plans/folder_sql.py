"""The folder queries restated as DuckDB SQL, for checking the Spark results.

Each constant is one SQL statement over the raw deliveries registered as
views under their table names (``yellow_2024_01``, ``yellow_2024_02``,
``yellow_2024_02_rev``, ``taxi_zones``).  The statements follow the written
rules independently of the Spark code: per-row rounding is half up on the
value's shortest decimal text, and sums and means are exact decimal
arithmetic rounded half up, so both engines must agree value for value.
"""

from __future__ import annotations


def _r2(x: str) -> str:
    # Half-up rounding to 2 decimals of a double's shortest decimal text.
    return f"CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


def _ex(x: str) -> str:
    # Exact decimal form; NaN and infinities become NULL and are skipped.
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,6))"


def _sum2(x: str) -> str:
    return f"CAST(round(sum({_ex(x)}), 2) AS DOUBLE)"


def _half_up(total: str, n: str, decimals: int = 2) -> str:
    k = 10 ** (6 - decimals)
    units, count = f"CAST(abs({total}) * 1000000 AS HUGEINT)", f"CAST({n} AS HUGEINT)"
    mag = f"((2 * {units} + {count} * {k}) // (2 * {count} * {k}))"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CASE WHEN {total} < 0 THEN -{mag} ELSE {mag} END AS DOUBLE) / {10**decimals} END"
    )


def _mean2(x: str) -> str:
    return _half_up(f"sum({_ex(x)})", f"count({_ex(x)})")


def _ratio(num: str, den: str, scale: int, decimals: int) -> str:
    """``scale * num / den`` for whole numbers, rounded half up; NULL when ``den`` is 0."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    mag = f"((2 * abs({n}) * {scale * 10**decimals} + abs({d})) // (2 * abs({d})))"
    return (
        f"CASE WHEN {d} <> 0 THEN CAST(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{mag} ELSE {mag} END AS DOUBLE)"
        f" / {10**decimals} END"
    )


# The same for statements in other modules.
exact_value, exact_mean, exact_ratio = _ex, _mean2, _ratio

RAW_CTE = """
raw AS (
  SELECT * FROM yellow_2024_01
  UNION ALL
  SELECT * FROM yellow_2024_02
),
bronze AS (
  SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM raw
)"""

_DURATION = _r2("(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60")

ENRICHED_CTE = f"""{RAW_CTE},
timed AS (
  SELECT *, {_DURATION} AS trip_duration_min,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek
  FROM bronze
),
enriched AS (
  SELECT *,
         {_r2("trip_distance / (trip_duration_min / 60 + 1e-4)")} AS speed_mph,
         CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning'
              WHEN pickup_hour BETWEEN 12 AND 16 THEN 'Afternoon'
              WHEN pickup_hour BETWEEN 17 AND 20 THEN 'Evening'
              WHEN pickup_hour BETWEEN 21 AND 23 THEN 'Night'
              ELSE 'Late Night' END AS time_of_day,
         pickup_dayofweek IN (1, 7) AS is_weekend,
         {_r2("tip_amount / (fare_amount + 1e-4) * 100")} AS tip_pct
  FROM timed
),
staged AS (
  SELECT *,
    coalesce(pickup_month IN ('2024-01', '2024-02'), false) AS ok_months,
    coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
      AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL, false) AS ok_required,
    coalesce(trip_distance > 0 AND trip_distance < 200 AND fare_amount > 0 AND fare_amount < 1000
      AND passenger_count > 0 AND passenger_count <= 6, false) AS ok_ranges,
    coalesce(year(tpep_pickup_datetime) = 2024 AND year(tpep_dropoff_datetime) = 2024, false) AS ok_year,
    coalesce(trip_duration_min > 1 AND trip_duration_min < 300 AND speed_mph < 100, false) AS ok_plausible
  FROM enriched
)"""

SILVER_CTE = f"""{ENRICHED_CTE},
silver AS (
  SELECT * FROM staged WHERE ok_months AND ok_required AND ok_ranges AND ok_year AND ok_plausible
)"""

_GOLD_SELECT = {
    "hourly_metrics": (
        "pickup_month, pickup_hour, time_of_day",
        [
            "count(*) AS total_trips",
            f"{_sum2('fare_amount')} AS total_revenue",
            f"{_mean2('fare_amount')} AS avg_fare",
            f"{_mean2('trip_distance')} AS avg_distance",
            f"{_mean2('trip_duration_min')} AS avg_duration_min",
            f"{_mean2('tip_pct')} AS avg_tip_pct",
            f"{_mean2('passenger_count')} AS avg_passengers",
        ],
        "pickup_month, pickup_hour",
    ),
    "daily_metrics": (
        "CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pickup_month, is_weekend",
        [
            "count(*) AS total_trips",
            f"{_sum2('fare_amount')} AS total_revenue",
            f"{_mean2('fare_amount')} AS avg_fare",
            f"{_mean2('trip_distance')} AS avg_distance",
            f"{_sum2('tip_amount')} AS total_tips",
            f"{_mean2('tip_pct')} AS avg_tip_pct",
        ],
        "pickup_date",
    ),
    "zone_metrics": (
        "PULocationID, pickup_month",
        [
            "count(*) AS total_trips",
            f"{_sum2('fare_amount')} AS total_revenue",
            f"{_mean2('fare_amount')} AS avg_fare",
            f"{_mean2('trip_distance')} AS avg_distance",
            f"{_mean2('tip_pct')} AS avg_tip_pct",
        ],
        "total_trips DESC, PULocationID, pickup_month",
    ),
    "payment_metrics": (
        "payment_type, pickup_month",
        [
            "count(*) AS total_trips",
            f"{_sum2('fare_amount')} AS total_revenue",
            f"{_mean2('tip_pct')} AS avg_tip_pct",
        ],
        "pickup_month, total_trips DESC, payment_type NULLS LAST",
    ),
    "weekday_metrics": (
        "pickup_dayofweek, is_weekend, pickup_month",
        [
            "count(*) AS total_trips",
            f"{_mean2('fare_amount')} AS avg_fare",
            f"{_mean2('trip_distance')} AS avg_distance",
            f"{_mean2('tip_pct')} AS avg_tip_pct",
            "CASE pickup_dayofweek WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'"
            " WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday'"
            " WHEN 7 THEN 'Saturday' END AS day_name",
        ],
        "pickup_dayofweek, pickup_month",
    ),
}


def _gold_cte(name: str) -> str:
    keys, measures, _ = _GOLD_SELECT[name]
    group = ", ".join(k.split(" AS ")[-1] for k in keys.split(", "))
    return f"{name} AS (SELECT {keys}, {', '.join(measures)} FROM silver GROUP BY {group})"


def _gold_sql(name: str) -> str:
    order = _GOLD_SELECT[name][2]
    return f"WITH {SILVER_CTE},\n{_gold_cte(name)}\nSELECT * FROM {name} ORDER BY {order}"


def _on_gold(name: str, body: str) -> str:
    return f"WITH {SILVER_CTE},\n{_gold_cte(name)}\n{body}"


def _unrounded_mean(x: str) -> str:
    return f"CAST(sum({_ex(x)}) AS DOUBLE) / count({_ex(x)})"


HOURLY_METRICS_SQL = _gold_sql("hourly_metrics")
DAILY_METRICS_SQL = _gold_sql("daily_metrics")
ZONE_METRICS_SQL = _gold_sql("zone_metrics")
PAYMENT_METRICS_SQL = _gold_sql("payment_metrics")
WEEKDAY_METRICS_SQL = _gold_sql("weekday_metrics")

RAW_SCAN_SQL = f"WITH {RAW_CTE} SELECT * FROM raw"

PICKUP_MONTH_SQL = f"WITH {RAW_CTE} SELECT tpep_pickup_datetime, pickup_month FROM bronze"

TRIP_DURATION_SQL = (
    f"WITH {ENRICHED_CTE} SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration_min FROM enriched"
)

TRIP_SPEED_SQL = f"WITH {ENRICHED_CTE} SELECT trip_distance, trip_duration_min, speed_mph FROM enriched"

CALENDAR_FEATURES_SQL = (
    f"WITH {ENRICHED_CTE} SELECT tpep_pickup_datetime, pickup_hour, pickup_dayofweek, is_weekend FROM enriched"
)

TIME_OF_DAY_SQL = f"WITH {ENRICHED_CTE} SELECT pickup_hour, time_of_day FROM enriched"

TIP_PCT_SQL = f"WITH {ENRICHED_CTE} SELECT tip_amount, fare_amount, tip_pct FROM enriched"

PARTITION_INVENTORY_SQL = (
    f"WITH {RAW_CTE} SELECT pickup_month, count(*) AS n_rows FROM bronze GROUP BY pickup_month"
    " ORDER BY pickup_month NULLS LAST"
)

QUALITY_FUNNEL_SQL = f"""WITH {ENRICHED_CTE},
counts AS (
  SELECT count(*) AS bronze_rows,
         count(*) FILTER (WHERE ok_months) AS after_months,
         count(*) FILTER (WHERE ok_months AND ok_required) AS after_required,
         count(*) FILTER (WHERE ok_months AND ok_required AND ok_ranges) AS after_ranges,
         count(*) FILTER (WHERE ok_months AND ok_required AND ok_ranges AND ok_year) AS after_year,
         count(*) FILTER (WHERE ok_months AND ok_required AND ok_ranges AND ok_year AND ok_plausible) AS silver_rows
  FROM staged
)
SELECT bronze_rows, after_months, after_required, after_ranges, after_year, silver_rows,
       after_months - after_year AS dropped_cleaning,
       bronze_rows - silver_rows AS dropped_total,
       {_ratio("after_months - after_year", "after_months", 100, 1)} AS dropped_cleaning_pct,
       {_ratio("bronze_rows - silver_rows", "bronze_rows", 100, 1)} AS dropped_total_pct
FROM counts"""

SILVER_SUMMARY_SQL = f"""WITH {SILVER_CTE}
SELECT {_mean2("trip_distance")} AS avg_distance_miles,
       {_mean2("fare_amount")} AS avg_fare_usd,
       {_mean2("trip_duration_min")} AS avg_duration_min,
       {_mean2("speed_mph")} AS avg_speed_mph,
       {_mean2("tip_pct")} AS avg_tip_pct
FROM silver"""

VENDOR_REJECT_RATES_SQL = f"""WITH {ENRICHED_CTE},
v AS (
  SELECT VendorID, count(*) AS in_rows,
         count(*) FILTER (WHERE ok_required AND ok_ranges AND ok_year AND ok_plausible) AS silver_rows
  FROM staged WHERE ok_months GROUP BY VendorID
)
SELECT VendorID, in_rows, silver_rows, in_rows - silver_rows AS rejected_rows,
       {_ratio("in_rows - silver_rows", "in_rows", 100, 2)} AS reject_pct
FROM v ORDER BY VendorID"""

KPIS_SQL = _on_gold(
    "daily_metrics",
    f"""SELECT CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips,
       CAST(coalesce(sum({_ex("total_revenue")}), 0) AS DOUBLE) AS total_revenue,
       {_unrounded_mean("avg_fare")} AS avg_fare,
       {_unrounded_mean("avg_distance")} AS avg_distance,
       {_unrounded_mean("avg_tip_pct")} AS avg_tip_pct
FROM daily_metrics""",
)

HOURLY_PROFILE_SQL = _on_gold(
    "hourly_metrics",
    "SELECT pickup_hour, time_of_day, avg(total_trips) AS avg_trips FROM hourly_metrics"
    " GROUP BY pickup_hour, time_of_day ORDER BY pickup_hour",
)

HOURLY_AVG_TRIPS_SQL = _on_gold(
    "hourly_metrics",
    "SELECT pickup_hour, avg(total_trips) AS avg_trips FROM hourly_metrics GROUP BY pickup_hour ORDER BY pickup_hour",
)

WEEKDAY_TOTALS_SQL = _on_gold(
    "weekday_metrics",
    "SELECT day_name, pickup_dayofweek, is_weekend, CAST(sum(total_trips) AS BIGINT) AS total_trips"
    " FROM weekday_metrics GROUP BY ALL ORDER BY pickup_dayofweek",
)

_LABEL = (
    "CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'"
    " WHEN 4 THEN 'Dispute' ELSE 'Unknown' END"
)

PAYMENT_LABELS_SQL = _on_gold(
    "payment_metrics", f"SELECT payment_type, pickup_month, {_LABEL} AS payment_label FROM payment_metrics"
)

PAYMENT_REVENUE_SHARE_SQL = _on_gold(
    "payment_metrics",
    f"""SELECT payment_label, CAST(rev AS DOUBLE) AS total_revenue,
       {_ratio("rev * 100", "sum(rev) OVER ()  * 100", 100, 2)} AS revenue_pct
FROM (SELECT {_LABEL} AS payment_label, coalesce(sum({_ex("total_revenue")}), 0) AS rev
      FROM payment_metrics GROUP BY 1)
ORDER BY payment_label""",
)

AVAILABLE_MONTHS_SQL = _on_gold(
    "daily_metrics", "SELECT DISTINCT pickup_month FROM daily_metrics WHERE pickup_month IS NOT NULL ORDER BY 1"
)

DAILY_REVENUE_TREND_SQL = _on_gold(
    "daily_metrics", "SELECT pickup_date, total_revenue, is_weekend FROM daily_metrics ORDER BY pickup_date"
)

MONTH_SLICE_SQL = _on_gold(
    "daily_metrics", "SELECT * FROM daily_metrics WHERE pickup_month = '2024-02' ORDER BY pickup_date"
)

TOP_ZONES_SQL = _on_gold(
    "zone_metrics",
    f"""SELECT PULocationID, CAST(sum({_ex("total_revenue")}) AS DOUBLE) AS total_revenue
FROM zone_metrics GROUP BY PULocationID ORDER BY total_revenue DESC, PULocationID LIMIT 15""",
)

WEEKEND_WEEKDAY_SPLIT_SQL = _on_gold(
    "daily_metrics",
    f"""SELECT is_weekend, count(*) AS n_days, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       CAST(coalesce(sum({_ex("total_revenue")}), 0) AS DOUBLE) AS total_revenue,
       sum(total_trips) / count(*) AS avg_daily_trips,
       CAST(coalesce(sum({_ex("total_revenue")}), 0) AS DOUBLE) / count(*) AS avg_daily_revenue
FROM daily_metrics GROUP BY is_weekend ORDER BY is_weekend""",
)

SPEED_BY_TIME_OF_DAY_SQL = f"""WITH {SILVER_CTE}
SELECT time_of_day, count(*) AS total_trips, {_mean2("speed_mph")} AS avg_speed_mph,
       {_mean2("trip_duration_min")} AS avg_duration_min
FROM silver GROUP BY time_of_day ORDER BY time_of_day"""

ZONE_PAIR_FLOWS_SQL = f"""WITH {SILVER_CTE}
SELECT PULocationID, DOLocationID, count(*) AS total_trips, {_sum2("fare_amount")} AS total_revenue,
       {_mean2("trip_duration_min")} AS avg_duration_min
FROM silver GROUP BY PULocationID, DOLocationID ORDER BY PULocationID, DOLocationID"""

WEEKDAY_HOUR_MATRIX_SQL = f"""WITH {SILVER_CTE}
SELECT pickup_dayofweek, pickup_hour, count(*) AS total_trips, {_mean2("fare_amount")} AS avg_fare
FROM silver GROUP BY pickup_dayofweek, pickup_hour ORDER BY pickup_dayofweek, pickup_hour"""

BOROUGH_METRICS_SQL = f"""WITH {SILVER_CTE}
SELECT regexp_replace(z.Borough, '^\\s+|\\s+$', '', 'g') AS borough, s.pickup_month, count(*) AS total_trips,
       {_sum2("s.fare_amount")} AS total_revenue
FROM silver s LEFT JOIN taxi_zones z ON s.PULocationID = z.LocationID
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2"""

DUPLICATE_TRIPS_SQL = f"""WITH {RAW_CTE}
SELECT *, count(*) AS copies FROM raw GROUP BY ALL HAVING count(*) >= 2"""

OUT_OF_PERIOD_TRIPS_SQL = """
SELECT source_name, pickup_month, count(*) AS n_rows FROM (
  SELECT 'yellow_2024_01' AS source_name, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, '2024-01' AS f
  FROM yellow_2024_01
  UNION ALL
  SELECT 'yellow_2024_02', strftime(tpep_pickup_datetime, '%Y-%m'), '2024-02' FROM yellow_2024_02
) WHERE pickup_month IS NULL OR pickup_month <> f
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST"""

RULE_VIOLATION_COUNTS_SQL = f"""WITH {ENRICHED_CTE},
inp AS (SELECT * FROM staged WHERE ok_months),
months(pickup_month) AS (VALUES ('2024-01'), ('2024-02')),
tests AS (
  SELECT pickup_month,
    NOT ok_required AS required_fields,
    NOT coalesce(trip_distance > 0 AND trip_distance < 200, false) AS distance_range,
    NOT coalesce(fare_amount > 0 AND fare_amount < 1000, false) AS fare_range,
    NOT coalesce(passenger_count > 0 AND passenger_count <= 6, false) AS passenger_range,
    NOT ok_year AS year_2024,
    NOT coalesce(trip_duration_min > 1 AND trip_duration_min < 300, false) AS duration_range,
    NOT coalesce(speed_mph < 100, false) AS speed_limit
  FROM inp
),
long AS (
  UNPIVOT tests ON required_fields, distance_range, fare_range, passenger_range, year_2024,
    duration_range, speed_limit INTO NAME rule VALUE broken
),
rules(rule) AS (VALUES ('required_fields'), ('distance_range'), ('fare_range'), ('passenger_range'),
  ('year_2024'), ('duration_range'), ('speed_limit'))
SELECT r.rule, m.pickup_month,
  CAST((SELECT count(*) FROM long l WHERE l.rule = r.rule AND l.pickup_month = m.pickup_month AND l.broken)
       AS BIGINT) AS n_rows
FROM rules r, months m ORDER BY 1, 2"""



_PARTS = " + ".join(
    f"coalesce({_ex(c)}, 0)"
    for c in (
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "congestion_surcharge", "Airport_fee",
    )
)

FARE_COMPONENT_AUDIT_SQL = f"""WITH {RAW_CTE},
src AS (
  SELECT 'yellow_2024_01' AS source_name, * FROM yellow_2024_01
  UNION ALL
  SELECT 'yellow_2024_02', * FROM yellow_2024_02
),
gaps AS (
  SELECT source_name, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
         {_ex("total_amount")} AS total, {_ex("total_amount")} - ({_PARTS}) AS gap
  FROM src
)
SELECT source_name, pickup_month, count(*) AS n_rows,
       count(*) FILTER (WHERE abs(gap) >= 0.01) AS n_mismatched,
       count(*) FILTER (WHERE total IS NULL) AS n_without_total,
       CAST(round(coalesce(sum(gap) FILTER (WHERE abs(gap) >= 0.01), 0), 2) AS DOUBLE) AS total_gap
FROM gaps GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST"""

AIRPORT_TRIP_METRICS_SQL = f"""WITH {SILVER_CTE},
airports AS (
  SELECT LocationID FROM taxi_zones WHERE lower(regexp_replace(service_zone, '^\\s+|\\s+$', '', 'g')) = 'airport'
),
legs AS (
  SELECT 'pickup' AS direction, * FROM silver WHERE PULocationID IN (SELECT LocationID FROM airports)
  UNION ALL
  SELECT 'dropoff', * FROM silver WHERE DOLocationID IN (SELECT LocationID FROM airports)
)
SELECT pickup_month, direction, count(*) AS total_trips, {_sum2("fare_amount")} AS total_revenue,
       {_mean2("fare_amount")} AS avg_fare, {_mean2("trip_distance")} AS avg_distance,
       {_mean2("trip_duration_min")} AS avg_duration_min
FROM legs GROUP BY 1, 2 ORDER BY 1, 2"""


KPI_CARDS_SQL = f"""WITH k AS ({KPIS_SQL.replace("WITH ", "WITH ", 1)})
SELECT format('{{:,}}', total_trips) AS "Total Trips",
       '$' || format('{{:,.0f}}', total_revenue) AS "Total Revenue",
       '$' || format('{{:,.2f}}', avg_fare) AS "Avg Fare",
       format('{{:,.2f}}', avg_distance) || ' mi' AS "Avg Distance",
       format('{{:,.1f}}', avg_tip_pct) || '%' AS "Avg Tip"
FROM k"""

DAILY_SUMMARY_SQL = _on_gold(
    "daily_metrics",
    """SELECT strftime(pickup_date, '%Y-%m-%d') AS "Date",
       format('{:,}', total_trips) AS "Trips",
       '$' || format('{:,.0f}', total_revenue) AS "Revenue",
       '$' || format('{:,.2f}', avg_fare) AS "Avg Fare",
       avg_distance AS "Avg Distance",
       avg_tip_pct AS "Avg Tip %",
       is_weekend AS "Weekend"
FROM daily_metrics ORDER BY pickup_date""",
)


RULE_VIOLATION_DRIFT_SQL = f"""WITH counts AS ({RULE_VIOLATION_COUNTS_SQL.replace(" ORDER BY 1, 2", "")}),
inp AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS in_rows
  FROM (SELECT * FROM yellow_2024_01 UNION ALL SELECT * FROM yellow_2024_02)
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') IN ('2024-01', '2024-02')
  GROUP BY 1
),
shares AS (
  SELECT c.rule, c.pickup_month, c.n_rows, CAST(coalesce(i.in_rows, 0) AS BIGINT) AS in_rows,
         {_ratio("c.n_rows", "coalesce(i.in_rows, 0)", 100, 2)} AS share_pct
  FROM counts c LEFT JOIN inp i USING (pickup_month)
)
SELECT rule, pickup_month, n_rows, in_rows, share_pct,
       round(share_pct - lag(share_pct) OVER (PARTITION BY rule ORDER BY pickup_month), 2) AS change_pct_points
FROM shares ORDER BY rule, pickup_month"""


def named_sql() -> dict[str, str]:
    """Every query with a statement here, by query name."""
    return {
        "raw_scan": RAW_SCAN_SQL,
        "pickup_month": PICKUP_MONTH_SQL,
        "trip_duration": TRIP_DURATION_SQL,
        "trip_speed": TRIP_SPEED_SQL,
        "calendar_features": CALENDAR_FEATURES_SQL,
        "time_of_day": TIME_OF_DAY_SQL,
        "tip_pct": TIP_PCT_SQL,
        "partition_inventory": PARTITION_INVENTORY_SQL,
        "quality_funnel": QUALITY_FUNNEL_SQL,
        "silver_summary": SILVER_SUMMARY_SQL,
        "vendor_reject_rates": VENDOR_REJECT_RATES_SQL,
        "hourly_metrics": HOURLY_METRICS_SQL,
        "daily_metrics": DAILY_METRICS_SQL,
        "raw_to_daily_metrics": DAILY_METRICS_SQL,
        "zone_metrics": ZONE_METRICS_SQL,
        "payment_metrics": PAYMENT_METRICS_SQL,
        "weekday_metrics": WEEKDAY_METRICS_SQL,
        "kpis": KPIS_SQL,
        "hourly_profile": HOURLY_PROFILE_SQL,
        "hourly_avg_trips": HOURLY_AVG_TRIPS_SQL,
        "weekday_totals": WEEKDAY_TOTALS_SQL,
        "payment_labels": PAYMENT_LABELS_SQL,
        "payment_revenue_share": PAYMENT_REVENUE_SHARE_SQL,
        "available_months": AVAILABLE_MONTHS_SQL,
        "daily_revenue_trend": DAILY_REVENUE_TREND_SQL,
        "month_slice": MONTH_SLICE_SQL,
        "top_zones": TOP_ZONES_SQL,
        "weekend_weekday_split": WEEKEND_WEEKDAY_SPLIT_SQL,
        "speed_by_time_of_day": SPEED_BY_TIME_OF_DAY_SQL,
        "zone_pair_flows": ZONE_PAIR_FLOWS_SQL,
        "weekday_hour_matrix": WEEKDAY_HOUR_MATRIX_SQL,
        "borough_metrics": BOROUGH_METRICS_SQL,
        "duplicate_trips": DUPLICATE_TRIPS_SQL,
        "out_of_period_trips": OUT_OF_PERIOD_TRIPS_SQL,
        "rule_violation_counts": RULE_VIOLATION_COUNTS_SQL,
        "fare_component_audit": FARE_COMPONENT_AUDIT_SQL,
        "airport_trip_metrics": AIRPORT_TRIP_METRICS_SQL,
        "kpi_cards": KPI_CARDS_SQL,
        "daily_summary": DAILY_SUMMARY_SQL,
        "rule_violation_drift": RULE_VIOLATION_DRIFT_SQL,
    }
