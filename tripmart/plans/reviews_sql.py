"""The reviews restated as DuckDB SQL over the raw deliveries, for checking the Spark results."""

from __future__ import annotations

from tripmart.plans.folder_sql import RAW_CTE, SILVER_CTE, exact_mean, exact_ratio, exact_value

_UNIFIED = """SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
       CAST(RatecodeID AS BIGINT) AS RatecodeID, fare_amount"""
_TRIP = "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance"
_TRIMMED = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

ROUTE_FARE_OUTLIERS_SQL = f"""WITH {SILVER_CTE},
routes AS (
  SELECT PULocationID, DOLocationID, quantile_disc(fare_amount, 0.5) AS median_fare, count(*) AS route_trips
  FROM silver GROUP BY ALL
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, s.PULocationID, s.DOLocationID, trip_distance, fare_amount,
       median_fare, route_trips
FROM silver s JOIN routes r ON s.PULocationID = r.PULocationID AND s.DOLocationID = r.DOLocationID
WHERE {exact_value("fare_amount")} > 3 * {exact_value("median_fare")}"""

FARE_CORRECTIONS_SQL = f"""WITH both_versions AS (
  SELECT 1 AS version, * FROM ({_UNIFIED} FROM yellow_2024_02)
  UNION ALL SELECT 2, * FROM ({_UNIFIED} FROM yellow_2024_02_rev)
),
fares AS (SELECT DISTINCT version, {_TRIP}, fare_amount FROM both_versions WHERE NOT isnan(fare_amount)),
trips AS (
  SELECT {_TRIP}, max(fare_amount) FILTER (version = 1) AS old_fare, max(fare_amount) FILTER (version = 2) AS new_fare
  FROM fares GROUP BY {_TRIP} HAVING count(*) FILTER (version = 1) = 1 AND count(*) FILTER (version = 2) = 1
)
SELECT *, CAST(round({exact_value("new_fare")} - {exact_value("old_fare")}, 2) AS DOUBLE) AS fare_change
FROM trips WHERE old_fare <> new_fare"""

AIRPORT_FLAT_FARE_CHECK_SQL = f"""WITH airports AS (
  SELECT LocationID FROM taxi_zones WHERE lower({_TRIMMED.format("service_zone")}) = 'airport'
),
flat AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, fare_amount
  FROM ({_UNIFIED} FROM yellow_2024_01 UNION ALL {_UNIFIED} FROM yellow_2024_02_rev)
  WHERE RatecodeID = 2 AND fare_amount >= 0 AND NOT isnan(fare_amount)
    AND (PULocationID IN (FROM airports) OR DOLocationID IN (FROM airports))
),
fares AS (SELECT pickup_month, fare_amount, count(*) AS n FROM flat GROUP BY ALL),
months AS (
  SELECT pickup_month, CAST(sum(n) AS BIGINT) AS flat_trips, first(fare_amount ORDER BY n DESC, fare_amount) AS flat_fare, max(n) AS usual
  FROM fares WHERE pickup_month IN ('2024-01', '2024-02') GROUP BY 1
)
SELECT pickup_month, flat_trips, flat_fare, flat_trips - usual AS off_flat_trips,
       {exact_ratio("flat_trips - usual", "flat_trips", 100, 2)} AS off_flat_pct
FROM months"""

# An instant's trips are counted afresh here; the peak can only be at a pickup or at midnight.
ACTIVE_TRIPS_PEAK_SQL = f"""WITH {SILVER_CTE},
trips AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM silver),
instants AS (SELECT DISTINCT a AS moment FROM trips UNION SELECT DISTINCT CAST(CAST(b AS DATE) AS TIMESTAMP) FROM trips),
begun AS (SELECT moment, (SELECT count(*) FROM trips WHERE a <= moment AND b > moment) AS n FROM instants)
SELECT CAST(moment AS DATE) AS active_date, max(n) AS peak_trips, first(moment ORDER BY n DESC, moment) AS peak_at
FROM begun WHERE n > 0 GROUP BY 1"""

ZONE_HOUR_BALANCE_SQL = f"""WITH {SILVER_CTE},
ends AS (
  SELECT PULocationID AS zone_id, hour(tpep_pickup_datetime) AS hour_of_day, 1 AS o, 0 AS i FROM silver
  UNION ALL SELECT DOLocationID, hour(tpep_dropoff_datetime), 0, 1 FROM silver
)
SELECT zone_id, CAST(hour_of_day AS INTEGER) AS hour_of_day, CAST(sum(o) AS BIGINT) AS trips_out, CAST(sum(i) AS BIGINT) AS trips_in,
       CAST(sum(i) - sum(o) AS BIGINT) AS net_trips
FROM ends GROUP BY ALL"""

MISSING_HOURS_SQL = f"""WITH {RAW_CTE},
hours AS (
  SELECT VendorID, h FROM (SELECT DISTINCT VendorID FROM raw),
       (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-29 23:00:00', INTERVAL 1 HOUR)) AS h)
),
missing AS (
  SELECT VendorID, h, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY VendorID ORDER BY h) AS run FROM hours
  WHERE (VendorID, h) NOT IN (SELECT (VendorID, date_trunc('hour', tpep_pickup_datetime)) FROM raw WHERE tpep_pickup_datetime IS NOT NULL)
)
SELECT VendorID, min(h) AS gap_start, max(h) + INTERVAL 1 HOUR AS gap_end, count(*) AS n_hours FROM missing GROUP BY VendorID, run"""

PRIVATE_TRIP_RELEASE_SQL = f"""WITH {SILVER_CTE},
trips AS (
  SELECT row_number() OVER () AS trip, date_trunc('hour', tpep_pickup_datetime) AS hour, CAST(date_trunc('day', tpep_pickup_datetime) AS TIMESTAMP) AS day,
         s.PULocationID AS p, s.DOLocationID AS d, {_TRIMMED.format("a.Borough")} AS pb, {_TRIMMED.format("b.Borough")} AS db,
         fare_amount, trip_distance
  FROM (SELECT DISTINCT * FROM silver) s
  LEFT JOIN taxi_zones a ON s.PULocationID = a.LocationID LEFT JOIN taxi_zones b ON s.DOLocationID = b.LocationID
),
one AS (SELECT *, count(*) OVER (PARTITION BY hour, p, d) AS n FROM trips),
two AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY hour, pb, db) AS n FROM one WHERE n < 10),
three AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY day, pb, db) AS n FROM two WHERE n < 10),
released AS (
  SELECT 1 AS level, hour AS period_start, CAST(p AS VARCHAR) AS pickup_area, CAST(d AS VARCHAR) AS dropoff_area, * FROM one WHERE n >= 10
  UNION ALL SELECT 2, hour, pb, db, * FROM two WHERE n >= 10
  UNION ALL SELECT 3, day, pb, db, * FROM three WHERE n >= 10
)
SELECT level, period_start, pickup_area, dropoff_area, count(*) AS total_trips, {exact_mean("fare_amount")} AS avg_fare,
       {exact_mean("trip_distance")} AS avg_distance
FROM released GROUP BY 1, 2, 3, 4"""

_MICROS = "CAST(sum({}) * 1000000 AS HUGEINT)"
FARE_PER_MILE_BY_BOROUGH_SQL = f"""WITH {SILVER_CTE}
SELECT {_TRIMMED.format("z.Borough")} AS borough, pickup_month, count(*) AS total_trips,
       {exact_ratio(_MICROS.format(exact_value("fare_amount")), _MICROS.format(exact_value("trip_distance")), 1, 2)} AS fare_per_mile,
       {exact_ratio(_MICROS.format(exact_value("fare_amount")), _MICROS.format(exact_value("trip_duration_min")), 1, 2)} AS fare_per_minute
FROM silver s LEFT JOIN taxi_zones z ON s.PULocationID = z.LocationID GROUP BY 1, 2"""


def named_sql() -> dict[str, str]:
    """Every review with a statement here, by its function's name."""
    return {
        "route_fare_outliers": ROUTE_FARE_OUTLIERS_SQL,
        "fare_corrections": FARE_CORRECTIONS_SQL,
        "airport_flat_fare_check": AIRPORT_FLAT_FARE_CHECK_SQL,
        "active_trips_peak": ACTIVE_TRIPS_PEAK_SQL,
        "zone_hour_balance": ZONE_HOUR_BALANCE_SQL,
        "missing_hours": MISSING_HOURS_SQL,
        "private_trip_release": PRIVATE_TRIP_RELEASE_SQL,
        "fare_per_mile_by_borough": FARE_PER_MILE_BY_BOROUGH_SQL,
    }
