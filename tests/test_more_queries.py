"""Queries without a single SQL statement: checked against DuckDB pieces or their per-month forms."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from tests.oracle import diff, duck
from tripmart.operators import reports
from tripmart.plans import folder
from tripmart.plans.folder_sql import RAW_CTE, SILVER_CTE


@pytest.fixture(scope="module")
def con(small_folder):
    return duck(small_folder)


@pytest.fixture(scope="module")
def gold(spark, small_folder):
    return {
        name: folder.gold(spark, small_folder, name).checkpoint(eager=True)
        for name in ("daily_metrics", "hourly_metrics", "zone_metrics", "payment_metrics")
    }


def test_table_profile_lists_the_raw_schema(spark, small_folder, con):
    rows = folder.table_profile(spark, small_folder).collect()
    described = con.execute("DESCRIBE SELECT * FROM yellow_2024_01").fetchall()
    n = con.execute(f"WITH {RAW_CTE} SELECT count(*) FROM raw").fetchone()[0]
    assert [r["column_name"] for r in rows] == [d[0] for d in described]
    assert [r["ordinal"] for r in rows] == list(range(1, len(described) + 1))
    assert {r["n_rows"] for r in rows} == {n}
    assert {r["n_columns"] for r in rows} == {19}
    assert rows[1]["data_type"] == "timestamp_ntz" and rows[3]["data_type"] == "bigint"


def test_schema_check_flags_the_drifted_revision(spark, small_folder):
    rows = {(r[0], r[1]): (r[2], r[3]) for r in folder.raw_schema_check(spark, small_folder).collect()}
    assert len(rows) == 27
    assert rows[("yellow_2024_02_rev", "passenger_count")] == ("double", "castable")
    assert rows[("yellow_2024_01", "passenger_count")] == ("bigint", "ok")
    assert all(status != "missing" for _, status in rows.values())


def test_unified_revision_keeps_values(spark, small_folder, con):
    df = folder.raw_schema_unify(spark, small_folder)
    assert df.columns[-1] == "source_name" and df.columns[18] == "Airport_fee"
    assert dict(df.dtypes)["passenger_count"] == "bigint"
    per_source = dict(df.groupBy("source_name").count().collect())
    for name in ("yellow_2024_01", "yellow_2024_02", "yellow_2024_02_rev"):
        assert per_source[name] == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
    rev = df.where("source_name = 'yellow_2024_02_rev'")
    expected = con.execute(
        "SELECT sum(passenger_count), count(passenger_count), count(*) FILTER (WHERE isnan(fare_amount)),"
        " sum(airport_fee) FROM yellow_2024_02_rev"
    ).fetchone()
    got = rev.selectExpr(
        "sum(passenger_count)", "count(passenger_count)", "count_if(isnan(fare_amount))", "sum(Airport_fee)"
    ).first()
    assert got[0] == expected[0] and got[1] == expected[1] and got[2] == expected[2]
    assert got[3] == pytest.approx(expected[3])


def test_revision_diff_counts_multiset_changes(spark, small_folder, con):
    def rows(table):
        out = Counter()
        for r in con.execute(f"SELECT * FROM {table}").fetchall():
            out[tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)] += 1
        return out

    a, b = rows("yellow_2024_02"), rows("yellow_2024_02_rev")
    removed, added = Counter(), Counter()
    for key in set(a) | set(b):
        day = key[1].date() if key[1] is not None else None
        removed[day] += max(a[key] - b[key], 0)
        added[day] += max(b[key] - a[key], 0)
    got = {r["pickup_date"]: r for r in folder.revision_diff(spark, small_folder).collect()}
    assert set(got) == set(removed) | set(added)
    for day, r in got.items():
        assert r["removed_rows"] == removed[day] and r["added_rows"] == added[day]
    total = con.execute(
        "SELECT (SELECT sum(fare_amount) FILTER (WHERE NOT isnan(fare_amount)) FROM yellow_2024_02_rev)"
        " - (SELECT sum(fare_amount) FILTER (WHERE NOT isnan(fare_amount)) FROM yellow_2024_02)"
    ).fetchone()[0]
    assert sum(r["fare_change"] for r in got.values()) == pytest.approx(total, abs=0.01 * len(got))


def test_ingest_metadata_summarises_each_file(spark, small_folder, con):
    rows = {r["source_name"]: r for r in folder.ingest_metadata(spark, small_folder).collect()}
    for name in folder.DELIVERIES:
        assert rows[name]["n_rows"] == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        assert rows[name]["n_load_times"] == 1 and rows[name]["null_stamps"] == 0


def test_filters_keep_bronze_columns(spark, small_folder):
    bronze_cols = folder.bronze(spark, small_folder).columns
    for name in ("filter_months", "filter_required", "filter_ranges", "filter_year"):
        assert getattr(folder, name)(spark, small_folder).columns == bronze_cols
    assert folder.filter_plausible(spark, small_folder).columns[: len(bronze_cols)] == bronze_cols


def test_monthly_variants_equal_per_month_reports(gold):
    daily, zone, payment = gold["daily_metrics"], gold["zone_metrics"], gold["payment_metrics"]
    months = [r[0] for r in reports.available_months(daily).collect()] + ["All"]
    by_month = {r["month"]: r for r in reports.monthly_kpis(daily).collect()}
    assert sorted(by_month) == sorted(months)
    tops = reports.top_zones_by_month(zone).collect()
    shares = reports.payment_share_by_month(payment).collect()
    for m in months:
        single = reports.kpis(daily, m).first().asDict()
        assert {k: v for k, v in by_month[m].asDict().items() if k != "month"} == single
        expected_top = [tuple(r) for r in reports.top_zones(zone, m).collect()]
        assert [(r["PULocationID"], r["total_revenue"]) for r in tops if r["month"] == m] == expected_top
        assert [r["rank"] for r in tops if r["month"] == m] == list(range(1, len(expected_top) + 1))
        expected_share = [tuple(r) for r in reports.payment_revenue_share(payment, m).collect()]
        assert [tuple(r)[1:] for r in shares if r["month"] == m] == expected_share


def test_rolling_revenue_uses_present_dates(gold):
    daily = gold["daily_metrics"].collect()
    rolled = {r["pickup_date"]: r for r in reports.daily_revenue_rolling(gold["daily_metrics"]).collect()}
    for day in daily:
        window = [d for d in daily if dt.timedelta(0) <= day["pickup_date"] - d["pickup_date"] <= dt.timedelta(days=6)]
        got = rolled[day["pickup_date"]]
        assert got["revenue_7d"] == pytest.approx(sum(d["total_revenue"] for d in window), abs=1e-6)
        assert got["avg_trips_7d"] == pytest.approx(sum(d["total_trips"] for d in window) / len(window))


def test_peak_hour_ratio(gold):
    per_hour = Counter()
    for r in gold["hourly_metrics"].collect():
        per_hour[r["pickup_hour"]] += r["total_trips"]
    peak = min(per_hour, key=lambda h: (-per_hour[h], h))
    row = reports.peak_hour_ratio(gold["hourly_metrics"]).first()
    evening = sum(per_hour[h] for h in range(17, 21))
    trough = per_hour[2] + per_hour[3]
    assert (row["peak_hour"], row["peak_trips"]) == (peak, per_hour[peak])
    assert (row["evening_trips"], row["trough_trips"]) == (evening, trough)
    assert row["evening_to_trough"] == pytest.approx((evening / 4) / (trough / 2))


def test_zone_month_change(gold, con):
    rows = {r["PULocationID"]: r for r in reports.zone_month_change(gold["zone_metrics"]).collect()}
    counts = con.execute(
        f"WITH {SILVER_CTE} SELECT PULocationID, count(*) FILTER (WHERE pickup_month = '2024-01'),"
        " count(*) FILTER (WHERE pickup_month = '2024-02') FROM silver GROUP BY 1"
    ).fetchall()
    assert set(rows) == {c[0] for c in counts}
    for zone, jan, feb in counts:
        r = rows[zone]
        assert (r["trips_2024_01"], r["trips_2024_02"]) == (jan, feb)
        if jan:
            expected = math.floor(1000 * abs(feb - jan) / jan + 0.5) / 10 * (1 if feb >= jan else -1)
            assert r["trips_change_pct"] == pytest.approx(expected)
        else:
            assert r["trips_change_pct"] is None


def test_top_zones_named_keeps_names_as_stored(spark, small_folder, con):
    rows = folder.top_zones_named(spark, small_folder).collect()
    top = folder.top_zones(spark, small_folder).collect()
    assert [r["PULocationID"] for r in rows] == [r["PULocationID"] for r in top]
    names = {z: (b, n) for z, b, n in con.execute("SELECT LocationID, Borough, Zone FROM taxi_zones").fetchall()}
    for r in rows:
        assert (r["Borough"], r["Zone"]) == names.get(r["PULocationID"], (None, None))


def test_out_of_period_matches_sql_on_odd_rows(spark, odd_folder):
    from tripmart.plans.folder_sql import OUT_OF_PERIOD_TRIPS_SQL
    from tests.oracle import duck_rows, spark_rows

    problem = diff(duck_rows(duck(odd_folder), OUT_OF_PERIOD_TRIPS_SQL), spark_rows(folder.out_of_period_trips(spark, odd_folder)))
    assert problem is None, problem


def test_dashboard_snapshot_holds_every_report(spark, small_folder, gold):
    import json

    rows = folder.dashboard_snapshot(spark, small_folder, "2024-02").collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r["report"], []).append((r["position"], json.loads(r["row"])))
    daily = gold["daily_metrics"]
    assert len(by_report["daily_revenue_trend"]) == reports.month_slice(daily, "2024-02").count()
    assert len(by_report["hourly_profile"]) == 24 and len(by_report["weekday_totals"]) == 7
    cards = reports.kpi_cards(reports.kpis(daily, "2024-02")).first().asDict()
    assert by_report["kpi_cards"] == [(1, cards)]
    top = [r["PULocationID"] for r in reports.top_zones(gold["zone_metrics"], "2024-02").collect()]
    assert [row["PULocationID"] for _, row in sorted(by_report["top_zones"])] == top
