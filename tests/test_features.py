"""Time features use wall-clock values, whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from tripmart.functions.features import day_of_week, duration_minutes, month_key, pickup_hour
from tripmart.operators.quality import month_ranges


def test_duration_across_a_clock_change_is_wall_clock(spark):
    # The session runs in a zone that moved its clocks forward at 02:00 on this date.
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 3, 10))], "a timestamp_ntz, b timestamp_ntz"
    )
    row = df.select(
        duration_minutes("a", "b"), month_key("a"), pickup_hour("b"), day_of_week("a")
    ).first()
    assert tuple(row) == (80.0, "2024-03", 3, 1)


def test_month_key_pads_and_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2002, 12, 31, 23, 1),), (dt.datetime(2024, 1, 1, 0, 0),), (None,)], "t timestamp_ntz"
    )
    assert [r[0] for r in df.select(month_key("t")).collect()] == ["2002-12", "2024-01", None]


def test_month_ranges_merge_adjacent_months():
    assert month_ranges(("2024-02", "2024-01")) == [(dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1))]
    assert month_ranges(("2023-12", "2024-02")) == [
        (dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 1)),
        (dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)),
    ]
