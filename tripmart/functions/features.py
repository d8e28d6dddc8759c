"""Column expressions that derive trip features.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time parts are taken from the wall-clock value of a
``timestamp_ntz`` column, with no time-zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.config import (
    DAY_NAMES,
    DROPOFF,
    LATE_NIGHT,
    PAYMENT_LABELS,
    PICKUP,
    SPEED_EPSILON,
    TIME_OF_DAY,
    TIP_EPSILON,
    UNKNOWN_PAYMENT,
    WEEKEND_DAYS,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(ts: str | Column = PICKUP) -> Column:
    """``yyyy-MM`` of a timestamp, null when the timestamp is null."""
    return F.substring(_col(ts).cast("date").cast("string"), 1, 7)


def duration_minutes(pickup: str | Column = PICKUP, dropoff: str | Column = DROPOFF) -> Column:
    """Minutes between two times, each cut to whole seconds, rounded half up to 2 decimals."""
    seconds = F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))
    return F.round(seconds / 60, 2)


def speed_mph(distance: str | Column, duration_min: str | Column) -> Column:
    """Miles per hour from the rounded duration; the epsilon keeps a zero duration finite."""
    divisor = _col(duration_min) / 60 + F.lit(SPEED_EPSILON)
    return F.round(F.try_divide(_col(distance), divisor), 2)


def tip_percent(tip: str | Column = "tip_amount", fare: str | Column = "fare_amount") -> Column:
    """Tip as a percentage of the fare, unbounded, rounded half up to 2 decimals."""
    ratio = F.try_divide(_col(tip), _col(fare) + F.lit(TIP_EPSILON))
    return F.round(ratio * 100, 2)


def pickup_hour(ts: str | Column = PICKUP) -> Column:
    return F.hour(_col(ts))


def day_of_week(ts: str | Column = PICKUP) -> Column:
    """1 = Sunday through 7 = Saturday."""
    return F.dayofweek(_col(ts))


def is_weekend(dow: str | Column) -> Column:
    return _col(dow).isin(*WEEKEND_DAYS)


def time_of_day(hour: str | Column) -> Column:
    """Named part of the day; hours outside the named ranges, and null, are late night."""
    h = _col(hour)
    expr = None
    for label, lo, hi in TIME_OF_DAY:
        cond = h.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(LATE_NIGHT)


def day_name(dow: str | Column) -> Column:
    d = _col(dow)
    expr = None
    for number, name in DAY_NAMES.items():
        expr = F.when(d == number, name) if expr is None else expr.when(d == number, name)
    return expr


def payment_label(code: str | Column = "payment_type") -> Column:
    c = _col(code)
    expr = None
    for number, name in PAYMENT_LABELS.items():
        expr = F.when(c == number, name) if expr is None else expr.when(c == number, name)
    return expr.otherwise(UNKNOWN_PAYMENT)


# Derived silver columns, in their stored order.
TRIP_FEATURES = (
    "trip_duration_min",
    "speed_mph",
    "pickup_hour",
    "pickup_dayofweek",
    "time_of_day",
    "is_weekend",
    "tip_pct",
)


def trip_feature_columns() -> dict[str, Column]:
    """The seven silver columns as expressions over the raw columns."""
    duration = duration_minutes()
    hour = pickup_hour()
    dow = day_of_week()
    return {
        "trip_duration_min": duration,
        "speed_mph": speed_mph("trip_distance", duration),
        "pickup_hour": hour,
        "pickup_dayofweek": dow,
        "time_of_day": time_of_day(hour),
        "is_weekend": is_weekend(dow),
        "tip_pct": tip_percent(),
    }


def with_trip_features(df):
    """Append the seven derived silver columns.

    The duration and hour are computed first and the dependent columns read
    them, so each expression is evaluated once per row.
    """
    first = df.withColumns(
        {
            "trip_duration_min": duration_minutes(),
            "pickup_hour": pickup_hour(),
            "pickup_dayofweek": day_of_week(),
        }
    )
    second = first.withColumns(
        {
            "speed_mph": speed_mph("trip_distance", "trip_duration_min"),
            "time_of_day": time_of_day("pickup_hour"),
            "is_weekend": is_weekend("pickup_dayofweek"),
            "tip_pct": tip_percent(),
        }
    )
    base = [c for c in df.columns if c not in TRIP_FEATURES]
    return second.select(*base, *TRIP_FEATURES)
