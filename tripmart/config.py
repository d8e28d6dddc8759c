"""Rule set of the trip mart: which rows are valid and how they are labelled.

Every job and query takes a :class:`TripRules`; the defaults describe the
January–February 2024 yellow-taxi deliveries.  Changing a bound here changes
the filters, the quality funnel, the reject tags and the rule counts together,
because all of them are generated from the same named predicates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns every raw delivery must carry; the rest pass through untouched.
REQUIRED_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
MONTH = "pickup_month"

# Accepted storage types of the required columns.
ACCEPTED_TYPES = {
    "tpep_pickup_datetime": ("timestamp_ntz", "timestamp"),
    "tpep_dropoff_datetime": ("timestamp_ntz", "timestamp"),
    "passenger_count": ("int", "bigint"),
    "PULocationID": ("int", "bigint"),
    "DOLocationID": ("int", "bigint"),
    "payment_type": ("int", "bigint"),
    "trip_distance": ("double",),
    "fare_amount": ("double",),
    "tip_amount": ("double",),
}

# Payment type codes and their display labels; any other code is "Unknown".
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
UNKNOWN_PAYMENT = "Unknown"

# Day-of-week numbers (1 = Sunday) and their names.
DAY_NAMES = {
    1: "Sunday",
    2: "Monday",
    3: "Tuesday",
    4: "Wednesday",
    5: "Thursday",
    6: "Friday",
    7: "Saturday",
}
WEEKEND_DAYS = (1, 7)

# Parts of the day as inclusive pickup-hour ranges; other hours are "Late Night".
TIME_OF_DAY = (
    ("Morning", 6, 11),
    ("Afternoon", 12, 16),
    ("Evening", 17, 20),
    ("Night", 21, 23),
)
LATE_NIGHT = "Late Night"

# Small constants added to divisors so that a zero duration or fare never divides by zero.
SPEED_EPSILON = 0.0001
TIP_EPSILON = 0.0001

# The five gold tables, in publishing order.
GOLD_TABLES = (
    "hourly_metrics",
    "daily_metrics",
    "zone_metrics",
    "payment_metrics",
    "weekday_metrics",
)

ALL_MONTHS = "All"


@dataclass(frozen=True)
class TripRules:
    """Bounds applied from bronze to silver, in the order of the cleaning stages.

    Lower and upper bounds of distance, fare, duration and speed are strict;
    the passenger count may equal ``max_passengers``.
    """

    months: tuple[str, ...] = ("2024-01", "2024-02")
    year: int = 2024
    min_distance: float = 0.0
    max_distance: float = 200.0
    min_fare: float = 0.0
    max_fare: float = 1000.0
    min_passengers: int = 0
    max_passengers: int = 6
    min_duration_min: float = 1.0
    max_duration_min: float = 300.0
    max_speed_mph: float = 100.0
    required: tuple[str, ...] = field(
        default=(
            "tpep_pickup_datetime",
            "tpep_dropoff_datetime",
            "trip_distance",
            "fare_amount",
            "PULocationID",
            "DOLocationID",
        )
    )


DEFAULT_RULES = TripRules()
