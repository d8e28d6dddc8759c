"""Gold tables: grouped measures over silver.

Each table is a :class:`GoldSpec` of grouping keys, measures and a sort
order.  Measures are computed from additive partials (exact sums, value
counts and row counts), so a table can be built either straight from silver
or by re-aggregating a finer pre-aggregate.  :func:`trip_rollup` is that
pre-aggregate: one scan of silver grouped by pickup date, hour, zone and
payment type, whose size is bounded by those keys rather than by the number
of trips.  All five gold tables are re-aggregations of it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.config import MONTH, PICKUP
from tripmart.functions.exact import exact_sum, half_up_mean, value_count
from tripmart.functions.features import day_name


@dataclass(frozen=True)
class Measure:
    """``count`` of rows, or the exact ``sum`` / ``mean`` of a silver column, rounded to 2 decimals."""

    name: str
    kind: str
    source: str | None = None


@dataclass(frozen=True)
class GoldSpec:
    name: str
    keys: tuple[str, ...]
    measures: tuple[Measure, ...]
    order: tuple[tuple[str, str], ...]
    extra: tuple[tuple[str, Callable[[], Column]], ...] = ()

    def sort_columns(self) -> list[Column]:
        """The sort order as columns: ``(name, direction)`` pairs."""
        return [getattr(F.col(name), direction)() for name, direction in self.order]


ROWS = "__rows"


def _sum_name(source: str) -> str:
    return f"__sum_{source}"


def _count_name(source: str) -> str:
    return f"__n_{source}"


def partials(measures) -> list[Column]:
    """Aggregates of silver rows that every measure can be finished from."""
    out = {ROWS: F.count(F.lit(1)).alias(ROWS)}
    for m in measures:
        if m.kind in ("sum", "mean") and _sum_name(m.source) not in out:
            out[_sum_name(m.source)] = exact_sum(m.source).alias(_sum_name(m.source))
            out[_count_name(m.source)] = value_count(m.source).alias(_count_name(m.source))
    return list(out.values())


def merged_partials(measures) -> list[Column]:
    """Aggregates that combine partial rows into coarser ones."""
    names = [ROWS]
    for m in measures:
        if m.kind in ("sum", "mean"):
            for n in (_sum_name(m.source), _count_name(m.source)):
                if n not in names:
                    names.append(n)
    return [F.sum(n).alias(n) for n in names]


def finish(m: Measure) -> Column:
    """The final value of a measure from its partials."""
    if m.kind == "count":
        return F.col(ROWS).cast("bigint").alias(m.name)
    if m.kind == "sum":
        total, n = _sum_name(m.source), _count_name(m.source)
        return F.expr(f"CASE WHEN `{n}` > 0 THEN CAST(round(`{total}`, 2) AS DOUBLE) END").alias(m.name)
    if m.kind == "mean":
        return half_up_mean(_sum_name(m.source), _count_name(m.source)).alias(m.name)
    raise ValueError(f"unknown measure kind {m.kind!r}")


def count(name: str = "total_trips") -> Measure:
    return Measure(name, "count")


def total(name: str, source: str) -> Measure:
    return Measure(name, "sum", source)


def mean(name: str, source: str) -> Measure:
    return Measure(name, "mean", source)


HOURLY = GoldSpec(
    "hourly_metrics",
    keys=(MONTH, "pickup_hour", "time_of_day"),
    measures=(
        count(),
        total("total_revenue", "fare_amount"),
        mean("avg_fare", "fare_amount"),
        mean("avg_distance", "trip_distance"),
        mean("avg_duration_min", "trip_duration_min"),
        mean("avg_tip_pct", "tip_pct"),
        mean("avg_passengers", "passenger_count"),
    ),
    order=((MONTH, "asc"), ("pickup_hour", "asc")),
)

DAILY = GoldSpec(
    "daily_metrics",
    keys=("pickup_date", MONTH, "is_weekend"),
    measures=(
        count(),
        total("total_revenue", "fare_amount"),
        mean("avg_fare", "fare_amount"),
        mean("avg_distance", "trip_distance"),
        total("total_tips", "tip_amount"),
        mean("avg_tip_pct", "tip_pct"),
    ),
    order=(("pickup_date", "asc"),),
)

ZONE = GoldSpec(
    "zone_metrics",
    keys=("PULocationID", MONTH),
    measures=(
        count(),
        total("total_revenue", "fare_amount"),
        mean("avg_fare", "fare_amount"),
        mean("avg_distance", "trip_distance"),
        mean("avg_tip_pct", "tip_pct"),
    ),
    order=(("total_trips", "desc"), ("PULocationID", "asc"), (MONTH, "asc")),
)

PAYMENT = GoldSpec(
    "payment_metrics",
    keys=("payment_type", MONTH),
    measures=(
        count(),
        total("total_revenue", "fare_amount"),
        mean("avg_tip_pct", "tip_pct"),
    ),
    order=((MONTH, "asc"), ("total_trips", "desc"), ("payment_type", "asc_nulls_last")),
)

WEEKDAY = GoldSpec(
    "weekday_metrics",
    keys=("pickup_dayofweek", "is_weekend", MONTH),
    measures=(
        count(),
        mean("avg_fare", "fare_amount"),
        mean("avg_distance", "trip_distance"),
        mean("avg_tip_pct", "tip_pct"),
    ),
    order=(("pickup_dayofweek", "asc"), (MONTH, "asc")),
    extra=(("day_name", lambda: day_name("pickup_dayofweek")),),
)

GOLD_SPECS = {s.name: s for s in (HOURLY, DAILY, ZONE, PAYMENT, WEEKDAY)}


def with_pickup_date(silver: DataFrame) -> DataFrame:
    if "pickup_date" in silver.columns:
        return silver
    return silver.withColumn("pickup_date", F.to_date(F.col(PICKUP)))


def _finish_table(grouped: DataFrame, spec: GoldSpec, sort: bool) -> DataFrame:
    out = grouped.select(*spec.keys, *[finish(m) for m in spec.measures])
    for name, expr in spec.extra:
        out = out.withColumn(name, expr())
    return out.orderBy(*spec.sort_columns()) if sort else out


def gold_table(silver: DataFrame, spec: GoldSpec, sort: bool = True) -> DataFrame:
    """One gold table straight from silver: a single grouped aggregate."""
    grouped = with_pickup_date(silver).groupBy(*spec.keys).agg(*partials(spec.measures))
    return _finish_table(grouped, spec, sort)


ROLLUP_KEYS = (
    "pickup_date",
    MONTH,
    "pickup_hour",
    "time_of_day",
    "pickup_dayofweek",
    "is_weekend",
    "PULocationID",
    "payment_type",
)


def _all_measures():
    seen = []
    for spec in GOLD_SPECS.values():
        for m in spec.measures:
            if m not in seen:
                seen.append(m)
    return seen


def trip_rollup(silver: DataFrame) -> DataFrame:
    """Pre-aggregate of silver at the finest grain any gold table needs.

    Rows are bounded by dates x 24 hours x zones x payment codes, so the
    shuffle after the map-side partial aggregation stays small however many
    trips there are, and a hot zone collapses into few rows per task.
    """
    return with_pickup_date(silver).groupBy(*ROLLUP_KEYS).agg(*partials(_all_measures()))


def gold_from_rollup(rollup: DataFrame, spec: GoldSpec, sort: bool = True) -> DataFrame:
    """A gold table as a re-aggregation of :func:`trip_rollup`."""
    grouped = rollup.groupBy(*spec.keys).agg(*merged_partials(spec.measures))
    return _finish_table(grouped, spec, sort)


def hourly_metrics(silver: DataFrame) -> DataFrame:
    return gold_table(silver, HOURLY)


def daily_metrics(silver: DataFrame) -> DataFrame:
    return gold_table(silver, DAILY)


def zone_metrics(silver: DataFrame) -> DataFrame:
    return gold_table(silver, ZONE)


def payment_metrics(silver: DataFrame) -> DataFrame:
    return gold_table(silver, PAYMENT)


def weekday_metrics(silver: DataFrame) -> DataFrame:
    return gold_table(silver, WEEKDAY)


def silver_summary(silver: DataFrame) -> DataFrame:
    """Five per-trip means over all of silver, exact and rounded half up."""
    cols = {
        "avg_distance_miles": "trip_distance",
        "avg_fare_usd": "fare_amount",
        "avg_duration_min": "trip_duration_min",
        "avg_speed_mph": "speed_mph",
        "avg_tip_pct": "tip_pct",
    }
    sums = silver.agg(
        *[exact_sum(src).alias(f"s_{name}") for name, src in cols.items()],
        *[value_count(src).alias(f"n_{name}") for name, src in cols.items()],
    )
    return sums.select(*[half_up_mean(f"s_{name}", f"n_{name}").alias(name) for name in cols])


def grouped_measures(df: DataFrame, keys, measures, order=None) -> DataFrame:
    """Any grouping of silver with the gold measure kinds (exact, rounded half up)."""
    grouped = df.groupBy(*keys).agg(*partials(measures))
    out = grouped.select(*keys, *[finish(m) for m in measures])
    return out.orderBy(*order) if order else out
