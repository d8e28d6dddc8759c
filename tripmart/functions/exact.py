"""Exact sums and means that do not depend on partitioning.

Summing doubles gives results that change with the order of the rows, and a
mean that lands near a rounding tie can then round either way.  Values are
instead converted to decimals (Spark converts a double through its shortest
decimal text) and summed exactly; means and percentages are rounded half up
with integer arithmetic on the exact sums.  Every sum is an ordinary Spark
aggregate, so partial aggregation before the shuffle still applies, and the
partial sums and counts can be re-aggregated (the gold tables are built that
way from one pre-aggregate of silver).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Fraction digits kept per value; amounts in the deliveries carry at most two.
SCALE = 6
VALUE_TYPE = DecimalType(24, SCALE)
WHOLE = DecimalType(38, 0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column) -> Column:
    """Decimal form of a value; null for null and NaN, which are skipped.

    A value that does not fit fails the query rather than leaving its sum.
    """
    value = _col(c)
    unfit = value.isNotNull() & ~F.isnan(value.cast("double"))
    message = F.concat(F.lit("value too large for an exact sum: "), value.cast("string"))
    return F.coalesce(value.try_cast(VALUE_TYPE), F.when(unfit, F.raise_error(message).cast(VALUE_TYPE)))


def exact_sum(c: str | Column) -> Column:
    """Aggregate: exact sum of the non-null values (null when there are none)."""
    return F.sum(exact(c))


def value_count(c: str | Column) -> Column:
    """Aggregate: number of values an exact sum includes."""
    return F.count(exact(c))


def round2(total: str | Column) -> Column:
    """Exact decimal rounded half up to 2 decimals, as a double."""
    return F.round(_col(total), 2).cast("double")


def _quotient(a: Column, b: Column) -> Column:
    # Integer quotient of two non-negative whole decimals (`div` truncates, returns a long).
    return F.call_function("div", a, b)


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def half_up_mean(total: str | Column, count: str | Column, decimals: int = 2) -> Column:
    """``total / count`` rounded half up (away from zero) to ``decimals``; null if count is 0.

    ``total`` is an exact sum at :data:`SCALE` digits; with ``u`` its whole
    number of 10^-SCALE units and ``k = 10^(SCALE - decimals)``, the rounded
    mean in units of 10^-decimals is ``floor((2u + n k) / (2 n k))``.  Given
    column names, the expression is built as SQL text in one call.
    """
    if isinstance(total, str) and isinstance(count, str):
        t, n = _name(total), f"CAST({_name(count)} AS DECIMAL(38,0))"
        k = 10 ** (SCALE - decimals)
        units = f"CAST(abs({t}) * {10**SCALE} AS DECIMAL(38,0))"
        magnitude = f"(({units} * 2 + {n} * {k}) div ({n} * {k} * 2))"
        return F.expr(
            f"CASE WHEN {n} > 0 THEN CAST(CASE WHEN {t} < 0 THEN -{magnitude} ELSE {magnitude} END AS DOUBLE)"
            f" / {float(10**decimals)} END"
        )
    t = _col(total)
    n = _col(count).cast(WHOLE)
    k = F.lit(10 ** (SCALE - decimals)).cast(WHOLE)
    units = (F.abs(t) * F.lit(10**SCALE)).cast(WHOLE)
    magnitude = _quotient(units * 2 + n * k, n * k * 2)
    signed = F.when(t < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, signed.cast("double") / F.lit(float(10**decimals)))


def half_up_ratio(numerator: str | Column, denominator: str | Column, scale: int, decimals: int) -> Column:
    """``scale * numerator / denominator`` rounded half up to ``decimals``; null if the divisor is 0.

    Both operands must be exact (whole numbers, or exact sums at :data:`SCALE`
    digits); they are brought to whole units so the quotient is an integer
    division and the rounding is exact.
    """
    num = (_col(numerator).cast(DecimalType(30, SCALE)) * F.lit(10**SCALE)).cast(WHOLE)
    den = (_col(denominator).cast(DecimalType(30, SCALE)) * F.lit(10**SCALE)).cast(WHOLE)
    top = F.abs(num) * F.lit(scale * 10**decimals).cast(WHOLE) * 2 + F.abs(den)
    magnitude = _quotient(top, F.abs(den) * 2)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(den != 0, signed.cast("double") / F.lit(float(10**decimals)))


def mean_unrounded(total: str | Column, count: str | Column) -> Column:
    """Exact sum converted to a double, divided by the count; null when the count is 0."""
    return F.try_divide(_col(total).cast("double"), _col(count).cast("double"))
