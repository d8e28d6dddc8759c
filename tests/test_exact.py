"""Exact sums, half-up means and ratios against Python's decimal arithmetic on random groups."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tripmart.functions.exact import exact_sum, half_up_mean, half_up_ratio, round2, value_count


def _expected_mean(values, places="0.01"):
    vals = [Decimal(repr(v)) for v in values if v is not None and v == v]
    if not vals:
        return None
    return float((sum(vals) / len(vals)).quantize(Decimal(places), rounding=ROUND_HALF_UP))


def _expected_sum(values):
    vals = [Decimal(repr(v)) for v in values if v is not None and v == v]
    if not vals:
        return None
    return float(sum(vals).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_means_and_sums_match_decimal_arithmetic(spark):
    rng = random.Random(5)
    rows, groups = [], {}
    for g in range(300):
        size = rng.choice([1, 2, 2, 3, 4, 7, 20])
        for _ in range(size):
            kind = rng.random()
            if kind < 0.05:
                v = None
            elif kind < 0.08:
                v = float("nan")
            else:
                # Amounts with two decimals, both signs; pairs like 10.01 and 10.02 give ties.
                v = rng.randint(-50000, 150000) / 100
            rows.append((g, v))
            groups.setdefault(g, []).append(v)
    df = spark.createDataFrame(rows, "g int, v double")
    out = (
        df.groupBy("g")
        .agg(exact_sum("v").alias("s"), value_count("v").alias("n"))
        .select("g", half_up_mean("s", "n").alias("mean"), F.when(F.col("n") > 0, round2("s")).alias("total"))
        .collect()
    )
    for r in out:
        assert r["mean"] == _expected_mean(groups[r["g"]]), groups[r["g"]]
        assert r["total"] == _expected_sum(groups[r["g"]])


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 10.01), (1, 10.02), (2, -10.01), (2, -10.02), (3, 0.005), (3, 0.0)], "g int, v double")
    got = dict(
        df.groupBy("g").agg(exact_sum("v").alias("s"), value_count("v").alias("n"))
        .select("g", half_up_mean("s", "n")).collect()
    )
    assert got == {1: 10.02, 2: -10.02, 3: 0.0}


def test_ratio_rounding(spark):
    cases = [(1, 3, 33.3), (2, 3, 66.7), (1, 8, 12.5), (-1, 8, -12.5), (1, 0, None), (0, 5, 0.0), (5, -8, -62.5)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a bigint, b bigint")
    got = [r[0] for r in df.select(half_up_ratio("a", "b", 100, 1)).collect()]
    assert got == [c[2] for c in cases]
