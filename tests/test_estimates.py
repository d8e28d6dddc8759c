"""Queries without an exact SQL statement, checked against brute force or their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.oracle import duck
from tripmart.operators import approx, graph
from tripmart.plans import folder
from tripmart.plans.folder_sql import SILVER_CTE


@pytest.fixture(scope="module")
def silver_df(spark, small_folder):
    return folder.silver(spark, small_folder).checkpoint(eager=True)


@pytest.fixture(scope="module")
def con(small_folder):
    return duck(small_folder)


def test_flow_rank_solves_the_linear_system(spark, silver_df, con):
    edges = con.execute(
        f"WITH {SILVER_CTE} SELECT PULocationID, DOLocationID, count(*) FROM silver GROUP BY 1, 2"
    ).fetchall()
    zones = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {z: i for i, z in enumerate(zones)}
    n = len(zones)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    expected = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = dict(graph.flow_rank(silver_df).collect())
    assert sorted(got) == zones
    for z in zones:
        assert got[z] == pytest.approx(expected[idx[z]], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_fare_quantiles_within_rank_tolerance(silver_df, con):
    rows = approx.fare_quantiles(silver_df).collect()
    for row in rows:
        fares = sorted(
            x[0]
            for x in con.execute(
                f"WITH {SILVER_CTE} SELECT fare_amount FROM silver WHERE pickup_month = '{row['pickup_month']}'"
            ).fetchall()
        )
        n = len(fares)
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90"), (0.99, "fare_p99")):
            value = row[col]
            positions = [i + 1 for i, f in enumerate(fares) if f == value]
            assert positions, f"{col} is not a fare of the month"
            target = math.ceil(q * n)
            gap = 0 if positions[0] <= target <= positions[-1] else min(abs(p - target) for p in positions)
            assert gap <= 0.01 * n


def test_distinct_zone_pairs_within_five_percent(silver_df, con):
    exact = dict(
        con.execute(
            f"WITH {SILVER_CTE} SELECT pickup_month, count(DISTINCT (PULocationID, DOLocationID)) FROM silver GROUP BY 1"
        ).fetchall()
    )
    for month, estimate in approx.distinct_zone_pairs(silver_df).collect():
        assert abs(estimate - exact[month]) <= 0.05 * exact[month]


def test_heavy_hitters_meet_the_bounds(silver_df, con):
    counts = dict(con.execute(f"WITH {SILVER_CTE} SELECT PULocationID, count(*) FROM silver GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = dict(approx.heavy_hitter_zones(silver_df).collect())
    for zone, c in counts.items():
        if c >= 0.01 * n:
            assert zone in got
        if c < 0.009 * n:
            assert zone not in got
    for zone, est in got.items():
        assert abs(est - counts[zone]) <= 0.001 * n


@pytest.mark.parametrize("rate", [0.1, 0.5])
def test_sampled_kpis_within_bounds(silver_df, con, rate):
    n, revenue = con.execute(f"WITH {SILVER_CTE} SELECT count(*), sum(fare_amount) FROM silver").fetchone()
    row = approx.sampled_kpis(silver_df, rate).first()
    assert abs(row["est_total_trips"] - n) <= 4 * n / math.sqrt(rate * n)
    assert abs(row["est_total_revenue"] - revenue) <= 8 * revenue / math.sqrt(rate * n)
