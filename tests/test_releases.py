"""Checked loads and the gold tables kept of each, against tables built afresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.test_maintenance import RAW, bag
from tripmart.config import GOLD_TABLES
from tripmart.operators import quality
from tripmart.operators.ingest import stamp
from tripmart.plans import folder, jobs, releases, warehouse
from tripmart.sources.raw import read_deliveries
from tripmart.sources.tables import read_by_month, read_gold
from tripmart.sources.workspace import new_workspace


@pytest.fixture(scope="module")
def paths(tiny_folder):
    return {n: folder.table_path(tiny_folder, n) for n in (*folder.DELIVERIES, folder.REVISED_FEBRUARY)}


def fresh(spark, *paths):
    """Bronze of some deliveries and a folder of gold tables built from nothing else."""
    bronze = stamp(read_deliveries(spark, list(paths)), source_file=F.col("source_file"))
    gold = new_workspace(spark, "test-fresh")
    jobs.publish_gold(quality.clean(bronze), gold, preview_rows=0)
    return bronze, gold


def test_every_load_stays_readable(spark, paths, monkeypatch):
    january, february, revised = paths.values()
    layout = jobs.Layout(new_workspace(spark, "test-releases"))
    steps = [(january, None, (january,)), (february, None, (january, february)), (revised, folder.ORIGINAL_FEBRUARY, (january, revised))]
    expected = []
    for number, (path, old, held) in enumerate(steps, 1):
        if old:  # a made-up failure after bronze has changed: readers keep the last load, and the next run completes this one

            def fail(*_):
                raise RuntimeError("lost")

            with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
                patch.setattr(jobs, "reprocess_months", fail)
                releases.publish(spark, layout, path, old)
            assert list(releases.published_loads(spark, layout)) == [1, 2]
        assert releases.publish(spark, layout, path, old) == number
        bronze, gold = fresh(spark, *held)
        assert bag(read_by_month(spark, layout.bronze), RAW) == bag(bronze, RAW)
        assert bag(read_by_month(spark, layout.silver), RAW) == bag(quality.clean(bronze), RAW)
        expected.append(gold)
    assert releases.publish(spark, layout, revised, folder.ORIGINAL_FEBRUARY) == 3
    assert list(releases.published_loads(spark, layout)) == [1, 2, 3]
    for name in GOLD_TABLES:
        for number, gold in enumerate(expected, 1):
            want = read_gold(spark, gold, name).collect()
            assert releases.gold_as_of(spark, layout, name, number).collect() == want
            past = releases.gold_history(spark, layout, name).where(F.col("load_no") == number).drop("load_no")
            assert bag(past) == bag(read_gold(spark, gold, name))
        assert releases.gold_as_of(spark, layout, name).collect() == want
    with pytest.raises(ValueError, match="no load 4"):
        releases.gold_as_of(spark, layout, "daily_metrics", 4)


def test_refused_deliveries_change_nothing(spark, paths, tiny_folder):
    counts = {n: releases.reject_counts(read_deliveries(spark, [p])) for n, p in paths.items()}
    for name, path in paths.items():
        bronze = stamp(read_deliveries(spark, [path]), source_file=F.col("source_file"))
        inside = quality.keep_months(bronze).count()
        assert counts[name] == (inside, inside - quality.clean(bronze).count())
    share = {n: 100 * bad / rows for n, (rows, bad) in counts.items()}
    for limit in (12, min(share.values())):  # the second refuses all but the cleanest
        held, trips = {}, lambda: sum(counts[n][0] - counts[n][1] for n in held)
        for row in warehouse.gated_publish(spark, tiny_folder, limit).collect():
            name = row.source_name
            assert (row.in_rows, row.rejected_rows) == counts[name]
            assert row.accepted == releases.acceptable(*counts[name], limit)
            if row.accepted:
                held[name] = True
                if name == folder.REVISED_FEBRUARY:
                    held.pop(folder.ORIGINAL_FEBRUARY, None)
            assert row.published_trips == trips()


def test_limit_is_exact():
    assert releases.acceptable(1000, 123, 12.3) and not releases.acceptable(1000, 124, 12.3)
    assert releases.acceptable(25, 3, 12) and not releases.acceptable(0, 0, 12)
