"""Loads, merged files, revisions and refreshes against tables built afresh, and after runs that failed."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.config import GOLD_TABLES, MONTH, TripRules
from tripmart.functions.features import TRIP_FEATURES
from tripmart.operators import quality
from tripmart.operators.ingest import stamp
from tripmart.plans import folder, jobs, maintenance
from tripmart.sources.raw import RAW_SCHEMA, SchemaError, read_deliveries, source_name
from tripmart.sources.tables import hidden_deliveries, month_files, read_by_month, read_gold
from tripmart.sources.workspace import new_workspace
from tripmart.streaming import pipelines
from tripmart.streaming.corrections import land_delivery, replace_streamed_delivery

RAW = [f.name for f in RAW_SCHEMA.fields]


def bag(df, cols=None):
    same = lambda v: "NaN" if isinstance(v, float) and math.isnan(v) else v
    return Counter(tuple(map(same, r)) for r in df.select(*(cols or df.columns)).collect())


@pytest.fixture(scope="module")
def paths(tiny_folder):
    return {n: folder.table_path(tiny_folder, n) for n in (*folder.DELIVERIES, folder.REVISED_FEBRUARY)}


@pytest.fixture(scope="module")
def corrected(spark, paths):
    """Bronze of January and the revised February, in memory."""
    rows = read_deliveries(spark, [paths["yellow_2024_01"], paths[folder.REVISED_FEBRUARY]])
    return stamp(rows, source_file=F.col("source_file")).cache()


def test_new_deliveries_load_once_and_merge_into_one_file(spark, paths, monkeypatch):
    ws = new_workspace(spark, "test-loads")
    bronze, original = f"{ws}/bronze", [paths[n] for n in folder.DELIVERIES]
    assert maintenance.load_new_deliveries(spark, original[:1], bronze, f"{ws}/s1") == ["yellow_2024_01"]

    # A made-up failure after February's rows have arrived but before the load has ended.
    def fail(rows):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(jobs, "ledger_rows", fail)
        maintenance.load_new_deliveries(spark, original, bronze, f"{ws}/s2")
    assert maintenance.load_new_deliveries(spark, original, bronze, f"{ws}/s3") == ["yellow_2024_02"]
    loaded = bag(read_by_month(spark, bronze))
    assert bag(read_by_month(spark, bronze), RAW) == bag(folder.raw(spark, folder.TripFolder(original[0].rsplit("/", 1)[0])), RAW)

    # A run that breaks while one month is written leaves every month as it was.
    replaced = []

    def break_second(df, path):
        if replaced:
            df = df.withColumn("VendorID", F.raise_error(F.lit("disk lost")).cast("int"))
        replaced.append(path)
        real(df, path)

    real, sizes = maintenance.replace_months, month_files(spark, bronze)
    assert sum(len(own) > 1 for own in sizes.values()) > 1
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk lost"):
        patch.setattr(maintenance, "replace_months", break_second)
        maintenance.compact_months(spark, bronze)
    assert bag(read_by_month(spark, bronze)) == loaded

    merged = maintenance.compact_months(spark, bronze).collect()
    assert bag(read_by_month(spark, bronze)) == loaded
    assert {r.files_after for r in merged} == {1} and sum(r.n_rows for r in merged) == sum(loaded.values())
    assert {r[MONTH] for r in merged} == {r[-1] for r in loaded}
    names = {f for f in read_by_month(spark, bronze).inputFiles()}
    again = maintenance.compact_months(spark, bronze).collect()
    assert all(r.files_before == r.files_after == 1 for r in again)
    assert maintenance.load_new_deliveries(spark, original, bronze, f"{ws}/s4") == []
    assert {f for f in read_by_month(spark, bronze).inputFiles()} == names


def test_wanted_files():
    assert maintenance._wanted([5, 5], 10) == 1
    assert maintenance._wanted([5, 6], 10) == 2
    assert maintenance._wanted([1] * 100, 10) == 10
    assert maintenance._wanted([10] * 10, 10) == 10
    assert maintenance._wanted([3], 10) == 1


def test_revision_reaches_every_table(spark, paths, corrected):
    layout = jobs.Layout(new_workspace(spark, "test-rollout"))
    jobs.run_bronze(spark, [paths[n] for n in folder.DELIVERIES], layout.bronze)
    jobs.run_silver(spark, layout.bronze, layout.silver)
    jobs.run_gold(spark, layout.silver, layout.gold, preview_rows=0)
    before = {r.pickup_date: r for r in read_gold(spark, layout.gold, "daily_metrics").collect()}
    roll = lambda run: maintenance.roll_out_revision(
        spark, layout, folder.ORIGINAL_FEBRUARY, paths[folder.REVISED_FEBRUARY], f"{layout.staging}/{run}"
    )
    changed = {r.pickup_date: r for r in roll("a").collect()}
    assert bag(read_by_month(spark, layout.bronze), RAW) == bag(corrected, RAW)
    silver = quality.clean(corrected).cache()
    assert bag(read_by_month(spark, layout.silver), [*RAW, *TRIP_FEATURES]) == bag(silver, [*RAW, *TRIP_FEATURES])
    fresh = jobs.Layout(f"{layout.root}/fresh")
    jobs.publish_gold(silver, fresh.gold, preview_rows=0)
    for name in GOLD_TABLES:
        assert read_gold(spark, layout.gold, name).collect() == read_gold(spark, fresh.gold, name).collect()
    after = {r.pickup_date: r for r in read_gold(spark, fresh.gold, "daily_metrics").collect()}
    figures = lambda r: (r.total_trips, r.total_revenue, r.total_tips) if r else (0, None, None)
    expected = {d: (*figures(before.get(d)), *figures(after.get(d))) for d in before | after if figures(before.get(d)) != figures(after.get(d))}
    assert {d: (r.old_trips, r.old_revenue, r.old_tips, r.new_trips, r.new_revenue, r.new_tips) for d, r in changed.items()} == expected
    assert expected and roll("b").count() == 0


def test_refresh_takes_what_the_folder_holds(spark, paths, corrected):
    raw = new_workspace(spark, "test-folder")
    spark.read.parquet(paths["yellow_2024_01"]).repartition(3).write.parquet(f"{raw}/yellow_2024_01.parquet")  # part files
    for name in ("yellow_2024_02", folder.REVISED_FEBRUARY):
        spark.read.parquet(paths[name]).write.parquet(f"{raw}/{name}.parquet")
    months = ("2024-01", "2024-02", "2024-03")
    layout = jobs.Layout(f"{raw}/warehouse")
    rows = {(r.table_name, r[MONTH]): (r.n_rows, r.total_trips) for r in maintenance.refresh_from_folder(spark, raw, layout, months).collect()}
    assert {m: n for (t, m), (n, _) in rows.items() if t == "bronze"} == {r[0]: r[1] for r in corrected.groupBy(MONTH).count().collect()}
    silver = {r[0]: r[1] for r in quality.clean(corrected, TripRules(months=months)).groupBy(MONTH).count().collect()}
    for name in ("silver", *GOLD_TABLES):
        assert {m: trips for (t, m), (_, trips) in rows.items() if t == name} == silver
    corrected.drop("fare_amount").limit(5).write.parquet(f"{raw}/yellow_2024_03.parquet")
    with pytest.raises(SchemaError, match="yellow_2024_03.fare_amount"):
        maintenance.refresh_from_folder(spark, raw, layout, months)


def test_streamed_tables_follow_a_revision(spark, paths, corrected):
    ws = new_workspace(spark, "test-stream-revision")
    landing, layout = f"{ws}/landing", jobs.Layout(ws)

    def catch_up() -> None:
        pipelines.ingest_stream(spark, landing, layout.bronze, f"{ws}/c1", RAW_SCHEMA).awaitTermination()
        schema = read_by_month(spark, layout.bronze).schema
        pipelines.refine_stream(spark, layout.bronze, layout.silver, f"{ws}/c2", schema).awaitTermination()

    for name in folder.DELIVERIES:
        land_delivery(spark, paths[name], landing)
        catch_up()
    tables = [layout.bronze, layout.silver]
    before = bag(read_by_month(spark, layout.silver))

    def stop() -> None:
        catch_up()
        assert bag(read_by_month(spark, layout.silver)) == before  # the revision is there, but not seen yet
        raise RuntimeError("stopped")

    with pytest.raises(ValueError, match="hasn't reached"):
        replace_streamed_delivery(spark, tables, folder.ORIGINAL_FEBRUARY, folder.REVISED_FEBRUARY, catch_up)
    land_delivery(spark, paths[folder.REVISED_FEBRUARY], landing)
    with pytest.raises(RuntimeError, match="stopped"):
        replace_streamed_delivery(spark, tables, folder.ORIGINAL_FEBRUARY, folder.REVISED_FEBRUARY, stop)
    assert bag(read_by_month(spark, layout.silver)) == before
    for _ in range(2):
        land_delivery(spark, paths[folder.REVISED_FEBRUARY], landing)
        replace_streamed_delivery(spark, tables, folder.ORIGINAL_FEBRUARY, folder.REVISED_FEBRUARY, catch_up)
        assert bag(read_by_month(spark, layout.bronze), RAW) == bag(corrected, RAW)
        assert bag(read_by_month(spark, layout.silver), [*RAW, *TRIP_FEATURES]) == bag(quality.clean(corrected), [*RAW, *TRIP_FEATURES])
        assert [hidden_deliveries(spark, t) for t in tables] == [{folder.ORIGINAL_FEBRUARY}] * 2


def test_delivery_names_are_cut_without_regular_expressions(spark):
    names = {
        "file:/raw/yellow_2024_02.parquet": "yellow_2024_02",
        "file:/raw/yellow_2024_02.parquet/part-0.parquet": "yellow_2024_02",
        "file:/old.parquets/a.b.parquet": "a.b",
        "file:/raw/yellow_2024_02": "yellow_2024_02",
        "yellow_2024_02.parquet": "yellow_2024_02",
        None: None,
    }
    name = source_name("path")
    rows = spark.createDataFrame([(path,) for path in names], "path string")
    assert dict(rows.select("path", name).collect()) == names
    # Every row of a table is asked for its delivery, and searching long paths takes longer than reading them.
    assert "regexp" not in str(name).lower()
