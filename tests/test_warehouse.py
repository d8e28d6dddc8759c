"""The writing jobs: what lands on disk equals the in-memory definitions."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tripmart.config import GOLD_TABLES, MONTH
from tripmart.functions.features import TRIP_FEATURES
from tripmart.operators import marts, quality
from tripmart.operators.ingest import stamp
from tripmart.plans import folder, jobs, warehouse
from tripmart.sources.raw import RAW_SCHEMA, read_unified
from tripmart.sources.tables import read_by_month, read_gold, replace_months, write_by_month, write_gold
from tripmart.sources.workspace import new_workspace

RAW = [f.name for f in RAW_SCHEMA.fields]


def _same(v):
    # NaN never equals itself; compare it as a marker.
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def bag(df, cols):
    return Counter(tuple(_same(v) for v in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def built(spark, tiny_folder):
    """A warehouse with bronze, silver and gold written from the smallest folder."""
    layout = jobs.Layout(new_workspace(spark, "test-warehouse"))
    paths = [folder.table_path(tiny_folder, n) for n in folder.DELIVERIES]
    bronze_report = jobs.run_bronze(spark, paths, layout.bronze)
    silver_report = jobs.run_silver(spark, layout.bronze, layout.silver)
    gold_counts = jobs.run_gold(spark, layout.silver, layout.gold, preview_rows=3)
    return layout, bronze_report, silver_report, gold_counts


def test_bronze_keeps_every_raw_row_and_stamps_it(spark, tiny_folder, built):
    layout, report, _, _ = built
    bronze = read_by_month(spark, layout.bronze)
    raw = folder.raw(spark, tiny_folder)
    assert bronze.columns == RAW + ["ingested_at", "source_file", MONTH]
    assert bag(bronze, RAW) == bag(raw, RAW)
    assert report.metrics["raw_rows"] == raw.count()
    assert bronze.select("ingested_at").distinct().count() == 1
    names = {r[0].rsplit("/", 1)[-1] for r in bronze.select("source_file").distinct().collect()}
    assert names == {f"{n}.parquet" for n in folder.DELIVERIES}
    months = {r[0] for r in bronze.select(MONTH).distinct().collect()}
    assert set(report.metrics["partitions"]) == months


def test_bronze_month_round_trip(spark, tiny_folder, built):
    layout = built[0]
    back = read_by_month(spark, layout.bronze)
    assert dict(back.dtypes)[MONTH] == "string"
    expected = folder.bronze(spark, tiny_folder)
    assert bag(back, RAW + [MONTH]) == bag(expected, RAW + [MONTH])
    months = {r[0] for r in back.select(MONTH).distinct().collect()}
    assert None in months or back.where(F.col("tpep_pickup_datetime").isNull()).count() == 0


def test_silver_on_disk_equals_silver_in_memory(spark, tiny_folder, built):
    layout, _, report, _ = built
    on_disk = warehouse.silver_columns(read_by_month(spark, layout.silver))
    in_memory = folder.silver(spark, tiny_folder)
    cols = RAW + [MONTH, *TRIP_FEATURES]
    assert bag(on_disk, cols) == bag(in_memory, cols)
    funnel = quality.quality_funnel(folder.bronze(spark, tiny_folder)).first()
    for key in ("after_months", "after_required", "after_ranges", "after_year", "silver_rows"):
        assert report.metrics[key] == funnel[key]
    assert report.metrics["dropped_cleaning_pct"] == funnel["dropped_cleaning_pct"]
    assert report.metrics["summary"] == marts.silver_summary(in_memory).first().asDict()


def test_gold_tables_match_their_definitions(spark, built):
    layout, _, report, counts = built
    silver = read_by_month(spark, layout.silver)
    got = {r["table_name"]: r for r in counts.collect()}
    assert list(got) == list(GOLD_TABLES)
    for name in GOLD_TABLES:
        stored = read_gold(spark, layout.gold, name)
        expected = marts.gold_table(silver, marts.GOLD_SPECS[name])
        assert bag(stored, stored.columns) == bag(expected, stored.columns)
        assert got[name]["n_rows"] == stored.count()
        assert got[name]["total_trips_sum"] == report.metrics["silver_rows"]
    rows = {r["table_name"]: r["n_rows"] for r in jobs.gold_row_counts(spark, layout.gold).collect()}
    assert rows == {name: got[name]["n_rows"] for name in GOLD_TABLES}
    assert all(r["ok"] for r in jobs.gold_reconcile(spark, layout.silver, layout.gold).collect())


def test_gold_preview_follows_the_sort_order(spark, built):
    layout = built[0]
    rows = jobs.preview(spark, layout.gold, "zone_metrics", 5).collect()
    keys = [(-r["total_trips"], r["PULocationID"], r["pickup_month"]) for r in rows]
    assert keys == sorted(keys)


def test_missing_gold_table_is_an_error(spark, built):
    with pytest.raises(Exception):
        read_gold(spark, built[0].gold + "-absent", "daily_metrics").count()


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_replacing_a_delivery_is_exact_and_idempotent(spark, tiny_folder, odd_folder, which):
    tiny_folder = {"tiny": tiny_folder, "odd": odd_folder}[which]
    layout = jobs.Layout(new_workspace(spark, "test-replace"))
    jobs.run_bronze(spark, [folder.table_path(tiny_folder, n) for n in folder.DELIVERIES], layout.bronze)
    revised = folder.table_path(tiny_folder, folder.REVISED_FEBRUARY)
    jobs.replace_delivery(spark, layout.bronze, folder.ORIGINAL_FEBRUARY, revised, f"{layout.staging}/a")
    first = read_by_month(spark, layout.bronze)
    target = read_by_month(spark, layout.bronze).select(*RAW).schema
    expected = stamp(
        read_unified(
            spark,
            {
                "yellow_2024_01": folder.table_path(tiny_folder, "yellow_2024_01"),
                folder.REVISED_FEBRUARY: revised,
            },
            target,
            with_source=False,
        ),
        source_file=F.lit("unused"),
    )
    first_rows = bag(first, RAW + [MONTH])
    assert first_rows == bag(expected, RAW + [MONTH])
    january = F.col("source_file").endswith("yellow_2024_01.parquet")
    first_january = bag(first.where(january), RAW + ["ingested_at"])
    jobs.replace_delivery(spark, layout.bronze, folder.ORIGINAL_FEBRUARY, revised, f"{layout.staging}/b")
    second = read_by_month(spark, layout.bronze)
    assert bag(second, RAW + [MONTH]) == first_rows
    assert bag(second.where(january), RAW + ["ingested_at"]) == first_january


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_reprocessing_replaces_only_listed_months(spark, tiny_folder, odd_folder, which):
    tiny_folder = {"tiny": tiny_folder, "odd": odd_folder}[which]
    layout = jobs.Layout(new_workspace(spark, "test-reprocess"))
    jobs.run_bronze(spark, [folder.table_path(tiny_folder, n) for n in folder.DELIVERIES], layout.bronze)
    jobs.run_silver(spark, layout.bronze, layout.silver)
    before = read_by_month(spark, layout.silver)
    january_before = bag(before.where(F.col(MONTH) == "2024-01"), before.columns)
    jobs.replace_delivery(
        spark, layout.bronze, folder.ORIGINAL_FEBRUARY, folder.table_path(tiny_folder, folder.REVISED_FEBRUARY),
        f"{layout.staging}/bronze",
    )
    jobs.reprocess_months(spark, layout.bronze, layout.silver, ["2024-02"])
    after = read_by_month(spark, layout.silver)
    assert bag(after.where(F.col(MONTH) == "2024-01"), after.columns) == january_before
    fresh = quality.clean(read_by_month(spark, layout.bronze)).where(F.col(MONTH) == "2024-02")
    cols = RAW + [MONTH, *TRIP_FEATURES]
    assert bag(after.where(F.col(MONTH) == "2024-02"), cols) == bag(fresh, cols)
    after_rows = bag(after, cols)
    jobs.reprocess_months(spark, layout.bronze, layout.silver, ["2024-02"])
    assert bag(read_by_month(spark, layout.silver), cols) == after_rows
    with pytest.raises(ValueError):
        jobs.reprocess_months(spark, layout.bronze, layout.silver, ["2023-12"])


def test_reprocessing_a_month_without_valid_rows_empties_it(spark, tiny_folder):
    layout = jobs.Layout(new_workspace(spark, "test-empty-month"))
    jobs.run_bronze(spark, [folder.table_path(tiny_folder, n) for n in folder.DELIVERIES], layout.bronze)
    jobs.run_silver(spark, layout.bronze, layout.silver)
    january = bag(read_by_month(spark, layout.silver).where(F.col(MONTH) == "2024-01"), RAW)
    assert read_by_month(spark, layout.silver).where(F.col(MONTH) == "2024-02").count() > 0
    # A delivery holding only January pickups: after reloading bronze from it, February has no rows.
    only_january = f"{layout.root}/input/january_only.parquet"
    raw = folder.raw(spark, tiny_folder, ["yellow_2024_01"])
    raw.where(F.month("tpep_pickup_datetime") == 1).write.parquet(only_january)
    jobs.run_bronze(spark, [only_january], layout.bronze)
    jobs.reprocess_months(spark, layout.bronze, layout.silver, ["2024-02"])
    after = read_by_month(spark, layout.silver)
    assert after.where(F.col(MONTH) == "2024-02").count() == 0
    assert bag(after.where(F.col(MONTH) == "2024-01"), RAW) == january
    assert {r[0] for r in after.select(MONTH).distinct().collect()} == {"2024-01"}


def test_gold_month_refresh_equals_gold_over_new_silver(spark, tiny_folder):
    daily = warehouse.gold_month_refresh(spark, tiny_folder)
    layout_rows = daily.collect()
    assert [r["pickup_date"] for r in layout_rows] == sorted(r["pickup_date"] for r in layout_rows)
    silver = warehouse.silver_reprocess_month(spark, tiny_folder)
    expected = marts.gold_table(silver, marts.DAILY)
    assert bag(daily, daily.columns) == bag(expected, daily.columns)


def test_month_refresh_renews_every_gold_table(spark, tiny_folder):
    layout = jobs.Layout(new_workspace(spark, "test-refresh-all"))
    jobs.run_bronze(spark, [folder.table_path(tiny_folder, n) for n in folder.DELIVERIES], layout.bronze)
    jobs.run_silver(spark, layout.bronze, layout.silver)
    jobs.run_gold(spark, layout.silver, layout.gold)
    revised = folder.table_path(tiny_folder, folder.REVISED_FEBRUARY)
    jobs.replace_delivery(spark, layout.bronze, folder.ORIGINAL_FEBRUARY, revised, f"{layout.staging}/r")
    jobs.reprocess_months(spark, layout.bronze, layout.silver, ["2024-02"])
    assert not all(r["ok"] for r in jobs.gold_reconcile(spark, layout.silver, layout.gold).collect())
    jobs.refresh_gold_months(spark, layout.silver, layout.gold, ["2024-02"])
    silver = read_by_month(spark, layout.silver)
    for name, spec in marts.GOLD_SPECS.items():
        stored = read_gold(spark, layout.gold, name)
        assert bag(stored, stored.columns) == bag(marts.gold_table(silver, spec), stored.columns)
    assert all(r["ok"] for r in jobs.gold_reconcile(spark, layout.silver, layout.gold).collect())


def test_delivery_in_part_files_is_replaced_whole(spark, tiny_folder):
    """Also: the month of rows without a pickup keeps other deliveries' rows, and loses the old delivery's."""
    layout = jobs.Layout(new_workspace(spark, "test-parts"))
    old, other = f"{layout.root}/in/old.parquet", f"{layout.root}/in/other.parquet"
    new = f"{layout.root}/in/new.parquet"
    january, february = (folder.raw(spark, tiny_folder, [n]) for n in folder.DELIVERIES)
    no_pickup = F.lit(None).cast("timestamp_ntz")
    february.limit(50).withColumn("tpep_pickup_datetime", no_pickup).union(february).repartition(3).write.parquet(old)
    january.limit(7).withColumn("tpep_pickup_datetime", no_pickup).write.parquet(other)
    february.where("tpep_pickup_datetime is not null").limit(100).repartition(2).write.parquet(new)
    jobs.run_bronze(spark, [old, other], layout.bronze)
    for run in "ab":
        jobs.replace_delivery(spark, layout.bronze, "old", new, f"{layout.staging}/{run}")
        bronze = read_by_month(spark, layout.bronze)
        assert bronze.count() == 107
        assert bronze.where(F.col(MONTH).isNull()).count() == 7
    jobs.run_bronze(spark, [new], layout.bronze)
    jobs.replace_delivery(spark, layout.bronze, "new", other, f"{layout.staging}/c")
    jobs.replace_delivery(spark, layout.bronze, "other", new, f"{layout.staging}/d")
    assert read_by_month(spark, layout.bronze).where(F.col(MONTH).isNull()).count() == 0


def test_tables_can_be_empty(spark, tiny_folder):
    layout = jobs.Layout(new_workspace(spark, "test-empty-tables"))
    paths = [folder.table_path(tiny_folder, n) for n in folder.DELIVERIES]
    jobs.run_bronze(spark, paths, layout.bronze)
    jobs.run_silver(spark, layout.bronze, layout.silver)
    schema = read_by_month(spark, layout.silver).schema
    nothing = f"{layout.root}/in/nothing.parquet"
    folder.raw(spark, tiny_folder).where("false").write.parquet(nothing)
    jobs.run_bronze(spark, [nothing], layout.bronze)
    jobs.reprocess_months(spark, layout.bronze, layout.silver, ["2024-01", "2024-02"])
    silver = read_by_month(spark, layout.silver)
    assert silver.schema == schema and silver.count() == 0
    assert {r["n_rows"] for r in jobs.run_gold(spark, layout.silver, layout.gold).collect()} == {0}
    jobs.run_silver(spark, layout.bronze, layout.silver)
    assert read_by_month(spark, layout.silver).count() == 0


def test_failed_writes_leave_the_old_tables(spark, tiny_folder):
    root = new_workspace(spark, "test-failed-write")
    rows = folder.bronze(spark, tiny_folder, lineage=False).select("fare_amount", MONTH)
    write_by_month(rows, f"{root}/months")
    write_gold(rows, f"{root}/gold")
    broken = rows.withColumn("fare_amount", F.when(F.rand() >= 0, F.raise_error(F.lit("broken"))).cast("double"))
    for write in (lambda: write_by_month(broken, f"{root}/months"), lambda: write_gold(broken, f"{root}/gold")):
        with pytest.raises(Exception, match="broken"):
            write()
    assert bag(read_by_month(spark, f"{root}/months"), rows.columns) == bag(rows, rows.columns)
    assert bag(read_gold(spark, root, "gold"), rows.columns) == bag(rows, rows.columns)


def test_rejects_and_silver_partition_bronze(spark, tiny_folder):
    rejects = warehouse.trip_rejects(spark, tiny_folder)
    bronze = folder.bronze(spark, tiny_folder)
    silver = folder.silver(spark, tiny_folder)
    assert bag(rejects, RAW + [MONTH]) + bag(silver, RAW + [MONTH]) == bag(bronze, RAW + [MONTH])
    funnel = quality.quality_funnel(bronze).first()
    per_stage = dict(rejects.groupBy("reject_stage").count().collect())
    assert per_stage.get("months", 0) == funnel["bronze_rows"] - funnel["after_months"]
    assert per_stage.get("required", 0) == funnel["after_months"] - funnel["after_required"]
    assert per_stage.get("ranges", 0) == funnel["after_required"] - funnel["after_ranges"]
    assert per_stage.get("year", 0) == funnel["after_ranges"] - funnel["after_year"]
    assert per_stage.get("plausible", 0) == funnel["after_year"] - funnel["silver_rows"]


def test_full_refresh_reports_every_table(spark, tiny_folder):
    rows = warehouse.raw_to_gold_refresh(spark, tiny_folder).collect()
    assert [r["stage"] for r in rows] == ["bronze", "silver"] + ["gold"] * 5
    assert rows[0]["n_rows"] == folder.raw(spark, tiny_folder).count()
    assert rows[1]["n_rows"] == folder.silver(spark, tiny_folder).count()


def test_dashboard_reads_published_gold(spark, tiny_folder, built):
    from tripmart.operators import reports
    from tripmart.plans import dashboard

    layout = built[0]
    daily = folder.daily_metrics(spark, tiny_folder)
    assert dashboard.kpis(spark, layout.gold).first() == reports.kpis(daily).first()
    assert dashboard.top_zones(spark, layout.gold, "2024-01").collect() == reports.top_zones(
        folder.zone_metrics(spark, tiny_folder), "2024-01"
    ).collect()
    snap = dashboard.snapshot(spark, layout.gold, "2024-02")
    assert {r["report"] for r in snap.select("report").distinct().collect()} == {
        "kpi_cards", "daily_revenue_trend", "hourly_profile", "weekday_totals",
        "payment_revenue_share", "top_zones", "summary_table",
    }


def test_balanced_files_hold_the_same_rows(spark, tiny_folder, built):
    layout = jobs.Layout(new_workspace(spark, "test-balance"))
    paths = [folder.table_path(tiny_folder, n) for n in folder.DELIVERIES]
    jobs.run_bronze(spark, paths, layout.bronze, balance_files=True)
    jobs.run_silver(spark, layout.bronze, layout.silver, balance_files=True)
    plain = read_by_month(spark, built[0].silver)
    balanced = read_by_month(spark, layout.silver)
    cols = RAW + [MONTH, *TRIP_FEATURES]
    assert bag(balanced, cols) == bag(plain, cols)


def test_ledger_tracks_files_and_months(spark, tiny_folder):
    layout = jobs.Layout(new_workspace(spark, "test-ledger"))
    jobs.run_bronze(spark, [folder.table_path(tiny_folder, n) for n in folder.DELIVERIES], layout.bronze)

    def per_file(df):
        return {(r[0].rsplit("/", 1)[-1], r[1]): r[2] for r in df.collect()}

    def counted(bronze):
        return per_file(bronze.groupBy("source_file", MONTH).count())

    assert per_file(jobs.read_ledger(spark, layout.bronze)) == counted(read_by_month(spark, layout.bronze))
    revised = folder.table_path(tiny_folder, folder.REVISED_FEBRUARY)
    jobs.replace_delivery(spark, layout.bronze, folder.ORIGINAL_FEBRUARY, revised, f"{layout.staging}/r1")
    after = read_by_month(spark, layout.bronze)
    assert per_file(jobs.read_ledger(spark, layout.bronze)) == counted(after)
    assert not any(name == "yellow_2024_02.parquet" for name, _ in per_file(jobs.read_ledger(spark, layout.bronze)))


def test_replacement_without_a_ledger_scans_bronze(spark, tiny_folder):
    layout = jobs.Layout(new_workspace(spark, "test-no-ledger"))
    write_by_month(folder.bronze(spark, tiny_folder), layout.bronze)
    assert jobs.read_ledger(spark, layout.bronze) is None
    revised = folder.table_path(tiny_folder, folder.REVISED_FEBRUARY)
    jobs.replace_delivery(spark, layout.bronze, folder.ORIGINAL_FEBRUARY, revised, f"{layout.staging}/r")
    names = {r[0].rsplit("/", 1)[-1] for r in read_by_month(spark, layout.bronze).select("source_file").distinct().collect()}
    assert names == {"yellow_2024_01.parquet", "yellow_2024_02_rev.parquet"}


def test_rebuilt_ledger_matches_bronze(spark, tiny_folder):
    layout = jobs.Layout(new_workspace(spark, "test-rebuild-ledger"))
    write_by_month(folder.bronze(spark, tiny_folder), layout.bronze)
    assert jobs.read_ledger(spark, layout.bronze) is None
    ledger = jobs.rebuild_ledger(spark, layout.bronze)
    assert ledger.agg(F.sum("n_rows")).first()[0] == read_by_month(spark, layout.bronze).count()


@pytest.mark.parametrize("write", [write_by_month, replace_months])
def test_tasks_write_by_month_without_sorting_their_rows(spark, write):
    path = new_workspace(spark, "test-unsorted")
    rows = spark.sql("SELECT id, IF(id % 2 = 0, '2024-01', '2024-02') AS pickup_month FROM range(6)")
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    write(rows, path)
    assert bag(read_by_month(spark, path), rows.columns) == bag(rows, rows.columns)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW by_month USING parquet OPTIONS (path '{path}')")
    plan = spark.sql("EXPLAIN INSERT INTO by_month SELECT id, CAST(id AS string) FROM range(6)").first()[0]
    spark.catalog.dropTempView("by_month")
    assert "WriteFiles" in plan and "Sort" not in plan


@pytest.mark.parametrize(
    "run",
    [
        warehouse.bronze_ingest,
        warehouse.partitioned_roundtrip,
        warehouse.bronze_compact,
        warehouse.gated_publish,
    ],
)
def test_runs_keep_months_open_while_they_write(spark, tiny_folder, monkeypatch, run):
    partition_by, open_files = DataFrameWriter.partitionBy, []

    def noted(writer, *columns):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", noted)
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    run(spark, tiny_folder)
    assert open_files and min(open_files) > 0
