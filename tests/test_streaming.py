"""Streaming pieces on their own: the update log, and ingest that resumes without repeats."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.config import MONTH
from tripmart.operators import quality
from tripmart.plans import folder, jobs
from tripmart.sources.raw import RAW_SCHEMA
from tripmart.sources.tables import read_by_month, write_by_month
from tripmart.sources.workspace import new_workspace
from tripmart.streaming import pipelines
from tripmart.streaming.sinks import current_state, update_log_writer

RAW = [f.name for f in RAW_SCHEMA.fields]


def bag(df, cols):
    return Counter(
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select(*cols).collect()
    )


def test_update_log_keeps_the_latest_row_per_key(spark):
    path = f"{new_workspace(spark, 'test-update-log')}/log"
    write = update_log_writer(path)
    # Made-up group updates from three batches; batch 1 is written twice, as a retry would.
    write(spark.createDataFrame([("a", 1), ("b", 5)], "k string, n long"), 0)
    write(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    write(spark.createDataFrame([("a", 3)], "k string, n long"), 1)
    write(spark.createDataFrame([("c", 7)], "k string, n long"), 2)
    got = {r["k"]: r["n"] for r in current_state(spark, path, ["k"]).collect()}
    assert got == {"a": 3, "b": 5, "c": 7}


def test_ingest_resumes_without_repeats(spark, tiny_folder):
    ws = new_workspace(spark, "test-ingest-resume")
    landing, bronze, ckpt = f"{ws}/landing", f"{ws}/bronze", f"{ws}/ckpt"
    january, february = (folder.raw(spark, tiny_folder, [n]) for n in folder.DELIVERIES)
    january.write.parquet(landing)
    pipelines.ingest_stream(spark, landing, bronze, ckpt, RAW_SCHEMA).awaitTermination()
    first = read_by_month(spark, bronze).count()
    february.write.mode("append").parquet(landing)
    pipelines.ingest_stream(spark, landing, bronze, ckpt, RAW_SCHEMA).awaitTermination()
    pipelines.ingest_stream(spark, landing, bronze, ckpt, RAW_SCHEMA).awaitTermination()
    result = read_by_month(spark, bronze)
    assert first == january.count()
    expected = folder.bronze(spark, tiny_folder, lineage=False)
    assert bag(result, RAW + [MONTH]) == bag(expected, RAW + [MONTH])
    stamps = result.groupBy("source_file").agg(F.count_distinct("ingested_at").alias("n")).collect()
    assert all(r["n"] == 1 for r in stamps)


def test_window_stream_counts_late_rows(spark, tiny_folder):
    ws = new_workspace(spark, "test-window")
    landing, updates, ckpt = f"{ws}/landing", f"{ws}/updates", f"{ws}/ckpt"
    # February lands before January, so January's rows arrive weeks late.
    for name in reversed(folder.DELIVERIES):
        folder.raw(spark, tiny_folder, [name]).write.mode("append").parquet(landing)
        pipelines.pickup_window_stream(spark, landing, updates, ckpt, RAW_SCHEMA).awaitTermination()
    got = current_state(spark, updates, ["window_start", "PULocationID"])
    silver = folder.silver(spark, tiny_folder, lineage=False)
    expected = silver.groupBy(F.window("tpep_pickup_datetime", "15 minutes").alias("w"), "PULocationID").count()
    assert got.count() == expected.count()
    assert got.agg(F.sum("total_trips")).first()[0] == silver.count()


def test_batch_rewrites_refuse_stream_written_tables(spark, tiny_folder):
    ws = new_workspace(spark, "test-stream-guard")
    landing, bronze, ckpt = f"{ws}/landing", f"{ws}/bronze", f"{ws}/ckpt"
    folder.raw(spark, tiny_folder, ["yellow_2024_01"]).write.parquet(landing)
    pipelines.ingest_stream(spark, landing, bronze, ckpt, RAW_SCHEMA).awaitTermination()
    revised = folder.table_path(tiny_folder, folder.REVISED_FEBRUARY)
    with pytest.raises(ValueError, match="streaming sink"):
        jobs.replace_delivery(spark, bronze, folder.ORIGINAL_FEBRUARY, revised, f"{ws}/staging")


def test_deliveries_in_part_files_land_whole(spark, tiny_folder):
    ws = new_workspace(spark, "test-landed-parts")
    for name in folder.DELIVERIES:
        folder.raw(spark, tiny_folder, [name]).repartition(3).write.parquet(f"{ws}/landing/{name}.parquet")
        pipelines.ingest_stream(spark, f"{ws}/landing", f"{ws}/bronze", f"{ws}/ckpt", RAW_SCHEMA).awaitTermination()
    expected = folder.bronze(spark, tiny_folder, lineage=False)
    assert bag(read_by_month(spark, f"{ws}/bronze"), RAW + [MONTH]) == bag(expected, RAW + [MONTH])


def test_incomplete_delivery_stops_a_running_window_stream(spark, tiny_folder):
    ws = new_workspace(spark, "test-late-incomplete")
    january, february = (folder.raw(spark, tiny_folder, [n]) for n in folder.DELIVERIES)
    january.write.parquet(f"{ws}/landing/january.parquet")
    query = pipelines.pickup_window_stream(
        spark, f"{ws}/landing", f"{ws}/updates", f"{ws}/ckpt", RAW_SCHEMA, available_now=False, interval="1 second"
    )
    try:
        query.processAllAvailable()
        before = current_state(spark, f"{ws}/updates", ["window_start", "PULocationID"]).agg(F.sum("total_trips")).first()
        february.drop("fare_amount").write.parquet(f"{ws}/landing/february.parquet")
        with pytest.raises(Exception, match="fare_amount"):
            query.awaitTermination(120)
    finally:
        query.stop()
    after = current_state(spark, f"{ws}/updates", ["window_start", "PULocationID"]).agg(F.sum("total_trips")).first()
    assert after == before


def test_streamed_silver_and_hourly_gold_follow_a_growing_bronze(spark, tiny_folder):
    """Also: a batch job may not replace rows that a stream has read, which it would count twice."""
    ws = new_workspace(spark, "test-streamed-silver")
    layout = jobs.Layout(ws)
    for name, mode in zip(folder.DELIVERIES, ("overwrite", "append")):
        write_by_month(folder.bronze(spark, tiny_folder, [name]), layout.bronze, mode=mode)
        schema = read_by_month(spark, layout.bronze).schema
        pipelines.refine_stream(spark, layout.bronze, layout.silver, f"{ws}/c1", schema).awaitTermination()
        schema = read_by_month(spark, layout.silver).schema
        pipelines.hourly_stream(spark, layout.silver, f"{ws}/updates", f"{ws}/c2", schema).awaitTermination()
    silver = read_by_month(spark, layout.silver)
    assert bag(silver, RAW + [MONTH]) == bag(quality.clean(read_by_month(spark, layout.bronze)), RAW + [MONTH])
    hourly = current_state(spark, f"{ws}/updates", [MONTH, "pickup_hour"])
    expected = folder.hourly_metrics(spark, tiny_folder)
    assert bag(hourly, expected.columns) == bag(expected, expected.columns)
    revised = folder.table_path(tiny_folder, folder.REVISED_FEBRUARY)
    with pytest.raises(ValueError, match="a stream reads"):
        jobs.replace_delivery(spark, layout.bronze, folder.ORIGINAL_FEBRUARY, revised, f"{ws}/staging")
    with pytest.raises(ValueError, match="a stream reads"):
        jobs.run_bronze(spark, [revised], layout.bronze)
