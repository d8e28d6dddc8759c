"""Loads fail loudly on unusable deliveries.

The deliveries written here are made up for the test: a month file without a
tip column, and a revision whose passenger count holds a fraction.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.plans import folder, jobs
from tripmart.sources.raw import SchemaError, read_unified
from tripmart.sources.workspace import new_workspace


def test_bronze_names_the_missing_column(spark, tiny_folder):
    root = new_workspace(spark, "test-missing")
    broken = f"{root}/input/no_tips.parquet"
    folder.raw(spark, tiny_folder, ["yellow_2024_01"]).drop("tip_amount").write.parquet(broken)
    with pytest.raises(SchemaError, match="tip_amount"):
        jobs.run_bronze(spark, [broken], f"{root}/bronze")


def test_a_later_delivery_without_a_column_fails_too(spark, tiny_folder):
    root = new_workspace(spark, "test-missing-later")
    broken = f"{root}/input/february.parquet"
    folder.raw(spark, tiny_folder, ["yellow_2024_02"]).drop("tip_amount").write.parquet(broken)
    with pytest.raises(SchemaError, match="february.*tip_amount"):
        jobs.run_bronze(spark, [folder.table_path(tiny_folder, "yellow_2024_01"), broken], f"{root}/bronze")


def test_wrong_type_fails_the_load(spark, tiny_folder):
    root = new_workspace(spark, "test-wrong-type")
    broken = f"{root}/input/text_fares.parquet"
    raw = folder.raw(spark, tiny_folder, ["yellow_2024_01"])
    raw.withColumn("fare_amount", F.col("fare_amount").cast("string")).write.parquet(broken)
    with pytest.raises(SchemaError, match="fare_amount"):
        jobs.run_bronze(spark, [broken], f"{root}/bronze")


def test_unify_refuses_a_lossy_conversion(spark, tiny_folder):
    root = new_workspace(spark, "test-lossy")
    revised = f"{root}/input/fractional_passengers.parquet"
    rev = spark.read.parquet(folder.table_path(tiny_folder, folder.REVISED_FEBRUARY))
    rev.withColumn("passenger_count", F.col("passenger_count") + F.lit(0.5)).write.parquet(revised)
    target = folder.raw(spark, tiny_folder, ["yellow_2024_01"]).schema
    df = read_unified(spark, {"fractional": revised}, target)
    with pytest.raises(Exception, match="passenger_count"):
        df.collect()


def test_unify_keeps_whole_values(spark, tiny_folder):
    target = folder.raw(spark, tiny_folder, ["yellow_2024_01"]).schema
    path = folder.table_path(tiny_folder, folder.REVISED_FEBRUARY)
    df = read_unified(spark, {"rev": path}, target)
    original = spark.read.parquet(path)
    assert df.agg(F.sum("passenger_count")).first()[0] == original.agg(F.sum("passenger_count")).first()[0]
    assert df.where(F.col("passenger_count").isNull()).count() == original.where(F.col("passenger_count").isNull()).count()
