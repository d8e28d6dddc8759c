"""Structured Streaming versions of ingest, refine and the hourly and windowed aggregates.

* :func:`ingest_stream` reads raw delivery files as they land in a folder and
  appends them to bronze.  The file source records which files it has taken
  in the checkpoint, and the Parquet file sink commits each batch to its own
  log, so a stopped or repeated run resumes without losing or repeating a
  file.  Run it with ``available_now=True`` for scheduled incremental loads.
* :func:`refine_stream` turns newly appended bronze rows into silver rows,
  counting rows in and rows kept per batch with ``observe``.
* :func:`hourly_stream` and :func:`pickup_window_stream` keep aggregates up to
  date.  Their state holds exact partial sums per group; no watermark is set,
  so a trip that arrives late, however late, still updates its group.  Each
  batch's changed groups go to an update log (see :mod:`tripmart.streaming.sinks`).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.config import DEFAULT_RULES, MONTH, PICKUP, TripRules
from tripmart.functions.features import TRIP_FEATURES, month_key
from tripmart.operators import marts, quality
from tripmart.operators.ingest import delivery_uri, stamp
from tripmart.sources.raw import SchemaError, missing_required, require_columns
from tripmart.sources.tables import keep_months_open, mark_streamed
from tripmart.streaming.sinks import update_log_writer


def check_landed_files(spark: SparkSession, landing: str, known: Collection[str] = ()) -> list[str]:
    """Fail, naming file and columns, when a landed delivery lacks a required column.

    A stream reads with a declared schema, under which a missing column would
    silently read as nulls, so each file's own footer schema is checked before
    the stream starts.  Only footers are read, and none of deliveries already
    ``known`` to be complete; returns the deliveries checked.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(landing)
    fs = folder.getFileSystem(conf)
    if not fs.exists(folder):
        return []
    files = [st.getPath().toString() for st in fs.listStatus(folder) if st.getPath().getName().endswith(".parquet")]
    files = [f for f in files if f not in known]
    problems = []
    for f in files:
        missing = missing_required(spark.read.parquet(f).columns)
        if missing:
            problems.append(f"{f}: {', '.join(missing)}")
    if problems:
        raise SchemaError("landed deliveries lack required columns: " + "; ".join(problems))
    return files


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def raw_stream(
    spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Raw rows of the deliveries in ``landing``, files or folders of part files, oldest file first.

    ``files_per_batch`` caps the files a batch takes (all new files when
    None); every row of a file lands in the same batch either way.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return require_columns(reader.parquet(landing))


def ingest_stream(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    checkpoint: str,
    schema: T.StructType,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append every newly landed raw file to bronze, stamped and partitioned by month.

    ``schema`` is the raw schema, declared up front; a landed file lacking a
    required column stops the run before it starts (:func:`check_landed_files`).
    ``ingested_at`` is the time of the batch that took a file, so all rows of
    a file share it.
    """
    check_landed_files(spark, landing)
    keep_months_open(spark)
    raw = raw_stream(spark, landing, schema, files_per_batch)
    stamped = stamp(raw, source_file=delivery_uri(raw))
    writer = (
        stamped.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(MONTH)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def refine_stream(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    bronze_schema: T.StructType,
    rules: TripRules = DEFAULT_RULES,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Clean and enrich each new bronze row once and append the valid ones to silver.

    Per batch, ``rows_in`` and ``rows_kept`` appear in the query progress
    (``observedMetrics["silver_batch_in"]`` and ``observedMetrics["silver_batch_kept"]``).
    """
    mark_streamed(spark, bronze_path)
    keep_months_open(spark)
    reader = spark.readStream.schema(bronze_schema).option("basePath", bronze_path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    bronze = reader.parquet(bronze_path)
    counted = bronze.observe("silver_batch_in", F.count(F.lit(1)).alias("rows_in"))
    silver = quality.clean(counted, rules)
    silver = silver.select(*[c for c in silver.columns if c not in TRIP_FEATURES and c != MONTH], MONTH, *TRIP_FEATURES)
    kept = silver.observe("silver_batch_kept", F.count(F.lit(1)).alias("rows_kept"))
    writer = (
        kept.writeStream.format("parquet")
        .option("path", silver_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(MONTH)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def hourly_stream(
    spark: SparkSession,
    silver_path: str,
    updates_path: str,
    checkpoint: str,
    silver_schema: T.StructType,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain the hourly gold table from streamed silver rows.

    The state keeps exact sums and counts per (month, hour); every batch
    publishes the groups it changed, finished as in the batch gold table.
    """
    mark_streamed(spark, silver_path)
    reader = spark.readStream.schema(silver_schema).option("basePath", silver_path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    silver = reader.parquet(silver_path)
    spec = marts.HOURLY
    partial = silver.groupBy(*spec.keys).agg(*marts.partials(spec.measures))
    finished = partial.select(*spec.keys, *[marts.finish(m) for m in spec.measures])
    writer = (
        finished.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(update_log_writer(updates_path))
    )
    return _trigger(writer, available_now, interval).start()


def pickup_window_stream(
    spark: SparkSession,
    landing: str,
    updates_path: str,
    checkpoint: str,
    schema: T.StructType,
    window: str = "15 minutes",
    rules: TripRules = DEFAULT_RULES,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Valid pickups per zone in fixed windows of pickup time, from raw files as they land.

    Rows get silver's tests before counting.  There is no watermark: state
    for every window is kept, so rows weeks late still count.  A landed file
    lacking a required column stops the run before its batch counts.
    """
    checked = set(check_landed_files(spark, landing))
    write_updates = update_log_writer(updates_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is computed by the write, so files that landed since the last one are checked first.
        checked.update(check_landed_files(spark, landing, checked))
        write_updates(batch, batch_id)

    raw = raw_stream(spark, landing, schema, files_per_batch).withColumn(MONTH, month_key(PICKUP))
    valid = quality.clean(raw, rules)
    counts = valid.groupBy(F.window(PICKUP, window).alias("w"), "PULocationID").agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    out = counts.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "PULocationID",
        "total_trips",
    )
    writer = (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _trigger(writer, available_now, interval).start()
