"""Writing and reading the month-partitioned and gold tables.

Bronze and silver are stored as Parquet partitioned by ``pickup_month``
(``pickup_month=2024-01/``, nulls under Hive's default partition name).  The
month is read back as a string in the last position, whatever its values
look like, because the reader is given the schema instead of inferring
partition types.  Gold tables are unpartitioned Parquet folders, one per
table, written after a global sort so that a plain read of the files in name
order returns the stored order.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.config import MONTH

# Name under which Spark stores, and the functions below list, the partition of rows without a month.
NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"
# Folder beside the month partitions with an empty file in the table's schema; readers skip it.
SCHEMA = "_schema"
# Folder beside the month partitions that tells that a stream reads the table; readers skip it.
STREAMED = "_streamed"
# Folder beside the month partitions with the deliveries whose rows readers leave out, a version for each change.
HIDDEN = "_hidden"
# Months that a task writes at the same time; it sorts its rows by month only if it meets more.
OPEN_MONTHS = 64
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def months_held() -> Column:
    """Aggregate: the distinct months of some rows, :data:`NULL_MONTH` for those without one."""
    return F.collect_set(F.coalesce(F.col(MONTH), F.lit(NULL_MONTH)))


def keep_months_open(spark: SparkSession) -> None:
    """From now on, let tasks of this session that write by month keep a file open for each month.

    Otherwise a task holds and sorts all its rows before it writes any, which
    takes memory in proportion to its part of a delivery.  A number of files
    that the session already sets is left alone.  The setting stays, since
    writes run side by side and streams look it up in every batch.
    """
    if int(spark.conf.get(_OPEN_FILES)) == 0:
        spark.conf.set(_OPEN_FILES, OPEN_MONTHS)


def write_by_month(df: DataFrame, path: str, mode: str = "overwrite", balance_files: bool = False) -> None:
    """Write ``df`` partitioned by pickup month: replace the whole table, or ``append`` to it.

    A table to be replaced stays as it is until every task has written its rows;
    then its months are replaced, and those without new rows are emptied.
    (A table that a stream wrote is removed first, with the stream's log.)

    By default no shuffle is added: each task writes one file per month it
    holds.  With ``balance_files`` a ``REBALANCE`` hint on the month shuffles first, and
    adaptive execution splits a large month over several tasks and merges
    small ones, so months get few, evenly sized files without any month
    landing in a single task.
    """
    if balance_files:
        df = df.hint("rebalance", MONTH)
    spark = df.sparkSession
    old = [] if mode == "append" or written_by_stream(spark, path) else stored_months(spark, path)
    if old:
        obs = Observation()
        replace_months(df.observe(obs, months_held().alias("months")), path)
        clear_months(spark, path, stored_schema(df), set(old) - set(obs.get["months"]))
    else:
        keep_months_open(spark)
        df.write.mode(mode).partitionBy(MONTH).parquet(path)
    # A table without rows has no data files to take the schema from.
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in stored_schema(df).fields]
    spark.range(0).select(*nulls).write.mode("overwrite").parquet(f"{path}/{SCHEMA}")


def replace_months(df: DataFrame, path: str) -> None:
    """Replace only the month partitions that ``df`` has rows for, leaving the others untouched."""
    keep_months_open(df.sparkSession)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )


def _listed(spark: SparkSession, path: str) -> list:
    """What Hadoop tells of the files and folders in a folder; nothing if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(files.listStatus(folder)) if files.exists(folder) else []


def stored_months(spark: SparkSession, path: str) -> list[str]:
    """Months that a table has partitions for, from its folder names; none if there is no table."""
    names = [s.getPath().getName() for s in _listed(spark, path)]
    return [n.removeprefix(f"{MONTH}=") for n in names if n.startswith(f"{MONTH}=")]


def month_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """The sizes of each month's data files, for months that have any."""
    sizes = {m: [s.getLen() for s in _listed(spark, f"{path}/{MONTH}={m}") if s.getPath().getName()[0] not in "._"] for m in stored_months(spark, path)}
    return {month: own for month, own in sizes.items() if own}


def clear_months(spark: SparkSession, path: str, schema: T.StructType, months: set[str]) -> None:
    """Empty month partitions that received no new rows.

    Dynamic overwrite only replaces partitions the new data has rows for; a
    month whose new content is empty is overwritten with no rows through a
    static-partition insert, which Spark turns into removing that partition.
    """
    if not months:
        return
    view = f"tripmart_target_{uuid.uuid4().hex[:12]}"
    fields = [(f"`{f.name}`", f.dataType.simpleString()) for f in schema.fields if f.name != MONTH]
    columns = ", ".join(f"{name} {kind}" for name, kind in fields)
    nulls = ", ".join(f"CAST(NULL AS {kind})" for _, kind in fields)
    spark.sql(f"CREATE TEMPORARY VIEW {view} ({columns}, `{MONTH}` string) USING parquet OPTIONS (path '{path}')")
    try:
        for month in sorted(months):
            value = "NULL" if month == NULL_MONTH else f"'{month}'"
            spark.sql(f"INSERT OVERWRITE {view} PARTITION (`{MONTH}` = {value}) SELECT {nulls} WHERE false")
    finally:
        spark.catalog.dropTempView(view)


def month_table_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of a month-partitioned table with the month forced to a string, last."""
    try:
        inferred = spark.read.option("basePath", path).parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        inferred = spark.read.parquet(f"{path}/{SCHEMA}").schema
    fields = [f for f in inferred.fields if f.name != MONTH]
    return T.StructType(fields + [T.StructField(MONTH, T.StringType(), True)])


def stored_schema(df: DataFrame) -> T.StructType:
    """Schema a month-partitioned write of ``df`` reads back with: the month last, as a string."""
    fields = [f for f in df.schema.fields if f.name != MONTH]
    return T.StructType(fields + [T.StructField(MONTH, T.StringType(), True)])


def read_by_month(spark: SparkSession, path: str, schema: T.StructType | None = None, hidden: bool = True) -> DataFrame:
    """Read a month-partitioned table; filters on the month prune partitions.

    Rows of hidden deliveries (:func:`hide_deliveries`) are left out, unless ``hidden`` is false.
    """
    if schema is None:
        schema = month_table_schema(spark, path)
    rows = spark.read.schema(schema).parquet(path)
    for name in sorted(hidden_deliveries(spark, path)) if hidden else ():
        # Files hold one delivery or few, so Parquet's dictionaries rule most of a hidden one's out unread.
        rows = rows.where(F.col("source_file").isNull() | ~F.col("source_file").contains(f"/{name}.parquet"))
    return rows


def hidden_deliveries(spark: SparkSession, path: str) -> set[str]:
    """Names of the deliveries whose rows readers of a table leave out."""
    return read_names(spark, f"{path.rstrip('/')}/{HIDDEN}")


def hide_deliveries(spark: SparkSession, path: str, names: set[str]) -> None:
    """From now on, let readers of a table leave out exactly the rows of these deliveries."""
    write_names(spark, f"{path.rstrip('/')}/{HIDDEN}", names)


def read_names(spark: SparkSession, place: str) -> set[str]:
    """The list of names that :func:`write_names` last wrote to a folder; empty if there is none."""
    if not _exists(spark, place):
        return set()
    kept = spark.read.schema("name string, version int").parquet(place)
    latest = kept.groupBy("version").agg(F.collect_set("name")).orderBy(F.desc("version")).first()
    return set(latest[1]) if latest else set()


def write_names(spark: SparkSession, place: str, names: set[str]) -> None:
    """Replace a list of names.  Each version is one new file, so readers get either the old list or the new one."""
    versions = [s.getPath().getName().removeprefix("version=") for s in _listed(spark, place)]
    listed = spark.createDataFrame([(name,) for name in sorted(names)] or [(None,)], "name string").coalesce(1)
    listed.write.parquet(f"{place}/version={1 + max((int(v) for v in versions if v.isdigit()), default=0)}")


def written_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether a table was written by a streaming file sink (it then carries a commit log).

    Readers of such a table list only the files in its log, so files a batch
    job adds later would stay invisible.
    """
    return _exists(spark, f"{path.rstrip('/')}/_spark_metadata")


def mark_streamed(spark: SparkSession, path: str) -> None:
    """Record that a stream reads a table, so that batch jobs leave its files in place."""
    if not read_by_stream(spark, path):
        spark.range(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{STREAMED}")


def read_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether a stream has read a table as its source."""
    return _exists(spark, f"{path.rstrip('/')}/{STREAMED}")


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


def write_gold(df: DataFrame, path: str) -> DataFrame:
    """Replace a gold table with ``df`` in its sorted order; returns the rows written.

    The rows are computed into the checkpoint folder first.  So ``df`` may
    read the table it replaces, and if it fails the old table is still there.
    """
    rows = df.checkpoint(eager=True)
    rows.write.mode("overwrite").parquet(path)
    return rows


def read_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one gold table by name; a missing table is an error."""
    return spark.read.parquet(f"{root}/{name}")


def months_present(df: DataFrame) -> DataFrame:
    """Rows per month partition, sorted by month with the null month last."""
    return (
        df.groupBy(MONTH)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col(MONTH).asc_nulls_last())
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
