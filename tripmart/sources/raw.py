"""Reading raw trip deliveries: scan, required-column check, schema report and unification.

A delivery is one Parquet file (or folder) per month as received.  Scans keep
each file's own schema; :func:`read_unified` brings deliveries whose schema
drifted (types widened to double, a column spelled in another case) back to
one target schema, failing on any value that would not convert exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.config import ACCEPTED_TYPES, REQUIRED_COLUMNS

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


# Schema of a monthly trip delivery as received, declared for streaming reads.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)


class SchemaError(ValueError):
    """A delivery lacks a required column or holds one in an unusable type."""


def missing_required(columns: Sequence[str], required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or fail naming every required column it lacks."""
    missing = missing_required(df.columns, required)
    if missing:
        raise SchemaError(f"raw trips lack required columns: {', '.join(missing)}")
    return df


def read_raw(spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """All rows of the given deliveries as one table, with their own (shared) schema.

    Fails, naming the delivery and the columns, when any delivery lacks a
    required column: read together, its rows would have nulls there.  Also
    fails when a column has a type that cannot hold its values.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    for path in paths if len(paths) > 1 else ():
        missing = missing_required(spark.read.parquet(path).columns)
        if missing:
            raise SchemaError(f"raw trips in {path} lack required columns: {', '.join(missing)}")
    df = require_columns(reader.parquet(*paths))
    assert_loadable({"raw": df.schema})
    return df


def source_name(path_column: str | Column = "source_file") -> Column:
    """Name of the delivery a file belongs to: its own name, or its folder's, without ``.parquet``.

    A delivery of several part files is a folder whose name ends in ``.parquet``.
    """
    c = F.col(path_column) if isinstance(path_column, str) else path_column
    # Taken from every row of a table, so by plain cuts: a regular expression costs many times as much.
    named = F.substring_index(F.substring_index(F.concat(c, F.lit("/")), ".parquet/", 1), "/", -1)
    return F.when(named != "", named).otherwise(F.substring_index(c, "/", -1))


def schema_status(field: T.StructField | None, column: str) -> tuple[str | None, str]:
    """(type name as read, status) of one required column of a delivery."""
    if field is None:
        return None, "missing"
    name = field.dataType.simpleString()
    if name in ACCEPTED_TYPES[column]:
        return name, "ok"
    if isinstance(field.dataType, NUMERIC_TYPES) and all(
        t in ("int", "bigint", "double") for t in ACCEPTED_TYPES[column]
    ):
        return name, "castable"
    return name, "wrong"


def schema_rows(named_schemas: Mapping[str, T.StructType]) -> list[tuple[str, str, str | None, str]]:
    """One (source, column, found type, status) row per delivery and required column."""
    rows = []
    for source, schema in named_schemas.items():
        by_lower = {f.name.lower(): f for f in schema.fields}
        for column in REQUIRED_COLUMNS:
            found, status = schema_status(by_lower.get(column.lower()), column)
            rows.append((source, column, found, status))
    return rows


SCHEMA_REPORT = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def schema_report(spark: SparkSession, named_paths: Mapping[str, str]) -> DataFrame:
    """Schema check of each delivery, read from the Parquet footers only."""
    schemas = {name: spark.read.parquet(path).schema for name, path in named_paths.items()}
    return spark.createDataFrame(schema_rows(schemas), SCHEMA_REPORT)


def assert_loadable(named_schemas: Mapping[str, T.StructType]) -> None:
    """Fail the load when a required column is missing or of a wrong type."""
    bad = [r for r in schema_rows(named_schemas) if r[3] in ("missing", "wrong")]
    if bad:
        detail = "; ".join(f"{s}.{c}: {status} ({t})" for s, c, t, status in bad)
        raise SchemaError(f"raw deliveries cannot be loaded: {detail}")


def _conform(column: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Cast a column to the target type, raising on a value that would change."""
    if source == target:
        return column
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(target, integral) and isinstance(source, (T.FloatType, T.DoubleType, T.DecimalType)):
        converted = column.try_cast(target)
        lossless = column.isNull() | (converted.isNotNull() & (converted.cast(source) == column))
        return F.when(lossless, converted).otherwise(
            F.raise_error(F.concat(F.lit(f"{name}: value does not convert exactly: "), column.cast("string")))
        )
    return column.cast(target)


def conform_columns(df: DataFrame, target: T.StructType) -> list[Column]:
    """Expressions giving ``target``'s columns from ``df``, matching names regardless of case.

    Target columns absent from ``df`` come back as nulls; extra columns are
    left out.  Numeric narrowing is checked value by value inside the scan.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for f in target.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            out.append(_conform(df[f"`{src.name}`"], src.dataType, f.dataType, f.name).alias(f.name))
    return out


def conform_to(df: DataFrame, target: T.StructType) -> DataFrame:
    """``df`` in the ``target`` schema (see :func:`conform_columns`)."""
    return df.select(*conform_columns(df, target))


def read_unified(
    spark: SparkSession,
    named_paths: Mapping[str, str],
    target: T.StructType | None = None,
    with_source: bool = True,
) -> DataFrame:
    """Deliveries with drifting schemas as one table in ``target`` (default: the first one's)."""
    frames = {name: spark.read.parquet(path) for name, path in named_paths.items()}
    assert_loadable({name: df.schema for name, df in frames.items()})
    if target is None:
        target = next(iter(frames.values())).schema
    parts = []
    for name, df in frames.items():
        part = conform_to(df, target)
        if with_source:
            part = part.withColumn("source_name", F.lit(name))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def delivery_name(path: str) -> str:
    """Name of the delivery at a path: its file or folder name without ``.parquet``."""
    return path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")


def read_deliveries(spark: SparkSession, paths: Sequence[str], target: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Deliveries with drifting schemas as one table in ``target``, each row with its ``source_file``.

    Deliveries of the same schema are scanned together, so the plan grows with
    the number of schemas.  Fails, naming delivery and column, when a required
    column is missing or of a wrong type.
    """
    schemas = {path: spark.read.parquet(path).schema for path in paths}
    assert_loadable({delivery_name(path): schema for path, schema in schemas.items()})
    alike = defaultdict(list)
    for path, schema in schemas.items():
        alike[schema.json()].append(path)
    scans = [spark.read.parquet(*group) for group in alike.values()]
    return reduce(
        DataFrame.unionByName,
        [scan.select(*conform_columns(scan, target), scan["_metadata.file_path"].alias("source_file")) for scan in scans],
    )


def find_deliveries(spark: SparkSession, folder: str, prefix: str = "yellow_", revised: str = "_rev") -> list[str]:
    """Paths of the trip deliveries that a folder holds, without those that a revision in it supersedes.

    The revision of delivery ``X`` is named ``X_rev``.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = {s.getPath().getName() for s in files.listStatus(place)}
    names = {n.removesuffix(".parquet") for n in names if n.startswith(prefix) and n.endswith(".parquet")}
    return [f"{folder.rstrip('/')}/{n}.parquet" for n in sorted(names) if f"{n}{revised}" not in names]
