"""Corrections of tables that streams maintain.

Readers of such a table follow the stream's log, and streams take changed files
for new ones, so a batch job can't take a delivery's rows out.  Instead its name
goes on the table's list of hidden deliveries, which every reader applies.  The
revision is hidden while the streams take it in; then one change of the list
shows it and hides what it supersedes, so readers never see both or neither.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.sources.raw import RAW_SCHEMA, delivery_name, read_deliveries, source_name
from tripmart.sources.tables import hidden_deliveries, hide_deliveries, read_by_month


def land_delivery(spark: SparkSession, path: str, landing: str, schema: T.StructType = RAW_SCHEMA) -> str:
    """Put a delivery into the folder that a stream ingests, in the stream's schema; returns its name.

    A delivery that has landed before is left as it is.
    """
    name = delivery_name(path)
    read_deliveries(spark, [path], schema).drop("source_file").write.mode("ignore").parquet(f"{landing}/{name}.parquet")
    return name


def replace_streamed_delivery(
    spark: SparkSession, tables: Sequence[str], superseded: str, revised: str, catch_up: Callable[[], None]
) -> None:
    """Swap a delivery for its landed revision in tables kept by streams, bronze first.

    ``catch_up`` resumes the streams and returns once they have taken in all
    that has landed.  Applying the same revision again changes nothing, and a
    run that failed can be repeated.  The rows of the superseded delivery stay
    in the files, out of the readers' sight.
    """
    hidden = {table: hidden_deliveries(spark, table) for table in tables}
    open_tables = [table for table in tables if superseded not in hidden[table] or revised in hidden[table]]
    for table in open_tables:
        if revised not in hidden[table]:
            hide_deliveries(spark, table, hidden[table] | {revised})
    catch_up()
    if open_tables:
        everything = read_by_month(spark, tables[0], hidden=False)
        if everything.where(source_name("source_file") == F.lit(revised)).isEmpty():
            raise ValueError(f"{revised} hasn't reached {tables[0]}; {superseded} stays in place")
    for table in open_tables:
        hide_deliveries(spark, table, (hidden[table] | {superseded}) - {revised})
