"""Joins on a key that a large part of all rows may share.

Spark sends all rows with the same key to one task.  Here the most frequent
keys are cut into parts first, so that no task gets more than about a
thousandth of the rows for one key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.workspace import new_workspace

#: Keys that are looked at to be cut into parts; there are at most twice as many parts.
FREQUENT = 1000


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a table of their own in the shared folder, and read them from there."""
    path = new_workspace(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class Parts:
    """The keys to cut, and into how many parts each."""

    keys: list[str]
    cut: DataFrame | None

    def join(self, rows: DataFrame, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` (inner or left) with ``values``, which has one row at most for each key.

        Rows whose key is cut are dealt out by all of their columns, and the
        key's values go to every part.
        """
        if self.cut is None:
            return rows.join(values, self.keys, how)
        cut = F.broadcast(self.cut)
        part = F.coalesce(F.pmod(F.xxhash64(*rows.columns), F.col("parts")), F.lit(0)).alias("part")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1).cast("long")) - 1)).alias("part")
        dealt = rows.join(cut, self.keys, "left").select(*rows.columns, part)
        copied = values.join(cut, self.keys, "left").select(*values.columns, every)
        return dealt.join(copied, [*self.keys, "part"], how).drop("part")


def parts_of(counted: DataFrame, keys: list[str]) -> Parts:
    """Find the keys to cut, given how many rows (column n) each key has.

    ``counted`` is read once, and its ``FREQUENT`` most frequent keys at most come to the driver.
    """
    top = counted.where("n > 1").select(*keys, F.col("n").cast("long").alias("parts")).orderBy(F.desc("parts")).limit(FREQUENT)
    found = top.collect()
    if not found:
        return Parts(keys, None)
    size = max(found[-1].parts if len(found) == FREQUENT else 1, -(-sum(row.parts for row in found) // FREQUENT))
    cut = [(*row[:-1], -(-row.parts // size)) for row in found if row.parts > size]
    return Parts(keys, counted.sparkSession.createDataFrame(cut, top.schema) if cut else None)
