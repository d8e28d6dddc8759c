"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.workspace import checkpoint_root


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links from ``node`` to a smaller ``least``."""
    both = links.unionByName(links.select(F.col("least").alias("node"), F.col("node").alias("least")))
    lowest = both.groupBy("node").agg(F.least(F.min("least"), F.first("node")).alias("low"))
    large = both.join(lowest, "node").where("least > node").select(F.col("least").alias("node"), F.col("low").alias("least")).distinct()
    lowest = large.groupBy("node").agg(F.min("least").alias("low"))
    moved = large.join(lowest, "node").where("least > low").select(F.col("least").alias("node"), F.col("low").alias("least"))
    return moved.unionByName(lowest.withColumnRenamed("low", "least")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns a, b) with the smallest node they can reach.

    Returns ``node`` and ``component``, one row for each node that is not itself
    the smallest of its component.  Links may repeat, point either way or join a
    node to itself; links with a null end are ignored.  The links shrink towards
    one star for each component; no node's links are gathered in one place, and
    the work of each step is checkpointed in the shared folder.
    """
    checkpoint_root(links.sparkSession)
    stars = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "least"))).first()
        if state == seen or not state[0]:
            return stars.select("node", F.col("least").alias("component"))
        seen, stars = state, _stars(stars).checkpoint()
