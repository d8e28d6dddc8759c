"""Ranking zones in the trip flow graph (PageRank with dangling-zone redistribution).

The graph is built by aggregating silver into weighted edges (one row per
zone pair), so its size is bounded by pairs of zones, not by trips.

Zones without outgoing trips hand their rank to all zones uniformly, just
like the teleport term, so the rank vector is proportional to the solution
of the leaky system ``x = (1 - d)/N + d * P x`` in which that rank is simply
dropped; the result is ``x`` normalised to sum 1.  Each power step of the
leaky system reads the previous vector once (a join along the edges, then
one grouped sum with the teleport rows), so several steps chain into one plan; the lineage is cut with
``checkpoint`` every few steps, and iteration stops when the L1 change over
those steps falls below the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flow_edges(silver: DataFrame) -> DataFrame:
    """Trips from each pickup zone to each dropoff zone, same-zone trips included."""
    return silver.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def flow_rank(
    silver: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_steps: int = 500,
    steps_per_checkpoint: int = 10,
) -> DataFrame:
    """Stationary rank of every zone appearing as a pickup or dropoff; ranks sum to 1."""
    edges = flow_edges(silver).checkpoint(eager=True)
    nodes = (
        edges.select(F.col("src").alias("zone_id"))
        .union(edges.select(F.col("dst").alias("zone_id")))
        .distinct()
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("zone_id", F.lit(None).cast("double").alias("rank"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    moves = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint(eager=True)
    teleport = (1.0 - damping) / n

    ranks = nodes.select("zone_id", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    base = nodes.select("zone_id", F.lit(teleport).alias("part"))
    previous = ranks
    for step in range(1, max_steps + 1):
        # Each zone's new rank is its teleport share plus the damped rank flowing in along its
        # in-edges: one grouped sum over the teleport rows and the edge contributions.
        flow = moves.join(ranks.withColumnRenamed("zone_id", "src"), "src").select(
            F.col("dst").alias("zone_id"), (F.lit(damping) * F.col("p") * F.col("rank")).alias("part")
        )
        ranks = base.unionByName(flow).groupBy("zone_id").agg(F.sum("part").alias("rank"))
        if step % steps_per_checkpoint == 0 or step == max_steps:
            ranks = ranks.checkpoint(eager=True)
            change = (
                ranks.join(previous.withColumnRenamed("rank", "old"), "zone_id")
                .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
                .first()[0]
            )
            previous = ranks
            if change is not None and change < tolerance:
                break
    else:
        raise RuntimeError(f"zone ranks still change after {max_steps} steps; allow more steps or a larger tolerance")
    total = ranks.agg(F.sum("rank")).scalar()
    return ranks.select("zone_id", (F.col("rank") / total).alias("rank")).orderBy("zone_id")
