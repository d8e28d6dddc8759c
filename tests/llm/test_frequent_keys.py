"""Joins on keys that many rows share, and groups held together by one such key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.frequent_keys import FREQUENT, parts_of


def test_join_gives_the_same_rows_with_frequent_keys_cut(spark):
    """One key has a third of the rows; others occur once, have no values, or are null."""
    rows = spark.range(9000).select("id", F.expr("if(id % 3 = 0, 7, if(id % 50 = 1, null, id % 4000))").alias("key"))
    values = spark.range(0, 4000, 1).where("id % 5 > 0").select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    parts = parts_of(rows.groupBy("key").agg(F.count("*").alias("n")), ["key"])
    cut = {r.key: r.parts for r in parts.cut.collect()}
    assert cut[7] > 100 and sum(cut.values()) <= 2 * FREQUENT
    for how in ("inner", "left"):
        joined, plain = parts.join(rows, values, how), rows.join(values, "key", how)
        assert joined.columns == plain.columns
        assert sorted(joined.collect(), key=lambda r: r.id) == sorted(plain.collect(), key=lambda r: r.id)


def test_components_of_stars_chains_and_random_links(spark):
    """A node linked to 2,000 others on both sides of it, a chain, and random links with repeats and loops."""
    draw = random.Random(4)
    links = [(1000, i) for i in range(2000)] + [(i, i + 1) for i in range(3000, 3040)]
    links += [(draw.randrange(4000, 4300), draw.randrange(4000, 4300)) for _ in range(200)] + [(3000, 3001), (5000, 5000), (None, 1)]
    low = {x: x for link in links for x in link if x is not None}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a is not None and low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: least for x, least in low.items() if x != least}
