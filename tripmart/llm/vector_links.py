"""Near-duplicate vectors by an exact range join in metric space.

Vectors are compared at unit length, where a cosine of c is a distance of
sqrt(2 - 2c).  Pivots split each label into cells: a vector's home is its
nearest pivot.  By the triangle inequality, a vector within range r of some
other one in cell q is at most 2r farther from q than from its own pivot; it is
sent to those cells too, and then every cell is joined on its own.  Large cells
are joined in blocks, so a task's share is bounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.vectors import matrix, usable
from tripmart.sources.workspace import checkpoint_root

#: Vectors of a cell or block; most pivots; vectors that pivots are chosen from.
BLOCK, PIVOTS, SAMPLE = 4096, 256, 4096
#: Vectors compared with a block at once.
_ROWS = 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spread_pivots(sample: np.ndarray, most: int) -> np.ndarray:
    """Vectors of the sample, each the farthest from all before it."""
    chosen, distance = [], np.full(len(sample), np.inf)
    for _ in range(min(most, len(sample))):
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _to_cells(vectors: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """A row for each cell that a vector belongs to (``home``) or may have links in."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)  # PIVOTS vectors at most

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            distance = np.sqrt(np.maximum(2 - 2 * _unit(matrix(batch["embedding"])) @ shared.value.T, 0))
            distance[np.arange(len(shared.value)) >= batch["cells"].to_numpy()[:, None]] = np.inf
            home = distance.argmin(axis=1)
            row, cell = np.nonzero(distance <= distance.min(axis=1)[:, None] + 2 * reach + 1e-9)
            picked = batch.select(["label", "vec_id", "copies", "embedding"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(cell == home[row]), *picked.columns], ["cell", "home", *picked.schema.names])

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(send, f"cell int, home boolean, label {kinds['label']}, vec_id long, copies long, embedding {kinds['embedding']}")


def _join_block(table: pa.Table, least: float) -> pa.Table:
    """Count the links of each vector sent here to those at home here, and tie linked ones together."""
    home = table["target"].to_numpy()
    ids, copies, unit = table["vec_id"].to_numpy(), table["copies"].to_numpy(), _unit(matrix(table["embedding"]))
    target_ids, target_copies, targets = ids[home], copies[home], unit[home]
    ids, unit = ids[~home], unit[~home]
    links, low = np.zeros(len(ids), np.int64), ids.copy()
    lowest = np.full(len(target_ids), np.iinfo(np.int64).max)
    near = []
    for i in range(0, len(ids), _ROWS):
        row, column = np.nonzero(unit[i : i + _ROWS] @ targets.T >= least)
        np.add.at(links, row + i, target_copies[column])
        near.append((row + i, column))
    row, column = (np.concatenate(x) for x in zip(*near)) if near else (links, links)
    while True:  # until all linked vectors of the block have the same lowest id
        np.minimum.at(lowest, column, low[row])
        before = low.copy()
        np.minimum.at(low, row, lowest[column])
        if (before == low).all():
            break
    some = lowest < np.iinfo(np.int64).max
    return pa.table(
        {
            "vec_id": np.concatenate([ids, target_ids[some]]),
            "links": np.concatenate([links, np.zeros(some.sum(), np.int64)]),
            "tied_to": np.concatenate([low, lowest[some]]),
        }
    )


def _distinct(known: DataFrame) -> DataFrame:
    """Each label's different vectors, with the smallest vec_id and the number of their copies."""
    return known.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))


def _join_cells(distinct: DataFrame, least: float) -> DataFrame:
    """Link counts of different vectors of equal length, and what ties linked ones together, block by block."""
    links = "vec_id long, links long, tied_to long"
    sizes = distinct.groupBy("label").agg(F.least(F.ceil(F.count("*") / BLOCK), F.lit(PIVOTS)).cast("int").alias("cells"))
    sample = distinct.select("embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return distinct.sparkSession.createDataFrame([], links)
    pivots = spread_pivots(_unit(matrix(sample["embedding"])), PIVOTS)
    sent = _to_cells(distinct.join(sizes, "label"), pivots, float(np.sqrt(2 - 2 * least)))
    cell = ["label", "cell"]
    blocks = sent.groupBy(cell).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("rows"), F.greatest(F.ceil(F.count_if("home") / BLOCK), F.lit(1)).cast("int").alias("targets"))
    sent = sent.join(blocks, cell).withColumn("hash", F.xxhash64("vec_id"))
    own, all_of = (lambda n: F.array(F.pmod("hash", n).cast("int"))), (lambda n: F.sequence(F.lit(0), F.col(n) - 1))
    seekers = sent.select("*", F.lit(False).alias("target"), F.explode(own("rows")).alias("one")).select("*", F.explode(all_of("targets")).alias("two"))
    targets = sent.where("home").select("*", F.lit(True).alias("target"), F.explode(all_of("rows")).alias("one")).select("*", F.explode(own("targets")).alias("two"))
    return (
        seekers.unionByName(targets)
        .groupBy(*cell, "one", "two")
        .applyInArrow(lambda table: _join_block(table, least), links)
        .checkpoint()
    )


def linked_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is ``least`` or more, and group them.

    ``vectors`` has vec_id, embedding and label.  Returns a row for each row:
    vec_id, n_links (other vectors linked to it), component_id (the smallest
    vec_id that can be reached over links, itself included) and kept (whether
    that is its own).

    Rows without a label or a usable vector (see ``vectors.usable``) link with
    nothing, and vectors only with those of equal length.  Equal vectors are
    compared once and count as often as they occur, also those of a row that is
    given twice.
    """
    checkpoint_root(vectors.sparkSession)
    of_lengths = [known.where("label is not null") for known, _ in usable(vectors, "label")]
    if not of_lengths:
        return vectors.select(F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    known = reduce(DataFrame.unionByName, of_lengths)
    distinct = _distinct(known)
    joined = reduce(DataFrame.unionByName, [_join_cells(_distinct(rows), least) for rows in of_lengths])
    counts = joined.groupBy("vec_id").agg((F.sum("links") - 1).alias("n_links"))
    copies = known.join(distinct.select("label", "embedding", F.col("vec_id").alias("first")), ["label", "embedding"]).select("vec_id", "first")
    ties = joined.select(F.col("vec_id").alias("a"), F.col("tied_to").alias("b")).unionByName(copies.select(F.col("vec_id").alias("a"), F.col("first").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long"))
        .join(copies.join(counts.withColumnRenamed("vec_id", "first"), "first").groupBy("vec_id").agg(F.max("n_links").alias("n_links")), "vec_id", "left")
        .join(connected_components(ties).withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
    )
