"""Approximate nearest neighbours through balanced posting lists.

Centroids of a bounded sample head the lists.  Every vector goes to the list of
its nearest centroid, and near a border to those of others too, unless two of
them lie in the same direction.  Queries find their nearest centroids by
walking a small graph of them, go as far as it takes to meet enough vectors,
add the lists within a ratio of that distance, and meet the vectors on these
lists in a join.  Distances to all
vectors on a list are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.vectors import matrix, usable

#: Vectors that the centroids are fitted on; vectors of the sample for each centroid; vectors a task compares with a query at once.
SAMPLE, SHARE, BLOCK = 16_384, 64, 8192
#: Lists that a vector goes to at most, and how much farther than the nearest their centroids may be.
REPLICAS, BORDER = 4, 1.1
#: Vectors of the table for each list, from which on there are more lists; vectors of the sample for each centroid then, at least.
FULL, LEAST_SHARE = 65_536, 4
#: Neighbours of a centroid in the graph, and the share of all centroids that a search keeps in view.
NEIGHBOURS, VIEW = 24, 0.625


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def balanced_centroids(sample: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Cluster centres of the sample; a centre with many vectors looks farther away, which evens sizes out."""
    centres = sample[np.random.default_rng(7).choice(len(sample), count, replace=False)]
    load = np.zeros(count)
    for _ in range(rounds):
        distance = _distances(sample, centres)
        nearest = (distance + load).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=count)
        load += 0.05 * distance.mean() * (sizes * count / len(sample) - 1).clip(-1, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each tied to those nearest to it and to a few others that keep the graph connected."""

    centres: np.ndarray
    neighbours: np.ndarray
    sizes: np.ndarray  # vectors of the sample nearest to each centroid, so each list has as many at least

    @classmethod
    def build(cls, centres: np.ndarray, sample: np.ndarray) -> CentroidGraph:
        nearest = np.argsort(_distances(centres, centres), axis=1, kind="stable")[:, 1 : NEIGHBOURS + 1]
        ring = (np.arange(len(centres))[:, None] + [1, len(centres) // 2]) % len(centres)
        own = np.concatenate([_distances(sample[i : i + BLOCK], centres).argmin(axis=1) for i in range(0, len(sample), BLOCK)])
        return cls(centres, np.hstack([nearest, ring]), np.bincount(own, minlength=len(centres)))

    def search(self, query: np.ndarray, ratio: float, least: int) -> np.ndarray:
        """The lists to look through for a query, by best-first search.

        They are those within ``ratio`` times the distance at which the nearest lists hold ``least`` vectors
        together; all lists, if ``ratio`` is infinite or they hold fewer.
        """
        if np.isinf(ratio):
            return np.arange(len(self.centres))
        found = self._walk(query, max(int(VIEW * len(self.centres)), 1))
        if self.sizes[found].sum() < least:
            found = np.arange(len(self.centres))
        distance = np.linalg.norm(self.centres[found] - query, axis=1)
        order = np.argsort(distance, kind="stable")
        enough = np.searchsorted(self.sizes[found[order]].cumsum(), least)
        if enough == len(found):
            return found
        return found[distance <= ratio * distance[order[enough]] + 1e-12]

    def _walk(self, query: np.ndarray, most: int) -> np.ndarray:
        """About the ``most`` nearest centroids."""
        measure = lambda at: np.linalg.norm(self.centres[at] - query, axis=1)
        seen = np.zeros(len(self.centres), bool)
        seen[0] = True
        start = float(measure([0])[0])
        ahead, view = [(start, 0)], [(-start, 0)]
        while ahead:
            distance, at = heapq.heappop(ahead)
            if len(view) >= most and distance > -view[0][0]:
                break
            new = np.unique(self.neighbours[at])
            new = new[~seen[new]]
            seen[new] = True
            for d, i in zip(measure(new).tolist(), new.tolist()):
                if len(view) < most or d < -view[0][0]:
                    heapq.heappush(ahead, (d, i))
                    (heapq.heappush if len(view) < most else heapq.heapreplace)(view, (-d, i))
        return np.array([i for _, i in view])

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists that vectors belong on, as positions of vectors and of centroids."""
        distance = _distances(vectors, self.centres)
        order = np.argsort(distance, axis=1, kind="stable")[:, : 2 * REPLICAS]
        near = np.take_along_axis(distance, order, 1)
        chosen = np.zeros(order.shape, bool)
        chosen[:, 0] = True
        between = _distances(self.centres, self.centres)
        for j in range(1, order.shape[1]):
            other_side = (~chosen[:, :j] | (between[order[:, j, None], order[:, :j]] > near[:, j, None])).all(axis=1)
            chosen[:, j] = other_side & (near[:, j] <= BORDER * near[:, 0]) & (chosen.sum(axis=1) < REPLICAS)
        row, at = np.nonzero(chosen)
        return row, order[row, at]


def _nearest_on_list(queries: pa.Table, listed: pa.Table, k: int) -> pa.Table:
    """The k nearest vectors for each query of one block of a list."""
    out: list[tuple[int, int, float]] = []
    if queries.num_rows and listed.num_rows:
        vectors, ids = matrix(listed["embedding"]), listed["ids"].to_pylist()
        for query_id, query in zip(queries["query_id"].to_pylist(), matrix(queries["embedding"])):
            distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
            within = np.partition(distance, k)[k] if len(distance) > k else np.inf
            found = [(float(distance[i]), vec_id) for i in np.flatnonzero(distance <= within) for vec_id in ids[i] if vec_id != query_id]
            out += [(query_id, vec_id, d) for d, vec_id in heapq.nsmallest(k, found)]
    return pa.table({name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate((("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, ratio: float = 1.3) -> DataFrame:
    """Find about the k nearest other vectors, by Euclidean distance, of every row for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score (the distance); ties go to the smaller vec_id.  A larger
    ``ratio`` searches more lists, and an infinite one all of them, which is
    exact.  Each query gets k neighbours if there are as many other vectors; a
    row that is given twice is one.  Every usable vector (see ``vectors.usable``)
    is on a list; others neither search nor are found.  Vectors of another
    length than most have lists of their own.
    """
    found = [_nearest_of_length(known, n, is_query, k, ratio) for known, n in usable(vectors)]
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found) if found else none


def _nearest_of_length(known: DataFrame, count: int, is_query: Column, k: int, ratio: float) -> DataFrame:
    """The neighbours of ``count`` usable vectors of equal length among each other."""
    # A search shows k vectors at most, so of equal ones the k + 1 with the smallest ids are enough.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = known.withColumn("n", F.dense_rank().over(first)).where(F.col("n") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    sample = distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).toArrow()
    schema = "query_id long, vec_id long, score double"
    heads = matrix(sample["embedding"])
    lists = max(-(-len(heads) // SHARE), min(count // FULL, len(heads) // LEAST_SHARE))
    graph = known.sparkSession.sparkContext.broadcast(CentroidGraph.build(balanced_centroids(heads, lists), heads))
    kind = dict(known.dtypes)["embedding"]

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, head = graph.value.lists_of(matrix(batch["embedding"])) if batch.num_rows else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(head, pa.int32()), *batch.take(pa.array(row, pa.int64())).columns], ["list", *batch.schema.names])

    def seek(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [graph.value.search(query, ratio, k + 1) for query in matrix(batch["embedding"])] if batch.num_rows else []
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array([i for f in found for i in f], pa.int32()), *batch.take(pa.array(row, pa.int64())).columns], ["list", *batch.schema.names])

    posted = distinct.mapInArrow(post, f"list int, embedding {kind}, ids array<long>")
    blocks = posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    posted = posted.join(blocks, "list").select("list", F.pmod(F.xxhash64("embedding"), "blocks").cast("int").alias("block"), "embedding", "ids")
    queries = known.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").mapInArrow(seek, f"list int, query_id long, embedding {kind}")
    queries = queries.join(blocks.toDF("list", "of"), "list").select("list", F.explode(F.sequence(F.lit(0), F.col("of") - 1)).alias("block"), "query_id", "embedding")
    found = queries.groupBy("list", "block").cogroup(posted.groupBy("list", "block")).applyInArrow(lambda q, p: _nearest_on_list(q, p, k), schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
