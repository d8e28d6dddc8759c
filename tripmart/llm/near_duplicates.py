"""Near-duplicate documents by SuperMinHash signatures, checked on their full shingle sets.

1. Every text becomes its set of word shingles, and the set a signature.
   Texts with equal sets form one class, which goes on as one document.
2. Classes that agree on a band of their signatures meet in a bucket.  Each
   bucket compares its members with two of them only, so the pairs grow with
   the rows however large a bucket is.  True links join into components.
3. Buckets whose members are still in several components are compared member
   by member across components, in blocks of bounded size, so that no link is
   lost to the choice of the two.

Similarity is always computed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.superminhash import bands, signatures
from tripmart.llm.words import find_words, pieces, shingles, spans
from tripmart.sources.workspace import checkpoint_root

#: Signature slots and slots in a band: sets with a similarity of 0.8 share a band with a chance of 0.99997.
SLOTS, BAND_ROWS = 80, 4
#: Members of a bucket that one task compares with one another, or with as many others.
BLOCK = 1000


def _long_lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))


def shingle_signatures(docs: DataFrame, size: int) -> DataFrame:
    """For each row: doc_id, n_shingles, set_key (equal for equal sets) and bands."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found, first = shingles(find_words(batch["text"]), size)
            signed = bands(signatures(found, first, SLOTS), BAND_ROWS)
            columns = [
                batch["doc_id"],
                pa.array(np.diff(first)),
                pa.array(spans(found, first[:-1], first[1:]).view(np.int64)),
                _long_lists(signed.ravel(), np.arange(len(signed) + 1) * signed.shape[1]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, set_key long, bands array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """For each row: doc_id and its distinct shingles' hashes."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _long_lists(*shingles(find_words(batch["text"]), size))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(gather, "doc_id long, shingles array<long>")


def _alike(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where(_alike(shared, F.size("of_a"), F.size("of_b"), percent)).select("a", "b")


def _links_across(table: pa.Table, percent: int) -> pa.Table:
    """Links between members of different components in one or two blocks of a bucket.

    One link for each pair of components is enough, so components found to be
    linked count as one from then on.
    """
    ids = table["doc_id"].to_numpy()
    _, part = np.unique(table["component"].to_numpy(), return_inverse=True)
    sets = table["shingles"].combine_chunks()
    size = np.diff(sets.offsets.to_numpy())
    values = sets.flatten().to_numpy()
    order = np.argsort(values, kind="stable")
    owner, ranked = np.repeat(np.arange(len(ids)), size)[order], values[order]
    ends = np.cumsum(size)
    largest = np.bincount(part).argmax()
    links = []
    for x in np.flatnonzero(part != largest):
        own = values[ends[x] - size[x] : ends[x]]
        low, high = np.searchsorted(ranked, own), np.searchsorted(ranked, own, "right")
        at = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
        shared = np.bincount(owner[at], minlength=len(ids))
        for y in np.flatnonzero((100 * shared >= percent * (size + size[x] - shared)) & (part != part[x])):
            if part[y] != part[x]:
                links.append((ids[x], ids[y]))
                part[part == part[y]] = part[x]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_of_the_rest(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links across components inside buckets (columns band, key, doc_id) that hold several."""
    placed = members.join(components, F.col("doc_id") == F.col("node"), "left").select("band", "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = (
        placed.groupBy("band", "key")
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
        .where("low <> high")
        .groupBy("n", "who")  # buckets with the same members are compared once
        .agg(F.min(F.struct("band", "key")).alias("bucket"))
        .select("bucket.*", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    spread = (
        placed.join(mixed, ["band", "key"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(sets, "doc_id")
        .select("band", "key", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "doc_id", "component", "shingles")
    )
    return spread.groupBy("band", "key", "one", "two").applyInArrow(lambda table: _links_across(table, percent), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a similarity of ``percent`` / 100 or more.

    ``docs`` has doc_id and text; further columns are ignored.  Returns one row
    for each row: doc_id, n_shingles, component_id (the smallest doc_id that can
    be reached over links, itself included) and kept (whether that is its own).

    A text with fewer than ``size`` words has its whole sequence as its only
    shingle.  Null texts and texts without words have none and link with
    nothing.  Rows that share a doc_id count as one document.  A row whose
    doc_id is null links with nothing, has a null component_id and is kept.
    """
    checkpoint_root(docs.sparkSession)
    signed = shingle_signatures(docs, size).checkpoint()
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    found = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    ends = found.groupBy("band", "key").agg(F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("one"), F.max_by("doc_id", F.xxhash64("doc_id", "band")).alias("two"))
    members = found.join(ends.where("one <> two"), ["band", "key"]).checkpoint()
    some = members.select("doc_id").distinct()
    sets = shingle_sets(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(some, "doc_id"), size).dropDuplicates(["doc_id"]).checkpoint()
    pairs = members.select(F.col("doc_id").alias("a"), F.explode(F.array("one", "two")).alias("b")).where("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = _confirmed(pairs, sets, percent).checkpoint()
    rest = _links_of_the_rest(members.select("band", "key", "doc_id"), connected_components(links), sets, percent)
    copies = signed.join(classes.select("set_key", F.col("doc_id").alias("b")), "set_key").select(F.col("doc_id").alias("a"), "b").where("a <> b")
    grouped = connected_components(links.unionByName(rest).unionByName(copies))
    component = F.coalesce("component", "doc_id")
    return signed.join(grouped, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
