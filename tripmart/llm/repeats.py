"""Passages that repeat across documents, found by seed and extend.

A window is ``window`` consecutive words.  Every window is seeded by the
smallest hash among its short word runs (winnowing), so equal windows have
equal seeds, and neighbouring windows mostly share one.  The stretch of words
over which a seed stays the same is the seed's surroundings.

1. Documents meet on seed and surroundings: where an earlier document has the
   whole stretch, all of its windows repeat.  Each stretch only needs its
   first document, so nothing grows with the square of a popular passage.
2. Where different stretches share a seed, the match is extended word by word
   to both sides: their windows meet one by one.  Only the first document of
   each stretch takes part, since it stands for all others with that stretch.
3. Windows found either way join into maximal repeats.

Stretches, seeds and windows that very many documents share are dealt out over
several tasks (see ``frequent_keys``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frequent_keys import parts_of, stored
from tripmart.llm.words import find_words, pieces, spans
from tripmart.sources.workspace import checkpoint_root

#: Words in a run whose hash can seed a window.
SEED_WORDS = 8


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    low, done = values, 1
    while 2 * done <= size:
        low, done = np.minimum(low[:-done], low[done:]), 2 * done
    return np.minimum(low[: len(values) - size + 1], low[size - done :])


def seeded_stretches(docs: DataFrame, window: int) -> DataFrame:
    """For each stretch of windows with the same seed: doc_id, text_key, start, windows, seed and the words' hash."""

    def seed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch["text"], lower=False)
            count = len(words.hash) - window + 1
            if count < 1:
                continue
            at = np.arange(len(words.hash) - SEED_WORDS + 1)
            seeds = _smallest(spans(words.hash, at, at + SEED_WORDS), window - SEED_WORDS + 1)
            text = words.texts()[:count]
            inside = np.flatnonzero(np.arange(count) + window <= words.first[text + 1])
            seeds, text = seeds[inside], text[inside]
            new = np.ones(len(inside), bool)
            new[1:] = (seeds[1:] != seeds[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            start, count = inside[first], np.diff(np.append(first, len(inside)))
            text = text[first]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(text)),
                    batch["text_key"].take(pa.array(text)),
                    pa.array((start - words.first[text]).astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                    pa.array(seeds[first].view(np.int64)),
                    pa.array(spans(words.hash, start, start + count + window - 1).view(np.int64)),
                ],
                ["doc_id", "text_key", "start", "windows", "seed", "stretch"],
            )

    return docs.mapInArrow(seed, "doc_id long, text_key long, start int, windows int, seed long, stretch long")


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """The hash of every window in the listed stretches (columns starts and counts) of each text."""

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch["text"], lower=False)
            starts, counts = batch["starts"], batch["counts"].flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), starts.value_lengths().to_numpy())
            row = np.repeat(row, counts)
            at = np.repeat(starts.flatten().to_numpy() - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            begin = words.first[row] + at
            columns = [batch["doc_id"].take(pa.array(row)), batch["text_key"].take(pa.array(row)), pa.array(at.astype(np.int32)), pa.array(spans(words.hash, begin, begin + window).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "start", "window"])

    return docs.mapInArrow(extend, "doc_id long, text_key long, start int, window long")


def _spread(docs: DataFrame) -> DataFrame:
    """Deal documents out by two keys that are never null, once for all that needs their texts."""
    keyed = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    return keyed.withColumns({"id_key": F.coalesce("doc_id", F.lit(0).cast("long")), "text_key": F.xxhash64("text")}).repartition("id_key", "text_key")


def _lists(found: DataFrame) -> DataFrame:
    """The stretches (columns start and windows) of each document in a row."""
    return (
        found.groupBy(F.coalesce("doc_id", F.lit(0).cast("long")).alias("id_key"), "text_key")
        .agg(F.collect_list(F.struct("start", "windows")).alias("found"))
        .select("id_key", "text_key", F.col("found.start").alias("starts"), F.col("found.windows").alias("counts"))
    )


def repeated_windows(docs: DataFrame, spread: DataFrame, window: int = 50) -> DataFrame:
    """Stretches of windows that also start in a document with a smaller doc_id.

    ``spread`` has the same documents as ``docs``, dealt out by id_key and
    text_key.  Returns doc_id, text_key, start (a word's position) and windows,
    how many repeat from there on.
    """
    known = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("text_key"), F.col("text").cast("string")).where("doc_id is not null")
    stretches = stored(seeded_stretches(known, window), "stretches")
    first = stored(stretches.groupBy("seed", "stretch").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "first-stretches")
    seeds = first.groupBy("seed").agg(F.min("first").alias("low"), F.max("first").alias("high"), F.count("*").alias("n")).where("low <> high").select("seed", "n").checkpoint()
    marked = parts_of(seeds, ["seed"]).join(first, seeds.select("seed", F.lit(True).alias("shared")), "left").where("n > 1 or shared").drop("n")
    placed = parts_of(first, ["seed", "stretch"]).join(stretches, marked).where("first < doc_id or shared")
    placed = placed.select("doc_id", "text_key", "start", "windows", (F.col("first") < F.col("doc_id")).alias("whole")).checkpoint()
    windows = _windows(spread.select("doc_id", "id_key", "text_key", "text").join(_lists(placed.where("not whole")), ["id_key", "text_key"]), window)
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).where("first <> last").checkpoint()
    single = parts_of(earliest, ["window"]).join(windows, earliest.select("window", "first")).where("first < doc_id").select("doc_id", "text_key", "start", F.lit(1).alias("windows"))
    return placed.where("whole").drop("whole").unionByName(single)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut from each text every word in a window that also starts in a document with a smaller doc_id.

    Returns the columns of ``docs`` with the shortened ``text``, and n_words and
    n_removed in place of any that are there.  What is left keeps its own white space, and a single space
    stands for each cut.  Windows are judged on the texts as given.

    Null texts stay null and count no words; texts shorter than a window lose
    nothing.  Rows with a null doc_id come before and after no other, so they
    stay whole.  Rows that share a doc_id never repeat each other.
    """
    checkpoint_root(docs.sparkSession)
    # Columns of these names are put aside, since the steps below have their own.
    aside = {name: f"given {name}" for name in ("id_key", "text_key", "starts", "counts") if name in docs.columns}
    docs = docs.drop("n_words", "n_removed").withColumnsRenamed(aside)
    spread = _spread(docs)
    found = _lists(repeated_windows(docs, spread, window))
    schema = spread.drop("id_key", "text_key").schema.add("n_words", "long").add("n_removed", "long")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch["text"], lower=False)
            texts, removed = batch["text"].to_pylist(), np.zeros(batch.num_rows, np.int64)
            for i in np.flatnonzero(pc.and_(batch["starts"].is_valid(), batch["doc_id"].is_valid()).to_numpy(zero_copy_only=False)):
                first, last = words.first[i], words.first[i + 1]
                depth = np.zeros(last - first + 1, np.int64)
                start, count = (batch[name][i].values.to_numpy() for name in ("starts", "counts"))
                np.add.at(depth, start, 1)
                np.add.at(depth, start + count + window - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]))) + first
                texts[i] = " ".join(words.data[words.start[a] : words.end[b - 1]].tobytes().decode() for a, b in zip(edges[::2], edges[1::2]))
                removed[i] = gone.sum()
            new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(words.counts), "n_removed": pa.array(removed)}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch[n] for n in schema.names], schema.names)

    left = spread.join(found, ["id_key", "text_key"], "left").mapInArrow(cut, schema)
    return left.withColumnsRenamed({name: given for given, name in aside.items()})
