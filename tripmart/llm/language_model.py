"""An interpolated modified Kneser-Ney model of word pairs.

Counting takes two passes over the training texts, both with Spark:

1. Each task counts its distinct word pairs.  The counts meet in shards by the
   pair's hash and are stored as sorted arrays.
2. Each task looks its pairs' counts up and adds up, for every word, how often
   it occurs and how many different words stand before and after it: a pair
   seen c times adds 1 / c at each occurrence, which makes 1 in all.  So no
   word's neighbours are ever gathered, however frequent it is.

Workers map the arrays into memory from the shared folder and search them, so
a model can be larger than any worker's memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import find_words, mix, pieces
from tripmart.sources.workspace import new_workspace

#: Stand for the start and the end of a text.
BEGIN, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Word pairs, and words, that a task counts together before it sends them on.
PAIRS_AT_ONCE, WORDS_AT_ONCE = 4_000_000, 400_000
PAIR = np.dtype([("key", "<u8"), ("count", "<u4")])
#: How often a word occurs, how many words stand before it, and how many follow it once, twice, or more often.
WORD = np.dtype([("key", "<u8"), ("count", "<f8"), ("before", "<f8"), ("once", "<f8"), ("twice", "<f8"), ("more", "<f8")])


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words and its end, the token before each, and where the texts begin."""
    words = find_words(column)
    first = words.first + np.arange(len(words.first))
    token = np.full(first[-1], END)
    token[np.arange(len(words.hash)) + words.texts()] = words.hash
    before = np.concatenate([[BEGIN], token[:-1]])
    before[first[:-1]] = BEGIN
    return token, before, first


def _pair(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9FB21C651E98DF25) + token)


def _summed(rows: list[np.ndarray]) -> np.ndarray:
    """Rows with one for each key, in order of the keys, and all other fields summed."""
    rows = np.concatenate(rows)
    order = np.argsort(rows["key"], kind="stable")
    key = rows["key"][order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
    out = np.empty(len(first), rows.dtype)
    out["key"] = key[first]
    for name in rows.dtype.names[1:]:
        out[name] = np.add.reduceat(rows[name][order], first) if len(first) else 0
    return out


def _by_shard(rows: np.ndarray, shards: int) -> pa.RecordBatch:
    """Rows in order of their keys, cut by the shard that the keys belong to."""
    cuts = np.searchsorted(_shard(rows["key"], shards), np.arange(shards + 1))
    return pa.RecordBatch.from_arrays([pa.array(np.arange(shards)), pa.array([rows[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())], ["shard", "rows"])


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


@dataclass(frozen=True)
class SortedTable:
    """Sorted arrays of one record type in a shared folder, a file for each range of keys."""

    folder: str
    name: str
    shards: int

    def path(self, shard: int) -> str:
        return f"{self.folder}/{self.name}-{shard:05d}.npy"

    def write(self, parts: DataFrame, dtype: np.dtype, counted: str) -> np.ndarray:
        """Store the sums of all parts (columns shard and rows).

        Returns the rows in all, the sum of the field ``counted``, and how many rows have 1, 2, 3 and 4 there.
        """

        def store(table: pa.Table) -> pa.Table:
            rows = _summed([np.frombuffer(part, dtype) for part in table["rows"].to_pylist()])
            for name in rows.dtype.names[1:]:
                rows[name] = np.rint(rows[name])
            path = self.path(table["shard"][0].as_py())
            own = f"{path}.{os.urandom(8).hex()}"  # a repeated task writes the same again, and the last one stays
            with open(own, "wb") as file:
                np.save(file, rows)
            os.replace(own, path)
            numbers = [len(rows), rows[counted].sum(), *((rows[counted] == n).sum() for n in (1, 2, 3, 4))]
            return pa.table({f"n{i}": [float(n)] for i, n in enumerate(numbers)})

        stored = parts.groupBy("shard").applyInArrow(store, ", ".join(f"n{i} double" for i in range(6)))
        numbers = stored.agg(*(F.sum(c) for c in stored.columns)).first()
        if numbers[0] is None:  # there wasn't any part
            for shard in range(self.shards):
                np.save(self.path(shard), np.zeros(0, dtype))
        return np.array([x or 0 for x in numbers])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or zeros; keys are sorted."""
        cuts = np.searchsorted(_shard(keys, self.shards), np.arange(self.shards + 1))
        found = []
        for shard in np.flatnonzero(np.diff(cuts)):
            rows, wanted = _mapped(self.path(shard)), keys[cuts[shard] : cuts[shard + 1]]
            if not len(rows):
                found.append(np.zeros(len(wanted), rows.dtype))
                continue
            at = np.minimum(np.searchsorted(rows["key"], wanted), len(rows) - 1)
            row = rows[at]
            row[row["key"] != wanted] = np.zeros(1, rows.dtype)
            found.append(row)
        return np.concatenate(found)

    def remove(self) -> None:
        for shard in range(self.shards):
            if os.path.exists(self.path(shard)):
                os.remove(self.path(shard))


@lru_cache(4096)
def _mapped(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, given how many things were seen 1, 2, 3 and 4 times.

    Where too few were seen to tell, half a count, one and one and a half.
    """
    if not counts.all():
        return np.array([0, 0.5, 1, 1.5])
    ratio = counts[0] / (counts[0] + 2 * counts[1])
    return np.array([0, *(np.clip(n - (n + 1) * ratio * counts[n] / counts[n - 1], 0, n) for n in (1, 2, 3))])


def _pairs_of(texts: DataFrame, shards: int) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in pieces(batches):
            token, before, _ = _tokens(batch["text"])
            key, n = np.unique(_pair(before, token), return_counts=True)
            rows = np.empty(len(key), PAIR)
            rows["key"], rows["count"] = key, n
            waiting, size = [*waiting, rows], size + len(rows)
            if size > PAIRS_AT_ONCE:
                yield _by_shard(_summed(waiting), shards)
                waiting, size = [], 0
        if waiting:
            yield _by_shard(_summed(waiting), shards)

    return texts.mapInArrow(count, "shard long, rows binary")


def _words_of(texts: DataFrame, pairs: SortedTable) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in pieces(batches):
            token, before, _ = _tokens(batch["text"])
            key, at = np.unique(_pair(before, token), return_inverse=True)
            seen = pairs.find(key)["count"][at]
            word, at = np.unique(np.concatenate([token, before]), return_inverse=True)
            at, left = at[: len(token)], at[len(token) :]
            rows = np.empty(len(word), WORD)
            rows["key"] = word
            rows["count"] = np.bincount(at, minlength=len(word)) + (word == BEGIN) * batch.num_rows
            rows["before"] = np.bincount(at, 1 / seen, len(word))
            for name, some in (("once", seen == 1), ("twice", seen == 2), ("more", seen > 2)):
                rows[name] = np.bincount(left, some / seen, len(word))
            waiting, size = [*waiting, rows], size + len(rows)
            if size > WORDS_AT_ONCE:
                waiting = [_summed(waiting)]
                size = len(waiting[0])
                if size > WORDS_AT_ONCE:
                    yield _by_shard(waiting[0], pairs.shards)
                    waiting, size = [], 0
        if waiting:
            yield _by_shard(_summed(waiting), pairs.shards)

    return texts.mapInArrow(count, "shard long, rows binary")


@dataclass(frozen=True)
class LanguageModel:
    """Counts in shared files, and the few numbers that hold for all words."""

    pairs: SortedTable
    words: SortedTable
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    tokens: int  # in the training texts
    distinct: int  # among those
    kinds: float  # of word pairs
    spread: float  # of the words' share that goes to all words alike

    def score(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """For each text: its tokens, those seen in training, and its log10 probability by frequency alone and by the model."""
        token, before, first = _tokens(column)
        word, at = np.unique(np.concatenate([token, before]), return_inverse=True)
        known = self.words.find(word)
        even = 1 / (self.distinct + 1)
        share = known["before"] - self.word_discounts[np.minimum(known["before"], 3).astype(int)] + self.spread * even
        share = share / self.kinds if self.kinds else np.full(len(word), even)
        at, left = at[: len(token)], at[len(token) :]
        key, pair = np.unique(_pair(before, token), return_inverse=True)
        seen = self.pairs.find(key)["count"][pair].astype(float)
        followed = known["count"][left]
        _, once, twice, more = self.pair_discounts
        backing = (once * known["once"] + twice * known["twice"] + more * known["more"])[left]
        seen -= self.pair_discounts[np.minimum(seen, 3).astype(int)]
        chance = np.where(followed > 0, (seen + backing * share[at]) / np.maximum(followed, 1), share[at])
        count = known["count"][at]
        plain = np.log10((count + 1) / (self.tokens + self.distinct + 1))
        return np.diff(first), np.add.reduceat(count > 0, first[:-1], dtype=np.int64), np.add.reduceat(plain, first[:-1]), np.add.reduceat(np.log10(chance), first[:-1])


def _shared_folder(docs: DataFrame) -> str:
    """A new folder that the driver and all workers can open as files."""
    folder = new_workspace(docs.sparkSession, "language-model")
    if ":" in folder.split("/")[0]:
        scheme, folder = folder.split(":", 1)
        if scheme != "file":
            raise ValueError(f"workers map the model's files into memory, so spark.checkpoint.dir has to be a mounted folder, not {scheme}:")
    folder = "/" + folder.lstrip("/")
    os.makedirs(folder)
    return folder


def train(texts: DataFrame, folder: str) -> LanguageModel:
    """Count the column ``text`` of all rows into a model whose files go to ``folder``."""
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs, words = SortedTable(folder, "pairs", shards), SortedTable(folder, "words", shards)
    _, tokens, *repeats = pairs.write(_pairs_of(texts, shards), PAIR, "count")
    distinct, kinds, *spread = words.write(_words_of(texts, pairs), WORD, "before")
    off = discounts(np.array(spread))
    begin = 1 if tokens else 0  # stands before words only
    distinct -= begin
    one, two = spread[:2]
    return LanguageModel(pairs, words, discounts(np.array(repeats)), off, int(tokens), int(distinct), kinds, off[1] * one + off[2] * two + off[3] * (distinct - one - two))


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` with a model of all texts of ``training``.

    Both have doc_id and text.  Words ignore the case of A-Z, and each text ends
    with one more token.  Returns doc_id, n_tokens, n_known (those seen in
    training), train_tokens, base_score (log10 probability by add-one
    frequencies) and score (by the model), a row for each row.

    Null and empty texts consist of the end alone.  Without any training text
    all words are equally likely.
    """
    folder = _shared_folder(docs)
    texts = training.select(F.col("text").cast("string"))
    model = train(texts, folder)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            tokens, known, plain, scores = model.score(batch["text"])
            columns = [batch["doc_id"], pa.array(tokens), pa.array(known), pa.array(np.full(len(tokens), model.tokens)), pa.array(plain), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = rows.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double").checkpoint()
    model.pairs.remove()
    model.words.remove()
    os.rmdir(folder)
    return scored
