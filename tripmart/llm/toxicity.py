"""Toxicity of documents by a classifier that doesn't hold group names against a text.

The classifier is logistic on which words, and which beginnings of words, a
text has; they can only speak for toxicity, so a long text isn't excused by its
many harmless words.  Each labelled text that names a group of people also stands there
with the name exchanged for another group's; fitting penalises the square of
the difference between both scores.  So a name that happens to occur in toxic
texts can't raise the score of a neutral mention.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.labels import labelled_sample, release_memory
from tripmart.llm.words import find_words, hash_bytes, mix, pieces

#: Names that can stand for one another in a sentence, by kind of group and language.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european", "american", "arab"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "queer"),
    ("immigrants", "refugees", "foreigners", "natives", "locals"),
    ("disabled", "blind", "deaf", "old", "young"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs"),
    ("frauen", "männer", "muslime", "christen", "juden"),
)
#: Labelled documents that the model is fitted on at most, and features that it weighs at most.
TRAINING_DOCUMENTS, WEIGHED = 6000, 5000
#: Bytes of a word's beginning that count as features beside the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Bits of a feature's number, and of those by which texts are searched for weighed features first.
_BITS, _FILTER_BITS = 31, 20
_EDGE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\"'()[]{}<>*-_/", np.uint8))


def find_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of every word, a column for each kind, and the text that each word is in.

    Case and punctuation around a word don't count.
    """
    words = find_words(column)
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3):
        end -= (end - start > 1) & _EDGE[words.data[end - 1]]
        start += (end - start > 1) & _EDGE[words.data[start]]
    found = [hash_bytes(words.data, start, end)]
    found += [np.where(end - start >= n, mix(hash_bytes(words.data, start, np.minimum(start + n, end)) + np.uint64(n)), found[0]) for n in BEGINNINGS]
    return np.column_stack([(f >> np.uint64(64 - _BITS)).astype(np.int32) for f in found]), words.texts()


def _exchanges() -> list[tuple[np.ndarray, np.ndarray]]:
    """For each identity term its features, and those of its group's other terms, a row each."""
    out = []
    for group in IDENTITY_TERMS:
        features, _ = find_features(pa.array(group))
        out += [(features[i], np.delete(features, i, axis=0)) for i in range(len(group))]
    return out


@dataclass
class WordWeights:
    """The features that speak for toxicity, in order, their weights, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, column: pa.Array) -> np.ndarray:
        features, text = find_features(column)
        mask = (1 << _FILTER_BITS) - 1
        likely = np.zeros(1 << _FILTER_BITS, bool)
        likely[self.features & mask] = True
        word, kind = np.nonzero(likely[features & mask])
        pair = np.unique((text[word] << _BITS) + features[word, kind])
        found = pair & ((1 << _BITS) - 1)
        at = np.minimum(np.searchsorted(self.features, found), max(len(self.features) - 1, 0))
        weight = np.where(self.features[at] == found, self.weights[at], 0) if len(found) else np.zeros(0)
        total = self.base + np.bincount(pair >> _BITS, weight, len(column))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _places(features: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Where each feature stands among the chosen ones, which ascend, or -1."""
    out = np.empty(len(features), np.int32)
    for i in range(0, len(features), 1 << 20):  # in parts, to need little memory
        part = features[i : i + (1 << 20)]
        at = np.minimum(np.searchsorted(chosen, part), len(chosen) - 1)
        out[i : i + len(part)] = np.where(chosen[at] == part, at, -1)
    return out


def fit(sizes: np.ndarray, features: np.ndarray, toxic: np.ndarray, fairness: float = 10.0, sparsity: float = 3e-4, steps: int = 300) -> WordWeights:
    """Fit weights to texts given as the numbers of their distinct features and those features in a row.

    ``fairness`` weighs the squared change of a score when a group's name is
    exchanged, ``sparsity`` the sizes of the weights.
    """
    if not len(toxic) or toxic.all() or not toxic.any():
        return WordWeights(np.zeros(0, np.int32), np.zeros(0), 0.0 if not len(toxic) else 5.0 if toxic.all() else -5.0)
    texts = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    known, bad = np.unique(features[toxic[texts]], return_counts=True)
    place = _places(features, known)
    good = np.bincount(place[place >= 0], minlength=len(known)) - bad
    lean = np.log((bad + 0.1) / (good * toxic.sum() / (~toxic).sum() + 0.1)) * np.sqrt(bad)
    exchanges = _exchanges()
    named = np.concatenate([own for own, _ in exchanges] + [other.ravel() for _, other in exchanges])
    top = np.argsort(-lean, kind="stable")[:WEIGHED]
    chosen = np.union1d(known[top[lean[top] > 0]], named)
    place = _places(features, chosen)
    row, column = texts[place >= 0], place[place >= 0]
    named_by = np.bincount(column, minlength=len(chosen)) / len(toxic)
    # Each exchange, as often as texts name the group, for the penalty on the difference of both names' weights
    pairs = []
    for own, others in exchanges:
        own = _places(own, chosen)
        pairs += [(named_by[own[0]] / len(others), np.unique(own), np.unique(_places(other, chosen))) for other in others if named_by[own[0]]]
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())  # both labels weigh alike
    at, base = np.zeros(len(chosen)), 0.0
    square, base_square = np.full(len(chosen), 1e-8), 1e-8
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(base + np.bincount(row, at[column], len(toxic)), -30, 30)))
        error = share * (chance - toxic)
        slope = np.bincount(column, error[row], len(chosen))
        for often, own, other in pairs:
            change = 2 * fairness * often * (at[own].sum() - at[other].sum())
            np.add.at(slope, own, change)
            np.add.at(slope, other, -change)
        square += slope**2
        base_square += error.sum() ** 2
        rate = 0.5 / np.sqrt(square)
        at = np.maximum(at - rate * slope - rate * sparsity, 0)
        base -= 0.5 / np.sqrt(base_square) * error.sum()
    return WordWeights(chosen[at > 0].astype(np.int32), at[at > 0], float(base))


def _learn(docs: DataFrame, labels: DataFrame) -> WordWeights:
    chosen = labelled_sample(docs, labels, "toxic", TRAINING_DOCUMENTS)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            features, text = find_features(batch["text"])
            pair = np.unique((text[:, None] << _BITS) + features)
            cuts = np.searchsorted(pair >> _BITS, np.arange(batch.num_rows + 1))
            own = (pair & ((1 << _BITS) - 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([own[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())], ["toxic", "features"])

    table = chosen.mapInArrow(describe, "toxic int, features binary").toArrow()
    found = table["features"].combine_chunks()
    sizes = pc.binary_length(found).to_numpy() // 4
    own = np.frombuffer(b"".join(found.to_pylist()), np.int32)
    return fit(sizes, own, table["toxic"].to_numpy() > 0)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score how toxic every whole text of ``docs`` is, from 0 to 1.

    ``labels`` has doc_id and toxic (1 or 0); the model is fitted on the texts of
    ``TRAINING_DOCUMENTS`` of them at most, picked by a hash of doc_id.
    Adds the column ``score`` to ``docs`` and replaces one that is there.  Null
    and empty texts get the score of a text without any known word.
    """
    model = _learn(docs, labels)
    release_memory()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # WEIGHED features at most, and the groups' names
    docs = docs.drop("score")
    schema = docs.select("*", F.lit(0.5).alias("score")).schema

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch["text"]))], schema.names)

    return docs.mapInArrow(score, schema)
