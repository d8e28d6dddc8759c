"""Document quality from a conditional random field over lines.

Every line is good or bad.  What speaks for either is how the line itself and
its two neighbours are written, and which label the line before has.  Only
whole documents are labelled, so training takes the lines of good documents for
good, and finds out in turns which lines of bad documents are bad and how bad
lines look.  A document's quality follows from the share of its text that lies
in bad lines, each line counted with its probability and length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.labels import labelled_sample, release_memory
from tripmart.llm.words import find_words, mix, pieces, spans

#: Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 4000


def _bytes_in(ranges: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(ranges.encode(), np.uint8))


_UPPER, _DIGIT, _MARK = (_bytes_in(x) for x in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-()?"))
_LETTER = _UPPER | _bytes_in("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) > 127)
_SYMBOL = (np.arange(256) > 32) & ~_LETTER & ~_DIGIT & ~_MARK


@dataclass
class Lines:
    """The lines with words of several texts: text i has those from ``first[i]`` up to ``first[i + 1]``."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray


def describe_lines(column: pa.Array) -> Lines:
    """Measure how each line is written: shares of kinds of bytes and words, repetition, and length."""
    words = find_words(column)
    text = words.texts()
    line = np.searchsorted(np.flatnonzero(words.data == 10), words.start)
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(line)))
    of_word = np.repeat(np.arange(len(first)), count)
    begin, end = words.start[first], words.end[first + count - 1]
    length = end - begin

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(words.data) + 1, np.int32)
        np.cumsum(kind[words.data], out=sums[1:], dtype=np.int32)
        return (sums[end] - sums[begin]) / length

    def part(some: np.ndarray) -> np.ndarray:
        return np.bincount(of_word, some, len(first)) / count

    again = np.zeros(len(line), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & ~new[1:]
    _, once = np.unique(mix(words.hash + of_word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    _, same, times = np.unique(mix(spans(words.hash, first, first + count) + text[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    features = [
        share(_UPPER),
        share(_DIGIT),
        share(_SYMBOL),
        share(_MARK),
        part(again),
        1 - np.bincount(of_word[once], minlength=len(first)) / count,
        part(_SYMBOL[words.data[words.end - 1]]),
        part(words.end - words.start == 1),
        part(words.end - words.start) / 10,
        np.log1p(count) / 5,
        times[same] > 1,
        np.isin(words.data[end - 1], [33, 46, 63]),
    ]
    return Lines(np.column_stack(features).astype(np.float64), length, np.searchsorted(text[first], np.arange(len(column) + 1)))


def with_neighbours(lines: Lines) -> np.ndarray:
    """Each line's features with those of the lines before and after, and whether there are such."""
    size = len(lines.length)
    own = np.column_stack([lines.features, np.ones(size)])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    starts, some = lines.first[:-1], np.diff(lines.first) > 0
    before[starts[some]] = 0
    after[lines.first[1:][some] - 1] = 0
    return np.hstack([own, before, after])


def marginals(bad: np.ndarray, step: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``bad`` is each line's log-odds for bad by its features and ``step`` the
    logarithmic weights of a label (row) before another (column), good first.
    Returns each line's probability to be bad, and the expected number of each
    step.
    """
    weight, own = np.exp(step), np.exp(np.clip(bad, -30, 30))
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    start, count = first[:-1][order], count[order]
    going = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), "left")  # texts with more than so many lines
    forward, backward = own.copy(), np.ones(len(own))
    for i in range(1, len(going)):
        at = start[: going[i]] + i
        odds = forward[at - 1]
        forward[at] = np.clip(own[at] * (weight[0, 1] + odds * weight[1, 1]) / (weight[0, 0] + odds * weight[1, 0]), 1e-30, 1e30)
    for i in range(len(going) - 1, 0, -1):
        at = start[: going[i]] + i
        odds = own[at] * backward[at]
        backward[at - 1] = np.clip((weight[1, 0] + odds * weight[1, 1]) / (weight[0, 0] + odds * weight[0, 1]), 1e-30, 1e30)
    later = np.ones(len(own), bool)
    later[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(later)
    pairs = np.empty((len(at), 2, 2))
    for i, left in enumerate((1, forward[at - 1])):
        for j, right in enumerate((1, own[at] * backward[at])):
            pairs[:, i, j] = left * weight[i, j] * right
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    odds = forward * backward
    return odds / (1 + odds), pairs.sum(axis=0)


@dataclass
class LineField:
    """The fitted weights, and how a text's share of bad lines turns into its quality."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    step: np.ndarray
    quality: np.ndarray
    usual: float

    def bad_share(self, lines: Lines) -> np.ndarray:
        """The share of each text's length that lies in bad lines; texts without lines have none."""
        chance, _ = marginals((with_neighbours(lines) - self.centre) / self.scale @ self.weights, self.step, lines.first)
        sums = np.concatenate([[0], np.cumsum(chance * lines.length)])
        total = np.concatenate([[0], np.cumsum(lines.length)])
        return (sums[lines.first[1:]] - sums[lines.first[:-1]]) / np.maximum(total[lines.first[1:]] - total[lines.first[:-1]], 1)

    def score(self, lines: Lines) -> np.ndarray:
        at = self.quality[0] + self.quality[1] * self.bad_share(lines)
        return np.where(np.diff(lines.first) > 0, 1 / (1 + np.exp(-at)), self.usual)


def _adam(gradient, size: int, steps: int, rate: float) -> np.ndarray:
    """Climb a function whose gradient is given."""
    at, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for i in range(1, steps + 1):
        slope = gradient(at)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at = at + rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-9)
    return at


def fit(lines: Lines, good: np.ndarray, turns: int = 3, steps: int = 80) -> LineField:
    """Fit the field to texts of which it's known whether they are good."""
    inputs = with_neighbours(lines)
    if len(inputs):
        centre, scale = inputs.mean(axis=0), inputs.std(axis=0)
    else:
        centre, scale = np.zeros(inputs.shape[1]), np.ones(inputs.shape[1])
    centre[scale < 1e-9], scale[scale < 1e-9] = 0, 1
    inputs = (inputs - centre) / scale
    text = np.repeat(np.arange(len(good)), np.diff(lines.first))
    bad_text = ~good[text]
    later = np.concatenate([[False], text[1:] == text[:-1]]) if len(text) else np.zeros(0, bool)
    label = bad_text.astype(float)
    model = LineField(centre, scale, np.zeros(inputs.shape[1]), np.zeros((2, 2)), np.array([0.0, 0.0]), float(good.mean()) if len(good) else 0.5)
    if not len(text) or good.all() or not good.any():
        return LineField(centre, scale, model.weights, model.step, np.array([10.0 if good.all() else -10.0, 0.0]) if len(good) else model.quality, model.usual)
    for _ in range(turns):
        kind = label > 0.5
        at = np.flatnonzero(later)
        seen = np.bincount(2 * kind[at - 1] + kind[at], minlength=4).astype(float)

        def gradient(x: np.ndarray) -> np.ndarray:
            chance, steps_expected = marginals(inputs @ x[4:], x[:4].reshape(2, 2), lines.first)
            return np.concatenate([seen - steps_expected.ravel(), inputs.T @ (kind - chance)]) / len(text) - 1e-4 * x

        found = _adam(gradient, 4 + inputs.shape[1], steps, 0.15)
        model.step, model.weights = found[:4].reshape(2, 2), found[4:]
        chance, _ = marginals(inputs @ model.weights, model.step, lines.first)
        worst = np.zeros(len(good))
        np.maximum.at(worst, text, chance)
        label = bad_text & ((chance > 0.5) | (chance == worst[text]))  # a bad text has one bad line at least
    share = model.bad_share(lines)
    balance = np.column_stack([np.ones(len(good)), share])
    model.quality = _adam(lambda x: balance.T @ (good - 1 / (1 + np.exp(-np.clip(balance @ x, -30, 30)))) / len(good) - 1e-4 * x, 2, 1500, 0.1)
    return model


def _learn(docs: DataFrame, labels: DataFrame) -> LineField:
    table = labelled_sample(docs, labels, "quality", TRAINING_DOCUMENTS).toArrow().combine_chunks()
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    return fit(describe_lines(texts), table["quality"].to_numpy() > 0)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the quality of every whole text of ``docs``, from 0 (bad) to 1 (good).

    ``labels`` has doc_id and quality (1 good, 0 bad); the model is fitted on
    the texts of ``TRAINING_DOCUMENTS`` of them at most, picked by a hash of
    doc_id.  Adds the column ``score`` to ``docs`` and replaces one that is
    there.  Null texts and texts without words get the share of good labels.
    Without labelled texts every score is 0.5.
    """
    model = _learn(docs, labels)
    release_memory()
    docs = docs.drop("score")
    schema = docs.select("*", F.lit(0.5).alias("score")).schema

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(describe_lines(batch["text"])))], schema.names)

    return docs.mapInArrow(score, schema)
