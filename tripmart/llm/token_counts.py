"""Token counts by byte-pair merging, without making any tokens.

A word's symbols stand in a linked list, and its adjacent pairs that can merge
in a heap.  The pair of the lowest rank merges first, the leftmost among
equals; the count is the number of initial symbols less the merges.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripmart.llm.words import pieces

#: Distinct words whose counts a worker remembers.
REMEMBERED = 1_000_000
_SEGMENT = re.compile(r" *[^ ]+| +")


class _Known(dict):
    """What a function returned for each word it was asked about."""

    def __init__(self, function: Callable[[str], int]) -> None:
        self.function = function

    def __missing__(self, word: str) -> int:
        self[word] = value = self.function(word)
        return value


class MergeCounter:
    """Counts a text's tokens under a vocabulary of scored pieces with byte fallback.

    Spaces belong to the word after them, and a text begins with one more.  No
    piece has a space after another character, so words merge on their own.
    """

    def __init__(self, model: bytes) -> None:
        vocabulary = SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(len(vocabulary)) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i))]
        self.rank = {vocabulary.id_to_piece(i).replace("▁", " "): -vocabulary.get_score(i) for i in plain}
        self.neighbours = {p[i : i + 2] for p in self.rank for i in range(len(p) - 1)}
        self.known, self.parts = _Known(self._word), _Known(self.merged)

    def merged(self, word: str) -> int:
        """The tokens of a word: its initial symbols less its merges."""
        rank, symbols = self.rank, list(word)
        count = sum(1 if c in rank else len(c.encode("utf-8", "replace")) for c in symbols)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap = [(rank[p], i, p) for i in range(len(word) - 1) if (p := word[i : i + 2]) in rank]
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if not symbols[i] or j == len(word) or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j], after[i] = pair, "", after[j]
            count -= 1
            if after[i] < len(word):
                before[after[i]] = i
                if (p := pair + symbols[after[i]]) in rank:
                    heappush(heap, (rank[p], i, p))
            if before[i] >= 0 and (p := symbols[before[i]] + pair) in rank:
                heappush(heap, (rank[p], before[i], p))
        return count

    def _word(self, word: str) -> int:
        """As ``merged``, after cutting between characters that no piece has side by side."""
        total = begin = 0
        for i in range(1, len(word) + 1):
            if i == len(word) or word[i - 1 : i + 1] not in self.neighbours:
                total, begin = total + self.parts[word[begin:i]], i
        return total

    def count(self, text: str) -> int:
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.parts.clear()
        return sum(map(self.known.__getitem__, _SEGMENT.findall(" " + text.replace("▁", " ")))) if text else 0


@lru_cache(1)
def _counter(model: bytes) -> MergeCounter:
    return MergeCounter(model)


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Count the tokens of every whole text under ``model``, the bytes of a piece vocabulary.

    ``docs`` has doc_id and text.  Returns doc_id, n_bytes (of the text in
    UTF-8) and n_tokens, a row for each row.  Null texts count as empty, which
    have no tokens; begin and end tokens aren't counted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary's size, whatever the input

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in pieces(batches):
            counts = [counter.count(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(np.array(counts, np.int64))], ["doc_id", "n_bytes", "n_tokens"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
