"""Packing of tokenised documents into training sequences of several lengths.

Contexts come in tiers of power-of-two sizes.  A document is cut into full
windows of the longest tier; what is left of it goes to the smallest tier that
holds it.  Each tier is packed from its longest piece down, gaps are filled
from the same and the shorter tiers, and where no piece fits a gap, one is cut
to it, so sequences are full.  Sequences are then dealt to step groups of even
attention cost.

Each task packs the documents it reads, in pools of bounded size, so nothing
is shuffled.  What a pool can't fill goes on to the next one; the last rest of
a task is cut to shorter contexts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.byte_tokens import SPLIT, TextEncoder, stand_ins
from tripmart.llm.words import pieces

#: Tokens that a task packs together; sequences in a step group.
POOL_TOKENS, GROUP = 2_000_000, 64
#: White space that is too long for the tokenizer library, which fails at about twice as many characters.
LONG_SPACE = re.compile(r"\s{500000}")


def byte_vocabulary(vocabulary: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens from the JSON of a byte-level tokenizer whose ids stand in merge order.

    Such files write each byte as one printable character: a byte that is
    printable itself as that, the others as the characters from 256 on.
    """
    parsed = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    return {bytes(byte[c] for c in piece): i for piece, i in parsed["model"]["vocab"].items() if piece not in special}, special


@lru_cache(1)
def byte_encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for the JSON of a byte-level tokenizer."""
    ranks, special = byte_vocabulary(vocabulary)
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(1)
def _patient_encoder(vocabulary: str) -> tuple[TextEncoder, dict[str, int]]:
    ranks, special = byte_vocabulary(vocabulary)
    return TextEncoder(ranks, stand_ins()), special


def encode_text(text: str, vocabulary: str) -> bytes:
    """The ids of a text (little-endian 32-bit numbers), special tokens included."""
    if len(text) < 500_000 or not LONG_SPACE.search(text):
        return byte_encoding(vocabulary).encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
    encoder, special = _patient_encoder(vocabulary)
    parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text) if special else [text]
    return b"".join(np.array([special[part]], "<u4").tobytes() if part in special else encoder.encode(part) for part in parts)


class Shelves:
    """Pieces of documents (document, start, length) by length."""

    def __init__(self, longest: int) -> None:
        self.by_length: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]
        self.lengths = 0  # bit n is set if there is a piece of length n

    def put(self, document: int, start: int, length: int) -> None:
        self.by_length[length].append((document, start))
        self.lengths |= 1 << length

    def longest(self, most: int) -> int:
        """The greatest length up to ``most`` of any piece, or 0."""
        return max((self.lengths & ((1 << (most + 1)) - 1)).bit_length() - 1, 0)

    def take(self, length: int) -> tuple[int, int, int]:
        document, start = self.by_length[length].pop()
        if not self.by_length[length]:
            self.lengths ^= 1 << length
        return document, start, length


def fill_windows(shelves: Shelves, tiers: list[int]) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Pack all pieces into full windows of the tiers' sizes; also returns the pieces that don't fill one.

    ``tiers`` descend; a window has the size of the smallest tier that holds its longest piece.
    """
    windows = []
    for size, shorter in zip(tiers, [*tiers[1:], 0]):
        while (length := shelves.longest(size)) > shorter:
            window, gap = [shelves.take(length)], size - length
            while gap and shelves.lengths:
                if fits := shelves.longest(gap):
                    window.append(shelves.take(fits))
                    gap -= fits
                else:
                    document, start, length = shelves.take(shelves.longest(size))
                    window.append((document, start, gap))
                    shelves.put(document, start + gap, length - gap)
                    gap = 0
            if gap:
                return windows, window
            windows.append(window)
    return windows, []


def _powers(rest: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut pieces that fill no window into windows whose sizes are powers of two."""
    windows, left = [], sum(length for *_, length in rest)
    while left:
        size = gap = 1 << (left.bit_length() - 1)
        window = []
        while gap:
            document, start, length = rest.pop(0)
            window.append((document, start, min(length, gap)))
            if length > gap:
                rest.insert(0, (document, start + gap, length - gap))
            gap -= min(length, gap)
        windows.append(window)
        left -= size
    return windows


def _groups(windows: list[list[tuple[int, int, int]]]) -> np.ndarray:
    """Deal windows to groups, dearest first and there and back, so that attention costs even out."""
    cost = np.array([sum(length * length for *_, length in w) for w in windows])
    groups = -(-len(windows) // GROUP)
    turn = np.arange(len(windows)) % (2 * groups)
    dealt = np.empty(len(windows), np.int64)
    dealt[np.argsort(-cost, kind="stable")] = np.minimum(turn, 2 * groups - 1 - turn)
    return dealt


def pack_documents(docs: DataFrame, vocabulary: str, longest: int = 1024, shortest: int = 128, end_id: int = 0) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``longest`` tokens or a shorter power of two.

    ``docs`` has doc_id and text; ``vocabulary`` is the JSON of a byte-level
    tokenizer; ``end_id`` follows every document.  Returns a row for each piece
    of a document: doc_id, start and length in its tokens, doc_tokens,
    sequence_id, offset in that sequence, context (the sequence's length),
    step_group, and ids (little-endian 32-bit numbers).

    Null and empty texts consist of the end id alone.  Each row is packed, also
    where rows repeat or doc_id is null.  ``longest`` and ``shortest`` are
    powers of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a tokenizer's size, whatever the input
    tiers = [longest >> i for i in range((longest // shortest).bit_length())]
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, context int, step_group long, ids binary"
    names = [part.split()[0] for part in schema.split(", ")]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending = np.array([end_id], "<u4").tobytes()
        base = TaskContext.get().partitionId() << 33
        sequences = steps = 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        rest: list[tuple[int, int, int]] = []

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal sequences, steps, ids, doc_ids, rest
            shelves = Shelves(longest)
            windows = []
            begun = {d for d, *_ in rest}
            for document, start, length in rest:
                shelves.put(document, start, length)
            for document in range(len(begun), len(ids)):
                tokens = len(ids[document]) // 4
                full = tokens - tokens % longest
                windows += [[(document, start, longest)] for start in range(0, full, longest)]
                if tokens > full:
                    shelves.put(document, full, tokens - full)
            more, rest = fill_windows(shelves, tiers)
            windows += more
            if last:
                windows, rest = windows + _powers(rest), []
            columns: list[list] = [[] for _ in names]
            for number, (window, step) in enumerate(zip(windows, _groups(windows) if windows else ())):
                offset, size = 0, sum(length for *_, length in window)
                for document, start, length in window:
                    own = ids[document]
                    row = (doc_ids[document], start, length, len(own) // 4, base + sequences + number, offset, size, base + steps + int(step), own[4 * start : 4 * (start + length)])
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += length
            sequences, steps = sequences + len(windows), steps + -(-len(windows) // GROUP)
            kept = {d: i for i, d in enumerate(dict.fromkeys(d for d, *_ in rest))}
            ids, doc_ids = [ids[d] for d in kept], [doc_ids[d] for d in kept]
            rest = [(kept[d], start, length) for d, start, length in rest]
            types = {"context": pa.int32(), "ids": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.int64())) for n, c in zip(names, columns)], names)

        waiting = 0
        for batch in pieces(batches):
            new = [encode_text(text or "", shared.value) + ending for text in batch["text"].to_pylist()]
            ids, doc_ids = ids + new, doc_ids + batch["doc_id"].to_pylist()
            waiting += sum(map(len, new)) // 4
            if waiting >= POOL_TOKENS:
                yield packed(last=False)
                waiting = 0
        yield packed(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, schema)
