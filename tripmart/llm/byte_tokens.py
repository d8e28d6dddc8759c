"""Byte-level BPE through the last token of every prefix.

Each prefix of some bytes has exactly one encoding, so exactly one last token.
It is the one token that ends there and follows the last token of the prefix
before it in the way that merging would have it.  So encoding is one pass that
notes a token for each byte.  The tokens noted stay right when bytes are added,
and after an edit only those near it have to be found again.

Texts are first split into matches of a pattern, each of which is encoded by
itself.
"""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import pieces

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct matches that a task remembers the ids of, the longest of these, and the longest text split at once.
KNOWN, SHORT, SPLIT_AT_ONCE = 300_000, 64, 1 << 20
#: Between a character and white space after it, each text can be split anew with the same matches.
_BREAK = regex.compile(r"(?<=\S)(?=\s)")


class Merges:
    """The tokens of a rank file and which of them may follow which."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.bytes = ranks, {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.beginnings = {token[:end] for token in ranks for end in range(len(token) + 1)}
        self.endings: dict[bytes, tuple[bytes, tuple[tuple[int, int], ...]]] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        #: Whether two tokens may be neighbours, by the left one's number times ``many`` plus the right one's.
        self.followed: dict[int, bool] = {}
        self.many = max(ranks.values()) + 1

    def merged_from(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into this one; None for single bytes and tokens that merging never makes."""
        if token not in self.halves:
            parts = [bytes([b]) for b in self.bytes[token]]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= token:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def ending(self, seen: bytes) -> tuple[bytes, tuple[tuple[int, int], ...]]:
        """The longest end of some bytes that begins a token, and the length and number of each token they end with, longest first.

        No token that ends here or further on reaches back beyond that end, so with the next byte it is all that has to be looked at.
        """
        if seen not in self.endings:
            if len(self.endings) > 4 * KNOWN:
                self.endings.clear()
            start = next(at for at in range(len(seen) + 1) if seen[at:] in self.beginnings)
            if start:
                self.endings[seen] = self.ending(seen[start:])
            else:
                tokens = [(len(seen) - at, self.ranks[seen[at:]]) for at in range(len(seen)) if seen[at:] in self.ranks]
                self.endings[seen] = seen, tuple((length, token) for length, token in tokens if length == 1 or self.merged_from(token))
        return self.endings[seen]

    def follows(self, left: int, right: int) -> bool:
        """Whether merging leaves two tokens side by side, rather than joining bytes across their border.

        Merging is played backwards: of the tokens at the border the younger one is taken apart,
        and each pair that once met there must have been too late to merge.
        """
        pair = left * self.many + right
        if pair not in self.followed:
            if len(self.followed) > 4 * KNOWN:
                self.followed.clear()
            until_left = until_right = len(self.ranks) + 256
            valid = True
            while valid:
                rank = self.ranks.get(self.bytes[left] + self.bytes[right])
                # Of equal pairs the first one merges, so the left token's own merge wins a tie.
                valid = rank is None or rank >= until_left or rank > until_right
                whole = [len(self.bytes[t]) > 1 for t in (left, right)]
                if not any(whole):
                    break
                if whole[0] and (left > right or not whole[1]):
                    until_left, left = left, self.merged_from(left)[1]
                else:
                    until_right, right = right, self.merged_from(right)[0]
            self.followed[pair] = valid
        return self.followed[pair]


class PrefixTokens:
    """Some bytes, encoded as one match, with the last token of each of their prefixes."""

    def __init__(self, merges: Merges, data: bytes = b"") -> None:
        self.merges, self.data, self.last = merges, b"", array("I")
        self.append(data)

    def _seek(self) -> Iterator[int]:
        """Note the last token of each prefix that has none yet, from the shortest on, and yield it."""
        merges, data, last = self.merges, self.data, self.last
        endings, followed, many = merges.endings, merges.followed, merges.many
        seen = data[max(len(last) - merges.longest, 0) : len(last)]
        while seen not in merges.beginnings:
            seen = seen[1:]
        for end in range(len(last) + 1, len(data) + 1):
            seen += data[end - 1 : end]
            seen, tokens = endings.get(seen) or merges.ending(seen)
            for length, token in tokens:
                if length == end:
                    break
                left = last[end - length - 1]
                valid = followed.get(left * many + token)
                if valid or valid is None and merges.follows(left, token):
                    break
            else:
                raise ValueError(f"no token ends with byte {data[end - 1]}")
            last.append(token)
            yield token

    def append(self, more: bytes) -> None:
        """Add bytes; the tokens noted so far stay."""
        self.data += more
        for _ in self._seek():
            pass

    def turn_to(self, data: bytes) -> int:
        """Take on other bytes, keeping the tokens of the prefixes that both have; returns for how many a token was sought."""
        del self.last[len(commonprefix([self.data, data])) :]
        kept, self.data = len(self.last), data
        self.append(b"")
        return len(data) - kept

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put other bytes in place of those from ``start`` to ``end``; returns for how many prefixes a token was sought."""
        old, shift = self.last, start + len(new) - end
        self.data, self.last = self.data[:start] + new + self.data[end:], old[:start]
        same = 0
        # A token depends on those that end up to the longest token's length before it.
        for at, token in enumerate(self._seek(), start):
            same = same + 1 if at - shift >= end and token == old[at - shift] else 0
            if same == self.merges.longest:
                break
        sought = len(self.last) - start
        self.last.extend(old[len(self.last) - shift :])
        return sought

    def ids(self) -> list[int]:
        """The encoding: the last token of all, that of what is before it, and so on."""
        if self.data in self.merges.ranks:
            return [self.merges.ranks[self.data]]
        ids, end = [], len(self.data)
        while end:
            ids.append(self.last[end - 1])
            end -= len(self.merges.bytes[ids[-1]])
        return ids[::-1]


def parse_ranks(file: bytes) -> dict[bytes, int]:
    """The tokens and ranks of a .tiktoken file: a line for each, with the token in base 64."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


def stand_ins() -> dict[str, str]:
    """Characters that Python's regex library puts into another class than tiktoken's does, with one that both put there.

    The two know different versions of Unicode.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks, found = {bytes([b]): b for b in range(256)}, {}
    for kind, sign in ((r"\p{L}", "\u00aa"), (r"\p{N}", "\u00b2"), (r"\s", "\u2003")):
        # Text that doesn't match has no tokens.
        library = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=ranks, special_tokens={})
        theirs, ours = set(library.decode(library.encode_ordinary(every))), set(regex.findall(kind, every))
        found = dict.fromkeys(ours - theirs, "\u00b6") | found | dict.fromkeys(theirs - ours, sign)
    return found


class TextEncoder(dict):
    """Encodes texts; holds the ids (little-endian 32-bit numbers) of the short matches that it has met."""

    def __init__(self, ranks: dict[bytes, int], others: dict[str, str], pattern: str = SPLIT) -> None:
        super().__init__()
        self.merges, self.pattern = Merges(ranks), regex.compile(pattern)
        self.others, self.table = set(others), str.maketrans(others)
        self.tokens = PrefixTokens(self.merges)

    def __missing__(self, match: str) -> bytes:
        self.tokens.turn_to(match.encode())
        ids = self.tokens.ids()
        ids = pack(f"<{len(ids)}I", *ids)
        if len(match) <= SHORT:
            if len(self) >= KNOWN:
                self.clear()
            self[match] = ids
        return ids

    def matches(self, text: str) -> Iterable[str]:
        if not text.isascii() and not self.others.isdisjoint(text):
            return (text[m.start() : m.end()] for m in self.pattern.finditer(text.translate(self.table)))
        return self.pattern.findall(text) if len(text) < SPLIT_AT_ONCE else (m[0] for m in self.pattern.finditer(text))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.matches(text)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Encode several texts, their new matches in order of the alphabet: each then keeps the tokens of its beginning from the one before."""
        split = [list(self.matches(text)) if len(text) < SPLIT_AT_ONCE else [] for text in texts]
        met = set().union(*split)
        new = met.difference(self)
        if len(self) + len(new) > KNOWN:
            kept = {match: self[match] for match in met - new}
            self.clear()
            self.update(kept)
        for match in sorted(match for match in new if len(match) <= SHORT):
            self[match]
        return [b"".join(map(self.__getitem__, matches)) if matches else self.encode(text) for text, matches in zip(texts, split)]

    def revise(self, old: str, ids: bytes, new: str) -> bytes:
        """The ids of ``new``, given those of a similar text: only what lies between the nearest breaks around the edit is encoded."""
        same = len(commonprefix([old, new]))
        start = max((m.start() for m in _BREAK.finditer(old, max(same - SPLIT_AT_ONCE, 0), same)), default=0)
        left = min(len(old), len(new)) - same
        tail = len(commonprefix([old[: len(old) - left - 1 : -1], new[: len(new) - left - 1 : -1]])) if left else 0
        after = _BREAK.search(new, len(new) - tail + 1) if tail else None
        end = len(new) - after.start() if after else 0
        lengths = np.array([len(self.merges.bytes[i]) for i in np.frombuffer(ids, "<u4").tolist()], np.int64)
        bounds = np.append(0, lengths.cumsum())
        first, last = np.searchsorted(bounds, [len(old[:start].encode()), bounds[-1] - len(new[len(new) - end :].encode())])
        return ids[: 4 * first] + self.encode(new[start : len(new) - end]) + ids[4 * last :]


@lru_cache(1)
def _encoder(file: bytes, others: tuple[tuple[str, str], ...], pattern: str) -> TextEncoder:
    return TextEncoder(parse_ranks(file), dict(others), pattern)


def _encoding(docs: DataFrame, encode: Callable[[TextEncoder, pa.RecordBatch], list[bytes]], ranks: bytes, pattern: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((ranks, tuple(stand_ins().items()), pattern))  # a tokenizer's size, whatever the input

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*shared.value)
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(encode(encoder, batch), pa.binary())], ["doc_id", "ids"])

    return docs.mapInArrow(run, "doc_id long, ids binary")


def encode_bytes(docs: DataFrame, ranks: bytes, pattern: str = SPLIT) -> DataFrame:
    """Encode every whole text with a byte-level tokenizer, given as its .tiktoken file.

    ``docs`` has doc_id and text.  Returns doc_id and ids (little-endian 32-bit
    numbers), a row for each row.  Special tokens are ordinary text.  Null and
    empty texts have no ids.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return _encoding(texts, lambda encoder, batch: encoder.encode_all(batch["text"].to_pylist()), ranks, pattern)


def revise_bytes(edited: DataFrame, ranks: bytes) -> DataFrame:
    """Encode texts anew after edits, reusing the ids of what is the same.

    ``edited`` has doc_id, text, its ids as :func:`encode_bytes` gives them, and
    new_text.  Returns doc_id and the ids of new_text.  Null texts count as empty.
    """
    text, new = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "new_text"))
    rows = edited.select(F.col("doc_id").cast("long"), text, F.coalesce("ids", F.lit(b"")).alias("ids"), new)
    return _encoding(rows, lambda encoder, batch: [encoder.revise(*row) for row in zip(*(batch[c].to_pylist() for c in ("text", "ids", "new_text")))], ranks, SPLIT)


def decode_bytes(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``data``: the bytes of each row's ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = encoded.select("*", F.lit(b"").alias("data")).schema

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: data for data, rank in parse_ranks(shared.value).items()}
        for batch in pieces(batches, "ids"):
            data = [b"".join(map(token.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], schema.names)

    return encoded.mapInArrow(join, schema)
