"""Fill-in-the-middle documents, put together by a secondary sort.

A document is cut into units (a word with the white space before it), and its
units into a prefix, a middle and a suffix.  Their new order is not made in
memory: pieces of so many units are keyed by document and place in the output,
and Spark deals them out by document and sorts them by place.  Tasks then read
each document as a stream, so a long one needs no more memory than a short one.
Another sort within the same partitions brings the pieces back to the order of
the original text.

Tables of pieces have a row for each document's head (place 0), which holds
what is known of it, and one for each piece, from place 1 on.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import PIECE_BYTES, pieces, text_bytes

#: Marks before the parts of an output, in the parts' original order.
PREFIX, MIDDLE, SUFFIX = MARKS = "<P>", "<M>", "<S>"
#: Order of the parts in an output, by its form.
FORMS = {"spm": (SUFFIX, PREFIX, MIDDLE), "psm": (PREFIX, SUFFIX, MIDDLE)}
_MARK = re.compile("|".join(MARKS))
#: Units in a piece.
UNITS = 2048

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_HEAD = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
_PIECES = f"document long, place long, {_HEAD}, output_sha256 string, piece string"
_NO_HEAD = (None,) * 6


def _batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Gather rows, whose last value is a text, into record batches of bounded size."""
    names, kinds = zip(*(part.split() for part in schema.split(", ")))
    types, held, size = [pa.string() if kind == "string" else pa.int64() for kind in kinds], [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    for row in rows:
        held.append(row)
        size += 100 + len(row[-1] or "")
        if size > PIECE_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Each document of sorted pieces: its head, and its other rows as a stream."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, own in groupby(rows, itemgetter(0)):
        yield next(own), own


def _unit_ends(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where texts begin and units end in a column's bytes, and the first unit of each text."""
    data, at = text_bytes(column)
    last = ~_SPACE[data]
    last[:-1] &= _SPACE[data[1:]]
    last[at[1:][at[1:] > at[:-1]] - 1] = True
    ends = np.flatnonzero(last) + 1
    return at, ends, np.searchsorted(ends, at, "right")


def cut_documents(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Cut documents into the pieces of their fill-in-the-middle output, in no order.

    ``docs`` has doc_id and text.  Of all documents, ``rate`` percent are
    changed, and of these ``suffix_first`` percent begin with their suffix;
    ``seed`` and doc_id alone decide on it and on where a text is cut.  Empty
    texts and those that contain a mark stay plain.  A null text counts as
    empty, a null doc_id as no digits.  Each row is a document of its own.
    """

    def rows(batch: pa.RecordBatch, document: int) -> Iterator[tuple]:
        at, ends, first = _unit_ends(batch["text"])
        for i, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())):
            text, edges = (text or "").encode(), [0, *(ends[first[i] : first[i + 1]] - at[i]).tolist()]
            n = len(edges) - 1
            one, two, changed, kind = struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])
            low, high = sorted((one % (n + 1), two % (n + 1)))
            form = "spm" if kind % 100 < suffix_first else "psm"
            if not n or changed % 100 >= rate or _MARK.search(text.decode()):
                form = "plain"
            units, place, chars = {PREFIX: (0, low), MIDDLE: (low, high), SUFFIX: (high, n), "": (0, n)}, 0, {}
            for mark in FORMS.get(form, ("",)):
                start, stop = units[mark]
                chars[mark] = 0
                for k in range(start, max(stop, start + 1), UNITS):
                    piece = text[edges[k] : edges[min(k + UNITS, stop)]].decode()
                    chars[mark] += len(piece)
                    place += 1
                    yield document + i, place, *_NO_HEAD, piece if k > start else mark + piece
            yield document + i, 0, doc_id, n, form, chars.get(PREFIX), chars.get(MIDDLE), None, None

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        document = TaskContext.get().partitionId() << 33
        for batch in pieces(batches):
            yield from _batches(rows(batch, document), _PIECES)
            document += batch.num_rows

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


def in_output_order(cut: DataFrame) -> DataFrame:
    """Bring each document's pieces together, in the order of its output."""
    return cut.repartition("document").sortWithinPartitions("document", "place")


def restore_documents(output: DataFrame) -> DataFrame:
    """Bring the pieces of outputs back to the order of the original texts, without their marks.

    Only an output's form and text are looked at.  The heads get
    ``output_sha256``, the digest of the whole output.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for head, own in _documents(batches):
            digest, part = hashlib.sha256(), 0
            for document, place, *_, piece in own:
                digest.update(piece.encode())
                if head[4] != "plain" and piece.startswith(MARKS):
                    part, piece = MARKS.index(piece[:3]), piece[3:]
                yield document, (part << 40) + place, *_NO_HEAD, piece
            yield *head[:7], digest.hexdigest(), None

    # Documents are together already, so a sort in each partition is enough.
    return output.mapInArrow(lambda batches: _batches(rows(batches), _PIECES), _PIECES).sortWithinPartitions("document", "place")


def digest_documents(ordered: DataFrame) -> DataFrame:
    """The head of each document of ordered pieces, with ``sha256``, the digest of its whole text."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for head, own in _documents(batches):
            digest = hashlib.sha256()
            for *_, piece in own:
                digest.update(piece.encode())
            yield *head[2:8], digest.hexdigest()

    schema = f"{_HEAD}, output_sha256 string, sha256 string"
    return ordered.mapInArrow(lambda batches: _batches(rows(batches), schema), schema)


def whole_texts(ordered: DataFrame) -> DataFrame:
    """The head of each document of ordered pieces, with its whole ``text``; a task holds one text at a time."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for head, own in _documents(batches):
            yield *head[2:7], "".join(piece for *_, piece in own)

    schema = f"{_HEAD}, text string"
    return ordered.mapInArrow(lambda batches: _batches(rows(batches), schema), schema)
