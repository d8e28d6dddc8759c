"""Encoding through a table of distinct words, and decoding through the pieces of ids.

1. Texts are split into words.  Each block of texts lists its distinct words
   once and keeps its texts as positions in that list.
2. The words of all blocks meet in parts by their hash, where each distinct word
   is encoded once.
3. The ids go back to their blocks and are put together by position.

So what is shuffled is a word for each block that has it, not for each time it
occurs, and frequent words weigh no more than others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.words import find_words, pieces

#: Bytes of text in a block.
BLOCK_BYTES = 6 << 20
#: Texts decoded at once.
_ROWS = 500


@lru_cache(1)
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


def _plain(word: str) -> str:
    """Lower case, but for special tokens and for sigmas, whose lower case depends on their neighbours."""
    return word if "<|" in word or "Σ" in word else word.lower()


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compress numbers, their high bytes apart from their low ones."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _expand(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _index_words(texts: pa.Array, parts: int) -> tuple[list[str], np.ndarray, list[bytes]]:
    """The distinct words of a block, frequent ones first, their parts, and each text as positions among them.

    Upper and lower case count as one word, except in words that may hold a special token.
    """
    words = find_words(texts, apart=b".,")
    special = np.flatnonzero((words.data[:-1] == ord("<")) & (words.data[1:] == ord("|")))
    for i in np.unique(np.searchsorted(words.start, special, "right") - 1):
        words.hash[i] = xxhash.xxh3_64_intdigest(words.data[words.start[i] : words.end[i]].tobytes())
    found, first, at, count = np.unique(words.hash, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order), dtype="<u4")
    at, data, first = rank[at], words.data.tobytes(), first[order]
    coded = [_squeeze(at[i:j]) for i, j in zip(words.first[:-1], words.first[1:])]
    distinct = [_plain(data[i:j].decode()) for i, j in zip(words.start[first].tolist(), words.end[first].tolist())]
    return distinct, (found[order] % np.uint64(parts)).astype("<u4"), coded


def _blocks(docs: DataFrame, parts: int) -> DataFrame:
    """For each block: a row for each text, one for each part's words, and one (part -1) with all words' parts."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in enumerate(pieces(batches, most=BLOCK_BYTES), TaskContext.get().partitionId() << 33):
            words, part, coded = _index_words(batch["text"], parts)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            lists = [zstandard.compress("\n".join([words[k] for k in order[i:j].tolist()]).encode(), 3) for i, j in zip(cuts[:-1], cuts[1:])]
            rows = len(coded) + 1 + parts
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(rows, block)),
                    pa.array([None] * len(coded) + [*range(-1, parts)], pa.int32()),
                    pa.array(batch["doc_id"].to_pylist() + [None] * (parts + 1), pa.int64()),
                    pa.array([*coded, _squeeze(part), *lists], pa.binary()),
                ],
                ["block", "part", "doc_id", "data"],
            )

    return docs.mapInArrow(index, "block long, part int, doc_id long, data binary")


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text with a word-based tokenizer, given as its JSON.

    ``docs`` has doc_id and text.  Returns doc_id and ids (array<int>), a row
    for each row; begin and end tokens aren't added.  Null, empty and blank
    texts have no ids.  The tokenizer has to drop white space and ignore case.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a tokenizer's size, whatever the input
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All blocks' words of a part arrive in the same task, which remembers their ids."""
        tokenizer, known = _tokenizer(shared.value), {}
        for batch in batches:
            out = []
            for data in batch["data"].to_pylist():
                words = zstandard.decompress(data).decode().split("\n")
                words = words if words != [""] else []
                new = [word for word in dict.fromkeys(words) if word not in known]
                known.update((word, np.array(e.ids, "<u4")) for word, e in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)))
                ids = [known[word] for word in words]
                out.append(_squeeze(np.concatenate([np.array([len(ids), *map(len, ids)], "<u4"), *ids])))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["part"], pa.array(out, pa.binary())], ["block", "part", "data"])

    def assemble(texts: pa.Table, encoded: pa.Table) -> pa.Table:
        encoded, is_text = encoded.sort_by("part"), pc.is_null(texts["part"])
        (parts_of_words,) = texts.filter(pc.invert(is_text))["data"].to_pylist()
        order = np.argsort(_expand(parts_of_words, "<u4"), kind="stable")
        lists = [_expand(data, "<u4") for data in encoded["data"].to_pylist()]
        in_order = np.concatenate([own[1 : own[0] + 1] for own in lists]).astype(np.int64)
        flat = np.concatenate([own[own[0] + 1 :] for own in lists]).astype(np.int32)
        size, begin = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        size[order], begin[order] = in_order, np.cumsum(in_order) - in_order
        texts, out = texts.filter(is_text), [flat[:0]]
        for data in texts["data"].to_pylist():
            at = _expand(data, "<u4")
            own = size[at]
            out.append(flat[np.repeat(begin[at] - np.cumsum(own) + own, own) + np.arange(own.sum())])
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum([*map(len, out)]).astype(np.int32)), pa.array(np.concatenate(out)))
        return pa.table({"doc_id": texts["doc_id"], "ids": ids})

    blocks = _blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), parts)
    encoded = blocks.where("part >= 0").select("block", "part", "data").repartition("part").mapInArrow(encode, "block long, part int, data binary")
    texts = blocks.where("part is null or part = -1")
    return texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(assemble, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``: the pieces of each row's ids, joined by one space as tokenizers without a decoder do."""
    tokenizer = Tokenizer.from_str(vocabulary)
    table = encoded.sparkSession.sparkContext.broadcast([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])
    schema = encoded.select("*", F.lit("").alias("text")).schema

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = np.array(table.value, object)
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                ids, ends = batch["ids"].flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy())
                texts = [" ".join(piece[ids[i:j]]) for i, j in zip([0, *ends[:-1]], ends)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.mapInArrow(join, schema)
