"""Byte-level encoding against the tokenizer's own library, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tripmart.llm import byte_tokens as bt
from tripmart.llm.queries import byte_encoded_documents

SCHEMA = "doc_id long, text string, ids string"  # a column that the operator also returns
PARTS = ["the", "The", " a", "don't", "'re", "'", "r", "12", " ", "  ", "\n", "\t ", "é", "日本", "🙂", "՘", "࢏", "\x1c", "\x85", "　", "<|endoftext|>", "...", "aaaa"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=bt.SPLIT, mergeable_ranks=bt.parse_ranks(ranks), special_tokens={})


@pytest.fixture(scope="module")
def encoder(ranks) -> bt.TextEncoder:
    return bt.TextEncoder(bt.parse_ranks(ranks), bt.stand_ins())


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(4)
    return [None, "", " ", "ab" * 5000, " " * 5000 + "x", *("".join(draw.choices(PARTS, k=draw.randint(1, 40))) for _ in range(400))]


def test_a_folder_matches_the_library(spark, texts, library, tmp_path):
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[9]], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for i, text, _ in [*rows, rows[9]]:
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), (text or "").encode())]
        expected.append((i, len(ids), *digests))
    assert sorted(map(tuple, byte_encoded_documents(spark, str(tmp_path)).collect())) == sorted(expected)


def test_every_character_is_split_as_in_the_library(encoder, library):
    """A word, a number and a sign before each character that the two libraries class apart."""
    for other in encoder.others:
        text = f"a{other}1{other}!{other} {other}\n"
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_prefixes_are_encoded_as_if_alone(encoder, library):
    data = ("unbelievable" + "ha" * 40).encode()
    whole = bt.PrefixTokens(encoder.merges, data)
    for end in range(1, len(data) + 1):
        assert whole.last[end - 1] == library.encode_ordinary(data[:end].decode())[-1]


def test_appends_and_edits_match_a_new_start(encoder):
    draw, merges = random.Random(8), encoder.merges
    grown = bt.PrefixTokens(merges)
    for _ in range(40):
        grown.append("".join(draw.choices("the quick\n", k=draw.randint(0, 90))).encode())
    assert grown.last == bt.PrefixTokens(merges, grown.data).last
    sought = []
    for _ in range(200):
        start = draw.randint(0, len(grown.data))
        end = min(start + draw.randint(0, 5), len(grown.data))
        sought.append(grown.replace(start, end, "".join(draw.choices("thequick ", k=draw.randint(0, 5))).encode()))
        assert grown.last == bt.PrefixTokens(merges, grown.data).last
    assert max(sought) < len(grown.data) / 4  # the rest was kept


def test_matches_in_order_seek_tokens_only_after_a_shared_beginning(encoder, library):
    tokens = bt.PrefixTokens(encoder.merges)
    sought = []
    for word in ("unbelievable", "unbelievably", "unbelieving", "unbelieving", "un"):
        sought.append(tokens.turn_to(word.encode()))
        assert tokens.ids() == library.encode_ordinary(word)
    assert sought == [12, 1, 3, 0, 0]


def test_texts_encoded_together_match_the_library(ranks, texts, library, monkeypatch):
    """Also when there are more matches than are remembered."""
    monkeypatch.setattr(bt, "KNOWN", 30)
    encoder, own = bt.TextEncoder(bt.parse_ranks(ranks), bt.stand_ins()), [text or "" for text in texts]
    for start in range(0, len(own), 9):
        ids = encoder.encode_all(own[start : start + 9])
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode_ordinary(t) for t in own[start : start + 9]]


def test_revised_texts_match_a_new_encoding(spark, texts, ranks):
    draw, rows = random.Random(2), []
    for i, text in enumerate(texts):
        new = text or ""
        for _ in range(draw.randint(0, 2)):
            at = draw.randint(0, len(new))
            new = new[:at] + "".join(draw.choices(PARTS, k=draw.randint(0, 2))) + new[at + draw.randint(0, 3) :]
        rows.append((i, text, new if i % 9 else None))
    edited = spark.createDataFrame(rows, "doc_id long, text string, new_text string")
    revised = bt.revise_bytes(edited.join(bt.encode_bytes(edited, ranks), "doc_id"), ranks)
    whole = bt.encode_bytes(edited.select("doc_id", F.col("new_text").alias("text")), ranks)
    assert sorted(map(tuple, revised.collect())) == sorted(map(tuple, whole.collect()))


def test_empty_table(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bt.decode_bytes(bt.encode_bytes(none, ranks), ranks).count() == 0
