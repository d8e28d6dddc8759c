"""Document operators against plain versions of what they compute, on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.language_model import score_documents
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.packing import pack_documents
from tripmart.llm.repeats import remove_repeats
from tripmart.llm.token_counts import count_tokens
from tripmart.llm.word_table import decode_documents, encode_documents

SCHEMA = "doc_id long, text string, n_words string"  # a column that an operator also returns
PARTS = ["a", "B", "the", " ", " ", "  ", "\n", "\t", "'s", "é", "İ", "Σ", "<|endoftext|>", "<|ENDoftext|>", "12", "²", "...", ".", ",", "▁", "🙂", "̈"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts with shared passages, edited copies and odd ones; all made up."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage = prose(70)
    out: list[str | None] = [None, "", " \n ", "one two", "one  two", "x " * 300, "x " * 200]
    out += [prose(draw.randint(1, 200)) for _ in range(40)]
    out += [f"{prose(draw.randint(0, 40))} {passage} {prose(draw.randint(0, 40))}" for _ in range(30)]
    base = prose(200).split()
    for _ in range(30):
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
        out.append(" ".join(copy))
    out += ["".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(200)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "own") for i, t in texts.items()], SCHEMA).repartition(3)


def vocabulary(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, percent=85).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_repeats_match_all_windows(docs, texts):
    first: dict[tuple[str, ...], int] = {}
    expected = {}
    for i, text in texts.items():
        words = words_of(text)
        keep = [True] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                keep[k : k + 50] = [False] * 50
        expected[i] = (len(words), keep.count(False), [w for w, k in zip(words, keep) if k])
    assert any(removed for _, removed, _ in expected.values())
    assert {r.doc_id: (r.n_words, r.n_removed, words_of(r.text)) for r in remove_repeats(docs).collect()} == expected


def test_packing_covers_every_token_once(docs, texts):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(path))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path.read_text()).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length, r.context))
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [x for _, own in sorted(pieces[i]) for x in own] == ids
    for rows in sequences.values():
        rows.sort()
        assert [offset for offset, *_ in rows] == [sum(n for _, n, _ in rows[:k]) for k in range(len(rows))]
        size = sum(n for _, n, _ in rows)
        assert size == rows[0][2] <= 1024 and size & (size - 1) == 0


def test_counts_and_ids_match_the_libraries(docs, texts):
    path = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    counted = {r.doc_id: r.n_tokens for r in count_tokens(docs, path.read_bytes()).collect()}
    assert counted == {i: len(model.encode(t or "")) for i, t in texts.items()}
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(str(path))
    decoded = decode_documents(encode_documents(docs, path.read_text()), path.read_text())
    found = {r.doc_id: (list(r.ids), r.text) for r in decoded.collect()}
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_language_model_matches_plain_counts(docs, texts):
    """Chances add up to one, and frequency scores are exact."""
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(t)] + [None] for i, t in texts.items()}
    seen = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    total, distinct = sum(seen.values()), len(seen)
    for r in score_documents(docs, docs.where("doc_id % 3 > 0")).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (near_duplicates(none), remove_repeats(none), score_documents(none, none), count_tokens(none, vocabulary("piece_bpe_32k.model").read_bytes())):
        assert result.count() == 0
    for name, run in (("byte_bpe_50k.json", pack_documents), ("word_bpe_49k.json", encode_documents)):
        assert run(none, vocabulary(name).read_text()).count() == 0


def test_null_and_repeated_ids(spark):
    text = " ".join(map(str, range(80)))
    rows = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text), (5, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.kept) for r in near_duplicates(rows).collect()) == [(0, True), (0, True), (3, True), (3, True), (5, False)]
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(rows).collect()) == [(0, 0), (0, 0), (3, 0), (3, 0), (5, 80)]
    assert score_documents(rows, rows.where(F.lit(False))).count() == 5


def test_two_million_spaces_are_packed(spark):
    path = vocabulary("byte_bpe_50k.json")
    text = "start<|endoftext|>" + " " * 2_000_000 + "end\n"
    ids = [*Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids, 0]
    rows = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path.read_text()).collect()
    assert [x for r in sorted(rows, key=lambda r: r.start) for x in np.frombuffer(r.ids, "<u4").tolist()] == ids


def test_repeats_keep_columns_of_any_name(spark):
    schema = "doc_id long, text string, starts string, id_key string, counts int"
    kept = remove_repeats(spark.createDataFrame([(1, "a b", "x", "y", 3)], schema))
    assert kept.columns == ["doc_id", "text", "starts", "id_key", "counts", "n_words", "n_removed"]
    assert tuple(kept.first()) == (1, "a b", "x", "y", 3, 2, 0)
