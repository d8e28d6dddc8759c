"""The registered runs and the pipeline over a small folder of made-up documents, labels and vectors."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(spark):
    """Clean documents, junk, insults, a group of copies, a shared passage and odd texts; all made up."""
    from tripmart.sources.workspace import new_workspace

    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(600)]
    prose = lambda n: "\n".join(" ".join(draw.choices(words, k=12)).capitalize() + "." for _ in range(n))
    passage = " ".join(draw.choices(words, k=70))
    texts, kinds = [], []
    for i in range(400):
        kind = ("clean", "clean", "junk", "toxic")[i % 4]
        text = prose(draw.randint(3, 8))
        if kind == "junk":
            text = "\n".join("!!! $$ 0 0 0 CLICK >>> 99 | " + draw.choice(words).upper() for _ in range(8))
        elif kind == "toxic":
            text += "\nYou are a worthless stupid idiot and I hate you."
        texts.append(text)
        kinds.append(kind)
    for base in (0, 4):
        for _ in range(5):
            texts.append(texts[base])
            kinds.append("copy")
    for _ in range(6):
        texts.append(f"{prose(4)}\n{passage}\n{prose(3)}")
        kinds.append("shared")
    texts += [None, "", "  "]
    kinds += ["odd"] * 3
    path = new_workspace(spark, "test-corpus")
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(k != "junk"), int(k == "toxic")) for i, k in enumerate(kinds[:400])]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, texts, kinds


def test_scores_mark_held_out_documents(spark, folder):
    path, texts, kinds = folder
    for run, parts, part, wanted in ((queries.quality_scores, 3, 1, lambda k: k != "junk"), (queries.toxicity_scores, 5, 0, lambda k: k == "toxic")):
        found = run(spark, path).collect()
        assert sorted(r.doc_id for r in found) == list(range(len(texts)))
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == part) for r in found)
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
        judged = [(wanted(kinds[r.doc_id]), bool(r.predicted)) for r in found if r.held_out and r.doc_id < 400]
        assert sum(a == b for a, b in judged) >= 0.9 * len(judged)


def test_digests_and_limits(spark, folder):
    path, texts, _ = folder
    counts = {r.doc_id: r for r in queries.token_counts(spark, path).collect()}
    assert all(counts[i].n_bytes == len((t or "").encode()) and counts[i].over_limit == (counts[i].n_tokens > 4096) for i, t in enumerate(texts))
    pieces = queries.packed_sequences(spark, path)
    assert pieces.agg(F.sum("length")).first()[0] == pieces.select("doc_id", "doc_tokens").distinct().agg(F.sum("doc_tokens")).first()[0]
    one = pieces.where("length = 1 and doc_tokens = 1").first()  # an empty text is its end id, 0
    assert one.ids_crc32 == zlib.crc32(np.array([0], "<u4").tobytes())
    model = queries.language_model_scores(spark, path).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) and r.score < 0 for r in model)


def test_each_stage_acts_on_what_the_last_one_kept(spark, folder):
    path, texts, kinds = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, path).checkpoint()
        assert docs.columns == columns and docs.count() <= before
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    of = lambda name, kind: [i for i in kept[name] if kinds[i] == kind]
    assert len(of("toxicity", "toxic")) <= 5 and len(of("toxicity", "clean")) >= 190
    assert len(of("quality", "junk")) <= 5 and len(of("quality", "clean")) >= 185
    groups = [[i for i, t in enumerate(texts) if t == texts[base]] for base in (0, 4)]
    assert [sum(i in kept["near_duplicates"] for i in group) for group in groups] == [1, 1]
    shared = of("repeated_passages", "shared")
    lengths = sorted(len(WORDS.findall(texts[i])) - len(WORDS.findall(kept["repeated_passages"][i])) for i in shared)
    assert lengths[0] == 0 and all(n >= 70 for n in lengths[1:])
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept["repeated_passages"])
