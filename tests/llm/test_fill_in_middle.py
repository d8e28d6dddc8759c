"""Fill-in-the-middle outputs against a plain version, and their way back, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tripmart.llm import fill_in_middle as fim
from tripmart.llm.queries import fill_in_middle_digests

SCHEMA = "doc_id long, text string, place string"  # a column that the operator also uses
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(9)
    parts = [" ", "  ", "\n", "\t", "a", "word", "é", "日本語", "🙂", "\xa0", "\x1f", "\x85", "<", ">", "P>", "<P"]
    out = [None, "", " ", "\n\n ", "a", " a", "a ", "<P>", "x <M> y", "<S", "no-space" * 9000, "many words " * 9000, " " * 50_000]
    out += ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(300)]
    return dict(enumerate(out))


def test_outputs_and_restored_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, "own") for i, t in texts.items()], SCHEMA).repartition(3)
    expected = {i: plain(i, t) for i, t in texts.items()}
    assert {form for _, form, *_ in expected.values()} == {"plain", "spm", "psm"}
    output = fim.in_output_order(fim.cut_documents(docs))
    assert {r[0]: r[1:] for r in map(tuple, fim.whole_texts(output).collect())} == expected
    restored = fim.restore_documents(output)
    assert {r.doc_id: r.text for r in fim.whole_texts(restored).collect()} == {i: t or "" for i, t in texts.items()}


def test_digests_of_a_folder(spark, texts, tmp_path):
    spark.createDataFrame([(i, t, "own") for i, t in texts.items()], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {i: (*p[:4], sha(p[4]), sha(texts[i] or "")) for i, p in ((i, plain(i, t)) for i, t in texts.items())}
    result = fill_in_middle_digests(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert {r[0]: r[1:] for r in map(tuple, result.collect())} == expected


def test_repeated_null_and_missing_rows(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (7, "e"), (None, "f g"), (None, None)], "doc_id long, text string")
    restored = fim.whole_texts(fim.restore_documents(fim.in_output_order(fim.cut_documents(docs, rate=100))))
    assert sorted((r.doc_id or 0, r.text) for r in restored.collect()) == [(0, ""), (0, "f g"), (7, "a b c d"), (7, "a b c d"), (7, "e")]
    none = fim.restore_documents(fim.in_output_order(fim.cut_documents(docs.where(F.lit(False)))))
    assert fim.digest_documents(none).count() == 0
