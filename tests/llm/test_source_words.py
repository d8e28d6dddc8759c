"""Source comparison against a plain count of every term of every group, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tripmart.llm import source_words
from tripmart.llm.source_words import compare_sources

SCHEMA = "text string, lang string, source string, n long"  # a column that the operator also uses


def plain(rows, least: int, weight: int, most: int) -> set[tuple]:
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept) + weight * len(kept)
            return {t: 1 + 10**9 * (counts[t] + weight) // total for t in kept}

        own = {s: c for (other, s), c in groups.items() if other == lang}
        of_lang, share = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for s, p in share.items():
            pairs = [(i, sum(abs(p[t] - q[t]) for t in kept)) for i, q in share.items() if i != s]
            terms = [(t, p[t] - of_lang[t]) for t in kept if own[s][t] and p[t] > of_lang[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, most)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def test_matches_a_plain_count(spark, monkeypatch):
    draw = random.Random(3)
    words = ["the", "The", "Été", "été", "x1y", "don't", "ab", "cd", "🙂", "\x00z", "日本", *("q" * i for i in range(1, 90))]
    rows = [
        (" ".join(draw.choices(words, weights=[len(words) / (i + 1) for i in range(len(words))], k=draw.randint(0, 120))), lang, f"s{draw.randint(0, 4)}", 1)
        for lang in ("en", "de")
        for _ in range(60)
    ]
    rows += [(None, "en", "silent", 1), ("", None, None, 1), ("lonely " * 50, "fr", None, 1), ("other", "fr", "s1", 1), (None, "en", None, 1), ("the " * 3000, "en", "s1", 1)]
    rows += rows[:5]
    monkeypatch.setattr(source_words, "_SPLIT", 100)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in compare_sources(docs, least_documents=6, most_terms=7).collect()]
    expected = plain(rows, 6, 5, 7)
    assert len(found) == len(expected)
    assert set(found) == expected
    assert ("fr", "", "pair", "s1", 0, 1) in found


def test_shares_of_huge_counts_are_exact(spark):
    row = spark.sql("select 4000000000000L n, 7000000000001L total, 1000L terms")
    (got,) = row.select(source_words._share(*map(row.__getitem__, ("n", "total", "terms")), 5)).first()
    assert got == 1 + 10**9 * 4000000000005 // 7000000005001


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0
