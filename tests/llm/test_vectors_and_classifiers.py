"""Vector operators against brute force, and classifiers on made-up labelled texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm.line_quality import score_quality
from tripmart.llm.posting_lists import nearest_vectors
from tripmart.llm.toxicity import score_toxicity
from tripmart.llm.vector_links import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    """Clusters of near and equal vectors, and some that can't be compared."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 16))
    vectors = (centres[draw.integers(0, 30, 600)] + draw.normal(size=(600, 16)) * 0.15).astype(np.float32)
    vectors[50:80] = vectors[50]
    good = [(i, v.tolist(), i % 2 if i % 50 else None) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    return good, [(1000 + i, v, 0) for i, v in enumerate(odd)]


def test_links_match_all_pairs(spark, rows):
    good, odd = rows
    matrix = np.array([v for _, v, _ in good], float)
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    label = np.array([-1 if x is None else x for *_, x in good])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    low = np.arange(len(good))
    for _ in good:
        low = np.minimum(low, np.where(linked, low, len(good)).min(axis=1))
    expected = {i: (int(linked[i].sum()), int(low[i]), bool(low[i] == i)) for i in range(len(good))} | {i: (0, i, True) for i, *_ in odd}
    found = linked_vectors(spark.createDataFrame(good + odd, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected


def test_search_recall(spark, rows):
    good, odd = rows
    matrix = np.array([v for _, v, _ in good], float)
    found = nearest_vectors(spark.createDataFrame(good + odd, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 600, 20):
        distance = np.linalg.norm(matrix - matrix[query], axis=1)
        distance[query] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, *_ in own] == list(range(1, 11))
        assert all(abs(distance[i] - score) < 1e-9 for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(np.argsort(distance, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 300


def test_outliers_copies_and_ties_get_all_their_neighbours(spark):
    """Two far outliers, a vector with many copies, equally far ones, and rows given twice; looking through all lists is exact."""
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1000, 8)).round(1)
    vectors[0], vectors[100] = 900, -900
    vectors[200:215] = vectors[200]
    vectors[300] = 0.5
    for i in range(12):  # all at the same distance from vector 300
        vectors[301 + i] = vectors[300] + np.roll([0.01, 0, 0, 0, 0, 0, 0, 0], i % 8) * (1 if i < 8 else -1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:3] + rows[100:101] * 12, "vec_id long, embedding array<double>")
    expected = {}
    for query in range(0, 1000, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        expected[query] = [i for i in np.lexsort((np.arange(1000), distance)).tolist() if i != query][:10]
    for ratio in (1.3, float("inf")):
        found = nearest_vectors(table, F.col("vec_id") % 100 == 0, ratio=ratio).orderBy("query_id", "rank").collect()
        got = {query: [r.vec_id for r in found if r.query_id == query] for query in expected}
        assert all(len(own) == 10 for own in got.values())
        assert ratio < 2 or got == expected
        assert [got[i] for i in (0, 100, 200)] == [expected[i] for i in (0, 100, 200)]


def test_a_row_given_twice_stays_two_rows(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [0.0, 1.0], 0)]
    found = linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]


def test_vectors_of_every_length_are_compared(spark):
    """Most vectors have two components; three longer ones and two shorter ones find each other too."""
    most = [(i, [float(i), 1.0], 0) for i in range(20)]
    others = [(20, [0.0, 0.0, 1.0], 0), (21, [0.0, 0.1, 1.0], 0), (22, [5.0, 0.0, 0.0], 0), (23, [2.0], 0), (24, [3.0], 0), (25, [1.0, 1.0, 1.0, 1.0], None)]
    table = spark.createDataFrame(most + others, SCHEMA)
    links = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(table).where("vec_id >= 20").collect()}
    assert links == {20: (1, 20), 21: (1, 20), 22: (0, 22), 23: (1, 23), 24: (1, 23), 25: (0, 25)}
    found = nearest_vectors(table, F.col("vec_id") >= 19, k=3).orderBy("query_id", "rank").collect()
    got = {query: [r.vec_id for r in found if r.query_id == query] for query in range(19, 26)}
    assert got == {19: [18, 17, 16], 20: [21, 22], 21: [20, 22], 22: [20, 21], 23: [24], 24: [23], 25: []}


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score for r in score_quality(docs, none).collect()] == [0.5, 0.5]
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, none).collect())


def test_vectors_of_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert linked_vectors(none).count() == nearest_vectors(none, F.lit(True)).count() == 0


def prose(draw: random.Random, size: int) -> list[str]:
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(size)]


def test_quality_finds_bad_lines(spark):
    draw = random.Random(1)
    texts = []
    for i in range(240):
        lines = [" ".join(prose(draw, 12)).capitalize() + "." for _ in range(4)]
        if i % 2:
            lines[1:] = [" ".join([word.upper() + "!!"] * 12) for word in prose(draw, 3)]
        texts.append((i, "\n".join(lines), 1 - i % 2, 7.0))
    docs = spark.createDataFrame([*texts, (900, None, None, 7.0), (901, " ", None, 7.0)], "doc_id long, text string, quality int, score double")
    scored = {r.doc_id: r.score for r in score_quality(docs.drop("quality"), docs.where("doc_id < 160").select("doc_id", "quality")).collect()}
    assert len(scored) == 242 and all(0 <= s <= 1 for s in scored.values())
    assert all((scored[i] >= 0.5) == (i % 2 == 0) for i in range(160, 240))


def test_group_names_do_not_make_a_text_toxic(spark):
    """Insults here are invented words; a group's name occurs mostly beside them."""
    draw = random.Random(3)
    texts = []
    for i in range(600):
        words = prose(draw, 20)
        if i % 3 == 0:
            words[5] = draw.choice(["zworg", "zworgish", "quexil"])
            words[8] = draw.choice(["muslims", "muslims", "women"])
        elif i % 30 == 1:
            words[8] = "christians"
        texts.append((i, " ".join(words), int(i % 3 == 0)))
    neutral = " ".join([*prose(draw, 10), "muslims", *prose(draw, 10)])
    docs = spark.createDataFrame([*texts, (900, neutral, None), (901, None, None)], "doc_id long, text string, toxic int")
    scored = {r.doc_id: r.score for r in score_toxicity(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic")).collect()}
    assert scored[900] < 0.5 and scored[901] < 0.5
    assert np.mean([(scored[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600)]) > 0.95
