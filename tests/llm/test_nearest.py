import random
from math import floor, isfinite

import numpy as np

from rateseries.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score long"


def test_finds_the_highest_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 3)
    rng = random.Random(5)
    rows = [(i, [rng.choice((-0.5, 0.25, 0.1, 1.0)) for _ in range(4)], 0) for i in range(300)]
    bad = [(500, None, 0), (501, [1.0, None, 1.0, 1.0], 0), (502, [float("nan")] * 4, 0), (503, [9.0], 0)]
    rows += [*bad, (504, [float("inf")] * 4, 0), (None, [5.0] * 4, 0)]
    rows += [(rows[7][0], rows[9][1], 0), (-50, [1.0], 0), (-49, [3.0], 0), (-48, [], 0)]  # a repeated id, other lengths
    vectors = spark.createDataFrame(rows, SCHEMA)
    used = spark.createDataFrame(rows[:300], SCHEMA).collect()  # as floats
    whole = {r.vec_id: [floor(256 * x) for x in r.embedding] for r in used}
    ranked = [*whole.items(), (7, whole[9])]
    want = [(-50, 1, 503, 256 * 256 * 9), (-50, 2, -49, 256 * 256 * 3)]
    for query in range(0, 300, 50):
        scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in ranked if i != query]
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)]
    found = nearest.top_k(vectors.repartition(5), vectors.filter("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == want
    assert all(isfinite(score) for *_, score in want)


def test_fewer_vectors_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0], 0), (1, [2.0], 0)], SCHEMA)
    assert [tuple(r) for r in nearest.top_k(vectors, vectors.filter("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert nearest.top_k(vectors.limit(0), vectors.limit(0)).collect() == []
    assert nearest.top_k(vectors.filter("vec_id = 0"), vectors).count() == 1


def test_most_vectors_never_get_a_full_score():
    rng = np.random.default_rng(2)
    queries, vectors = rng.normal(size=(20, 64)), rng.normal(size=(20_000, 64))
    q, v = nearest._leaders(queries, vectors, 5)
    totals = np.einsum("ij,ij->i", queries[q], vectors[v]).reshape(20, 5)
    able = nearest._able(queries, vectors, totals.min(axis=1))
    assert len(able[0]) < 0.1 * 20 * 20_000
    best = {(i, j) for i, row in enumerate(np.argsort(-(queries @ vectors.T), axis=1)[:, :5]) for j in row}
    assert best <= set(zip(*able))
