"""Nearest neighbours against a full comparison."""

from __future__ import annotations

import math

import numpy as np

from streamledger.llm import nearest as ann
from streamledger.llm.common import read_table


def brute(rows, queries, k=10):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in queries:
        if q in good:
            far = sorted((math.sqrt(((good[q] - v) ** 2).sum()), i) for i, v in good.items() if i != q)
            out[q] = far[:k]
    return out


def test_recall_and_exact_scores(spark, sf01):
    vectors = read_table(spark, sf01, "embeddings")
    expected = brute([(r[0], r[1]) for r in vectors.collect()], range(0, 10**6, 100))
    found = {}
    for r in ann.embedding_neighbours(spark, sf01).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    hits = sum(len({i for _, i in own} & {i for _, i in found.get(q, [])}) for q, own in expected.items())
    assert hits >= 0.93 * sum(map(len, expected.values()))
    for q, own in expected.items():
        exact = {i: s for s, i in own}
        assert all(abs(s - exact[i]) < 1e-12 for s, i in found[q] if i in exact)


def test_odd_vectors_ties_and_small_blocks(spark):
    rows = [(i, [float(i % 7), 1.0, 2.0]) for i in range(60)]
    rows += [(100, None), (101, []), (102, [0.0, 0.0, 0.0]), (103, [1.0, None, 1.0]), (104, [math.nan, 1.0, 1.0]), (105, [math.inf, 0.0, 1.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    queries = df.where("vec_id IN (0, 20, 100, 104)")
    got = ann.nearest(df, queries, block=4).orderBy("query_id", "rank").collect()
    expected = brute(rows, [0, 20, 100, 104])
    assert [(r.query_id, r.score, r.vec_id) for r in got] == [(q, s, i) for q in expected for s, i in expected[q]]
    assert ann.nearest(df.limit(0), queries.limit(0)).collect() == []


def test_isolated_vectors_among_dense_groups_find_ten(spark):
    draw = np.random.default_rng(3)
    groups = np.repeat(draw.normal(size=(60, 16)), 30, axis=0) + draw.normal(size=(1800, 16)) * 1e-3
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([groups, draw.normal(size=(60, 16)) * 3]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = [*range(0, 1800, 60), *range(1800, 1860)]
    expected = brute(rows, asked)
    found = {}
    for r in ann.nearest(df, df.where(df.vec_id.isin(asked))).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert {q: len(found.get(q, ())) for q in asked} == dict.fromkeys(asked, 10)
    hits = sum(len({i for _, i in expected[q]} & found[q]) for q in asked)
    assert hits >= 0.9 * 10 * len(asked)


def test_tiny_table_gives_all_others(spark):
    rows = [(i, [float(10**i), 1.0, -float(i)]) for i in range(5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = ann.nearest(df, df).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(q, i) for q, own in brute(rows, range(5)).items() for _, i in own]
