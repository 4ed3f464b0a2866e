"""Hard negatives against a search of every window on its own."""

import math

import pytest

from streamledger.llm import hard_negatives as module
from streamledger.llm.hard_negatives import hard_negatives


def plain_negatives(rows, anchors, positives=5, negatives=10):
    """The definition, one window at a time, on {vec_id: (label, vector)}."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in rows.items()}
    out = set()
    for a in anchors:
        label, vector = whole[a]
        scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in whole.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if whole[i][0] == label and i != a][:positives]:
            inside = [i for i in order if whole[i][0] != label
                      and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(a, p, r, i, scores[p], scores[i]) for r, i in enumerate(inside[:negatives], 1)}
    return out


def usable(row):
    return None not in (row.vec_id, row.label, row.embedding) and all(
        x is not None and math.isfinite(x) for x in row.embedding
    )


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("blocks", [(20_000, 2_000), (60, 3)])
def test_equals_search_of_every_window(spark, sf0001, scale, blocks, monkeypatch):
    folder = sf0001.replace("sf0.001", scale)
    monkeypatch.setattr(module, "ROWS", blocks[0])
    monkeypatch.setattr(module, "ANCHORS", blocks[1])
    # Noisy labels put close rows under different ones.
    moved = "if(vec_id % 7 = 0, (label + 1) % 10, label)"
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").selectExpr("vec_id", "embedding", f"{moved} AS label")
    rows = {r.vec_id: (r.label, r.embedding) for r in vectors.collect() if usable(r)}
    got = hard_negatives(vectors, vectors.where("vec_id % 100 = 0")).collect()
    assert len(got) == len(set(got)) > 0
    assert {tuple(r) for r in got} == plain_negatives(rows, [i for i in rows if i % 100 == 0])


def test_ties_negative_scores_and_large_parts(spark):
    rows = {
        0: (1, [1.0, 0.0]), 1: (1, [1.0, 0.5]), 2: (1, [1.0, 0.5]), 3: (1, [-1.0, 0.0]), 4: (1, [0.0, 1.0]),
        5: (2, [0.9, 0.0]), 6: (2, [0.9, 0.3]), 7: (2, [0.5, 0.0]), 8: (3, [0.3, 0.0]), 9: (3, [0.0, -1.0]),
        10: (4, [3e5, 1.0]), 11: (4, [1e6 + 3, 1.0]), 12: (5, [7e5, 0.5]),
    }
    table = spark.createDataFrame(
        [(i, label, v, "x") for i, (label, v) in rows.items()], "vec_id long, label int, embedding array<double>, rank string"
    )
    got = hard_negatives(table, table.where("vec_id in (0, 10)")).collect()
    assert {tuple(r) for r in got} == plain_negatives(rows, [0, 10])


def test_odd_rows(spark):
    schema = "vec_id long, label int, embedding array<double>"
    rows = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 1.0]), (2, 2, [0.5, 0.5])]
    odd = [(None, 1, [1.0, 1.0]), (4, None, [1.0, 1.0]), (5, 2, None), (6, 2, [None, 1.0]), (7, 2, []),
           (8, 2, [float("nan"), 1.0]), (9, 2, [float("inf"), 1.0]), (10, 2, [1.0])]
    table = spark.createDataFrame(rows + odd + rows, schema)
    expected = [(0, 1, 1, 2, 131072, 65536)]
    assert [tuple(r) for r in hard_negatives(table, table.where("vec_id = 0")).collect()] == expected
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0
