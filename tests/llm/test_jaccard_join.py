"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from streamledger.llm.jaccard_join import (
    _with_ids, folded, jaccard_classes, keep_one_of_each_class, may_link, parity_sketch,
)

SCHEMA = "doc_id long, text string, id string, region string"


def brute(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        k = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()
    root = {d: d for d in sets}
    linked = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in sets:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            break
    return {d: (len(sets[d]), root[d]) for d in sets}


def corpus(seed, n=260):
    """Made-up texts: templates with edits, a passage many share, short and odd rows."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = draw.choices(vocabulary, k=60)
    templates = [draw.choices(vocabulary, k=draw.choice([12, 40, 150, 400])) for _ in range(8)]
    rows = []
    for i in range(n):
        words = list(draw.choice(templates))
        if draw.random() < 0.2:
            words = draw.choices(vocabulary, k=draw.randint(1, 60)) + passage
        for _ in range(draw.choice([0, 0, 1, 2, 5])):
            words[draw.randrange(len(words))] = draw.choice(vocabulary).upper()
        rows.append((i, draw.choice([" ", "\n", " \t"]).join(words)))
    odd = [None, "", " \n ", "one", "One", "one two", "two one", " ", "a b c d e f", "x" * 50_000]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_classes_match_all_pairs(spark, width, percent):
    rows = corpus(width)
    df = spark.createDataFrame([(a, b, "x", None) for a, b in rows], SCHEMA)
    got = {r[0]: (r[1], r[2]) for r in jaccard_classes(df, width=width, percent=percent).collect()}
    assert got == brute(rows, width, percent)


def test_small_regions_give_the_same_classes(spark):
    rows = corpus(7, 150)
    df = spark.createDataFrame([(a, b, "x", None) for a, b in rows], SCHEMA)
    got = jaccard_classes(df, width=3, percent=90, region_docs=12)
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == brute(rows, 3, 90)


def test_empty_table_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard_classes(none).collect() == []
    twice = spark.createDataFrame([(5, "a b c", "", ""), (5, "a b c", "", ""), (None, "a", "", "")], SCHEMA)
    assert [tuple(r) for r in jaccard_classes(twice).collect()] == [(5, 1, 5), (5, 1, 5)]


def test_an_id_with_two_texts_keeps_a_class_for_each(spark):
    """The second text of id 3 is a copy of document 1; the first stands alone."""
    copy, other = " ".join("abcdefgh"), " ".join("stuvwxyz")
    near = copy + " i"
    rows = [(1, copy, "", ""), (3, other, "", ""), (3, copy, "", ""), (4, near, "", "")]
    got = jaccard_classes(spark.createDataFrame(rows, SCHEMA), width=1, percent=80).collect()
    assert sorted(tuple(r) for r in got) == [(1, 8, 1), (3, 8, 1), (3, 8, 3), (4, 9, 1)]


def test_a_large_group_of_near_copies(spark):
    """Made-up copies of one text with an edit each, a chain that leads away from it, and others."""
    draw = random.Random(3)
    base = [f"b{i}" for i in range(100)]
    rows = []
    for i in range(90):
        words = list(base)
        words[draw.randrange(100)] = f"e{i}"
        rows.append((i, " ".join(words)))
    for i in range(12):
        words = [f"c{j}" for j in range(4 * i)] + base[4 * i :]
        rows.append((200 + i, " ".join(words)))
    rows += [(300 + i, " ".join(draw.choices(base, k=40))) for i in range(10)]
    df = spark.createDataFrame([(a, b, "x", None) for a, b in rows], SCHEMA)
    got = jaccard_classes(df, width=1, percent=90, region_docs=40)
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == brute(rows, 1, 90)


def test_sketches_never_part_linked_sets_and_part_most_others():
    """Made-up sets of all sizes: partners at the limit of 0.8 stay together, halves in common do not."""
    draw = np.random.default_rng(5)
    for size in (1, 5, 40, 130, 700, 9_000):
        base = draw.integers(1, 1 << 63, size, dtype=np.uint64)
        near, half = base[size // 5 :], base.copy()
        half[: size // 2] = draw.integers(1, 1 << 63, size // 2, dtype=np.uint64)
        sets = [base, near, half]
        sketches = [parity_sketch(x) for x in sets]
        label = may_link(np.array([len(x) for x in sets]), sketches, 4, 5)
        assert label[1] == 0
        if 40 <= size <= 700:
            assert label[2] == 2
        words = len(sketches[0]) // 2
        changed = np.bitwise_count(folded(sketches[0], words) ^ folded(parity_sketch(near), words)).sum()
        assert changed <= size // 5


def shuffled_bytes(plan):
    """Bytes that the shuffles of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_bytes(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_bytes(plan.plan())
    own = plan.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
    children = plan.children()
    return own + sum(shuffled_bytes(children.apply(i)) for i in range(children.size()))


def test_texts_are_not_shuffled_to_drop_copies(spark):
    """Made-up texts of random numbers; every fourth is a copy of the one before."""
    rng = random.Random(5)
    rows = []
    for i in range(200):
        copy = i % 4 == 3
        rows.append((i, rows[-1][1] if copy else " ".join(str(rng.random()) for _ in range(300))))
    rows += [(None, "no id"), (7, "another text under an id that goes"), (8, "another text under an id that stays")]
    kept = keep_one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [r for r in rows if r[0] is not None and (r[0] % 4 != 3 or r[0] == 7)]
    assert sorted(map(tuple, kept.collect())) == sorted(expected)
    # Pages of the bitmap are all that moves: 4 kB for each id that goes, however long its text.
    assert shuffled_bytes(kept._jdf.queryExecution().executedPlan()) < sum(len(r[1]) for r in rows) / 3


def test_ids_are_found_or_left_out_by_bitmap(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    some = docs.where("doc_id % 7 = 0")
    inside = {r.doc_id for r in _with_ids(docs, some, "doc_id").collect()}
    outside = {r.doc_id for r in _with_ids(docs, some, "doc_id", among=False).collect()}
    assert inside >= set(range(0, 5000, 7)) and inside | outside == set(range(5000)) and not inside & outside
    assert _with_ids(docs, some.where("false"), "doc_id", among=False).count() == 5000
