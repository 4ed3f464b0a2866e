"""Covering masks and near-duplicate components against direct comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from streamledger.llm.simhash import BITS, covering_masks, document_fingerprints, linked, near_duplicates, near_pairs


def plain_fingerprint(text):
    """Fingerprint by the definition, bit by bit."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, radius):
    """Smallest id reachable by links, for {id: fingerprint}, from all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(sorted(prints), 2):
        if (prints[i] ^ prints[j]).bit_count() <= radius:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: find(i) for i in prints}


def test_some_mask_avoids_any_few_positions():
    draw = random.Random(1)
    for radius in (1, 2, 4):
        masks = covering_masks(list(range(BITS)), radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for _ in range(3000):
            changed = sum(1 << p for p in draw.sample(range(BITS), radius))
            assert any(not changed & m for m in masks)


def test_linked_joins_chains():
    prints = np.array([0, 0b1111, 0b11111111, -1], dtype=np.int64)
    assert sorted(linked(prints, 4)) == [(0, 15), (0, 255)]


def test_components_equal_direct_comparison_on_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    expected = smallest_reachable(prints, 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in document_fingerprints(spark, sf0001).collect()}
    assert got == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}
    assert len(set(expected.values())) < len(expected)


@pytest.mark.parametrize("group", [2, 20_000])
def test_crowded_fingerprints_lose_no_link(spark, group):
    """Many fingerprints around one centre: small groups are split by a second covering."""
    draw = random.Random(2)
    centre = draw.getrandbits(64)
    prints = {i: centre ^ sum(1 << p for p in draw.sample(range(64), draw.choice([2, 3, 9]))) for i in range(300)}
    signed = lambda x: x - 2**64 if x >> 63 else x
    table = spark.createDataFrame([(signed(p),) for p in set(prints.values())], "print long")
    links = near_pairs(table, 4, group).collect()
    ids = {signed(p): i for i, p in prints.items()}
    root = {i: i for i in ids.values()}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        i, j = sorted((find(ids[a]), find(ids[b])))
        root[j] = i
    assert {i: find(i) for i in ids.values()} == smallest_reachable({i: prints[i] for i in ids.values()}, 4)


def test_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(80_000))
    rows = [
        (1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "Two words", "x"), (5, "two\vWORDS", "x"),
        (6, long, "x"), (6, long, "x"), (None, long, "x"), (7, "É é", "x"), (8, "é é", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].component_id == 1 and by_id[i].fingerprint == "0" * 16 for i in (1, 2, 3))
    assert by_id[5].component_id == 4 and by_id[None].component_id == 6
    assert by_id[6].fingerprint == f"{plain_fingerprint(long):016x}"
    assert by_id[7].fingerprint != by_id[8].fingerprint
    assert near_duplicates(docs.limit(0)).count() == 0
