"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority among the hashes of a text's shingles.
Fingerprints that differ in few bits are found through bit masks. Every bit position
gets a vector of ``radius + 1`` bits, not all zero, and every other such vector gives a
mask: the positions whose vectors have an odd number of ones in common with it. At most
``radius`` positions span less than the whole space, so some mask avoids them all: every
pair within the radius agrees under some mask, whatever the fingerprints are.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.common import ascii_words, read_table, written
from streamledger.llm.components import components

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
#: Fingerprints under one masked value that one row may list; larger groups are masked again.
GROUP = 20_000
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the hashes of a text's word shingles, as a signed integer.

    A-Z are read as a-z. Repeated shingles count again; a text with fewer words is one
    shingle; a text without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    found = [w.lower() for w in ascii_words(text)]
    if not found:
        return 0
    joined = b" ".join(found)
    starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in found])])
    size = min(words, len(found))
    spans = map(slice, starts[:-size].tolist(), (starts[size:] - 1).tolist())
    count = len(found) - size + 1
    hashes = np.fromiter(
        map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), ">u8", count
    )
    votes = np.zeros(BITS, np.int64)
    for at in range(0, count, CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8)).reshape(-1, BITS)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over ``positions`` of which, for any ``radius`` of them, one avoids them all."""
    vectors = 2 ** (radius + 1) - 1
    given = [(p, 1 + i % vectors) for i, p in enumerate(positions)]
    return [
        sum(1 << p for p, own in given if (own & other).bit_count() % 2)
        for other in range(1, vectors + 1)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def linked(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """(smallest member, other member) for each group of fingerprints chained by short distances."""
    left, links = np.unique(prints), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= radius
            if near.any():
                found = left[near]
                links.extend((int(root), int(f)) for f in found)
                reached.extend(found)
                left = left[~near]
    return links


def _links(radius: int):
    def run(groups: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"a": a, "b": b} for a, b in linked(np.asarray(g, np.int64), radius)] for g in groups]
        )

    return F.pandas_udf(run, "array<struct<a: long, b: long>>")


def _meeting(cells: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(cells, sizes): masked fingerprints that others share, and how many share each value."""
    sizes = written(cells.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1"), "masked-sizes")
    return cells.join(sizes, keys), sizes


def near_pairs(prints: DataFrame, radius: int = RADIUS, group: int = GROUP) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints ``print`` within ``radius`` of each other.

    Where fingerprints chain, the links do too; not every pair within the radius is listed.
    A masked value that more than ``group`` fingerprints share is split by a second covering
    over the bits that its mask leaves open, which bounds a group whatever the table's size.
    """
    masks = covering_masks(list(range(BITS)), radius)
    cells = prints.select(
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("mask", "masked"),
        "print",
    )
    keys = ["mask", "masked"]
    shared, sizes = _meeting(cells, keys)
    listed = F.sort_array(F.collect_list("print")).alias("prints")
    groups = shared.where(F.col("size") <= group).groupBy(*keys).agg(listed).select("prints")
    if not sizes.where(F.col("size") > group).isEmpty():
        again = [
            (i, j, _signed(m))
            for i, mask in enumerate(masks)
            for j, m in enumerate(covering_masks([p for p in range(BITS) if not mask >> p & 1], radius))
        ]
        second = prints.sparkSession.createDataFrame(again, "mask int, part int, open_mask long")
        split = shared.where(F.col("size") > group).join(F.broadcast(second), "mask").select(
            *keys, "part", F.col("print").bitwiseAND(F.col("open_mask")).alias("rest"), "print"
        )
        parts = split.groupBy(*keys, "part", "rest").agg(listed).where(F.size("prints") > 1)
        groups = groups.union(parts.select("prints"))
    # Close fingerprints meet under many masks, often in the same company.
    return groups.distinct().select(F.inline(_links(radius)("prints"))).distinct()


def near_duplicates(
    docs: DataFrame, radius: int = RADIUS, words: int = SHINGLE_WORDS, group: int = GROUP
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Texts are linked when their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest doc_id reachable by links, the row's own included.
    Texts that are null, empty or without words have fingerprint zero and are linked like
    others. Repeated rows stay repeated, a row without an id belongs to its component but
    never names it, and an empty table gives none. Other columns are left out.
    """
    made = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, words)).astype("int64"), "long")
    prints = written(docs.select("doc_id", made(F.col("text").cast("string")).alias("print")), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = components(near_pairs(first.select("print"), radius, group))
    rooted = written(
        first.join(groups.toDF("print", "root"), "print", "left").withColumn("root", F.coalesce("root", "print")),
        "fingerprint-groups",
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(named, "root").select("print", "component_id")
    return prints.join(classes, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
