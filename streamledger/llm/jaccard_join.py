"""Near-duplicate join: documents whose sets of word n-grams have a high Jaccard similarity.

Jaccard distance is a metric, and the join uses it as one:

1. Every text becomes a set of n-gram hashes. Texts with equal sets are one
   point of the space from here on.
2. Points that share no n-gram are all at distance 1 from each other, so no
   pivot can tell them apart. A pigeonhole signature first finds the points
   that can have a partner at all: the n-gram space is cut into more parts
   than two linked sets can differ in, so linked sets agree on a whole part.
   Points that agree on a part by chance, as texts with a common passage do,
   are told apart by parity sketches, whose distance never exceeds the number
   of n-grams in which two sets differ. Points that still may be linked,
   through any number of others, form a region.
3. A region that is too large for one task is cut into Voronoi cells around
   pivots. A point also goes to each cell whose pivot is at most twice the
   link radius farther than its nearest one; by the triangle inequality its
   partners there cannot be missed. Cells are cut again until they fit.
4. Inside a region the same cut continues in memory, down to small cells in
   which all overlaps are counted. Links become components, not lists of pairs.

The result is exact: a link is accepted by its set sizes, never by a signature.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.common import ascii_words, mix, read_table, written
from streamledger.llm.components import components

#: A region of more documents or n-grams is cut again before it goes to one task.
REGION_DOCS = 6_000
REGION_GRAMS = 4_000_000
#: Sketches are compared among up to so many sets that share a key. More sets
#: than that stay together, and their region is cut by its pivots.
KEY_SETS = 512
#: Most 64-bit words of a sketch.
SKETCH_WORDS = 64
#: In memory, cells of up to so many sets are compared directly.
CELL_DOCS = 1_500
#: A region is cut around at most so many pivots at once.
MOST_PIVOTS = 32


def gram_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams, A-Z in lower case.

    A text of fewer words is one n-gram; a text without words has none.
    """
    import xxhash

    words = ascii_words(text)
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, map(bytes.lower, words)), np.uint64, n)
    width = min(width, n)
    grams = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + codes[k : n - width + 1 + k])
    return np.unique(grams)


def set_code(grams: np.ndarray) -> int:
    """One 64-bit code for a whole set, 0 for the empty one."""
    return int(np.bitwise_xor.reduce(mix(grams))) if len(grams) else 0


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of a set's n-grams falls on them.

    An n-gram that only one of two sets holds changes one bit, so sketches
    differ in at most as many bits as their sets do in n-grams. The number of
    words is a power of two that gives each n-gram two bits or more, so that
    few sets seem closer than they are.
    """
    words = 4
    while words < SKETCH_WORDS and 32 * words < len(grams):
        words *= 2
    # The low bits choose the place: a sketch folded in half is the shorter sketch.
    place = (mix(grams + np.uint64(3)) % np.uint64(64 * words)).astype(np.int64)
    odd = (np.bincount(place, minlength=64 * words) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.uint64)


def folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch of the same set with fewer words."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


class Signatures:
    """Keys that two sets have in common whenever they are linked.

    Sizes fall into classes; a set counts for its own class and, if a larger
    partner can be in the next one, for that too. A class cuts the hash space
    into parts, and what a set holds in a part becomes a key. Each element in
    which two sets differ changes one part, so a set has at most ``most`` keys
    that a partner lacks. Of its keys in the order of their values, the first
    ``most`` + 1 are then enough to meet every partner. Sets that fill no more
    than ``most`` parts share one extra key, so that none is lost.
    """

    def __init__(self, num: int, den: int):
        self.num, self.den = num, den
        self.upper, self.parts = [1], [1]

    def differ(self, size: int, partner: int) -> int:
        """Most elements that are in only one of two linked sets of these sizes."""
        return (self.den - self.num) * (size + partner) // (self.den + self.num)

    def reach(self, size: int) -> int:
        """Class of ``size``; classes are made as they are needed."""
        while self.upper[-1] < size:
            last = self.upper[-1]
            top = max(last + 1, last * 2, last * self.den // self.num)
            gap = self.differ(top, top)
            parts = gap + 1
            while gap and parts < 4 * gap + 8:
                empty = parts * (1 - 1 / parts) ** top
                if parts - empty >= gap + 2 + 4 * math.sqrt(empty):
                    break
                parts += 1 + parts // 50
            self.upper.append(top)
            self.parts.append(parts)
        return int(np.searchsorted(self.upper, size))

    def keys(self, grams: np.ndarray) -> np.ndarray:
        n = len(grams)
        if not n:
            return np.empty(0, np.uint64)
        own, largest = self.reach(n), n * self.den // self.num
        classes = [(own, min(largest, self.upper[own]))]
        if largest > self.upper[own]:
            classes.append((self.reach(self.upper[own] + 1), largest))
        found, spread = [], mix(grams)
        for c, partner in classes:
            most = self.differ(n, partner)
            if not most:  # only equal sets are linked
                continue
            part = (spread >> np.uint64(32)) % np.uint64(self.parts[c])
            order = np.argsort(part, kind="stable")
            part = part[order]
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            sums = np.add.reduceat(spread[order], starts)
            tag = mix(np.array([c + 1], np.uint64))
            found.append(np.sort(mix(mix(sums + tag) + part[starts]))[: most + 1])
            if len(starts) <= most:
                found.append(mix(tag))
        return np.concatenate(found) if found else np.empty(0, np.uint64)


def _describe(width: int, num: int, den: int):
    """Arrow batches of (id, text, n_bytes) to these without text, and what describes the text's set.

    That is n_grams, set_id, set_check, keys and sketch.
    """

    def run(batches):
        import pyarrow as pa

        signatures, seen = Signatures(num, den), set()
        for batch in batches:
            n, ids, checks, keys, ends, sketches = [], [], [], [], [0], []
            for text in batch.column(1):
                grams = gram_set(text.as_py(), width)
                n.append(len(grams))
                ids.append(set_code(grams))
                checks.append(int(np.add.reduce(mix(grams + np.uint64(1)))))
                # Copies of a set add nothing, so a task names its keys once.
                new = ids[-1] not in seen
                seen.add(ids[-1])
                keys.append(signatures.keys(grams if new else grams[:0]))
                ends.append(ends[-1] + len(keys[-1]))
                sketches.append(parity_sketch(grams).tobytes() if len(keys[-1]) else None)
            flat = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(ids, np.uint64).view(np.int64)),
                    pa.array(np.array(checks, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                    pa.array(sketches, pa.binary()),
                ],
                names=["id", "n_bytes", "n_grams", "set_id", "set_check", "keys", "sketch"],
            )

    return run


def may_link(sizes: np.ndarray, sketches: list[np.ndarray | None], num: int, den: int) -> np.ndarray:
    """For each set the smallest index that it may be linked with, through any number of others.

    A set without a sketch may be linked with all.
    """
    label = np.arange(len(sizes))
    if any(s is None for s in sketches):
        return np.zeros_like(label)
    words = min(map(len, sketches))
    bits = np.stack([folded(s, words) for s in sketches])
    for i in range(len(sizes) - 1):
        apart = np.bitwise_count(bits[i + 1 :] ^ bits[i]).sum(axis=1, dtype=np.int64)
        most = (den - num) * (sizes[i + 1 :] + sizes[i]) // (den + num)
        roots = np.unique(label[np.r_[i, i + 1 + np.flatnonzero(apart <= most)]])
        if len(roots) > 1:
            label[np.isin(label, roots)] = roots[0]
    return label


def _meetings(num: int, den: int):
    """Arrow batches of the sets that share a key to pairs (a, b) that hold those together that may be linked."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            groups, found = batch.column(0), []
            members = groups.flatten()
            ids, sizes = (members.field(k).to_numpy() for k in ("set_id", "n_grams"))
            sketches = [None if s is None else np.frombuffer(s, np.uint64) for s in members.field("sketch").to_pylist()]
            ends = np.cumsum(groups.value_lengths().to_numpy())
            for start, end in zip(np.r_[0, ends[:-1]], ends, strict=True):
                label = may_link(sizes[start:end], sketches[start:end], num, den)
                joined = np.flatnonzero(label != np.arange(end - start))
                found.append(np.stack([ids[start + joined], ids[start + label[joined]]]))
            pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return run


def _possible_links(described: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs (a, b) of sets that chain together all sets that may be linked."""
    # Dealt out by key once, for the groups and for the join with them.
    # Both skip nulls alike, or Spark would not share the shuffle.
    keyed = described.select(F.explode("keys").alias("key"), "set_id").where(
        "key IS NOT NULL AND set_id IS NOT NULL"
    ).repartition("key").distinct()
    # Near copies share many keys; one key stands for all that the same sets hold.
    groups = (
        keyed.groupBy("key")
        .agg(
            F.min("set_id").alias("first"),
            F.max("set_id").alias("last"),
            F.count("*").alias("held"),
            F.bit_xor(F.xxhash64("set_id")).alias("members"),
        )
        .where("first < last")
        .groupBy("first", "last", "held", "members")
        .agg(F.min("key").alias("key"))
    )
    meeting = written(keyed.join(groups.select("key", "first", "held"), "key"), "meetings")
    one = F.struct("n_grams", "sketch")
    sketches = (
        described.where("sketch IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min(one).alias("low"), F.max(one).alias("high"))
        # Two sets with one code, should that happen, are not told apart here.
        .select("set_id", "low.n_grams", F.when(F.col("low") == F.col("high"), F.col("low.sketch")).alias("sketch"))
    )
    compared = (
        meeting.where(F.col("held") <= KEY_SETS)
        .join(sketches, "set_id")
        .groupBy("key")
        .agg(F.collect_list(F.struct("set_id", "n_grams", "sketch")).alias("sets"))
        .select("sets")
        .mapInArrow(_meetings(num, den), "a long, b long")
    )
    crowds = meeting.where((F.col("held") > KEY_SETS) & (F.col("set_id") != F.col("first")))
    return compared.union(crowds.select("set_id", "first")).distinct()


def _with_ids(source: DataFrame, ids: DataFrame, id_column: str = "id", among: bool = True) -> DataFrame:
    """Rows of ``source`` whose id may be among ``ids``, or with ``among=False`` the others.

    Nothing of ``source`` is shuffled. The ids are marked in a bitmap of 2^27 bits, at most
    4,096 rows of 4 kB. Rows that share a bit with another id count as marked too; a join has
    to follow where that matters.
    """
    place = F.pmod(F.xxhash64(F.col(id_column).cast("long")), F.lit(1 << 27))
    bitmap = ids.groupBy(F.shiftright(place, 15).alias("_page")).agg(
        F.bitmap_construct_agg(F.pmod(place, F.lit(1 << 15))).alias("_bits")
    )
    byte = F.substring("_bits", F.pmod(F.shiftright(place, 3), F.lit(1 << 12)).cast("int") + 1, F.lit(1))
    marked = F.conv(F.hex(byte), 16, 10).cast("int")
    bit = F.pmod(place, F.lit(8)).cast("int")
    found = F.coalesce(F.pmod(F.floor(marked / F.pow(F.lit(2), bit)), F.lit(2)) == 1, F.lit(False))
    return (
        source.withColumn("_page", F.shiftright(place, 15))
        .join(F.broadcast(bitmap), "_page", "inner" if among else "left")
        .where(found if among else ~found)
        .select(*source.columns)
    )


def _sets(width: int):
    """Arrow batches of (region, set_id, text) to (region, id, n_grams, grams).

    Texts of another set, which share only their id with a set's first text, go.
    """

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            grams = [gram_set(text.as_py(), width) for text in batch.column(2)]
            codes = np.array([set_code(g) for g in grams], np.uint64).view(np.int64)
            fits = pa.array(codes == batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([len(g) for g in grams], pa.int64()),
                    pa.array([g.tobytes() for g in grams], pa.binary()),
                ],
                names=["region", "id", "n_grams", "grams"],
            ).filter(fits)

    return run


# ---- joins inside a region ---------------------------------------------------


def cells(distances: np.ndarray, radius: float) -> np.ndarray:
    """Which points (rows) belong to which pivots' cells (columns).

    A point's partners within ``radius`` have their nearest pivot at most
    twice the radius farther from the point than its own nearest pivot.
    """
    return distances <= distances.min(axis=1, keepdims=True) + 2 * radius + 1e-9


def _distances(codes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, pivots) -> np.ndarray:
    """Jaccard distance of each set to each pivot."""
    out = np.empty((len(sizes), len(pivots)))
    for k, p in enumerate(pivots):
        held = np.zeros(codes.max(initial=0) + 1, bool)
        held[codes[owner == p]] = True
        shared = np.bincount(owner[held[codes]], minlength=len(sizes))
        out[:, k] = 1 - shared / (sizes + sizes[p] - shared)
    return out


def link_region(sets: list[np.ndarray], num: int, den: int, cell_docs: int = CELL_DOCS) -> np.ndarray:
    """For each set the smallest index it is linked with, through any number of links.

    Sets a and b are linked when den * |a & b| >= num * |a | b|.
    """
    count = len(sets)
    label = np.arange(count)
    sizes = np.array([len(s) for s in sets])
    _, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    codes, owner = codes.astype(np.int32), np.repeat(np.arange(count, dtype=np.int32), sizes)
    shared = uses[codes] > 1  # an n-gram of one set only adds to no overlap
    codes, owner = codes[shared], owner[shared]

    def compare(members: np.ndarray, codes: np.ndarray, owner: np.ndarray) -> None:
        place = np.full(count, -1, np.int32)
        place[members] = np.arange(len(members))
        order = np.argsort(codes, kind="stable")
        codes, holders = codes[order], place[owner[order]]
        starts = np.r_[True, codes[1:] != codes[:-1]]
        group = np.cumsum(starts, dtype=np.int32) - 1
        first = np.r_[np.flatnonzero(starts), len(group)].astype(np.int32)
        del order, codes, owner, starts
        of_set = np.argsort(holders, kind="stable")
        bounds = np.searchsorted(holders[of_set], np.arange(len(members) + 1))
        own = sizes[members]
        for i in range(len(members)):
            mine = group[of_set[bounds[i] : bounds[i + 1]]]
            if not len(mine):
                continue
            length = first[mine + 1] - first[mine]
            at = np.repeat(first[mine] - np.cumsum(length, dtype=np.int32) + length, length)
            at += np.arange(len(at), dtype=np.int32)
            overlap = np.bincount(holders[at], minlength=len(members))
            linked = members[den * overlap >= num * (own + own[i] - overlap)]
            roots = np.unique(label[np.r_[members[i], linked]])
            if len(roots) > 1:
                label[np.isin(label, roots)] = roots[0]

    def split(members: np.ndarray, codes: np.ndarray, owner: np.ndarray) -> None:
        if not len(codes):
            return
        if len(members) > cell_docs:
            pivots = members[np.linspace(0, len(members) - 1, 8).astype(int)]
            inside = cells(_distances(codes, owner, sizes, pivots)[members], 1 - num / den)
            if inside.sum() <= 2 * len(members) and inside.sum(axis=0).max() < 0.8 * len(members):
                for k in range(inside.shape[1]):
                    chosen = np.zeros(count, bool)
                    chosen[members[inside[:, k]]] = True
                    split(np.flatnonzero(chosen), codes[chosen[owner]], owner[chosen[owner]])
                return
        compare(members, codes, owner)

    if count > 1:
        split(np.arange(count), codes, owner)
    return label


def _link(num: int, den: int):
    def run(region: pd.DataFrame) -> pd.DataFrame:
        region = region.drop_duplicates("id").sort_values("id")
        ids = region["id"].to_numpy()
        label = link_region([np.frombuffer(g, np.uint64) for g in region["grams"]], num, den)
        return pd.DataFrame({"a": ids, "b": ids[label]})

    return run


def _link_texts(width: int, num: int, den: int):
    """Class of each set of a region, from the texts that stand for the sets."""

    def run(region: pd.DataFrame) -> pd.DataFrame:
        region = region.sort_values("id", kind="stable")
        sets = [gram_set(text, width) for text in region["text"]]
        codes = np.array([set_code(s) for s in sets], np.uint64).view(np.int64)
        # Rows with a repeated id can hold another text than the set's.
        fits = (codes == region["set_id"].to_numpy()) & ~region.duplicated(["set_id", "set_check"]).to_numpy()
        region, sets = region[fits], [s for s, fit in zip(sets, fits, strict=True) if fit]
        if not sets:
            return pd.DataFrame({"set_id": [], "set_check": [], "class": []}, dtype="int64")
        label = link_region(sets, num, den)
        return pd.DataFrame(
            {
                "set_id": region["set_id"].to_numpy(),
                "set_check": region["set_check"].to_numpy(),
                "class": region["id"].to_numpy()[label],
            }
        )

    return run


# ---- regions that do not fit one task ----------------------------------------


def _near_pivots(num: int, den: int):
    """Cells of each row of a region's slice, from its set and the region's pivots."""

    def run(rows: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        others = [np.frombuffer(g, np.uint64) for g in pivots.sort_values("id")["grams"][:MOST_PIVOTS]]
        near = []
        for own in rows["grams"]:
            a = np.frombuffer(own, np.uint64)
            both = np.array([len(np.intersect1d(a, b, assume_unique=True)) for b in others])
            d = 1 - both / (np.array([len(a) + len(b) for b in others]) - both)
            near.append(np.flatnonzero(cells(d[None, :], 1 - num / den)[0]).tolist() if others else None)
        return rows.drop(columns="slice").assign(cells=near)

    return run


def fit_regions(
    members: DataFrame, num: int, den: int, max_docs: int, max_grams: int
) -> tuple[DataFrame, bool]:
    """Cut regions over the limits; returns (region, id, n_grams, grams) and whether any was cut.

    Voronoi cells are used while they shrink a region. Where nearly all of a
    region lies within reach of every pivot, it is dealt into blocks instead,
    and each two blocks meet in one region, which is as exact.
    """
    cut = False
    size = lambda df: df.groupBy("region").agg(
        F.count("*").alias("docs"), F.sum("n_grams").alias("total")
    )
    while True:
        wide = size(members).where((F.col("docs") > max_docs) | (F.col("total") > max_grams))
        wide = wide.select(
            "region",
            F.ceil(F.greatest(F.col("docs") / max_docs, F.col("total") / max_grams) * 2).alias("k"),
            "docs",
        )
        if wide.isEmpty():
            return members, cut
        cut = True
        rest = members.join(wide.select("region"), "region", "left_anti")
        wide_rows = members.join(wide, "region")
        # About k pivots of each region, chosen by their hash, meet each slice of it.
        draw = F.pmod(F.xxhash64("id", "region"), F.lit(1 << 30)) / (1 << 30)
        drawn = wide_rows.where(draw * F.col("docs") < F.least(F.col("k") + 2, F.lit(16)))
        pivots = written(drawn.select("region", "id", "grams", "k"), "pivots").withColumn(
            "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("k") - 1))
        )
        placed = written(
            wide_rows.withColumn("slice", F.pmod(F.xxhash64("id", F.lit("slice")), F.col("k")))
            .groupBy("region", "slice")
            .cogroup(pivots.groupBy("region", "slice"))
            .applyInPandas(
                _near_pivots(num, den),
                "region long, id long, n_grams long, grams binary, k long, docs long, cells array<int>",
            ),
            "cells",
        )
        reach = placed.groupBy("region").agg(
            F.coalesce(F.avg(F.size("cells")), F.lit(99.0)).alias("copies"),
        )
        largest = (
            placed.select("region", F.explode("cells").alias("cell"))
            .groupBy("region", "cell").count()
            .groupBy("region").agg(F.max("count").alias("largest"))
        )
        good = (F.col("copies") <= 2) & (F.col("largest") < 0.8 * F.col("docs"))
        placed = placed.join(reach, "region").join(largest, "region", "left")
        voronoi = placed.where(good).withColumn("cell", F.explode(F.col("cells").cast("array<long>")))
        block = F.pmod(F.xxhash64("id"), F.col("k"))
        blocks = placed.where(~F.coalesce(good, F.lit(False))).withColumn(
            "cell",
            F.explode(
                F.transform(
                    F.sequence(F.lit(0).cast("long"), F.col("k") - 1),
                    lambda other: F.least(block, other) * F.col("k") + F.greatest(block, other),
                )
            ),
        )
        child = F.xxhash64("region", "cell", F.lit("cell"))
        columns = lambda df: df.select(child.alias("region"), "id", "n_grams", "grams")
        dealt = columns(blocks)
        # Blocks are final: two of them are at most about the limit together.
        members = written(rest.union(columns(voronoi)), "regions")
        if not dealt.isEmpty():
            inner, _ = fit_regions(members, num, den, max_docs, max_grams)
            return inner.union(dealt), True


def _link_wide(
    crowded: DataFrame, source: DataFrame, width: int, num: int, den: int, max_docs: int, max_grams: int
) -> DataFrame:
    """(set_id, set_check, class) of the sets in regions that are too large for one task."""
    texts = crowded.join(source, "id").select("region", "set_id", "text").distinct()
    members = written(
        texts.mapInArrow(_sets(width), "region long, id long, n_grams long, grams binary"), "regions"
    )
    members, _ = fit_regions(members, num, den, max_docs, max_grams)
    roots = components(members.groupBy("region").applyInPandas(_link(num, den), "a long, b long"))
    own = crowded.join(roots.withColumnRenamed("node", "set_id"), "set_id")  # others stay alone
    lowest = own.groupBy("root").agg(F.min("id").alias("class"))
    return own.join(lowest, "root").select("set_id", "set_check", "class")


def jaccard_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    region_docs: int = REGION_DOCS,
    region_grams: int = REGION_GRAMS,
) -> DataFrame:
    """Near-duplicate class of every document.

    Two documents are linked when ``100 * |a & b| >= percent * |a | b|`` for
    their sets of ``width``-word n-grams. Returns ``id_column``, ``n_shingles``
    (set size) and ``component_id``, the smallest id reachable through links.

    Null and empty texts, and texts of white space, have an empty set and are
    linked with nothing, not even each other. Texts of fewer than ``width``
    words are one n-gram. Rows with a null id are left out; repeated rows come
    back as often as they went in. Other columns are ignored. An empty table
    gives an empty result.
    """
    divisor = math.gcd(percent, 100)
    num, den = percent // divisor, 100 // divisor
    source = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
    ).where("id IS NOT NULL")
    described = written(
        source.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(
            _describe(width, num, den),
            "id long, n_bytes long, n_grams long, set_id long, set_check long, keys array<long>, sketch binary",
        ),
        "gram-sets",
    )
    regions = components(_possible_links(described, num, den)).select(F.col("node").alias("set_id"), F.col("root").alias("region"))

    same = (
        described.where("n_grams > 0")
        .groupBy("set_id", "set_check", "n_grams")
        .agg(F.min("id").alias("first_id"), F.max("n_bytes").alias("n_bytes"))
    )
    crowded = written(
        same.join(regions, "set_id").withColumnRenamed("first_id", "id"), "crowded"
    )
    source = _with_ids(source, crowded.select("id"))
    # Texts go to their region's task as they are: they take less room than their n-grams.
    wide = crowded.groupBy("region").agg(
        F.count("*").alias("docs"), F.sum("n_grams").alias("total"), F.sum("n_bytes").alias("size")
    ).where(
        (F.col("docs") > region_docs) | (F.col("total") > region_grams) | (F.col("size") > 8 * region_grams)
    ).select("region")
    fitting = (
        crowded.join(wide, "region", "left_anti")
        .select("region", "id", "set_id", "set_check")
        .join(source, "id")
        .repartition("region")
        .dropDuplicates(["region", "id", "set_id", "set_check", "text"])
    )
    linked = fitting.groupBy("region").applyInPandas(
        _link_texts(width, num, den), "set_id long, set_check long, class long"
    )
    if not wide.isEmpty():
        rest = crowded.join(wide, "region", "left_semi")
        linked = linked.union(_link_wide(rest, source, width, num, den, region_docs, region_grams))
    classes = same.join(written(linked, "links"), ["set_id", "set_check"], "left").select(
        "set_id", "set_check", "n_grams", F.coalesce("class", "first_id").alias("class")
    )
    return described.join(classes, ["set_id", "set_check", "n_grams"], "left").select(
        F.col("id").alias(id_column),
        F.col("n_grams").alias("n_shingles"),
        F.coalesce("class", "id").alias("component_id"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word sequences."""
    return jaccard_classes(read_table(spark, folder, "documents"), width=3, percent=90)


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """Documents without their near duplicates; the smallest id of a class stays.

    Texts stay where they are: a bitmap of the ids that go is sent to them. Only the few
    documents that stay and share a bit with one that goes are looked up by a join.
    """
    first = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first")
    judged = written(jaccard_classes(docs).groupBy("doc_id").agg(first), "first-of-class")
    gone, kept = judged.where("NOT first").select("doc_id"), judged.where("first").select("doc_id")
    unsure = written(_with_ids(kept, gone, "doc_id"), "unsure")
    apart = _with_ids(docs.where("doc_id IS NOT NULL"), gone, "doc_id", among=False)
    looked_up = _with_ids(docs, unsure, "doc_id").join(unsure, "doc_id", "left_semi").select(docs.columns)
    return apart.union(looked_up)
