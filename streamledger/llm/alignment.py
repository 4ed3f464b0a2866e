"""How two vocabularies cut the same texts, and how often their tokens meet.

Tokens of both vocabularies are laid over the bytes of a text. Where tokens of both end at
one byte, a group ends; tokens whose bytes overlap are linked. How many links a pair of ids
has in the whole corpus says how well one token translates into the other.

The first pass aligns all texts and counts links by pair within each task. The distinct
pairs are numbered by minimal perfect hash functions, so that counts become dense vectors,
which are added up as a tree. The second pass aligns the texts again and looks the counts
up by hash; the pair stored at that place must be the one asked for.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.common import read_table, tokenizer_file, worker_state, written
from streamledger.llm.perfect_hash import PerfectHash, build

SPACE = "▁"
#: Characters of text that a worker aligns at once; a longer text is aligned by itself.
CHUNK = 4_000_000
#: Distinct pairs of one hash function, and of all functions that workers hold at once.
SEGMENT, AT_ONCE = 250_000, 8_000_000
#: Vectors that one task adds up.
FAN = 16
#: Ids of the second vocabulary stay below this, so that a pair fits into one number.
PAIR = 1 << 32
#: How byte-level vocabularies of this kind cut texts before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COLUMNS = {
    "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
    "n_best": "long", "count_sum": "long", "groups_sha256": "string",
}


def byte_letters() -> dict[str, int]:
    """Letters by which byte-level vocabularies spell bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Side:
    """Tokens of one vocabulary over the bytes of some words in a row."""

    def __init__(self, ids: list[list[int]], sizes: np.ndarray):
        self.per_word = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, self.per_word.sum())
        self.ends = np.cumsum(sizes[self.ids])


class Overlay:
    """Both vocabularies' tokens of some words, laid over the same bytes.

    A link is a stretch of bytes without the end of any token in it: it lies in one token of
    each side, and no two stretches lie in the same two. A group ends where tokens of both end.
    """

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        size, word = len(a.per_word), np.repeat(np.arange(len(a.per_word)), a.per_word)
        ends = np.union1d(a.ends, b.ends)
        in_a = np.searchsorted(a.ends, ends)
        self.pairs = a.ids[in_a] * PAIR + b.ids[np.searchsorted(b.ends, ends)]
        self.word = word[in_a]
        self.common = np.intersect1d(a.ends, b.ends, assume_unique=True)
        groups = np.bincount(word[np.searchsorted(a.ends, self.common)], minlength=size)
        links = np.bincount(self.word, minlength=size)
        #: Tokens of a, tokens of b, groups and links of each word.
        self.counts = np.stack([a.per_word, b.per_word, groups, links], axis=1)

    def texts(self, labels: list[np.ndarray]) -> list[str]:
        """Each word's groups as text, ``a1,a2|b1;a3|b2,b3;``."""
        places, names = [], []
        for side, (tokens, own) in enumerate(((self.a, labels[0]), (self.b, labels[1]))):
            group = np.searchsorted(self.common, tokens.ends)
            last = self.common[group] == tokens.ends
            places.append(2 * group + side)
            names.append(own[last.astype(int), tokens.ids])
        ordered = np.concatenate(names)[np.argsort(np.concatenate(places), kind="stable")].tolist()
        ends = np.cumsum(self.a.per_word + self.b.per_word).tolist()
        return ["".join(ordered[start:end]) for start, end in zip([0, *ends], ends)]


class Aligner:
    """Aligns texts under a byte-level vocabulary (a) and a SentencePiece one (b).

    No token of either reaches over a single space between two visible characters into the
    word before it. Texts are cut there, and each distinct word of a chunk is aligned once.
    """

    def __init__(self, a_path: str, b_path: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(a_path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        before = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or before.get("type") != "ByteLevel" or merged != sorted(merged):
            raise ValueError(f"{a_path} is not a plain byte-level vocabulary in the order of its merges")
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in ids.items() if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError(f"{b_path} has pieces that reach over a space, which is not supported")
        a_bytes = dict.fromkeys(range(max(ids.values()) + 1), b"") | {i: t for t, i in ranks.items()}
        self.bytes = [
            [a_bytes[i] for i in sorted(a_bytes)],
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
             for i, p in enumerate(pieces)],
        ]
        self.sizes = [np.array(list(map(len, b))) for b in self.bytes]
        #: Each id as text, before more tokens of its side and as the last of its side in a group.
        self.labels = [
            np.array([[f"{i}{stop}" for i in range(len(b))] for stop in ("," + end)], object)
            for b, end in zip(self.bytes, "|;")
        ]
        self.cut = re.compile(r"(?<=\S) (?=\S)").split

    def overlay(self, words: list[str]) -> tuple[Overlay, np.ndarray]:
        """The words' overlay, each with a space before it, and whether both sides gave its bytes."""
        whole = [(" " + w).encode("utf-8", "replace") for w in words]
        ids = [self.a.encode_ordinary(" " + w) for w in words], self.b.encode(words, num_threads=1)
        good = np.ones(len(words), bool)
        spelt = lambda side, tokens: b"".join(map(self.bytes[side].__getitem__, tokens))
        if any(spelt(side, chain.from_iterable(ids[side])) != b"".join(whole) for side in (0, 1)):
            for i, text in enumerate(whole):
                if not spelt(0, ids[0][i]) == spelt(1, ids[1][i]) == text:
                    good[i], ids[0][i], ids[1][i] = False, [], []
        return Overlay(Side(ids[0], self.sizes[0]), Side(ids[1], self.sizes[1])), good

    def chunks(self, texts: pd.Series) -> Iterator[tuple[list[np.ndarray | None], Overlay]]:
        """(places of each text's words in the overlay, overlay) for some texts at a time.

        A text without tokens, by its own emptiness or because bytes differ, has None.
        """
        lengths = texts.str.len().fillna(0).cumsum().astype("int64")
        for _, some in texts.groupby((lengths // CHUNK).to_numpy()):
            parts = [self.cut(t) if t else [] for t in some]
            numbers = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
            overlay, good = self.overlay(list(numbers))
            places = [np.fromiter(map(numbers.__getitem__, p), np.int64, len(p)) for p in parts]
            yield [p if len(p) and good[p].all() else None for p in places], overlay


def aligner(paths: tuple[str, str]) -> Aligner:
    return worker_state(f"aligner {paths}", lambda: Aligner(*paths))


def _count_links(paths: tuple[str, str]):
    """Texts to (leaf, pair, links): how many links of each pair a task has seen."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaf = TaskContext.get().partitionId()
        for batch in batches:
            for places, overlay in aligner(paths).chunks(batch["text"]):
                used = [p for p in places if p is not None]
                if used:
                    times = np.bincount(np.concatenate(used), minlength=len(overlay.counts))[overlay.word]
                    pairs, at = np.unique(overlay.pairs, return_inverse=True)
                    links = np.bincount(at, times).astype(np.int64)
                    yield pd.DataFrame({"leaf": leaf, "pair": pairs, "links": links})[links > 0]

    return run


def _number(keys: pd.DataFrame) -> pd.DataFrame:
    """One segment's pairs to its hash function and the pairs in their numbered order."""
    pairs = keys["pair"].to_numpy()
    levels = build(pairs)
    ordered = np.empty_like(pairs)
    ordered[PerfectHash(levels).index(pairs)] = pairs
    row = (keys["segment"].iloc[0], [words.tobytes() for words in levels], ordered.tobytes())
    return pd.DataFrame([row], columns=["segment", "levels", "pairs"])


def hash_function(levels: list[bytes]) -> PerfectHash:
    return PerfectHash([np.frombuffer(words, np.uint64) for words in levels])


def _dense(key: tuple, counts: pd.DataFrame, functions: pd.DataFrame) -> pd.DataFrame:
    """The links that some leaves counted in one segment, as a vector in the order of its numbers."""
    size = len(functions["pairs"].iloc[0]) // 8
    vector = np.zeros(size, np.int64)
    np.add.at(vector, hash_function(functions["levels"].iloc[0]).index(counts["pair"].to_numpy()), counts["links"])
    return pd.DataFrame([(*key, vector.tobytes())], columns=["segment", "branch", "counts"])


def _added(key: tuple, vectors: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(v, np.int64) for v in vectors["counts"])
    return pd.DataFrame([(*key, total.tobytes())], columns=["segment", "branch", "counts"])


def link_counts(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """(segment, levels, pairs, counts): the corpus-wide links of every pair of ids, by hash."""
    counted = docs.select(F.col("text").cast("string").alias("text")).where("text <> ''")
    leaves = written(counted.mapInPandas(_count_links(paths), "leaf int, pair long, links long"), "pair-links")
    distinct = written(leaves.select("pair").distinct(), "pairs")
    size = distinct.agg(F.count("*"), F.lit(0)).first()[0]
    segment = F.pmod(F.xxhash64("pair"), F.lit(max(1, -(-size // SEGMENT)))).cast("int").alias("segment")
    functions = written(
        distinct.select(segment, "pair").groupBy("segment").applyInPandas(
            _number, "segment int, levels array<binary>, pairs binary"
        ),
        "pair-numbers",
    )
    branches = 1 + (leaves.agg(F.max("leaf")).first()[0] or 0) // FAN
    split = leaves.select(segment, F.expr(f"leaf div {FAN}").cast("int").alias("branch"), "pair", "links")
    # A function goes only to the branches that counted some of its pairs.
    met = functions.join(split.select("segment", "branch").distinct().toDF("segment", "branch"), "segment")
    shape = "segment int, branch int, counts binary"
    sums = written(
        split.groupBy("segment", "branch").cogroup(met.groupBy("segment", "branch")).applyInPandas(_dense, shape),
        "link-vectors",
    )
    while branches > 1:
        branches = -(-branches // FAN)
        upper = sums.withColumn("branch", F.expr(f"branch div {FAN}").cast("int"))
        sums = written(upper.groupBy("segment", "branch").applyInPandas(_added, shape), "link-vectors")
    return functions.join(sums.drop("branch"), "segment")


def highest_counts(counts: DataFrame) -> np.ndarray:
    """The highest count of any pair, by second id; as long as that vocabulary at most."""

    def run(batches):
        for batch in batches:
            for pairs, links in zip(batch["pairs"], batch["counts"]):
                ids, at = np.unique(np.frombuffer(pairs, np.int64) % PAIR, return_inverse=True)
                most = np.zeros(len(ids), np.int64)
                np.maximum.at(most, at, np.frombuffer(links, np.int64))
                yield pd.DataFrame({"id": ids, "most": most})

    found = counts.select("pairs", "counts").mapInPandas(run, "id long, most long").groupBy("id").agg(F.max("most"))
    rows = found.toPandas().to_numpy()
    highest = np.zeros(1 + rows[:, 0].max(initial=0), np.int64)
    highest[rows[:, 0]] = rows[:, 1]
    return highest


class LinkTable:
    """Counts of the pairs of some segments; pairs of other segments count nothing."""

    def __init__(self, rows: list, highest: np.ndarray):
        self.functions = [
            (hash_function(r["levels"]), np.frombuffer(r["pairs"], np.int64), np.frombuffer(r["counts"], np.int64))
            for r in rows
        ]
        self.highest = highest

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """Columns: whether a pair has its second id's highest count, and its count."""
        counts = np.zeros(len(pairs), np.int64)
        for function, keys, values in self.functions:
            at = function.index(pairs)
            counts += np.where(keys[at] == pairs, values[at], 0)
        return np.stack([(counts > 0) & (counts == self.highest[pairs % PAIR]), counts], axis=1).astype(np.int64)


def _measured(paths: tuple[str, str], table):
    """Texts to their numbers of tokens, groups and links, with the links' counts."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tool = aligner(paths)
        for batch in batches:
            out = []
            for places, overlay in tool.chunks(batch):
                found = np.zeros((len(overlay.counts), 2), np.int64)
                np.add.at(found, overlay.word, table.value(overlay.pairs))
                values = np.column_stack([overlay.counts, found])
                texts = overlay.texts(tool.labels)
                for own in places:
                    if own is None:
                        out.append((0, 0, 0, 0, 0, 0, ""))
                        continue
                    groups = "".join(map(texts.__getitem__, own))[:-1]
                    out.append((*values[own].sum(axis=0).tolist(), hashlib.sha256(groups.encode()).hexdigest()))
            yield pd.DataFrame(out, columns=list(COLUMNS))

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items()))


def aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row.

    ``docs`` has doc_id and text. Tokens of a byte-level vocabulary (``a_path``) for a space
    and the text are laid over those of a SentencePiece vocabulary (``b_path``), which adds
    that space itself. ``n_best`` counts links whose pair is the most frequent one of its
    second id in the whole table; ``count_sum`` adds up the frequencies of all links; the
    digest is that of the groups' text, ``a1,a2|b1;a3|b2,b3``. Strings of special tokens are plain
    text. Texts that are null or empty, and those that a vocabulary does not give back byte
    for byte, have no tokens: zeros and an empty digest. Repeated rows count and appear again;
    an empty table gives none; other columns are left out.

    Workers hold the counts of at most ``AT_ONCE`` pairs. Beyond that the texts are aligned
    once for each such share of the pairs, and the shares' sums are added up.
    """
    paths = (a_path, b_path)
    counts = written(link_counts(docs, paths), "link-counts")
    highest = highest_counts(counts)
    share = max(1, AT_ONCE // SEGMENT)
    shares = max(1, -(-counts.count() // share))
    state = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    for i in range(shares):
        rows = counts.where(F.col("segment").between(i * share, (i + 1) * share - 1)).collect()
        table = docs.sparkSession.sparkContext.broadcast(LinkTable(rows, highest))
        found = state.withColumn("found", _measured(paths, table)(F.col("text")))
        if i:
            sums = {c: F.col(c) + F.col(f"found.{c}") for c in ("n_best", "count_sum")}
            state = found.withColumns(sums).drop("found")
        else:
            state = found.select("doc_id", "text", "found.*")
        if i + 1 < shares:
            state = written(state, "aligned-share")
    return state.drop("text")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document under a byte-level and a SentencePiece vocabulary, token by token."""
    docs = read_table(spark, folder, "documents")
    return aligned(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
