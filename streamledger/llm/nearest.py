"""Approximate nearest neighbours by multiprobe p-stable hashing with exact reranking.

Every vector is projected on a few random lines cut into equal steps; the step
numbers are its bucket. A query looks into its own bucket and into those it would
fall into if it moved over the nearest step borders, closest first. Candidates of
all tables are ranked by their exact distance. The step width follows the distance
of tenth neighbours in a sample, so that a neighbour rarely lies two steps away.
Queries that find too few, as isolated vectors among dense groups do, look again
with steps fitted on them, and what is still short is compared with every vector.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamledger.llm.common import read_table, written

TABLES, LINES, PROBES = 2, 4, 40
#: Vectors that the step width is fitted on.
FIT_VECTORS = 4_000
WIDTH = 1.7
#: Vectors of one bucket that are compared in one task; larger buckets are dealt out.
BLOCK = 20_000
SEED = 11


def probes(place: np.ndarray, count: int) -> list[tuple[int, ...]]:
    """Buckets around a point (in steps), by the squared distance to reach them."""
    base = np.floor(place).astype(int)
    reached = [(0.0, ())]
    for own, at in zip(base.tolist(), (place - base).tolist()):
        moves = ((0.0, own), (at**2, own - 1), ((1 - at) ** 2, own + 1))
        reached = heapq.nsmallest(
            count, [(cost + step, (*path, to)) for cost, path in reached for step, to in moves]
        )
    return [path for _, path in reached]


class Hashes:
    """Random lines of all tables for one dimension and step width."""

    def __init__(self, dimension: int, width: float):
        draw = np.random.default_rng(SEED)
        self.lines = draw.normal(size=(dimension, TABLES * LINES)) / width
        self.shift = draw.uniform(size=TABLES * LINES)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Steps along each line, by vector, table and line."""
        return (vectors @ self.lines + self.shift).reshape(-1, TABLES, LINES)


def tenth_distance(vectors: np.ndarray, some: np.ndarray | None = None) -> float:
    """Median distance to the tenth neighbour among different vectors of a sample, from ``some`` of them."""
    vectors = np.unique(vectors, axis=0)
    some = vectors[:: 1 + len(vectors) // 300] if some is None else some
    far = np.sqrt(np.maximum((some**2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * some @ vectors.T, 0))
    return float(np.median(np.sort(far, axis=1)[:, min(10, len(vectors) - 1)])) or 1.0


def _buckets(hashes: Hashes, count: int):
    """Rows (bucket, vec_id, vector) for the first ``count`` buckets of each table."""

    def run(batches):
        for batch in batches:
            vectors = np.stack(batch["embedding"]).astype(float)
            buckets, ids, raw = [], [], []
            for vec_id, vector, places in zip(batch["vec_id"], vectors, hashes.places(vectors)):
                data = vector.tobytes()
                for table, place in enumerate(places):
                    for path in probes(place, count):
                        buckets.append(",".join(map(str, (table, *path))))
                        ids.append(vec_id)
                        raw.append(data)
            yield pd.DataFrame({"bucket": buckets, "vec_id": ids, "vector": raw})

    return run


def _closest(k: int):
    """The k closest vectors of one block for each query that looks into it."""

    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(queries):
            rows = rows.sort_values("vec_id")
            ids = rows["vec_id"].to_numpy()
            vectors = np.frombuffer(b"".join(rows["vector"]), float).reshape(len(rows), -1)
            for query_id, raw in zip(queries["vec_id"], queries["vector"]):
                away = np.sqrt(((vectors - np.frombuffer(raw, float)) ** 2).sum(axis=1))
                away[ids == query_id] = np.inf
                for i in np.argsort(away, kind="stable")[:k]:
                    if away[i] < np.inf:
                        out.append((query_id, ids[i], away[i]))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return run


def _looked_up(index: DataFrame, asked: DataFrame, k: int, block: int) -> DataFrame:
    """(query_id, vec_id, score) of the closest rows in the buckets that each query looks into."""
    sizes = index.groupBy("bucket").agg(F.ceil(F.count("*") / block).alias("blocks"))
    sizes = written(sizes, "bucket-sizes")
    index = index.join(sizes, "bucket").select(
        "bucket", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), "vec_id", "vector"
    )
    asked = asked.join(sizes.toDF("bucket", "dealt"), "bucket").select(
        "bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("dealt") - 1)).alias("block"),
        "vec_id", "vector",
    )
    found = index.groupBy("bucket", "block").cogroup(asked.groupBy("bucket", "block")).applyInPandas(
        _closest(k), "query_id long, vec_id long, score double"
    )
    return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` closest rows of each query."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.select("query_id", "vec_id", "score").distinct().withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _short(asked: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Queries with fewer than ``k`` rows found."""
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    return written(asked.join(full, "vec_id", "left_anti"), "short-queries")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query.

    Both tables have vec_id and embedding. ``score`` is the Euclidean distance in
    double precision; a query is never its own neighbour; ties go to the smaller
    vec_id. A query has fewer than ``k`` only if the table has no more. Rows with a null id, and vectors that are null, zero, of another
    length than most or with null or non-finite parts, take no part. Repeated
    rows count once. Without usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = lambda df: df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).where(F.col("vec_id").isNotNull() & real & F.exists("embedding", lambda x: x != 0))
    rows = usable(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(FIT_VECTORS).toPandas()["embedding"]
    if sample.empty:
        return spark.createDataFrame([], schema)
    length = int(sample.map(len).mode()[0])
    fitted = np.stack(sample[sample.map(len) == length])
    hashes = Hashes(length, WIDTH * tenth_distance(fitted))
    # Of equal vectors, no answer names more than the first k besides the query itself.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.where(F.size("embedding") == length).withColumn("_copy", F.row_number().over(first))
    made = "bucket string, vec_id long, vector binary"
    rows = rows.where(F.col("_copy") <= k + 1).drop("_copy")
    index = written(rows.mapInPandas(_buckets(hashes, 1), made).distinct(), "buckets")
    asked = usable(queries).where(F.size("embedding") == length).dropDuplicates(["vec_id"])
    found = written(_looked_up(index, asked.mapInPandas(_buckets(hashes, PROBES), made), k, block), "neighbours")
    short = _short(asked, found, k)
    some = short.limit(300).toPandas()["embedding"]
    if some.empty:
        return found
    wide = Hashes(length, WIDTH * tenth_distance(fitted, np.stack(some)))
    again = _looked_up(
        written(rows.mapInPandas(_buckets(wide, 1), made).distinct(), "wide-buckets"),
        short.mapInPandas(_buckets(wide, PROBES), made), k, block,
    )
    found = written(_ranked(found.unionByName(again), k), "more-neighbours")
    # One bucket for all: every vector is in the first table once.
    whole = index.where(F.col("bucket").startswith("0,")).withColumn("bucket", F.lit("all"))
    left = _short(short, found, k).mapInPandas(_buckets(hashes, 1), made)
    left = left.where(F.col("bucket").startswith("0,")).withColumn("bucket", F.lit("all"))
    return _ranked(found.unionByName(_looked_up(whole, left, k, block)), k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth vector, among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
