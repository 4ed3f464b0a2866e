"""Hard negatives for contrastive training, by slots between the positives' score limits.

Every anchor has a few positives: its best-scoring rows of the same label. A hard negative
of a positive is a row of another label whose score lies in a window below the positive's.
The windows of one anchor overlap, so they are not searched one by one. Their upper limits
cut the scores into slots, each row falls into one slot, and only the best rows of each slot
are kept, first within a block of rows and then over all blocks. Read from the highest slot
down, the kept rows are in order of score: what a positive may use is a suffix of that list,
and its window's answer the first few rows of the suffix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamledger.llm.common import written

POSITIVES, NEGATIVES = 5, 10
#: Window of a negative's score, in hundredths of the positive's.
LOWEST, HIGHEST = 30, 90
SCALE = 256
#: Rows and anchors that one task compares at once.
ROWS, ANCHORS = 20_000, 2_000
#: Anchors whose scores are held in memory together.
CHUNK = 128
LONG = 2**63 - 1


def matrix(parts: pd.Series) -> np.ndarray:
    """Vectors, kept as bytes of doubles, as a matrix."""
    return np.frombuffer(b"".join(parts), float).reshape(len(parts), -1)


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers, cut off at the ends of 64 bits."""
    reach = np.abs(anchors).max() * np.abs(rows).max() * rows.shape[1]
    if reach < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(anchors) @ whole(rows).T, -LONG - 1, LONG).astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest allowed scores, highest first, ties by place."""
    at = np.flatnonzero(allowed)
    if len(at) > 4 * count:
        least = np.partition(scores[at], len(at) - count)[len(at) - count]
        at = at[scores[at] >= least]
    # The complement falls as a score rises and never overflows.
    return at[np.argsort(~scores[at], kind="stable")][:count]


def _compared(pick, columns: list[str]):
    """Cogrouped rows and anchors of one block pair to the rows that ``pick`` gives per anchor."""

    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(anchors):
            rows = rows.sort_values(["vec_id", "label", "vector"]).drop_duplicates("vec_id")
            ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"])
            for at in range(0, len(anchors), CHUNK):
                some = anchors.iloc[at : at + CHUNK]
                for anchor, scores in zip(some.itertuples(), inner_products(matrix(some["vector"]), vectors)):
                    out.extend(pick(anchor, scores, ids, labels))
        return pd.DataFrame(out, columns=columns)

    return run


def _positives(count: int):
    def pick(anchor, scores, ids, labels):
        for i in best(scores, (labels == anchor.label) & (ids != anchor.vec_id), count):
            yield anchor.vec_id, ids[i], scores[i]

    return pick


def _slotted(count: int):
    """Best rows of other labels in each slot; slot n takes what n of the limits let through."""

    def pick(anchor, scores, ids, labels):
        limits = np.asarray(anchor.limits, np.int64)
        slots = len(limits) - np.searchsorted(limits[::-1], scores, side="left")
        other = (labels != anchor.label) & (scores >= anchor.lowest)
        for slot in range(1, len(limits) + 1):
            for i in best(scores, other & (slots == slot), count):
                yield anchor.vec_id, slot, ids[i], scores[i]

    return pick


def _top(df: DataFrame, keys: list[str], row: str, count: int) -> DataFrame:
    """The ``count`` best rows of each key; they are picked before and after the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), row)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _against_all(rows: DataFrame, anchors: DataFrame, blocks: int, pick, schema: str) -> DataFrame:
    """Compare every anchor with every row, a block of each at a time."""
    dealt = max(1, -(-anchors.count() // ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Copies of an id fall into one block, where only one of them counts.
    left = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                       every(dealt).alias("deal"), "vec_id", "label", "vector")
    right = anchors.select(every(blocks).alias("block"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(dealt)).cast("int").alias("deal"), *anchors.columns)
    names = [field.split()[0] for field in schema.split(", ")]
    return left.groupBy("block", "deal").cogroup(right.groupBy("block", "deal")).applyInPandas(
        _compared(pick, names), schema
    )


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have vec_id, embedding and label; anchors are rows of ``vectors``. Vectors are
    compared by the inner product of their parts times 256, rounded down. For each anchor and each of
    its ``positives`` best rows of the same label, the ``negatives`` best rows of other labels
    with 30 to 90 hundredths of the positive's score are returned; ties go to the smaller
    vec_id. Rows with a null id or label, or a vector that is null, empty, of another length
    than most or has null or non-finite parts, take no part. Of several rows with one id, the
    one with the smallest label and vector counts. Scores beyond 64 bits are cut off there. An
    anchor without positives, and a positive without negatives, gives no row.
    """
    made = written(_scaled(vectors), "scaled-vectors")
    lengths = made.groupBy(F.octet_length("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = made.where(F.octet_length("vector") == lengths["n"])
    blocks = max(1, -(-rows.count() // ROWS))
    first = F.min(F.struct("label", "vector"))
    asked = written(
        _scaled(anchors).where(F.octet_length("vector") == lengths["n"])
        .groupBy("vec_id").agg(first.alias("row")).select("vec_id", "row.*"),
        "anchors",
    )
    found = _against_all(rows, asked, blocks, _positives(positives), "anchor_id long, vec_id long, score long")
    chosen = written(_top(found, ["anchor_id"], "vec_id", positives), "positives")
    # An upper limit is the highest whole score inside the window; positives are in falling order.
    exact = F.col("score").cast("decimal(38,0)")
    upper, lower = F.floor(exact * HIGHEST / 100).cast("long"), F.ceil(exact * LOWEST / 100).cast("long")
    windows = chosen.select("anchor_id", "vec_id", "rank", "score", upper.alias("upper"), lower.alias("lower"))
    limits = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "upper"))), lambda x: x["upper"]).alias("limits"),
        F.min("lower").alias("lowest"),
    )
    slotted = _against_all(
        rows, asked.join(limits, "vec_id"), blocks, _slotted(negatives),
        "anchor_id long, slot int, vec_id long, score long",
    )
    kept = _top(slotted, ["anchor_id", "slot"], "vec_id", negatives)
    falling = kept.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("slot"), F.col("rank"), "vec_id", "score"))).alias("falling")
    )
    # Slots fall from the highest scores, so a positive's rows are the suffix from its own slot on.
    suffix = F.slice(F.filter("falling", lambda x: x["slot"] >= F.col("place")), 1, negatives)
    answers = windows.withColumnRenamed("rank", "place").join(falling, "anchor_id").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "lower",
        F.posexplode(suffix).alias("at", "row"),
    )
    return answers.where(F.col("row.score") >= F.col("lower")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.vec_id").alias("negative_id"),
        "positive_score", F.col("row.score").alias("negative_score"),
    )


def _scaled(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of usable rows; vectors as bytes of whole numbers kept as doubles."""
    parts = F.col("embedding").cast("array<double>")
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    pack = F.pandas_udf(
        lambda column: column.map(lambda v: np.floor(np.asarray(v, float) * SCALE).tobytes()), "binary"
    )
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable & (F.size("embedding") > 0))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), pack(parts).alias("vector"))
