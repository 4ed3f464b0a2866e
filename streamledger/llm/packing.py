"""Best-fit packing of token sequences into fixed-length training sequences.

Which lengths share a sequence depends only on how many pieces there are of
each length, a table of at most ``capacity`` rows whatever the size of the
corpus. The plan is made from it: a long piece takes one, two or three others
that fill its sequence exactly, found by their length sums, as long as the
counts last; what remains is packed by best fit. Spark then numbers the pieces
of each length and looks their places up in the plan.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamledger.llm.common import read_table, tokenizer_file, written
from streamledger.llm.token_ids import encoder

CAPACITY = 2048
#: Pieces that are numbered together in one window.
WINDOW_ROWS = 100_000


class Slot(NamedTuple):
    """Places for the pieces of one length with numbers from ``first`` to before ``last``."""

    length: int
    first: int
    last: int
    sequence: int
    each: int
    offset: int


def exact_partners(counts: np.ndarray, gap: int) -> list[int]:
    """One, two or three lengths that are in stock and sum to ``gap``; [] if there are none.

    The largest first length is preferred, so that small pieces stay for later gaps.
    """
    if gap <= 0:
        return []
    if counts[gap]:
        return [gap]
    stock = counts[: gap + 1] > 0

    def pair(total: int, most: int) -> list[int]:
        a = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        good = a[stock[a] & stock[total - a] & ((2 * a != total) | (counts[a] > 1))] if len(a) else a
        return [int(good[0]), int(total - good[0])] if len(good) else []

    if two := pair(gap, gap - 1):
        return two
    for a in np.flatnonzero(stock)[::-1]:
        rest = gap - int(a)
        if 3 * a < gap:
            break
        if rest >= 2 and (two := pair(rest, int(a))):
            if two.count(int(a)) < counts[a]:
                return [int(a), *two]
    return []


def plan_sequences(stock: dict[int, int], capacity: int) -> list[Slot]:
    """Places for all pieces, given the number of pieces of each length."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in stock.items():
        counts[length] = n
    used, slots, sequence = np.zeros_like(counts), [], 0
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            lengths = {longest: 1}
            partners = exact_partners(counts, capacity - longest)
            for partner in partners:
                lengths[partner] = lengths.get(partner, 0) + 1
            counts[longest] += 1
            gap = 0 if partners else capacity - longest
            while gap:  # best fit: the longest piece that the gap takes, again and again
                left = counts[1 : gap + 1] - [lengths.get(k, 0) for k in range(1, gap + 1)]
                fits = np.flatnonzero(left > 0)
                if not len(fits):
                    break
                best = int(fits[-1]) + 1
                n = min(gap // best, int(left[best - 1]))
                lengths[best] = lengths.get(best, 0) + n
                gap -= n * best
            times = min(int(counts[k]) // n for k, n in lengths.items())
            offset = 0
            for k, n in lengths.items():
                slots.append(Slot(k, int(used[k]), int(used[k]) + times * n, sequence, n, offset))
                used[k] += times * n
                counts[k] -= times * n
                offset += k * n
            sequence += times
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Pieces of a sequence follow each other without gaps from offset 0. Rows
    whose length is null or out of range raise an error. Equal rows are packed
    as pieces of their own. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    good = F.col("length").between(1, capacity)
    rows = pieces.withColumn(
        "length",
        F.when(good, F.col("length").cast("long")).otherwise(
            F.raise_error(F.lit(f"a piece's length must be from 1 to {capacity}"))
        ),
    ).drop("sequence_id", "offset")
    # A common length is numbered in many groups, each after the ones before.
    groups = 1 + rows.count() // window_rows
    rows = written(rows.withColumn("_group", F.floor(F.rand(7) * groups)), "pieces")
    sizes = written(rows.groupBy("length", "_group").agg(F.count("*").alias("n")), "lengths")
    stock = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("n")).collect()}
    slots = spark.createDataFrame(
        plan_sequences(stock, capacity),
        "length long, first long, last long, sequence long, each long, at long",
    )
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")
    )
    in_group = Window.partitionBy("length", "_group").orderBy(F.lit(0))
    numbered = rows.withColumn("_rank", F.row_number().over(in_group) - 1)
    numbered = numbered.join(starts, ["length", "_group"])
    rank = F.col("_before") + F.col("_rank")
    turn = rank - F.col("first")
    # The plan has a few rows for each length, at most thousands in all.
    placed = numbered.join(
        F.broadcast(slots.withColumnRenamed("length", "_length")),
        (F.col("length") == F.col("_length")) & (rank >= F.col("first")) & (rank < F.col("last")),
    )
    return placed.withColumns(
        {
            "sequence_id": F.col("sequence") + F.floor(turn / F.col("each")),
            "offset": F.col("at") + turn % F.col("each") * F.col("length"),
        }
    ).select(*rows.drop("_group").columns, "sequence_id", "offset")


def cut_documents(
    docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Token pieces of (doc_id, text): doc_id, piece, start, length and ids.

    ``end_id`` follows each document. Only documents of more than ``capacity``
    ids are cut. ``ids`` holds little-endian unsigned 32-bit integers. Null
    text counts as empty and gives one piece with the end id; rows keep their
    doc_id, null or repeated.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches):
        import pyarrow as pa

        encode = encoder(vocabulary).encode
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = encode(text.as_py()) + end
                    rows += [
                        (doc_id, at // width, at // 4, len(cut := ids[at : at + width]) // 4, cut)
                        for at in range(0, len(ids), width)
                    ]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary"
    )


def join_sequences(packed: DataFrame) -> DataFrame:
    """Training sequences (sequence_id, ids) from packed pieces that carry their ``ids``.

    A sequence has at most ``capacity`` pieces, so each group is small.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(
        parts, F.lit(b"").cast("binary"), lambda whole, part: F.concat(whole, part["ids"])
    )
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Place of every piece of every document, with the checksum of its ids."""
    pieces = cut_documents(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(written(pieces, "cut-documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
