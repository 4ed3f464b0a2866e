"""Fixity audit of web archives by Merkle trees over offset ranges.

Each archive file's records are hashed, the hashes of a range of offsets are
hashed together, and so on up to a root. Replicas with equal roots are equal.
Where roots differ, only the differing branches are compared, down to the records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamledger.llm.common import written

#: Bytes that a lowest node covers; each level above covers FAN of the one below.
RANGE_BYTES, FAN, LEVELS = 65_536, 16, 4
#: Consecutive page ids that go to one archive file.
PAGES_PER_FILE = 2_000


def warc_records(pages: DataFrame) -> DataFrame:
    """Archive pages (page_id, url, html) as WARC records: archive, offset, length, page_id, record.

    Records follow each other by page_id. Null url and html are written empty.
    Pages without an id go to an archive of their own, -1; repeated pages are
    written repeatedly.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), page,
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"),
    )
    rows = pages.select(
        F.coalesce(F.floor(F.col("page_id") / PAGES_PER_FILE), F.lit(-1)).cast("long").alias("archive"),
        F.col("page_id").cast("long"),
        F.concat(head, html, F.lit("\r\n\r\n")).cast("binary").alias("record"),
    ).withColumn("length", F.octet_length("record").cast("long"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(
        "archive", "offset", "length", "page_id", "record"
    )


def leaves(records: DataFrame) -> DataFrame:
    """SHA-256 of every record, with the range its offset lies in."""
    return records.select(
        "archive", "offset", F.octet_length("record").cast("long").alias("length"),
        F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"),
        F.floor(F.col("offset") / RANGE_BYTES).alias("node"),
    )


def tree(leaf: DataFrame) -> DataFrame:
    """All inner nodes (level, archive, node, hash) above the leaves; level LEVELS holds the roots."""
    joined = lambda by: F.sha2(
        F.concat_ws(" ", F.transform(F.sort_array(F.collect_list(F.struct(by, "hash"))), lambda x: F.concat_ws(":", *[x[c] for c in (by, "hash")]))), 256
    ).alias("hash")
    level = leaf.groupBy("archive", "node").agg(joined("offset"))
    levels = [level.select(F.lit(0).alias("level"), "archive", "node", "hash")]
    for n in range(1, LEVELS + 1):
        level = (
            level.withColumn("child", F.col("node")).withColumn("node", F.floor(F.col("node") / FAN))
            .groupBy("archive", "node").agg(joined("child"))
        )
        levels.append(level.select(F.lit(n).alias("level"), "archive", "node", "hash"))
    return reduce(DataFrame.unionAll, levels)


def _differences(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys at which the hashes differ or one side has none."""
    b = b.withColumnRenamed("hash", "other")
    return a.join(b, keys, "full").where(~F.col("hash").eqNullSafe(F.col("other")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas differ: archive, offset, lengths, hashes and ``damage``.

    Both tables have archive, offset and record. ``damage`` is ``changed``,
    ``missing`` (not in the replica) or ``extra`` (only there). A null record is
    hashed as empty. Rows with a null archive or offset are ignored, equal rows
    count once. Equal or empty replicas give an empty result.
    """
    placed = lambda df: df.where("archive IS NOT NULL AND offset IS NOT NULL")
    a, b = (written(leaves(placed(df)).distinct(), "leaves") for df in (original, replica))
    nodes_a, nodes_b = (written(tree(x), "tree") for x in (a, b))
    at = lambda nodes, n: nodes.where(F.col("level") == n).drop("level")
    differing = _differences(at(nodes_a, LEVELS), at(nodes_b, LEVELS), ["archive", "node"])
    for n in range(LEVELS - 1, -1, -1):
        branch = differing.select("archive", F.col("node").alias("parent"))
        below = lambda nodes: at(nodes, n).withColumn("parent", F.floor(F.col("node") / FAN)).join(
            branch, ["archive", "parent"], "left_semi"
        ).drop("parent")
        differing = _differences(below(nodes_a), below(nodes_b), ["archive", "node"])
        differing = written(differing.select("archive", "node"), "branches")
    inside = lambda leaf: leaf.join(differing, ["archive", "node"], "left_semi")
    x, y = inside(a).alias("x"), inside(b).drop("node").alias("y")
    found = x.join(y, ["archive", "offset"], "full").where("NOT (x.hash <=> y.hash)")
    return found.select(
        "archive", "offset", F.col("x.length").alias("length"), F.col("y.length").alias("replica_length"),
        F.col("x.hash").alias("hash"), F.col("y.hash").alias("replica_hash"),
        F.when(F.col("y.hash").isNull(), "missing").when(F.col("x.hash").isNull(), "extra").otherwise("changed").alias("damage"),
    )
