"""The live orders table: one row per order id, merged batch by batch.

Rows live in buckets by a hash of their id. A micro-batch rewrites only the buckets it
touches, each as a new version, and then records which version of every bucket counts. That
record is the commit: until it is written readers see the table of the batch before, a merge
that was cut off is simply done again, and a batch delivered again after its commit is known
and left out. No version is changed after its commit; those that no record names any more can
be removed by the storage's own expiry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.columns import iso_millis
from streamledger.operators import ingest, orders
from streamledger.schemas import ENVELOPE_COLUMNS
from streamledger.streaming.jobs import BatchFn, create_batch_table, read_batch_log, write_batch

BUCKETS = 16
ROWS = "id string, update_ms bigint, messages bigint"
VERSIONS = "bucket int, version bigint"


def _versions(spark: SparkSession, table: str, batch_id: int | None = None) -> dict[int, int]:
    """Version of each bucket that holds rows, after ``batch_id`` or the last batch merged.

    At most one entry per bucket. Raises KeyError for a batch that was never merged.
    """
    log = read_batch_log(spark, f"{table}/versions", VERSIONS)
    if batch_id is None:
        batch_id = log.agg(F.max("batch_id")).first()[0]
        if batch_id is None:
            return {}
    rows = log.where(F.col("batch_id") == batch_id).collect()
    if not rows:
        raise KeyError(batch_id)
    return {r["bucket"]: r["version"] for r in rows if r["version"] is not None}


def _read_buckets(spark: SparkSession, table: str, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], ROWS)
    paths = [f"{table}/rows/version={v}/bucket={b}" for b, v in sorted(versions.items())]
    return spark.read.schema(ROWS).parquet(*paths)


def merge_live(rows: DataFrame, batch_id: int, table: str, buckets: int = BUCKETS) -> None:
    """Merge one micro-batch of (id, update) into the live table.

    The greatest update of an id wins and its messages are counted. Each batch counts once,
    however often and in whatever order batches are delivered again. ``buckets`` must stay
    the same for the life of the table; choose it so that a bucket suits one task.
    """
    spark = rows.sparkSession
    create_batch_table(spark, f"{table}/versions", VERSIONS)
    try:
        _versions(spark, table, batch_id)
        return
    except KeyError:
        before = _versions(spark, table)
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    new = rows.groupBy("id").agg(F.max("update").alias("update_ms"), F.count("*").alias("messages")).persist()
    try:
        touched = [r[0] for r in new.select(bucket).distinct().collect()]
        old = _read_buckets(spark, table, {b: before[b] for b in touched if b in before})
        # One shuffle, by bucket, serves both the merge and the write.
        dealt = old.unionByName(new).withColumn("bucket", bucket).repartition(buckets, "bucket")
        merged = dealt.groupBy("bucket", "id").agg(
            F.max("update_ms").alias("update_ms"), F.sum("messages").alias("messages")
        )
        merged.write.partitionBy("bucket").mode("overwrite").parquet(f"{table}/rows/version={batch_id}")
    finally:
        new.unpersist()
    after = before | dict.fromkeys(touched, batch_id)
    write_batch(
        spark.createDataFrame([(b, after.get(b)) for b in range(buckets)], VERSIONS), f"{table}/versions", batch_id
    )


def merge_batch(table: str, quarantine: str, buckets: int = BUCKETS) -> BatchFn:
    """foreachBatch function that merges ORDER messages into the live table.

    Undecodable messages and updates outside years 1 to 9999 go to ``quarantine``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = ingest.decode_orders(batch, keep=ENVELOPE_COLUMNS).persist()
        try:
            valid, rejects = ingest.split_rejects(decoded)
            judged = orders.live_rows_with_errors(orders.order_type_filter(valid))
            error = F.col("__live_error")
            bad = judged.where(error.isNotNull()).select(*ENVELOPE_COLUMNS, error.alias("reason"))
            write_batch(rejects.select(*ENVELOPE_COLUMNS, "reason").unionByName(bad), quarantine, batch_id)
            merge_live(judged.where(error.isNull()).select("id", "update"), batch_id, table, buckets)
        finally:
            decoded.unpersist()

    return handle


def read_live(spark: SparkSession, table: str) -> DataFrame:
    """(id, update_ms, updated, messages) of the live table after its last merged batch."""
    rows = _read_buckets(spark, table, _versions(spark, table))
    return rows.select("id", "update_ms", iso_millis(F.col("update_ms")).alias("updated"), "messages")
