"""Streaming jobs over topics: routing, loading, auditing, deduplication.

Sinks are written so that a replayed micro-batch changes nothing: each
micro-batch writes into a partition of its own query and batch with dynamic
partition overwrite, so when a query restarts after writing a batch but
before recording it, the replay replaces the same partition. A query's
checkpoint is its subscription: a restart resumes at the first unhandled
input file and no row is lost or repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamledger.functions.columns import utf8_lossy
from streamledger.operators import ingest, routing
from streamledger.schemas import ENVELOPE_COLUMNS
from streamledger.sinks import tables
from streamledger.sources import topics

BatchFn = Callable[[DataFrame, int], None]
BATCH_KEYS = ("writer", "batch_id")
BATCH_KEY_TYPES = "writer string, batch_id bigint"


def writer_id(spark: SparkSession) -> str:
    """Id of the streaming query that runs the current micro-batch.

    Spark keeps it in the query's checkpoint, so it outlives restarts and no
    two checkpoints share it. Outside a stream it is ``batch``.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows into ``table``.

    The table (a Parquet folder or a catalog table) is partitioned by
    ``writer`` and ``batch_id``: a replayed batch replaces its own partition,
    and queries that share a table never touch each other's. A plain Parquet table
    without these columns gets each batch's files once (see ``tables.append_once``).
    Tables of other kinds are appended to; there, a batch that is replayed after a
    crash between write and commit appears twice.
    """
    spark, writer = rows.sparkSession, writer_id(rows.sparkSession)
    keyed = not tables.is_path(table) and set(BATCH_KEYS) <= set(spark.table(table).columns)
    location = None if keyed else tables.plain_location(spark, table)
    if location is not None:
        tables.append_once(rows, table, location, f"{writer}/{batch_id}")
        return
    if tables.is_path(table):
        tagged = rows.withColumns({"writer": F.lit(writer), "batch_id": F.lit(batch_id).cast("bigint")})
        out = tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        out.partitionBy(*BATCH_KEYS).parquet(table)
        return
    columns = spark.table(table).columns
    if not set(BATCH_KEYS) <= set(columns):
        tables.append_existing(rows, table)
        return
    # A static partition spec replaces exactly this batch's partition.
    names = ", ".join(f"`{c}`" for c in columns if c not in BATCH_KEYS)
    view = f"batch_rows_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (writer = '{writer}', batch_id = {int(batch_id)}) "
            f"SELECT {names} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def start(
    stream: DataFrame,
    batch_fn: BatchFn,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a foreachBatch query; ``trigger`` defaults to availableNow."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run(stream: DataFrame, batch_fn: BatchFn, checkpoint: str, trigger: dict | None = None) -> None:
    """Run a foreachBatch query to the end of the available input."""
    query = start(stream, batch_fn, checkpoint, trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def drain(stream: DataFrame, work: str) -> DataFrame:
    """Consume a stream to the end into a Parquet file sink and read it back.

    The file sink is exactly-once on its own (its log lists committed files).
    """
    out, chk = f"{work}/out", f"{work}/checkpoint"
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", chk)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.parquet(out)


# ---- customer routing ---------------------------------------------------------

def routing_batch(
    fmt: str,
    adult_table: str,
    young_table: str,
    quarantine: str | None = None,
    country: str = routing.DEFAULT_COUNTRY,
    threshold: int = routing.DEFAULT_THRESHOLD,
    legacy_country: bool = False,
    record_format: bool = False,
) -> BatchFn:
    """foreachBatch function of a customer routing job for one wire format.

    Decodes the batch once, appends adult and young rows to their tables
    and rejects (with a reason) to the quarantine. ``record_format`` adds the
    wire format to each row, for tables that several formats share.
    """
    decoder = ingest.CUSTOMER_DECODERS[fmt]

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decoder(batch, keep=ENVELOPE_COLUMNS).persist()
        try:
            valid, rejects = ingest.split_rejects(decoded)
            routed = routing.routed_rows(
                routing.age_split(routing.resident_filter(valid, country), threshold), legacy_country
            )
            if record_format:
                routed = routed.withColumn("format", F.lit(fmt))
            for route, table in (("adult", adult_table), ("young", young_table)):
                rows = routed.where(F.col("route") == route).drop("route")
                write_batch(rows, table, batch_id)
            if quarantine is not None:
                write_batch(
                    rejects.select(F.lit(fmt).alias("topic"), *ENVELOPE_COLUMNS, "reason"),
                    quarantine,
                    batch_id,
                )
        finally:
            decoded.unpersist()

    return handle


def require_tables(spark: SparkSession, *names: str) -> None:
    """Fail before starting when a target table is missing."""
    for name in names:
        if not tables.table_exists(spark, name):
            raise tables.MissingTableError(f"table {name} does not exist")


def create_batch_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create an empty table for streaming jobs to append to; see ``write_batch``."""
    if tables.table_exists(spark, table):
        return
    empty = spark.createDataFrame([], f"{schema}, {BATCH_KEY_TYPES}").write.partitionBy(*BATCH_KEYS)
    if tables.is_path(table):
        empty.mode("append").parquet(table)
    else:
        empty.format("parquet").saveAsTable(table)


def read_batch_table(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """Rows of a batch-partitioned table without its partition columns.

    ``schema`` (without them) lets an empty table be read too.
    """
    if not tables.is_path(table):
        return spark.table(table).drop(*BATCH_KEYS)
    if schema is not None:
        return spark.read.schema(f"{schema}, {BATCH_KEY_TYPES}").parquet(table).drop(*BATCH_KEYS)
    return spark.read.parquet(table).drop(*BATCH_KEYS)


def read_batch_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A batch-partitioned log with its batch_id column, readable when empty."""
    return spark.read.schema(f"{schema}, {BATCH_KEY_TYPES}").parquet(path).drop("writer")


def route_topic(
    spark: SparkSession, topic: str, fmt: str, work: str, schema: str, checkpoint: str | None = None, **options
) -> None:
    """Route a topic's customers into ``<work>/adult`` and ``<work>/young`` to the end of its input.

    Several topics may share ``work``; each needs a checkpoint of its own.
    """
    adult, young = f"{work}/adult", f"{work}/young"
    for table in (adult, young):
        create_batch_table(spark, table, schema)
    handler = routing_batch(fmt, adult, young, f"{work}/quarantine", **options)
    run(topics.subscribe(spark, topic), handler, checkpoint or f"{work}/checkpoint-{fmt}")


def routed_tables(spark: SparkSession, work: str, schema: str) -> DataFrame:
    """The adult and young tables under ``work``, with the route of each row."""
    adult, young = (
        read_batch_table(spark, f"{work}/{r}", schema).select(F.lit(r).alias("route"), "*")
        for r in ("adult", "young")
    )
    return adult.unionByName(young)


# ---- loading, auditing, deduplication ----------------------------------------

def load_customers_batch(table: str, quarantine: str | None = None) -> BatchFn:
    """foreachBatch function loading attribute customers into a customer table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = ingest.decode_attribute_customers(batch, keep=ENVELOPE_COLUMNS).persist()
        try:
            valid, rejects = ingest.split_rejects(decoded)
            write_batch(routing.customer_rows(valid), table, batch_id)
            if quarantine is not None:
                write_batch(rejects.select(*ENVELOPE_COLUMNS, "reason"), quarantine, batch_id)
        finally:
            decoded.unpersist()

    return handle


def audit_rows(stream: DataFrame, topic: str) -> DataFrame:
    """(topic, message_id, publish_time, text, attributes) of every message.

    Payloads are shown as UTF-8 with bad sequences replaced; a null payload
    reads ''; a null attribute map becomes an empty map. Nothing is filtered.
    """
    return stream.select(
        F.lit(topic).alias("topic"),
        "message_id",
        "publish_time",
        F.coalesce(utf8_lossy(F.col("data")), F.lit("")).alias("text"),
        F.coalesce(F.col("attributes"), F.create_map().cast("map<string,string>")).alias("attributes"),
    )


def audit_batch(table: str, topic: str) -> BatchFn:
    """foreachBatch function appending one topic's messages to the shared audit table.

    Each topic's query owns its partitions of the table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(audit_rows(batch, topic), table, batch_id)

    return handle


def first_deliveries(stream: DataFrame, seen_for: str | None = None) -> DataFrame:
    """Drop redeliveries: one row per message_id, the first delivery kept.

    Streaming: the ids seen are kept in the state store for ``seen_for``
    (a watermark delay on publish time; None keeps them for the life of
    the query). Batch: an ordinary distinct on message_id.
    """
    if stream.isStreaming and seen_for is not None:
        stream = stream.withWatermark("publish_time", seen_for)
        return stream.dropDuplicatesWithinWatermark(["message_id"])
    return stream.dropDuplicates(["message_id"])
