"""Streaming jobs over a folder of envelope tables.

Each function runs its streaming queries over everything the topic holds
(``availableNow``), with checkpoints and outputs in a fresh folder under
the shared root, and returns the outputs read back as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.operators import orders
from streamledger.plans.common import table_path
from streamledger.schemas import AUDIT_TABLE, CUSTOMER_TABLE, LIVE_ORDERS_TABLE, ROUTED_TABLE
from streamledger.session import fresh_dir, prepare
from streamledger.sources import topics
from streamledger.streaming import jobs, live_table
from streamledger.streaming.speed_layer import (
    SpeedLayerPaths,
    final_archive,
    pane_log,
    run_to_end,
)

# Reference SQL (DuckDB) for the topic reads.
ORDER_TOPIC_SQL = "SELECT message_id, publish_time, data, attributes FROM order_msgs"

ATTRIBUTE_TOPIC_FROM_START_SQL = """
SELECT message_id, publish_time, data, attributes FROM customer_attr_msgs
WHERE publish_time >= TIMESTAMPTZ '2024-03-15 00:00:00+00'"""

FIRST_DELIVERIES_SQL = """
SELECT message_id, publish_time, data, attributes FROM order_msgs
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY publish_time) = 1"""

CUSTOMER_TOPICS = {
    "customer_attr_msgs": "attributes",
    "customer_proto_msgs": "protobuf",
    "customer_avro_msgs": "avro",
}


def _topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return topics.subscribe(spark, table_path(folder, name))


def subscription_scan(spark: SparkSession, folder: str, subscription: str | None = None) -> DataFrame:
    """Envelopes of the order topic read through a named subscription."""
    work = subscription or fresh_dir(spark, "subscription")
    return jobs.drain(_topic(spark, folder, "order_msgs"), work)


def topic_scan_from_start(
    spark: SparkSession, folder: str, start: dt.datetime | None = None
) -> DataFrame:
    """Customer attribute envelopes published at or after ``start``, fresh reader."""
    start = start or dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)
    stream = topics.scan_from(_topic(spark, folder, "customer_attr_msgs"), start)
    return jobs.drain(stream, fresh_dir(spark, "topic-scan"))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Order envelopes with broker redeliveries removed, first delivery kept."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        stream = jobs.first_deliveries(_topic(spark, folder, "order_msgs"))
        return jobs.drain(stream, fresh_dir(spark, "dedupe"))
    finally:
        spark.conf.set(key, before) if before else spark.conf.unset(key)


def _route_topic(
    spark: SparkSession, folder: str, topic: str, work: str, legacy_country: bool = False
) -> DataFrame:
    path, fmt = table_path(folder, topic), CUSTOMER_TOPICS[topic]
    jobs.route_topic(spark, path, fmt, work, ROUTED_TABLE, legacy_country=legacy_country)
    return jobs.routed_tables(spark, work, ROUTED_TABLE)


def route_attribute_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream attribute customers, keep residents, append to adult or young."""
    return _route_topic(spark, folder, "customer_attr_msgs", fresh_dir(spark, "route-attr"))


def route_protobuf_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream proto2 customers, keep residents, append to adult or young."""
    return _route_topic(spark, folder, "customer_proto_msgs", fresh_dir(spark, "route-proto"))


def route_avro_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Avro customers, keep residents, append to adult or young."""
    return _route_topic(spark, folder, "customer_avro_msgs", fresh_dir(spark, "route-avro"))


def route_customers_all_formats(spark: SparkSession, folder: str) -> DataFrame:
    """All three customer topics routed into one adult and one young table.

    Each topic has its own checkpoint, and each row records its format.
    """
    work, schema = fresh_dir(spark, "route-all"), f"{ROUTED_TABLE}, format string"
    for topic, fmt in CUSTOMER_TOPICS.items():
        jobs.route_topic(spark, table_path(folder, topic), fmt, work, schema, record_format=True)
    routed = jobs.routed_tables(spark, work, schema)
    return routed.select("format", *[c for c in routed.columns if c != "format"])


def load_customers(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    start: dt.datetime | None = None,
) -> DataFrame:
    """Every attribute customer loaded into a customer table, created if missing.

    Reads through a subscription by default; with ``start`` it reads the
    topic from that instant as a fresh reader.
    """
    work = fresh_dir(spark, "load-customers")
    table = table or f"{work}/customer"
    jobs.create_batch_table(spark, table, CUSTOMER_TABLE)
    stream = topics.scan_from(_topic(spark, folder, "customer_attr_msgs"), start)
    jobs.run(stream, jobs.load_customers_batch(table, f"{work}/quarantine"), f"{work}/checkpoint")
    return jobs.read_batch_table(spark, table, CUSTOMER_TABLE)


def message_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the four topics as text beside its attributes."""
    work = fresh_dir(spark, "audit")
    table = f"{work}/audit"
    jobs.create_batch_table(spark, table, AUDIT_TABLE)
    for topic in ["customer_attr_msgs", "customer_proto_msgs", "customer_avro_msgs", "order_msgs"]:
        jobs.run(_topic(spark, folder, topic), jobs.audit_batch(table, topic), f"{work}/checkpoint-{topic}")
    audit = jobs.read_batch_table(spark, table, AUDIT_TABLE)
    return audit.select("topic", "message_id", "publish_time", "text", "attributes")


# ---- order speed layer ----------------------------------------------------------

def _speed_layer(spark: SparkSession, folder: str, **options) -> SpeedLayerPaths:
    prepare(spark)
    work = fresh_dir(spark, "speed-layer")
    paths = SpeedLayerPaths(archive=f"{work}/archive", live_table=f"{work}/live_orders", work=work)
    jobs.create_batch_table(spark, paths.live_table, "id string, updated string")
    run_to_end(spark, table_path(folder, "order_msgs"), paths, **options)
    return paths


def order_speed_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The archive the speed layer writes from the order topic."""
    return final_archive(spark, _speed_layer(spark, folder))


def accumulating_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Last pane of each window, written with accumulating panes."""
    from streamledger.sources import archive

    paths = _speed_layer(spark, folder, accumulate=True)
    lines = archive.latest_pane_lines(
        archive.scan_archive(spark, paths.archive), archive.archive_files(spark, paths.archive)
    )
    return archive.with_archive_parts(lines).select(
        "window_start", "window_end", F.col("pane").alias("pane_index"), "value"
    )


def pane_firings(log: DataFrame) -> DataFrame:
    """Pane log with each window's running row count: its estimate at that firing.

    The log holds one row per window and firing, so this window is small.
    """
    from pyspark.sql import Window

    fired = log.where(F.col("timing") != "DROPPED")
    running = Window.partitionBy("window_start").orderBy("batch_id", "pane_index").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return fired.select(
        "window_start", "window_end", "pane_index", "timing", "rows",
        F.sum("rows").over(running).cast("bigint").alias("running_rows"), "batch_id",
    )


def _panes(spark: SparkSession, folder: str, timing: str) -> DataFrame:
    log = pane_log(spark, _speed_layer(spark, folder))
    return pane_firings(log).where(F.col("timing") == timing)


def early_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Early firings: windows still open when new rows arrived."""
    return _panes(spark, folder, "EARLY")


def on_time_panes(spark: SparkSession, folder: str) -> DataFrame:
    """On-time firings: the batch in which the clock passed each window's end."""
    return _panes(spark, folder, "ON_TIME")


def late_panes(spark: SparkSession, paths: SpeedLayerPaths) -> DataFrame:
    """Late firings: windows re-emitted for late rows within the allowed lateness.

    Rows are late against earlier micro-batches, so ``paths`` are those of a
    speed layer that read its topic in several.
    """
    return pane_firings(pane_log(spark, paths)).where(F.col("timing") == "LATE")


def order_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """(branch, message_id, type): what the archive and live branches each received."""
    prepare(spark)
    work = fresh_dir(spark, "fanout")
    from streamledger.operators import ingest
    from streamledger.schemas import ENVELOPE_COLUMNS

    def receipts(branch):
        def handle(batch, batch_id):
            valid, _ = ingest.split_rejects(ingest.decode_orders(batch, keep=ENVELOPE_COLUMNS))
            jobs.write_batch(valid.select(F.lit(branch).alias("branch"), "message_id", "type"),
                             f"{work}/{branch}", batch_id)
        return handle

    for branch in ("archive", "live"):
        jobs.run(_topic(spark, folder, "order_msgs"), receipts(branch), f"{work}/checkpoint-{branch}")
    parts = [
        jobs.read_batch_table(spark, f"{work}/{b}", "branch string, message_id string, type string")
        for b in ("archive", "live")
    ]
    return parts[0].unionByName(parts[1])


def current_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """(order_count, order_count_text) of the live table after the speed layer ran."""
    paths = _speed_layer(spark, folder, branches=("live",))
    return orders.current_count(jobs.read_batch_table(spark, paths.live_table, LIVE_ORDERS_TABLE))


def live_orders_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """One live row per order id with its latest update, merged batch by batch."""
    work = fresh_dir(spark, "live-state")
    handle = live_table.merge_batch(f"{work}/live", f"{work}/quarantine")
    jobs.run(_topic(spark, folder, "order_msgs"), handle, f"{work}/checkpoint")
    return live_table.read_live(spark, f"{work}/live")


def archive_replay_roundtrip(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Speed layer over the order topic, batch layer over its archive: (type, count)."""
    from streamledger.streaming.speed_layer import run_speed_layer_once

    prepare(spark)
    result = run_speed_layer_once(
        spark, table_path(folder, "order_msgs"), fresh_dir(spark, "roundtrip"), as_of=as_of
    )
    return result["counts"].select("type", "count")
