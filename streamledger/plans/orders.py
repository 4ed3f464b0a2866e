"""Order jobs over the order topic table (batch form)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.columns import base64_line
from streamledger.operators import ingest, orders
from streamledger.plans.common import read
from streamledger.session import fresh_dir
from streamledger.sinks import tables


def ingest_protobuf_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order message decoded, defaults filled, bad payloads marked."""
    env = read(spark, folder, "order_msgs")
    return ingest.decode_orders(env, keep=["message_id", "publish_time"])


def valid_orders(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    env = read(spark, folder, "order_msgs")
    keep = ["message_id", "publish_time"] if keep is None else keep
    valid, _ = ingest.split_rejects(ingest.decode_orders(env, keep=keep))
    return valid


ORDER_REJECTS = (
    "message_id string, publish_time timestamp, data binary, "
    "attributes map<string,string>, reason string"
)


def order_message_rejects(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Order messages whose payload is not a valid order, envelope kept.

    Appended to the ``quarantine`` table (fresh by default) and returned as written.
    """
    quarantine = quarantine or f"{fresh_dir(spark, 'order-quarantine')}/rejects"
    env = read(spark, folder, "order_msgs")
    decoded = ingest.decode_orders(env, keep=["message_id", "publish_time", "data", "attributes"])
    _, rejects = ingest.split_rejects(decoded)
    tables.append_create(
        rejects.select("message_id", "publish_time", "data", "attributes", "reason"),
        quarantine, ORDER_REJECTS,
    )
    return tables.read_table(spark, quarantine)


def order_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """(type, count) of decodable order messages over the whole topic."""
    return orders.counts_by_type(valid_orders(spark, folder, keep=[]))


def hourly_order_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """(window_start, window_end, type, count) per publish-time hour."""
    return orders.hourly_counts_by_type(valid_orders(spark, folder, keep=["publish_time"]))


def hourly_order_amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(window_start, window_end, type, orders, amount_total) per publish-time hour."""
    return orders.hourly_amount_totals(valid_orders(spark, folder, keep=["publish_time"]))


def hourly_order_windows(spark: SparkSession, folder: str, seconds: int = orders.HOUR) -> DataFrame:
    """(message_id, publish_time, window_start, window_end) of decodable messages."""
    valid = valid_orders(spark, folder)
    return orders.with_window(valid, seconds).select(
        "message_id", "publish_time", "window_start", "window_end"
    )


def order_type_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded orders of type ORDER, including those with no type field."""
    kept = orders.order_type_filter(valid_orders(spark, folder, keep=["message_id"]))
    return kept.select("message_id", "type", "state", "created", "amount", "id", "update")


def live_order_rows(
    spark: SparkSession, folder: str, live_table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """(id, updated) live rows of ORDER messages; one row per message.

    Rows are appended to ``live_table``, which must exist (a fresh one is
    created when none is named); undecodable messages and updates outside
    years 1-9999 go to ``quarantine`` with a reason. Returns the live table.
    """
    from streamledger.schemas import LIVE_ORDERS_TABLE

    work = fresh_dir(spark, "live-orders")
    if live_table is None:
        live_table = f"{work}/live_orders"
        tables.create_table(spark, live_table, LIVE_ORDERS_TABLE)
    quarantine = quarantine or f"{work}/quarantine"
    env = read(spark, folder, "order_msgs")
    decoded = ingest.decode_orders(env, keep=["message_id", "publish_time", "data", "attributes"]).persist()
    try:
        valid, rejects = ingest.split_rejects(decoded)
        judged = orders.live_rows_with_errors(orders.order_type_filter(valid))
        tables.append_existing(judged.where(F.col("__live_error").isNull()).select("id", "updated"), live_table)
        out_of_range = judged.where(F.col("__live_error").isNotNull()).select(
            "message_id", "publish_time", "data", "attributes", F.col("__live_error").alias("reason"))
        tables.append_create(
            rejects.select("message_id", "publish_time", "data", "attributes", "reason").unionByName(out_of_range),
            quarantine, ORDER_REJECTS,
        )
    finally:
        decoded.unpersist()
    return tables.read_table(spark, live_table)


def live_orders_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Live rows merged by id: latest update and message count (batch form)."""
    valid = valid_orders(spark, folder, keep=[])
    rows = orders.live_rows_with_errors(orders.order_type_filter(valid))
    live = rows.where(F.col("__live_error").isNull()).select("id", "update")
    return orders.latest_state(live)


def archive_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(message_id, publish_time, value): one-line base64 of each decodable payload."""
    valid = valid_orders(spark, folder, keep=["message_id", "publish_time", "data"])
    return valid.select("message_id", "publish_time", base64_line(F.col("data")).alias("value"))
