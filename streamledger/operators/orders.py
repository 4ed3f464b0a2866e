"""Order filters, live rows, windows and counts.

Counts and totals are algebraic aggregates, so Spark combines them map-side
before the shuffle; a hot order id or type never reaches one task as raw
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.functions.columns import (
    hour_window_end,
    hour_window_start,
    iso_millis,
    launch_date,
    launch_hour,
)

HOUR = 3600


def order_type_filter(orders: DataFrame, order_type: str = "ORDER") -> DataFrame:
    """Keep one order type; ORDER includes payloads that carry no type."""
    return orders.where(F.col("type") == F.lit(order_type))


def live_rows_with_errors(orders: DataFrame) -> DataFrame:
    """(id, updated, error) for live-table rows; ``update`` outside years 1-9999 is an error."""
    updated = iso_millis(F.col("update"))
    return orders.select(
        "*",
        updated.alias("updated"),
        F.when(updated.isNull(), F.lit("update outside years 1-9999")).alias("__live_error"),
    )


def live_rows(orders: DataFrame) -> DataFrame:
    """ORDER-type decoded orders to live rows (id, updated ISO-8601 UTC).

    A repeated id gives another row; out-of-range updates are left out.
    """
    rows = live_rows_with_errors(order_type_filter(orders))
    return rows.where(F.col("__live_error").isNull()).select("id", "updated")


def with_window(df: DataFrame, seconds: int = HOUR, ts: str = "publish_time") -> DataFrame:
    """Add the epoch-aligned [window_start, window_end) holding ``ts``."""
    return df.withColumns(
        {
            "window_start": hour_window_start(F.col(ts), seconds),
            "window_end": hour_window_end(F.col(ts), seconds),
        }
    )


def counts_by_type(orders: DataFrame) -> DataFrame:
    """(type, count): one row per type present, every row counted."""
    return orders.groupBy("type").agg(F.count(F.lit(1)).alias("count"))


def hourly_counts_by_type(orders: DataFrame, seconds: int = HOUR) -> DataFrame:
    """(window_start, window_end, type, count) by publish-time window."""
    return (
        with_window(orders, seconds)
        .groupBy("window_start", "window_end", "type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def hourly_amount_totals(orders: DataFrame, seconds: int = HOUR) -> DataFrame:
    """(window_start, window_end, type, orders, amount_total) by window and type."""
    return (
        with_window(orders, seconds)
        .groupBy("window_start", "window_end", "type")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amount_total"),
        )
    )


def instant(value: dt.datetime) -> "F.Column":
    """A literal timestamp column for an instant; a naive datetime is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def stamp_counts(counts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(date, time, count, type): counts labelled with the run's UTC date and hour.

    ``as_of`` is taken once per run, so every row carries the same labels.
    """
    when = instant(as_of)
    return counts.select(
        launch_date(when).alias("date"),
        launch_hour(when).alias("time"),
        F.col("count").cast("bigint").alias("count"),
        "type",
    )


def latest_state(live: DataFrame) -> DataFrame:
    """Merge live rows by id: (id, update_ms, updated, messages).

    Works on (id, update) rows; max and count are order-free, so the result
    does not depend on arrival order or batching.
    """
    merged = live.groupBy("id").agg(
        F.max("update").alias("update_ms"), F.count(F.lit(1)).alias("messages")
    )
    return merged.select("id", "update_ms", iso_millis(F.col("update_ms")).alias("updated"), "messages")


def current_count(table: DataFrame) -> DataFrame:
    """(order_count, order_count_text) of a table; 0 when it is empty."""
    n = table.agg(F.count(F.lit(1)).alias("order_count"))
    return n.select("order_count", F.col("order_count").cast("string").alias("order_count_text"))
