"""Jobs over an order topic whose table records the micro-batch of each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.columns import iso_millis
from streamledger.operators import ingest
from streamledger.plans.common import read
from streamledger.session import fresh_dir
from streamledger.sources.batches import run_by_number
from streamledger.streaming import bills, order_load
from streamledger.streaming.jobs import read_batch_table


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "order_deliveries")


def lateness_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """(message_id, window_start, window_end, timing) of every decodable delivery."""
    work = fresh_dir(spark, "lateness")
    run_by_number(deliveries(spark, folder), bills.lateness_batch(work), f"{work}/checkpoint")
    return read_batch_table(spark, f"{work}/decisions", bills.DECISIONS)


def late_order_drop(spark: SparkSession, folder: str) -> DataFrame:
    """(message_id, window_start, window_end, kept): which orders came too late for the archive."""
    kept = (F.col("timing") != "DROPPED").alias("kept")
    return lateness_decisions(spark, folder).select("message_id", "window_start", "window_end", kept)


def lateness_counts(decisions: DataFrame) -> DataFrame:
    """(window_start, window_end, early, late_kept, dropped) of every hour with decisions."""
    count = lambda timing, name: F.count_if(F.col("timing") == timing).alias(name)
    return decisions.groupBy("window_start", "window_end").agg(
        count("EARLY", "early"), count("LATE", "late_kept"), count("DROPPED", "dropped")
    )


def late_drop_counts_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders of each hour came early, late but in time for the archive, and too late."""
    return lateness_counts(lateness_decisions(spark, folder))


def hourly_bill_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Every firing of each hour's bill: early estimates, the on-time total, late corrections."""
    work = fresh_dir(spark, "hourly-bill")
    run_by_number(deliveries(spark, folder), bills.bill_batch(work), f"{work}/checkpoint")
    return bills.firings(spark, work)


def strict_order_load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders strictly until a micro-batch holds a bad record, then go on setting those aside."""
    work = fresh_dir(spark, "order-load")
    table = deliveries(spark, folder)
    try:
        order_load.load_orders(table, work, strict=True)
    except order_load.BadRecordError:
        order_load.load_orders(table, work, strict=False)
    return read_batch_table(spark, f"{work}/orders", order_load.LOADED)


def current_orders_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """(state, orders, amount_total) with every order at its latest message.

    Messages without an order id are orders of their own. The latest message of an order is
    found before the shuffle too, so an order with very many messages is no burden.
    """
    keep = ["message_id", "publish_time", "delivery_id"]
    valid, _ = ingest.split_rejects(ingest.decode_orders(deliveries(spark, folder), keep=keep))
    dated = valid.where(iso_millis(F.col("update")).isNotNull())
    order = F.struct("update", "publish_time", "delivery_id")
    latest = dated.groupBy("id", F.when(F.col("id") == "", F.col("message_id")).alias("message")).agg(
        F.max_by(F.struct("state", "amount"), order).alias("now")
    )
    return latest.groupBy(F.col("now.state").alias("state")).agg(
        F.count("*").alias("orders"), F.sum("now.amount").alias("amount_total")
    )
