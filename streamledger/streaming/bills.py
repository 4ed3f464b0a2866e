"""A running bill for each hour of orders, and what becomes of late ones.

Every micro-batch adds its orders to the hours they were published in. An hour fires when
its total changes or when it ends: EARLY as an estimate while the hour is open, ON_TIME once
when the lateness clock passes its end, LATE as a correction when orders arrive afterwards,
within the allowed lateness. Only totals are kept from batch to batch, one row for each hour
that can still change; orders meet them as counts and sums that were combined before the
shuffle. Each firing is archived as a pane that repeats the hour's earlier orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.columns import base64_line
from streamledger.operators import ingest, orders
from streamledger.schemas import ENVELOPE_COLUMNS
from streamledger.sources import archive
from streamledger.streaming.clock import LATENESS, clock_before, later, record_clock, with_timing
from streamledger.streaming.jobs import BatchFn, create_batch_table, read_batch_log, write_batch

WINDOW = ["window_start", "window_end"]
BILL = (
    "window_start timestamp, window_end timestamp, batch_no bigint, firings bigint, timing string, "
    "new_rows bigint, total_rows bigint, amount_total double"
)
DECISIONS = "message_id string, window_start timestamp, window_end timestamp, timing string"


def _latest(batch: DataFrame) -> tuple[int | None, int]:
    """(greatest publish time in microseconds, batch number) of a numbered micro-batch."""
    return tuple(batch.agg(F.unix_micros(F.max("publish_time")), F.max("batch_no")).first())


def lateness_batch(work: str, lateness_seconds: int = LATENESS) -> BatchFn:
    """foreachBatch function that judges each decodable order by the lateness clock.

    Decisions go to ``<work>/decisions``, undecodable messages to ``<work>/quarantine``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, progress = batch.sparkSession, f"{work}/progress"
        clock = clock_before(spark, progress, batch_id)
        decoded = ingest.decode_orders(batch, keep=ENVELOPE_COLUMNS).persist()
        try:
            valid, rejects = ingest.split_rejects(decoded)
            judged = with_timing(orders.with_window(valid), clock, lateness_seconds)
            write_batch(judged.select("message_id", *WINDOW, "timing"), f"{work}/decisions", batch_id)
            write_batch(rejects.select(*ENVELOPE_COLUMNS, "reason"), f"{work}/quarantine", batch_id)
        finally:
            decoded.unpersist()
        record_clock(spark, progress, batch_id, later(clock, _latest(batch)[0]))

    return handle


def bill_batch(work: str, lateness_seconds: int = LATENESS) -> BatchFn:
    """foreachBatch function that keeps the running bill of every hour.

    Needs a ``batch_no`` beside the envelope. The bill goes to ``<work>/bill`` (see
    ``firings``), panes to the archive ``<work>/archive``, undecodable messages to
    ``<work>/quarantine``. A replayed micro-batch replaces its own part of each.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, progress = batch.sparkSession, f"{work}/progress"
        clock = clock_before(spark, progress, batch_id)
        published, number = _latest(batch)
        after = later(clock, published)
        decoded = ingest.decode_orders(batch, keep=ENVELOPE_COLUMNS).persist()
        try:
            valid, rejects = ingest.split_rejects(decoded)
            write_batch(rejects.select(*ENVELOPE_COLUMNS, "reason"), f"{work}/quarantine", batch_id)
            timed = with_timing(orders.with_window(valid), clock, lateness_seconds)
            kept = timed.where(F.col("timing") != "DROPPED").drop("timing")
            create_batch_table(spark, f"{work}/bill", BILL)
            write_batch(
                _next_totals(_totals_before(spark, work, batch_id, clock, lateness_seconds), kept, clock, after, number),
                f"{work}/bill", batch_id,
            )
            _archive_panes(spark, work, batch_id, kept)
        finally:
            decoded.unpersist()
        record_clock(spark, progress, batch_id, after)

    return handle


def _totals_before(
    spark: SparkSession, work: str, batch_id: int, clock: int | None, lateness_seconds: int
) -> DataFrame:
    """Totals after the batch before, of the hours that can still take orders or end."""
    totals = read_batch_log(spark, f"{work}/bill", BILL).where(F.col("batch_id") == batch_id - 1)
    if clock is not None:
        limit = F.col("window_end") + F.expr(f"INTERVAL {lateness_seconds} SECONDS")
        totals = totals.where(limit > F.timestamp_micros(F.lit(clock)))
    return totals.select(*WINDOW, "firings", "total_rows", "amount_total")


def _next_totals(
    before: DataFrame, kept: DataFrame, clock: int | None, after: int | None, number: int
) -> DataFrame:
    """Totals after this micro-batch; ``timing`` says whether and how an hour fires in it."""
    new = kept.groupBy(*WINDOW).agg(F.count("*").alias("new_rows"), F.sum("amount").alias("new_amount"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    has_ended = lambda t: F.lit(False) if t is None else F.col("window_end") <= F.timestamp_micros(F.lit(t))
    timing = (
        F.when(has_ended(after) & ~has_ended(clock), "ON_TIME")
        .when(zero("new_rows") == 0, None)
        .when(has_ended(clock), "LATE")
        .otherwise("EARLY")
    )
    return before.join(new, WINDOW, "full").withColumn("timing", timing).select(
        *WINDOW,
        F.lit(number).cast("bigint").alias("batch_no"),
        (zero("firings") + F.col("timing").isNotNull().cast("int")).cast("bigint").alias("firings"),
        "timing",
        zero("new_rows").cast("bigint").alias("new_rows"),
        (zero("total_rows") + zero("new_rows")).cast("bigint").alias("total_rows"),
        (zero("amount_total") + zero("new_amount")).cast("double").alias("amount_total"),
    )


def _archive_panes(spark: SparkSession, work: str, batch_id: int, kept: DataFrame) -> None:
    """Write each firing's orders, earlier ones repeated, as the next pane of its hour."""
    pane = lambda n: archive.pane_file_name(F.col("window_start"), F.col("window_end"), F.col("firings") - n)
    fired = read_batch_log(spark, f"{work}/bill", BILL).where(
        (F.col("batch_id") == batch_id) & F.col("timing").isNotNull()
    ).select(*WINDOW, pane(1).alias("file_name"), F.when(F.col("firings") > 1, pane(2)).alias("earlier"))
    value = base64_line(F.col("data")).alias("value")
    new = kept.select(*WINDOW, value).join(fired, WINDOW).select("file_name", "value")
    earlier = archive.carried_lines(spark, f"{work}/archive", fired.where(F.col("earlier").isNotNull()))
    lines = new.unionByName(earlier).hint("rebalance", "file_name")
    archive.write_archive(lines, f"{work}/archive", mode="overwrite")


def firings(spark: SparkSession, work: str) -> DataFrame:
    """Every firing of every hour, with the hour's total at that moment."""
    return read_batch_log(spark, f"{work}/bill", BILL).where(F.col("timing").isNotNull()).select(
        *WINDOW, "batch_no", (F.col("firings") - 1).alias("pane_index"), "timing",
        "new_rows", "total_rows", "amount_total",
    )
