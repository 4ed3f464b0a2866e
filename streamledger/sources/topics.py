"""Broker topics as append-only envelope folders, and subscriptions on them.

A topic is a folder of Parquet envelope files that producers append to. A
subscription is a streaming read of that folder under a named checkpoint:
the checkpoint records which files were handled, so a restarted reader
resumes at the first unhandled file and every row is delivered once. A
fresh checkpoint gives a fresh reader, which may start from an instant.

A single envelope table file can be read the same way: the folder is its
parent and a file-name filter keeps only that file.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamledger.schemas import ENVELOPE, ENVELOPE_COLUMNS


def _folder_and_filter(path: str) -> tuple[str, str | None]:
    if path.endswith(".parquet") and not os.path.isdir(path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """The whole topic as a batch DataFrame of envelopes."""
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)


def subscribe(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: str | StructType = ENVELOPE
) -> DataFrame:
    """A streaming DataFrame of the topic's envelopes, or of rows of another ``schema``.

    Pair it with a checkpoint location on the writing side: that checkpoint
    is the subscription. ``max_files_per_trigger`` bounds a micro-batch.
    """
    folder, name = _folder_and_filter(path)
    reader = spark.readStream.schema(schema)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(folder)
    return rows.select(*ENVELOPE_COLUMNS) if schema is ENVELOPE else rows


def subscribe_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Envelopes of a Kafka topic, where the Kafka connector is installed.

    The record's topic, partition and offset form the message id (stable
    across redeliveries of the same record), the record timestamp is the
    publish time, the value is the payload and headers become attributes.
    As with folder topics, the writer's checkpoint is the subscription.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_envelopes(reader.load())


def kafka_envelopes(records: DataFrame) -> DataFrame:
    """Kafka records (topic, partition, offset, timestamp, value, headers) as envelopes."""
    headers = F.transform(
        F.col("headers"), lambda h: F.struct(h["key"], h["value"].cast("string"))
    )
    return records.select(
        F.concat_ws("-", "topic", "partition", "offset").alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").alias("data"),
        F.when(F.size("headers") > 0, F.map_from_entries(headers)).alias("attributes"),
    )


def scan_from(stream: DataFrame, start: dt.datetime | None) -> DataFrame:
    """Only envelopes published at or after ``start``, as a fresh reader sees them."""
    if start is None:
        return stream
    from streamledger.operators.orders import instant

    return stream.where(F.col("publish_time") >= instant(start))


def publish(envelopes: DataFrame, path: str) -> None:
    """Append envelopes to a topic folder (batch).

    ``publish_time`` is stamped by the producer when missing.
    """
    out = envelopes.withColumn(
        "publish_time", F.coalesce(F.col("publish_time"), F.current_timestamp())
    )
    out.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(path)
