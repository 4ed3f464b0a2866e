"""Moving customers from older topics onto the protobuf topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions import protobuf
from streamledger.operators import ingest
from streamledger.plans.common import read
from streamledger.schemas import CUSTOMER_FIELDS, ENVELOPE_COLUMNS, REJECTS_TABLE
from streamledger.session import fresh_dir
from streamledger.sinks import tables

OLDER_TOPICS = {"customer_attr_msgs": "attributes", "customer_avro_msgs": "avro"}
MIGRATED = (
    "source string, message_id string, publish_time timestamp, data binary, attributes map<string,string>"
)


def as_protobuf(customers: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """(messages for the protobuf topic, rejects) of decoded customers with their envelopes.

    Message id and publish time stay, so hourly counts do not change. The protobuf format
    requires both names, so customers without one are rejected, as undecodable ones are.
    """
    reason = F.coalesce(
        "error", *[F.when(F.col(n).isNull(), F.lit(f"{n} missing")) for n in ("first_name", "last_name")]
    )
    valid, rejects = ingest.split_rejects(customers.withColumn("error", reason))
    messages = valid.select(
        F.lit(source).alias("source"), "message_id", "publish_time",
        protobuf.customer_proto2_encoder()(F.struct(*CUSTOMER_FIELDS)).alias("data"),
        F.lit(None).cast("map<string,string>").alias("attributes"),
    )
    return messages, rejects.select(F.lit(source).alias("topic"), *ENVELOPE_COLUMNS, "reason")


def customer_topic_migration(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Append the customers of the attribute and Avro topics to the protobuf topic.

    Returns the topic ``<work>/topic``: (source, message_id, publish_time, data, attributes).
    Messages that cannot move are set aside in ``<work>/set_aside`` with a reason.
    """
    work = work or fresh_dir(spark, "customer-migration")
    for source, fmt in OLDER_TOPICS.items():
        decoded = ingest.CUSTOMER_DECODERS[fmt](read(spark, folder, source), keep=ENVELOPE_COLUMNS).persist()
        try:
            messages, rejects = as_protobuf(decoded, source)
            tables.append_create(messages, f"{work}/topic", MIGRATED)
            tables.append_create(rejects, f"{work}/set_aside", REJECTS_TABLE)
        finally:
            decoded.unpersist()
    return tables.read_table(spark, f"{work}/topic")
