"""Publishing API requests as they arrive: one stream, a topic for each route.

Each micro-batch of requests is judged once. Accepted requests become envelopes on their
route's topic, refused ones go to a table with a reason. A message's id follows from its
request, and each sink replaces what an earlier attempt at the same micro-batch wrote, so a
stop between two sinks neither loses nor repeats a message.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.columns import request_message_id
from streamledger.operators import publish
from streamledger.schemas import ENVELOPE_COLUMNS
from streamledger.streaming.jobs import BatchFn, create_batch_table, read_batch_table, write_batch

PUBLISHED = (
    "request_id bigint, message_id string, publish_time timestamp, data binary, attributes map<string,string>"
)
REFUSED = "request_id bigint, route string, reason string"


def publish_batch(work: str) -> BatchFn:
    """foreachBatch function that publishes requests to ``<work>/topics/<kind>``.

    Refused requests go to ``<work>/refused``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        verdicts = publish.request_verdicts(batch).persist()
        try:
            for kind, envelopes in publish.ENVELOPE_BUILDERS.items():
                rows = envelopes(verdicts).withColumn("message_id", request_message_id(F.col("request_id")))
                write_batch(rows.select("request_id", *ENVELOPE_COLUMNS), f"{work}/topics/{kind}", batch_id)
            write_batch(publish.request_rejects(verdicts), f"{work}/refused", batch_id)
        finally:
            verdicts.unpersist()

    return handle


def create_topics(spark: SparkSession, work: str) -> None:
    """Create the topics and the table of refused requests unless they exist."""
    for kind in publish.ENVELOPE_BUILDERS:
        create_batch_table(spark, f"{work}/topics/{kind}", PUBLISHED)
    create_batch_table(spark, f"{work}/refused", REFUSED)


def published(spark: SparkSession, work: str) -> DataFrame:
    """(request_id, route, message_id, publish_time, data, attributes) of all topics."""
    topics = [
        read_batch_table(spark, f"{work}/topics/{kind}", PUBLISHED).select(
            "request_id", F.lit(route).alias("route"), *ENVELOPE_COLUMNS
        )
        for route, kind in publish.ROUTES.items()
    ]
    return reduce(DataFrame.unionByName, topics)
