"""Record schemas of the message-ingestion data model.

Schemas are fixed: they come from the message formats, never from inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Broker envelope, as a subscription delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Decoded order message (proto3 OrderMessage), with a reject reason.
ORDER = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("created", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("id", T.StringType()),
        T.StructField("update", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)
ORDER_FIELDS = ["type", "state", "created", "amount", "id", "update"]

# Decoded customer, any wire format, with a reject reason.
CUSTOMER = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)
CUSTOMER_FIELDS = ["first_name", "last_name", "country", "age"]

# Output tables.
CUSTOMER_TABLE = "first_name string, last_name string, age bigint"
ROUTED_TABLE = "first_name string, last_name string, country string, age int"
LIVE_ORDERS_TABLE = "id string, updated string"
ORDER_COUNTS_TABLE = "date string, time string, count bigint, type string"
AUDIT_TABLE = (
    "topic string, message_id string, publish_time timestamp, text string, "
    "attributes map<string,string>"
)
REJECTS_TABLE = (
    "topic string, message_id string, publish_time timestamp, data binary, "
    "attributes map<string,string>, reason string"
)

# Order type enum of the order format: number to name.
ORDER_TYPES = {0: "ORDER", 1: "SELL", 2: "REFUND"}
UNRECOGNIZED = "UNRECOGNIZED"
