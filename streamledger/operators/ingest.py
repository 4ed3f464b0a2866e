"""Decode envelopes and archive lines into typed rows, marking rejects.

Every decoder keeps one output row per input row and adds an ``error``
column: null for a good record, a reason otherwise (fields then null, except
for attribute customers whose names stay as read). ``split_rejects`` turns
that into the (valid, rejects) pair the jobs write. All functions work on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.functions import avro, protobuf
from streamledger.functions.columns import (
    attr,
    parse_int32,
    strict_base64_decode,
)
from streamledger.schemas import CUSTOMER_FIELDS, ORDER_FIELDS

_DECODED = "__decoded"


def _expand(df: DataFrame, decoded: Column, fields: list[str], keep: list[str]) -> DataFrame:
    """Add a decoded struct once, then lift its fields next to ``keep``."""
    staged = df.select(*keep, decoded.alias(_DECODED))
    return staged.select(*keep, *[F.col(f"{_DECODED}.{f}").alias(f) for f in fields + ["error"]])


def decode_orders(df: DataFrame, payload: str = "data", keep: list[str] | None = None) -> DataFrame:
    """Proto3 order payloads to (type, state, created, amount, id, update, error).

    Absent fields take their defaults (ORDER, '', 0, 0.0, '', 0); the last
    copy of a field wins; unknown fields are skipped; malformed bytes,
    invalid UTF-8 in state or id, and null payloads are errors.
    """
    keep = list(df.columns) if keep is None else keep
    return _expand(df, protobuf.order_decoder()(F.col(payload)), ORDER_FIELDS, keep)


def decode_attribute_customers(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Customers carried in the attributes first_name, last_name, country, age.

    The payload is ignored. Age must be an optional sign and ASCII digits
    within 32 bits; otherwise ``error`` is set and age is null, while the
    names stay as read.
    """
    keep = ["message_id"] if keep is None else keep
    age_text = attr("attributes", "age")
    age = parse_int32(age_text)
    error = F.when(
        age.isNull(),
        F.when(age_text.isNull(), F.lit("age attribute missing")).otherwise(
            F.lit("age is not a 32-bit integer")
        ),
    )
    return df.select(
        *keep,
        attr("attributes", "first_name").alias("first_name"),
        attr("attributes", "last_name").alias("last_name"),
        attr("attributes", "country").alias("country"),
        age.alias("age"),
        error.alias("error"),
    )


def decode_protobuf_customers(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Proto2 customer payloads: names required, country '' and age 0 when absent."""
    keep = ["message_id"] if keep is None else keep
    return _expand(
        df, protobuf.customer_proto2_decoder()(F.col("data")), CUSTOMER_FIELDS, keep
    )


def decode_protobuf3_customers(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Proto3 customer payloads: names default to '', country null when absent."""
    keep = ["message_id"] if keep is None else keep
    return _expand(
        df, protobuf.customer_proto3_decoder()(F.col("data")), CUSTOMER_FIELDS, keep
    )


def decode_avro_customers(
    df: DataFrame, keep: list[str] | None = None, declared: bool = False
) -> DataFrame:
    """Bare Avro customer datums.

    By default with the writer schema (last name and country nullable);
    ``declared=True`` reads all four fields as plain values. Bytes left over
    are an error either way, since the wrong schema can otherwise read
    wrong values silently.
    """
    keep = ["message_id"] if keep is None else keep
    decoder = avro.customer_declared_decoder() if declared else avro.customer_decoder()
    return _expand(df, decoder(F.col("data")), CUSTOMER_FIELDS, keep)


CUSTOMER_DECODERS = {
    "attributes": decode_attribute_customers,
    "protobuf": decode_protobuf_customers,
    "avro": decode_avro_customers,
}


def decode_archive_lines(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Archive lines (strict base64 of an order payload) to typed orders.

    A blank line is zero bytes, so an all-default ORDER. Text that is not
    strict standard base64 is an error, as is a payload that is not an order.
    """
    keep = list(df.columns) if keep is None else keep
    staged = df.select(*keep, strict_base64_decode(F.col("value")).alias("__payload"),
                       F.col("value").isNull().alias("__null"))
    decoded = _expand(staged, protobuf.order_decoder()(F.col("__payload")), ORDER_FIELDS,
                      keep + ["__payload", "__null"])
    error = (
        F.when(F.col("__null"), F.lit("null line"))
        .when(F.col("__payload").isNull(), F.lit("not strict base64"))
        .otherwise(F.col("error"))
    )
    return decoded.withColumn("error", error).drop("__payload", "__null")


def split_rejects(decoded: DataFrame, error: str = "error") -> tuple[DataFrame, DataFrame]:
    """(valid rows without the error column, rejected rows with it as ``reason``)."""
    valid = decoded.where(F.col(error).isNull()).drop(error)
    rejects = decoded.where(F.col(error).isNotNull()).withColumnRenamed(error, "reason")
    return valid, rejects


def fail_on_reject(decoded: DataFrame, error: str = "error") -> DataFrame:
    """Stop the job at the first reject instead of quarantining it."""
    # In a filter, the check runs whichever columns are read later.
    reject = F.raise_error(F.concat(F.lit("reject: "), F.col(error))).cast("boolean")
    return decoded.where(F.when(F.col(error).isNotNull(), reject).otherwise(True)).drop(error)
