"""Customer jobs over a folder of envelope tables (batch form).

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.operators import ingest, routing
from streamledger.operators.orders import with_window
from streamledger.plans.common import read

# Reference SQL (DuckDB, tables as views under their names) for the jobs
# over attribute customers. The age must be an optional sign and ASCII
# digits within 32 bits; the country test folds case per character.
_ATTRIBUTE_CUSTOMERS = """
WITH a AS (
  SELECT message_id, attributes['first_name'] AS first_name,
         attributes['last_name'] AS last_name, attributes['country'] AS country,
         attributes['age'] AS age_text
  FROM customer_attr_msgs
), d AS (
  SELECT *, CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+')
                  AND TRY_CAST(age_text AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                 THEN CAST(age_text AS INTEGER) END AS age
  FROM a
)"""
_RESIDENT = (
    "length(country) = 7 AND "
    "lower(replace(upper(country), 'İ', 'I')) = 'ukraine'"
)

ATTRIBUTE_CUSTOMERS_SQL = _ATTRIBUTE_CUSTOMERS + """
SELECT message_id, first_name, last_name, country, age,
       CASE WHEN age IS NOT NULL THEN NULL
            WHEN age_text IS NULL THEN 'age attribute missing'
            ELSE 'age is not a 32-bit integer' END AS error
FROM d"""

RESIDENTS_SQL = _ATTRIBUTE_CUSTOMERS + f"""
SELECT message_id, first_name, last_name, country, age
FROM d WHERE age IS NOT NULL AND {_RESIDENT}"""

AGE_ROUTES_SQL = _ATTRIBUTE_CUSTOMERS + """
SELECT CASE WHEN age > 18 THEN 'adult' ELSE 'young' END AS route,
       message_id, first_name, last_name, country, age
FROM d WHERE age IS NOT NULL"""

CUSTOMER_ROWS_SQL = _ATTRIBUTE_CUSTOMERS + """
SELECT first_name, last_name, CAST(age AS BIGINT) AS age
FROM d WHERE age IS NOT NULL"""

ROUTED_ROWS_SQL = _ATTRIBUTE_CUSTOMERS + f"""
SELECT CASE WHEN age > 18 THEN 'adult' ELSE 'young' END AS route,
       first_name, last_name, country, age
FROM d WHERE age IS NOT NULL AND {_RESIDENT}"""

LEGACY_ROUTED_ROWS_SQL = _ATTRIBUTE_CUSTOMERS + f"""
SELECT CASE WHEN age > 18 THEN 'adult' ELSE 'young' END AS route,
       first_name, last_name, last_name AS country, age
FROM d WHERE age IS NOT NULL AND {_RESIDENT}"""

CUSTOMER_TOPICS = {
    "customer_attr_msgs": "attributes",
    "customer_proto_msgs": "protobuf",
    "customer_avro_msgs": "avro",
}


def ingest_attribute_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers from message attributes, one row per message, bad ages marked."""
    return ingest.decode_attribute_customers(read(spark, folder, "customer_attr_msgs"))


def ingest_protobuf_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Proto2 customer payloads decoded, invalid messages marked."""
    return ingest.decode_protobuf_customers(read(spark, folder, "customer_proto_msgs"))


def ingest_protobuf3_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer payloads read with the proto3 variant of the schema."""
    return ingest.decode_protobuf3_customers(read(spark, folder, "customer_proto_msgs"))


def ingest_avro_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Bare Avro customer datums (nullable last name and country) decoded."""
    return ingest.decode_avro_customers(read(spark, folder, "customer_avro_msgs"))


def ingest_avro_declared_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Bare Avro customer datums read with the all-plain declared schema."""
    return ingest.decode_avro_customers(read(spark, folder, "customer_avro_msgs"), declared=True)


def valid_attribute_customers(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = ingest.split_rejects(ingest_attribute_customers(spark, folder))
    return valid


def resident_filter(spark: SparkSession, folder: str, country: str = routing.DEFAULT_COUNTRY) -> DataFrame:
    """Valid attribute customers living in ``country`` (case-insensitive, untrimmed)."""
    return routing.resident_filter(valid_attribute_customers(spark, folder), country)


def age_split(spark: SparkSession, folder: str, threshold: int = routing.DEFAULT_THRESHOLD) -> DataFrame:
    """Valid attribute customers with their adult/young route; no country filter."""
    return routing.age_split(valid_attribute_customers(spark, folder), threshold)


def basic_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(first_name, last_name, age bigint) of every message with a valid age."""
    return routing.customer_rows(valid_attribute_customers(spark, folder))


def routed_attribute_rows(spark: SparkSession, folder: str, legacy_country: bool = False) -> DataFrame:
    """Routed rows of the attribute topic (batch form of the routing stream)."""
    return routing.route_customers(valid_attribute_customers(spark, folder), legacy_country=legacy_country)


def routed_customer_rows_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Routed rows with the last name written into the country column."""
    return routed_attribute_rows(spark, folder, legacy_country=True)


def decoded_customers(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Customers of one topic, decoded by its format, envelope columns kept."""
    env = read(spark, folder, topic)
    decoder = ingest.CUSTOMER_DECODERS[CUSTOMER_TOPICS[topic]]
    return decoder(env, keep=["message_id", "publish_time", "data", "attributes"])


def customer_message_rejects(
    spark: SparkSession, folder: str, quarantine: str | None = None, valid_out: str | None = None
) -> DataFrame:
    """Undecodable customer messages of all three formats, with topic and reason.

    Each topic is decoded once: rejects are appended to the ``quarantine``
    table and the valid customers keep flowing to ``valid_out/<topic>``
    (fresh folders by default). Returns the quarantine table as written.
    """
    from streamledger.schemas import REJECTS_TABLE
    from streamledger.session import fresh_dir
    from streamledger.sinks import tables

    work = fresh_dir(spark, "customer-rejects")
    quarantine = quarantine or f"{work}/quarantine"
    valid_out = valid_out or f"{work}/customers"
    tables.create_table(spark, quarantine, REJECTS_TABLE)
    for topic in CUSTOMER_TOPICS:
        decoded = decoded_customers(spark, folder, topic).persist()
        try:
            valid, rejects = ingest.split_rejects(decoded)
            tables.append_existing(rejects.select(F.lit(topic).alias("topic"), "*"), quarantine)
            valid.select("message_id", "first_name", "last_name", "country", "age").write.mode(
                "append"
            ).parquet(f"{valid_out}/{topic}")
        finally:
            decoded.unpersist()
    return tables.read_table(spark, quarantine)


def routed_all_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Routed residents of the three customer topics, tagged with their format."""
    parts = []
    for topic, fmt in CUSTOMER_TOPICS.items():
        valid, _ = ingest.split_rejects(decoded_customers(spark, folder, topic))
        parts.append(routing.route_customers(valid).select(F.lit(fmt).alias("format"), "*"))
    return reduce(DataFrame.unionByName, parts)


def customer_counts_by_route_and_format(spark: SparkSession, folder: str) -> DataFrame:
    """(window_start, window_end, format, route, customers): routed residents per publish hour."""
    parts = []
    for topic, fmt in CUSTOMER_TOPICS.items():
        decoder = ingest.CUSTOMER_DECODERS[fmt]
        valid, _ = ingest.split_rejects(decoder(read(spark, folder, topic), keep=["publish_time"]))
        routed = with_window(routing.age_split(routing.resident_filter(valid)))
        parts.append(routed.select("window_start", "window_end", F.lit(fmt).alias("format"), "route"))
    return reduce(DataFrame.unionByName, parts).groupBy("window_start", "window_end", "format", "route").agg(
        F.count("*").alias("customers")
    )


def reject_counts_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """(topic, reason, rejects): undecodable messages per topic and reason.

    The data-quality view of the ingestion: every envelope table is decoded
    by its format and its rejects are counted by reason.
    """
    parts = []
    for topic in CUSTOMER_TOPICS:
        _, rejects = ingest.split_rejects(decoded_customers(spark, folder, topic))
        parts.append(rejects.select(F.lit(topic).alias("topic"), "reason"))
    orders_env = read(spark, folder, "order_msgs")
    _, order_rejects = ingest.split_rejects(ingest.decode_orders(orders_env, keep=[]))
    parts.append(order_rejects.select(F.lit("order_msgs").alias("topic"), "reason"))
    return reduce(DataFrame.unionByName, parts).groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("rejects")
    )
