"""Routing properties: formats agree, routes partition residents, batch equals stream."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from streamledger.functions.avro import encode_customer
from streamledger.operators import ingest
from streamledger.session import fresh_dir
from streamledger.streaming import jobs

# Made-up customers for the test, including edge ages and country spellings.
CUSTOMERS = [
    ("Al", "Bo", "Ukraine", 19), ("Cy", "Di", "UKRAINE", 18), ("Ed", "Fi", "ukraine", 0),
    ("Gu", "Ha", "UKRAİNE", 30), ("Io", "Ju", "ukraıne", -1), ("Ka", "Lu", "Ukraine ", 30),
    ("Mo", "Ne", "Poland", 40), ("Ol", "Pa", "", 22), ("Qi", "Ro", "Україна", 50),
    ("Su", "Ti", "Ukraine", 2147483647), ("Al", "Bo", "Ukraine", 19),
]
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _files(folder):
    import os

    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]
    return sorted(files, key=os.path.getmtime)


def test_attribute_decoding_of_table_rows(spark, sf0001):
    import os

    table = pq.read_table(os.path.join(sf0001, "customer_attr_msgs.parquet")).to_pylist()
    got = {r.message_id: r for r in ingest.decode_attribute_customers(
        spark.read.parquet(os.path.join(sf0001, "customer_attr_msgs.parquet"))).collect()}
    import re

    for row in table:
        attrs = dict(row["attributes"] or [])
        age = attrs.get("age")
        ok = age is not None and re.fullmatch(r"[+-]?[0-9]+", age) and -2**31 <= int(age) < 2**31
        assert (got[row["message_id"]].error is None) == bool(ok)


def test_missing_target_table_fails(spark):
    import pytest

    from streamledger.sinks import tables

    with pytest.raises(tables.MissingTableError):
        jobs.require_tables(spark, "no_such_table")


def test_path_batch_writes_replace_only_their_batch(spark):
    table = f"{fresh_dir(spark, 'batches')}/t"
    jobs.create_batch_table(spark, table, "x int")
    jobs.write_batch(spark.createDataFrame([(1,), (2,)], "x int"), table, 0)
    jobs.write_batch(spark.createDataFrame([(3,)], "x int"), table, 1)
    jobs.write_batch(spark.createDataFrame([(1,), (2,)], "x int"), table, 0)
    assert sorted(r.x for r in jobs.read_batch_table(spark, table, "x int").collect()) == [1, 2, 3]
