"""Migrated customers against an independent reader, and routed as before."""

from __future__ import annotations

from collections import Counter

import pytest
from streamledger.plans import customers, migration
from tests.conftest import data_folder


def test_absent_and_empty_countries_differ_on_the_wire(spark):
    rows = [("m", None, None, None, "A", "B", country, -1, None) for country in (None, "")]
    schema = ("message_id string, publish_time timestamp, data binary, attributes map<string,string>, "
              "first_name string, last_name string, country string, age int, error string")
    messages, _ = migration.as_protobuf(spark.createDataFrame(rows, schema), "customer_attr_msgs")
    age = b"\x20" + b"\xff" * 9 + b"\x01"
    assert {bytes(r.data) for r in messages.collect()} == {
        b"\x0a\x01A\x12\x01B" + age, b"\x0a\x01A\x12\x01B\x1a\x00" + age
    }
