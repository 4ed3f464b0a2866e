"""Topic sources and the audit view of envelopes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from streamledger.schemas import ENVELOPE
from streamledger.session import fresh_dir
from streamledger.sources import archive, topics
from streamledger.streaming import jobs

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_kafka_records_become_envelopes(spark):
    # Made-up Kafka records, in the connector's schema.
    rows = [("orders", 0, 7, T0, b"\x08\x01", [("source", b"web"), ("retry", b"1")]),
            ("orders", 1, 8, T0, b"", [])]
    schema = ("topic string, partition int, offset long, timestamp timestamp, value binary, "
              "headers array<struct<key:string,value:binary>>")
    env = topics.kafka_envelopes(spark.createDataFrame(rows, schema))
    assert env.schema.simpleString() == ENVELOPE.simpleString()
    got = {r.message_id: r for r in env.collect()}
    assert got["orders-0-7"].attributes == {"source": "web", "retry": "1"}
    assert got["orders-1-8"].attributes is None and got["orders-1-8"].data == b""


def test_audit_rows_never_fail_on_binary(spark):
    # Made-up payloads: text, broken UTF-8, binary junk and a null payload.
    payloads = [b"hello", b"caf\xc3\xa9 \xff", bytes(range(256)), None]
    rows = [(f"m{i}", T0, p, None if i % 2 else {"k": "v"}) for i, p in enumerate(payloads)]
    audit = jobs.audit_rows(spark.createDataFrame(rows, ENVELOPE), "order_msgs").collect()
    by_id = {r.message_id: r for r in audit}
    for i, p in enumerate(payloads):
        r = by_id[f"m{i}"]
        assert r.text == ("" if p is None else p.decode("utf-8", "replace"))
        assert r.attributes == ({} if i % 2 else {"k": "v"})
        assert r.topic == "order_msgs"


def test_scan_from_keeps_rows_at_or_after_start(spark):
    rows = [("a", T0, b"", None), ("b", T0 + dt.timedelta(hours=1), b"", None),
            ("c", T0 - dt.timedelta(microseconds=1), b"", None)]
    df = spark.createDataFrame(rows, ENVELOPE)
    assert sorted(r.message_id for r in topics.scan_from(df, T0).collect()) == ["a", "b"]


def test_first_deliveries_in_batch_and_stream(spark):
    rows = [("a", T0, b"1", None), ("a", T0, b"1", None), ("b", T0, b"2", None)]
    df = spark.createDataFrame(rows, ENVELOPE)
    assert sorted(r.message_id for r in jobs.first_deliveries(df).collect()) == ["a", "b"]
    assert jobs.first_deliveries(df).where(F.col("message_id") == "a").count() == 1


def test_latest_pane_lines_from_the_file_listing(spark):
    # Made-up archive lines: two panes of one window, one pane of another.
    w1 = "orders-2024-03-01T00:00:00.000Z-2024-03-01T01:00:00.000Z-pane-"
    w2 = "orders-2024-03-01T01:00:00.000Z-2024-03-01T02:00:00.000Z-pane-"
    rows = [(w1 + "0", "a"), (w1 + "1", "a"), (w1 + "1", "b"), (w2 + "0", "c"), (w2 + "0", "c")]
    root = fresh_dir(spark, "archive-test")
    archive.write_archive(spark.createDataFrame(rows, "file_name string, value string").repartition(3), root)
    files = archive.archive_files(spark, root)
    assert {r.file_name for r in files.collect()} == {w1 + "0", w1 + "1", w2 + "0"}
    lines = archive.scan_archive(spark, root)
    listed = archive.latest_pane_lines(lines, files)
    scanned = archive.latest_pane_lines(lines)
    expected = sorted([(w1 + "1", "a"), (w1 + "1", "b"), (w2 + "0", "c"), (w2 + "0", "c")])
    assert sorted((r.file_name, r.value) for r in listed.collect()) == expected
    assert sorted((r.file_name, r.value) for r in scanned.collect()) == expected
    assert archive.archive_files(spark, root + "-missing", missing_ok=True).count() == 0


def test_file_listing_of_plain_text_files(spark):
    # Made-up plain text archive file (Hadoop paths cannot hold ISO times, so
    # such files carry other names).
    root = fresh_dir(spark, "plain-archive")
    os.makedirs(root)
    with open(os.path.join(root, "orders-0001.txt"), "w") as out:
        out.write("a\nb\n")
    listed = [r.file_name for r in archive.archive_files(spark, root).collect()]
    scanned = {r.file_name for r in archive.scan_archive(spark, root).collect()}
    assert listed == ["orders-0001.txt"] and scanned == {"orders-0001.txt"}
