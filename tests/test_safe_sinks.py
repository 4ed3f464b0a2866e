"""Sinks lose and repeat nothing; strict parsers, fail mode and archive reads do not guess."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamledger.functions import columns
from streamledger.operators import ingest
from streamledger.plans import streams
from streamledger.sinks import tables
from streamledger.sources import archive
from streamledger.streaming import jobs

CUSTOMER = "first_name string, last_name string, country string, age int"


def test_formats_share_tables_without_loss(spark, sf0001):
    shared = streams.route_customers_all_formats(spark, sf0001).groupBy("format").count().collect()
    alone = {
        "attributes": streams.route_attribute_customers, "protobuf": streams.route_protobuf_customers,
        "avro": streams.route_avro_customers,
    }
    assert {r[0]: r[1] for r in shared} == {f: job(spark, sf0001).count() for f, job in alone.items()}


def test_a_second_load_adds_to_the_first(spark, sf0001, tmp_path):
    table = str(tmp_path / "customer")
    once = streams.load_customers(spark, sf0001, table).count()
    assert streams.load_customers(spark, sf0001, table).count() == 2 * once > 0


def test_a_plain_catalog_table_accepts_routed_rows(spark, sf0001, tmp_path):
    for table in ("plain_adult", "plain_young"):
        spark.createDataFrame([], CUSTOMER).write.format("parquet").mode("overwrite").saveAsTable(table)
    handler = jobs.routing_batch("attributes", "plain_adult", "plain_young")
    topic = spark.read.parquet(f"{sf0001}/customer_attr_msgs.parquet")
    handler(topic, 0)
    expected = Counter(r.route for r in streams.route_attribute_customers(spark, sf0001).collect())
    assert spark.table("plain_adult").count() == expected["adult"]
    assert spark.table("plain_young").count() == expected["young"]


class StopsAfterOneMove:
    """Made-up storage trouble: the second file cannot be moved."""

    def __init__(self, files):
        self.files, self.moves = files, 0

    def __getattr__(self, name):
        return getattr(self.files, name)

    def rename(self, source, target):
        self.moves += 1
        return self.moves < 2 and self.files.rename(source, target)


@pytest.mark.parametrize("kind", ["catalog", "folder"])
def test_a_plain_table_gets_each_batch_once(spark, tmp_path, monkeypatch, kind):
    """A stop while files are moved, and batches that come again, leave no repeated row."""
    table = "plain_rows" if kind == "catalog" else f"{tmp_path}/rows"
    start = spark.createDataFrame([(-1, "there before")], "n int, name string").write
    start.mode("overwrite").saveAsTable(table) if kind == "catalog" else start.parquet(table)
    rows = spark.range(9).selectExpr("'x' AS name", "id AS n").repartition(3)
    real = tables._file_system

    def stopping(spark_session, path):
        files, folder = real(spark_session, path)
        return StopsAfterOneMove(files), folder

    monkeypatch.setattr(tables, "_file_system", stopping)
    with pytest.raises(OSError):
        jobs.write_batch(rows, table, 0)
    monkeypatch.setattr(tables, "_file_system", real)
    for batch_id in (0, 0, 1, 0, 1):
        jobs.write_batch(rows, table, batch_id)
    got = tables.read_table(spark, table)
    assert got.columns == ["n", "name"]
    assert sorted(r.n for r in got.collect()) == sorted([-1, *range(9), *range(9)])


def test_line_breaks_are_not_part_of_numbers_or_base64(spark):
    df = spark.createDataFrame([("19\n", "CAE\n"), ("19", "CAE="), ("", "\n")], "n string, b string")
    rows = df.select(columns.parse_int32(F.col("n")), columns.strict_base64_decode(F.col("b"))).collect()
    assert [(a, b is None) for a, b in rows] == [(None, True), (19, False), (None, True)]


def test_fail_mode_stops_the_job(spark):
    df = spark.createDataFrame([(1, None), (2, "bad")], "x int, error string")
    assert ingest.fail_on_reject(df.where("x = 1")).collect()[0].x == 1
    with pytest.raises(Exception, match="reject: bad"):
        ingest.fail_on_reject(df).select("x").collect()


def test_a_missing_archive_is_an_error_and_stray_files_are_not(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        archive.scan_archive(spark, str(tmp_path / "gone")).collect()
    (tmp_path / "notes").write_text("not an archive file\n")
    name = "orders-2024-03-01T10:00:00Z-2024-03-01T11:00:00Z-pane-0"
    lines = archive.scan_archive(spark, str(tmp_path)).union(spark.createDataFrame([(name, "x")], "a string, b string"))
    hours = archive.with_archive_parts(lines).orderBy("file_name").collect()
    assert hours[0].window_start is None and hours[1].window_start is not None
