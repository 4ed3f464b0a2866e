"""Damage located by the Merkle audit against a comparison of all records."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamledger.llm import fixity


def pages(spark, n=700):
    rows = [(i, f"http://h{i % 3}.example/{i}" if i % 11 else None, "page " * (i * 37 % 900) if i % 13 else None, "x") for i in range(n)]
    return spark.createDataFrame([*rows, (None, "u", "no id", "x"), (5, "u", "again", "x")], "page_id long, url string, html string, offset string")


def test_records_follow_without_gaps(spark):
    rows = fixity.warc_records(pages(spark)).orderBy("archive", "offset").collect()
    at = {}
    for r in rows:
        assert r.offset == at.get(r.archive, 0) and r.length == len(r.record)
        body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert f"Content-Length: {len(body[1]) - 4}".encode() in body[0]
        at[r.archive] = r.offset + r.length
    assert len(rows) == 702


def test_damage_is_located(spark):
    records = fixity.warc_records(pages(spark)).cache()
    assert fixity.audit(records, records).collect() == []
    assert fixity.audit(records.limit(0), records.limit(0)).collect() == []
    # Deliberately corrupted copy: two records changed, one lost, one added.
    bad = records.where("page_id IS NULL OR page_id <> 40").withColumn(
        "record", F.when(F.col("page_id").isin(7, 650), F.lit(b"rotten")).otherwise(F.col("record"))
    )
    extra = spark.createDataFrame([(9, 123, 3, None, b"new")], records.schema)
    found = fixity.audit(records, bad.union(extra)).collect()
    places = {(r.archive, r.offset): r.page_id for r in records.collect()}
    assert sorted((str(places.get((r.archive, r.offset))), r.damage) for r in found) == [
        ("40", "missing"), ("650", "changed"), ("7", "changed"), ("None", "extra"),
    ]
