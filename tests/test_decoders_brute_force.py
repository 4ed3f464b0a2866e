"""Decoding jobs over whole tables against an independent per-row reader."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest

from streamledger.plans import customers, orders
from tests import wire


def column(folder, table, name):
    return pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=[name]).column(name).to_pylist()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_folder

    return data_folder(request.param)


def test_order_counts_by_type(spark, folder):
    expected = collections.Counter(
        o[0] for o in map(wire.order, column(folder, "order_msgs", "data")) if o is not None)
    got = {r.type: r["count"] for r in orders.order_counts_by_type(spark, folder).collect()}
    assert got == dict(expected)


def test_ingest_orders_row_by_row(spark, folder):
    rows = orders.ingest_protobuf_orders(spark, folder).collect()
    data = dict(zip(column(folder, "order_msgs", "message_id"), column(folder, "order_msgs", "data")))
    for r in rows:
        want = wire.order(data[r.message_id])
        if want is None:
            assert r.error is not None and r.type is None
        else:
            assert r.error is None
            assert (r.type, r.state, r.created, r.id, r.update) == (want[0], want[1], want[2], want[4], want[5])
            assert r.amount == want[3] or (r.amount != r.amount and want[3] != want[3])


@pytest.mark.parametrize("proto2", [True, False])
def test_protobuf_customers(spark, folder, proto2):
    job = customers.ingest_protobuf_customers if proto2 else customers.ingest_protobuf3_customers
    data = dict(zip(column(folder, "customer_proto_msgs", "message_id"),
                    column(folder, "customer_proto_msgs", "data")))
    for r in job(spark, folder).collect():
        want = wire.customer(data[r.message_id], proto2)
        got = None if r.error is not None else (r.first_name, r.last_name, r.country, r.age)
        assert got == want, r.message_id


def _orders_with_times(folder):
    import datetime as dt

    ids = column(folder, "order_msgs", "message_id")
    times = column(folder, "order_msgs", "publish_time")
    data = column(folder, "order_msgs", "data")
    out = []
    for i, t, d in zip(ids, times, data):
        o = wire.order(d)
        if o is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
            out.append((i, t.replace(minute=0, second=0, microsecond=0), o, d))
    return out


def test_hourly_counts_and_totals(spark, folder):
    import math

    counts, totals = collections.Counter(), collections.defaultdict(float)
    for _, hour, o, _ in _orders_with_times(folder):
        counts[(hour, o[0])] += 1
        totals[(hour, o[0])] += o[3]
    got = orders.hourly_order_amount_totals(spark, folder).collect()
    assert len(got) == len(counts)
    for r in got:
        key = (r.window_start, r.type)
        assert r.orders == counts[key]
        want = totals[key]
        assert (math.isnan(want) and math.isnan(r.amount_total)) or math.isclose(
            r.amount_total, want, rel_tol=1e-9, abs_tol=1e-6)
    by_hour = {(r.window_start, r.type): r["count"] for r in orders.hourly_order_counts_by_type(spark, folder).collect()}
    assert by_hour == dict(counts)


def test_live_rows_and_archive_lines(spark, folder):
    import base64
    import datetime as dt

    rows = _orders_with_times(folder)
    live = collections.Counter()
    for _, _, o, _ in rows:
        if o[0] == "ORDER" and -62135596800000 <= o[5] <= 253402300799999:
            t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=o[5])
            live[(o[4], t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z")] += 1
    got = collections.Counter((r.id, r.updated) for r in orders.live_order_rows(spark, folder).collect())
    assert got == live
    lines = collections.Counter((i, base64.b64encode(d).decode()) for i, _, _, d in rows)
    got_lines = collections.Counter((r.message_id, r.value) for r in orders.archive_order_lines(spark, folder).collect())
    assert got_lines == lines
    kept = collections.Counter(i for i, _, o, _ in rows if o[0] == "ORDER")
    assert collections.Counter(r.message_id for r in orders.order_type_filter(spark, folder).collect()) == kept


def test_reject_counts_cover_every_reject(spark, folder):
    from streamledger.plans import customers

    got = collections.defaultdict(int)
    for r in customers.reject_counts_by_topic(spark, folder).collect():
        got[r.topic] += r.rejects
    bad_orders = sum(1 for d in column(folder, "order_msgs", "data") if wire.order(d) is None)
    bad_proto = sum(1 for d in column(folder, "customer_proto_msgs", "data") if wire.customer(d) is None)
    assert got["order_msgs"] == bad_orders
    assert got["customer_proto_msgs"] == bad_proto


def test_message_audit_log_over_all_topics(spark, folder):
    from streamledger.plans import streams

    got = collections.Counter(
        (r.topic, r.message_id, r.text, tuple(sorted(r.attributes.items())))
        for r in streams.message_audit_log(spark, folder).collect()
    )
    want = collections.Counter()
    for topic in ["customer_attr_msgs", "customer_proto_msgs", "customer_avro_msgs", "order_msgs"]:
        ids = column(folder, topic, "message_id")
        data = column(folder, topic, "data")
        attrs = column(folder, topic, "attributes")
        for i, d, a in zip(ids, data, attrs):
            text = "" if d is None else d.decode("utf-8", "replace")
            want[(topic, i, text, tuple(sorted(dict(a or []).items())))] += 1
    assert got == want
