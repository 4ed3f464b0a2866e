"""Jobs over numbered micro-batches against a plain replay of the same batches."""

from __future__ import annotations

import base64
import collections
import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from streamledger.plans import deliveries as jobs
from streamledger.session import fresh_dir
from streamledger.sources import archive
from streamledger.sources.batches import run_by_number
from streamledger.streaming import bills, live_table, order_load
from streamledger.streaming.jobs import read_batch_table
from tests import wire
from tests.conftest import data_folder

HOUR, HALF_HOUR = dt.timedelta(hours=1), dt.timedelta(minutes=30)
DATED = range(-62135596800000, 253402300800000)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_folder(request.param)


def batches(folder):
    """[(batch number, [(row, decoded order or None), ...]), ...] by rising number."""
    rows = pq.read_table(os.path.join(folder, "order_deliveries.parquet")).to_pylist()
    grouped = collections.defaultdict(list)
    for row in rows:
        row["publish_time"] = row["publish_time"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        grouped[row["batch_no"]].append((row, wire.order(row["data"])))
    return sorted(grouped.items())


def judged(folder):
    """(batch number, T before, U after, [(row, order, window start, timing), ...]) of each batch."""
    clock = None
    for number, rows in batches(folder):
        after = max([r["publish_time"] for r, _ in rows] + ([clock] if clock else []))
        out = []
        for row, order in rows:
            if order is not None:
                start = row["publish_time"].replace(minute=0, second=0, microsecond=0)
                early = clock is None or clock < start + HOUR
                timing = "EARLY" if early else "LATE" if clock < start + HOUR + HALF_HOUR else "DROPPED"
                out.append((row, order, start, timing))
        yield number, clock, after, out
        clock = after


def test_lateness_decisions(spark, sf0001):
    folder = sf0001
    rows = [row for *_, out in judged(folder) for row in out]
    decisions = jobs.lateness_decisions(spark, folder)
    got = collections.Counter(map(tuple, decisions.collect()))
    assert got == collections.Counter(
        (r["message_id"], start, start + HOUR, timing) for r, _, start, timing in rows
    )
    assert any(timing == "DROPPED" for *_, timing in got)
    counts = collections.Counter((start, timing) for _, _, start, timing in rows)
    assert {tuple(r) for r in jobs.lateness_counts(decisions).collect()} == {
        (s, s + HOUR, counts[s, "EARLY"], counts[s, "LATE"], counts[s, "DROPPED"]) for s, _ in counts
    }


def test_hourly_bill_equals_replay_and_panes_accumulate(spark):
    folder = data_folder("odd")
    expected, kept, firings = {}, collections.defaultdict(list), collections.Counter()
    panes = {}
    for number, clock, after, rows in judged(folder):
        new = collections.defaultdict(list)
        for row, order, start, timing in rows:
            if timing != "DROPPED":
                new[start].append((order[3], base64.b64encode(row["data"]).decode()))
        for start, lines in new.items():
            kept[start] += lines
        for start, lines in kept.items():
            ended, had_ended = start + HOUR <= after, clock is not None and start + HOUR <= clock
            timing = "ON_TIME" if ended and not had_ended else None
            if timing is None and new[start]:
                timing = "LATE" if had_ended else "EARLY"
            if timing:
                expected[start, number] = (
                    start + HOUR, firings[start], timing, len(new[start]), len(lines), math.fsum(a for a, _ in lines)
                )
                panes[start, firings[start]] = collections.Counter(value for _, value in lines)
                firings[start] += 1
    work = fresh_dir(spark, "bill-test")
    run_by_number(jobs.deliveries(spark, folder), bills.bill_batch(work), f"{work}/checkpoint")
    got = {(r.window_start, r.batch_no): r for r in bills.firings(spark, work).collect()}
    assert got.keys() == expected.keys()
    for key, (*same, total) in expected.items():
        r = got[key]
        assert [r.window_end, r.pane_index, r.timing, r.new_rows, r.total_rows] == same
        assert math.isclose(r.amount_total, total, abs_tol=1e-6) or math.isnan(total)
    written = collections.defaultdict(collections.Counter)
    for r in archive.with_archive_parts(archive.scan_archive(spark, f"{work}/archive")).collect():
        written[r.window_start, r.pane][r.value] += 1
    assert written == panes


def test_strict_load_stores_nothing_of_a_bad_batch_then_every_good_row_once(spark, folder):
    bad = [n for n, rows in batches(folder) if any(order is None for _, order in rows)]
    good = {
        row["delivery_id"]: (n, o[0], o[4], "strict" if n < min(bad, default=math.inf) else "resumed")
        for n, rows in batches(folder) for row, o in rows if o is not None
    }
    work, table = fresh_dir(spark, "load-test"), jobs.deliveries(spark, folder)
    with pytest.raises(order_load.BadRecordError):
        order_load.load_orders(table, work, strict=True)
    stored = read_batch_table(spark, f"{work}/orders", order_load.LOADED)
    assert {r.batch_no for r in stored.collect()} == {n for n, _ in batches(folder) if n < bad[0]}
    order_load.load_orders(table, work, strict=False)
    rows = read_batch_table(spark, f"{work}/orders", order_load.LOADED).collect()
    assert len(rows) == len(good)
    assert {r.delivery_id: (r.batch_no, r.type, r.id, r.phase) for r in rows} == good
    aside = read_batch_table(spark, f"{work}/quarantine").collect()
    assert len(aside) == sum(order is None for _, rows in batches(folder) for _, order in rows)
    assert all(r.reason for r in aside)


def test_current_orders_by_state(spark, folder):
    latest = {}
    for _, rows in batches(folder):
        for row, order in rows:
            if order is not None and order[5] in DATED:
                key = order[4] or ("", row["message_id"])
                rank = order[5], row["publish_time"], row["delivery_id"]
                if key not in latest or rank > latest[key][0]:
                    latest[key] = rank, order[1], order[3]
    amounts = collections.defaultdict(list)
    for _, state, amount in latest.values():
        amounts[state].append(amount)
    got = {r.state: r for r in jobs.current_orders_by_state(spark, folder).collect()}
    assert {s: r.orders for s, r in got.items()} == {s: len(a) for s, a in amounts.items()}
    assert all(math.isclose(got[s].amount_total, math.fsum(a), abs_tol=1e-6) for s, a in amounts.items())


def test_numbers_rise_and_a_failed_batch_comes_again(spark):
    table = spark.createDataFrame([(n, i) for i, n in enumerate([7, 3, 3, 12, None])], "batch_no long, row long")
    work, seen = fresh_dir(spark, "numbers"), []

    def handle(batch, batch_id):
        rows = batch.collect()
        seen.append((batch_id, rows[0].batch_no, len(rows)))
        if len(seen) == 2:
            raise RuntimeError("made-up crash in the middle of a batch")

    with pytest.raises(StreamingQueryException):
        run_by_number(table, handle, f"{work}/checkpoint")
    run_by_number(table, handle, f"{work}/checkpoint")
    assert seen == [(0, 3, 2), (1, 7, 1), (1, 7, 1), (2, 12, 1)]
    later = table.union(spark.createDataFrame([(20, 9)], table.schema))
    run_by_number(later, handle, f"{work}/checkpoint")
    assert seen[4:] == [(3, 20, 1)]


def test_live_table_merges_each_batch_once(spark, monkeypatch):
    parts = [[("a", 5), ("b", 1), ("", 3)], [("a", 4), ("c", 9), ("a", 8)], [], [("b", 7), ("A", 2)]]
    frames = [spark.createDataFrame(p, "id string, update long") for p in parts]
    table = f"{fresh_dir(spark, 'live-test')}/live"
    live_table.merge_live(frames[0], 0, table, buckets=4)
    real, calls = live_table.write_batch, []

    def stopped(rows, path, batch_id):
        calls.append(path)
        raise RuntimeError("made-up stop after the rows were written, before the commit")

    monkeypatch.setattr(live_table, "write_batch", stopped)
    with pytest.raises(RuntimeError):
        live_table.merge_live(frames[1], 1, table, buckets=4)
    monkeypatch.setattr(live_table, "write_batch", real)
    state = lambda: {(r.id, r.update_ms, r.messages) for r in live_table.read_live(spark, table).collect()}
    assert calls and state() == {("a", 5, 1), ("b", 1, 1), ("", 3, 1)}
    for batch_id in (1, 0, 2, 3, 1, 2, 0, 3):
        live_table.merge_live(frames[batch_id], batch_id, table, buckets=4)
    assert state() == {("a", 8, 3), ("b", 7, 2), ("", 3, 1), ("c", 9, 1), ("A", 2, 1)}
