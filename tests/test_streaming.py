"""Streaming jobs over small made-up broker records replayed from files."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from stockpile.sources.readers import recorded_topic_stream
from stockpile.storage import fresh_path
from stockpile.streaming import sales_stream
from stockpile.streaming.changelog import ChangeLog
from stockpile.streaming.sales_stream import DRAIN, StreamPaths
from stockpile.streaming.stock import read_stock, start_realtime_stock, starting_stock
from stockpile.streaming.warehouse_stock import DISPATCH_SCHEMA, read_open_sales, start_warehouse_stock

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 6, 24, tzinfo=UTC)
RECORD = (
    "key binary, value binary, topic string, partition int, offset long, "
    "timestamp timestamp, timestampType int"
)


def record(offset, product, quantity, txn=None, event_at=None, broker_at=None, partition=0, raw=None):
    """One made-up broker record carrying a sale message."""
    event_at = event_at or BASE + dt.timedelta(minutes=offset)
    broker_at = broker_at or event_at
    if raw is None:
        body = {"transaction_id": txn or f"t{offset}", "product_id": product, "quantity": quantity,
                "timestamp": event_at.strftime("%Y-%m-%dT%H:%M:%SZ")}
        raw = json.dumps(body).encode()
    return (None, raw, "sales", partition, offset, broker_at, 0)


def drop_batch(spark: SparkSession, inbox: str, name: str, rows) -> None:
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("overwrite").parquet(f"{inbox}/{name}")


def stock_table(spark: SparkSession, rows):
    return spark.createDataFrame(
        rows, "product_id string, warehouse_id long, quantity int, timestamp timestamp, bin_code string, reorder_point int"
    )


def run_stock(spark, inbox, paths, output, stock, mode="cumulative"):
    records = recorded_topic_stream(spark, f"{inbox}/*", max_files_per_trigger=1)
    query = start_realtime_stock(spark, records, lambda: stock, paths, output, mode=mode, trigger=DRAIN)
    query.awaitTermination()
    return {(r.product_id, r.warehouse_id): r.quantity for r in read_stock(spark, output).collect()}


def test_cumulative_and_per_batch_modes(spark):
    stock = stock_table(spark, [("p", 1, 10, BASE, "b", 1)])
    results = {}
    for mode in ("cumulative", "per_batch"):
        inbox = fresh_path(spark, "inbox")
        drop_batch(spark, inbox, "b1", [record(1, "p", 2)])
        drop_batch(spark, inbox, "b2", [record(2, "p", 3)])
        paths = StreamPaths(fresh_path(spark, f"stock-{mode}"))
        results[mode] = run_stock(spark, inbox, paths, f"{paths.root}/out", stock, mode)
    assert results == {"cumulative": {("p", 1): 5}, "per_batch": {("p", 1): 7}}


def test_restart_applies_each_message_once_and_keeps_starting_stock(spark):
    stock = stock_table(
        spark, [("p", 1, 10, BASE, "b", 1), ("p", 2, 4, BASE, "c", 1), ("q", 1, None, BASE, None, None)]
    )
    inbox = fresh_path(spark, "inbox")
    paths = StreamPaths(fresh_path(spark, "restart"))
    output = f"{paths.root}/out"
    drop_batch(spark, inbox, "b1", [record(1, "p", 2), record(2, "q", 1), record(3, "zz", 5)])
    first = run_stock(spark, inbox, paths, output, stock)
    assert first == {("p", 1): 8, ("p", 2): 2, ("q", 1): None}

    drop_batch(spark, inbox, "b2", [record(4, "p", 3), record(5, None, 1, raw=b"{oops")])
    changed_stock = stock_table(spark, [("p", 1, 1000, BASE, "b", 1)])
    second = run_stock(spark, inbox, paths, output, changed_stock)
    assert second == {("p", 1): 5, ("p", 2): -1, ("q", 1): None}


def test_batching_does_not_change_cumulative_stock(spark):
    stock = stock_table(spark, [("p", 1, 10, BASE, None, None), ("r", 1, 0, BASE, None, None)])
    messages = [record(i, "p" if i % 3 else "r", i % 4) for i in range(12)]
    outcomes = []
    for split in (1, 3, 12):
        inbox = fresh_path(spark, "inbox")
        for start in range(0, 12, 12 // split):
            drop_batch(spark, inbox, f"b{start:02d}", messages[start : start + 12 // split])
        paths = StreamPaths(fresh_path(spark, "split"))
        outcomes.append(run_stock(spark, inbox, paths, f"{paths.root}/out", stock))
    assert outcomes[0] == outcomes[1] == outcomes[2]
    assert outcomes[0] == {("p", 1): 10 - sum(i % 4 for i in range(12) if i % 3), ("r", 1): -sum(i % 4 for i in range(0, 12, 3))}


def test_dedup_keeps_earliest_delivery_across_batches(spark):
    inbox = fresh_path(spark, "inbox")
    late = BASE + dt.timedelta(hours=5)
    drop_batch(spark, inbox, "b1", [record(1, "p", 2, txn="t1"), record(2, "q", 1, txn=None, raw=b"{}")])
    drop_batch(spark, inbox, "b2", [record(7, "p", 2, txn="t1", broker_at=late), record(8, "r", 4, txn="t2")])
    paths = StreamPaths(fresh_path(spark, "dedup"))
    records = recorded_topic_stream(spark, f"{inbox}/*", max_files_per_trigger=1)
    sales_stream.start_dedup(records, paths).awaitTermination()
    got = sorted(tuple(r) for r in sales_stream.read_dedup(spark, paths).collect())
    assert [(t, p, q) for t, p, q, _ in got] == [("t1", "p", 2), ("t2", "r", 4)]


def test_hourly_totals_count_late_messages_in_their_hour(spark):
    inbox = fresh_path(spark, "inbox")
    hour = BASE + dt.timedelta(hours=1)
    drop_batch(spark, inbox, "b1", [record(1, "p", 2, event_at=hour), record(2, "p", 1, event_at=hour + dt.timedelta(minutes=59))])
    drop_batch(
        spark, inbox, "b2",
        [record(3, "p", 5, event_at=hour + dt.timedelta(minutes=10), broker_at=hour + dt.timedelta(days=2)),
         record(4, "p", 1, event_at=hour + dt.timedelta(hours=1))],
    )
    paths = StreamPaths(fresh_path(spark, "hourly"))
    records = recorded_topic_stream(spark, f"{inbox}/*", max_files_per_trigger=1)
    sales_stream.start_hourly_totals(records, paths).awaitTermination()
    got = sorted(
        (r.window_start.hour, r.units, r.messages) for r in sales_stream.read_hourly_totals(spark, paths).collect()
    )
    assert got == [(1, 8, 3), (2, 1, 1)]


def test_running_totals_over_batches(spark):
    inbox = fresh_path(spark, "inbox")
    drop_batch(spark, inbox, "b1", [record(1, "p", 2), record(2, None, 1, raw=b"not json")])
    drop_batch(spark, inbox, "b2", [record(3, "p", -1), record(4, "q", 3)])
    paths = StreamPaths(fresh_path(spark, "totals"))
    records = recorded_topic_stream(spark, f"{inbox}/*", max_files_per_trigger=1)
    sales_stream.start_sales_totals(records, paths).awaitTermination()
    got = {r.product_id: r.total_sales for r in sales_stream.read_sales_totals(spark, paths).collect()}
    assert got == {"p": 1, "q": 3, None: None}


def test_bounded_dedup_and_lateness_options(spark):
    inbox = fresh_path(spark, "inbox")
    late = BASE + dt.timedelta(hours=5)
    drop_batch(spark, inbox, "b1", [record(1, "p", 2, txn="t1"), record(2, "q", 1, txn="t2")])
    drop_batch(spark, inbox, "b2", [record(7, "p", 2, txn="t1", broker_at=late), record(8, "r", 4, txn="t3", broker_at=late)])
    paths = StreamPaths(fresh_path(spark, "dedup-horizon"))
    records = recorded_topic_stream(spark, f"{inbox}/*", max_files_per_trigger=1)
    sales_stream.start_dedup(records, paths, horizon="1 day").awaitTermination()
    assert sorted(r.transaction_id for r in sales_stream.read_dedup(spark, paths).collect()) == ["t1", "t2", "t3"]

    inbox = fresh_path(spark, "inbox")
    drop_batch(spark, inbox, "b1", [record(1, "p", 2, event_at=BASE + dt.timedelta(hours=10))])
    drop_batch(
        spark, inbox, "b2",
        [record(2, "p", 5, event_at=BASE + dt.timedelta(hours=9, minutes=30)),
         record(3, "p", 1, event_at=BASE + dt.timedelta(hours=11))],
    )
    drop_batch(spark, inbox, "b3", [record(4, "p", 1, event_at=BASE + dt.timedelta(hours=11))])
    paths = StreamPaths(fresh_path(spark, "hourly-late"))
    records = recorded_topic_stream(spark, f"{inbox}/*", max_files_per_trigger=1)
    sales_stream.start_hourly_totals(records, paths, lateness="1 hour").awaitTermination()
    got = sorted((r.window_start.hour, r.units) for r in sales_stream.read_hourly_totals(spark, paths).collect())
    assert got == [(9, 5), (10, 2), (11, 2)]


def test_change_log_snapshots_keep_results(spark):
    inbox = fresh_path(spark, "inbox")
    for i in range(5):
        drop_batch(spark, inbox, f"b{i}", [record(i, "p", i + 1), record(10 + i, f"q{i % 2}", 1)])
    paths = StreamPaths(fresh_path(spark, "compacted"))
    records = recorded_topic_stream(spark, f"{inbox}/*", max_files_per_trigger=1)
    sales_stream.start_sales_totals(records, paths, compact_every=2).awaitTermination()
    got = {r.product_id: r.total_sales for r in sales_stream.read_sales_totals(spark, paths).collect()}
    assert got == {"p": 15, "q0": 3, "q1": 2}
    snapshots = spark.read.parquet(f"{paths.output}/_base").select("snapshot").distinct().collect()
    assert sorted(r.snapshot for r in snapshots) == [2, 4]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.sampled_from(["p", "q", "zz", None]), st.integers(-3, 9)), min_size=1, max_size=10),
    st.sets(st.integers(1, 9), max_size=3),
)
def test_cumulative_stock_ignores_batch_boundaries(spark, sales, cuts):
    stock = stock_table(spark, [("p", 1, 10, BASE, None, None), ("q", 2, None, BASE, None, None)])
    messages = [record(i, product, quantity) for i, (product, quantity) in enumerate(sales)]
    bounds = [0, *sorted(c for c in cuts if c < len(messages)), len(messages)]
    inbox = fresh_path(spark, "inbox")
    for n, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        if hi > lo:
            drop_batch(spark, inbox, f"b{n:02d}", messages[lo:hi])
    paths = StreamPaths(fresh_path(spark, "property"))
    got = run_stock(spark, inbox, paths, f"{paths.root}/out", stock)
    sold_p = sum(q for p, q in sales if p == "p")
    assert got == {("p", 1): 10 - sold_p, ("q", 2): None}


def test_unfinished_starting_stock_is_made_anew(spark):
    paths = StreamPaths(fresh_path(spark, "unfinished"))
    spark.range(1).write.parquet(f"{paths.root}/starting_stock")
    for first_start in (True, False):
        stock, saved_now = starting_stock(spark, paths, lambda: spark.range(5))
        assert (stock.count(), saved_now) == (5, first_start)


def dispatch(txn, warehouse, minute=0):
    return txn, warehouse, BASE + dt.timedelta(minutes=minute)


def run_warehouses(spark, root, stock, compact_every=2):
    """Drain what lies in the inboxes under ``root``, one file of each stream per batch."""
    paths = StreamPaths(f"{root}/job")
    records = recorded_topic_stream(spark, f"{root}/sales/*", 1)
    dispatches = recorded_topic_stream(spark, f"{root}/dispatches/*", 1, schema=DISPATCH_SCHEMA)
    start_warehouse_stock(spark, records, dispatches, lambda: stock, paths, DRAIN, compact_every).awaitTermination()
    current = {(r.product_id, r.warehouse_id): (r.units_dispatched, r.quantity) for r in read_stock(spark, paths.output).collect()}
    return current, {r.transaction_id for r in read_open_sales(spark, paths).collect()}


def test_sales_leave_the_warehouse_that_sent_them_across_a_restart(spark):
    root = fresh_path(spark, "warehouses")

    def dispatch_file(name, rows):
        spark.createDataFrame(rows, DISPATCH_SCHEMA).coalesce(1).write.parquet(f"{root}/dispatches/{name}")

    stock = stock_table(spark, [("p", 1, 10, BASE, "b", 1), ("p", 2, 4, BASE, "c", 1), ("q", 1, None, BASE, None, None)] + [("p", 1, 10, BASE, "b", 1)])
    late = BASE + dt.timedelta(hours=9)
    # t1 is sent before the restart, t2 after it; t3's dispatch comes before its sale; t4 is never sent
    drop_batch(spark, f"{root}/sales", "b1", [record(1, "p", 2, txn="t1"), record(2, "p", 3, txn="t2", broker_at=late)])
    dispatch_file("d1", [dispatch("t1", 1), dispatch("t3", 2), dispatch("t5", None)])
    assert run_warehouses(spark, root, stock) == ({("p", 1): (2, 8), ("p", 2): (0, 4), ("q", 1): (0, None)}, {"t2"})

    dispatch_file("d2", [dispatch("t2", 2)])
    drop_batch(spark, f"{root}/sales", "b2", [record(3, "p", 1, txn="t3"), record(4, "p", 7, txn="t4"), record(5, "q", 1, txn="t5")])
    changed = stock_table(spark, [("p", 1, 1000, BASE, "b", 1)])
    assert run_warehouses(spark, root, changed) == ({("p", 1): (2, 8), ("p", 2): (4, 0), ("q", 1): (0, None)}, {"t4", "t5"})

    # t1 is delivered again, and an earlier delivery of t2 names another quantity
    drop_batch(spark, f"{root}/sales", "b3", [record(6, "p", 2, txn="t1", broker_at=late), record(7, "p", 1, txn="t2")])
    drop_batch(spark, f"{root}/sales", "b4", [record(8, "z", 1, txn="t6")])
    dispatch_file("d3", [dispatch("t6", 1)])
    assert run_warehouses(spark, root, changed) == ({("p", 1): (2, 8), ("p", 2): (2, 2), ("q", 1): (0, None)}, {"t4", "t5"})


def test_a_repeated_batch_reads_no_snapshot_of_its_own(spark):
    log = ChangeLog(fresh_path(spark, "log"), ["k"], compact_every=2, live="live")
    for batch in range(4):
        log.write_batch(spark.createDataFrame([("a", batch, True), (f"b{batch}", batch, batch % 2 == 0)], "k string, v int, live boolean"), batch)
    assert {(r.k, r.v) for r in log.latest(spark, through=1).collect()} == {("a", 1), ("b0", 0), ("b1", 1)}
    assert {(r.k, r.v) for r in log.latest(spark).collect()} == {("a", 3), ("b0", 0), ("b2", 2), ("b3", 3)}
