"""Transfers, customer versions, code matches, baskets and sales reports on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockpile import jobs
from stockpile.operators import baskets, customers, history, reports, transfers
from stockpile.sinks import summaries
from stockpile.sinks.writers import save_bucketed
from stockpile.sources.readers import recorded_topic_stream
from stockpile.storage import fresh_path
from stockpile.streaming.purchase_spells import TRANSACTION_SCHEMA, purchase_days, read_spells, spells, start_purchase_days
from stockpile.streaming.sales_stream import DRAIN, StreamPaths, first_deliveries
from tests.conftest import duck

DAY = dt.date(2026, 6, 30)
SALES = (
    "sale_id long, transaction_date date, product_id string, quantity int, unit_price decimal(10,2),"
    " customer_id long, channel string"
)


def rows(df):
    return {tuple(r) for r in df.collect()}


def sales_table(spark, sold):
    """Sales from ``(days before DAY, product, quantity, customer)``."""
    full = [(i, None if ago is None else DAY - dt.timedelta(days=ago), p, q, Decimal("2.50"), c, "web") for i, (ago, p, q, c) in enumerate(sold)]
    return spark.createDataFrame(full + full[:2], SALES)


def test_transfers_line_up_surplus_and_shortage(spark):
    stock = [
        ("a", 1, 30, 10), ("a", 2, 25, 10), ("a", 3, 1, 10), ("a", 3, 1, 10), ("a", 4, -8, 10), ("a", 5, 7, 7), ("a", 6, 0, 9),
        ("b", 1, 5, 10), ("c", 1, 50, 10), ("d", 1, 9, None), ("d", 2, None, 4), ("d", 3, 0, 4), (None, 1, 9, 1), (None, 2, 0, 1),
    ]
    table = spark.createDataFrame(stock, "product_id string, warehouse_id long, quantity int, reorder_point int")
    # surplus: 1 has 20, 2 has 15; shortage: 4 lacks 18, then 3 and 6 lack 9 each
    assert rows(transfers.stock_transfers(table)) == {("a", 1, 4, 18), ("a", 1, 3, 2), ("a", 2, 3, 7), ("a", 2, 6, 8)}


def test_transfers_never_exceed_surplus_or_shortage(spark):
    pick = random.Random(4)
    stock = [(f"p{p}", w, pick.randint(-5, 60), pick.randint(0, 50)) for p in range(30) for w in range(pick.randint(1, 12))]
    table = spark.createDataFrame(stock, "product_id string, warehouse_id long, quantity int, reorder_point int")
    sent, received, total = Counter(), Counter(), Counter()
    for product, source, target, units in rows(transfers.stock_transfers(table)):
        assert units > 0
        sent[product, source] += units
        received[product, target] += units
        total[product] += units
    spare = {(p, w): quantity - point for p, w, quantity, point in stock}
    assert all(units <= spare[place] for place, units in sent.items())
    assert all(units <= -spare[place] for place, units in received.items())
    for product in {p for p, _ in spare}:
        sides = [sum(max(sign * s, 0) for (p, _), s in spare.items() if p == product) for sign in (1, -1)]
        assert total[product] == min(sides)


def test_a_sale_gets_the_version_of_its_day(spark):
    def version(customer, day, hour, segment, active):
        return customer, segment, active, None if day is None else dt.datetime(2026, 6, day, hour, tzinfo=dt.timezone.utc)

    versions = [
        version(1, None, 0, "first", True), version(1, 10, 5, "early", True), version(1, 10, 23, "b", None),
        version(1, 10, 23, "b", False), version(1, 10, 23, None, True), version(1, 20, 0, "last", True), version(2, 15, 0, "late", True),
    ]
    table = spark.createDataFrame(versions, "customer_id long, segment string, is_active boolean, updated_at timestamp")
    sold = [(30, "a", 1, 1), (20, "a", 1, 1), (11, "a", 1, 1), (10, "a", 1, 1), (16, "a", 1, 2), (15, "a", 1, 2), (1, "a", 1, 9), (1, "a", 1, None), (None, "a", 1, 1)]
    found = customers.sales_with_customer_of_day(sales_table(spark, sold), table).collect()
    assert len(found) == len(sold)
    assert {r.sale_id: (r.segment, r.is_active) for r in found} == {
        0: ("first", True), 1: ("b", False), 2: ("b", False), 3: ("last", True), 4: (None, None), 5: ("late", True),
        6: (None, None), 7: (None, None), 8: (None, None),
    }


def edits(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_pairs_of_large_and_small_baskets(spark):
    pick = random.Random(6)
    sold = [(1, f"p{i:02}", 1, 1) for i in range(40)]  # one basket of 40 products
    sold += [(pick.randint(1, 4), f"p{pick.randint(0, 9):02}", pick.choice((1, 1, 2, 0, -1, None)), pick.choice((2, 3, None))) for _ in range(120)]
    sold += [(None, "p00", 1, 1), (2, None, 1, 1)]
    contents = defaultdict(set)
    for ago, product, quantity, customer in sold:
        if None not in (ago, product, customer) and (quantity or 0) > 0:
            contents[ago, customer].add(product)
    single = Counter(p for basket in contents.values() for p in basket)
    pairs = Counter(pair for basket in contents.values() for pair in itertools.combinations(sorted(basket), 2))
    for block in (3, 256):
        found = baskets.products_bought_together(sales_table(spark, sold), block).collect()
        assert {(r.product_a, r.product_b): r.baskets for r in found} == pairs
        for r in found:
            assert abs(r.support - r.baskets / len(contents)) < 1e-12
            assert abs(r.lift - r.baskets * len(contents) / single[r.product_a] / single[r.product_b]) < 1e-9


def test_subtotals_differ_from_unknown_categories_and_months(spark):
    catalog = [("a", "Food > Milk > Fresh > Cow", dt.datetime(2026, 1, 2)), ("a", "Old", dt.datetime(2026, 1, 1)), ("b", None, None), ("c", "Food", None)]
    table = spark.createDataFrame(catalog, "id string, category string, updated_at timestamp")
    sold = sales_table(spark, [(0, "a", 2, 1), (31, "b", 4, 1), (None, "c", 8, 1), (0, "unlisted", 16, 1), (0, "a", None, 1)])
    found = reports.category_sales_subtotals(sold, table).where("all_channels").collect()
    totals = {(r.level, r.category, r.month and r.month.month, r.all_months): r.units for r in found}
    assert totals == {
        (0, None, 6, False): 18, (0, None, 5, False): 4, (0, None, None, False): 8, (0, None, None, True): 30,
        **{(level, category, month, month is None and total): units for level in (1, 2, 3) for category, month, total, units in [
            (("", "Food", "Food > Milk", "Food > Milk > Fresh")[level], 6, False, 2), (None, 5, False, 4), (None, 6, False, 16), (None, None, True, 20),
        ]},
        (1, "Food", None, False): 8, (1, "Food", None, True): 10,
        (2, "Food", None, False): 8, (2, "Food", None, True): 8, (2, "Food > Milk", None, True): 2,
        (3, "Food", None, False): 8, (3, "Food", None, True): 8, (3, "Food > Milk > Fresh", None, True): 2,
    }
    assert {r.revenue for r in found if r.level == 0 and r.all_months} == {Decimal("75.00")}


def test_jumps_and_gaps_stand_out_and_weekly_patterns_do_not(spark):
    sold = [(ago, "steady", 40 if ago % 7 == 3 else 5, 1) for ago in range(120)]
    sold += [(ago, "jump", 90 if ago == 20 else 5, 1) for ago in range(120)]
    sold += [(ago, "gap", 30, 1) for ago in range(120) if ago != 10]
    sold += [(ago, "young", 500 if ago == 0 else 5, 1) for ago in range(63)]
    found = rows(reports.unusual_sales_days(sales_table(spark, sold), DAY))
    assert found == {
        ("jump", DAY - dt.timedelta(days=20), 90, 5, 0),
        ("gap", DAY - dt.timedelta(days=10), 0, 30, 0),
    }


def test_movements_explain_stock_by_dispatches(spark):
    day = [DAY - dt.timedelta(days=n) for n in (2, 1, 0)]
    held = [(day[0], "a", 1, 10), (day[0], "a", 1, 10), (day[1], "a", 1, 6), (day[2], "a", 1, 9), (day[0], "b", 1, 5), (day[1], "b", 1, None)]
    archive = spark.createDataFrame(held, "stock_date date, product_id string, warehouse_id long, quantity int")
    sold = spark.createDataFrame([("t1", "a", 3), ("t2", "a", 2), ("t3", "a", 9), ("t4", "a", 1)], "transaction_id string, product_id string, quantity int")
    evening = [dt.datetime.combine(d, dt.time(23, 30), dt.timezone.utc) for d in day]
    sent = [("t1", 1, evening[0]), ("t2", 1, evening[1]), ("t3", 2, evening[0]), ("t4", None, evening[0])]
    dispatches = spark.createDataFrame(sent, "transaction_id string, warehouse_id long, dispatched_at timestamp")
    found = history.stock_movements(archive, sold, dispatches, day[0], day[1])
    assert rows(found) == {(day[0], "a", 1, 10, 6, 3, -1), (day[1], "a", 1, 6, 9, 2, 5)}


def test_erasure_keeps_all_sales_and_can_be_repeated(spark):
    folder = fresh_path(spark, "erasure")
    people = [(1, False), (1, False), (2, False), (2, True), (3, None), (4, True)]
    spark.createDataFrame(people, "customer_id long, is_active boolean").write.parquet(f"{folder}/customer_data.parquet")
    sold = sales_table(spark, [(1, "a", 2, 1), (1, "b", 3, 2), (1, "c", 4, 3), (1, "d", 5, None), (1, "e", 6, 99)])
    sold.write.parquet(f"{folder}/sales_history.parquet")
    sold.write.parquet(f"{folder}/store_transactions.parquet")
    for _ in range(2):
        target = fresh_path(spark, "erased")
        found = jobs.customer_erasure(spark, folder, target)
        assert Counter((r.product_id, r.customer_id) for r in found.collect()) == Counter(
            [("a", None), ("a", None), ("b", 2), ("b", 2), ("c", 3), ("d", None), ("e", 99)]
        )
        assert {r.customer_id for r in spark.read.parquet(f"{target}/customer_data.parquet").collect()} == {2, 3, 4}
        assert found.columns == sold.columns
        folder = target


def test_buyer_summaries_answer_any_period(spark, sf001):
    """All periods of the job within 3 % of the exact count, or two buyers."""
    con = duck(sf001)
    exact = con.sql(
        """SELECT last_day, days, COUNT(DISTINCT customer_id) FROM (
            SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS last_day
        ), (SELECT unnest([7, 30, 365]) AS days) LEFT JOIN sales_history
            ON transaction_date <= last_day AND transaction_date > last_day - CAST(days AS INTEGER) GROUP BY ALL"""
    ).fetchall()
    target = fresh_path(spark, "buyers")
    found = {(r.last_day, r.days): r.buyers for r in jobs.active_buyers(spark, sf001, target).collect()}
    assert len(found) == len(exact) == 365 * 3
    for last_day, days, buyers in exact:
        assert abs(found[last_day, days] - buyers) <= max(2, 0.03 * buyers)
    # a corrected day replaces its own summary only, and a day may lose all its sales
    sold = sales_table(spark, [(0, "a", 1, c) for c in range(50)])
    summaries.write_buyer_summaries(sold, target, [DAY, DAY - dt.timedelta(days=1)])
    periods = spark.createDataFrame([(DAY, 1), (DAY, 2), (DAY - dt.timedelta(days=1), 1), (dt.date(1999, 1, 1), 9)], "last_day date, days int")
    assert {r.buyers for r in summaries.active_buyers(periods.limit(2), target).collect()} == {50}
    assert {r.buyers for r in summaries.active_buyers(periods.where("last_day < '2026-06-30'"), target).collect()} == {0}
    earlier = summaries.active_buyers(spark.createDataFrame([(DAY - dt.timedelta(days=2), 7)], "last_day date, days int"), target)
    assert earlier.first().buyers == found[DAY - dt.timedelta(days=2), 7]


def test_totals_refresh_touches_changed_days_only(spark):
    target = fresh_path(spark, "totals")

    def refreshed(sold):
        found = summaries.refresh_daily_totals(sales_table(spark, sold), target)
        return {(r.transaction_date and (DAY - r.transaction_date).days, r.product_id): (r.sales, r.units) for r in found.collect()}

    def written():
        versions = spark.read.parquet(f"{target}/totals")
        return {(r.version, r.transaction_date and (DAY - r.transaction_date).days) for r in versions.collect()}

    first = [(1, "a", 1, 1), (1, "a", 2, 1), (2, "a", 4, 1), (None, None, 8, 1), (3, "b", 5, 1)]
    assert refreshed(first) == {(1, "a"): (2, 3), (2, "a"): (1, 4), (None, None): (1, 8), (3, "b"): (1, 5)}
    corrected = [*first[:2], (2, "a", 7, 1), (None, None, 8, 1)]
    for _ in range(2):
        assert refreshed(corrected) == {(1, "a"): (2, 3), (2, "a"): (1, 7), (None, None): (1, 8)}
        assert written() == {(1, 1), (1, 2), (1, 3), (1, None), (2, 2)}
    assert refreshed([]) == {}
    assert refreshed(first[:1]) == {(1, "a"): (1, 1)}


def test_spells_join_when_a_purchase_arrives_late(spark):
    root = fresh_path(spark, "spells")
    paths = StreamPaths(f"{root}/job")
    start = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)

    def arrive(name, bought):
        full = [(i, c, 1, Decimal(a), start + dt.timedelta(hours=h), "card", s) for i, (c, h, a, s) in enumerate(bought)]
        spark.createDataFrame(full, TRANSACTION_SCHEMA).coalesce(1).write.parquet(f"{root}/inbox/{name}")

    def current():
        stream = recorded_topic_stream(spark, f"{root}/inbox/*", 1, schema=TRANSACTION_SCHEMA)
        start_purchase_days(stream, paths, DRAIN, compact_every=2).awaitTermination()
        found = read_spells(spark, paths, start + dt.timedelta(hours=1500)).collect()
        at_once = spells(purchase_days(spark.read.parquet(f"{root}/inbox/*")), start + dt.timedelta(hours=1500)).collect()
        assert {tuple(r) for r in at_once} == {tuple(r) for r in found}
        hours = [round((r.last_purchase.astimezone(dt.timezone.utc) - start).total_seconds() / 3600) for r in found]
        return {(r.customer_id, last, r.purchases, int(r.amount), r.is_open) for r, last in zip(found, hours)}

    arrive("1", [(1, 0, 5, "completed"), (1, 720, 7, "completed"), (1, 1441, 9, "completed"), (2, 0, 1, "voided"), (None, 0, 1, "completed")])
    assert current() == {(1, 720, 2, 12, False), (1, 1441, 1, 9, False)}
    arrive("2", [(1, 721, 1, "completed"), (1, 800, -5, "completed")])
    arrive("3", [(3, 1600, 2, "completed")])
    assert current() == {(1, 1441, 4, 22, False), (3, 1600, 1, 2, True)}


def test_sales_without_a_customer_do_not_share_one_partition(spark):
    sold = spark.range(4000).selectExpr(
        "id as sale_id", "date'2026-06-01' as transaction_date", "if(id % 4 = 0, id % 100, null) as customer_id"
    )
    versions = spark.createDataFrame([(n, "A", True, None) for n in range(100)], "customer_id long, segment string, is_active boolean, updated_at timestamp")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = customers.sales_with_customer_of_day(sold, versions).withColumn("part", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 4000
    assert all((row.segment == "A") == (row.customer_id is not None) for row in found)
    assert max(Counter(row.part for row in found).values()) < 1000


def scan_stage(df) -> str:
    """What is planned below the last shuffle, where the files are read."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.rindex("Exchange") :]


def test_sales_are_not_sorted_where_files_are_read(spark, tiny):
    sold = spark.read.parquet(f"{tiny}/sales_history.parquet")
    assert "Aggregate" not in scan_stage(reports.unusual_sales_days(sold, dt.date(2026, 6, 30)))


def test_messages_are_not_sorted_where_files_are_read(spark, tiny):
    assert "Aggregate" not in scan_stage(first_deliveries(spark.read.parquet(f"{tiny}/sales_events.parquet")))


def test_tables_of_many_small_rows_are_sorted_in_parts(spark, tmp_path):
    spark.range(4_100_000).selectExpr("id as sale_id", "id % 3 as product_id").write.parquet(f"{tmp_path}/sales")
    spark.sql(f"CREATE DATABASE many_rows LOCATION '{tmp_path}/tables'")
    save_bucketed(spark.read.parquet(f"{tmp_path}/sales"), "many_rows.sales", 1, ["product_id"])
    assert len(spark.table("many_rows.sales").inputFiles()) == 3


@pytest.mark.parametrize("job, table", [("warehouse_stock_live", "sale_dispatches"), ("purchase_spells", "store_transactions")])
def test_backlog_of_small_files_is_taken_in_one_batch(spark, tiny, tmp_path, monkeypatch, job, table):
    for path in Path(tiny).iterdir():
        if path.stem != table:
            (tmp_path / path.name).symlink_to(path)
    spark.read.parquet(f"{tiny}/{table}.parquet").repartition(5).write.parquet(f"{tmp_path}/{table}.parquet")
    queries, drain = [], jobs._drain
    monkeypatch.setattr(jobs, "_drain", lambda query: (queries.append(query), drain(query)))
    found = getattr(jobs, job)(spark, str(tmp_path))
    assert rows(found) == rows(getattr(jobs, job)(spark, tiny))
    assert [p.batchId for p in queries[0].recentProgress if p.numInputRows] == [0]
