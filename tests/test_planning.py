"""Planning and history figures on small tables, made up for these tests, whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockpile import jobs
from stockpile.operators import history, planning, transactions
from stockpile.sinks import merge, writers
from stockpile.storage import fresh_path

JULY = dt.date(2026, 7, 1)
SALES = (
    "sale_id long, transaction_date date, product_id string, quantity int, unit_price decimal(10,2), store_id long"
)


def sale(number, days_ago, product, quantity, price="1.00", store=1):
    return number, JULY - dt.timedelta(days=days_ago), product, quantity, Decimal(price), store


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_abc_classes_share_ties_and_ignore_repeats(spark):
    sold = [sale(1, 1, "top", 80), sale(1, 1, "top", 80), sale(2, 1, "b1", 10), sale(3, 1, "b2", 10), sale(4, 1, "back", -5)]
    classes = planning.abc_classes(spark.createDataFrame(sold, SALES))
    found = {r.product_id: (r.share_above, r["class"]) for r in classes.collect()}
    assert found == {"top": (0.0, "A"), "b1": (0.8, "B"), "b2": (0.8, "B"), "back": (1.0, "C")}


def test_abc_classes_without_revenue(spark):
    classes = planning.abc_classes(spark.createDataFrame([sale(1, 1, "back", -5)], SALES))
    assert [(r.share_above, r["class"]) for r in classes.collect()] == [(None, "C")]


def test_abc_classes_do_not_depend_on_the_currency(spark):
    """The second product has exactly 80 % of revenue above it, whose quotient may round to either side."""
    for price in ("0.02", "2.00", "7.77"):
        sold = [sale(1, 1, "top", 4, price), sale(2, 1, "next", 1, price)]
        classes = planning.abc_classes(spark.createDataFrame(sold, SALES))
        assert {r.product_id: r["class"] for r in classes.collect()} == {"top": "A", "next": "B"}, price


def test_sales_dated_after_the_business_day_do_not_count(spark):
    folder = fresh_path(spark, "late-dated")
    sold = [sale(1, 0, "a", 4), sale(2, -3, "b", 4), sale(3, 1, "c", 4), sale(4, 90, "d", 4), sale(5, 91, "e", 4)]
    spark.createDataFrame(sold, SALES).write.parquet(f"{folder}/sales_history.parquet")
    stock = spark.createDataFrame([(p, 1, 5) for p in "abcde"], "product_id string, warehouse_id long, quantity int")
    stock.write.parquet(f"{folder}/inventory.parquet")
    catalog = spark.createDataFrame([(p, p) for p in "abcde"], "id string, category string")
    catalog.write.parquet(f"{folder}/product_catalog.parquet")
    assert {r.product_id for r in jobs.dead_stock(spark, folder, JULY).collect()} == {"a", "b", "e"}
    sold = {r.top_category: r.units_sold for r in jobs.category_turnover(spark, folder, JULY).collect()}
    assert sold == {"a": None, "b": None, "c": 4, "d": None, "e": None}


def test_payment_totals_leave_out_what_was_never_paid(spark):
    paid = [("Card ", "completed", 5), ("card", "voided", 7), ("CARD", "Pending", 9), ("card", None, -1)]
    rows_of = spark.createDataFrame(paid, "payment_method string, status string, amount int")
    assert rows(transactions.payment_method_totals(rows_of)) == {("card", 2, 4, 1)}


def test_valuation_keeps_unpriced_units_apart(spark):
    stock = [("a", 1, 2), ("a", 1, 2), ("b", 1, 5), (None, 1, 7), ("a", 2, None), ("free", None, 3)]
    inventory = spark.createDataFrame(stock, "product_id string, warehouse_id long, quantity int")
    prices = spark.createDataFrame(
        [("a", Decimal("1.50")), ("b", None), ("free", Decimal(0))], "product_id string, current_price decimal(10,2)"
    )
    assert rows(planning.inventory_valuation(inventory, prices)) == {
        (1, Decimal("3.00"), 12),
        (2, None, 0),
        (None, Decimal("0.00"), 0),
    }


def test_velocity_counts_unknown_stores(spark):
    sold = [sale(1, 1, "a", 4), sale(1, 1, "a", 4), sale(2, 2, "a", -1), sale(3, 1, "a", 2, store=9), sale(4, 3, "a", None)]
    stores = spark.createDataFrame([(1, 1001)], "store_id long, warehouse_id long")
    monday = dt.date(2026, 6, 29)
    velocity = planning.warehouse_sales_velocity(spark.createDataFrame(sold, SALES), stores)
    assert rows(velocity) == {(1001, monday, 3), (None, monday, 2), (1001, dt.date(2026, 6, 22), 0)}


def test_forecast_beats_last_month_and_its_backtest_knows_no_later_sale(spark, sf001):
    found = jobs.demand_forecast(spark, sf001).toPandas()
    assert (found[["forecast_units", "backtest_units"]] >= 0).all().all()
    sales = spark.read.parquet(f"{sf001}/sales_history.parquet").dropDuplicates(["sale_id"])
    may = sales.where("transaction_date between '2026-05-02' and '2026-05-31'").groupBy("product_id").sum("quantity")
    last = found.product_id.map(dict(may.where("product_id is not null").collect())).fillna(0)
    assert (found.backtest_units - found.actual_units).abs().sum() <= (last - found.actual_units).abs().sum()
    earlier = sales.where("transaction_date < '2026-06-01'")
    alone = dict(planning.demand_forecast(earlier, JULY).select("product_id", "backtest_units").collect())
    assert all(b == alone.get(p, 0.0) for p, b in zip(found.product_id, found.backtest_units))


def test_history_places_a_late_version(spark):
    def version(day):
        return 1, f"name {day}", None if day is None else dt.datetime(2026, 1, day)

    schema = "customer_id long, name string, updated_at timestamp"
    path = f"{fresh_path(spark, 'history')}/customers"
    merge.merge_history(spark, spark.createDataFrame([version(9), version(None)], schema), path)
    found = merge.merge_history(spark, spark.createDataFrame([version(5), version(9)], schema), path)
    assert {(r.name, r.valid_to and r.valid_to.day, r.is_current) for r in found.collect()} == {
        ("name None", 5, False),
        ("name 5", 9, False),
        ("name 9", None, True),
    }


def test_sales_count_for_the_thirty_days_before(spark):
    sold = spark.createDataFrame([sale(1, 0, "a", 1), sale(2, 1, "a", 10), sale(3, 30, "a", 100), sale(4, 31, "a", 1000)], SALES)
    yesterday = JULY - dt.timedelta(days=1)
    assert rows(history.sold_before(sold, [JULY, yesterday])) == {(JULY, "a", 110), (yesterday, "a", 1100)}
    assert rows(history.sold_before(sold, [])) == set()


def test_backfill_leaves_other_days_alone(spark, tiny):
    target = fresh_path(spark, "backfill")
    days = [dt.date(2026, 6, 20), dt.date(2026, 6, 21)]
    other = spark.createDataFrame([(1,)], "kept int")
    kept = writers.write_daily_snapshot(other, target, dt.date(2026, 6, 19))
    both = dict(jobs.snapshot_backfill(spark, tiny, target, days).groupBy("stock_date").count().collect())
    assert set(both) == set(days)
    again = jobs.snapshot_backfill(spark, tiny, target, days[:1])
    assert dict(again.groupBy("stock_date").count().collect()) == {days[0]: both[days[0]]}
    second = spark.read.parquet(writers.snapshot_path(target, days[1]))
    assert second.count() == both[days[1]]
    assert rows(spark.read.parquet(kept)) == {(1,)}
