"""Edge cases of the operators on small tables built here."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpile.functions.privacy import decrypt_column, encrypt_column, mask_pii
from stockpile.functions.sales_json import decode_sales
from stockpile.operators.catalog import distinct_product_ids, duplicate_ids
from stockpile.operators.inventory import (
    adjust_inventory,
    inventory_turnover,
    inventory_with_products,
    normalized_capacity,
    orphan_inventory,
    stock_by_product,
    warehouse_fill_rate,
)
from stockpile.operators.layout import date_parts
from stockpile.operators.pricing import price_lookup, products_with_pricing, request_prices
from stockpile.operators.runlog import alertable_errors, execution_summary, recent_errors
from stockpile.operators.sales import sales_by_product, sales_since, transactions_since
from stockpile.operators.schema import SchemaConflictError, conform_schema, merged_schema, union_evolved, widen
from stockpile.plans.adhoc import NotAQueryError, query_result, run_sql
from stockpile.sinks.writers import append_log, snapshot_path, write_daily_snapshot
from stockpile.storage import fresh_path

UTC = dt.timezone.utc
KEY = b"0123456789abcdef"  # made up for the test


def test_recent_transactions_exclude_the_boundary_instant(spark):
    as_of = dt.datetime(2026, 7, 1, tzinfo=UTC)
    rows = [
        (1, as_of - dt.timedelta(days=30)),
        (2, as_of - dt.timedelta(days=30) + dt.timedelta(seconds=1)),
        (3, as_of + dt.timedelta(days=2)),
        (4, None),
    ]
    df = spark.createDataFrame(rows, "transaction_id long, date timestamp")
    kept = {r.transaction_id for r in transactions_since(df, "2026-07-01", 30).collect()}
    assert kept == {2, 3}


def test_sales_window_keeps_boundary_day_and_later_dates(spark):
    rows = [
        (1, dt.date(2025, 7, 1)),
        (2, dt.date(2025, 6, 30)),
        (3, dt.date(2026, 7, 5)),
        (4, None),
    ]
    df = spark.createDataFrame(rows, "sale_id long, transaction_date date")
    kept = {r.sale_id for r in sales_since(df, "2026-07-01", 365).collect()}
    assert kept == {1, 3}


def test_daily_snapshot_rerun_replaces_only_its_day(spark):
    root = fresh_path(spark, "snapshots")
    day1 = spark.createDataFrame([("a", 1)], "product_id string, quantity int")
    day2 = spark.createDataFrame([("b", 2)], "product_id string, quantity int")
    day2_again = spark.createDataFrame([("c", 3)], "product_id string, quantity int")
    write_daily_snapshot(day1, root, "2026-06-30")
    write_daily_snapshot(day2, root, "2026-07-01")
    write_daily_snapshot(day2_again, root, "2026-07-01")
    assert spark.read.parquet(snapshot_path(root, "2026-06-30")).collect()[0].product_id == "a"
    assert [r.product_id for r in spark.read.parquet(snapshot_path(root, "2026-07-01")).collect()] == ["c"]
    assert snapshot_path(root, "2026-07-01").endswith("daily_snapshots/2026-07-01/inventory.parquet")


def test_log_append_twice_keeps_both(spark):
    db = f"logs_{fresh_path(spark, 'x').rsplit('-', 1)[1]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh_path(spark, 'logs')}'")
    schema = "error_message string, error_type string, timestamp string, context string"
    # a made-up failure record
    row = spark.createDataFrame([("boom", "ValueError", "2026-07-01T10:00:00", "None")], schema)
    from stockpile.operators.runlog import ERROR_LOG_SCHEMA

    append_log(row, f"{db}.pipeline_error_log", ERROR_LOG_SCHEMA)
    append_log(row, f"{db}.pipeline_error_log", ERROR_LOG_SCHEMA)
    assert spark.table(f"{db}.pipeline_error_log").count() == 2


def test_date_parts_leap_day_and_null(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),), (None,)], "d date")
    got = [(r.year, r.month, r.day) for r in date_parts(df, "d").orderBy(F.col("d").asc_nulls_last()).collect()]
    assert got == [(2000, 2, 29), (None, None, None)]
    assert dict(date_parts(df, "d").dtypes)["year"] == "int"


def test_conform_schema_adds_drops_casts_in_order(spark):
    df = spark.createDataFrame([("1", "x")], "ID string, extra string")
    expected = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    out = conform_schema(df, expected)
    assert out.columns == ["id", "note"]
    assert out.collect()[0] == (1, None)
    assert conform_schema(out, expected).collect() == out.collect()


def test_conform_schema_strictness(spark):
    df = spark.createDataFrame([("x",), ("7",)], "v string")
    target = T.StructType([T.StructField("v", T.IntegerType())])
    with pytest.raises(Exception, match="cannot cast column v"):
        conform_schema(df, target).collect()
    lenient = sorted(conform_schema(df, target, strict=False).collect(), key=lambda r: r.v is None)
    assert [r.v for r in lenient] == [7, None]


def test_inventory_with_products_missing_null_and_repeated_keys(spark):
    inv = spark.createDataFrame(
        [("p1", 5), ("p2", 1), (None, 3)], "product_id string, quantity int"
    )
    cat = spark.createDataFrame(
        [("p1", "p1", "A"), ("p1", "p1", "A2"), ("p3", None, "C")],
        "id string, product_id string, name string",
    )
    out = inventory_with_products(inv, cat)
    assert out.columns == ["product_id", "quantity", "catalog_product_id", "name"]
    rows = sorted(out.collect(), key=lambda r: (str(r.product_id), str(r.name)))
    assert [(r.product_id, r.name) for r in rows] == [(None, None), ("p1", "A"), ("p1", "A2"), ("p2", None)]
    orphans = {r.product_id for r in orphan_inventory(inv, cat).collect()}
    assert orphans == {"p2", None}


def test_turnover_ratio_rules(spark):
    inv = spark.createDataFrame(
        [("a", 10), ("b", 10), ("c", 0), ("d", None)], "product_id string, quantity int"
    )
    sales = spark.createDataFrame(
        [("a", 2), ("a", 3), ("c", 4), ("d", 4), ("d", None)], "product_id string, quantity int"
    )
    got = {r.product_id: (r.total_sales, r.turnover_ratio) for r in inventory_turnover(inv, sales).collect()}
    assert got == {"a": (5, 0.5), "b": (None, None), "c": (4, None), "d": (4, None)}


def test_sales_by_product_null_group_and_all_null_quantity(spark):
    sales = spark.createDataFrame(
        [("a", 2), ("a", -1), (None, 4), ("b", None), ("a ", 1)], "product_id string, quantity int"
    )
    got = {r.product_id: r.total_sales for r in sales_by_product(sales).collect()}
    assert got == {"a": 1, None: 4, "b": None, "a ": 1}


def test_price_client_path_decimal_and_missing(spark):
    catalog = spark.createDataFrame(
        [("1", "a"), ("2", "b"), ("3", None), ("4", "a")], "id string, product_id string"
    )
    calls = []

    def client(ids):
        # made-up pricing service: knows only "a"
        calls.append(sorted(ids))
        return {"a": 19.99}

    priced = products_with_pricing(catalog, client, batch_size=1)
    got = {r.id: r.current_price for r in priced.collect()}
    assert got == {"1": Decimal("19.99"), "2": None, "3": None, "4": Decimal("19.99")}
    assert dict(priced.dtypes)["current_price"] == "decimal(10,2)"
    ids = request_prices(catalog, lambda ids: {i: "1.5" for i in ids}, batch_size=1).collect()
    assert sorted(r.product_id for r in ids) == ["a", "b"]


def test_price_feed_path_keeps_every_catalog_row(spark):
    catalog = spark.createDataFrame(
        [("1", "a"), ("1", "a"), ("3", None)], "id string, product_id string"
    )
    feed = spark.createDataFrame([("a", Decimal("2.50")), ("z", None)], "product_id string, current_price decimal(10,2)")
    assert products_with_pricing(catalog, feed).count() == 3
    assert [r.product_id for r in price_lookup(catalog, feed).collect()] == ["a"]
    assert {r.product_id for r in distinct_product_ids(catalog).collect()} == {"a", None}
    assert [(r.id, r.copies) for r in duplicate_ids(catalog).collect()] == [("1", 2)]


def test_normalized_capacity(spark):
    df = spark.createDataFrame([(50,), (100,), (None,)], "capacity long")
    got = sorted((r.capacity, r.normalized_capacity) for r in normalized_capacity(df).collect() if r.capacity)
    assert got == [(50, 0.5), (100, 1.0)]
    zeros = spark.createDataFrame([(0,), (0,)], "capacity long")
    assert [r.normalized_capacity for r in normalized_capacity(zeros).collect()] == [None, None]


def test_sql_limit_and_command_rejection(spark):
    spark.createDataFrame([(i,) for i in range(5)], "v int").createOrReplaceTempView("five")
    assert run_sql(spark, "SELECT * FROM five", 0).count() == 5
    assert run_sql(spark, "SELECT * FROM five", -1).count() == 5
    assert query_result(spark, "SELECT * FROM five", 0).count() == 5
    result = query_result(spark, "SELECT * FROM five ORDER BY v", 2)
    assert result["columns"] == ["v"] and result["count"] == 2
    with pytest.raises(NotAQueryError):
        run_sql(spark, "DROP VIEW five")
    assert spark.table("five").count() == 5


def test_recent_errors_limits(spark):
    schema = "error_message string, error_type string, timestamp string, context string"
    rows = [
        ("a", "ValueError", "2026-07-01T10:00:00", "x"),
        ("b", "KeyError", "2026-07-01T10:00:00.5", "x"),
        ("c", "RuntimeError", "2026-06-30T10:00:00", "x"),
    ]
    df = spark.createDataFrame(rows, schema)
    assert [r.error_message for r in recent_errors(df, 2).collect()] == ["b", "a"]
    assert recent_errors(df, 0).count() == 0
    with pytest.raises(ValueError):
        recent_errors(df, -1)
    assert {r.error_message for r in alertable_errors(df).collect()} == {"a", "c"}


def test_execution_summary_nan_first(spark):
    df = spark.createDataFrame(
        [("f", 1.0), ("g", float("nan")), ("h", 5.0), ("h", -1.0)], "function string, duration double"
    )
    got = [r.function for r in execution_summary(df).collect()]
    assert got == ["g", "h", "f"]


def test_union_type_widening(spark):
    assert widen(T.IntegerType(), T.LongType()) == T.LongType()
    assert widen(T.IntegerType(), T.StringType()) == T.StringType()
    assert widen(T.DecimalType(10, 2), T.DecimalType(12, 4)) == T.DecimalType(12, 4)
    assert widen(T.NullType(), T.DateType()) == T.DateType()
    assert widen(T.DateType(), T.TimestampType()) == T.TimestampType()
    with pytest.raises(SchemaConflictError, match="when"):
        merged_schema(
            T.StructType([T.StructField("when", T.DateType())]),
            T.StructType([T.StructField("when", T.IntegerType())]),
        )


def test_union_keeps_every_row(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([("7", 2.5)], "k string, w double")
    out = union_evolved(a, b)
    assert out.columns == ["k", "v", "w"]
    assert dict(out.dtypes)["k"] == "string"
    assert sorted(out.collect(), key=str) == sorted([("1", "x", None), ("1", "x", None), ("7", None, 2.5)], key=str)


def test_encrypt_round_trip_length_and_wrong_key(spark):
    # made-up address on a reserved example domain
    df = spark.createDataFrame([("a@example.com",), ("",), (None,)], "email string")
    enc = encrypt_column(df, "email", KEY)
    lengths = sorted((r[0] for r in enc.select(F.length("email")).collect()), key=lambda v: -1 if v is None else v)
    assert lengths == [None, 28, 13 + 28]
    dec = decrypt_column(enc, "email", KEY)
    got = {None if r.email is None else bytes(r.email) for r in dec.collect()}
    assert got == {None, b"", b"a@example.com"}
    with pytest.raises(PySparkException):
        decrypt_column(enc, "email", b"fedcba9876543210").collect()
    with pytest.raises(ValueError, match="16, 24 or 32"):
        encrypt_column(df, "email", b"short")
    with pytest.raises(ValueError, match="not found"):
        encrypt_column(df, "missing", KEY)
    assert encrypt_column(df, "missing", KEY, ignore_missing=True) is df


def test_key_hidden_from_plans(spark, capsys):
    df = spark.createDataFrame([("a@example.com",)], "email string")
    encrypt_column(df, "email", KEY).explain(True)
    plan = capsys.readouterr().out
    encrypted = encrypt_column(df, "email", KEY)
    encrypted.collect()
    plan += encrypted._jdf.queryExecution().executedPlan().toString()
    plan += encrypted._jdf.queryExecution().toString()
    assert KEY.hex() not in plan.lower() and KEY.decode("latin-1") not in plan


def test_mask_rules(spark):
    # made-up names
    df = spark.createDataFrame(
        [("abcd",), ("Zoë Müller",), ("abc",), ("",), (None,), ("  ab  ",)], "name string"
    )
    got = [r.name for r in mask_pii(df, ["name"]).collect()]
    assert got == ["ab*****d", "Zo*****r", "****", "****", "****", "  ***** "]
    with pytest.raises(ValueError):
        mask_pii(df, ["phone"])


def test_decode_sales_messages(spark):
    # made-up broker messages, including broken ones
    values = [
        b'{"transaction_id": "t1", "product_id": "p1", "quantity": 2, "timestamp": "2026-06-24T00:00:30Z"}',
        b"{oops",
        b'{"transaction_id": "t2", "product_id": "p2", "timestamp": "2026-06-24T05:30:00+05:30"}',
        b'{"transaction_id": "t3", "product_id": " p3", "quantity": "2", "timestamp": null, "store_id": 5}',
        b"",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = decode_sales(df).collect()
    assert got[0] == ("t1", "p1", 2, dt.datetime(2026, 6, 24, 0, 0, 30))
    assert got[1] == (None, None, None, None)
    assert got[2] == ("t2", "p2", None, dt.datetime(2026, 6, 24, 0, 0, 0))
    assert got[3] == ("t3", " p3", None, None)
    assert got[4] == (None, None, None, None) and got[5] == (None, None, None, None)


def test_adjust_inventory_rules(spark):
    inv = spark.createDataFrame(
        [("p", "w1", 5), ("p", "w2", 1), ("q", "w1", None), (None, "w1", 3)],
        "product_id string, warehouse_id string, quantity int",
    )
    sold = sales_by_product(
        spark.createDataFrame([("p", 2), ("p", 4), ("q", 1), ("zz", 9), (None, 7)], "product_id string, quantity int")
    )
    out = adjust_inventory(inv, sold)
    assert out.count() == 4
    got = {(r.product_id, r.warehouse_id): r.quantity for r in out.collect()}
    assert got == {("p", "w1"): -1, ("p", "w2"): -5, ("q", "w1"): None, (None, "w1"): 3}
    assert dict(out.dtypes)["quantity"] == "bigint"


def test_stock_by_product_counts_copies_once(spark):
    inv = spark.createDataFrame(
        [("p", 1, 5), ("p", 1, 5), ("p", 2, -1), ("p", None, None), (None, 1, 9)],
        "product_id string, warehouse_id long, quantity int",
    )
    got = [(r.product_id, r.total_quantity, r.warehouses) for r in stock_by_product(inv).collect()]
    assert got == [("p", 4, 2)]


def test_warehouse_fill_rate(spark):
    layout = spark.createDataFrame([(1, 100), (1, 100), (2, 0), (3, None)], "warehouse_id long, capacity long")
    inv = spark.createDataFrame(
        [(1, 30), (1, 20), (2, 5), (None, 9), (9, 1)], "warehouse_id long, quantity int"
    )
    got = {r.warehouse_id: (r.capacity, r.stock_units, r.fill_ratio) for r in warehouse_fill_rate(inv, layout).collect()}
    assert got == {1: (100, 50, 0.5), 2: (0, 5, None), 3: (None, None, None)}


def test_live_sources_are_snapshotted_before_the_gate(spark, tiny):
    from stockpile.sources.readers import Source, scan_inventory

    source = Source("parquet", {}, f"{tiny}/inventory.parquet")
    snap = scan_inventory(spark, source, snapshot=True)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        snap.explain()
    assert "ExistingRDD" in out.getvalue() and "parquet" not in out.getvalue().lower()
    assert snap.count() == spark.read.parquet(source.path).count()


def test_jdbc_source_options():
    from stockpile.sources.readers import jdbc_table

    plain = jdbc_table("jdbc:db://host/x", "inventory", user="u")
    assert plain.format == "jdbc" and plain.options["dbtable"] == "inventory" and "partitionColumn" not in plain.options
    split = jdbc_table("jdbc:db://host/x", "inventory", partition_column="id", lower_bound=1, upper_bound=9, num_partitions=4)
    assert (split.options["partitionColumn"], split.options["numPartitions"]) == ("id", "4")
    with pytest.raises(ValueError):
        jdbc_table("jdbc:db://host/x", "inventory", partition_column="id")


def test_master_records_its_bucket_count(spark, tiny):
    from stockpile.sinks.merge import merge_customers

    changes = spark.read.parquet(f"{tiny}/customer_data.parquet")
    master = f"{fresh_path(spark, 'master')}/customers"
    merge_customers(spark, changes, master, buckets=4)
    assert merge_customers(spark, changes, master).count() == changes.select("customer_id").distinct().count()
    with pytest.raises(ValueError, match="4 buckets"):
        merge_customers(spark, changes, master, buckets=8)


def test_cluster_conf_sizes_partitions():
    from stockpile.tuning import cluster_conf

    big = cluster_conf(100 * 1024**4, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 4 * 100 * 1024
    small = cluster_conf(10 * 1024**2, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_parquet_sink_save_modes(spark):
    from stockpile.sinks.writers import write_parquet

    path = fresh_path(spark, "sink")
    first = spark.createDataFrame([("a", ["x"], (1.0, 2.0, 3.0))], "id string, tags array<string>, d struct<w:double,l:double,h:double>")
    second = spark.createDataFrame([("b", None, None)], first.schema)
    write_parquet(first, path)
    write_parquet(second, path, "overwrite")
    assert [r.id for r in spark.read.parquet(path).collect()] == ["b"]
    write_parquet(first, path, "append")
    back = sorted(spark.read.parquet(path).collect(), key=lambda r: r.id)
    assert back[0] == ("a", ["x"], (1.0, 2.0, 3.0)) and back[1].id == "b"


def test_command_line_runs_a_job(spark, tiny):
    from stockpile.__main__ import job_names, main

    assert "daily_run" in job_names() and "sales_by_product" in job_names()
    out = fresh_path(spark, "cli")
    assert main(["sales_by_product", tiny, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{tiny}/sales_history.parquet").select("product_id").distinct().count()


def test_recorded_topic_file_is_streamed_through_a_one_file_glob(tiny):
    from stockpile.sources.readers import _stream_path

    path = f"{tiny}/sales_events.parquet"
    assert _stream_path(path) == f"{tiny}/sales_events.parque[t]"
    assert _stream_path(tiny) == tiny


def test_customer_figures_leave_out_refunds_and_voided_purchases(spark):
    from stockpile.operators.transactions import customer_repeat_rate, customer_spend

    # made-up transactions
    rows = [
        (1, 10, "20.00", dt.datetime(2026, 5, 2), "completed"),
        (2, 10, "-20.00", dt.datetime(2026, 5, 9), "completed"),
        (3, 10, "99.00", dt.datetime(2026, 5, 1), "voided"),
        (4, 11, "5.00", dt.datetime(2026, 5, 3), "completed"),
        (5, 11, "6.00", dt.datetime(2026, 5, 4), None),
        (6, None, "7.00", dt.datetime(2026, 5, 4), "completed"),
    ]
    frame = spark.createDataFrame(rows, "transaction_id long, customer_id long, a string, date timestamp, status string")
    frame = frame.withColumn("amount", F.col("a").cast("decimal(12,2)"))
    spend = {r.customer_id: r for r in customer_spend(frame).collect()}
    assert (spend[10].transactions, float(spend[10].net_amount), spend[10].refunds) == (2, 0.0, 1)
    assert spend[10].first_purchase == spend[10].last_purchase == dt.datetime(2026, 5, 2)
    rate = customer_repeat_rate(frame).collect()
    assert [(r.customers, r.repeat_customers, r.repeat_rate) for r in rate] == [(2, 1, 0.5)]


def test_sales_figures_count_a_repeated_row_once_and_returns_are_no_sales(spark):
    from stockpile.operators.inventory import category_turnover, dead_stock
    from stockpile.operators.sales import monthly_channel_sales

    # made-up sales, stock and catalog
    day = dt.date(2026, 6, 3)
    rows = [(1, day, "a", 2, "3.00", "web"), (1, day, "a", 2, "3.00", "web"), (2, day, "b", -1, "4.00", "web")]
    sold = spark.createDataFrame(rows, "sale_id long, transaction_date date, product_id string, quantity int, p string, channel string")
    sold = sold.withColumn("unit_price", F.col("p").cast("decimal(10,2)"))
    stock = spark.createDataFrame([("a", 1, 8), ("a", 1, 8), ("b", 1, 5)], "product_id string, warehouse_id long, quantity int")
    catalog = spark.createDataFrame([("a", "X > Y"), ("b", "X > Z")], "id string, category string")
    month = monthly_channel_sales(sold).collect()
    assert [(r.units, float(r.revenue), r.sale_rows) for r in month] == [(1, 2.0, 2)]
    assert [r.product_id for r in dead_stock(stock, sold).collect()] == ["b"]
    assert [(r.stock_units, r.units_sold) for r in category_turnover(stock, catalog, sold).collect()] == [(13, 1)]


def test_numbers_sent_for_text_fields_are_null(spark):
    # made-up messages
    values = ['{"transaction_id": 7, "product_id": 8, "quantity": 1, "timestamp": 1750000000}']
    frame = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    assert tuple(decode_sales(frame).first()) == (None, None, 1, None)


def test_small_merge_reads_and_rewrites_one_bucket(spark, tmp_path):
    from stockpile.sinks.merge import merge_customers

    # made-up customers
    schema = "customer_id long, name string, updated_at timestamp"
    first = [(i, f"n{i}", dt.datetime(2026, 1, 1)) for i in range(500)]
    master = f"{tmp_path}/master"
    merge_customers(spark, spark.createDataFrame(first, schema), master)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "master").glob("bucket=*/*.parquet")}
    change = spark.createDataFrame([(3, "new", dt.datetime(2026, 2, 1))], schema)
    merged = merge_customers(spark, change, master)
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "master").glob("bucket=*/*.parquet")}
    assert len({p.parent for p in before.keys() - after.keys()}) == 1
    assert merged.count() == 500 and merged.where("name = 'new'").count() == 1
