"""Jobs whose results are approximate, random or failures, checked against exact brute force."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockpile import jobs
from stockpile.functions.privacy import decrypt_column, encrypt_column
from stockpile.operators.layout import size_aware_repartition, text_volume
from stockpile.operators.schema import conform_schema, union_evolved
from tests.conftest import duck

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def test_approx_distinct_products_within_ten_percent(spark, sf001):
    got = {r.transaction_date: r.distinct_products for r in jobs.approx_distinct_products_sold(spark, sf001).collect()}
    exact = dict(
        duck(sf001)
        .sql(
            "SELECT transaction_date, count(DISTINCT product_id) FROM sales_history "
            "WHERE transaction_date IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.1 * exact[d] for d in exact)


def test_turnover_percentiles_rank_error_within_one_percent(spark, sf001):
    got = {r.percentile: r.turnover_ratio for r in jobs.approx_turnover_percentiles(spark, sf001).collect()}
    values = sorted(
        v
        for (v,) in duck(sf001)
        .sql(
            "SELECT CAST(s.total AS DOUBLE) / NULLIF(i.quantity, 0) FROM inventory i JOIN "
            "(SELECT product_id, sum(quantity) total FROM sales_history "
            "WHERE transaction_date >= DATE '2026-06-01' GROUP BY 1) s ON i.product_id = s.product_id"
        )
        .fetchall()
        if v is not None
    )
    n = len(values)
    assert set(got) == {0.5, 0.9, 0.99}
    for p, value in got.items():
        exact_rank = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n, (p, value)


def test_encrypt_job_output_lengths(spark, sf001):
    enc = jobs.encrypt_column_job(spark, sf001)
    assert dict(enc.dtypes)["email"] == "binary"
    raw = spark.read.parquet(f"{sf001}/customer_data.parquet")
    expected = raw.select(F.sum(F.octet_length("email") + 28)).first()[0]
    assert enc.select(F.sum(F.length("email"))).first()[0] == expected


def test_size_aware_repartition_part_count_and_key_colocation(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/sales_history.parquet")
    assert jobs.size_aware_repartition(spark, sf001).rdd.getNumPartitions() == 1
    volume = text_volume(sales)
    parted = size_aware_repartition(sales, ["product_id"], target_bytes=volume // 5)
    assert parted.rdd.getNumPartitions() == 5
    per_key = (
        parted.withColumn("part", F.spark_partition_id())
        .groupBy("product_id")
        .agg(F.count_distinct("part").alias("parts"))
    )
    assert per_key.where("parts > 1").count() == 0
    assert parted.count() == sales.count()


def test_cache_tables_registers_cached_views(spark, tiny):
    counts = {r.view_name: r.row_count for r in jobs.cache_tables(spark, tiny).collect()}
    assert set(counts) == {"products", "customers", "inventory_snapshot"}
    assert all(spark.catalog.isCached(v) for v in counts)
    assert counts["inventory_snapshot"] == spark.read.parquet(f"{tiny}/inventory.parquet").count()
    for view in counts:
        spark.catalog.uncacheTable(view)


def test_customer_upsert_rerun_and_newer_version(spark, tiny):
    from stockpile.sinks.merge import merge_customers
    from stockpile.storage import fresh_path

    changes = spark.read.parquet(f"{tiny}/customer_data.parquet")
    master = f"{fresh_path(spark, 'master')}/customers"
    first = sorted(map(tuple, merge_customers(spark, changes, master).collect()), key=str)
    again = sorted(map(tuple, merge_customers(spark, changes, master).collect()), key=str)
    assert first == again
    current = next(r for r in merge_customers(spark, changes, master).collect() if r.updated_at is not None)
    renamed = current.asDict() | {"name": "Renamed", "updated_at": current.updated_at + dt.timedelta(days=1)}
    newer = spark.createDataFrame([tuple(renamed[c] for c in changes.columns)], changes.schema)
    after = merge_customers(spark, newer, master)
    assert after.where(F.col("customer_id") == current.customer_id).first().name == "Renamed"
    assert after.count() == len(first)
    assert after.groupBy("customer_id").count().where("count > 1").count() == 0


texts = st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=6)


@SLOW
@given(texts)
def test_decrypt_undoes_encrypt(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    key = b"k" * 32  # made up for the test
    back = decrypt_column(encrypt_column(df, "v", key), "v", key).orderBy("i").collect()
    assert [None if r.v is None else bytes(r.v).decode("utf-8") for r in back] == values


@SLOW
@given(st.lists(st.tuples(st.integers(-5, 5), st.one_of(st.none(), st.integers(-99, 99))), max_size=8))
def test_conform_is_idempotent_and_union_keeps_rows(spark, rows):
    left = spark.createDataFrame(rows, "a int, b int")
    right = spark.createDataFrame([(str(a), b) for a, b in rows], "a string, c int")
    merged = union_evolved(left, right)
    assert merged.count() == 2 * len(rows)
    once = conform_schema(left, merged.schema)
    assert sorted(conform_schema(once, merged.schema).collect(), key=str) == sorted(once.collect(), key=str)


def test_micro_batch_sink_single_batch_equals_batch_adjustment(spark, tiny):
    streamed = sorted(map(tuple, jobs.micro_batch_sink(spark, tiny).collect()), key=str)
    batch = sorted(map(tuple, jobs.adjust_inventory(spark, tiny).collect()), key=str)
    assert streamed == batch


def test_quarantine_and_clean_sales_split_the_messages(spark, sf001):
    from stockpile.operators.events import complete_sales, malformed_messages

    events = spark.read.parquet(f"{sf001}/sales_events.parquet")
    good, bad = complete_sales(events), malformed_messages(events)
    assert good.count() + bad.count() == events.count()
    assert good.where(" OR ".join(f"{c} IS NULL" for c in good.columns)).count() == 0
