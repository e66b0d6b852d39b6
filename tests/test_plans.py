"""Physical-plan properties: pushed filters, shuffle-free bucketed joins, no whole-table windows."""

from __future__ import annotations

import contextlib
import math
import glob
import io
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockpile import jobs
from stockpile.operators.inventory import normalized_capacity
from stockpile.operators.layout import zorder
from stockpile.operators.sales import active_only, sales_since, transactions_since
from stockpile.sinks.writers import save_bucketed
from stockpile.storage import fresh_path


def formatted(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


plan = formatted


def test_date_filters_reach_the_scan(spark, tiny):
    spark.catalog.clearCache()
    sales = spark.read.parquet(f"{tiny}/sales_history.parquet")
    text = formatted(sales_since(sales, "2026-07-01", 30))
    assert "GreaterThanOrEqual(transaction_date,2026-06-01)" in text
    trans = spark.read.parquet(f"{tiny}/store_transactions.parquet")
    assert "GreaterThan(date," in formatted(transactions_since(trans, "2026-07-01", 30))
    customers = spark.read.parquet(f"{tiny}/customer_data.parquet")
    assert "EqualTo(is_active,true)" in formatted(active_only(customers))


def test_turnover_reads_only_needed_sales_columns(spark, tiny):
    text = formatted(jobs.inventory_turnover(spark, tiny))
    assert "ReadSchema: struct<product_id:string,quantity:int>" in text


def test_bucketed_tables_join_and_aggregate_without_exchange(spark, tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        db = "bucket_check"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{fresh_path(spark, 'buckets')}'")
        sales = spark.read.parquet(f"{tiny}/sales_history.parquet")
        save_bucketed(sales, f"{db}.left_side", 4, ["product_id"])
        save_bucketed(sales.select("product_id", "quantity"), f"{db}.right_side", 4, ["product_id"])
        left, right = spark.table(f"{db}.left_side"), spark.table(f"{db}.right_side")
        joined = left.join(right, "product_id")
        assert "Exchange" not in plan(joined)
        assert "Exchange" not in plan(left.groupBy("product_id").agg(F.sum("quantity")))
        with pytest.raises(Exception):
            save_bucketed(sales, f"{db}.left_side", 4, ["product_id"])
        assert spark.table(f"{db}.left_side").count() == sales.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_normalized_capacity_has_no_window(spark, tiny):
    layout = spark.read.parquet(f"{tiny}/warehouse_layout.parquet")
    assert "Window" not in formatted(normalized_capacity(layout))


def _file_ranges(path: str, column: str) -> list[tuple]:
    ranges = []
    local = path.removeprefix("file:")
    for name in sorted(glob.glob(os.path.join(local, "*.parquet"))):
        meta = pq.ParquetFile(name).metadata
        idx = meta.schema.to_arrow_schema().get_field_index(column)
        lows = [meta.row_group(g).column(idx).statistics.min for g in range(meta.num_row_groups)]
        highs = [meta.row_group(g).column(idx).statistics.max for g in range(meta.num_row_groups)]
        ranges.append((min(lows), max(highs)))
    return ranges


def _mean_overlap(ranges: list[tuple], probes: list) -> float:
    assert ranges and probes
    return sum(sum(lo <= p <= hi for lo, hi in ranges) for p in probes) / len(probes)


def test_zorder_narrows_file_ranges_on_each_column(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/sales_history.parquet").where(
        F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    # A point filter on one of two Z-ordered columns overlaps about 2 * sqrt(files) files.
    files = 64
    clustered, shuffled = fresh_path(spark, "z"), fresh_path(spark, "plain")
    zorder(sales, ["product_id", "transaction_date"], files).write.parquet(clustered)
    sales.repartition(files).write.parquet(shuffled)
    sample = sales.select("product_id", "transaction_date").sample(0.01, seed=7).collect()
    for column, probes in (
        ("product_id", [r.product_id for r in sample]),
        ("transaction_date", [r.transaction_date for r in sample]),
    ):
        narrow = _mean_overlap(_file_ranges(clustered, column), probes)
        wide = _mean_overlap(_file_ranges(shuffled, column), probes)
        assert narrow <= 2.5 * math.sqrt(files) and narrow < wide / 2, (column, narrow, wide)
    assert spark.read.parquet(clustered).count() == sales.count()


LAZY_JOBS = [
    "inventory_with_products", "inventory_turnover", "sales_by_product", "daily_sales_by_product",
    "approx_distinct_products_sold", "approx_turnover_percentiles", "stock_by_product",
    "orphan_inventory", "catalog_duplicate_ids", "distinct_product_ids", "normalized_capacity",
    "warehouse_fill_rate", "broadcast_inner_join", "price_lookup", "products_with_pricing",
    "unpriced_products", "null_profile", "source_null_report", "union_evolved_schemas",
    "decode_sales_json", "adjust_inventory", "oversold_products", "late_sales_events",
    "execution_metrics_summary", "execution_metrics_daily", "recent_errors", "error_counts_by_type",
    "reorder_alerts", "dead_stock", "payment_method_totals", "monthly_channel_sales", "customer_spend",
    "category_turnover", "customer_repeat_rate",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_pairwise_joins_windows_or_row_udfs(spark, tiny, name):
    text = formatted(getattr(jobs, name)(spark, tiny))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "Window ("):
        assert forbidden not in text, (name, forbidden)


def test_sales_are_combined_before_the_shuffle(spark, tiny):
    text = formatted(jobs.inventory_turnover(spark, tiny))
    partial = text.index("Functions [1]: [partial_sum(quantity")
    exchange = text.index("Exchange", partial)
    final = text.index("Functions [1]: [sum(quantity", exchange)
    assert partial < exchange < final


def test_small_side_is_broadcast_by_its_measured_size(spark, tiny):
    from stockpile.operators.joins import broadcast_inner_join

    inventory = spark.read.parquet(f"{tiny}/inventory.parquet")
    layout = spark.read.parquet(f"{tiny}/warehouse_layout.parquet")
    assert "BroadcastHashJoin" in formatted(broadcast_inner_join(inventory, layout, ["warehouse_id"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in formatted(broadcast_inner_join(inventory, layout, ["warehouse_id"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffle_partitions_follow_the_data():
    from stockpile.tuning import cluster_conf

    settings = cluster_conf(100 * 10**12, total_cores=1000)
    assert int(settings["spark.sql.shuffle.partitions"]) == -(-100 * 10**12 // (256 * 1024**2))


def test_zorder_plan_holds_each_comparison_once(spark, tiny):
    from stockpile.operators.layout import zorder

    sales = spark.read.parquet(f"{tiny}/sales_history.parquet")
    plan = zorder(sales, ["product_id", "quantity"], parts=4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("CASE WHEN") < 100


def test_bucket_files_are_sorted_one_after_another(spark, tiny):
    from stockpile.sinks.writers import save_bucketed

    sales = spark.read.parquet(f"{tiny}/sales_history.parquet")
    spark.sql("CREATE DATABASE IF NOT EXISTS sorted_buckets")
    save_bucketed(sales, "sorted_buckets.sales", 4, ["product_id"])
    written = spark.table("sorted_buckets.sales").select("product_id", F.input_file_name().alias("file"))
    files = {}
    for row in written.collect():
        files.setdefault(row.file, []).append(row.product_id or "")
    buckets = {}
    for name in sorted(files):
        buckets.setdefault(name.rsplit("_", 1)[1], []).extend(files[name])
    assert len(buckets) == 4 and all(ids == sorted(ids) for ids in buckets.values())
    spark.sql("DROP DATABASE sorted_buckets CASCADE")
