"""Every job with expected-result SQL returns exactly the rows its statement states."""

from __future__ import annotations

import pytest

from stockpile import jobs
from tests.conftest import duck
from tests.rows import assert_same_rows

CASES = {
    "daily_run": (jobs.daily_run, jobs.DAILY_RUN_SQL),
    "product_master_publish": (jobs.product_master_publish, jobs.PRODUCT_MASTER_PUBLISH_SQL),
    "customer_master_publish": (jobs.customer_master_publish, jobs.CUSTOMER_MASTER_PUBLISH_SQL),
    "customer_master_masked": (jobs.customer_master_masked, jobs.CUSTOMER_MASTER_MASKED_SQL),
    "customer_master_upsert": (jobs.customer_master_upsert, jobs.CUSTOMER_MASTER_UPSERT_SQL),
    "main_entry_run": (jobs.main_entry_run, jobs.MAIN_ENTRY_RUN_SQL),
    "realtime_stock": (jobs.realtime_stock, jobs.REALTIME_STOCK_SQL),
    "stream_sales_totals": (jobs.stream_sales_totals, jobs.STREAM_SALES_TOTALS_SQL),
    "sales_stream_source": (jobs.sales_stream_source, jobs.SALES_STREAM_SOURCE_SQL),
    "sales_stream_dedup": (jobs.sales_stream_dedup, jobs.SALES_STREAM_DEDUP_SQL),
    "sales_stream_hourly_totals": (jobs.sales_stream_hourly_totals, jobs.SALES_STREAM_HOURLY_TOTALS_SQL),
    "decode_sales_json": (jobs.decode_sales_json, jobs.DECODE_SALES_JSON_SQL),
    "malformed_sales_events": (jobs.malformed_sales_events, jobs.MALFORMED_SALES_EVENTS_SQL),
    "late_sales_events": (jobs.late_sales_events, jobs.LATE_SALES_EVENTS_SQL),
    "adjust_inventory": (jobs.adjust_inventory, jobs.ADJUST_INVENTORY_SQL),
    "oversold_products": (jobs.oversold_products, jobs.OVERSOLD_PRODUCTS_SQL),
    "inventory_scan": (jobs.inventory_scan, jobs.INVENTORY_SCAN_SQL),
    "recent_transactions": (jobs.recent_transactions, jobs.RECENT_TRANSACTIONS_SQL),
    "parquet_catalog_scan": (jobs.parquet_catalog_scan, jobs.PARQUET_CATALOG_SCAN_SQL),
    "active_customers": (jobs.active_customers, jobs.ACTIVE_CUSTOMERS_SQL),
    "sales_history_window": (jobs.sales_history_window, jobs.SALES_HISTORY_WINDOW_SQL),
    "inventory_with_products": (jobs.inventory_with_products, jobs.INVENTORY_WITH_PRODUCTS_SQL),
    "inventory_turnover": (jobs.inventory_turnover, jobs.INVENTORY_TURNOVER_SQL),
    "sales_by_product": (jobs.sales_by_product, jobs.SALES_BY_PRODUCT_SQL),
    "daily_sales_by_product": (jobs.daily_sales_by_product, jobs.DAILY_SALES_BY_PRODUCT_SQL),
    "stock_by_product": (jobs.stock_by_product, jobs.STOCK_BY_PRODUCT_SQL),
    "orphan_inventory": (jobs.orphan_inventory, jobs.ORPHAN_INVENTORY_SQL),
    "catalog_duplicate_ids": (jobs.catalog_duplicate_ids, jobs.CATALOG_DUPLICATE_IDS_SQL),
    "distinct_product_ids": (jobs.distinct_product_ids, jobs.DISTINCT_PRODUCT_IDS_SQL),
    "normalized_capacity": (jobs.normalized_capacity, jobs.NORMALIZED_CAPACITY_SQL),
    "warehouse_fill_rate": (jobs.warehouse_fill_rate, jobs.WAREHOUSE_FILL_RATE_SQL),
    "broadcast_inner_join": (jobs.broadcast_inner_join, jobs.BROADCAST_INNER_JOIN_SQL),
    "price_lookup": (jobs.price_lookup, jobs.PRICE_LOOKUP_SQL),
    "products_with_pricing": (jobs.products_with_pricing, jobs.PRODUCTS_WITH_PRICING_SQL),
    "unpriced_products": (jobs.unpriced_products, jobs.UNPRICED_PRODUCTS_SQL),
    "null_profile": (jobs.null_profile, jobs.NULL_PROFILE_SQL),
    "source_null_report": (jobs.source_null_report, jobs.SOURCE_NULL_REPORT_SQL),
    "required_columns_gate": (jobs.required_columns_gate, jobs.REQUIRED_COLUMNS_GATE_SQL),
    "conform_schema": (jobs.conform_schema_job, jobs.CONFORM_SCHEMA_SQL),
    "union_evolved_schemas": (jobs.union_evolved_schemas, jobs.UNION_EVOLVED_SCHEMAS_SQL),
    "execution_metrics_summary": (jobs.execution_metrics_summary, jobs.EXECUTION_METRICS_SUMMARY_SQL),
    "execution_metrics_daily": (jobs.execution_metrics_daily, jobs.EXECUTION_METRICS_DAILY_SQL),
    "recent_errors": (jobs.recent_errors, jobs.RECENT_ERRORS_SQL),
    "alertable_errors": (jobs.alertable_errors, jobs.ALERTABLE_ERRORS_SQL),
    "error_counts_by_type": (jobs.error_counts_by_type, jobs.ERROR_COUNTS_BY_TYPE_SQL),
    "run_log_append": (jobs.run_log_append, jobs.RUN_LOG_APPEND_SQL),
    "decrypt_column": (jobs.decrypt_column_job, jobs.DECRYPT_COLUMN_SQL),
    "mask_pii": (jobs.mask_pii_job, jobs.MASK_PII_SQL),
    "parquet_sink": (jobs.parquet_sink, jobs.PARQUET_SINK_SQL),
    "daily_snapshot": (jobs.daily_snapshot, jobs.DAILY_SNAPSHOT_SQL),
    "bucketed_table": (jobs.bucketed_table, jobs.BUCKETED_TABLE_SQL),
    "zorder_table": (jobs.zorder_table, jobs.ZORDER_TABLE_SQL),
    "size_aware_repartition": (jobs.size_aware_repartition, jobs.SIZE_AWARE_REPARTITION_SQL),
    "cache_tables": (jobs.cache_tables, jobs.CACHE_TABLES_SQL),
    "date_parts": (jobs.date_parts, jobs.DATE_PARTS_SQL),
    "sales_history_partitioned_write": (
        jobs.sales_history_partitioned_write,
        jobs.SALES_HISTORY_PARTITIONED_WRITE_SQL,
    ),
    "sql_with_limit": (jobs.sql_with_limit, jobs.SQL_WITH_LIMIT_SQL),
    "reorder_alerts": (jobs.reorder_alerts, jobs.REORDER_ALERTS_SQL),
    "dead_stock": (jobs.dead_stock, jobs.DEAD_STOCK_SQL),
    "payment_method_totals": (jobs.payment_method_totals, jobs.PAYMENT_METHOD_TOTALS_SQL),
    "monthly_channel_sales": (jobs.monthly_channel_sales, jobs.MONTHLY_CHANNEL_SALES_SQL),
    "customer_spend": (jobs.customer_spend, jobs.CUSTOMER_SPEND_SQL),
    "category_turnover": (jobs.category_turnover, jobs.CATEGORY_TURNOVER_SQL),
    "customer_repeat_rate": (jobs.customer_repeat_rate, jobs.CUSTOMER_REPEAT_RATE_SQL),
    "abc_classes": (jobs.abc_classes, jobs.ABC_CLASSES_SQL),
    "inventory_valuation": (jobs.inventory_valuation, jobs.INVENTORY_VALUATION_SQL),
    "warehouse_sales_velocity": (jobs.warehouse_sales_velocity, jobs.WAREHOUSE_SALES_VELOCITY_SQL),
    "stream_history_reconciliation": (jobs.stream_history_reconciliation, jobs.STREAM_HISTORY_RECONCILIATION_SQL),
    "customer_history": (jobs.customer_history, jobs.CUSTOMER_HISTORY_SQL),
    "snapshot_changes": (jobs.snapshot_changes, jobs.SNAPSHOT_CHANGES_SQL),
    "snapshot_backfill": (jobs.snapshot_backfill, jobs.SNAPSHOT_BACKFILL_SQL),
    "warehouse_stock_live": (jobs.warehouse_stock_live, jobs.WAREHOUSE_STOCK_LIVE_SQL),
    "purchase_spells": (jobs.purchase_spells, jobs.PURCHASE_SPELLS_SQL),
    "customer_erasure": (jobs.customer_erasure, jobs.CUSTOMER_ERASURE_SQL),
    "stock_movement_audit": (jobs.stock_movement_audit, jobs.STOCK_MOVEMENT_AUDIT_SQL),
    "stock_transfers": (jobs.stock_transfers, jobs.STOCK_TRANSFERS_SQL),
    "sales_with_customer_of_day": (jobs.sales_with_customer_of_day, jobs.SALES_WITH_CUSTOMER_OF_DAY_SQL),
    "unknown_code_matches": (jobs.unknown_code_matches, jobs.UNKNOWN_CODE_MATCHES_SQL),
    "products_bought_together": (jobs.products_bought_together, jobs.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "category_sales_subtotals": (jobs.category_sales_subtotals, jobs.CATEGORY_SALES_SUBTOTALS_SQL),
    "unusual_sales_days": (jobs.unusual_sales_days, jobs.UNUSUAL_SALES_DAYS_SQL),
}

ORDERED = {"execution_metrics_summary"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, sf001, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    assert_same_rows(df, duck(sf001), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql_on_odd_rows(spark, odd, name):
    """The same comparison on the small tables with NULLs, repeated rows and repeated keys."""
    job, sql = CASES[name]
    df = job(spark, odd)
    assert_same_rows(df, duck(odd), sql)
