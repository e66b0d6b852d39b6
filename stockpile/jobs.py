"""Named jobs over a folder of source tables.

Every job takes a SparkSession and the folder that holds the source
tables as Parquet (``<source_dir>/<table>.parquet``: inventory,
product_catalog, warehouse_layout, customer_data, store_transactions,
sales_history, sales_events, price_list, execution_metrics, error_log,
store_directory, stock_archive)
and returns a DataFrame. Jobs that write (sinks, tables, streams) write
under a fresh folder inside the session's checkpoint directory and return
what they wrote, read back.

Business-date jobs take ``as_of``; when it is not given they use the
session setting ``stockpile.as_of``, then the environment variable
``STOCKPILE_AS_OF``, then today (UTC).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpile.functions.privacy import decrypt_column, encrypt_column, mask_pii
from stockpile.functions.sales_json import decode_sales
from stockpile.operators import catalog as catalog_ops
from stockpile.operators import inventory as inv
from stockpile.operators import (
    baskets,
    codes,
    customers,
    history,
    joins,
    layout,
    planning,
    pricing,
    quality,
    reports,
    runlog,
    sales,
    transactions,
    transfers,
)
from stockpile.operators.schema import conform_schema, union_evolved
from stockpile.operators.events import late_messages, malformed_messages
from stockpile.plans import daily
from stockpile.plans.adhoc import run_sql
from stockpile.sinks import erasure, merge, summaries, writers
from stockpile.sources import readers
from stockpile.storage import fresh_path
from stockpile.streaming import purchase_spells as spell_stream
from stockpile.streaming import sales_stream, stock, warehouse_stock

AS_OF_VARIABLE = "STOCKPILE_AS_OF"

#: How much of recorded topic files a micro-batch takes at most where a backlog is worked off.
BATCH_BYTES = 256 * 1024 * 1024

SOURCE_TABLES = (
    "inventory",
    "product_catalog",
    "warehouse_layout",
    "customer_data",
    "store_transactions",
    "sales_history",
    "sales_events",
    "price_list",
    "execution_metrics",
    "error_log",
)


def _as_of(spark: SparkSession, as_of) -> str:
    chosen = as_of or spark.conf.get("stockpile.as_of", None) or os.environ.get(AS_OF_VARIABLE)
    return str(chosen or dt.datetime.now(dt.timezone.utc).date())


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return readers.parquet_table(source_dir, name).load(spark)


def _database(spark: SparkSession, label: str) -> str:
    """A new catalog database stored under the checkpoint directory."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = fresh_path(spark, label)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def _sources(source_dir: str) -> daily.DailySources:
    return daily.DailySources(
        inventory=readers.parquet_table(source_dir, "inventory"),
        catalog=readers.parquet_table(source_dir, "product_catalog"),
        sales=readers.parquet_table(source_dir, "sales_history"),
        customers=readers.parquet_table(source_dir, "customer_data"),
        prices=readers.parquet_table(source_dir, "price_list"),
    )


def _events_stream(spark: SparkSession, source_dir: str, batch_bytes: int | None = None) -> DataFrame:
    path = f"{source_dir.rstrip('/')}/sales_events.parquet"
    return readers.recorded_topic_stream(spark, path, max_bytes_per_trigger=batch_bytes)


# --- sources ---------------------------------------------------------------


def inventory_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole stock table, gated: at most 10% NULL per column, required columns present."""
    return readers.scan_inventory(spark, readers.parquet_table(source_dir, "inventory"))


def recent_transactions(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Store transactions strictly after as_of minus 30 days."""
    source = readers.parquet_table(source_dir, "store_transactions")
    return readers.recent_transactions(spark, source, _as_of(spark, as_of), 30)


def parquet_catalog_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product catalog files as they are."""
    return readers.product_catalog(spark, f"{source_dir.rstrip('/')}/product_catalog.parquet")


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose is_active flag is TRUE."""
    return readers.active_customers(spark, readers.parquet_table(source_dir, "customer_data"))


def sales_history_window(
    spark: SparkSession, source_dir: str, as_of=None, days: int = 365
) -> DataFrame:
    """Sales of the last ``days`` days up to and beyond as_of."""
    source = readers.parquet_table(source_dir, "sales_history")
    return readers.sales_history(spark, source, _as_of(spark, as_of), days)


# --- stock, catalog and sales ---------------------------------------------


def inventory_with_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows with catalog attributes."""
    return inv.inventory_with_products(
        _table(spark, source_dir, "inventory"), _table(spark, source_dir, "product_catalog")
    )


def inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stock row with its product's total sales and turnover ratio."""
    return inv.inventory_turnover(
        _table(spark, source_dir, "inventory"), _table(spark, source_dir, "sales_history")
    )


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total units sold per product over the whole sales history."""
    return sales.sales_by_product(_table(spark, source_dir, "sales_history"))


def daily_sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and sale rows per product per day."""
    return sales.daily_sales_by_product(_table(spark, source_dir, "sales_history"))


def approx_distinct_products_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct products sold per day."""
    return sales.approx_distinct_products_per_day(_table(spark, source_dir, "sales_history"))


def approx_turnover_percentiles(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Approximate median, p90 and p99 of 30-day turnover across stock rows."""
    recent = sales.sales_since(
        _table(spark, source_dir, "sales_history"), _as_of(spark, as_of), daily.TURNOVER_DAYS
    )
    turnover = inv.inventory_turnover(_table(spark, source_dir, "inventory"), recent)
    return sales.approx_percentiles(turnover, "turnover_ratio")


def stock_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total stock and warehouse count per product, copies counted once."""
    return inv.stock_by_product(_table(spark, source_dir, "inventory"))


def orphan_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows with no catalog entry."""
    return inv.orphan_inventory(
        _table(spark, source_dir, "inventory"), _table(spark, source_dir, "product_catalog")
    )


def catalog_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog ids listed more than once."""
    return catalog_ops.duplicate_ids(_table(spark, source_dir, "product_catalog"))


def distinct_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct catalog product codes: the pricing request list."""
    return catalog_ops.distinct_product_ids(_table(spark, source_dir, "product_catalog"))


def normalized_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse capacity as a share of the largest."""
    return inv.normalized_capacity(_table(spark, source_dir, "warehouse_layout"))


def warehouse_fill_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units in stock per warehouse against its capacity."""
    return inv.warehouse_fill_rate(
        _table(spark, source_dir, "inventory"), _table(spark, source_dir, "warehouse_layout")
    )


def broadcast_inner_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows joined to their warehouse's layout, the layout broadcast after a size check."""
    return joins.broadcast_inner_join(
        _table(spark, source_dir, "inventory"),
        _table(spark, source_dir, "warehouse_layout"),
        ["warehouse_id"],
    )


# --- pricing ----------------------------------------------------------------


def price_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices of the catalog's distinct codes from the price feed."""
    return pricing.price_lookup(
        _table(spark, source_dir, "product_catalog"), _table(spark, source_dir, "price_list")
    )


def products_with_pricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog row with its current price."""
    return pricing.products_with_pricing(
        _table(spark, source_dir, "product_catalog"), _table(spark, source_dir, "price_list")
    )


def unpriced_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows left without a price."""
    return pricing.unpriced(products_with_pricing(spark, source_dir))


# --- quality and schema -----------------------------------------------------


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL profile of the stock table."""
    return quality.null_profile(_table(spark, source_dir, "inventory"))


def source_null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL profile of every column of every source table."""
    tables = {name: _table(spark, source_dir, name) for name in SOURCE_TABLES}
    return quality.profile_tables(tables)


def required_columns_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stock table, checked for product_id, quantity and timestamp."""
    return quality.require_columns(
        _table(spark, source_dir, "inventory"), ["product_id", "quantity", "timestamp"]
    )


def null_ratio_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table, refused when a column is more than 30% NULL."""
    return quality.null_ratio_gate(_table(spark, source_dir, "customer_data"), 0.3)


# Target layout the catalog is conformed to.
CATALOG_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("current_price", T.DecimalType(10, 2)),
        T.StructField("updated_at", T.DateType()),
    ]
)


def conform_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog conformed to the export layout (id as number, updated_at as date)."""
    return conform_schema(_table(spark, source_dir, "product_catalog"), CATALOG_EXPORT_SCHEMA)


def union_evolved_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales history and decoded sale messages under one merged schema."""
    return union_evolved(
        _table(spark, source_dir, "sales_history"),
        decode_sales(_table(spark, source_dir, "sales_events")),
    )


# --- sale messages ------------------------------------------------------------


def decode_sales_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale messages decoded into their four typed fields."""
    return decode_sales(_table(spark, source_dir, "sales_events"))


def adjust_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock minus the units sold in every decoded sale message."""
    sold = sales.sales_by_product(decode_sales(_table(spark, source_dir, "sales_events")))
    return inv.adjust_inventory(_table(spark, source_dir, "inventory"), sold)


def oversold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows driven below zero by the streamed sales."""
    return inv.oversold(adjust_inventory(spark, source_dir))


def malformed_sales_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages that do not decode to a complete sale, written to a quarantine folder."""
    path = fresh_path(spark, "quarantine")
    bad = malformed_messages(_table(spark, source_dir, "sales_events"))
    writers.write_parquet(bad, path)
    return spark.read.parquet(path)


def late_sales_events(spark: SparkSession, source_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Messages that reached the broker more than an hour after the sale."""
    return late_messages(_table(spark, source_dir, "sales_events"), max_lag_seconds)


# --- streaming ------------------------------------------------------------------


def _drain(query) -> None:
    query.awaitTermination()


def _stock_loader(spark: SparkSession, source_dir: str):
    def load() -> DataFrame:
        return inventory_scan(spark, source_dir)

    return load


def sales_stream_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message of the sales topic as a typed sale, via a checkpointed stream."""
    paths = sales_stream.StreamPaths(fresh_path(spark, "sales_stream"))
    _drain(sales_stream.start_decoded_sales(_events_stream(spark, source_dir), paths))
    return sales_stream.read_decoded_sales(spark, paths)


def stream_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running units sold per product over the whole sales stream."""
    paths = sales_stream.StreamPaths(fresh_path(spark, "stream_totals"))
    _drain(sales_stream.start_sales_totals(_events_stream(spark, source_dir), paths))
    return sales_stream.read_sales_totals(spark, paths)


def sales_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per transaction, from its first delivery."""
    paths = sales_stream.StreamPaths(fresh_path(spark, "stream_dedup"))
    _drain(sales_stream.start_dedup(_events_stream(spark, source_dir), paths))
    return sales_stream.read_dedup(spark, paths)


def sales_stream_hourly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and messages per product per event-time hour, late messages included."""
    paths = sales_stream.StreamPaths(fresh_path(spark, "stream_hourly"))
    _drain(sales_stream.start_hourly_totals(_events_stream(spark, source_dir), paths))
    return sales_stream.read_hourly_totals(spark, paths)


def realtime_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starting stock minus every streamed sale, as published after the last batch."""
    paths = sales_stream.StreamPaths(fresh_path(spark, "realtime_stock"))
    output = f"{paths.root}/real_time/inventory"
    query = stock.start_realtime_stock(
        spark,
        _events_stream(spark, source_dir),
        _stock_loader(spark, source_dir),
        paths,
        output,
        trigger=sales_stream.DRAIN,
    )
    _drain(query)
    return stock.read_stock(spark, output)


def micro_batch_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per micro-batch: re-read stock, subtract that batch's sales, overwrite the output."""
    paths = sales_stream.StreamPaths(fresh_path(spark, "micro_batch_sink"))
    output = f"{paths.root}/real_time/inventory"
    query = stock.start_realtime_stock(
        spark,
        _events_stream(spark, source_dir),
        _stock_loader(spark, source_dir),
        paths,
        output,
        mode="per_batch",
        trigger=sales_stream.DRAIN,
    )
    _drain(query)
    return stock.read_stock(spark, output)


def warehouse_stock_live(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock per warehouse once every streamed sale has left the warehouse that dispatched it."""
    paths = sales_stream.StreamPaths(fresh_path(spark, "warehouse_stock"))
    dispatches = readers.recorded_topic_stream(
        spark,
        f"{source_dir.rstrip('/')}/sale_dispatches.parquet",
        schema=warehouse_stock.DISPATCH_SCHEMA,
        max_bytes_per_trigger=BATCH_BYTES,
    )
    query = warehouse_stock.start_warehouse_stock(
        spark,
        _events_stream(spark, source_dir, BATCH_BYTES),
        dispatches,
        _stock_loader(spark, source_dir),
        paths,
        trigger=sales_stream.DRAIN,
    )
    _drain(query)
    return stock.read_stock(spark, paths.output)


def purchase_spells(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Each customer's store purchases in spells without a gap of over 30 days, from the transaction stream."""
    paths = sales_stream.StreamPaths(fresh_path(spark, "purchase_spells"))
    transactions = readers.recorded_topic_stream(
        spark,
        f"{source_dir.rstrip('/')}/store_transactions.parquet",
        schema=spell_stream.TRANSACTION_SCHEMA,
        max_bytes_per_trigger=BATCH_BYTES,
    )
    _drain(spell_stream.start_purchase_days(transactions, paths, sales_stream.DRAIN))
    open_since = sales.as_of_instant(_as_of(spark, as_of)) - spell_stream.LONGEST_GAP
    return spell_stream.read_spells(spark, paths, open_since)


def reorder_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows at or below their reorder point once every streamed sale is applied."""
    return inv.below_reorder_point(adjust_inventory(spark, source_dir))


def dead_stock(spark: SparkSession, source_dir: str, as_of=None, days: int = 90) -> DataFrame:
    """Stock rows holding units of products with no sale in the last ``days`` days."""
    recent = sales.sales_before(_table(spark, source_dir, "sales_history"), _as_of(spark, as_of), days)
    return inv.dead_stock(_table(spark, source_dir, "inventory"), recent)


def payment_method_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, amount and refunds per normalised payment method."""
    return transactions.payment_method_totals(_table(spark, source_dir, "store_transactions"))


def monthly_channel_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and sale rows per month and sales channel."""
    return sales.monthly_channel_sales(_table(spark, source_dir, "sales_history"))


def customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, net amount, refunds and first/last purchase per identified customer."""
    return transactions.customer_spend(_table(spark, source_dir, "store_transactions"))


def category_turnover(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Units held against units sold in the last 30 days, per top-level catalog category."""
    recent = sales.sales_before(
        _table(spark, source_dir, "sales_history"), _as_of(spark, as_of), daily.TURNOVER_DAYS
    )
    return inv.category_turnover(
        _table(spark, source_dir, "inventory"), _table(spark, source_dir, "product_catalog"), recent
    )


def customer_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of identified customers with more than one purchase, per month."""
    return transactions.customer_repeat_rate(_table(spark, source_dir, "store_transactions"))


# --- planning and history -----------------------------------------------------------


def abc_classes(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Products classed A, B or C by their share of the last year's revenue."""
    return planning.abc_classes(sales_history_window(spark, source_dir, as_of))


def inventory_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of each warehouse's stock at current prices, with its unpriced units."""
    return planning.inventory_valuation(_table(spark, source_dir, "inventory"), _table(spark, source_dir, "price_list"))


def warehouse_sales_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per week by the stores that each warehouse supplies."""
    return planning.warehouse_sales_velocity(
        _table(spark, source_dir, "sales_history"), _table(spark, source_dir, "store_directory")
    )


def demand_forecast(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Units each product should sell in the next 30 days, with a backtest on the last 30."""
    start = sales.as_of_date(_as_of(spark, as_of))
    return planning.demand_forecast(_table(spark, source_dir, "sales_history"), start)


def stream_history_reconciliation(spark: SparkSession, source_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Streamed against booked units per day and product over the ``days`` days before as_of."""
    end = sales.as_of_date(_as_of(spark, as_of))
    streamed = sales_stream.first_deliveries(_table(spark, source_dir, "sales_events"))
    booked = _table(spark, source_dir, "sales_history")
    return planning.reconcile_sales(streamed, booked, end - dt.timedelta(days=days), end - dt.timedelta(days=1))


def customer_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every customer version with the time it was valid, merged twice into ``target``; reruns change nothing."""
    target = target or f"{fresh_path(spark, 'customer_history')}/history"
    versions = _table(spark, source_dir, "customer_data")
    merge.merge_history(spark, versions, target)
    return merge.merge_history(spark, versions, target)


def snapshot_changes(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Change in stock and turnover between the last two mornings before as_of."""
    end = sales.as_of_date(_as_of(spark, as_of))
    return history.snapshot_changes(
        _table(spark, source_dir, "stock_archive"),
        _table(spark, source_dir, "sales_history"),
        end - dt.timedelta(days=2),
        end - dt.timedelta(days=1),
    )


def snapshot_backfill(
    spark: SparkSession, source_dir: str, target: str | None = None, days: list[dt.date] | None = None
) -> DataFrame:
    """Turnover snapshots of ``days`` (all archived ones by default) rebuilt under ``target``, read back."""
    archive = _table(spark, source_dir, "stock_archive")
    if days is None:
        days = [row.stock_date for row in archive.select("stock_date").distinct().collect()]
    rebuilt = history.dated_turnover(
        archive, _table(spark, source_dir, "product_catalog"), _table(spark, source_dir, "sales_history"), days
    )
    target = target or fresh_path(spark, "backfill")
    parts = max(len(days), layout.sortable_parts(archive))
    paths = writers.write_snapshots(rebuilt, target, "stock_date", days, fresh_path(spark, "rebuilt_days"), parts)
    return spark.read.parquet(*paths) if paths else rebuilt


def stock_movement_audit(spark: SparkSession, source_dir: str, as_of=None, days: int = 6) -> DataFrame:
    """What dispatched sales leave unexplained of each day's change in stock, up to the last two mornings before as_of."""
    last = sales.as_of_date(_as_of(spark, as_of)) - dt.timedelta(days=2)
    return history.stock_movements(
        _table(spark, source_dir, "stock_archive"),
        sales_stream.first_deliveries(_table(spark, source_dir, "sales_events")),
        _table(spark, source_dir, "sale_dispatches"),
        last - dt.timedelta(days=days - 1),
        last,
    )


def stock_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units to send between warehouses so that spare stock covers what others lack."""
    return transfers.stock_transfers(_table(spark, source_dir, "inventory"))


# --- reading sales ------------------------------------------------------------------


def sales_with_customer_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with its customer's segment and state on the day of the sale."""
    return customers.sales_with_customer_of_day(
        _table(spark, source_dir, "sales_history"), _table(spark, source_dir, "customer_data")
    )


def unknown_code_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog codes that the unknown codes in stock and sales were most likely mistyped from."""
    held, sold = (_table(spark, source_dir, name).select("product_id").distinct() for name in ("inventory", "sales_history"))
    return codes.closest_codes(held.union(sold).toDF("code"), _table(spark, source_dir, "product_catalog"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that customers bought on one day, with support and lift."""
    return baskets.products_bought_together(_table(spark, source_dir, "sales_history"))


def category_sales_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by category, month and channel, with subtotals at every level."""
    return reports.category_sales_subtotals(
        _table(spark, source_dir, "sales_history"), _table(spark, source_dir, "product_catalog")
    )


def unusual_sales_days(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Days before as_of on which a product sold far more or less than usual for that weekday."""
    last_day = sales.as_of_date(_as_of(spark, as_of)) - dt.timedelta(days=1)
    return reports.unusual_sales_days(_table(spark, source_dir, "sales_history"), last_day)


def active_buyers(spark: SparkSession, source_dir: str, target: str | None = None, as_of=None) -> DataFrame:
    """Distinct buyers of the 7, 30 and 365 days up to each day of the last year, from summaries under ``target``."""
    target = target or fresh_path(spark, "buyer_summaries")
    summaries.write_buyer_summaries(_table(spark, source_dir, "sales_history"), target)
    end = sales.as_of_date(_as_of(spark, as_of))
    periods = [(end - dt.timedelta(days=ago), days) for ago in range(1, 366) for days in (7, 30, 365)]
    return summaries.active_buyers(spark.createDataFrame(periods, "last_day date, days int"), target)


def customer_erasure(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Customers, sales and transactions written to ``target`` without those who have left; returns the sales."""
    target = target or fresh_path(spark, "erased")
    naming = {name: _table(spark, source_dir, name) for name in ("sales_history", "store_transactions")}
    erasure.erase_departed(_table(spark, source_dir, "customer_data"), naming, target)
    return _table(spark, target, "sales_history")


# --- run logs ----------------------------------------------------------------------


def execution_metrics_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean duration and executions per timed function, slowest first."""
    return runlog.execution_summary(_table(spark, source_dir, "execution_metrics"))


def execution_metrics_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs, mean and longest duration per function per local day."""
    return runlog.execution_daily(_table(spark, source_dir, "execution_metrics"))


def recent_errors(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    """The newest error-log entries, newest first."""
    return runlog.recent_errors(_table(spark, source_dir, "error_log"), limit)


def alertable_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error-log entries of alerting types."""
    return runlog.alertable_errors(_table(spark, source_dir, "error_log"))


def error_counts_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors and first/last occurrence per error type."""
    return runlog.error_counts(_table(spark, source_dir, "error_log"))


def run_log_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append both logs twice to fresh log tables; returns the error-log table."""
    db = _database(spark, "run_logs")
    errors = _table(spark, source_dir, "error_log")
    metrics = _table(spark, source_dir, "execution_metrics")
    for _ in range(2):
        writers.append_log(errors, f"{db}.pipeline_error_log", runlog.ERROR_LOG_SCHEMA)
        writers.append_log(metrics, f"{db}.pipeline_execution_metrics", runlog.EXECUTION_LOG_SCHEMA)
    return spark.table(f"{db}.pipeline_error_log")


# --- privacy --------------------------------------------------------------------


def encrypt_column_job(spark: SparkSession, source_dir: str, key: bytes | None = None) -> DataFrame:
    """Customer rows with email encrypted under ``key``, or under a fresh random one."""
    return encrypt_column(_table(spark, source_dir, "customer_data"), "email", key or os.urandom(32))


def decrypt_column_job(spark: SparkSession, source_dir: str, key: bytes | None = None) -> DataFrame:
    """Customer rows with email encrypted and decrypted again (binary UTF-8 bytes)."""
    key = key or os.urandom(32)
    encrypted = encrypt_column(_table(spark, source_dir, "customer_data"), "email", key)
    return decrypt_column(encrypted, "email", key)


def mask_pii_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows with name, email and phone masked."""
    return mask_pii(_table(spark, source_dir, "customer_data"), ["name", "email", "phone"])


# --- publishing -----------------------------------------------------------------


def customer_master_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers written to customer_master, read back."""
    path = f"{fresh_path(spark, 'publish')}/customer_master"
    writers.write_parquet(daily.customer_master(_table(spark, source_dir, "customer_data")), path)
    return spark.read.parquet(path)


def customer_master_masked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers with personal columns masked, written to customer_master, read back."""
    path = f"{fresh_path(spark, 'publish')}/customer_master"
    masked = daily.customer_master(_table(spark, source_dir, "customer_data"), masked=True)
    writers.write_parquet(masked, path)
    return spark.read.parquet(path)


def product_master_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced catalog written to product_master, read back."""
    path = f"{fresh_path(spark, 'publish')}/product_master"
    catalog = _table(spark, source_dir, "product_catalog")
    writers.write_parquet(daily.product_master(catalog, _table(spark, source_dir, "price_list")), path)
    return spark.read.parquet(path)


def customer_master_upsert(spark: SparkSession, source_dir: str, master: str | None = None) -> DataFrame:
    """Customer versions merged twice into ``master``, or into an empty one; reruns change nothing."""
    master = master or f"{fresh_path(spark, 'customer_master')}/master"
    changes = _table(spark, source_dir, "customer_data")
    merge.merge_customers(spark, changes, master)
    return merge.merge_customers(spark, changes, master)


def daily_run(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The daily batch; returns the turnover snapshot it wrote."""
    outputs = daily.run_daily(spark, _sources(source_dir), fresh_path(spark, "daily"), _as_of(spark, as_of))
    return spark.read.parquet(outputs.snapshot)


def main_entry_run(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Daily batch, then the live stock job until drained; failures go to the error log."""
    db = _database(spark, "main_run")
    return daily.run_main(
        spark,
        _sources(source_dir),
        _events_stream(spark, source_dir),
        fresh_path(spark, "main_run"),
        _as_of(spark, as_of),
        error_table=f"{db}.pipeline_error_log",
        metrics_table=f"{db}.pipeline_execution_metrics",
        trigger=sales_stream.DRAIN,
    )


# --- sinks and layout -------------------------------------------------------------


def parquet_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog written as a Parquet folder (overwrite), read back."""
    path = fresh_path(spark, "parquet_sink")
    writers.write_parquet(_table(spark, source_dir, "product_catalog"), path, "overwrite")
    return spark.read.parquet(path)


def daily_snapshot(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The stock table written as the day's snapshot, read back."""
    path = writers.write_daily_snapshot(
        _table(spark, source_dir, "inventory"), fresh_path(spark, "snapshots"), _as_of(spark, as_of)
    )
    return spark.read.parquet(path)


def bucketed_table(spark: SparkSession, source_dir: str, num_buckets: int = 8) -> DataFrame:
    """Sales history saved bucketed and sorted on product_id, read back."""
    table = f"{_database(spark, 'bucketed')}.bucketed_table"
    writers.save_bucketed(_table(spark, source_dir, "sales_history"), table, num_buckets, ["product_id"])
    return spark.table(table)


def zorder_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales history clustered on product_id and transaction_date, read back."""
    table = f"{_database(spark, 'zordered')}.zordered_table"
    writers.save_zordered(
        _table(spark, source_dir, "sales_history"), table, ["product_id", "transaction_date"]
    )
    return spark.table(table)


def size_aware_repartition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales history hash-partitioned on product_id into ~128 MiB parts."""
    return layout.size_aware_repartition(_table(spark, source_dir, "sales_history"), ["product_id"])


def cache_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog, customers and stock registered as cached views; their row counts."""
    return layout.cache_views(
        spark,
        {
            "products": _table(spark, source_dir, "product_catalog"),
            "customers": _table(spark, source_dir, "customer_data"),
            "inventory_snapshot": _table(spark, source_dir, "inventory"),
        },
    )


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales history with year, month and day of transaction_date."""
    return layout.date_parts(_table(spark, source_dir, "sales_history"), "transaction_date")


def sales_history_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales history written partitioned by year/month/day, read back."""
    path = fresh_path(spark, "sales_by_date")
    writers.write_by_date(_table(spark, source_dir, "sales_history"), path, "transaction_date")
    return spark.read.parquet(path)


# Ad-hoc question used to exercise the SQL endpoint: units sold per catalog category.
CATEGORY_UNITS_SQL = """
SELECT c.category, SUM(s.quantity) AS units, COUNT(*) AS sale_rows
FROM sales_history s JOIN product_catalog c ON s.product_id = c.id
GROUP BY c.category
ORDER BY units DESC, c.category
"""


def sql_with_limit(spark: SparkSession, source_dir: str, limit: int = 1000) -> DataFrame:
    """Ad-hoc read-only SQL over the registered source tables, capped at ``limit`` rows."""
    for name in ("inventory", "product_catalog", "sales_history", "customer_data", "execution_metrics", "error_log"):
        _table(spark, source_dir, name).createOrReplaceTempView(name)
    return run_sql(spark, CATEGORY_UNITS_SQL, limit)


# --- expected-result SQL ------------------------------------------------------------------
# DuckDB statements stating what the jobs above return, over the source tables
# registered as views under their own names. Tests compare each job with its
# statement; jobs whose result is random or approximate have none.

# Sale messages decoded as the jobs decode them: a value that is not a JSON
# object gives an all-NULL row, a field of the wrong JSON type is NULL, and
# text fields of another JSON type keep their JSON text.
DECODED_SALES_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS broker_time, value,
       CASE json_type(j, '$.transaction_id') WHEN 'VARCHAR' THEN j ->> '$.transaction_id'
            WHEN 'NULL' THEN NULL ELSE CAST(j -> '$.transaction_id' AS VARCHAR) END AS transaction_id,
       CASE json_type(j, '$.product_id') WHEN 'VARCHAR' THEN j ->> '$.product_id'
            WHEN 'NULL' THEN NULL ELSE CAST(j -> '$.product_id' AS VARCHAR) END AS product_id,
       CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(j ->> '$.quantity' AS INTEGER) END AS quantity,
       CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
            THEN TRY_CAST(j ->> '$.timestamp' AS TIMESTAMPTZ) END AS "timestamp"
FROM (SELECT *, CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
                     THEN TRY(decode(value)) END AS j
      FROM sales_events)
"""

SALE_COLUMNS_SQL = 'transaction_id, product_id, quantity, "timestamp"'

INVENTORY_SCAN_SQL = "SELECT * FROM inventory"

RECENT_TRANSACTIONS_SQL = """
SELECT * FROM store_transactions WHERE "date" > TIMESTAMPTZ '2026-06-01 00:00:00+00'
"""

PARQUET_CATALOG_SCAN_SQL = "SELECT * FROM product_catalog"

ACTIVE_CUSTOMERS_SQL = "SELECT * FROM customer_data WHERE is_active"

SALES_HISTORY_WINDOW_SQL = "SELECT * FROM sales_history WHERE transaction_date >= DATE '2025-07-01'"

CATALOG_ATTRIBUTES_SQL = """c.product_id AS catalog_product_id, c.name, c.brand, c.category, c.tags,
       c.dimensions, c.is_discontinued, c.updated_at"""

INVENTORY_WITH_PRODUCTS_SQL = f"""
SELECT i.*, {CATALOG_ATTRIBUTES_SQL}
FROM inventory i LEFT JOIN product_catalog c ON i.product_id = c.id
"""

INVENTORY_TURNOVER_SQL = """
SELECT i.*, s.total_sales, CAST(s.total_sales AS DOUBLE) / NULLIF(i.quantity, 0) AS turnover_ratio
FROM inventory i
LEFT JOIN (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_sales
           FROM sales_history GROUP BY product_id) s ON i.product_id = s.product_id
"""

SALES_BY_PRODUCT_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_sales FROM sales_history GROUP BY product_id
"""

DAILY_SALES_BY_PRODUCT_SQL = """
SELECT transaction_date, product_id, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS sale_rows
FROM sales_history GROUP BY transaction_date, product_id
"""

STOCK_BY_PRODUCT_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT warehouse_id) AS warehouses
FROM (SELECT DISTINCT * FROM inventory) WHERE product_id IS NOT NULL GROUP BY product_id
"""

ORPHAN_INVENTORY_SQL = """
SELECT i.* FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.id = i.product_id)
"""

CATALOG_DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS copies FROM product_catalog GROUP BY id HAVING count(*) > 1
"""

DISTINCT_PRODUCT_IDS_SQL = "SELECT DISTINCT product_id FROM product_catalog"

NORMALIZED_CAPACITY_SQL = """
SELECT *, CAST(capacity AS DOUBLE) / NULLIF((SELECT max(capacity) FROM warehouse_layout), 0)
          AS normalized_capacity
FROM warehouse_layout
"""

WAREHOUSE_FILL_RATE_SQL = """
SELECT w.warehouse_id, w.capacity, s.stock_units,
       CAST(s.stock_units AS DOUBLE) / NULLIF(w.capacity, 0) AS fill_ratio
FROM (SELECT warehouse_id, max(capacity) AS capacity FROM warehouse_layout GROUP BY warehouse_id) w
LEFT JOIN (SELECT warehouse_id, CAST(sum(quantity) AS BIGINT) AS stock_units
           FROM inventory WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id) s
  ON w.warehouse_id = s.warehouse_id
"""

BROADCAST_INNER_JOIN_SQL = """
SELECT i.warehouse_id, i.product_id, i.quantity, i."timestamp", i.bin_code, i.reorder_point,
       w.code, w.city, w.region, w.capacity, w.zones, w.location, w.opened_on
FROM inventory i JOIN warehouse_layout w ON i.warehouse_id = w.warehouse_id
"""

PRICE_LOOKUP_SQL = """
SELECT d.product_id, p.current_price
FROM (SELECT DISTINCT product_id FROM product_catalog WHERE product_id IS NOT NULL) d
JOIN price_list p ON d.product_id = p.product_id
"""

PRODUCTS_WITH_PRICING_SQL = """
SELECT c.*, p.current_price FROM product_catalog c LEFT JOIN price_list p ON c.product_id = p.product_id
"""

UNPRICED_PRODUCTS_SQL = """
SELECT c.id, c.product_id, c.name
FROM product_catalog c LEFT JOIN price_list p ON c.product_id = p.product_id
WHERE p.current_price IS NULL
"""

# Columns of each source table, in table order, for the NULL profiles.
SOURCE_COLUMNS = {
    "inventory": ["product_id", "warehouse_id", "quantity", "timestamp", "bin_code", "reorder_point"],
    "product_catalog": [
        "id", "product_id", "name", "brand", "category", "tags", "dimensions", "is_discontinued",
        "updated_at",
    ],
    "warehouse_layout": [
        "warehouse_id", "code", "city", "region", "capacity", "zones", "location", "opened_on",
    ],
    "customer_data": [
        "customer_id", "name", "email", "phone", "address", "segment", "nickname", "is_active",
        "created_at", "updated_at",
    ],
    "store_transactions": [
        "transaction_id", "customer_id", "store_id", "amount", "date", "payment_method", "status",
    ],
    "sales_history": [
        "sale_id", "transaction_date", "product_id", "quantity", "unit_price", "customer_id",
        "store_id", "channel",
    ],
    "sales_events": ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"],
    "price_list": ["product_id", "current_price", "quoted_at"],
    "execution_metrics": ["event", "function", "duration", "timestamp"],
    "error_log": ["error_message", "error_type", "timestamp", "context"],
}


def _profile_sql(table: str) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f'count(*) - count("{c}") AS null_count FROM {table}'
        for c in SOURCE_COLUMNS[table]
    ]
    return "\nUNION ALL\n".join(parts)


def _with_ratio(sql: str, keep_table: bool) -> str:
    table = "table_name, " if keep_table else ""
    return (
        f"SELECT {table}column_name, row_count, null_count, "
        f"CAST(null_count AS DOUBLE) / NULLIF(row_count, 0) AS null_ratio FROM ({sql})"
    )


NULL_PROFILE_SQL = _with_ratio(_profile_sql("inventory"), keep_table=False)

SOURCE_NULL_REPORT_SQL = _with_ratio(
    "\nUNION ALL\n".join(_profile_sql(t) for t in SOURCE_TABLES), keep_table=True
)

REQUIRED_COLUMNS_GATE_SQL = "SELECT * FROM inventory"

CONFORM_SCHEMA_SQL = """
SELECT CAST(id AS BIGINT) AS id, name, category, CAST(NULL AS DECIMAL(10, 2)) AS current_price,
       CAST(timezone('UTC', updated_at) AS DATE) AS updated_at
FROM product_catalog
"""

UNION_EVOLVED_SCHEMAS_SQL = f"""
SELECT sale_id, transaction_date, product_id, quantity, unit_price, customer_id, store_id, channel,
       CAST(NULL AS VARCHAR) AS transaction_id, CAST(NULL AS TIMESTAMPTZ) AS "timestamp"
FROM sales_history
UNION ALL
SELECT NULL, NULL, product_id, quantity, NULL, NULL, NULL, NULL, transaction_id, "timestamp"
FROM ({DECODED_SALES_SQL})
"""

DECODE_SALES_JSON_SQL = f"SELECT {SALE_COLUMNS_SQL} FROM ({DECODED_SALES_SQL})"

SALES_STREAM_SOURCE_SQL = DECODE_SALES_JSON_SQL

ADJUST_INVENTORY_SQL = f"""
SELECT i.product_id, i.warehouse_id, CAST(i.quantity AS BIGINT) - COALESCE(s.sold, 0) AS quantity,
       i."timestamp", i.bin_code, i.reorder_point
FROM inventory i
LEFT JOIN (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS sold
           FROM ({DECODED_SALES_SQL}) GROUP BY product_id) s ON i.product_id = s.product_id
"""

OVERSOLD_PRODUCTS_SQL = f"SELECT * FROM ({ADJUST_INVENTORY_SQL}) WHERE quantity < 0"

REALTIME_STOCK_SQL = ADJUST_INVENTORY_SQL

MAIN_ENTRY_RUN_SQL = ADJUST_INVENTORY_SQL

STREAM_SALES_TOTALS_SQL = f"""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_sales
FROM ({DECODED_SALES_SQL}) GROUP BY product_id
"""

SALES_STREAM_DEDUP_SQL = f"""
SELECT {SALE_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY broker_time, "partition", "offset") AS delivery
  FROM ({DECODED_SALES_SQL}) WHERE transaction_id IS NOT NULL)
WHERE delivery = 1
"""

SALES_STREAM_HOURLY_TOTALS_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, product_id,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS messages
FROM (SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS window_start,
             product_id, quantity
      FROM ({DECODED_SALES_SQL})
      WHERE product_id IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY window_start, product_id
"""

MALFORMED_SALES_EVENTS_SQL = f"""
SELECT topic, "partition", "offset", broker_time, TRY(decode(value)) AS value
FROM ({DECODED_SALES_SQL})
WHERE transaction_id IS NULL OR product_id IS NULL OR quantity IS NULL OR "timestamp" IS NULL
"""

LATE_SALES_EVENTS_SQL = f"""
SELECT "partition", "offset", transaction_id, product_id, quantity, "timestamp" AS event_time,
       broker_time, (epoch_us(broker_time) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM ({DECODED_SALES_SQL})
WHERE (epoch_us(broker_time) - epoch_us("timestamp")) / 1e6 > 3600
"""

EXECUTION_METRICS_SUMMARY_SQL = """
SELECT "function", avg(duration) AS avg_duration, count(*) AS executions
FROM execution_metrics GROUP BY "function" ORDER BY avg_duration DESC
"""

EXECUTION_METRICS_DAILY_SQL = """
SELECT "function", CAST(substr("timestamp", 1, 10) AS DATE) AS day, count(*) AS runs,
       avg(duration) AS avg_duration, max(duration) AS max_duration
FROM execution_metrics GROUP BY ALL
"""

RECENT_ERRORS_SQL = 'SELECT * FROM error_log ORDER BY "timestamp" DESC LIMIT 10'

ALERTABLE_ERRORS_SQL = "SELECT * FROM error_log WHERE error_type IN ('ValueError', 'RuntimeError')"

ERROR_COUNTS_BY_TYPE_SQL = """
SELECT error_type, count(*) AS errors, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM error_log GROUP BY error_type
"""

RUN_LOG_APPEND_SQL = "SELECT * FROM error_log UNION ALL SELECT * FROM error_log"

DECRYPT_COLUMN_SQL = """
SELECT customer_id, name, encode(email) AS email, phone, address, segment, nickname, is_active,
       created_at, updated_at
FROM customer_data
"""


def _mask_sql(column: str) -> str:
    return (
        f"CASE WHEN length({column}) > 3 THEN left({column}, 2) || '*****' || right({column}, 1) "
        f"ELSE '****' END AS {column}"
    )


MASK_PII_SQL = f"""
SELECT customer_id, {_mask_sql('name')}, {_mask_sql('email')}, {_mask_sql('phone')}, address, segment,
       nickname, is_active, created_at, updated_at
FROM customer_data
"""

CUSTOMER_MASTER_MASKED_SQL = f"""
SELECT customer_id, {_mask_sql('name')}, {_mask_sql('email')}, {_mask_sql('phone')},
       {_mask_sql('address')}, segment, nickname, is_active, created_at, updated_at
FROM customer_data WHERE is_active
"""

CUSTOMER_MASTER_PUBLISH_SQL = ACTIVE_CUSTOMERS_SQL

PRODUCT_MASTER_PUBLISH_SQL = PRODUCTS_WITH_PRICING_SQL

CUSTOMER_MASTER_UPSERT_SQL = """
SELECT * EXCLUDE (version) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) AS version
  FROM customer_data)
WHERE version = 1
"""

DAILY_RUN_SQL = f"""
SELECT i.*, {CATALOG_ATTRIBUTES_SQL}, s.total_sales,
       CAST(s.total_sales AS DOUBLE) / NULLIF(i.quantity, 0) AS turnover_ratio
FROM inventory i
LEFT JOIN product_catalog c ON i.product_id = c.id
LEFT JOIN (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_sales
           FROM sales_history WHERE transaction_date >= DATE '2026-06-01'
           GROUP BY product_id) s ON i.product_id = s.product_id
"""

PARQUET_SINK_SQL = "SELECT * FROM product_catalog"

DAILY_SNAPSHOT_SQL = "SELECT * FROM inventory"

BUCKETED_TABLE_SQL = "SELECT * FROM sales_history"

ZORDER_TABLE_SQL = "SELECT * FROM sales_history"

SIZE_AWARE_REPARTITION_SQL = "SELECT * FROM sales_history"

CACHE_TABLES_SQL = """
SELECT 'products' AS view_name, count(*) AS row_count FROM product_catalog
UNION ALL SELECT 'customers', count(*) FROM customer_data
UNION ALL SELECT 'inventory_snapshot', count(*) FROM inventory
"""

DATE_PARTS_SQL = """
SELECT *, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(day(transaction_date) AS INTEGER) AS day
FROM sales_history
"""

SALES_HISTORY_PARTITIONED_WRITE_SQL = DATE_PARTS_SQL

SQL_WITH_LIMIT_SQL = CATEGORY_UNITS_SQL + "LIMIT 1000"

REORDER_ALERTS_SQL = f"""
SELECT product_id, warehouse_id, quantity, reorder_point,
       CAST(reorder_point AS BIGINT) - quantity AS shortfall
FROM ({ADJUST_INVENTORY_SQL}) WHERE quantity <= reorder_point
"""

DEAD_STOCK_SQL = """
SELECT i.* FROM inventory i
WHERE i.quantity > 0 AND NOT EXISTS (
  SELECT 1 FROM sales_history s
  WHERE s.product_id = i.product_id AND s.quantity > 0
    AND s.transaction_date >= DATE '2026-04-02' AND s.transaction_date < DATE '2026-07-01')
"""

PAYMENT_METHOD_TOTALS_SQL = """
SELECT lower(trim(payment_method)) AS payment_method, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS amount, count(*) FILTER (WHERE amount < 0) AS refunds
FROM store_transactions WHERE coalesce(lower(trim(status)), '') NOT IN ('voided', 'pending') GROUP BY 1
"""

MONTHLY_CHANNEL_SALES_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, channel,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity AS DECIMAL(20, 2)) * unit_price) AS DECIMAL(38, 2)) AS revenue,
       count(*) AS sale_rows
FROM (SELECT DISTINCT ON (sale_id) * FROM sales_history WHERE transaction_date IS NOT NULL) GROUP BY 1, 2
"""

CUSTOMER_SPEND_SQL = """
SELECT customer_id, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(22, 2)) AS net_amount,
       count(*) FILTER (WHERE amount < 0) AS refunds,
       min("date") FILTER (WHERE amount > 0) AS first_purchase,
       max("date") FILTER (WHERE amount > 0) AS last_purchase
FROM store_transactions
WHERE customer_id IS NOT NULL AND coalesce(lower(trim(status)), '') NOT IN ('voided', 'pending')
GROUP BY customer_id
"""

CATEGORY_TURNOVER_SQL = """
WITH categories AS (
  SELECT id AS product_id, min(trim(split_part(category, '>', 1))) AS top_category
  FROM product_catalog GROUP BY id),
held AS (SELECT product_id, sum(quantity) AS held FROM (SELECT DISTINCT * FROM inventory) GROUP BY product_id),
sold AS (SELECT product_id, sum(quantity) AS sold
         FROM (SELECT DISTINCT ON (sale_id) * FROM sales_history
               WHERE transaction_date >= DATE '2026-06-01' AND transaction_date < DATE '2026-07-01')
         GROUP BY product_id),
per_code AS (
  SELECT coalesce(h.product_id, s.product_id) AS product_id, h.held, s.sold
  FROM held h FULL JOIN sold s ON h.product_id = s.product_id)
SELECT c.top_category, CAST(sum(p.held) AS BIGINT) AS stock_units, CAST(sum(p.sold) AS BIGINT) AS units_sold,
       CAST(sum(p.sold) AS DOUBLE) / NULLIF(sum(p.held), 0) AS turnover_ratio
FROM per_code p LEFT JOIN categories c ON p.product_id = c.product_id
GROUP BY c.top_category
"""

CUSTOMER_REPEAT_RATE_SQL = """
SELECT month, count(*) AS customers, count(*) FILTER (WHERE purchases > 1) AS repeat_customers,
       CAST(count(*) FILTER (WHERE purchases > 1) AS DOUBLE) / count(*) AS repeat_rate
FROM (SELECT CAST(date_trunc('month', CAST(timezone('UTC', "date") AS DATE)) AS DATE) AS month,
             customer_id, count(*) AS purchases
      FROM store_transactions
      WHERE customer_id IS NOT NULL AND "date" IS NOT NULL AND amount > 0
        AND coalesce(lower(trim(status)), '') NOT IN ('voided', 'pending')
      GROUP BY 1, 2)
GROUP BY month
"""

# Sales, each counted once however often it was loaded.
_SALES_ONCE = "(SELECT DISTINCT ON (sale_id) * FROM sales_history)"

ABC_CLASSES_SQL = f"""
WITH products AS (
    SELECT product_id, CAST(SUM(CAST(quantity AS DECIMAL(10, 0)) * unit_price) AS DECIMAL(38, 2)) AS revenue
    FROM {_SALES_ONCE}
    WHERE transaction_date >= DATE '2025-07-01' AND product_id IS NOT NULL
        AND quantity IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY product_id
), shares AS (
    SELECT product_id, revenue, SUM(GREATEST(revenue, 0)) OVER () AS total,
        COALESCE(SUM(GREATEST(revenue, 0)) OVER (
            ORDER BY revenue DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
    FROM products
)
SELECT product_id, revenue, CAST(above AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS share_above,
    CASE WHEN 5 * above < 4 * total THEN 'A' WHEN 20 * above < 19 * total THEN 'B' ELSE 'C' END AS class
FROM shares
"""

INVENTORY_VALUATION_SQL = """
SELECT warehouse_id,
    CAST(SUM(CAST(quantity AS DECIMAL(20, 0)) * current_price) AS DECIMAL(38, 2)) AS stock_value,
    CAST(COALESCE(SUM(quantity) FILTER (current_price IS NULL), 0) AS BIGINT) AS unpriced_units
FROM (SELECT DISTINCT * FROM inventory) LEFT JOIN price_list USING (product_id)
GROUP BY warehouse_id
"""

WAREHOUSE_SALES_VELOCITY_SQL = f"""
SELECT warehouse_id, CAST(DATE_TRUNC('week', transaction_date) AS DATE) AS week_start,
    CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
FROM {_SALES_ONCE} LEFT JOIN store_directory USING (store_id)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
"""

STREAM_HISTORY_RECONCILIATION_SQL = f"""
WITH sides AS (
    SELECT CAST(timestamp AS DATE) AS day, TRIM(product_id) AS product_id, quantity AS streamed, 0 AS booked
    FROM ({SALES_STREAM_DEDUP_SQL})
    UNION ALL
    SELECT transaction_date, TRIM(product_id), 0, quantity FROM {_SALES_ONCE}
)
SELECT day, product_id, CAST(COALESCE(SUM(streamed), 0) AS BIGINT) AS streamed_units,
    CAST(COALESCE(SUM(booked), 0) AS BIGINT) AS booked_units, streamed_units - booked_units AS difference
FROM sides WHERE day BETWEEN DATE '2026-06-24' AND DATE '2026-06-30'
GROUP BY day, product_id
"""

CUSTOMER_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM customer_data)
SELECT *, valid_to IS NULL AS is_current
FROM (
    SELECT v.*, (SELECT MIN(later.updated_at) FROM versions later WHERE later.customer_id = v.customer_id
        AND (later.updated_at > v.updated_at OR v.updated_at IS NULL)) AS valid_to
    FROM versions v
)
"""

_SOLD_BEFORE = """
SELECT stock_date, product_id, CAST(SUM(quantity) AS BIGINT) AS total_sales
FROM sales_history JOIN (SELECT DISTINCT stock_date FROM stock_archive)
    ON transaction_date >= stock_date - 30 AND transaction_date < stock_date
GROUP BY stock_date, product_id
"""

SNAPSHOT_BACKFILL_SQL = f"""
SELECT a.*, c.product_id AS catalog_product_id, c.* EXCLUDE (id, product_id), total_sales,
    CAST(total_sales AS DOUBLE) / NULLIF(a.quantity, 0) AS turnover_ratio
FROM stock_archive a LEFT JOIN product_catalog c ON a.product_id = c.id
LEFT JOIN ({_SOLD_BEFORE}) s ON s.stock_date = a.stock_date AND s.product_id = a.product_id
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH days AS (
    SELECT stock_date, product_id, warehouse_id, CAST(SUM(quantity) AS BIGINT) AS quantity,
        CAST(ANY_VALUE(total_sales) AS DOUBLE) / NULLIF(SUM(quantity), 0) AS turnover
    FROM (SELECT DISTINCT * FROM stock_archive) LEFT JOIN ({_SOLD_BEFORE}) USING (stock_date, product_id)
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, warehouse_id, b.quantity AS quantity_before, a.quantity AS quantity_after,
    a.quantity - b.quantity AS quantity_change, b.turnover AS turnover_before, a.turnover AS turnover_after,
    a.turnover - b.turnover AS turnover_change
FROM (FROM days WHERE stock_date = DATE '2026-06-29') b
FULL JOIN (FROM days WHERE stock_date = DATE '2026-06-30') a USING (product_id, warehouse_id)
"""

STOCK_TRANSFERS_SQL = """
WITH pairs AS (
    SELECT product_id, warehouse_id, SUM(quantity) - MAX(reorder_point) AS spare
    FROM (SELECT DISTINCT * FROM inventory) WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
    GROUP BY ALL HAVING spare <> 0
), spans AS (
    SELECT *, SUM(ABS(spare)) OVER (PARTITION BY product_id, spare > 0 ORDER BY ABS(spare) DESC, warehouse_id
        ROWS UNBOUNDED PRECEDING) AS stop, stop - ABS(spare) AS start
    FROM pairs
)
SELECT s.product_id, s.warehouse_id AS from_warehouse_id, r.warehouse_id AS to_warehouse_id,
    CAST(LEAST(s.stop, r.stop) - GREATEST(s.start, r.start) AS BIGINT) AS units
FROM spans s JOIN spans r ON s.product_id = r.product_id AND s.spare > 0 AND r.spare < 0
    AND s.start < r.stop AND r.start < s.stop
"""

SALES_WITH_CUSTOMER_OF_DAY_SQL = f"""
SELECT s.*, v.segment, v.is_active, v.updated_at AS version_since
FROM {_SALES_ONCE} s LEFT JOIN LATERAL (
    SELECT segment, is_active, updated_at FROM customer_data c
    WHERE c.customer_id = s.customer_id AND s.transaction_date IS NOT NULL
        AND (c.updated_at IS NULL OR CAST(c.updated_at AS DATE) <= s.transaction_date)
    ORDER BY updated_at DESC NULLS LAST, segment NULLS LAST, is_active NULLS LAST LIMIT 1
) v ON TRUE
"""

UNKNOWN_CODE_MATCHES_SQL = """
WITH unknown AS (
    SELECT product_id AS unknown_code FROM inventory UNION SELECT product_id FROM sales_history
), unlisted AS (
    SELECT unknown_code FROM unknown
    WHERE unknown_code IS NOT NULL AND unknown_code NOT IN (SELECT id FROM product_catalog)
), measured AS (
    SELECT unknown_code, id AS catalog_id, CAST(levenshtein(unknown_code, id) AS INTEGER) AS distance,
        MIN(distance) OVER (PARTITION BY unknown_code) AS smallest
    FROM unlisted, (SELECT DISTINCT id FROM product_catalog)
)
SELECT unknown_code, catalog_id, distance
FROM unlisted LEFT JOIN (SELECT * FROM measured WHERE distance = smallest AND distance <= 2) USING (unknown_code)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT DISTINCT customer_id, transaction_date, product_id FROM sales_history
    WHERE quantity > 0 AND customer_id IS NOT NULL AND transaction_date IS NOT NULL AND product_id IS NOT NULL
), total AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, transaction_date FROM items)
), products AS (SELECT product_id, COUNT(*) AS n FROM items GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS baskets
    FROM items a JOIN items b USING (customer_id, transaction_date) WHERE a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, baskets, baskets / total.n AS support,
    CAST(baskets AS DOUBLE) * total.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b, total
"""

CATEGORY_SALES_SUBTOTALS_SQL = f"""
WITH categories AS (
    SELECT DISTINCT ON (id) id AS product_id, category FROM product_catalog
    ORDER BY id, updated_at DESC NULLS LAST, category NULLS LAST
), sold AS (
    SELECT level, CASE WHEN level > 0 THEN array_to_string(string_split(category, ' > ')[:level], ' > ') END AS category,
        CAST(date_trunc('month', transaction_date) AS DATE) AS month, channel, quantity,
        CAST(quantity AS DECIMAL(18, 0)) * unit_price AS revenue
    FROM {_SALES_ONCE} LEFT JOIN categories USING (product_id), (SELECT unnest([0, 1, 2, 3]) AS level)
)
SELECT CAST(level AS INTEGER) AS level, category, month, channel, GROUPING(month) = 1 AS all_months,
    GROUPING(channel) = 1 AS all_channels, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
    CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38, 2)) AS revenue
FROM sold
GROUP BY GROUPING SETS ((level, category, month, channel), (level, category, month), (level, category, channel), (level, category))
"""

UNUSUAL_SALES_DAYS_SQL = f"""
WITH sold AS (
    SELECT product_id, transaction_date AS day, COALESCE(SUM(quantity), 0) AS units FROM {_SALES_ONCE}
    WHERE product_id IS NOT NULL AND transaction_date <= DATE '2026-06-30' GROUP BY ALL
), calendar AS (
    SELECT product_id, CAST(unnest(generate_series(MIN(day), DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day,
        MIN(day) AS first FROM sold GROUP BY product_id
), daily AS (
    SELECT product_id, day, first, COALESCE(units, 0) AS units FROM calendar LEFT JOIN sold USING (product_id, day)
), usual AS (
    SELECT *, list(units) OVER (PARTITION BY product_id, dayofweek(day) ORDER BY day
        ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS weeks FROM daily
), judged AS (
    SELECT *, list_sort(weeks)[5] AS expected, list_sort([abs(w - list_sort(weeks)[5]) FOR w IN weeks])[5] AS spread
    FROM usual WHERE day >= first + 63
)
SELECT product_id, day, CAST(units AS BIGINT) AS units, CAST(expected AS BIGINT) AS expected_units,
    CAST(spread AS BIGINT) AS spread
FROM judged WHERE abs(units - expected) >= 10 AND abs(units - expected) > 5 * spread
"""

WAREHOUSE_STOCK_LIVE_SQL = f"""
WITH opening AS (
    SELECT product_id, warehouse_id, CAST(SUM(quantity) AS BIGINT) AS opening_quantity
    FROM (SELECT DISTINCT * FROM inventory) WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY ALL
), sent AS (
    SELECT product_id, warehouse_id, SUM(quantity) AS units
    FROM ({SALES_STREAM_DEDUP_SQL}) JOIN sale_dispatches USING (transaction_id) GROUP BY ALL
)
SELECT product_id, warehouse_id, opening_quantity, CAST(COALESCE(units, 0) AS BIGINT) AS units_dispatched,
    CAST(opening_quantity - COALESCE(units, 0) AS BIGINT) AS quantity
FROM opening LEFT JOIN sent USING (product_id, warehouse_id)
"""

PURCHASE_SPELLS_SQL = """
WITH bought AS (
    SELECT customer_id, "date", amount FROM store_transactions
    WHERE customer_id IS NOT NULL AND "date" IS NOT NULL AND status = 'completed' AND amount > 0
), paused AS (
    SELECT *, COALESCE("date" - LAG("date") OVER (PARTITION BY customer_id ORDER BY "date") > INTERVAL 720 HOURS, TRUE) AS begins
    FROM bought
), numbered AS (
    SELECT *, SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY "date" ROWS UNBOUNDED PRECEDING) AS spell
    FROM paused
)
SELECT customer_id, MIN("date") AS first_purchase, MAX("date") AS last_purchase, COUNT(*) AS purchases,
    CAST(SUM(amount) AS DECIMAL(38, 2)) AS amount, MAX("date") >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AS is_open
FROM numbered GROUP BY customer_id, spell
"""

CUSTOMER_ERASURE_SQL = """
SELECT s.* REPLACE (CASE WHEN gone THEN NULL ELSE s.customer_id END AS customer_id)
FROM sales_history s LEFT JOIN (
    SELECT customer_id, BOOL_AND(COALESCE(NOT is_active, FALSE)) AS gone FROM customer_data GROUP BY customer_id
) c ON s.customer_id = c.customer_id
"""

STOCK_MOVEMENT_AUDIT_SQL = f"""
WITH held AS (
    SELECT stock_date, product_id, warehouse_id, CAST(SUM(quantity) AS BIGINT) AS quantity
    FROM (SELECT DISTINCT * FROM stock_archive) WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY ALL
), sent AS (
    SELECT CAST(dispatched_at AS DATE) AS stock_date, product_id, warehouse_id, CAST(SUM(quantity) AS BIGINT) AS units
    FROM ({SALES_STREAM_DEDUP_SQL}) JOIN sale_dispatches USING (transaction_id) GROUP BY ALL
)
SELECT a.stock_date, a.product_id, a.warehouse_id, a.quantity, b.quantity AS next_quantity,
    COALESCE(units, 0) AS units_dispatched, b.quantity - a.quantity + COALESCE(units, 0) AS unexplained
FROM held a JOIN held b
    ON b.stock_date = a.stock_date + 1 AND a.product_id = b.product_id AND a.warehouse_id = b.warehouse_id
LEFT JOIN sent s ON s.stock_date = a.stock_date AND s.product_id = a.product_id AND s.warehouse_id = a.warehouse_id
WHERE a.stock_date BETWEEN DATE '2026-06-24' AND DATE '2026-06-29' AND a.quantity IS NOT NULL AND b.quantity IS NOT NULL
"""
