"""The daily batch and the main entry point.

Daily batch, for business date ``as_of``:

1. read the stock table and gate it (NULL share at most 10% in every
   column, product_id/quantity/timestamp present) before anything is written;
2. attach catalog attributes to every stock row and the last 30 days of
   sales per product, giving the turnover snapshot, written to
   ``daily_snapshots/<as_of>/inventory.parquet`` (a rerun replaces only
   that day);
3. price every catalog row and publish ``product_master``;
4. publish the active customers as ``customer_master`` (optionally masked).

Each output's NULL profile is counted while it is written (``observe``), so
monitoring costs no extra pass over the data.

Each output is its own Spark job; they are independent, so a failure of
a later write leaves the earlier ones complete and a rerun rewrites all
three the same way.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stockpile.functions.privacy import mask_pii
from stockpile.operators.inventory import inventory_turnover, inventory_with_products
from stockpile.operators.pricing import PriceClient, products_with_pricing
from stockpile.operators.runlog import ERROR_LOG_SCHEMA, EXECUTION_LOG_SCHEMA
from stockpile.operators.quality import observed_null_counts, observed_profile
from stockpile.operators.sales import active_only, sales_since
from stockpile.sinks.writers import append_log, snapshot_path, write_parquet
from stockpile.sources.readers import Source, scan_inventory
from stockpile.streaming.sales_stream import StreamPaths
from stockpile.streaming.stock import read_stock, start_realtime_stock

log = logging.getLogger(__name__)

# Personal columns hidden from consumers of the masked customer master.
PERSONAL_COLUMNS = ("name", "email", "phone", "address")

# Days of sales the daily turnover looks back over.
TURNOVER_DAYS = 30


@dataclass(frozen=True)
class DailySources:
    """Where the daily batch reads from."""

    inventory: Source
    catalog: Source
    sales: Source
    customers: Source
    prices: Source | PriceClient


@dataclass(frozen=True)
class DailyOutputs:
    """Where the three outputs were written, and the NULL profile of each, taken while writing."""

    snapshot: str
    product_master: str
    customer_master: str
    profiles: dict = field(default_factory=dict)


def _write_profiled(df: DataFrame, path: str, name: str, profiles: dict) -> str:
    """Write ``df`` to ``path`` and record its NULL profile, counted during the write itself."""
    watched, observation = observed_null_counts(df, f"profile_{name}")
    write_parquet(watched, path)
    profiles[name] = observed_profile(df.columns, observation)
    for column, rows, nulls, _ in profiles[name]:
        if nulls:
            log.info("%s: column %s has %d NULLs in %d rows", name, column, nulls, rows)
    return path


def turnover_snapshot(
    inventory: DataFrame, catalog: DataFrame, sales: DataFrame, as_of, days: int = TURNOVER_DAYS
) -> DataFrame:
    """Stock rows with catalog attributes, units sold in the last ``days`` days and turnover."""
    enriched = inventory_with_products(inventory, catalog)
    return inventory_turnover(enriched, sales_since(sales, as_of, days))


def product_master(catalog: DataFrame, prices: DataFrame | PriceClient) -> DataFrame:
    """Every catalog row with its current price."""
    return products_with_pricing(catalog, prices)


def customer_master(customers: DataFrame, masked: bool = False) -> DataFrame:
    """Active customers; with ``masked`` their personal columns are masked."""
    active = active_only(customers)
    return mask_pii(active, PERSONAL_COLUMNS) if masked else active


class StepTimer:
    """Times named steps and appends one ``execution_time`` record per step to a run-log table."""

    def __init__(self, spark: SparkSession, table: str | None):
        self.spark = spark
        self.table = table

    @contextmanager
    def step(self, function: str):
        started = time.perf_counter()
        yield
        if self.table:
            record = (
                "execution_time",
                function,
                time.perf_counter() - started,
                dt.datetime.now().isoformat(),
            )
            row = self.spark.createDataFrame([record], EXECUTION_LOG_SCHEMA)
            append_log(row, self.table, EXECUTION_LOG_SCHEMA)


def run_daily(
    spark: SparkSession,
    sources: DailySources,
    target_root: str,
    as_of,
    mask_customers: bool = False,
    metrics_table: str | None = None,
) -> DailyOutputs:
    """Run the daily batch and return where its three outputs were written.

    With ``metrics_table`` each step's duration is appended to that run-log
    table, which ``execution_summary`` and ``execution_daily`` read.
    """
    timer = StepTimer(spark, metrics_table)
    profiles: dict = {}
    with timer.step("gate_inventory"):
        inventory = scan_inventory(spark, sources.inventory, threshold=0.1)
    catalog = sources.catalog.load(spark)
    sales = sources.sales.load(spark)
    prices = sources.prices.load(spark) if isinstance(sources.prices, Source) else sources.prices

    root = target_root.rstrip("/")
    with timer.step("write_turnover_snapshot"):
        snapshot = _write_profiled(
            turnover_snapshot(inventory, catalog, sales, as_of),
            snapshot_path(root, as_of),
            "turnover_snapshot",
            profiles,
        )
    with timer.step("publish_product_master"):
        products = _write_profiled(
            product_master(catalog, prices), f"{root}/product_master", "product_master", profiles
        )
    with timer.step("publish_customer_master"):
        customers = _write_profiled(
            customer_master(sources.customers.load(spark), mask_customers),
            f"{root}/customer_master",
            "customer_master",
            profiles,
        )
    return DailyOutputs(snapshot, products, customers, profiles)


def error_record(error: BaseException, context: str | None) -> dict:
    """The error-log record of a failure: message, class name, local ISO time, context."""
    return {
        "error_message": str(error),
        "error_type": type(error).__name__,
        "timestamp": dt.datetime.now().isoformat(),
        "context": str(context),
    }


def log_error(spark: SparkSession, error: BaseException, context: str | None, table: str) -> None:
    """Append one failure record to the error-log table."""
    record = error_record(error, context)
    row = spark.createDataFrame([tuple(record[f.name] for f in ERROR_LOG_SCHEMA.fields)], ERROR_LOG_SCHEMA)
    append_log(row, table, ERROR_LOG_SCHEMA)


def run_main(
    spark: SparkSession,
    sources: DailySources,
    records: DataFrame,
    target_root: str,
    as_of,
    error_table: str = "pipeline_error_log",
    metrics_table: str | None = None,
    trigger: dict | None = None,
    load_inventory: Callable[[], DataFrame] | None = None,
    stream_root: str | None = None,
) -> DataFrame:
    """Run the daily batch once, then the live stock job until it stops; returns the live stock.

    Any failure is appended to ``error_table`` (with its context) and
    re-raised.
    """
    root = target_root.rstrip("/")
    try:
        run_daily(spark, sources, root, as_of, metrics_table=metrics_table)
        paths = StreamPaths(stream_root or f"{root}/real_time_state")
        output = f"{root}/real_time/inventory"
        loader = load_inventory or (lambda: scan_inventory(spark, sources.inventory, 0.1))
        query = start_realtime_stock(spark, records, loader, paths, output, trigger=trigger)
        query.awaitTermination()
        return read_stock(spark, output)
    except Exception as error:
        log_error(spark, error, "main run", error_table)
        raise
