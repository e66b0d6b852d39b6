"""Shared fixtures: a local Spark session with a scratch checkpoint folder, and the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

# The business date of the test tables.
os.environ["STOCKPILE_AS_OF"] = "2026-07-01"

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
    "store_directory",
    "stock_archive",
    "sale_dispatches",
)


def data_dir(scale: str) -> str:
    """The folder of the test tables at ``scale`` (sf0.001, sf0.01, sf0.1, or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stockpile-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection in UTC with every source table as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
