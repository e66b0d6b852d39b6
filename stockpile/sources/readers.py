"""Readers for the source systems.

A source is a Spark data source format plus options (and optionally a
path), so production connectors (JDBC, a warehouse connector, object-store
Parquet, a message broker) and local Parquet copies of the same tables go
through the same code. Every filter is a DataFrame predicate against a
literal, so Catalyst pushes it into the scan (``PushedFilters`` for
Parquet, a ``WHERE`` clause for JDBC) instead of the reader fetching
everything.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockpile.functions.sales_json import BROKER_RECORD_SCHEMA
from stockpile.operators.quality import gate_inventory
from stockpile.operators.sales import active_only, sales_since, transactions_since


@dataclass(frozen=True)
class Source:
    """A readable table: a data source format, its options and an optional path."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None

    def load(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        reader = spark.read.format(self.format).options(**dict(self.options))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path) if self.path else reader.load()


def parquet_table(root: str, name: str) -> Source:
    """The Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return Source("parquet", {}, f"{root.rstrip('/')}/{name}.parquet")


def jdbc_table(
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> Source:
    """A database table read over JDBC.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that run in parallel on the
    executors; without them the whole table comes through one connection.
    """
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    if driver is not None:
        options["driver"] = driver
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return Source("jdbc", options)


# Formats whose data does not change under a running job; other sources are snapshotted.
STABLE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "text")


def scan_inventory(
    spark: SparkSession, source: Source, threshold: float = 0.1, snapshot: bool | None = None
) -> DataFrame:
    """The whole stock table, refused when a column is over ``threshold`` NULL or a required one is missing.

    The NULL-share gate is one aggregate over the table; the required
    columns are product_id, quantity and timestamp. A live source (a
    database read over JDBC, by default) is first snapshotted with a
    reliable checkpoint, so the gate and every later use see the same rows
    and the database is read once.
    """
    df = source.load(spark)
    if snapshot is None:
        snapshot = source.format.lower() not in STABLE_FORMATS
    if snapshot:
        df = df.checkpoint(eager=True)
    return gate_inventory(df, threshold)


def recent_transactions(spark: SparkSession, source: Source, as_of, days: int = 30) -> DataFrame:
    """Store transactions strictly after ``as_of`` minus ``days``; rows after ``as_of`` stay."""
    return transactions_since(source.load(spark), as_of, days)


def active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Customers whose ``is_active`` is TRUE; versions and copies of a customer stay."""
    return active_only(source.load(spark))


def sales_history(spark: SparkSession, source: Source, as_of, days: int = 365) -> DataFrame:
    """Sales dated on or after ``as_of`` minus ``days``; later-dated rows stay."""
    return sales_since(source.load(spark), as_of, days)


def product_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The product catalog files (Parquet) as they are."""
    return spark.read.parquet(path)


def warehouse_layout(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sampling_ratio: float | None = None,
) -> DataFrame:
    """Warehouse layout files in JSON-lines form; the schema is inferred unless given.

    Inference makes a pass over the files (or over ``sampling_ratio`` of
    their lines); pass ``schema`` to skip it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    elif sampling_ratio is not None:
        reader = reader.option("samplingRatio", str(sampling_ratio))
    return reader.json(path)


def topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    batch_records: int = 10_000_000,
) -> DataFrame:
    """Broker records of ``topic`` as a stream (needs the Kafka connector on the classpath).

    A backlog is taken in micro-batches of at most ``batch_records``.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", str(batch_records))
        .load()
    )


def _stream_path(path: str) -> str:
    """File streams watch a folder; a single file is matched by a one-file glob."""
    if os.path.isfile(path) and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def recorded_topic_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    schema: T.StructType = BROKER_RECORD_SCHEMA,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Records captured to files, replayed as a stream; by default broker records, laid out as a topic read.

    The schema is fixed, never inferred. New files dropped into the folder
    are picked up by later triggers, in file order. A backlog is taken in
    micro-batches of so many files or bytes at most; bytes suit files of
    any size, as each micro-batch costs the same however little it brings.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(_stream_path(path))
