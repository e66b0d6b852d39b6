"""Structured Streaming jobs over the sales topic.

Each job takes a streaming DataFrame of broker records (a topic read, or
recorded broker files replayed as a stream) and a folder for its
checkpoint and output. Aggregates keep their running state in Spark's
checkpointed state store and write changed keys in update mode to a
:class:`~stockpile.streaming.changelog.ChangeLog`, so a restart resumes
from the last committed batch and replays apply exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockpile.functions.sales_json import SALE_FIELDS, decode_sales
from stockpile.streaming.changelog import ChangeLog

DRAIN = {"availableNow": True}

# Batches between snapshots of a change log.
COMPACT_EVERY = 50


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: its checkpoint and its output, side by side."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root.rstrip('/')}/output"


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or DRAIN)).start()


def decoded_sales(records: DataFrame) -> DataFrame:
    """Typed sale rows (transaction_id, product_id, quantity, timestamp), one per message.

    The schema is fixed; key, topic, partition, offset and broker time are dropped.
    """
    return decode_sales(records)


def start_decoded_sales(
    records: DataFrame, paths: StreamPaths, trigger: dict | None = None
) -> StreamingQuery:
    """Append every decoded message to a Parquet folder (the file sink is exactly-once)."""
    writer = (
        decoded_sales(records)
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.output)
        .outputMode("append")
    )
    return _start(writer, trigger)


def read_decoded_sales(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """What :func:`start_decoded_sales` has committed so far."""
    return spark.read.parquet(paths.output)


def sales_totals(records: DataFrame) -> DataFrame:
    """Streaming aggregate: units sold per decoded product_id (NULL codes form one group)."""
    sales = decode_sales(records)
    return sales.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_sales"))


def start_sales_totals(
    records: DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep running units sold per product; changed totals go to the change log."""
    log = ChangeLog(paths.output, ["product_id"], compact_every)
    writer = (
        sales_totals(records)
        .writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(log.write_batch)
    )
    return _start(writer, trigger)


def read_sales_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current running totals: one row per product_id."""
    return ChangeLog(paths.output, ["product_id"]).latest(spark)


def first_deliveries(records: DataFrame) -> DataFrame:
    """Streaming aggregate: per non-NULL transaction_id, its earliest delivery.

    Earliest means smallest (broker timestamp, partition, offset); ``min``
    over a struct compares fields in that order. The state store holds one
    row per transaction seen: the de-duplication state. Messages without a
    transaction id form one group, which combines on the map side and is
    dropped after the aggregate.

    Of a table, the messages are shuffled before they are compared: few are
    delivered twice, and each task that reads a file would otherwise sort all of its messages.
    """
    sales = decode_sales(records, keep=["timestamp", "partition", "offset"])
    if not records.isStreaming:
        sales = sales.where(F.col("transaction_id").isNotNull()).repartition("transaction_id")
    first = F.min(
        F.struct(
            F.col("broker_timestamp"),
            F.col("partition"),
            F.col("offset"),
            *[F.col(c) for c in SALE_FIELDS if c != "transaction_id"],
        )
    ).alias("_first")
    return (
        sales.groupBy("transaction_id")
        .agg(first)
        .where(F.col("transaction_id").isNotNull())
        .select(
            "transaction_id",
            *[F.col(f"_first.{c}").alias(c) for c in SALE_FIELDS if c != "transaction_id"],
            F.col("_first.broker_timestamp").alias("broker_time"),
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
        )
    )


def first_deliveries_within(records: DataFrame, horizon: str) -> DataFrame:
    """De-duplication with bounded state: repeats are assumed to arrive within ``horizon`` of the first.

    Each transaction id is remembered until the broker-time watermark has
    passed its first delivery by ``horizon`` (``dropDuplicatesWithinWatermark``),
    so state no longer grows with the whole history. The first delivery
    processed is kept; a repeat arriving later than ``horizon`` would be
    kept again.
    """
    sales = decode_sales(records, keep=["timestamp", "partition", "offset"])
    return (
        sales.where(F.col("transaction_id").isNotNull())
        .withWatermark("broker_timestamp", horizon)
        .dropDuplicatesWithinWatermark(["transaction_id"])
        .select(
            *SALE_FIELDS,
            F.col("broker_timestamp").alias("broker_time"),
            "partition",
            "offset",
        )
    )


def start_dedup(
    records: DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    horizon: str | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Drop repeated deliveries, keeping the first delivery of every transaction.

    Without ``horizon`` the result is exact (earliest delivery by broker
    time, partition, offset) and the state keeps every transaction id; with
    it the state is bounded (see :func:`first_deliveries_within`) and new
    transactions are appended as they are first seen.
    """
    log = ChangeLog(paths.output, ["transaction_id"], compact_every)
    if horizon is None:
        stream = first_deliveries(records).writeStream.outputMode("update")
    else:
        stream = first_deliveries_within(records, horizon).writeStream.outputMode("append")
    writer = stream.option("checkpointLocation", paths.checkpoint).foreachBatch(log.write_batch)
    return _start(writer, trigger)


def read_dedup(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per distinct transaction: (transaction_id, product_id, quantity, timestamp)."""
    rows = ChangeLog(paths.output, ["transaction_id"]).latest(spark)
    return rows.select(*SALE_FIELDS)


def hourly_totals(records: DataFrame, window: str = "1 hour", lateness: str | None = None) -> DataFrame:
    """Streaming aggregate: units and messages per product per event-time window.

    Without ``lateness`` no watermark is set: a message arriving days late
    still updates its own window, and every window stays in state. With
    ``lateness`` (for example ``"3 days"``) windows that end before the
    event-time watermark are evicted from state; messages within
    ``lateness`` are always counted, later ones may be dropped.
    """
    sales = decode_sales(records)
    if lateness is not None:
        sales = sales.withWatermark("timestamp", lateness)
    grouped = sales.groupBy(F.window("timestamp", window).alias("w"), "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("messages"),
    )
    return grouped.where(F.col("w").isNotNull() & F.col("product_id").isNotNull()).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "product_id",
        "units",
        "messages",
    )


def start_hourly_totals(
    records: DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    lateness: str | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep per-hour, per-product unit totals; changed windows go to the change log."""
    log = ChangeLog(paths.output, ["window_start", "product_id"], compact_every)
    writer = (
        hourly_totals(records, lateness=lateness)
        .writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(log.write_batch)
    )
    return _start(writer, trigger)


def read_hourly_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current per-hour totals: (window_start, window_end, product_id, units, messages)."""
    rows = ChangeLog(paths.output, ["window_start", "product_id"]).latest(spark)
    return rows.select("window_start", "window_end", "product_id", "units", "messages")
