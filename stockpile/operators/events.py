"""Checks on raw sale messages: incomplete messages and late deliveries.

Both work on a table of broker records (topic, partition, offset,
timestamp, value, ...) and equally on a stream of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.functions.sales_json import SALE_FIELDS, decode_sales, is_complete_sale

BROKER_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def malformed_messages(records: DataFrame) -> DataFrame:
    """Messages whose decoded sale lacks any field: (topic, partition, offset, broker_time, value text)."""
    decoded = decode_sales(records, keep=BROKER_COLUMNS)
    return decoded.where(~is_complete_sale()).select(
        "topic",
        "partition",
        "offset",
        F.col("broker_timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("value"),
    )


def complete_sales(records: DataFrame) -> DataFrame:
    """The decoded sales of messages that decode completely; the counterpart of the quarantine."""
    return decode_sales(records).where(is_complete_sale()).select(*SALE_FIELDS)


def late_messages(records: DataFrame, max_lag_seconds: float = 3600) -> DataFrame:
    """Messages whose broker time exceeds the sale's own time by more than ``max_lag_seconds``.

    Messages with no decodable sale time never qualify.
    """
    decoded = decode_sales(records, keep=["partition", "offset", "timestamp"])
    lag = (F.unix_micros("broker_timestamp") - F.unix_micros("timestamp")) / F.lit(1e6)
    return decoded.where(lag > F.lit(float(max_lag_seconds))).select(
        "partition",
        "offset",
        "transaction_id",
        "product_id",
        "quantity",
        F.col("timestamp").alias("event_time"),
        F.col("broker_timestamp").alias("broker_time"),
        lag.cast("double").alias("lag_seconds"),
    )
