"""Queries over the two run logs: timed steps and failures.

Log timestamps are local ISO text in one zone, so text order is time
order and the first ten characters are the local date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Log record layouts, as the writers of the two logs produce them.
ERROR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("error_message", T.StringType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("context", T.StringType()),
    ]
)

EXECUTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("function", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Exception classes whose errors raise an alert by default.
ALERT_TYPES = ("ValueError", "RuntimeError")


def execution_summary(metrics: DataFrame) -> DataFrame:
    """Mean duration and executions per function, slowest first (NaN sorts first)."""
    return (
        metrics.groupBy("function")
        .agg(
            F.avg("duration").alias("avg_duration"),
            F.count(F.lit(1)).alias("executions"),
        )
        .orderBy(F.col("avg_duration").desc())
    )


def execution_daily(metrics: DataFrame) -> DataFrame:
    """Runs, mean and longest duration per function per local day of the log."""
    day = F.to_date(F.substring("timestamp", 1, 10)).alias("day")
    return metrics.groupBy("function", day).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("duration").alias("avg_duration"),
        F.max("duration").alias("max_duration"),
    )


def recent_errors(errors: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` newest log rows, newest first; 0 gives none, a negative limit is an error.

    Planned as a top-k (``TakeOrderedAndProject``): every task keeps its own
    ``limit`` best rows and only those reach the final merge.
    """
    if limit < 0:
        raise ValueError(f"limit must be zero or positive, got {limit}")
    others = [F.col(c) for c in errors.columns if c != "timestamp"]
    return errors.orderBy(F.col("timestamp").desc(), *others).limit(limit)


def alertable_errors(errors: DataFrame, types: Sequence[str] = ALERT_TYPES) -> DataFrame:
    """Log rows whose ``error_type`` is one of ``types`` (exact text; list subclasses explicitly)."""
    return errors.where(F.col("error_type").isin(list(types)))


def error_counts(errors: DataFrame) -> DataFrame:
    """Errors and first and last occurrence per error type."""
    return errors.groupBy("error_type").agg(
        F.count(F.lit(1)).alias("errors"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
