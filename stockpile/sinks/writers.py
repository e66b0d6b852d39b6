"""Writers: Parquet folders, daily snapshots, bucketed and clustered catalog tables, log tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpile.operators.layout import (
    TARGET_PART_BYTES,
    balanced_by_range,
    date_parts,
    part_count,
    sortable_parts,
    zorder,
)
from stockpile.operators.sales import as_of_date
from stockpile.operators.schema import conform_schema


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] | None = None
) -> str:
    """Write ``df`` as a Parquet folder at ``path`` with save mode ``mode``; returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def snapshot_path(root: str, as_of, name: str = "inventory.parquet") -> str:
    """``<root>/daily_snapshots/<YYYY-MM-DD>/<name>`` for the day of ``as_of``."""
    return f"{root.rstrip('/')}/daily_snapshots/{as_of_date(as_of).isoformat()}/{name}"


def write_daily_snapshot(df: DataFrame, root: str, as_of, name: str = "inventory.parquet") -> str:
    """Write the day's snapshot folder, replacing only that day's folder on a rerun."""
    return write_parquet(df, snapshot_path(root, as_of, name), "overwrite")


def write_snapshots(
    df: DataFrame, root: str, date_col: str, days: Sequence[dt.date], staging_path: str, parts: int
) -> list[str]:
    """Write the rows of each of ``days`` as that day's snapshot; returns the snapshots' paths.

    All days are computed in one pass of ``parts`` write tasks, into the new
    folder ``staging_path``; each day is then copied from its own folder there. Snapshots of other days stay as they are.
    """
    spark = df.sparkSession
    staged = balanced_by_range(df, parts, [date_col]).withColumn("_day", F.col(date_col))
    write_parquet(staged, staging_path, "errorifexists", ["_day"])
    rows = spark.read.schema(staged.schema).parquet(staging_path)
    return [
        write_daily_snapshot(rows.where(F.col("_day") == F.lit(day)).drop("_day"), root, day) for day in sorted(days)
    ]


def save_bucketed(
    df: DataFrame, table: str, num_buckets: int, columns: Sequence[str]
) -> None:
    """Save a catalog table hash-bucketed and sorted on ``columns``; fails if the table exists.

    Later joins and aggregations on ``columns`` between tables bucketed the
    same way read the buckets as partitions and need no shuffle.

    Rows are first range-partitioned on their bucket number (the same
    ``pmod(hash(columns), num_buckets)`` Spark's bucketed writer uses),
    then on ``columns``, with a whole-row hash as tiebreak, into at least
    ``num_buckets`` tasks that can sort their rows in memory. A bucket is sorted across its
    files, and one holding a hot key is written by several tasks.
    """
    bucket = F.pmod(F.hash(*[F.col(c) for c in columns]), F.lit(num_buckets)).alias("_bucket")
    parts = max(num_buckets, sortable_parts(df))
    laid_out = balanced_by_range(df.withColumn("_bucket", bucket), parts, ["_bucket", *columns]).drop("_bucket")
    (
        laid_out.write.mode("errorifexists")
        .bucketBy(num_buckets, *columns)
        .sortBy(*columns)
        .saveAsTable(table)
    )


def save_zordered(
    df: DataFrame, table: str, columns: Sequence[str], files: int | None = None
) -> None:
    """Overwrite catalog table ``table`` with ``df`` clustered jointly on ``columns``.

    ``files`` defaults to the table's size over 128 MiB, or more for very many rows.
    """
    if files is None:
        files = sortable_parts(df)
    zorder(df, columns, files).write.mode("overwrite").format("parquet").saveAsTable(table)


def append_log(df: DataFrame, table: str, schema: T.StructType) -> None:
    """Conform records to the log ``schema`` and append them to catalog table ``table``.

    Appending creates the table on first use and never replaces rows.
    """
    conform_schema(df, schema).write.mode("append").format("parquet").saveAsTable(table)


def write_by_date(
    df: DataFrame,
    path: str,
    date_col: str,
    mode: str = "overwrite",
    target_bytes: int = TARGET_PART_BYTES,
) -> str:
    """Write ``df`` partitioned by year/month/day of ``date_col`` in files of about ``target_bytes``.

    The row set is range-partitioned on (year, month, day) into
    ``max(1, text volume / target_bytes)`` equal parts.
    Each task then writes about one target-size file into one or two date
    folders, a busy day is split over several tasks, and NULL dates land in
    the NULL partition.
    """
    parted = date_parts(df, date_col)
    laid_out = balanced_by_range(parted, part_count(df, target_bytes), ["year", "month", "day"])
    return write_parquet(laid_out, path, mode, ["year", "month", "day"])
