"""Physical layout: date parts, output sizing, multi-column clustering, caching.

Nothing here changes rows; these operators decide how rows are spread
over tasks and files so that later reads prune and later joins and
aggregations skip shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Target size of one output part, in bytes of cell text.
TARGET_PART_BYTES = 128 * 1024 * 1024

# Most rows that one task should have to sort.
SORTED_ROWS = 2_000_000

# The optimizer reports exabytes where it knows no size.
UNKNOWN_BYTES = 2**60

# Ranges per clustering column for each file along that column.
RANGES_PER_FILE = 8


def date_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Adds (or replaces) int columns year, month and day of ``date_col``; NULL gives three NULLs."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.year(d).cast("int"),
            "month": F.month(d).cast("int"),
            "day": F.dayofmonth(d).cast("int"),
        }
    )


def text_volume(df: DataFrame) -> int:
    """Total length of every cell's text form: one aggregate over the table."""
    lengths = [F.coalesce(F.length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns]
    row_total = sum(lengths[1:], lengths[0]) if lengths else F.lit(0)
    total = df.agg(F.sum(row_total.cast("long")).alias("v")).first()["v"]
    return int(total or 0)


def estimated_parts(df: DataFrame, target_bytes: int = TARGET_PART_BYTES) -> int:
    """How many parts of ``target_bytes`` the optimizer expects ``df`` to fill, from file sizes and without a scan.

    Rows that come from no file have no known size; their text is measured instead.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return part_count(df, target_bytes) if size >= UNKNOWN_BYTES else max(1, size // target_bytes)


def sortable_parts(df: DataFrame) -> int:
    """How many parts to cut ``df`` into where each is sorted by one task.

    Columnar files hold codes and numbers in a fraction of the memory that
    their rows take, so besides the size of the files the number of rows counts.
    """
    return max(estimated_parts(df), -(-df.count() // SORTED_ROWS))


def part_count(df: DataFrame, target_bytes: int = TARGET_PART_BYTES) -> int:
    """``max(1, floor(text volume / target_bytes))``."""
    return max(1, text_volume(df) // target_bytes)


def size_aware_repartition(
    df: DataFrame, columns: Sequence[str], target_bytes: int = TARGET_PART_BYTES
) -> DataFrame:
    """Hash-repartition on ``columns`` into parts of about ``target_bytes`` of text each.

    Rows equal on ``columns`` share a part, so a key holding a large share
    of the rows makes its part that large: prefer
    :func:`balanced_by_range` for writing files.
    """
    return df.repartition(part_count(df, target_bytes), *columns)


def balanced_by_range(df: DataFrame, parts: int, columns: Sequence[str]) -> DataFrame:
    """Range-partition on ``columns`` into ``parts`` of equal row counts.

    A deterministic hash of the whole row breaks ties, so one hot value of
    ``columns`` is split over several parts instead of filling one, and a
    retried task sees the same split.
    """
    tiebreak = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("_tiebreak")
    keyed = df.withColumn("_tiebreak", tiebreak)
    return keyed.repartitionByRange(parts, *columns, "_tiebreak").drop("_tiebreak")


def range_boundaries(
    df: DataFrame, column: str, buckets: int, samples_per_bucket: int = 200, seed: int = 17
) -> list:
    """Up to ``buckets`` ascending lower bounds that cut ``column``'s non-NULL values into equal ranges.

    The bounds are quantiles of a seeded random sample of about
    ``samples_per_bucket * buckets`` values: a count and a sampling scan of
    the one column, no shuffle, and a bounded number of values on the
    driver whatever the table size. A value holding a large share of the
    rows simply repeats in the sample and takes one range of its own. Works
    for any orderable type, text included.
    """
    values = df.select(F.col(f"`{column}`").alias("v")).where(F.col("v").isNotNull())
    total = values.count()
    if total == 0:
        return []
    fraction = min(1.0, samples_per_bucket * buckets / total)
    sample = sorted(r["v"] for r in values.sample(False, fraction, seed).collect())
    if not sample:
        return []
    return sorted({sample[(i * len(sample)) // buckets] for i in range(buckets)})


def bucket_index(value: Column, bounds: list) -> Column:
    """Index of the range that holds ``value``: a balanced tree of comparisons (log2 depth).

    NULL falls in range 0.
    """
    if not bounds:
        return F.lit(0)

    def build(lo: int, hi: int) -> Column:
        if hi - lo == 1:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value >= F.lit(bounds[mid]), build(mid, hi)).otherwise(build(lo, mid))

    return F.when(value.isNull(), F.lit(0)).otherwise(build(0, len(bounds)))


def interleave_bits(indexes: Sequence[Column], bits: int) -> Column:
    """Morton (Z-order) value: bit ``b`` of column ``j`` goes to bit ``b * n + j``."""
    n = len(indexes)
    z = F.lit(0).cast("long")
    for b in range(bits):
        for j, idx in enumerate(indexes):
            bit = F.shiftright(idx.cast("long"), b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * n + j))
    return z


def zorder(
    df: DataFrame,
    columns: Sequence[str],
    parts: int,
    buckets: int | None = None,
) -> DataFrame:
    """Cluster ``df`` jointly on ``columns``: range buckets per column, Morton-interleaved.

    Each column is cut into up to ``buckets`` equal-count ranges (by default
    several per file along the column, however many files there are) from
    sampled boundaries (so skewed and text columns cluster as well as
    uniform numbers), the range indexes are bit-interleaved into one Z
    value, and rows are range-partitioned into ``parts`` by that value and
    sorted within each part. Each output file then covers a compact box of
    the column space, and min/max statistics let filters on any one of the
    columns skip most files.
    """
    if not columns:
        raise ValueError("zorder needs at least one column")
    if buckets is None:
        buckets = RANGES_PER_FILE * math.ceil(parts ** (1 / len(columns)))
    bits = max(1, math.ceil(math.log2(max(2, buckets))))
    if bits * len(columns) > 63:
        raise ValueError("too many clustering columns for a 63-bit Z value")
    ranges = {
        f"_range_{i}": bucket_index(F.col(f"`{c}`"), range_boundaries(df, c, buckets)) for i, c in enumerate(columns)
    }
    # A column of its own for each range keeps one copy of its comparisons in the plan.
    keyed = df.withColumns(ranges).withColumn("_z", interleave_bits([F.col(c) for c in ranges], bits)).drop(*ranges)
    clustered = balanced_by_range(keyed, parts, ["_z"])
    return clustered.sortWithinPartitions("_z", *columns).drop("_z")


def cache_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register each table as a temp view, mark it cached, and return (view_name, row_count).

    Caching is lazy; evaluating the returned counts reads each view once
    and fills its cache (memory, spilling to disk).
    """
    counts = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        spark.catalog.cacheTable(name)
        counts.append(
            spark.table(name).agg(
                F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count")
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
