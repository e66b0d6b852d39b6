"""Keyed merges of customer versions into a customer master, or into a history of all versions, stored as Parquet.

The master is a Parquet folder hash-partitioned into ``bucket=<n>``
sub-folders by customer id. A merge:

1. reduces the incoming changes to the newest version per customer (a
   partial + final aggregate, so a customer with many versions is combined
   on the map side);
2. finds the buckets those customers fall in, and reads only those buckets
   of the current master (partition pruning);
3. keeps, per customer, the newest of the master row and the change;
4. range-partitions the result on (bucket, row hash), so the rewrite runs
   in as many tasks as the cluster has slots, checkpoints it (so it no
   longer reads the folder it is about to replace) and overwrites just the
   touched buckets (dynamic partition overwrite).

A rerun with the same input produces the same rows; untouched buckets are
never rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpile.operators.layout import balanced_by_range, estimated_parts


# Least buckets of a new master; larger first loads get one for every 128 MiB.
LEAST_BUCKETS = 16

# Hidden folder beside the buckets recording the master's bucket count.
LAYOUT_FOLDER = "_layout"


def newest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col`` (NULL loses to any value).

    Ties on the version are broken by the remaining columns, so the pick is
    deterministic. ``max`` over a struct compares fields left to right.
    """
    others = [c for c in df.columns if c not in (key, version_col)]
    ranked = F.struct(
        F.col(version_col).isNotNull().alias("_has_version"),
        F.col(version_col).alias(version_col),
        *[F.col(c) for c in others],
    )
    best = df.groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}") for c in df.columns])


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """The customer master without its bucket column."""
    return spark.read.parquet(path).drop("bucket")


def _bucket_count(spark: SparkSession, master_path: str, requested: int | None, first_load: DataFrame) -> int:
    """The master's recorded bucket count; a new master records ``requested``, or one that fits its first load.

    It is recorded before any data, so an interrupted first load leaves no
    master whose buckets a later merge would look for in the wrong place.
    """
    try:
        recorded = spark.read.json(f"{master_path}/{LAYOUT_FOLDER}").first()["buckets"]
    except AnalysisException:
        recorded = None
    if recorded is not None:
        if requested is not None and requested != recorded:
            raise ValueError(f"master at {master_path} has {recorded} buckets, not {requested}")
        return int(recorded)
    buckets = requested or max(LEAST_BUCKETS, estimated_parts(first_load))
    layout = spark.createDataFrame([(buckets,)], "buckets int")
    layout.write.mode("overwrite").json(f"{master_path}/{LAYOUT_FOLDER}")
    return buckets


def with_validity(versions: DataFrame, key: str = "customer_id", version_col: str = "updated_at") -> DataFrame:
    """Distinct versions with the time until which each is valid.

    ``valid_to`` is the next later ``version_col`` of the same key, NULL for
    the latest version. A NULL ``version_col`` is earlier than any other.
    """
    order = F.coalesce(F.unix_micros(version_col), F.lit(-(2**62)))
    later = Window.partitionBy(key).orderBy(order.desc()).rangeBetween(Window.unboundedPreceding, -1)
    dated = versions.distinct().withColumn("valid_to", F.min(version_col).over(later))
    return dated.withColumn("is_current", F.col("valid_to").isNull())


def merge_customers(
    spark: SparkSession,
    changes: DataFrame,
    master_path: str,
    key: str = "customer_id",
    version_col: str = "updated_at",
    buckets: int | None = None,
) -> DataFrame:
    """Merge ``changes`` into the master at ``master_path`` (created if absent); returns the master."""
    return _merge(spark, changes, master_path, key, lambda rows: newest_per_key(rows, key, version_col), buckets)


def merge_history(
    spark: SparkSession,
    versions: DataFrame,
    history_path: str,
    key: str = "customer_id",
    version_col: str = "updated_at",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``versions`` to the history at ``history_path`` (created if absent); returns the history.

    Every version is kept once, with the time it was valid. Versions may
    arrive in any order and more than once.
    """
    return _merge(spark, versions, history_path, key, lambda rows: with_validity(rows, key, version_col), buckets)


def _merge(
    spark: SparkSession,
    changes: DataFrame,
    master_path: str,
    key: str,
    resolve: Callable[[DataFrame], DataFrame],
    buckets: int | None,
) -> DataFrame:
    """Rewrite the buckets that ``changes`` touch with what ``resolve`` makes of their old and new rows.

    The bucket count is fixed when the master is created and recorded
    beside it, so later merges always look in the right buckets.
    """
    buckets = _bucket_count(spark, master_path, buckets, changes)
    incoming = resolve(changes).withColumn("bucket", _bucket(key, buckets))
    columns = changes.columns
    exists = _exists(spark, master_path)
    if exists:
        # At most one number per bucket: as literals they prune the master's folders.
        touched = [row.bucket for row in incoming.select("bucket").distinct().collect()]
        current = spark.read.parquet(master_path).where(F.col("bucket").isin(touched))
        combined = resolve(current.select(*columns).unionByName(incoming.select(*columns))).withColumn(
            "bucket", _bucket(key, buckets)
        )
    else:
        touched = range(buckets)
        combined = incoming
    # Contiguous ranges of (bucket, row hash): every task writes one or two
    # bucket folders, and a large bucket is written by several tasks.
    parts = max(1, len(touched), estimated_parts(combined))
    combined = balanced_by_range(combined, parts, ["bucket"])
    if exists:
        # The merged rows are read from the folder about to be overwritten:
        # checkpoint them first so the overwrite does not delete its own input.
        combined = combined.checkpoint(eager=True)
    (
        combined.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(master_path)
    )
    return read_master(spark, master_path)
