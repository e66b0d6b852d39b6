"""Stored summaries of the sales history: distinct buyers per day, and daily totals that are kept up to date.

Both leave the summaries of unchanged days as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.operators.sales import each_sale_once

#: Sketches have 2 to this power registers, for a standard error of about 0.6 %.
SKETCH_BITS = 15


def write_buyer_summaries(sales: DataFrame, target: str, days: Sequence[dt.date] | None = None) -> None:
    """Write one HyperLogLog sketch of the buyers of each day, replacing only the summaries of those days.

    ``days`` are the new or corrected ones, by default all that have sales. One
    of them that has no sales any more gets an empty summary.
    """
    dated = sales.where(F.col("transaction_date").isNotNull())
    if days is not None:
        dated = dated.where(F.col("transaction_date").isin(list(days)))
    buyers = F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")
    daily = dated.groupBy(F.col("transaction_date").alias("day")).agg(buyers)
    if days is not None:
        daily = sales.sparkSession.createDataFrame([(day,) for day in set(days)], "day date").join(daily, "day", "left")
    # Sketches are small but every day is a folder of its own, so the days are dealt over all cores.
    cores = sales.sparkSession.sparkContext.defaultParallelism
    writer = daily.repartitionByRange(cores, "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(target)


def active_buyers(periods: DataFrame, target: str) -> DataFrame:
    """Estimated distinct buyers of each period ``(last_day, days)``, from the stored summaries alone."""
    stored = periods.sparkSession.read.schema("buyers binary, day date").parquet(target)
    first = F.date_sub("last_day", F.col("days") - 1)
    wanted = periods.select("last_day", "days", F.explode(F.sequence(first, "last_day")).alias("day"))
    merged = wanted.join(stored, "day").groupBy("last_day", "days").agg(F.hll_union_agg("buyers").alias("buyers"))
    found = periods.join(merged, ["last_day", "days"], "left")
    return found.select("last_day", "days", F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).cast("long").alias("buyers"))


def day_digests(sales: DataFrame) -> DataFrame:
    """Number of rows of each day and a sum of their hashes; NULL is a day. Equal days have equal digests."""
    row = F.xxhash64("sale_id", "product_id", "quantity", "unit_price").cast("decimal(38,0)")
    return sales.groupBy(F.col("transaction_date").alias("day")).agg(F.count("*").alias("n"), F.sum(row).alias("digest"))


def daily_totals(sales: DataFrame) -> DataFrame:
    """Sales, units and revenue per day and product, each sale once; NULL is a value in either key."""
    revenue = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return (
        sales.transform(each_sale_once)
        .groupBy("transaction_date", "product_id")
        .agg(
            F.count("*").alias("sales"),
            F.sum("quantity").alias("units"),
            F.sum(revenue).cast("decimal(38,2)").alias("revenue"),
        )
    )


def _calendar(spark: SparkSession, target: str) -> tuple[int, DataFrame]:
    """The newest version of the totals, and for each day its digest and the version that holds its totals."""
    try:
        calendars = spark.read.parquet(f"{target}/calendar")
    except AnalysisException:
        return 0, spark.createDataFrame([], "day date, n long, digest decimal(38,0), held_by int")
    newest = calendars.agg(F.max("version")).first()[0]
    return newest, calendars.where(F.col("version") == newest).drop("version")


def refresh_daily_totals(sales: DataFrame, target: str) -> DataFrame:
    """Bring the daily totals under ``target`` up to date with ``sales``, the whole history as it is now; returns them.

    Days are compared by digests, and only those that differ are summed and
    written, as a new version. The calendar of all days is written last. A run
    that ends before leaves the former totals in force and is made good by the
    next one; the same history again writes nothing.
    """
    spark = sales.sparkSession
    version, known = _calendar(spark, target)
    old = known.select(*(F.col(c).alias(f"old_{c}") for c in known.columns))
    # One row for each calendar day; a day that has lost all its sales stays, with none.
    days = day_digests(sales).join(old, F.col("day").eqNullSafe(F.col("old_day")), "full").select(
        F.coalesce("day", "old_day").alias("day"), F.coalesce("n", F.lit(0)).alias("n"), "digest", "old_held_by",
        (F.coalesce("n", F.lit(0)) == F.coalesce("old_n", F.lit(0))).alias("as_many"),
        F.col("digest").eqNullSafe(F.col("old_digest")).alias("alike"),
    ).persist()
    changed = days.where("not (as_many and alike)").select("day")
    if not changed.isEmpty():
        version += 1
        renewed = sales.join(changed, F.col("transaction_date").eqNullSafe(F.col("day")), "left_semi")
        daily_totals(renewed).write.mode("overwrite").parquet(f"{target}/totals/version={version}")
        held_by = F.when(F.expr("as_many and alike"), F.col("old_held_by")).otherwise(version).alias("held_by")
        days.select("day", "n", "digest", held_by).coalesce(1).write.mode("overwrite").parquet(
            f"{target}/calendar/version={version}"
        )
    days.unpersist()
    return read_daily_totals(spark, target)


def read_daily_totals(spark: SparkSession, target: str) -> DataFrame:
    """The current totals: each day's from the version that last changed it."""
    _, calendar = _calendar(spark, target)
    try:
        totals = spark.read.parquet(f"{target}/totals")
    except AnalysisException:
        schema = "transaction_date date, product_id string, sales long, units long, revenue decimal(38,2)"
        return spark.createDataFrame([], schema)
    current = (F.col("version") == F.col("held_by")) & F.col("transaction_date").eqNullSafe(F.col("day"))
    return totals.join(calendar.select("day", "held_by"), current, "left_semi").drop("version")
