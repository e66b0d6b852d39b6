"""Sales read with the customer's data of that time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpile.operators.sales import each_sale_once


def utc_day(instant: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def versions_by_day(customers: DataFrame) -> DataFrame:
    """The version of each customer in force at the end of each day with a change, and the day that ends it.

    ``from_day`` is NULL for a version without ``updated_at``, which precedes
    all others, and ``until_day`` is NULL for the last. Of versions of the same
    instant the smallest segment counts, then FALSE before TRUE, NULL last.
    """
    latest = F.struct(
        F.coalesce(-F.unix_micros("updated_at"), F.lit(0)).alias("newest_first"),
        F.col("segment").isNull().alias("unnamed"), "segment",
        F.col("is_active").isNull().alias("unknown"), "is_active", "updated_at",
    )
    daily = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", utc_day("updated_at").alias("from_day"))
        .agg(F.min(latest).alias("version"))
    )
    days = Window.partitionBy("customer_id").orderBy(F.col("from_day").asc_nulls_first())
    return daily.select(
        F.col("customer_id"), "from_day", F.lead("from_day").over(days).alias("until_day"),
        "version.segment", "version.is_active", F.col("version.updated_at").alias("version_since"),
    )


def sales_with_customer_of_day(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sale once, with the segment and state of its customer on the day of the sale.

    At most one version of a customer is in force on a day, so the join keeps
    the number of sales. Both sides are shuffled by customer unless the versions are few
    enough to broadcast; adaptive execution then splits the sales of a customer
    who has very many. Sales without a customer match no version; they go by
    their own id, as they would all share one partition otherwise.
    """
    versions = versions_by_day(customers).withColumnRenamed("customer_id", "_customer")
    day = F.col("transaction_date")
    in_force = (
        (F.coalesce("customer_id", F.xxhash64("sale_id")) == F.col("_customer"))
        & F.col("customer_id").isNotNull()
        & (day >= F.coalesce("from_day", F.lit("0001-01-01").cast("date")))
        & (F.col("until_day").isNull() | (day < F.col("until_day")))
    )
    return each_sale_once(sales).join(versions, in_force, "left").drop("_customer", "from_day", "until_day")
