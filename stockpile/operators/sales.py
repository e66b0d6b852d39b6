"""Sales-side aggregates and date windows.

Every aggregate here is a ``groupBy().agg()`` of built-in functions, so
Spark plans a partial aggregate before the shuffle and a final one after
it. That is what keeps the hot product (a large share of all sales rows)
from overloading one task: each map task sends one partial row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Percentiles reported for the turnover distribution.
TURNOVER_PERCENTILES = (0.5, 0.9, 0.99)


def as_of_date(as_of: str | dt.date | dt.datetime) -> dt.date:
    """The calendar date of ``as_of`` (a date, a datetime, or ISO text)."""
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of)[:10])


def as_of_instant(as_of: str | dt.date | dt.datetime) -> dt.datetime:
    """``as_of`` as a UTC instant; a bare date means midnight UTC."""
    if isinstance(as_of, dt.datetime):
        return as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)
    text = str(as_of)
    if len(text) <= 10:
        return as_of_instant(dt.date.fromisoformat(text))
    parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return as_of_instant(parsed)


def sales_by_product(sales: DataFrame, key: str = "product_id") -> DataFrame:
    """``total_sales`` = sum of ``quantity`` per product; NULL quantities ignored, NULL codes one group."""
    return sales.groupBy(key).agg(F.sum("quantity").cast("bigint").alias("total_sales"))


def sales_since(
    sales: DataFrame, as_of, days: int = 365, date_col: str = "transaction_date"
) -> DataFrame:
    """Sales dated on or after ``as_of`` minus ``days`` (boundary day kept, no upper bound).

    The bound is a date literal, so Parquet and JDBC scans receive it as a
    pushed filter.
    """
    start = as_of_date(as_of) - dt.timedelta(days=days)
    return sales.where(F.col(date_col) >= F.lit(start))


def sales_before(sales: DataFrame, as_of, days: int, date_col: str = "transaction_date") -> DataFrame:
    """Sales of the ``days`` days before ``as_of``; those of that day and later are left out."""
    return sales_since(sales, as_of, days, date_col).where(F.col(date_col) < F.lit(as_of_date(as_of)))


def transactions_since(
    transactions: DataFrame, as_of, days: int = 30, ts_col: str = "date"
) -> DataFrame:
    """Transactions strictly after ``as_of`` minus ``days``, time of day kept, no upper bound."""
    start = as_of_instant(as_of) - dt.timedelta(days=days)
    return transactions.where(F.col(ts_col) > F.lit(start))


def daily_sales_by_product(sales: DataFrame) -> DataFrame:
    """Units and sale rows per (transaction_date, product_id); NULL is a value in either key."""
    return sales.groupBy("transaction_date", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def approx_distinct_products_per_day(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products sold per dated day.

    Sketches merge across tasks, so the per-day state shuffled is a fixed
    number of registers regardless of how many rows a day has.
    """
    return (
        sales.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(F.approx_count_distinct("product_id", rsd).alias("distinct_products"))
    )


def approx_percentiles(
    values: DataFrame,
    column: str,
    percentiles: tuple[float, ...] = TURNOVER_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per percentile: an approximate quantile of ``column``'s non-NULL values.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the count.
    The value is NULL when there are no values.
    """
    wanted = F.array(*[F.lit(float(p)) for p in percentiles])
    summary = values.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(F.col(column), wanted, accuracy).alias("_q")
    )
    exploded = summary.select(F.posexplode(wanted).alias("_i", "percentile"), "_q")
    return exploded.select(
        "percentile", F.try_element_at("_q", F.col("_i") + 1).alias(column)
    )


def active_only(customers: DataFrame, flag: str = "is_active") -> DataFrame:
    """Rows whose ``flag`` is TRUE; FALSE and NULL are dropped."""
    return customers.where(F.col(flag))


def monthly_channel_sales(sales: DataFrame) -> DataFrame:
    """Units, revenue (quantity x unit price) and sale rows per calendar month and sales channel.

    Rows without a date are left out, and a sale loaded twice counts once; returns (negative quantities) reduce
    units and revenue.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    revenue = F.col("quantity").cast("decimal(20,2)") * F.col("unit_price")
    return (
        sales.where(F.col("transaction_date").isNotNull())
        .transform(each_sale_once)
        .groupBy(month, "channel")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(revenue).cast("decimal(38,2)").alias("revenue"),
            F.count(F.lit(1)).alias("sale_rows"),
        )
    )


def each_sale_once(sales: DataFrame) -> DataFrame:
    """One row per ``sale_id``.

    Hardly any sale repeats, so rows are shuffled before they are compared:
    each task that reads a file would otherwise sort all its sales to drop next to none.
    """
    return sales.repartition("sale_id").dropDuplicates(["sale_id"])
