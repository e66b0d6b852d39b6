"""Stock over time: turnover of archived days, and what changed between two of them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.operators.customers import utc_day
from stockpile.operators.inventory import inventory_with_products, ratio


def sold_before(sales: DataFrame, days: Iterable[dt.date], window: int = 30) -> DataFrame:
    """``stock_date, product_id, total_sales``: units sold in the ``window`` days before each of ``days``.

    Sales are summed per product and day first; each sum then counts for the
    wanted days that follow it within the window, ``window`` at most.
    """
    wanted = sorted(set(days))
    if not wanted:
        return sales.select(
            F.lit(None).cast("date").alias("stock_date"), "product_id", F.lit(None).cast("bigint").alias("total_sales")
        ).where(F.lit(False))
    sold = F.col("transaction_date")
    daily = (
        sales.where((sold >= F.lit(wanted[0] - dt.timedelta(days=window))) & (sold < F.lit(wanted[-1])))
        .groupBy("product_id", "transaction_date")
        .agg(F.sum("quantity").alias("units"))
    )
    counts_for = F.filter(
        F.array(*map(F.lit, wanted)), lambda day: (sold < day) & (sold >= F.date_sub(day, window))
    )
    return (
        daily.select("product_id", "units", F.explode(counts_for).alias("stock_date"))
        .groupBy("stock_date", "product_id")
        .agg(F.sum("units").cast("bigint").alias("total_sales"))
    )


def dated_turnover(archive: DataFrame, catalog: DataFrame, sales: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """The archived stock rows of ``days`` with catalog attributes, sales of the 30 days before and turnover."""
    days = list(days)
    stock = inventory_with_products(archive.where(F.col("stock_date").isin(days)), catalog)
    joined = stock.join(sold_before(sales, days), ["stock_date", "product_id"], "left")
    return joined.select(
        *stock.columns, "total_sales", ratio(F.col("total_sales"), F.col("quantity")).alias("turnover_ratio")
    )


def snapshot_changes(archive: DataFrame, sales: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Stock and turnover per product and warehouse on two days, and the change between them.

    Equal archive rows count once. A side without the pair is NULL, and so is
    a change with a NULL side.
    """

    def on(day: dt.date, value: str):
        return F.sum(F.when(F.col("stock_date") == F.lit(day), F.col(value))).cast("bigint")

    keyed = F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()
    stock = (
        archive.where(F.col("stock_date").isin([before, after]) & keyed)
        .distinct()
        .groupBy("product_id", "warehouse_id")
        .agg(on(before, "quantity").alias("quantity_before"), on(after, "quantity").alias("quantity_after"))
    )
    sold = (
        sold_before(sales, [before, after])
        .groupBy("product_id")
        .agg(on(before, "total_sales").alias("sold_before"), on(after, "total_sales").alias("sold_after"))
    )
    sides = stock.join(sold, "product_id", "left").select(
        *stock.columns,
        ratio(F.col("sold_before"), F.col("quantity_before")).alias("turnover_before"),
        ratio(F.col("sold_after"), F.col("quantity_after")).alias("turnover_after"),
    )
    return sides.select(
        "product_id",
        "warehouse_id",
        "quantity_before",
        "quantity_after",
        (F.col("quantity_after") - F.col("quantity_before")).alias("quantity_change"),
        "turnover_before",
        "turnover_after",
        (F.col("turnover_after") - F.col("turnover_before")).alias("turnover_change"),
    )


def stock_movements(archive: DataFrame, sales: DataFrame, dispatches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each day's stock, the next morning's and the units dispatched in between; ``unexplained`` is the rest.

    ``sales`` holds one row per transaction, and ``dispatches`` names its
    warehouse and time. Equal archive rows count once. Pairs without a quantity on
    either morning are left out. All three figures are summed in one aggregation,
    for which each archive row counts as that day's stock and as the day before's next.
    """
    key = ["product_id", "warehouse_id"]
    none = F.lit(None).cast("bigint")
    quantity = F.col("quantity").cast("bigint")
    mornings = F.col("stock_date").between(F.lit(first), F.lit(last + dt.timedelta(days=1)))
    held = archive.where(mornings & F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()).distinct()
    both = F.array(
        F.struct("stock_date", quantity.alias("held"), none.alias("next")),
        F.struct(F.date_sub("stock_date", 1).alias("stock_date"), none.alias("held"), quantity.alias("next")),
    )
    sent = sales.join(dispatches, "transaction_id").select(
        utc_day("dispatched_at").alias("stock_date"), *key, none.alias("held"), none.alias("next"), quantity.alias("units")
    )
    figures = (
        held.select(*key, none.alias("units"), F.inline(both))
        .unionByName(sent)
        .where(F.col("stock_date").between(F.lit(first), F.lit(last)))
        .groupBy("stock_date", *key)
        .agg(F.sum("held").alias("held"), F.sum("next").alias("next"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    )
    return figures.where("held is not null and next is not null").select(
        "stock_date", *key, F.col("held").alias("quantity"), F.col("next").alias("next_quantity"),
        F.col("units").alias("units_dispatched"), (F.col("next") - F.col("held") + F.col("units")).alias("unexplained"),
    )
