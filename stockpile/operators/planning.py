"""Figures for purchasing, accounts and warehouse planning. A sale loaded twice counts once in all of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpile.operators.inventory import ratio
from stockpile.operators.sales import each_sale_once

#: Weight of a 30-day period against the one after it in the demand forecast.
DECAY = 0.9
PERIOD = 30


def abc_classes(sales: DataFrame) -> DataFrame:
    """Products classed by the share of revenue that better-selling products earn: A below 80 %, B below 95 %, else C.

    The running total over all products is taken in two steps: over revenue
    bands (about 50,000 at most, each 0.2 % wide), then within each band over
    its distinct revenues. No task sees the whole product list.
    """
    revenue = F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(38,2)")
    complete = F.col("product_id").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    products = sales.where(complete).transform(each_sale_once).groupBy("product_id").agg(revenue.alias("revenue"))
    band = F.floor(F.log(F.col("revenue").cast("double")) * 500)
    levels = (
        products.where("revenue > 0").groupBy("revenue").agg(F.sum("revenue").alias("earned")).withColumn("band", band)
    )
    higher = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = levels.groupBy("band").agg(F.sum("earned").alias("in_band"))
    bands = bands.select("band", F.sum("in_band").over(higher).alias("above_band"))
    better = Window.partitionBy("band").orderBy(F.desc("revenue")).rowsBetween(Window.unboundedPreceding, -1)
    above = levels.join(bands, "band").select(
        "revenue",
        (F.coalesce("above_band", F.lit(0)) + F.coalesce(F.sum("earned").over(better), F.lit(0))).alias("above"),
    )
    total = levels.select(F.sum("earned")).scalar()
    share = F.when(F.col("revenue") > 0, F.col("above").cast("double") / total.cast("double")).when(total > 0, F.lit(1.0))
    # The limits are compared in exact decimals, as a quotient just at a limit may be rounded to either side.
    grade = F.when(5 * F.col("above") < 4 * total, "A").when(20 * F.col("above") < 19 * total, "B").otherwise("C")
    return products.join(above, "revenue", "left").select(
        "product_id", "revenue", share.alias("share_above"), grade.alias("class")
    )


def inventory_valuation(inventory: DataFrame, prices: DataFrame) -> DataFrame:
    """Stock value per warehouse at current prices, and the units that have no price; equal stock rows count once."""
    held = inventory.distinct().groupBy("warehouse_id", "product_id").agg(F.sum("quantity").alias("units"))
    priced = held.join(prices.select("product_id", "current_price"), "product_id", "left")
    value = F.sum(F.col("units").cast("decimal(20,0)") * F.col("current_price")).cast("decimal(38,2)")
    unpriced = F.sum(F.when(F.col("current_price").isNull(), F.col("units")))
    return priced.groupBy("warehouse_id").agg(
        value.alias("stock_value"), F.coalesce(unpriced, F.lit(0)).cast("bigint").alias("unpriced_units")
    )


def warehouse_sales_velocity(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Units sold per week (from Monday) by the stores that each warehouse supplies.

    Sales of stores without a known warehouse form the NULL warehouse; sales without a date are left out.
    """
    weekly = (
        sales.where(F.col("transaction_date").isNotNull())
        .transform(each_sale_once)
        .groupBy("store_id", F.trunc("transaction_date", "week").alias("week_start"))
        .agg(F.sum("quantity").alias("units"))
    )
    supplied = weekly.join(stores.select("store_id", "warehouse_id"), "store_id", "left")
    return supplied.groupBy("warehouse_id", "week_start").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units")
    )


def demand_forecast(sales: DataFrame, start: dt.date) -> DataFrame:
    """Units each product should sell in the 30 days from ``start``, with a backtest on the 30 days before.

    The forecast is a weighted mean of the product's 30-day totals since its
    first sale, each period weighing 0.9 of the one after it; it is never
    below zero. ``backtest_units`` is what the same method, knowing only
    earlier sales, expected for the days that sold ``actual_units``.
    """
    recent = start - dt.timedelta(days=PERIOD)

    def expected(origin: dt.date) -> Column:
        age = F.floor((F.datediff(F.lit(origin), "transaction_date") - 1) / PERIOD)
        known = F.col("transaction_date") < F.lit(origin)
        units = F.sum(F.when(known, F.col("quantity") * F.pow(F.lit(DECAY), age)))
        weights = (1 - F.pow(F.lit(DECAY), F.max(F.when(known, age)) + 1)) / (1 - DECAY)
        return F.greatest(F.coalesce(units / weights, F.lit(0.0)), F.lit(0.0))

    sold = F.sum(F.when(F.col("transaction_date") >= F.lit(recent), F.col("quantity")))
    return (
        sales.where(F.col("product_id").isNotNull() & (F.col("transaction_date") < F.lit(start)))
        .transform(each_sale_once)
        .groupBy("product_id")
        .agg(
            expected(start).alias("forecast_units"),
            expected(recent).alias("backtest_units"),
            F.coalesce(sold, F.lit(0)).cast("bigint").alias("actual_units"),
        )
    )


def reconcile_sales(streamed: DataFrame, booked: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Units per day and product in the sales stream against those in the sales history.

    ``streamed`` holds one row per transaction with the instant of the sale; its UTC day counts.
    Spaces around product codes are ignored.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    none = F.lit(0).cast("bigint")
    units = F.coalesce(F.col("quantity").cast("bigint"), none)
    code = F.trim("product_id").alias("product_id")
    sides = streamed.select(day.alias("day"), code, units.alias("streamed"), none.alias("booked")).unionByName(
        booked.transform(each_sale_once).select(
            F.col("transaction_date").alias("day"), code, none.alias("streamed"), units.alias("booked")
        )
    )
    totals = (
        sides.where(F.col("day").between(F.lit(first), F.lit(last)))
        .groupBy("day", "product_id")
        .agg(F.sum("streamed").alias("streamed_units"), F.sum("booked").alias("booked_units"))
    )
    return totals.withColumn("difference", F.col("streamed_units") - F.col("booked_units"))
