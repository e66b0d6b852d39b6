"""Sales reports for management: subtotals by category, and days that stand out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpile.operators.sales import each_sale_once

#: How many category levels have subtotals of their own.
LEVELS = 3
#: Weeks that show what is usual for a product on a weekday.
WEEKS = 9


def product_categories(catalog: DataFrame) -> DataFrame:
    """The category of each catalog id: that of the latest row, of several the smallest, NULL last."""
    latest = F.struct(F.coalesce(-F.unix_micros("updated_at"), F.lit(2**62)), F.col("category").isNull(), "category")
    rows = catalog.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("product_id")).agg(F.min(latest).alias("best"))
    return rows.select("product_id", "best.category")


def category_sales_subtotals(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units and revenue at every category level, by month and channel, by either and by neither.

    Sales are summed per product, month and channel before they meet the
    catalog, and per category before the levels are formed. ``all_months`` and
    ``all_channels`` tell a subtotal from the group of sales without a month or channel.
    """
    price = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    month = F.trunc("transaction_date", "month").alias("month")

    def summed(rows: DataFrame, keys: list[Column | str], units: str, revenue: Column | str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum(units).alias("units"), F.sum(revenue).cast("decimal(38,2)").alias("revenue"))

    sold = summed(sales.transform(each_sale_once), ["product_id", month, "channel"], "quantity", price)
    sold = sold.join(product_categories(catalog), "product_id", "left")
    sold = summed(sold, ["category", "month", "channel"], "units", "revenue")
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    path = F.slice(F.split("category", " > "), F.lit(1), F.col("level"))
    at_level = sold.select("*", levels).withColumn("category", F.when(F.col("level") > 0, F.array_join(path, " > ")))
    level, category, month, channel = (F.col(c) for c in ("level", "category", "month", "channel"))
    sets = [[level, category, month, channel], [level, category, month], [level, category, channel], [level, category]]
    none = F.lit(0).cast("decimal(38,2)")
    return at_level.groupingSets(sets, level, category, month, channel).agg(
        (F.grouping("month") == 1).alias("all_months"),
        (F.grouping("channel") == 1).alias("all_channels"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue").cast("decimal(38,2)"), none).alias("revenue"),
    )


def unusual_sales_days(
    sales: DataFrame, last_day: dt.date, least_difference: int = 10, spreads: int = 5
) -> DataFrame:
    """Days on which a product sold far more or less than usual for that weekday.

    Usual is the median of the same weekday in the nine weeks before, and the
    spread the median distance from it; days without sales count as 0. Judged
    are days up to ``last_day``, from nine weeks after the product's first sale on.

    A day without sales can only stand out if most of those weeks sold
    ``least_difference`` units or more. So only the weeks after such days are
    filled in, not the whole calendar of every product.
    """
    sold = (
        sales.where(F.col("product_id").isNotNull() & (F.col("transaction_date") <= F.lit(last_day)))
        .transform(each_sale_once)
        .groupBy("product_id", F.col("transaction_date").alias("day"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )
    weeks = F.sequence(F.lit(0), F.when(F.abs("units") >= least_difference, WEEKS).otherwise(0))
    filled = sold.select("product_id", "day", "units", F.explode(weeks).alias("week")).select(
        "product_id",
        F.date_add("day", F.col("week") * 7).alias("day"),
        F.when(F.col("week") == 0, F.col("units")).otherwise(0).alias("units"),
        F.when(F.col("week") == 0, F.col("day")).alias("sold_on"),
    )
    days = filled.groupBy("product_id", "day").agg(F.sum("units").alias("units"), F.min("sold_on").alias("sold_on"))
    number = F.unix_date("day")
    first = F.min("sold_on").over(Window.partitionBy("product_id"))
    before = Window.partitionBy("product_id", "weekday").orderBy("number").rangeBetween(-7 * WEEKS, -7)
    known = days.withColumn("first", first).withColumn("number", number).withColumn("weekday", F.pmod(number, F.lit(7)))
    known = known.withColumn("known", F.collect_list("units").over(before))
    usual = F.concat("known", F.array_repeat(F.lit(0).cast("bigint"), F.lit(WEEKS) - F.size("known")))

    def median(values: Column) -> Column:
        return F.sort_array(values)[WEEKS // 2]

    judged = known.where((F.col("day") <= F.lit(last_day)) & (F.date_diff("day", "first") >= 7 * WEEKS))
    judged = judged.withColumn("usual", usual).withColumn("expected_units", median(F.col("usual")))
    judged = judged.withColumn("spread", median(F.transform("usual", lambda u: F.abs(u - F.col("expected_units")))))
    difference = F.abs(F.col("units") - F.col("expected_units"))
    found = judged.where((difference >= least_difference) & (difference > spreads * F.col("spread")))
    return found.select("product_id", "day", "units", "expected_units", "spread")
