"""Stock transfers between warehouses, planned before anything new is ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_transfers(inventory: DataFrame) -> DataFrame:
    """Units that each warehouse should send to another so that stock above the reorder point covers what is missing.

    For each product the surplus units stand in a row, those of the largest
    surplus first, and the missing units in another, those of the largest
    shortage first; equal ones by warehouse. Units at the same place in both
    rows go together. The ends of all surpluses and shortages cut the row into
    pieces, each with one sender and one receiver, so the plan needs one
    window over a product's warehouses and no join of senders with receivers.

    Equal stock rows count once. Warehouses without a quantity or a reorder point take no part.
    """
    held = inventory.where(F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()).distinct()
    pairs = held.groupBy("product_id", "warehouse_id").agg(
        (F.sum("quantity") - F.max("reorder_point")).alias("spare")
    )
    uneven = pairs.where("spare <> 0").withColumn("sends", F.col("spare") > 0)
    row = Window.partitionBy("product_id", "sends").orderBy(F.abs("spare").desc(), "warehouse_id")
    ends = uneven.withColumn("end", F.sum(F.abs("spare")).over(row.rowsBetween(Window.unboundedPreceding, 0)))
    cuts = Window.partitionBy("product_id").orderBy("end", "sends")
    onwards = cuts.rowsBetween(0, Window.unboundedFollowing)
    pieces = ends.select(
        "product_id",
        F.first(F.when(F.col("sends"), F.col("warehouse_id")), ignorenulls=True).over(onwards).alias("from_warehouse_id"),
        F.first(F.when(~F.col("sends"), F.col("warehouse_id")), ignorenulls=True).over(onwards).alias("to_warehouse_id"),
        (F.col("end") - F.lag("end", 1, 0).over(cuts)).alias("units"),
    )
    return pieces.where("units > 0 and from_warehouse_id is not null and to_warehouse_id is not null")
