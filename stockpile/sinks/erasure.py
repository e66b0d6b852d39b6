"""Erasure of customers who have left, from every table that names them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def departed(customers: DataFrame) -> DataFrame:
    """Ids of the customers all of whose rows say that they are no longer active."""
    gone = F.bool_and(F.coalesce(~F.col("is_active"), F.lit(False)))
    left = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(gone.alias("gone"))
    return left.where("gone").select("customer_id")


def without_customers(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows, with ``customer_id`` NULL where it is one of ``ids``; the other columns stay as they are."""
    erased = ids.select(F.col("customer_id").alias("_erased"))
    joined = rows.join(erased, F.col("customer_id") == F.col("_erased"), "left")
    named = F.when(F.col("_erased").isNull(), F.col("customer_id"))
    return joined.withColumn("customer_id", named).drop("_erased")


def erase_departed(customers: DataFrame, naming: dict[str, DataFrame], target: str) -> None:
    """Write the tables of ``naming`` and ``customer_data`` to ``target`` without the customers who have left.

    The tables read are never written, so a run that breaks off is completed by
    running it again. The customers, who tell whom to erase, are written last.
    """
    ids = departed(customers)
    for name, rows in naming.items():
        without_customers(rows, ids).write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    customers.join(ids, "customer_id", "left_anti").select(customers.columns).write.mode("overwrite").parquet(
        f"{target}/customer_data.parquet"
    )
