"""Store-transaction summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settled(transactions: DataFrame) -> DataFrame:
    """Transactions that were neither voided nor are still pending."""
    return transactions.where(~F.coalesce(F.lower(F.trim("status")), F.lit("")).isin("voided", "pending"))


def payment_method_totals(transactions: DataFrame) -> DataFrame:
    """Per payment method (trimmed, lower-cased; NULL is one group): transactions, amount, refunds.

    Payment methods arrive with mixed case and trailing spaces (``card``,
    ``CARD``, ``Card ``); they are folded to one spelling before grouping.
    ``amount`` sums every amount, refunds (negative amounts) included;
    ``refunds`` counts the negative ones. Voided and pending transactions are left out.
    """
    method = F.lower(F.trim(F.col("payment_method"))).alias("payment_method")
    return settled(transactions).groupBy(method).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
    )


def customer_spend(transactions: DataFrame) -> DataFrame:
    """Per identified customer: transactions, net amount, refunds and first and last purchase time.

    Guest transactions (no customer_id) and voided or pending ones are left
    out. A purchase has a positive amount; a refund a negative one.
    """
    purchase = F.when(F.col("amount") > 0, F.col("date"))
    return (
        settled(transactions).where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").alias("net_amount"),
            F.count_if(F.col("amount") < 0).alias("refunds"),
            F.min(purchase).alias("first_purchase"),
            F.max(purchase).alias("last_purchase"),
        )
    )


def customer_repeat_rate(transactions: DataFrame) -> DataFrame:
    """Per calendar month (UTC): identified customers, those with more than one purchase, and their share.

    Guests, undated transactions, refunds and voided or pending transactions
    are left out. Two aggregates, each combined on the map side: purchases
    per (month, customer), then customers per month.
    """
    month = F.trunc(F.to_date("date"), "month").alias("month")
    per_customer = (
        settled(transactions)
        .where(F.col("customer_id").isNotNull() & F.col("date").isNotNull() & (F.col("amount") > 0))
        .groupBy(month, "customer_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    per_month = per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("purchases") > 1).alias("repeat_customers"),
    )
    return per_month.withColumn(
        "repeat_rate", (F.col("repeat_customers") / F.col("customers")).cast("double")
    )
