"""Spells of purchases without long gaps, kept current from the stream of store transactions.

The stream keeps one summary for each customer and UTC day: first and last
purchase, number and amount. Purchases of one day are never in different
spells, so the summaries are all that the spells depend on. They are put
together on reading; a purchase that arrives late only changes the summary of
its day, and so extends a spell or joins two. A customer with very many
purchases has one summary a day, combined within each task before any is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockpile.operators.customers import utc_day
from stockpile.streaming.changelog import ChangeLog
from stockpile.streaming.sales_stream import COMPACT_EVERY, StreamPaths

#: Purchases at most this far apart are in one spell.
LONGEST_GAP = dt.timedelta(days=30)
DAY_KEYS = ["customer_id", "day"]

#: Layout of the transaction records.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("date", T.TimestampType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def purchase_days(transactions: DataFrame) -> DataFrame:
    """One summary per customer and UTC day of completed purchases; works on a table and on a stream."""
    bought = transactions.where("customer_id is not null and date is not null and status = 'completed' and amount > 0")
    return bought.groupBy("customer_id", utc_day("date").alias("day")).agg(
        F.min("date").alias("first_purchase"),
        F.max("date").alias("last_purchase"),
        F.count("*").alias("purchases"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
    )


def spells(days: DataFrame, open_since: dt.datetime, gap: dt.timedelta = LONGEST_GAP) -> DataFrame:
    """The spells that the daily summaries form; one is open if its last purchase is on or after ``open_since``."""
    customer = Window.partitionBy("customer_id").orderBy("day")
    pause = F.unix_micros("first_purchase") - F.unix_micros(F.lag("last_purchase").over(customer))
    begins = F.when(pause <= gap // dt.timedelta(microseconds=1), 0).otherwise(1)
    numbered = days.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(customer))
    found = numbered.groupBy("customer_id", "spell").agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("purchases").alias("purchases"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
    )
    return found.drop("spell").withColumn("is_open", F.col("last_purchase") >= F.lit(open_since))


def start_purchase_days(
    transactions: DataFrame, paths: StreamPaths, trigger: dict | None = None, compact_every: int | None = COMPACT_EVERY
) -> StreamingQuery:
    """Keep the daily summaries current; changed ones go to the change log. Runs until stopped unless ``trigger`` says otherwise."""
    log = ChangeLog(paths.output, DAY_KEYS, compact_every)
    writer = purchase_days(transactions).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", paths.checkpoint).foreachBatch(log.write_batch)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_spells(spark: SparkSession, paths: StreamPaths, open_since: dt.datetime) -> DataFrame:
    """The spells of all purchases that the stream has brought so far."""
    none = spark.createDataFrame(
        [], "customer_id long, day date, first_purchase timestamp, last_purchase timestamp, purchases long, amount decimal(38,2)"
    )
    return spells(ChangeLog(paths.output, DAY_KEYS).latest(spark, none), open_since)
