"""Live stock per warehouse: each streamed sale leaves the warehouse that dispatched it.

Sales and dispatches are two streams that meet on the transaction id,
whichever comes first and however late. Spark's state store keeps what has
arrived of each transaction, with the time of the micro-batch that brought
it. From that, a batch works out what each of its transactions takes from
stock now and what it took before, and only the difference is applied: a
dispatch that comes days later, or an earlier delivery of a message that
was counted already, corrects the stock.

A batch's time is part of the stream's log, so a batch repeated after a
failure finds the same differences, and its folders replace their own former output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockpile.functions.sales_json import decode_sales
from stockpile.streaming.changelog import ChangeLog
from stockpile.streaming.sales_stream import COMPACT_EVERY, StreamPaths
from stockpile.streaming.stock import starting_stock

#: Layout of the dispatch records.
DISPATCH_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("dispatched_at", T.TimestampType()),
    ]
)
PAIR = ["product_id", "warehouse_id"]


def open_sales_log(paths: StreamPaths, compact_every: int | None = COMPACT_EVERY) -> ChangeLog:
    """Sales without a warehouse; ``waiting`` turns false once a sale has one."""
    return ChangeLog(f"{paths.root.rstrip('/')}/open_sales", ["transaction_id"], compact_every, "waiting")


def dispatched_log(paths: StreamPaths, compact_every: int | None = COMPACT_EVERY) -> ChangeLog:
    """Units that each warehouse has dispatched of each product so far."""
    return ChangeLog(f"{paths.root.rstrip('/')}/dispatched", PAIR, compact_every)


def opening_stock(inventory: DataFrame) -> DataFrame:
    """``product_id, warehouse_id, opening_quantity``; equal stock rows count once."""
    held = inventory.where(F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()).distinct()
    return held.groupBy(*PAIR).agg(F.sum("quantity").alias("opening_quantity"))


def current_stock(opening: DataFrame, dispatched: DataFrame) -> DataFrame:
    """Opening stock less what has been dispatched; pairs that weren't stocked add no row."""
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return opening.join(dispatched, PAIR, "left").select(
        *PAIR, "opening_quantity", units.alias("units_dispatched"), (F.col("opening_quantity") - units).alias("quantity")
    )


def matched_transactions(records: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Streaming aggregate: all deliveries and dispatches seen of each transaction.

    Structs start with the fields that order them, so the smallest delivery is the earliest.
    """
    seen = F.current_timestamp().alias("seen")
    order = ["timestamp", "partition", "offset", "topic"]
    sales = decode_sales(records, keep=order)
    delivery = F.struct("broker_timestamp", "partition", "offset", "topic", "product_id", "quantity", seen)
    sent = F.struct("dispatched_at", "warehouse_id", seen)
    sides = sales.select("transaction_id", delivery.alias("delivery")).unionByName(
        dispatches.select("transaction_id", sent.alias("dispatch")), allowMissingColumns=True
    )
    return (
        sides.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.collect_set("delivery").alias("deliveries"), F.collect_set("dispatch").alias("dispatches"))
    )


def changed_sales(batch: DataFrame) -> DataFrame:
    """The batch's transactions with their sale and warehouse as of now and as of the batch before."""
    times = F.concat(F.col("deliveries.seen"), F.col("dispatches.seen"))
    timed = batch.withColumn("now", F.array_max(times))

    def as_of(earlier: bool) -> Column:
        def known(side: str) -> Column:
            return F.array_min(F.filter(side, lambda x: x["seen"] < F.col("now")) if earlier else F.col(side))

        sale, sent = known("deliveries"), known("dispatches")
        return F.struct(
            sale.isNotNull().alias("sold"), sale["product_id"].alias("product_id"), sale["quantity"].alias("quantity"),
            sent["warehouse_id"].alias("warehouse_id"),
        )

    return timed.select("transaction_id", as_of(False).alias("new"), as_of(True).alias("old"))


def dispatched_since(changes: DataFrame) -> DataFrame:
    """Units by which the changed sales raise what each warehouse has dispatched of each product."""
    sides = F.array(
        F.struct("new.product_id", "new.warehouse_id", F.col("new.quantity").cast("bigint").alias("units")),
        F.struct("old.product_id", "old.warehouse_id", (-F.col("old.quantity").cast("bigint")).alias("units")),
    )
    moved = changes.select(F.inline(sides)).where("product_id is not null and warehouse_id is not null and units <> 0")
    return moved.groupBy(*PAIR).agg(F.sum("units").alias("units"))


def start_warehouse_stock(
    spark: SparkSession,
    records: DataFrame,
    dispatches: DataFrame,
    load_inventory: Callable[[], DataFrame],
    paths: StreamPaths,
    trigger: dict | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the stock of every warehouse current; it is overwritten at ``paths.output`` after each batch.

    ``load_inventory`` returns the gated stock table and is called on the
    first start only. The job runs until stopped; pass the trigger
    ``{"availableNow": True}`` to end once all waiting records are applied.
    How much a batch takes of a backlog is set where the streams are read.
    """
    saved, first_start = starting_stock(spark, paths, load_inventory)
    opening = opening_stock(saved).persist()
    open_sales, dispatched = open_sales_log(paths, compact_every), dispatched_log(paths, compact_every)
    none = spark.createDataFrame([], "product_id string, warehouse_id long, units long")
    if first_start:
        # Readers find the opening stock before the first sale arrives.
        current_stock(opening, none).write.mode("overwrite").parquet(paths.output)

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = changed_sales(batch).persist()
        waits, waited = (F.col(f"{side}.sold") & F.col(f"{side}.warehouse_id").isNull() for side in ("new", "old"))
        unsent = changes.where(waits | waited)
        open_sales.write_batch(unsent.select("transaction_id", "new.product_id", "new.quantity", waits.alias("waiting")), batch_id)
        before = dispatched.latest(spark, none, through=batch_id - 1)
        difference = dispatched_since(changes).withColumnRenamed("units", "more")
        touched = difference.join(before, PAIR, "left")
        dispatched.write_batch(touched.select(*PAIR, (F.coalesce("units", F.lit(0)) + F.col("more")).alias("units")), batch_id)
        changes.unpersist()
        current_stock(opening, dispatched.latest(spark)).write.mode("overwrite").parquet(paths.output)

    writer = matched_transactions(records, dispatches).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", paths.checkpoint).foreachBatch(apply)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_open_sales(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Sales that no warehouse has dispatched so far: ``transaction_id, product_id, quantity``."""
    return open_sales_log(paths).latest(spark).where("waiting").drop("waiting")
