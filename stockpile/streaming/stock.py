"""Live stock: apply the sales stream to the stock table and keep the current stock published.

Two modes:

``cumulative`` (default)
    The running units sold per product are streaming state (checkpointed).
    The starting stock is read once, gated, and saved beside the
    checkpoint; after every micro-batch the current stock (starting stock
    minus running sales) overwrites the output folder. A restart reuses the
    saved starting stock, so sales already applied are never subtracted
    twice, and however the messages are split into batches the result is
    the same.
``per_batch``
    Every micro-batch re-reads the stock table and subtracts only that
    batch's sales, then overwrites the output. Earlier batches' sales are
    not carried forward; use it only when another system writes sales back
    to the stock table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockpile.functions.sales_json import decode_sales
from stockpile.operators.inventory import adjust_inventory
from stockpile.operators.sales import sales_by_product
from stockpile.streaming.sales_stream import StreamPaths, sales_totals

MODES = ("cumulative", "per_batch")


def _saved(spark: SparkSession, path: str, marker: str) -> DataFrame | None:
    """The stock saved at ``path``; None unless ``marker``, written after it, exists."""
    try:
        spark.read.json(marker)
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def starting_stock(
    spark: SparkSession, paths: StreamPaths, load_inventory: Callable[[], DataFrame]
) -> tuple[DataFrame, bool]:
    """The stock the job started from, and whether it was saved just now.

    It is saved beside the checkpoint on the first start and reused on
    every restart. A marker is written after it, so a copy left by a failed
    write is made anew.
    """
    saved_path = f"{paths.root.rstrip('/')}/starting_stock"
    marker = f"{saved_path}_saved"
    saved = _saved(spark, saved_path, marker)
    if saved is not None:
        return saved, False
    load_inventory().write.mode("overwrite").parquet(saved_path)
    spark.range(1).write.mode("overwrite").json(marker)
    return spark.read.parquet(saved_path), True


def start_realtime_stock(
    spark: SparkSession,
    records: DataFrame,
    load_inventory: Callable[[], DataFrame],
    paths: StreamPaths,
    output_path: str | None = None,
    mode: str = "cumulative",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the live stock job; the current stock is overwritten at ``output_path`` per batch.

    ``load_inventory`` returns the gated stock table (it is called once in
    ``cumulative`` mode, every batch in ``per_batch`` mode). The job runs until
    stopped; pass the trigger ``{"availableNow": True}`` to end once all
    waiting messages are applied.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    target = output_path or paths.output

    if mode == "cumulative":
        # Hash-partition the starting stock on the product code once and keep it
        # cached (memory, spilling to disk): every batch's join then shuffles
        # only the running totals. Lost cache blocks are rebuilt from the saved copy.
        # Rows without a code match no sale and stay out of the join: they would
        # all share one partition.
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        saved, first_start = starting_stock(spark, paths, load_inventory)
        coded = saved.where(F.col("product_id").isNotNull()).repartition(partitions, "product_id")
        coded = coded.persist(StorageLevel.MEMORY_AND_DISK)
        uncoded = saved.where(F.col("product_id").isNull()).withColumn("quantity", F.col("quantity").cast("bigint"))

        def publish(totals: DataFrame, batch_id: int) -> None:
            current = adjust_inventory(coded, totals).unionByName(uncoded)
            current.write.mode("overwrite").parquet(target)

        if first_start:
            # Publish the starting stock at once, so readers find a current stock
            # before the first sale arrives.
            no_sales = spark.createDataFrame([], "product_id string, total_sales bigint")
            publish(no_sales, -1)

        stream = sales_totals(records).writeStream.outputMode("complete")
    else:

        def publish(batch: DataFrame, batch_id: int) -> None:
            sold = sales_by_product(batch)
            adjust_inventory(load_inventory(), sold).write.mode("overwrite").parquet(target)

        stream = decode_sales(records).select("product_id", "quantity").writeStream

    writer = stream.option("checkpointLocation", paths.checkpoint).foreachBatch(publish)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_stock(spark: SparkSession, path: str) -> DataFrame:
    """The currently published stock."""
    return spark.read.parquet(path)

