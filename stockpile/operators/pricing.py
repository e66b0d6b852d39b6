"""Current prices for catalog products.

Prices come from a pricing service. Two forms of service are supported:

* a **client**: a Python callable taking a list of product codes and
  returning a mapping of code to price (or ``None``). It is called on the
  executors, from ``mapInPandas``, on bounded batches of distinct codes, so
  no list of ids ever passes through the driver and the number of tasks
  bounds the number of concurrent requests. The client must be read-only
  and idempotent: a retried task calls it again for its batch.
* a **price feed**: a DataFrame of the service's replies
  (``product_id``, ``current_price``). Looking codes up in it is an equi-join.

Either way the result is a DataFrame ``(product_id string, current_price
decimal(10,2))`` with one row per code the service answers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpile.operators.catalog import distinct_product_ids

PRICE_TYPE = T.DecimalType(10, 2)

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("current_price", PRICE_TYPE),
    ]
)

PriceClient = Callable[[Sequence[str]], Mapping[str, object]]

DEFAULT_BATCH_SIZE = 500


def _as_price(value: object) -> Decimal | None:
    """A reply value as a two-decimal price; JSON floats are read through their text."""
    if value is None:
        return None
    try:
        return Decimal(str(value)).quantize(Decimal("0.01"))
    except (InvalidOperation, ValueError):
        return None


def request_prices(
    ids: DataFrame,
    client: PriceClient,
    batch_size: int = DEFAULT_BATCH_SIZE,
    partitions: int | None = None,
    key: str = "product_id",
) -> DataFrame:
    """Ask ``client`` for the price of every distinct non-NULL code in ``ids``.

    Codes are de-duplicated by Spark, spread over ``partitions`` tasks and
    sent in batches of at most ``batch_size``; each code is requested once
    per run (barring task retries). Codes the client does not answer give
    no row; a ``None`` answer gives a NULL price.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    wanted = ids.select(F.col(key).alias("product_id")).where(F.col("product_id").isNotNull())
    wanted = wanted.distinct()
    if partitions:
        wanted = wanted.repartition(partitions, "product_id")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            codes = pdf["product_id"].tolist()
            for start in range(0, len(codes), batch_size):
                chunk = codes[start : start + batch_size]
                reply = client(chunk)
                found = [c for c in chunk if c in reply]
                yield pd.DataFrame(
                    {
                        "product_id": pd.Series(found, dtype=object),
                        "current_price": pd.Series(
                            [_as_price(reply[c]) for c in found], dtype=object
                        ),
                    }
                )

    return wanted.mapInPandas(fetch, PRICE_SCHEMA)


def prices_from_feed(feed: DataFrame) -> DataFrame:
    """One price per code from a feed of service replies.

    The feed promises one row per code; should a code repeat, the highest
    price is kept so that no catalog row is ever multiplied. The aggregate
    leaves the feed hash-partitioned by code, which the following join
    reuses, so it costs no extra shuffle.
    """
    return feed.groupBy("product_id").agg(
        F.max(F.col("current_price").cast(PRICE_TYPE)).alias("current_price")
    )


def price_lookup(
    catalog: DataFrame,
    service: DataFrame | PriceClient,
    batch_size: int = DEFAULT_BATCH_SIZE,
    partitions: int | None = None,
) -> DataFrame:
    """Prices for the catalog's distinct non-NULL product codes, from a client or a feed."""
    if isinstance(service, DataFrame):
        wanted = distinct_product_ids(catalog).where(F.col("product_id").isNotNull())
        return wanted.join(prices_from_feed(service), on="product_id", how="inner")
    return request_prices(catalog, service, batch_size, partitions)


def products_with_pricing(
    catalog: DataFrame,
    service: DataFrame | PriceClient,
    batch_size: int = DEFAULT_BATCH_SIZE,
    partitions: int | None = None,
) -> DataFrame:
    """Every catalog row with ``current_price``; NULL when unknown, unpriced or the code is NULL.

    With a feed the catalog is joined to it directly (the request list is
    implicit in the join); with a client the distinct codes are requested
    first and the replies joined back. Repeated catalog ids stay repeated.
    """
    if isinstance(service, DataFrame):
        prices = prices_from_feed(service)
    else:
        prices = request_prices(catalog, service, batch_size, partitions)
    joined = catalog.join(prices, on="product_id", how="left")
    return joined.select(*[F.col(c) for c in catalog.columns], "current_price")


def unpriced(priced: DataFrame) -> DataFrame:
    """Catalog rows left without a price, reduced to id, product_id and name."""
    return priced.where(F.col("current_price").isNull()).select("id", "product_id", "name")
