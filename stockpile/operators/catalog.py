"""Catalog views: request lists, duplicate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_product_ids(catalog: DataFrame, key: str = "product_id") -> DataFrame:
    """The distinct product codes of the catalog, NULL included as one row."""
    return catalog.select(key).distinct()


def duplicate_ids(catalog: DataFrame, key: str = "id") -> DataFrame:
    """Catalog ids that occur in more than one row, with ``copies`` = their row count."""
    return (
        catalog.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
