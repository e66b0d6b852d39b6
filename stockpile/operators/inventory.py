"""Stock-side transformations: catalog attributes, turnover, stock adjustment, warehouse views.

Shape of the plans, and why:

* Sales are always aggregated per product *before* they meet the stock
  table. The aggregate runs partially on every executor (map-side
  combine), so a hot product that carries a large share of all sales rows
  contributes one partial row per task to the shuffle, not its raw rows.
  The join then sees at most one sales row per product.
* Product codes match as exact text; nothing is trimmed or case-folded.
* The stock/catalog join is a left equi-join left to Catalyst: a broadcast
  when the optimizer can prove a side small, otherwise a sort-merge join
  whose skewed partitions AQE splits at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpile.operators.sales import each_sale_once, sales_by_product


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def inventory_with_products(
    inventory: DataFrame,
    catalog: DataFrame,
    catalog_key: str = "id",
    stock_key: str = "product_id",
) -> DataFrame:
    """Left join of stock rows to catalog rows whose ``catalog_key`` equals the stock's product code.

    Output: the stock columns, then every catalog column except the key.
    Catalog columns whose names clash with stock columns get a ``catalog_``
    prefix (the catalog's own ``product_id`` becomes ``catalog_product_id``).
    Unmatched stock rows, and rows with a NULL code, keep NULL catalog
    columns; a catalog id listed twice gives two rows.
    """
    renamed = [
        F.col(c).alias(f"catalog_{c}" if c in inventory.columns else c)
        for c in catalog.columns
        if c != catalog_key
    ]
    attrs = catalog.select(F.col(catalog_key).alias("_catalog_key"), *renamed)
    joined = inventory.join(attrs, inventory[stock_key] == attrs["_catalog_key"], "left")
    return joined.drop("_catalog_key")


def inventory_turnover(
    inventory: DataFrame, sales: DataFrame, key: str = "product_id"
) -> DataFrame:
    """Each stock row with its product's ``total_sales`` and ``turnover_ratio = total_sales / quantity``.

    ``total_sales`` is NULL when the product has no sale with a quantity;
    the ratio is NULL when either side is NULL or the row's quantity is 0.
    The divisor is the row's own quantity, so a product held in several
    warehouses gets its full sales total on each row.
    """
    totals = sales_by_product(sales, key)
    joined = inventory.join(totals, on=key, how="left")
    return joined.select(
        *[F.col(c) for c in inventory.columns],
        F.col("total_sales"),
        ratio(F.col("total_sales"), F.col("quantity")).alias("turnover_ratio"),
    )


def adjust_inventory(
    inventory: DataFrame, sold: DataFrame, key: str = "product_id", sold_col: str = "total_sales"
) -> DataFrame:
    """Subtract units sold per product from every stock row of that product.

    ``sold`` holds one row per product (``key``, ``sold_col``). The new
    quantity is a bigint; it is unchanged when nothing was sold, NULL stays
    NULL and it may go negative. Products sold but not stocked add no row.
    """
    units = sold.select(F.col(key), F.col(sold_col).alias("_sold"))
    joined = inventory.join(units, on=key, how="left")
    adjusted = (F.col("quantity").cast("bigint") - F.coalesce(F.col("_sold"), F.lit(0))).alias(
        "quantity"
    )
    return joined.select(
        *[adjusted if c == "quantity" else F.col(c) for c in inventory.columns]
    )


def oversold(adjusted: DataFrame) -> DataFrame:
    """Stock rows whose adjusted quantity is below zero (NULL is not)."""
    return adjusted.where(F.col("quantity") < 0)


def orphan_inventory(
    inventory: DataFrame, catalog: DataFrame, catalog_key: str = "id", stock_key: str = "product_id"
) -> DataFrame:
    """Stock rows with no catalog entry for their code, NULL codes included (a left anti join)."""
    keys = catalog.select(F.col(catalog_key).alias("_catalog_key"))
    return inventory.join(keys, inventory[stock_key] == keys["_catalog_key"], "left_anti")


def stock_by_product(inventory: DataFrame) -> DataFrame:
    """Per non-NULL product: summed quantity and distinct warehouses, exact copies counted once.

    Both steps aggregate partially before their shuffle, so a product held
    in very many warehouses does not land whole in one task.
    """
    distinct_rows = inventory.dropDuplicates().where(F.col("product_id").isNotNull())
    return distinct_rows.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("warehouse_id").alias("warehouses"),
    )


def normalized_capacity(layout: DataFrame) -> DataFrame:
    """Adds ``normalized_capacity = capacity / max(capacity)`` over the whole table.

    The maximum is an uncorrelated scalar subquery: computed once by a
    partial + final aggregate and inlined as a value, instead of a window
    over an empty partition spec, which would pull every row into one task.
    """
    top = layout.select(F.max("capacity")).scalar()
    return layout.withColumn("normalized_capacity", ratio(F.col("capacity"), top))


def warehouse_fill_rate(inventory: DataFrame, layout: DataFrame) -> DataFrame:
    """Per layout warehouse: largest capacity, units in stock, and their ratio.

    Stock is summed per warehouse before the join, so the join sees one row
    per warehouse on each side.
    """
    capacity = layout.groupBy("warehouse_id").agg(F.max("capacity").alias("capacity"))
    stock = (
        inventory.where(F.col("warehouse_id").isNotNull())
        .groupBy("warehouse_id")
        .agg(F.sum("quantity").cast("bigint").alias("stock_units"))
    )
    joined = capacity.join(stock, on="warehouse_id", how="left")
    return joined.select(
        "warehouse_id",
        "capacity",
        "stock_units",
        ratio(F.col("stock_units"), F.col("capacity")).alias("fill_ratio"),
    )



def below_reorder_point(adjusted: DataFrame) -> DataFrame:
    """Stock rows at or below their reorder point, with ``shortfall = reorder_point - quantity``.

    Rows without a quantity or a reorder point never qualify.
    """
    shortfall = (F.col("reorder_point").cast("bigint") - F.col("quantity").cast("bigint")).alias(
        "shortfall"
    )
    return adjusted.where(F.col("quantity") <= F.col("reorder_point")).select(
        "product_id", "warehouse_id", "quantity", "reorder_point", shortfall
    )


def dead_stock(inventory: DataFrame, recent_sales: DataFrame, key: str = "product_id") -> DataFrame:
    """Stock rows holding units (quantity > 0) of products with no units sold in ``recent_sales``.

    Returns and rows without a quantity are no sales.

    A left anti join against the distinct sold codes; the distinct step
    aggregates on the map side, so a hot product costs one row per task.
    """
    sold = recent_sales.where(F.col(key).isNotNull() & (F.col("quantity") > 0)).select(key).distinct()
    return inventory.where(F.col("quantity") > 0).join(sold, on=key, how="left_anti")


def top_category(category: Column) -> Column:
    """First level of a category path such as ``Grocery > Dairy > Milk`` (trimmed)."""
    return F.trim(F.split(category, ">").getItem(0))


def category_turnover(
    inventory: DataFrame, catalog: DataFrame, recent_sales: DataFrame, catalog_key: str = "id"
) -> DataFrame:
    """Units held, units sold and their ratio per top-level catalog category.

    Each product code takes one category (the smallest of its catalog
    rows, for codes listed twice); codes without a catalog entry fall in
    the NULL category. Stock and sales are each summed per code first, so
    both sides of the category join hold one row per code. Equal stock rows
    and rows of the same sale count once.
    """
    categories = catalog.groupBy(F.col(catalog_key).alias("product_id")).agg(
        F.min(top_category(F.col("category"))).alias("top_category")
    )
    held = inventory.distinct().groupBy("product_id").agg(F.sum("quantity").alias("held"))
    sold = recent_sales.transform(each_sale_once).groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    per_code = held.join(sold, "product_id", "full").join(categories, "product_id", "left")
    totals = per_code.groupBy("top_category").agg(
        F.sum("held").cast("bigint").alias("stock_units"),
        F.sum("sold").cast("bigint").alias("units_sold"),
    )
    return totals.select(
        "top_category",
        "stock_units",
        "units_sold",
        ratio(F.col("units_sold"), F.col("stock_units")).alias("turnover_ratio"),
    )
