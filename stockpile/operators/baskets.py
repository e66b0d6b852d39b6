"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Baskets of more products are cut, so that the pairs of one basket are formed by many tasks.
BLOCK = 256


def products_bought_together(sales: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of products in at least one common basket, with their support and lift.

    A basket holds the distinct products that a customer bought on one day.
    Large baskets are cut into blocks of products; each two blocks form a row
    of their own, and the rows are dealt out before any pair is formed.
    """
    bought = sales.where("quantity > 0 and customer_id is not null and transaction_date is not null and product_id is not null")
    baskets = bought.groupBy("customer_id", "transaction_date").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    per_product = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    total = baskets.select(F.count("*")).scalar()

    starts = F.sequence(F.lit(1), F.size("products"), F.lit(block))
    cut = baskets.where(F.size("products") > 1).select("products", F.explode(starts).alias("first"))
    later = F.sequence("first", F.size("products"), F.lit(block))
    rows = cut.select("products", "first", F.explode(later).alias("second")).select(
        F.slice("products", F.col("first"), F.lit(block)).alias("one"),
        F.slice("products", F.col("second"), F.lit(block)).alias("other"),
    )
    pairs = rows.repartition(F.xxhash64("one", "other")).select(F.explode("one").alias("product_a"), "other")
    pairs = pairs.select("product_a", F.explode("other").alias("product_b")).where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    for side in ("a", "b"):
        counted = counted.join(per_product.toDF(f"product_{side}", f"n_{side}"), f"product_{side}")
    both, expected = F.col("baskets").cast("double"), F.col("n_a").cast("double") * F.col("n_b")
    return counted.select(
        "product_a", "product_b", "baskets", (both / total).alias("support"), (both * total / expected).alias("lift")
    )
