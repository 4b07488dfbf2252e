"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import attach_one_row

#: Products of one order that are paired in one piece of work.
BLOCK = 500


def product_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products (product_a before product_b) that an order holds, once for each order.

    ``baskets`` has distinct rows (order_id, product_id).  The products of a large order are dealt into
    blocks and joined one pair of blocks at a time, so none of its tasks forms all its pairs.
    """
    large = baskets.groupBy("order_id").count().where(F.col("count") > block).select(
        "order_id", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = baskets.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "own", "product_id")
    a = dealt.withColumnsRenamed({"product_id": "product_a", "own": "own_a"})
    b = dealt.withColumnsRenamed({"product_id": "product_b", "own": "own_b"})
    met = a.join(b, ["order_id", "low", "high"]).where("product_a < product_b")
    return met.where("low = high OR own_a <> own_b").select("order_id", "product_a", "product_b")


def bought_together(order_items: DataFrame) -> DataFrame:
    """Per pair of products: orders with both, orders with each, and the lift over chance.

    Lift is the pair's share of all orders divided by the share expected if both were bought
    independently.
    """
    baskets = order_items.select("order_id", "product_id").distinct()
    pairs = product_pairs(baskets).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(orders.withColumnsRenamed({"product_id": f"product_{side}", "orders": f"orders_{side}"}),
                           f"product_{side}")
    pairs = attach_one_row(pairs, baskets.agg(F.countDistinct("order_id").alias("all_orders")))
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together").cast("double") * F.col("all_orders") / expected).alias("lift"))
