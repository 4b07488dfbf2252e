"""Approximate dashboard measures for very large facts, with stated error bounds.

* Distinct people per month use HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation.
* Delivery-time quantiles use Spark's Greenwald-Khanna summaries
  (``percentile_approx``) with a rank error of 1/10,000 of each state's rows.
* Heavy products are found with the frequent-items sketch (at most
  ``1 / support`` counters per task), then counted exactly over the few
  candidates, so memory stays bounded however many products there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.measures import month_start, seconds_between
from marketlake.operators.joins import attach_one_row


def approx_customers_by_month(star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people with a fact row, per purchase month."""
    members = star.dim_customer.select("customer_sk", "customer_unique_id")
    rows = star.fact.join(members, "customer_sk").where(F.col("customer_unique_id").isNotNull())
    return (rows.groupBy(month_start("order_purchase_ts").alias("month"))
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double")
                 .alias("approx_customers"))
            .orderBy("month"))


def approx_delivery_days_quantiles(star, accuracy: int = 10000) -> DataFrame:
    """Orders and approximate median and 90th percentile of purchase-to-delivery days per state."""
    lead = (seconds_between("order_purchase_ts", "delivered_customer_ts")
            / F.lit(86400.0))
    orders = (star.fact.where(F.col("delivered_customer_ts").isNotNull())
              .select("order_id", "customer_sk", lead.alias("lead_days")).distinct()
              .join(star.dim_customer.select("customer_sk", "customer_state"), "customer_sk"))
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    return orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("__q")).select(
        "customer_state", "orders", F.col("__q")[0].cast("double").alias("p50_days"),
        F.col("__q")[1].cast("double").alias("p90_days"))


def approx_heavy_products(star, share: float = 0.005, support: float = 0.004) -> DataFrame:
    """Products holding more than ``share`` of all fact rows, with their row counts.

    The frequent-items sketch returns every product above ``support`` (plus
    possibly some below); at most ``1 / support`` candidates come back, so the
    candidate list has a proven size bound and is broadcast to count them
    exactly in one more pass.
    """
    candidates = (star.fact.stat.freqItems(["product_sk"], support)
                  .select(F.explode(F.col("product_sk_freqItems")).alias("product_sk")))
    n = star.fact.agg(F.count(F.lit(1)).alias("__n"))
    counts = (star.fact.join(F.broadcast(candidates), "product_sk", "left_semi")
              .groupBy("product_sk").agg(F.count(F.lit(1)).alias("__items")))
    heavy = attach_one_row(counts, n).where(F.col("__items") > F.col("__n") * share)
    return heavy.join(star.dim_product.select("product_sk", "product_id"), "product_sk").select(
        "product_id", F.col("__items").cast("double").alias("approx_items"))
