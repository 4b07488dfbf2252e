"""The sales fact: one row per staged item of a purchased order.

Order-level values (the last payment and the latest review) are reduced to
one row per order first and then repeated on each of the order's items.  The
order-level inputs are joined on ``order_id`` while they share that
partitioning; items arrive already partitioned by ``order_id`` from staging.
The status and payment-type lookups are broadcast behind a size check, so
the orders are never shuffled by a status (most orders share one) and keep
their ``order_id`` partitioning.  Seller and product keys are looked
up while the item rows are narrow; a seller holding a large share of the items is split by adaptive skew-join
handling, or its dimension is broadcast when its stored size is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.measures import date_id
from marketlake.operators.keys import packed_id, unpacked_id


def last_payment(payments: DataFrame) -> DataFrame:
    """Per order, the payment with the highest sequence number (not a sum)."""
    spec = Window.partitionBy("order_id").orderBy(F.col("payment_sequential").desc_nulls_last())
    return (payments.withColumn("__rn", F.row_number().over(spec)).where("__rn = 1")
            .select("order_id", "payment_sequential", "payment_type", "payment_installments",
                    "payment_value"))


def latest_review(reviews: DataFrame) -> DataFrame:
    """Per order, the review answered last; NULL answer times rank last, then review id."""
    spec = Window.partitionBy("order_id").orderBy(
        F.col("review_answer_timestamp").desc_nulls_last(), F.col("review_id").asc())
    return (reviews.withColumn("__rn", F.row_number().over(spec)).where("__rn = 1")
            .select("order_id", "review_id", "review_score", "review_answer_timestamp"))


@dataclass
class Dimensions:
    """The six dimensions as seen by one fact load (all members, old and new)."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_product: DataFrame
    dim_order_status: DataFrame
    dim_payment_type: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in (
            "dim_date", "dim_customer", "dim_seller", "dim_product", "dim_order_status",
            "dim_payment_type")}


def fact_sales(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
               dims: Dimensions, co_partitioned: bool = False) -> DataFrame:
    """Build the fact from staged tables and the dimensions of the same run.

    ``co_partitioned`` says the four order-level tables are bucketed by
    ``order_id`` alike; then items, orders, payments and reviews are joined
    first (no shuffle at all) and the customer key is looked up afterwards.
    Otherwise orders meet their customers first, before the item rows exist.
    """
    purchased = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date")
    pay = last_payment(payments).select("order_id", "payment_type", "payment_installments",
                                        "payment_value")
    rev = latest_review(reviews).select("order_id", "review_score")
    customers = dims.dim_customer.select("customer_id", "customer_sk")
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                         "freight_value")
    sellers = dims.dim_seller.select("seller_id", "seller_sk")
    products = dims.dim_product.select("product_id", "product_sk")
    if co_partitioned:
        rows = (lines.join(purchased, "order_id", "inner")
                .join(pay, "order_id", "left")
                .join(rev, "order_id", "left")
                .join(customers, "customer_id", "inner")
                .join(dims.dim_order_status, "order_status", "left")
                .join(dims.dim_payment_type, "payment_type", "left")
                .join(sellers, "seller_id", "inner")
                .join(products, "product_id", "inner"))
    else:
        # Short keys replace the long ones before the order's columns are added.
        def packed(df: DataFrame, *ids: str) -> DataFrame:
            return df.select(*[packed_id(c) if c in ids else c for c in df.columns])

        known_lines = packed(lines, "order_id", "product_id").join(
            packed(products, "product_id"), "product_id", "inner").join(sellers, "seller_id", "inner")
        pay = last_payment(packed(payments, "order_id")).drop("payment_sequential")
        rev = latest_review(packed(reviews, "order_id")).select("order_id", "review_score")
        order_level = (
            packed(purchased, "order_id", "customer_id")
            .join(packed(customers, "customer_id"), "customer_id", "inner")
            .join(dims.dim_order_status, "order_status", "left")
            .join(pay, "order_id", "left")
            .join(dims.dim_payment_type, "payment_type", "left")
            .join(rev, "order_id", "left"))
        rows = known_lines.join(order_level, "order_id", "inner").withColumn("order_id", unpacked_id("order_id"))
    return rows.select(
        "order_id", "order_item_id",
        date_id("order_purchase_timestamp").alias("order_date_id"),
        "customer_sk", "seller_sk", "product_sk", "order_status_sk", "payment_type_sk",
        F.col("price").alias("item_price"), "freight_value", "payment_value",
        "payment_installments", "review_score",
        F.col("order_purchase_timestamp").alias("order_purchase_ts"),
        F.col("order_delivered_customer_date").alias("delivered_customer_ts"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_ts"),
    )


def with_order_status(fact: DataFrame, dim_order_status: DataFrame) -> DataFrame:
    """Fact rows with their status text; rows without a status key keep NULL."""
    return fact.join(dim_order_status, "order_status_sk", "left")
