"""Customer, seller, delivery and review analyses over the star and staging tables.

People are ``customer_unique_id`` values: one person may hold several
customer ids (one per order).  Order-level values (delivery and estimate
times, review score) repeat on every item row of the fact, so analyses "per
order" first reduce the fact to one row per order with a grouping, which Spark
pre-aggregates on the map side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.measures import (
    category, days_late, gmv_line, month_start, ratio, ratio_or_zero,
    seconds_between, sum_money,
)
from marketlake.operators.joins import attach_one_row
from marketlake.operators.staging import Staging


def _people(star) -> DataFrame:
    members = star.dim_customer.select("customer_sk", "customer_id", "customer_unique_id")
    return (star.fact.join(members, "customer_sk")
            .where(F.col("customer_unique_id").isNotNull()))


def customer_purchase_history(star) -> DataFrame:
    """Per person: orders, customer ids, GMV, first and last purchase time."""
    return _people(star).groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customer_ids"),
        sum_money(gmv_line(), 18).alias("gmv_brl"),
        F.min("order_purchase_ts").alias("first_purchase_ts"),
        F.max("order_purchase_ts").alias("last_purchase_ts"))


def monthly_cohort_retention(star) -> DataFrame:
    """People by month of first purchase, and how many buy in each later month.

    The fact is first reduced to distinct (person, month) pairs, so the window
    that finds each person's first month holds at most one row per month of
    activity, however many orders a person places.
    """
    active = (_people(star)
              .select("customer_unique_id", month_start("order_purchase_ts").alias("month"))
              .distinct())
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    rows = active.withColumn("cohort_month", first).withColumn(
        "months_since",
        ((F.year("month") - F.year("cohort_month")) * 12
         + F.month("month") - F.month("cohort_month")).cast("int"))
    sizes = (rows.where(F.col("months_since") == 0).groupBy("cohort_month")
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    return (rows.groupBy("cohort_month", "months_since")
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size")
            .orderBy("cohort_month", "months_since"))


def repeat_customer_share(star) -> DataFrame:
    """People with two or more orders, as a count and a percentage; one row."""
    per_person = _people(star).groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("n"))
    return per_person.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers")).select(
        "customers", "repeat_customers",
        ratio_or_zero(F.col("repeat_customers") * 100, F.col("customers"), 2,
                      precision=10).alias("repeat_pct"))


def payment_reconciliation(staging: Staging) -> DataFrame:
    """Per staged order with items or payments: item value, paid value and the verdict."""
    zero = F.lit(0).cast(T.DecimalType(18, 2))
    items = staging.order_items.groupBy("order_id").agg(
        sum_money(F.coalesce(F.col("price"), zero) + F.coalesce(F.col("freight_value"), zero),
                  28).alias("items_total"))
    paid = staging.order_payments.groupBy("order_id").agg(
        sum_money(F.coalesce(F.col("payment_value"), zero), 28).alias("paid_total"))
    both = items.join(paid, "order_id", "full_outer")
    diff = (F.col("paid_total") - F.col("items_total")).cast(T.DecimalType(29, 2))
    return both.select(
        "order_id", "items_total", "paid_total", diff.alias("difference"),
        F.when(F.col("items_total").isNull(), "no_items")
        .when(F.col("paid_total").isNull(), "no_payment")
        .when(diff == 0, "match").otherwise("mismatch").alias("verdict"))


def orders_by_status(staging: Staging) -> DataFrame:
    """Staged orders per exact status: all, with items, and without purchase time."""
    with_items = staging.order_items.select("order_id").distinct().withColumn("__has", F.lit(1))
    rows = staging.orders.select("order_id", "order_status", "order_purchase_timestamp") \
        .join(with_items, "order_id", "left")
    return rows.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("__has").alias("orders_with_items"),
        F.count_if(F.col("order_purchase_timestamp").isNull()).alias(
            "orders_without_purchase_time"))


def _order_level(star, extra: list[str]) -> DataFrame:
    """One row per order with its order-level columns (equal on all its items)."""
    cols = ["order_id", "customer_sk", "order_purchase_ts", "delivered_customer_ts",
            "estimated_delivery_ts", *extra]
    return star.fact.groupBy(*cols).agg(F.count(F.lit(1)).alias("items"))


def late_orders(star) -> DataFrame:
    """Every delivered order that arrived on a later date than estimated."""
    orders = (_order_level(star, [])
              .where(F.col("delivered_customer_ts").isNotNull()
                     & F.col("estimated_delivery_ts").isNotNull())
              .withColumn("days_late", days_late().cast("int"))
              .where(F.col("days_late") > 0))
    return orders.join(star.dim_customer.select("customer_sk", "customer_state"),
                       "customer_sk").select(
        "order_id", "customer_state", "order_purchase_ts", "days_late", "items")


LATENESS_BUCKETS = ["early", "on_time", "1-3", "4-7", "8-14", "15+"]


def lateness_bucket(days: F.Column) -> F.Column:
    """'early' below 0, 'on_time' at 0, then 1-3, 4-7, 8-14 and 15+ days late."""
    return (F.when(days < 0, "early").when(days == 0, "on_time").when(days <= 3, "1-3")
            .when(days <= 7, "4-7").when(days <= 14, "8-14").otherwise("15+"))


def review_score_by_lateness(star) -> DataFrame:
    """Average review score of orders grouped by days late (counted per order)."""
    orders = (_order_level(star, ["review_score"])
              .where(F.col("delivered_customer_ts").isNotNull()
                     & F.col("estimated_delivery_ts").isNotNull()
                     & F.col("review_score").isNotNull())
              .withColumn("bucket", lateness_bucket(days_late())))
    return orders.groupBy("bucket").agg(
        F.countDistinct("order_id").alias("orders"),
        ratio(F.sum("review_score"), F.count("review_score"), 2, precision=10).alias("avg_score"))


def review_response_time(staging: Staging) -> DataFrame:
    """Per month of review creation: reviews, answered ones and mean hours to answer."""
    gap = seconds_between("review_creation_date", "review_answer_timestamp")
    rows = staging.order_reviews.select(month_start("review_creation_date").alias("month"),
                                        gap.alias("gap"),
                                        F.col("review_answer_timestamp"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_answer_timestamp").alias("answered"),
        ratio(F.sum("gap"), F.count("gap") * 3600, 2, precision=12).alias("avg_answer_hours"))


def trimmed_comment(col: str = "review_comment_message") -> F.Column:
    """Comment text without leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(F.col(col), F.lit(" \t\r\n"))


def review_text_stats(staging: Staging) -> DataFrame:
    """Per review score: reviews, reviews with a comment and mean comment length."""
    text = trimmed_comment()
    has = text.isNotNull() & (F.length(text) > 0)
    rows = staging.order_reviews.select(
        "review_score", has.alias("has"), F.when(has, F.length(text)).alias("chars"))
    return rows.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("has").alias("with_comment"),
        ratio(F.sum("chars"), F.count("chars"), 2, precision=12).alias("avg_comment_chars"))


def seller_key_metrics(star) -> DataFrame:
    """Per seller: item rows, orders, revenue, AOV and late-delivery rate.

    A seller may carry a large share of all rows, so rows are grouped by the
    seller's key first (the distinct count is split on (seller, order)) and
    only one row per seller is joined to the dimension.
    """
    dated = F.col("delivered_customer_ts").isNotNull() & F.col("estimated_delivery_ts").isNotNull()
    out = star.fact.groupBy("seller_sk").agg(
        F.count(F.lit(1)).alias("items_cnt"),
        F.countDistinct("order_id").alias("total_orders"),
        sum_money(gmv_line(), 18).alias("gross_revenue"),
        F.count_if(dated).alias("__dated"),
        F.count_if(dated & (days_late() > 0)).alias("__late"))
    sellers = star.dim_seller.select("seller_sk", "seller_id", "seller_state")
    return out.join(sellers, "seller_sk").select(
        "seller_id", "seller_state", "items_cnt", "total_orders", "gross_revenue",
        ratio_or_zero(F.col("gross_revenue"), F.col("total_orders"), 2, num_scale=2).alias("aov"),
        ratio(F.col("__late") * 100, F.col("__dated"), 2, precision=10).alias("late_rate_pct"))


def top_sellers_by_gmv(star, top: int = 20) -> DataFrame:
    """The ``top`` sellers by GMV (ties by seller id) with rank and share of all GMV."""
    per_seller = (star.fact.groupBy("seller_sk").agg(sum_money(gmv_line(), 18).alias("gmv_brl"))
                  .join(star.dim_seller.select("seller_sk", "seller_id"), "seller_sk"))
    total = star.fact.agg(sum_money(gmv_line(), 28).alias("__total"))
    best = per_seller.orderBy(F.col("gmv_brl").desc(), F.col("seller_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("gmv_brl").desc(), F.col("seller_id").asc()))
    return attach_one_row(best, total).select(
        rank.cast("int").alias("gmv_rank"), "seller_id", "gmv_brl",
        ratio(F.col("gmv_brl") * 100, F.col("__total"), 2, num_scale=2, den_scale=2,
              precision=10).alias("share_pct"))


def state_category_gmv(star) -> DataFrame:
    """GMV and orders for every (customer state, category) pair with sales."""
    rows = (star.fact
            .join(star.dim_customer.select("customer_sk", "customer_state"), "customer_sk")
            .join(star.dim_product.select("product_sk", category().alias("category")),
                  "product_sk"))
    return rows.groupBy("customer_state", "category").agg(
        F.countDistinct("order_id").alias("orders"), sum_money(gmv_line(), 18).alias("gmv_brl"))


def category_monthly_rank(star) -> DataFrame:
    """Each month's categories ranked by GMV (ties by category), ranks 1..n."""
    rows = star.fact.join(star.dim_product.select("product_sk", category().alias("category")),
                          "product_sk")
    per = rows.groupBy(month_start("order_purchase_ts").alias("month"), "category").agg(
        sum_money(gmv_line(), 18).alias("gmv_brl"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(
        F.col("gmv_brl").desc(), F.col("category").asc()))
    return per.withColumn("gmv_rank", rank.cast("int")).orderBy("month", "gmv_rank")


def untranslated_categories(star) -> DataFrame:
    """Categories sold without an English name: item rows, orders and GMV, to plan translations."""
    products = star.dim_product.where(F.col("category_name").isNotNull()
                                      & F.col("category_english").isNull())
    rows = star.fact.join(products.select("product_sk", "category_name"), "product_sk")
    return rows.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("order_id").alias("orders"),
        sum_money(gmv_line(), 18).alias("gmv_brl"))


def seller_monthly_share(star) -> DataFrame:
    """Each seller's GMV per purchase month and its percentage of that month's GMV.

    Month totals are one row per calendar month, a table bounded by the
    calendar, joined back as a broadcast.
    """
    per = (star.fact.groupBy(month_start("order_purchase_ts").alias("month"), "seller_sk")
           .agg(sum_money(gmv_line(), 18).alias("gmv_brl")))
    totals = per.groupBy("month").agg(F.sum("gmv_brl").alias("__total"))
    sellers = star.dim_seller.select("seller_sk", "seller_id")
    return per.join(sellers, "seller_sk").join(F.broadcast(totals), "month").select(
        "month", "seller_id", "gmv_brl",
        ratio(F.col("gmv_brl") * 100, F.col("__total"), 2, num_scale=2, den_scale=2,
              precision=10).alias("share_pct"))


def seller_late_rate_trend(star) -> DataFrame:
    """Per purchase month and seller: delivered items with an estimate, late ones, late rate.

    Every seller with such items is kept; readers apply their own volume floor.
    """
    dated = star.fact.where(F.col("delivered_customer_ts").isNotNull()
                            & F.col("estimated_delivery_ts").isNotNull())
    per = dated.groupBy(month_start("order_purchase_ts").alias("month"), "seller_sk").agg(
        F.count(F.lit(1)).alias("delivered_items"),
        F.count_if(days_late() > 0).alias("late_items"))
    return per.join(star.dim_seller.select("seller_sk", "seller_id"), "seller_sk").select(
        "month", "seller_id", "delivered_items", "late_items",
        ratio(F.col("late_items") * 100, F.col("delivered_items"), 2,
              precision=10).alias("late_rate_pct"))
