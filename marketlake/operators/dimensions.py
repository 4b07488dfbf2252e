"""Insert-only dimensions (slowly changing type 0).

Each loader returns the members to *append*: staged natural keys the
dimension does not hold yet, with fresh surrogate keys.  Existing members are
never updated or removed, so a customer who moves keeps the state first
recorded and a late translation never reaches a product already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.measures import date_id
from marketlake.operators.keys import assign_keys, new_members

# English abbreviations of month and weekday names, as the calendar shows them.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DAY_ABBREVIATIONS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _pick(names: list[str], index: F.Column) -> F.Column:
    """``names[index]`` for a 1-based index, as a JVM-side array lookup."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def calendar(orders: DataFrame) -> DataFrame:
    """One row per day from the first to the last purchase date of ``orders``.

    The bounds come from a single global aggregate; the day range is bounded
    by the calendar, not by the data volume.  No rows without purchase times.
    """
    day = F.to_date(F.col("order_purchase_timestamp"))
    bounds = orders.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("full_date"))
    iso_dow = F.weekday(F.col("full_date")) + 1
    return days.select(
        date_id(F.col("full_date")).alias("date_id"),
        F.col("full_date"),
        F.year("full_date").cast("int").alias("year"),
        F.month("full_date").cast("int").alias("month"),
        F.dayofmonth("full_date").cast("int").alias("day"),
        F.quarter("full_date").cast("int").alias("quarter"),
        _pick(MONTH_ABBREVIATIONS, F.month("full_date")).alias("month_name"),
        _pick(DAY_ABBREVIATIONS, iso_dow).alias("day_name"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    )


def dim_date(orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Calendar days not yet in the date dimension."""
    return new_members(calendar(orders), existing, "date_id")


def dim_customer(customers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New customer members: id, person id, city and state; the zip is dropped."""
    incoming = customers.select("customer_id", "customer_unique_id", "customer_city",
                                "customer_state")
    return assign_keys(new_members(incoming, existing, "customer_id"), "customer_id",
                       "customer_sk", existing)


def dim_seller(sellers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New seller members: id, city and state; the zip is dropped."""
    incoming = sellers.select("seller_id", "seller_city", "seller_state")
    return assign_keys(new_members(incoming, existing, "seller_id"), "seller_id",
                       "seller_sk", existing)


def dim_product(products: DataFrame, translation: DataFrame,
                existing: DataFrame | None = None) -> DataFrame:
    """New product members with their category and its English name, if translated."""
    names = translation.select(
        F.col("product_category_name").alias("category_name"),
        F.col("product_category_name_english").alias("category_english"))
    incoming = (products.select("product_id",
                                F.col("product_category_name").alias("category_name"))
                .join(names, on="category_name", how="left")
                .select("product_id", "category_name", "category_english"))
    return assign_keys(new_members(incoming, existing, "product_id"), "product_id",
                       "product_sk", existing)


def dim_order_status(orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New order statuses, compared exactly (no trimming or recasing)."""
    incoming = orders.select("order_status").where(F.col("order_status").isNotNull()).distinct()
    return assign_keys(new_members(incoming, existing, "order_status"), "order_status",
                       "order_status_sk", existing)


def dim_payment_type(payments: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New payment types, untrimmed: ' voucher ' and ' ' are members of their own."""
    incoming = (payments.select("payment_type").where(F.col("payment_type").isNotNull())
                .distinct())
    return assign_keys(new_members(incoming, existing, "payment_type"), "payment_type",
                       "payment_type_sk", existing)
