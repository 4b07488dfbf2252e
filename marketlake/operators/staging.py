"""Staging: drop NULL keys, then orphans, then keep one row per key.

Orphans are removed against the *staged* parents before deduplication, so a
valid row always survives an orphaned twin, and losing a customer removes
their orders and those orders' children.  Values are kept exactly: nothing is
trimmed, recased or range-checked.  Which duplicate wins is fixed: the first
by the remaining columns in declared order, ascending, NULLs last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.dedup import keep_first
from marketlake.schemas import PRIMARY_KEYS


def _not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def _present_in(df: DataFrame, parent: DataFrame, col: str, parent_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` names a row of ``parent`` (NULL never does)."""
    parent_col = parent_col or col
    keys = parent.select(F.col(parent_col).alias(col))
    return df.join(keys, on=col, how="left_semi").select(*df.columns)


def stage_category_translation(raw: DataFrame) -> DataFrame:
    """One row per non-NULL Portuguese name; the smallest English name wins."""
    return keep_first(_not_null(raw, ["product_category_name"]), ["product_category_name"])


def stage_customers(raw: DataFrame) -> DataFrame:
    """One row per non-NULL customer id."""
    return keep_first(_not_null(raw, ["customer_id"]), ["customer_id"])


def stage_sellers(raw: DataFrame) -> DataFrame:
    """One row per non-NULL seller id."""
    return keep_first(_not_null(raw, ["seller_id"]), ["seller_id"])


def stage_products(raw: DataFrame) -> DataFrame:
    """One row per non-NULL product id; a NULL category is kept."""
    return keep_first(_not_null(raw, ["product_id"]), ["product_id"])


def stage_orders(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order id whose customer is staged."""
    rows = _not_null(raw, ["order_id", "customer_id"])
    return keep_first(_present_in(rows, customers, "customer_id"), ["order_id"])


def stage_order_items(raw: DataFrame, orders: DataFrame, products: DataFrame,
                      sellers: DataFrame) -> DataFrame:
    """One row per (order, line) whose order, product and seller are all staged.

    The order check comes last: its join leaves the rows hash-partitioned by
    ``order_id``, which the deduplication on (order_id, order_item_id) reuses
    without another shuffle.
    """
    rows = _not_null(raw, ["order_id", "order_item_id"])
    rows = _present_in(rows, products, "product_id")
    rows = _present_in(rows, sellers, "seller_id")
    rows = _present_in(rows, orders, "order_id")
    return keep_first(rows, PRIMARY_KEYS["order_items"])


def stage_order_payments(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per (order, payment sequence) whose order is staged."""
    rows = _present_in(_not_null(raw, ["order_id", "payment_sequential"]), orders, "order_id")
    return keep_first(rows, PRIMARY_KEYS["order_payments"])


def stage_order_reviews(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per review id whose order is staged; a shared id stays with the smaller order."""
    rows = _present_in(_not_null(raw, ["review_id", "order_id"]), orders, "order_id")
    return keep_first(rows, PRIMARY_KEYS["order_reviews"])


@dataclass
class Staging:
    """The eight staging tables of one run."""

    category_translation: DataFrame
    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in (
            "category_translation", "customers", "sellers", "products", "orders",
            "order_items", "order_payments", "order_reviews")}


def stage_all(raw: dict[str, DataFrame]) -> Staging:
    """Build all eight staging tables from the raw tables, parents first."""
    customers = stage_customers(raw["customers"])
    sellers = stage_sellers(raw["sellers"])
    products = stage_products(raw["products"])
    orders = stage_orders(raw["orders"], customers)
    return Staging(
        category_translation=stage_category_translation(raw["category_translation"]),
        customers=customers,
        sellers=sellers,
        products=products,
        orders=orders,
        order_items=stage_order_items(raw["order_items"], orders, products, sellers),
        order_payments=stage_order_payments(raw["order_payments"], orders),
        order_reviews=stage_order_reviews(raw["order_reviews"], orders),
    )
