"""Staging and star rules restated in plain SQL (DuckDB dialect) over the raw tables.

These statements are an independent second statement of the staging rules,
used by the tests to check the Spark jobs.  Raw tables are visible under
their export names (``market_orders`` for the orders export).
"""

from __future__ import annotations


def _first_per_key(table: str, key: str, order: str, where: str) -> str:
    return (f"SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order}) AS __rn FROM {table} WHERE {where}) "
            f"WHERE __rn = 1")


def _asc(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


STAGE_CATEGORY_TRANSLATION_SQL = _first_per_key(
    "category_translation", "product_category_name", _asc("product_category_name_english"),
    "product_category_name IS NOT NULL")

STAGE_CUSTOMERS_SQL = _first_per_key(
    "customers", "customer_id",
    _asc("customer_unique_id, customer_zip_code_prefix, customer_city, customer_state"),
    "customer_id IS NOT NULL")

STAGE_SELLERS_SQL = _first_per_key(
    "sellers", "seller_id", _asc("seller_zip_code_prefix, seller_city, seller_state"),
    "seller_id IS NOT NULL")

STAGE_PRODUCTS_SQL = _first_per_key(
    "products", "product_id",
    _asc("product_category_name, product_name_lenght, product_description_lenght, "
         "product_photos_qty, product_weight_g, product_length_cm, product_height_cm, "
         "product_width_cm"),
    "product_id IS NOT NULL")

ORDER_COLUMNS_AFTER_ID = ("customer_id, order_status, order_purchase_timestamp, order_approved_at, "
                          "order_delivered_carrier_date, order_delivered_customer_date, "
                          "order_estimated_delivery_date")

STAGE_ORDERS_SQL = _first_per_key(
    "market_orders", "order_id", _asc(ORDER_COLUMNS_AFTER_ID),
    "order_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM stg_customers)")

STAGE_ORDER_ITEMS_SQL = _first_per_key(
    "order_items", "order_id, order_item_id",
    _asc("product_id, seller_id, shipping_limit_date, price, freight_value"),
    "order_id IS NOT NULL AND order_item_id IS NOT NULL "
    "AND order_id IN (SELECT order_id FROM stg_orders) "
    "AND product_id IN (SELECT product_id FROM stg_products) "
    "AND seller_id IN (SELECT seller_id FROM stg_sellers)")

STAGE_ORDER_PAYMENTS_SQL = _first_per_key(
    "order_payments", "order_id, payment_sequential",
    _asc("payment_type, payment_installments, payment_value"),
    "order_id IS NOT NULL AND payment_sequential IS NOT NULL "
    "AND order_id IN (SELECT order_id FROM stg_orders)")

STAGE_ORDER_REVIEWS_SQL = _first_per_key(
    "order_reviews", "review_id",
    _asc("order_id, review_score, review_comment_title, review_comment_message, "
         "review_creation_date, review_answer_timestamp"),
    "review_id IS NOT NULL AND order_id IN (SELECT order_id FROM stg_orders)")

LAST_PAYMENT_SQL = ("SELECT order_id, payment_sequential, payment_type, payment_installments, "
                    "payment_value FROM (SELECT *, row_number() OVER (PARTITION BY order_id "
                    "ORDER BY payment_sequential DESC) AS __rn FROM stg_order_payments) "
                    "WHERE __rn = 1")

LATEST_REVIEW_SQL = ("SELECT order_id, review_id, review_score, review_answer_timestamp FROM "
                     "(SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "
                     "review_answer_timestamp DESC NULLS LAST, review_id ASC) AS __rn "
                     "FROM stg_order_reviews) WHERE __rn = 1")

PRODUCT_MEMBERS_SQL = ("SELECT p.product_id, p.product_category_name AS category_name, "
                       "t.product_category_name_english AS category_english "
                       "FROM stg_products p LEFT JOIN stg_category_translation t "
                       "ON t.product_category_name = p.product_category_name")

# The fact with natural keys and the dimension attributes reports read.
FACT_ROWS_SQL = """
SELECT i.order_id, i.order_item_id,
       CAST(year(o.order_purchase_timestamp) * 10000 + month(o.order_purchase_timestamp) * 100
            + day(o.order_purchase_timestamp) AS INTEGER) AS order_date_id,
       o.customer_id, i.seller_id, i.product_id, o.order_status, pay.payment_type,
       i.price AS item_price, i.freight_value, pay.payment_value, pay.payment_installments,
       rev.review_score, o.order_purchase_timestamp AS order_purchase_ts,
       o.order_delivered_customer_date AS delivered_customer_ts,
       o.order_estimated_delivery_date AS estimated_delivery_ts,
       c.customer_unique_id, c.customer_state, s.seller_state,
       dp.category_name, dp.category_english,
       COALESCE(dp.category_english, dp.category_name, 'unknown') AS category,
       COALESCE(i.price, 0) + COALESCE(i.freight_value, 0) AS gmv
FROM stg_order_items i
JOIN stg_orders o ON o.order_id = i.order_id
JOIN stg_customers c ON c.customer_id = o.customer_id
JOIN stg_sellers s ON s.seller_id = i.seller_id
JOIN dim_product_members dp ON dp.product_id = i.product_id
LEFT JOIN last_payment pay ON pay.order_id = i.order_id
LEFT JOIN latest_review rev ON rev.order_id = i.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
"""

# Common table expressions every statement below starts from.
STAR_CTES = f"""WITH
stg_category_translation AS ({STAGE_CATEGORY_TRANSLATION_SQL}),
stg_customers AS ({STAGE_CUSTOMERS_SQL}),
stg_sellers AS ({STAGE_SELLERS_SQL}),
stg_products AS ({STAGE_PRODUCTS_SQL}),
stg_orders AS ({STAGE_ORDERS_SQL}),
stg_order_items AS ({STAGE_ORDER_ITEMS_SQL}),
stg_order_payments AS ({STAGE_ORDER_PAYMENTS_SQL}),
stg_order_reviews AS ({STAGE_ORDER_REVIEWS_SQL}),
last_payment AS ({LAST_PAYMENT_SQL}),
latest_review AS ({LATEST_REVIEW_SQL}),
dim_product_members AS ({PRODUCT_MEMBERS_SQL}),
fact AS ({FACT_ROWS_SQL})
"""


def with_star(select: str) -> str:
    """A full statement: the shared staging and fact CTEs, then ``select``."""
    return STAR_CTES + select


def half_up(num: str, den: str, scale: int, precision: int, lift: int = 0) -> str:
    """Exact ``num / den`` rounded half away from zero, as SQL text.

    ``lift`` is the number of decimal places needed to make both operands
    whole.  NULL when the divisor is 0 or NULL.
    """
    n = f"CAST(({num}) * {10 ** (scale + lift)} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** lift} AS HUGEINT)"
    units = (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
             f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")
    step = ("0." + "0" * (scale - 1) + "1") if scale else "1"
    return f"CAST(CAST({units} AS DECIMAL(20, 0)) * {step} AS DECIMAL({precision}, {scale}))"


STAGE_SQL = {
    "stage_category_translation": with_star("SELECT * FROM stg_category_translation"),
    "stage_customers": with_star("SELECT * FROM stg_customers"),
    "stage_sellers": with_star("SELECT * FROM stg_sellers"),
    "stage_products": with_star("SELECT * FROM stg_products"),
    "stage_orders": with_star("SELECT * FROM stg_orders"),
    "stage_order_items": with_star("SELECT * FROM stg_order_items"),
    "stage_order_payments": with_star("SELECT * FROM stg_order_payments"),
    "stage_order_reviews": with_star("SELECT * FROM stg_order_reviews"),
    "last_payment_per_order": with_star("SELECT * FROM last_payment"),
    "latest_review_per_order": with_star("SELECT * FROM latest_review"),
}
