"""Declared schemas of the raw exports, staging keys and the star schema.

Raw tables mirror the marketplace CSV exports: every column nullable, no keys.
Staging keeps the same columns and adds the primary keys, NOT NULL columns and
foreign keys listed here, which the data-quality checks enforce.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
COORD = T.DecimalType(24, 20)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I)),
    "category_translation": _struct(
        ("product_category_name", S), ("product_category_name_english", S)),
    "orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "order_items": _struct(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _struct(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS)),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", COORD),
        ("geolocation_lng", COORD), ("geolocation_city", S), ("geolocation_state", S)),
}

# What stored raw rows hold besides: the landed file and record they came from, NULL for exports.
RAW_FILE_COLUMNS = [T.StructField("file_name", S), T.StructField("record_no", I)]

# Name of each raw table in an export folder; the orders export lands as
# "market_orders", every other table under its own name.
EXPORT_FILE_NAMES: dict[str, str] = {
    "customers": "customers",
    "sellers": "sellers",
    "products": "products",
    "category_translation": "category_translation",
    "orders": "market_orders",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "geolocation": "geolocation",
}

# The eight staging tables in load order (parents first).
STAGING_TABLES = ["category_translation", "customers", "sellers", "products", "orders",
                  "order_items", "order_payments", "order_reviews"]

PRIMARY_KEYS: dict[str, list[str]] = {
    "category_translation": ["product_category_name"],
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
}

# Columns staging declares NOT NULL beyond the primary key.
NOT_NULL: dict[str, list[str]] = {
    "category_translation": ["product_category_name"],
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "orders": ["order_id", "customer_id"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
}

# (child table, column, parent table, parent column)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
]

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": T.StructType([
        T.StructField("date_id", I), T.StructField("full_date", T.DateType()),
        T.StructField("year", I), T.StructField("month", I), T.StructField("day", I),
        T.StructField("quarter", I), T.StructField("month_name", S),
        T.StructField("day_name", S), T.StructField("is_weekend", T.BooleanType())]),
    "dim_customer": _struct(("customer_sk", L), ("customer_id", S), ("customer_unique_id", S),
                            ("customer_city", S), ("customer_state", S)),
    "dim_seller": _struct(("seller_sk", L), ("seller_id", S), ("seller_city", S),
                          ("seller_state", S)),
    "dim_product": _struct(("product_sk", L), ("product_id", S), ("category_name", S),
                           ("category_english", S)),
    "dim_order_status": _struct(("order_status_sk", L), ("order_status", S)),
    "dim_payment_type": _struct(("payment_type_sk", L), ("payment_type", S)),
    "fact_sales": _struct(
        ("order_id", S), ("order_item_id", I), ("order_date_id", I), ("customer_sk", L),
        ("seller_sk", L), ("product_sk", L), ("order_status_sk", L), ("payment_type_sk", L),
        ("item_price", MONEY), ("freight_value", MONEY), ("payment_value", MONEY),
        ("payment_installments", I), ("review_score", I), ("order_purchase_ts", TS),
        ("delivered_customer_ts", TS), ("estimated_delivery_ts", TS)),
}

# Natural key and surrogate key of each insert-only dimension.
DIMENSION_KEYS: dict[str, tuple[str, str | None]] = {
    "dim_date": ("date_id", None),
    "dim_customer": ("customer_id", "customer_sk"),
    "dim_seller": ("seller_id", "seller_sk"),
    "dim_product": ("product_id", "product_sk"),
    "dim_order_status": ("order_status", "order_status_sk"),
    "dim_payment_type": ("payment_type", "payment_type_sk"),
}
