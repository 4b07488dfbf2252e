"""The raw-table data-quality checks restated in plain SQL (DuckDB), for the tests."""

from __future__ import annotations

# (export table, key columns, NOT NULL columns), in staging order.
_TABLES = [
    ("category_translation", ["product_category_name"], ["product_category_name"]),
    ("customers", ["customer_id"], ["customer_id"]),
    ("sellers", ["seller_id"], ["seller_id"]),
    ("products", ["product_id"], ["product_id"]),
    ("market_orders", ["order_id"], ["order_id", "customer_id"]),
    ("order_items", ["order_id", "order_item_id"],
     ["order_id", "order_item_id", "product_id", "seller_id"]),
    ("order_payments", ["order_id", "payment_sequential"], ["order_id", "payment_sequential"]),
    ("order_reviews", ["review_id"], ["review_id", "order_id"]),
]

# (child, column, parent, parent column)
_FOREIGN_KEYS = [
    ("market_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "market_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "market_orders", "order_id"),
    ("order_reviews", "order_id", "market_orders", "order_id"),
]


def _duplicates(table: str, key: list[str]) -> str:
    keys = ", ".join(key)
    text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return (f"SELECT '{table}' AS table_name, {text} AS key_value, COUNT(*) AS row_count, "
            f"COUNT(DISTINCT t) AS distinct_rows FROM {table} t WHERE {not_null} "
            f"GROUP BY {keys} HAVING COUNT(*) > 1")


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(_duplicates(t, k) for t, k, _ in _TABLES)

NULL_VIOLATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows, COUNT(*) AS total_rows FROM {t}"
    for t, _, cols in _TABLES for c in cols)

ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS column_name, '{parent}' AS parent_table, "
    f"COUNT(*) AS orphan_rows, COUNT(DISTINCT {col}) AS orphan_keys FROM {child} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN "
    f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
    for child, col, parent, pcol in _FOREIGN_KEYS)

QUALITY_SQL = {
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "null_violation_report": NULL_VIOLATION_REPORT_SQL,
    "orphan_report": ORPHAN_REPORT_SQL,
}
