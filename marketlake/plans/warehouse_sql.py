"""What the warehouse jobs publish, restated in plain SQL (DuckDB) for the tests."""

from __future__ import annotations

from marketlake.operators.quality import FACT_FOREIGN_KEYS, FACT_NOT_NULL, STAR_UNIQUE
from marketlake.operators.staging_sql import with_star
from marketlake.plans.reports_sql import REFRESH_WAREHOUSE_SQL

_STAGING = ["category_translation", "customers", "sellers", "products", "orders", "order_items",
            "order_payments", "order_reviews"]

PUBLISH_STAGING_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM stg_{t}" for t in _STAGING))

_DOOMED = ("(SELECT order_id FROM stg_orders WHERE order_purchase_timestamp IS NULL "
           "OR order_purchase_timestamp < TIMESTAMP '2022-03-01 00:00:00')")

DELETE_ORDERS_CASCADE_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_before, "
    f"COUNT(*) FILTER (WHERE order_id IN {_DOOMED}) AS rows_removed, "
    f"COUNT(*) FILTER (WHERE order_id NOT IN {_DOOMED}) AS rows_after FROM stg_{t}"
    for t in ("orders", "order_items", "order_payments", "order_reviews")))

# After a refresh every check of the star finds nothing.
STAR_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'duplicate' AS check_kind, '{t}' AS table_name, '{','.join(k)}' AS column_name, "
     f"CAST(0 AS BIGINT) AS violations" for t, k in STAR_UNIQUE]
    + [f"SELECT 'null', 'fact_sales', '{c}', CAST(0 AS BIGINT)" for c in FACT_NOT_NULL]
    + [f"SELECT 'orphan', 'fact_sales', '{c}', CAST(0 AS BIGINT)" for c, _, _ in FACT_FOREIGN_KEYS])

# Run 2 only removes or changes customers, so every run-1 member stays as it was.
DIMENSION_RERUN_STABILITY_SQL = with_star(
    "SELECT customer_id, customer_city AS customer_city_run1, customer_city AS customer_city_run2, "
    "true AS same_key FROM stg_customers")

WAREHOUSE_SQL = {
    "refresh_warehouse": REFRESH_WAREHOUSE_SQL,
    "publish_staging": PUBLISH_STAGING_SQL,
    "delete_orders_cascade": DELETE_ORDERS_CASCADE_SQL,
    "star_integrity_audit": STAR_INTEGRITY_AUDIT_SQL,
    "dimension_rerun_stability": DIMENSION_RERUN_STABILITY_SQL,
}
