"""Final results of the streaming jobs restated in plain SQL (DuckDB), for the tests."""

from __future__ import annotations

from marketlake.operators.staging_sql import ORDER_COLUMNS_AFTER_ID, _asc, half_up

STREAM_DEDUP_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"

STREAM_HOURLY_ORDER_INTAKE_SQL = """
SELECT strftime(order_purchase_timestamp, '%Y-%m-%d %H:00') AS label,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) AS raw_rows
FROM market_orders WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY 1"""

STREAM_REVIEW_DAILY_SCORES_SQL = f"""
SELECT CAST(review_creation_date AS DATE) AS day, COUNT(*) AS reviews,
       COUNT(review_score) AS scored,
       {half_up('SUM(review_score)', 'COUNT(review_score)', 2, 10)} AS avg_score
FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1"""

UPSERT_ORDERS_STREAM_SQL = (
    "SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "
    f"{_asc(ORDER_COLUMNS_AFTER_ID)}) AS __rn FROM market_orders WHERE order_id IS NOT NULL) "
    "WHERE __rn = 1")

STREAM_SQL = {
    "stream_dedup_order_items": STREAM_DEDUP_ORDER_ITEMS_SQL,
    "stream_hourly_order_intake": STREAM_HOURLY_ORDER_INTAKE_SQL,
    "stream_review_daily_scores": STREAM_REVIEW_DAILY_SCORES_SQL,
    "upsert_orders_stream": UPSERT_ORDERS_STREAM_SQL,
}
