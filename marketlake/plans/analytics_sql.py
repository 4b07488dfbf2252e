"""The customer, seller, delivery and review analyses restated in plain SQL (DuckDB).

Independent statements of :mod:`analytics`, compared with it by the tests.
"""

from __future__ import annotations

from marketlake.operators.staging_sql import half_up, with_star

_GMV = "COALESCE(SUM(gmv), 0)"
_DAYS_LATE = "datediff('day', CAST(estimated_delivery_ts AS DATE), CAST(delivered_customer_ts AS DATE))"
_MONTH = "make_date(CAST(year({c}) AS INTEGER), CAST(month({c}) AS INTEGER), 1)"

CUSTOMER_PURCHASE_HISTORY_SQL = with_star(f"""
SELECT customer_unique_id, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS customer_ids, CAST({_GMV} AS DECIMAL(18, 2)) AS gmv_brl,
       MIN(order_purchase_ts) AS first_purchase_ts, MAX(order_purchase_ts) AS last_purchase_ts
FROM fact WHERE customer_unique_id IS NOT NULL GROUP BY 1""")

MONTHLY_COHORT_RETENTION_SQL = with_star(f"""
, active AS (SELECT DISTINCT customer_unique_id, {_MONTH.format(c='order_purchase_ts')} AS month
             FROM fact WHERE customer_unique_id IS NOT NULL),
cohort AS (SELECT customer_unique_id, MIN(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, s.cohort_size
FROM active a JOIN cohort c USING (customer_unique_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 4 ORDER BY 1, 2""")

REPEAT_CUSTOMER_SHARE_SQL = with_star(f"""
, per AS (SELECT customer_unique_id, COUNT(DISTINCT order_id) AS n FROM fact
          WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT COUNT(*) AS customers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers,
       COALESCE({half_up('100 * COUNT(*) FILTER (WHERE n >= 2)', 'COUNT(*)', 2, 10)}, 0) AS repeat_pct
FROM per""")

PAYMENT_RECONCILIATION_SQL = with_star("""
, it AS (SELECT order_id, CAST(SUM(COALESCE(price, 0) + COALESCE(freight_value, 0)) AS DECIMAL(28, 2)) AS items_total
         FROM stg_order_items GROUP BY 1),
pa AS (SELECT order_id, CAST(SUM(COALESCE(payment_value, 0)) AS DECIMAL(28, 2)) AS paid_total
       FROM stg_order_payments GROUP BY 1)
SELECT COALESCE(it.order_id, pa.order_id) AS order_id, items_total, paid_total,
       CAST(paid_total - items_total AS DECIMAL(29, 2)) AS difference,
       CASE WHEN items_total IS NULL THEN 'no_items' WHEN paid_total IS NULL THEN 'no_payment'
            WHEN paid_total = items_total THEN 'match' ELSE 'mismatch' END AS verdict
FROM it FULL OUTER JOIN pa ON it.order_id = pa.order_id""")

ORDERS_BY_STATUS_SQL = with_star("""
SELECT order_status, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM stg_order_items)) AS orders_with_items,
       COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS orders_without_purchase_time
FROM stg_orders GROUP BY 1""")

LATE_ORDERS_SQL = with_star(f"""
SELECT order_id, customer_state, order_purchase_ts, CAST({_DAYS_LATE} AS INTEGER) AS days_late,
       COUNT(*) AS items
FROM fact WHERE delivered_customer_ts IS NOT NULL AND estimated_delivery_ts IS NOT NULL
  AND {_DAYS_LATE} > 0
GROUP BY order_id, customer_state, order_purchase_ts, delivered_customer_ts, estimated_delivery_ts""")

REVIEW_SCORE_BY_LATENESS_SQL = with_star(f"""
, per AS (SELECT DISTINCT order_id, {_DAYS_LATE} AS d, review_score FROM fact
          WHERE delivered_customer_ts IS NOT NULL AND estimated_delivery_ts IS NOT NULL
            AND review_score IS NOT NULL)
SELECT CASE WHEN d < 0 THEN 'early' WHEN d = 0 THEN 'on_time' WHEN d <= 3 THEN '1-3'
            WHEN d <= 7 THEN '4-7' WHEN d <= 14 THEN '8-14' ELSE '15+' END AS bucket,
       COUNT(DISTINCT order_id) AS orders,
       {half_up('SUM(review_score)', 'COUNT(review_score)', 2, 10)} AS avg_score
FROM per GROUP BY 1""")

REVIEW_RESPONSE_TIME_SQL = with_star(f"""
SELECT {_MONTH.format(c='review_creation_date')} AS month, COUNT(*) AS reviews,
       COUNT(review_answer_timestamp) AS answered,
       {half_up("SUM(date_diff('second', review_creation_date, review_answer_timestamp))",
                'COUNT(review_answer_timestamp) * 3600', 2, 12)} AS avg_answer_hours
FROM stg_order_reviews GROUP BY 1""")

_TRIMMED = "trim(review_comment_message, ' ' || chr(9) || chr(13) || chr(10))"

REVIEW_TEXT_STATS_SQL = with_star(f"""
SELECT review_score, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE length({_TRIMMED}) > 0) AS with_comment,
       {half_up(f'SUM(length({_TRIMMED})) FILTER (WHERE length({_TRIMMED}) > 0)',
                f'COUNT(*) FILTER (WHERE length({_TRIMMED}) > 0)', 2, 12)} AS avg_comment_chars
FROM stg_order_reviews GROUP BY 1""")

SELLER_KEY_METRICS_SQL = with_star(f"""
SELECT seller_id, seller_state, COUNT(*) AS items_cnt, COUNT(DISTINCT order_id) AS total_orders,
       CAST({_GMV} AS DECIMAL(18, 2)) AS gross_revenue,
       COALESCE({half_up(_GMV, 'COUNT(DISTINCT order_id)', 2, 18, lift=2)}, 0) AS aov,
       {half_up(f'100 * COUNT(*) FILTER (WHERE delivered_customer_ts IS NOT NULL AND estimated_delivery_ts IS NOT NULL AND {_DAYS_LATE} > 0)',
                'COUNT(*) FILTER (WHERE delivered_customer_ts IS NOT NULL AND estimated_delivery_ts IS NOT NULL)', 2, 10)} AS late_rate_pct
FROM fact GROUP BY 1, 2""")

TOP_SELLERS_BY_GMV_SQL = with_star(f"""
, per AS (SELECT seller_id, CAST({_GMV} AS DECIMAL(18, 2)) AS gmv_brl FROM fact GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY gmv_brl DESC, seller_id ASC) AS r FROM per)
SELECT CAST(r AS INTEGER) AS gmv_rank, seller_id, gmv_brl,
       {half_up('100 * gmv_brl', '(SELECT SUM(gmv) FROM fact)', 2, 10, lift=2)} AS share_pct
FROM ranked WHERE r <= 20 ORDER BY r""")

STATE_CATEGORY_GMV_SQL = with_star(f"""
SELECT customer_state, category, COUNT(DISTINCT order_id) AS orders,
       CAST({_GMV} AS DECIMAL(18, 2)) AS gmv_brl
FROM fact GROUP BY 1, 2""")

CATEGORY_MONTHLY_RANK_SQL = with_star(f"""
, per AS (SELECT {_MONTH.format(c='order_purchase_ts')} AS month, category,
                 CAST({_GMV} AS DECIMAL(18, 2)) AS gmv_brl FROM fact GROUP BY 1, 2)
SELECT month, category, gmv_brl,
       CAST(row_number() OVER (PARTITION BY month ORDER BY gmv_brl DESC, category ASC) AS INTEGER) AS gmv_rank
FROM per ORDER BY month, gmv_rank""")

UNTRANSLATED_CATEGORIES_SQL = with_star(f"""
SELECT category_name, COUNT(*) AS items, COUNT(DISTINCT order_id) AS orders,
       CAST({_GMV} AS DECIMAL(18, 2)) AS gmv_brl
FROM fact WHERE category_name IS NOT NULL AND category_english IS NULL GROUP BY 1""")

SELLER_MONTHLY_SHARE_SQL = with_star(f"""
, per AS (SELECT {_MONTH.format(c='order_purchase_ts')} AS month, seller_id,
                 CAST({_GMV} AS DECIMAL(18, 2)) AS gmv_brl FROM fact GROUP BY 1, 2),
tot AS (SELECT month, SUM(gmv_brl) AS total FROM per GROUP BY 1)
SELECT month, seller_id, gmv_brl,
       {half_up('100 * gmv_brl', 'total', 2, 10, lift=2)} AS share_pct
FROM per JOIN tot USING (month)""")

SELLER_LATE_RATE_TREND_SQL = with_star(f"""
SELECT {_MONTH.format(c='order_purchase_ts')} AS month, seller_id, COUNT(*) AS delivered_items,
       COUNT(*) FILTER (WHERE {_DAYS_LATE} > 0) AS late_items,
       {half_up(f'100 * COUNT(*) FILTER (WHERE {_DAYS_LATE} > 0)', 'COUNT(*)', 2, 10)} AS late_rate_pct
FROM fact WHERE delivered_customer_ts IS NOT NULL AND estimated_delivery_ts IS NOT NULL
GROUP BY 1, 2""")

ANALYTICS_SQL = {
    "customer_purchase_history": CUSTOMER_PURCHASE_HISTORY_SQL,
    "monthly_cohort_retention": MONTHLY_COHORT_RETENTION_SQL,
    "repeat_customer_share": REPEAT_CUSTOMER_SHARE_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "orders_by_status": ORDERS_BY_STATUS_SQL,
    "late_orders": LATE_ORDERS_SQL,
    "review_score_by_lateness": REVIEW_SCORE_BY_LATENESS_SQL,
    "review_response_time": REVIEW_RESPONSE_TIME_SQL,
    "review_text_stats": REVIEW_TEXT_STATS_SQL,
    "seller_key_metrics": SELLER_KEY_METRICS_SQL,
    "top_sellers_by_gmv": TOP_SELLERS_BY_GMV_SQL,
    "state_category_gmv": STATE_CATEGORY_GMV_SQL,
    "category_monthly_rank": CATEGORY_MONTHLY_RANK_SQL,
    "untranslated_categories": UNTRANSLATED_CATEGORIES_SQL,
    "seller_monthly_share": SELLER_MONTHLY_SHARE_SQL,
    "seller_late_rate_trend": SELLER_LATE_RATE_TREND_SQL,
}
