"""The sales reports restated in plain SQL (DuckDB dialect) over the raw tables.

Each constant is an independent statement of one report in :mod:`reports`
or :mod:`analytics`, built on the staging and fact expressions of
:mod:`marketlake.operators.staging_sql`; the tests compare both.
"""

from __future__ import annotations

from marketlake.operators.staging_sql import half_up, with_star

_GMV = "COALESCE(SUM(gmv), 0)"
_DAYS_LATE = "datediff('day', CAST(estimated_delivery_ts AS DATE), CAST(delivered_customer_ts AS DATE))"

KPI_MONTHLY_SQL = with_star(f"""
SELECT CAST(year(order_purchase_ts) AS INTEGER) AS year,
       CAST(month(order_purchase_ts) AS INTEGER) AS month,
       COUNT(DISTINCT order_id) AS orders,
       CAST({_GMV} AS DECIMAL(28, 2)) AS gmv,
       {half_up('SUM(review_score)', 'COUNT(review_score)', 2, 10)} AS avg_review
FROM fact GROUP BY 1, 2 ORDER BY 1, 2""")

KPI_SALES_BY_STATE_SQL = with_star(f"""
SELECT customer_state, COUNT(DISTINCT order_id) AS orders, CAST({_GMV} AS DECIMAL(28, 2)) AS gmv
FROM fact GROUP BY 1 ORDER BY gmv DESC, customer_state ASC NULLS LAST""")

KPI_TOP_CATEGORIES_SQL = with_star("""
SELECT category, COUNT(*) AS items_sold,
       CAST(COALESCE(SUM(COALESCE(item_price, 0)), 0) AS DECIMAL(28, 2)) AS revenue_items
FROM fact GROUP BY 1 ORDER BY revenue_items DESC, category""")

KPI_SLA_SQL = with_star(f"""
SELECT CAST(year(order_purchase_ts) AS INTEGER) AS year,
       CAST(month(order_purchase_ts) AS INTEGER) AS month,
       COUNT(DISTINCT order_id) AS delivered_orders,
       {half_up(f'SUM({_DAYS_LATE})', f'COUNT({_DAYS_LATE})', 2, 10)} AS avg_days_late
FROM fact WHERE delivered_customer_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""")

KPI_PAYMENT_MIX_SQL = with_star("""
SELECT COALESCE(payment_type, 'unknown') AS payment_type, COUNT(DISTINCT order_id) AS orders,
       CAST(COALESCE(SUM(COALESCE(payment_value, 0)), 0) AS DECIMAL(28, 2)) AS total_paid
FROM fact GROUP BY 1 ORDER BY total_paid DESC, payment_type""")

MONTHLY_GMV_SQL = with_star(f"""
SELECT make_date(CAST(year(order_purchase_ts) AS INTEGER), CAST(month(order_purchase_ts) AS INTEGER), 1) AS month,
       CAST({_GMV} AS DECIMAL(18, 2)) AS gmv_brl,
       COUNT(DISTINCT order_id) AS orders_cnt,
       {half_up(_GMV, 'COUNT(DISTINCT order_id)', 2, 18, lift=2)} AS aov_brl
FROM fact GROUP BY 1 ORDER BY 1""")

REVIEW_DISTRIBUTION_SQL = with_star(f"""
, base AS (SELECT review_score, COUNT(*) AS cnt FROM fact WHERE review_score IS NOT NULL GROUP BY 1)
SELECT review_score, cnt, {half_up('100 * cnt', '(SELECT SUM(cnt) FROM base)', 2, 10)} AS pct
FROM base ORDER BY review_score""")

DELIVERY_BY_STATE_SQL = with_star(f"""
SELECT customer_state,
       {half_up(f'SUM({_DAYS_LATE})', 'COUNT(*)', 2, 10)} AS avg_delivery_days,
       {half_up(f'100 * COUNT(*) FILTER (WHERE {_DAYS_LATE} > 0)', 'COUNT(*)', 2, 10)} AS late_rate_pct,
       COUNT(*) AS items_cnt
FROM fact WHERE delivered_customer_ts IS NOT NULL AND estimated_delivery_ts IS NOT NULL
GROUP BY 1""")

TOP_CATEGORIES_SHARE_SQL = with_star(f"""
, base AS (SELECT category, CAST({_GMV} AS DECIMAL(18, 2)) AS gmv_brl, COUNT(*) AS items_cnt
           FROM fact GROUP BY 1)
SELECT category, gmv_brl,
       {half_up('100 * gmv_brl', '(SELECT SUM(gmv_brl) FROM base)', 2, 10, lift=2)} AS revenue_share_pct,
       items_cnt
FROM base""")

KPI_OVERVIEW_SQL = with_star(f"""
SELECT COUNT(DISTINCT order_id) AS orders_cnt, CAST({_GMV} AS DECIMAL(18, 2)) AS gmv_brl,
       COUNT(DISTINCT customer_unique_id) AS unique_customers,
       COALESCE({half_up('SUM(review_score)', 'COUNT(review_score)', 3, 10)}, 0) AS avg_review
FROM fact""")

SALES_TREND_DAILY_SQL = with_star(f"""
SELECT strftime(order_purchase_ts, '%Y-%m-%d') AS label, COUNT(DISTINCT order_id) AS orders,
       CAST({_GMV} AS DECIMAL(18, 2)) AS gmv_brl
FROM fact GROUP BY 1 ORDER BY 1""")

SALES_TREND_HOURLY_SQL = with_star(f"""
SELECT strftime(order_purchase_ts, '%Y-%m-%d %H:00') AS label, COUNT(DISTINCT order_id) AS orders,
       CAST({_GMV} AS DECIMAL(18, 2)) AS gmv_brl
FROM fact GROUP BY 1 ORDER BY 1""")

TRANSACTION_BY_YEAR_SQL = with_star(f"""
SELECT CAST(year(order_purchase_ts) AS INTEGER) AS year, CAST({_GMV} AS DECIMAL(18, 2)) AS gmv_brl
FROM fact GROUP BY 1 ORDER BY 1""")

BEST_CATEGORY_BY_ORDERS_SQL = with_star("""
SELECT category, COUNT(DISTINCT order_id) AS orders FROM fact GROUP BY 1
ORDER BY orders DESC, category ASC LIMIT 8""")

PAYMENT_MIX_ROWS_SQL = with_star("""
SELECT COALESCE(NULLIF(trim(payment_type, ' '), ''), 'unknown') AS payment_type, COUNT(*) AS rows_cnt
FROM fact GROUP BY 1 ORDER BY rows_cnt DESC, payment_type""")

ORDERS_REVENUE_BY_DOW_SQL = with_star(f"""
SELECT CAST(isodow(order_purchase_ts) AS INTEGER) AS dow,
       (['Mon','Tue','Wed','Thu','Fri','Sat','Sun'])[isodow(order_purchase_ts)] AS label,
       COUNT(DISTINCT order_id) AS orders, CAST({_GMV} AS DECIMAL(18, 2)) AS gross_revenue
FROM fact GROUP BY 1, 2 ORDER BY 1""")

ORDERS_REVENUE_BY_HOUR_SQL = with_star(f"""
SELECT CAST(hour(order_purchase_ts) AS INTEGER) AS hour, COUNT(DISTINCT order_id) AS orders,
       CAST({_GMV} AS DECIMAL(18, 2)) AS gross_revenue
FROM fact GROUP BY 1 ORDER BY 1""")

_AOV = half_up(_GMV, "COUNT(DISTINCT order_id)", 2, 18, lift=2)

STATE_KEY_METRICS_SQL = with_star(f"""
SELECT customer_state AS state, COUNT(DISTINCT order_id) AS total_orders,
       CAST({_GMV} AS DECIMAL(18, 2)) AS gross_revenue, COALESCE({_AOV}, 0) AS aov
FROM fact GROUP BY 1 ORDER BY total_orders DESC, state ASC NULLS LAST""")

STATE_KEY_METRICS_TOTAL_SQL = with_star(f"""
SELECT 'Total' AS state, COUNT(DISTINCT order_id) AS total_orders,
       CAST({_GMV} AS DECIMAL(18, 2)) AS gross_revenue, COALESCE({_AOV}, 0) AS aov
FROM fact""")

_BASKET = half_up("COUNT(*)", "COUNT(DISTINCT order_id)", 2, 18)
_CANCEL = half_up("COUNT(DISTINCT order_id) FILTER (WHERE trim(order_status, ' ') = 'canceled')",
                  "COUNT(DISTINCT order_id)", 4, 18)


def _category_select(group: str, cancel: str) -> str:
    return (f"SELECT {group} AS category, COUNT(DISTINCT order_id) AS total_orders, "
            f"CAST({_GMV} AS DECIMAL(18, 2)) AS gross_revenue, COALESCE({_AOV}, 0) AS aov, "
            f"COALESCE({_BASKET}, 0) AS avg_basket_size, {cancel} AS cancel_rate FROM fact")


CATEGORY_KEY_METRICS_SQL = with_star(
    _category_select("category", "CAST(NULL AS DECIMAL(18, 4))")
    + " GROUP BY 1 ORDER BY total_orders DESC, category")

CATEGORY_KEY_METRICS_TOTAL_SQL = with_star(
    _category_select("'Total'", "CAST(NULL AS DECIMAL(18, 4))"))

CATEGORY_CANCEL_RATE_SQL = with_star(
    "SELECT * FROM (" + _category_select("category", f"COALESCE({_CANCEL}, 0)") + " GROUP BY 1) "
    "UNION ALL " + _category_select("'Total'", f"COALESCE({_CANCEL}, 0)"))

FACT_WITH_ORDER_STATUS_SQL = with_star("SELECT order_id, order_item_id, order_status FROM fact")

REFRESH_WAREHOUSE_SQL = with_star("""
SELECT order_id, order_item_id, order_date_id, customer_id, seller_id, product_id, order_status,
       payment_type, item_price, freight_value, payment_value, payment_installments, review_score,
       order_purchase_ts, delivered_customer_ts, estimated_delivery_ts
FROM fact""")

DIM_DATE_SQL = with_star("""
, bounds AS (SELECT MIN(CAST(order_purchase_timestamp AS DATE)) AS lo,
                    MAX(CAST(order_purchase_timestamp AS DATE)) AS hi FROM stg_orders),
days AS (SELECT CAST(d AS DATE) AS d FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) t(d)
         WHERE bounds.lo IS NOT NULL)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
       strftime(d, '%b') AS month_name, strftime(d, '%a') AS day_name,
       isodow(d) IN (6, 7) AS is_weekend
FROM days""")

DIM_ORDER_STATUS_MEMBERS_SQL = with_star(
    "SELECT DISTINCT order_status FROM stg_orders WHERE order_status IS NOT NULL")

REPORT_SQL = {
    "kpi_monthly": KPI_MONTHLY_SQL,
    "kpi_sales_by_state": KPI_SALES_BY_STATE_SQL,
    "kpi_top_categories": KPI_TOP_CATEGORIES_SQL,
    "kpi_sla": KPI_SLA_SQL,
    "kpi_payment_mix": KPI_PAYMENT_MIX_SQL,
    "monthly_gmv": MONTHLY_GMV_SQL,
    "review_distribution": REVIEW_DISTRIBUTION_SQL,
    "delivery_by_state": DELIVERY_BY_STATE_SQL,
    "top_categories_share": TOP_CATEGORIES_SHARE_SQL,
    "kpi_overview": KPI_OVERVIEW_SQL,
    "sales_trend_daily": SALES_TREND_DAILY_SQL,
    "sales_trend_hourly": SALES_TREND_HOURLY_SQL,
    "transaction_by_year": TRANSACTION_BY_YEAR_SQL,
    "best_category_by_orders": BEST_CATEGORY_BY_ORDERS_SQL,
    "payment_mix_rows": PAYMENT_MIX_ROWS_SQL,
    "orders_revenue_by_dow": ORDERS_REVENUE_BY_DOW_SQL,
    "orders_revenue_by_hour": ORDERS_REVENUE_BY_HOUR_SQL,
    "state_key_metrics": STATE_KEY_METRICS_SQL,
    "state_key_metrics_total": STATE_KEY_METRICS_TOTAL_SQL,
    "category_key_metrics": CATEGORY_KEY_METRICS_SQL,
    "category_key_metrics_total": CATEGORY_KEY_METRICS_TOTAL_SQL,
    "category_cancel_rate": CATEGORY_CANCEL_RATE_SQL,
    "fact_with_order_status": FACT_WITH_ORDER_STATUS_SQL,
    "refresh_warehouse": REFRESH_WAREHOUSE_SQL,
    "dim_date": DIM_DATE_SQL,
}
