"""The nine KPI views as Spark SQL over the mart tables, for the catalog.

They hold what the reports of the same names compute (see :mod:`marketlake.plans.reports`), in a form
that a catalog keeps beyond the session.  ``{dm}`` is the mart's database.  Quotients are exact
decimals before they are rounded half away from zero.
"""

from __future__ import annotations

_GMV = "coalesce(item_price, 0) + coalesce(freight_value, 0)"
_DAYS_LATE = "datediff(to_date(delivered_customer_ts), to_date(estimated_delivery_ts))"
_CATEGORY = "coalesce(category_english, category_name, 'unknown')"
_MONTH = ("CAST(order_date_id div 10000 AS int) AS year, "
          "CAST(order_date_id div 100 % 100 AS int) AS month")


def _ratio(num: str, den: str, kind: str = "decimal(10,2)") -> str:
    """A quotient rounded to two places, NULL if ``den`` is 0."""
    return (f"CAST(round(CAST({num} AS decimal(20,2)) / nullif(CAST({den} AS decimal(18,2)), 0), 2)"
            f" AS {kind})")


def _money(expr: str, precision: int = 28) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS decimal({precision},2))"


KPI_VIEW_SQL = {
    "v_kpi_monthly": f"""
        SELECT year, month, count(DISTINCT order_id) AS orders, {_money(_GMV)} AS gmv,
               {_ratio("sum(review_score)", "count(review_score)")} AS avg_review
        FROM (SELECT *, {_MONTH} FROM {{dm}}.fact_sales) GROUP BY year, month""",
    "v_kpi_sales_by_state": f"""
        SELECT customer_state, count(DISTINCT order_id) AS orders, {_money(_GMV)} AS gmv
        FROM {{dm}}.fact_sales JOIN {{dm}}.dim_customer USING (customer_sk) GROUP BY customer_state""",
    "v_kpi_top_categories": f"""
        SELECT {_CATEGORY} AS category, count(*) AS items_sold, {_money("coalesce(item_price, 0)")} AS revenue_items
        FROM {{dm}}.fact_sales JOIN {{dm}}.dim_product USING (product_sk) GROUP BY 1""",
    "v_kpi_sla": f"""
        SELECT year, month, count(DISTINCT order_id) AS delivered_orders,
               {_ratio("sum(days_late)", "count(days_late)")} AS avg_days_late
        FROM (SELECT order_id, {_DAYS_LATE} AS days_late, {_MONTH}
              FROM {{dm}}.fact_sales WHERE delivered_customer_ts IS NOT NULL) GROUP BY year, month""",
    "v_kpi_payment_mix": f"""
        SELECT coalesce(payment_type, 'unknown') AS payment_type, count(DISTINCT order_id) AS orders,
               {_money("coalesce(payment_value, 0)")} AS total_paid
        FROM {{dm}}.fact_sales LEFT JOIN {{dm}}.dim_payment_type USING (payment_type_sk) GROUP BY 1""",
    "v_monthly_gmv": f"""
        SELECT make_date(year, month, 1) AS month, {_money(_GMV, 18)} AS gmv_brl,
               count(DISTINCT order_id) AS orders_cnt,
               {_ratio(f"sum({_GMV})", "count(DISTINCT order_id)", "decimal(18,2)")} AS aov_brl
        FROM (SELECT *, {_MONTH} FROM {{dm}}.fact_sales) GROUP BY year, month""",
    "v_review_distribution": f"""
        SELECT review_score, count(*) AS cnt, {_ratio("100 * count(*)", "sum(count(*)) OVER ()")} AS pct
        FROM {{dm}}.fact_sales WHERE review_score IS NOT NULL GROUP BY review_score""",
    "v_delivery_by_state": f"""
        SELECT customer_state, {_ratio("sum(days_late)", "count(*)")} AS avg_delivery_days,
               {_ratio("100 * count_if(days_late > 0)", "count(*)")} AS late_rate_pct, count(*) AS items_cnt
        FROM (SELECT customer_sk, {_DAYS_LATE} AS days_late FROM {{dm}}.fact_sales) AS late
        JOIN {{dm}}.dim_customer USING (customer_sk) WHERE days_late IS NOT NULL GROUP BY customer_state""",
    "v_top_categories": f"""
        SELECT category, gmv_brl, {_ratio("100 * gmv_brl", "sum(gmv_brl) OVER ()")} AS revenue_share_pct, items_cnt
        FROM (SELECT {_CATEGORY} AS category, {_money(_GMV, 18)} AS gmv_brl, count(*) AS items_cnt
              FROM {{dm}}.fact_sales JOIN {{dm}}.dim_product USING (product_sk) GROUP BY 1)""",
}
