"""Sales reports over the star schema: the KPI views and the dashboard endpoints.

Every report is a lazy DataFrame over the fact and, where needed, one
dimension.  Shared rules:

* GMV of a row is price plus freight with NULL as 0, summed exactly.
* ``orders`` is the exact number of distinct order ids.
* Averages are item-weighted (each fact row counts) unless a report says
  per order, and are rounded half away from zero by :func:`ratio`.
* Time buckets without sales are absent, not zero-filled.
* Labels and calendar parts are read from the zone-less purchase time as
  written, so the session time zone never shifts them.

Per-group results are small (bounded by calendar, states or categories), so a
one-row grand total is joined to them as a broadcast, which is the only
broadcast written here; every other join strategy is left to the optimizer
and adaptive execution, which broadcast a dimension only once its measured
size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.measures import (
    category, day_label, days_late, gmv_line, hour_label, iso_weekday, ratio, ratio_or_zero,
    sum_money,
)
from marketlake.operators.dimensions import DAY_ABBREVIATIONS
from marketlake.operators.fact import with_order_status
from marketlake.operators.joins import attach_one_row



def _orders() -> Column:
    """Exact number of distinct order ids."""
    return F.countDistinct("order_id")


def _year_month(fact: DataFrame) -> DataFrame:
    """Calendar year and month of the purchase, read from the fact's date key.

    The key is a ``yyyymmdd`` integer of a day the calendar dimension holds, so
    splitting it gives the dimension's year and month without a join.
    """
    return (fact.withColumn("year", (F.col("order_date_id") / 10000).cast("int"))
            .withColumn("month", ((F.col("order_date_id") / 100).cast("int") % 100).cast("int")))


def _with_customer(star, cols: list[str]) -> DataFrame:
    return star.fact.join(star.dim_customer.select("customer_sk", *cols), "customer_sk")


def _with_category(star, rows: DataFrame | None = None) -> DataFrame:
    """Fact rows, or rows already grouped by product, with the product's category."""
    products = star.dim_product.select("product_sk", category().alias("category"))
    return (star.fact if rows is None else rows).join(products, "product_sk")


def _sold_by_category(star, amount: Column, precision: int) -> DataFrame:
    """Item rows and a sum per category; products are summed first, so only totals are joined."""
    per_product = star.fact.groupBy("product_sk").agg(
        F.count(F.lit(1)).alias("items"), sum_money(amount, 28).alias("amount"))
    return _with_category(star, per_product).groupBy("category").agg(
        F.sum("items").alias("items"), sum_money(F.col("amount"), precision).alias("amount"))


def _one_row_total(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Join a one-row grand total to every row (a broadcast of exactly one row)."""
    return attach_one_row(df, df.agg(expr.alias(name)))


# --- KPI views --------------------------------------------------------------

def kpi_monthly(star) -> DataFrame:
    """Orders, GMV and item-weighted average review per purchase month."""
    return (_year_month(star.fact).groupBy("year", "month")
            .agg(_orders().alias("orders"),
                 sum_money(gmv_line(), 28).alias("gmv"),
                 ratio(F.sum("review_score"), F.count("review_score"), 2,
                       precision=10).alias("avg_review"))
            .orderBy("year", "month"))


def kpi_sales_by_state(star) -> DataFrame:
    """Orders and GMV per customer state (as first recorded), largest GMV first."""
    return (_with_customer(star, ["customer_state"]).groupBy("customer_state")
            .agg(_orders().alias("orders"), sum_money(gmv_line(), 28).alias("gmv"))
            .orderBy(F.col("gmv").desc(), F.col("customer_state").asc_nulls_last()))


def kpi_top_categories(star) -> DataFrame:
    """Item rows and item revenue without freight per category, largest first."""
    zero = F.lit(0).cast(T.DecimalType(18, 2))
    return (_sold_by_category(star, F.coalesce(F.col("item_price"), zero), 28)
            .select("category", F.col("items").alias("items_sold"),
                    F.col("amount").alias("revenue_items"))
            .orderBy(F.col("revenue_items").desc(), F.col("category").asc()))


def kpi_sla(star) -> DataFrame:
    """Delivered orders and average days late per purchase month; negative is early."""
    delivered = star.fact.where(F.col("delivered_customer_ts").isNotNull())
    return (_year_month(delivered).withColumn("days_late", days_late())
            .groupBy("year", "month")
            .agg(_orders().alias("delivered_orders"),
                 ratio(F.sum("days_late"), F.count("days_late"), 2,
                       precision=10).alias("avg_days_late"))
            .orderBy("year", "month"))


def kpi_payment_mix(star) -> DataFrame:
    """Orders and the repeated last-payment amount per payment type, largest first.

    Each item row carries its order's last payment, so ``total_paid`` counts
    that payment once per item and ignores earlier payments: it is not money
    received.  Types are untrimmed; rows without a type are 'unknown'.
    """
    zero = F.lit(0).cast(T.DecimalType(18, 2))
    rows = star.fact.join(star.dim_payment_type, "payment_type_sk", "left")
    return (rows.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit("unknown")))
            .groupBy("payment_type")
            .agg(_orders().alias("orders"),
                 sum_money(F.coalesce(F.col("payment_value"), zero), 28).alias("total_paid"))
            .orderBy(F.col("total_paid").desc(), F.col("payment_type").asc()))


def monthly_gmv(star) -> DataFrame:
    """GMV, orders and average order value per purchase month, for charts."""
    return (_year_month(star.fact)
            .groupBy(F.make_date("year", "month", F.lit(1)).alias("month"))
            .agg(sum_money(gmv_line(), 18).alias("gmv_brl"), _orders().alias("orders_cnt"))
            .withColumn("aov_brl", ratio(F.col("gmv_brl"), F.col("orders_cnt"), 2, num_scale=2))
            .orderBy("month"))


def review_distribution(star) -> DataFrame:
    """Item rows per review score and their percentage of all scored rows."""
    base = (star.fact.where(F.col("review_score").isNotNull())
            .groupBy("review_score").agg(F.count(F.lit(1)).alias("cnt")))
    return (_one_row_total(base, F.sum("cnt"), "__total")
            .select("review_score", "cnt",
                    ratio(F.col("cnt") * 100, F.col("__total"), 2, precision=10).alias("pct"))
            .orderBy("review_score"))


def delivery_by_state(star) -> DataFrame:
    """Average days late, late rate (0-100) and item rows per state, for rows with both dates."""
    rows = (star.fact.where(F.col("delivered_customer_ts").isNotNull()
                            & F.col("estimated_delivery_ts").isNotNull())
            .withColumn("days_late", days_late()))
    rows = rows.join(star.dim_customer.select("customer_sk", "customer_state"), "customer_sk")
    n = F.count(F.lit(1))
    return rows.groupBy("customer_state").agg(
        ratio(F.sum("days_late"), n, 2, precision=10).alias("avg_delivery_days"),
        ratio(F.count_if(F.col("days_late") > 0) * 100, n, 2, precision=10).alias("late_rate_pct"),
        n.alias("items_cnt"))


def top_categories_share(star) -> DataFrame:
    """GMV with freight per category and its percentage of the total (NULL if the total is 0)."""
    base = _sold_by_category(star, gmv_line(), 18).select(
        "category", F.col("amount").alias("gmv_brl"), F.col("items").alias("items_cnt"))
    return (_one_row_total(base, F.sum("gmv_brl"), "__total")
            .select("category", "gmv_brl",
                    ratio(F.col("gmv_brl") * 100, F.col("__total"), 2, num_scale=2, den_scale=2,
                          precision=10).alias("revenue_share_pct"),
                    "items_cnt"))


# --- Dashboard endpoints ----------------------------------------------------

def kpi_overview(star) -> DataFrame:
    """Headline numbers in exactly one row, zeros on empty input."""
    rows = _with_customer(star, ["customer_unique_id"])
    zero3 = F.lit(0).cast(T.DecimalType(10, 3))
    return rows.agg(
        _orders().alias("orders_cnt"),
        sum_money(gmv_line(), 18).alias("gmv_brl"),
        F.countDistinct("customer_unique_id").alias("unique_customers"),
        F.coalesce(ratio(F.sum("review_score"), F.count("review_score"), 3, precision=10),
                   zero3).alias("avg_review"))


def normalise_grain(grain: str | None) -> str:
    """'hour' in any case selects hours; anything else means days."""
    return "hour" if (grain or "").lower() == "hour" else "day"


def sales_trend(star, grain: str | None = "day") -> DataFrame:
    """Orders and GMV per purchase day ('YYYY-MM-DD') or hour ('YYYY-MM-DD HH:00')."""
    label = hour_label("order_purchase_ts") if normalise_grain(grain) == "hour" \
        else day_label("order_purchase_ts")
    return (star.fact.groupBy(label.alias("label"))
            .agg(_orders().alias("orders"), sum_money(gmv_line(), 18).alias("gmv_brl"))
            .orderBy("label"))


def sales_trend_daily(star) -> DataFrame:
    """Daily series of orders and GMV."""
    return sales_trend(star, "day")


def sales_trend_hourly(star) -> DataFrame:
    """Hourly series of orders and GMV."""
    return sales_trend(star, "hour")


def transaction_by_year(star) -> DataFrame:
    """GMV per purchase year."""
    return (star.fact.groupBy(F.year("order_purchase_ts").cast("int").alias("year"))
            .agg(sum_money(gmv_line(), 18).alias("gmv_brl"))
            .orderBy("year"))


def clamp_limit(limit, default: int = 10, low: int = 1, high: int = 30) -> int:
    """An integer limit clamped to ``low..high``; anything not an integer means ``default``."""
    try:
        if isinstance(limit, bool):
            raise ValueError
        value = int(str(limit).strip()) if not isinstance(limit, int) else limit
    except (TypeError, ValueError):
        value = default
    return max(low, min(high, value))


def best_category_by_orders(star, limit=10) -> DataFrame:
    """Top categories by distinct orders; ties by category; limit clamped to 1..30."""
    k = clamp_limit(limit)
    return (_with_category(star).groupBy("category").agg(_orders().alias("orders"))
            .orderBy(F.col("orders").desc(), F.col("category").asc()).limit(k))


def clean_payment_type(col: str = "payment_type") -> Column:
    """Payment type with spaces trimmed; missing or blank becomes 'unknown'."""
    return F.coalesce(F.nullif(F.trim(F.col(col)), F.lit("")), F.lit("unknown"))


def payment_mix_rows(star) -> DataFrame:
    """Item rows per cleaned payment type, most rows first."""
    rows = star.fact.join(star.dim_payment_type, "payment_type_sk", "left")
    return (rows.groupBy(clean_payment_type().alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("rows_cnt"))
            .orderBy(F.col("rows_cnt").desc(), F.col("payment_type").asc()))


def orders_revenue_by_dow(star) -> DataFrame:
    """Orders and gross revenue per ISO weekday of purchase, Monday first."""
    names = F.array(*[F.lit(n) for n in DAY_ABBREVIATIONS])
    return (star.fact.groupBy(iso_weekday("order_purchase_ts").alias("dow"))
            .agg(_orders().alias("orders"), sum_money(gmv_line(), 18).alias("gross_revenue"))
            .select("dow", F.element_at(names, F.col("dow")).alias("label"), "orders",
                    "gross_revenue")
            .orderBy("dow"))


def orders_revenue_by_hour(star) -> DataFrame:
    """Orders and gross revenue per hour of day of purchase."""
    return (star.fact.groupBy(F.hour("order_purchase_ts").cast("int").alias("hour"))
            .agg(_orders().alias("orders"), sum_money(gmv_line(), 18).alias("gross_revenue"))
            .orderBy("hour"))


def _order_metrics(extra: list[Column] | None = None) -> list[Column]:
    return [_orders().alias("total_orders"), sum_money(gmv_line(), 18).alias("gross_revenue"),
            *(extra or [])]


def _aov() -> Column:
    return ratio_or_zero(F.col("gross_revenue"), F.col("total_orders"), 2, num_scale=2)


def state_key_metrics(star) -> DataFrame:
    """Orders, gross revenue and average order value per customer state, busiest first."""
    return (_with_customer(star, ["customer_state"])
            .groupBy(F.col("customer_state").alias("state")).agg(*_order_metrics())
            .withColumn("aov", _aov())
            .orderBy(F.col("total_orders").desc(), F.col("state").asc_nulls_last()))


def state_key_metrics_total(star) -> DataFrame:
    """The 'Total' row of the state table, from the whole fact (one row, zeros if empty)."""
    return (star.fact.agg(*_order_metrics())
            .select(F.lit("Total").alias("state"), "total_orders", "gross_revenue")
            .withColumn("aov", _aov()))


def _category_metrics(rows: DataFrame, group: list[Column], cancel: Column | None) -> DataFrame:
    extra = [F.count(F.lit(1)).alias("__rows")]
    if cancel is not None:
        extra.append(cancel.alias("__cancelled"))
    if group:
        out = rows.groupBy(*group).agg(*_order_metrics(extra))
    else:
        out = rows.agg(*_order_metrics(extra)).withColumn("category", F.lit("Total"))
    if cancel is None:
        rate = F.lit(None).cast(T.DecimalType(18, 4))
    else:
        rate = ratio_or_zero(F.col("__cancelled"), F.col("total_orders"), 4)
    return out.select(
        "category", "total_orders", "gross_revenue", _aov().alias("aov"),
        ratio_or_zero(F.col("__rows"), F.col("total_orders"), 2).alias("avg_basket_size"),
        rate.alias("cancel_rate"))


def category_key_metrics(star) -> DataFrame:
    """Orders, revenue, AOV and basket size per category; cancel rate NULL (no status text)."""
    return (_category_metrics(_with_category(star), [F.col("category")], None)
            .orderBy(F.col("total_orders").desc(), F.col("category").asc()))


def category_key_metrics_total(star) -> DataFrame:
    """The 'Total' row of the category table, from the whole fact; one row, zeros if empty."""
    return _category_metrics(star.fact, [], None)


def _cancelled_orders() -> Column:
    """Distinct orders whose space-trimmed status is exactly 'canceled'."""
    return F.countDistinct(F.when(F.trim(F.col("order_status")) == "canceled", F.col("order_id")))


def category_cancel_rate(star) -> DataFrame:
    """Category metrics with a real cancel rate, plus the 'Total' row."""
    rows = with_order_status(star.fact, star.dim_order_status)
    products = star.dim_product.select("product_sk", category().alias("category"))
    per_category = _category_metrics(rows.join(products, "product_sk"), [F.col("category")],
                                     _cancelled_orders())
    total = _category_metrics(rows, [], _cancelled_orders())
    return per_category.orderBy(F.col("total_orders").desc(), F.col("category").asc()) \
        .unionByName(total)


def fact_with_order_status(star) -> DataFrame:
    """Fact keys with the order's status text exactly as stored (NULL without a status)."""
    return with_order_status(star.fact, star.dim_order_status).select(
        "order_id", "order_item_id", "order_status")


KPI_VIEWS = {
    "v_kpi_monthly": kpi_monthly,
    "v_kpi_sales_by_state": kpi_sales_by_state,
    "v_kpi_top_categories": kpi_top_categories,
    "v_kpi_sla": kpi_sla,
    "v_kpi_payment_mix": kpi_payment_mix,
    "v_monthly_gmv": monthly_gmv,
    "v_review_distribution": review_distribution,
    "v_delivery_by_state": delivery_by_state,
    "v_top_categories": top_categories_share,
}


def register_views(star) -> list[str]:
    """Expose the nine KPI views by name to ``spark.sql``; returns their names."""
    for name, build in KPI_VIEWS.items():
        build(star).createOrReplaceTempView(name)
    return list(KPI_VIEWS)
