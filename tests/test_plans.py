"""Physical plan checks: no Python in report plans, pushdown, no all-pairs joins."""

from __future__ import annotations

import pytest

from marketlake.plans import analytics, reports
from marketlake.plans.star import cached_star
from marketlake.sources.exports import read_exports
from marketlake.operators import staging


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return cached_star(spark, str(data_dir / "sf0.001"))


REPORTS = [reports.kpi_monthly, reports.kpi_overview, reports.top_categories_share,
           reports.review_distribution, reports.category_cancel_rate, reports.sales_trend_hourly,
           analytics.seller_key_metrics, analytics.monthly_cohort_retention,
           analytics.top_sellers_by_gmv, analytics.customer_purchase_history]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports_stay_in_the_jvm_and_never_pair_rows(star, report):
    text = plan(report(star))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text or "BroadcastExchange" in text


def test_fact_scan_reads_only_needed_columns(star):
    text = plan(reports.transaction_by_year(star))
    scan = [line for line in text.split("\n") if "FileScan" in line][0]
    assert "item_price" in scan and "customer_sk" not in scan


def test_staging_pushes_null_key_filter_into_the_scan(spark, data_dir):
    raw = read_exports(spark, str(data_dir / "sf0.001"))
    text = plan(staging.stage_customers(raw["customers"]))
    assert "PushedFilters: [IsNotNull(customer_id)]" in text


def test_first_row_per_key_is_limited_before_the_shuffle(spark, data_dir):
    raw = read_exports(spark, str(data_dir / "sf0.001"))
    staged = staging.stage_orders(raw["orders"], staging.stage_customers(raw["customers"]))
    assert "WindowGroupLimit" in plan(staged)


def test_null_counts_read_the_table_once(spark, data_dir):
    from marketlake.operators.quality import null_counts
    orders = spark.read.parquet(str(data_dir / "sf0.001" / "market_orders.parquet"))
    counts = null_counts(orders, ["order_id", "customer_id", "order_status"])
    assert plan(counts).count("FileScan") == 1
    assert [r["column_name"] for r in counts.collect()] == ["order_id", "customer_id", "order_status"]


def test_item_dedup_reuses_the_order_partitioning(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        raw = read_exports(spark, str(data_dir / "sf0.001"))
        customers = staging.stage_customers(raw["customers"])
        orders = staging.stage_orders(raw["orders"], customers)
        items = staging.stage_order_items(raw["order_items"], orders,
                                          staging.stage_products(raw["products"]),
                                          staging.stage_sellers(raw["sellers"]))
        text = plan(items)
        top = text.split("SortMergeJoin")[0]  # operators above the last semi-join
        assert "Window" in top and "Exchange" not in top
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_report_filters_reach_the_fact_scan(star):
    text = plan(reports.kpi_sla(star))
    assert "PushedFilters: [IsNotNull(delivered_customer_ts)]" in text


def test_a_staging_job_needs_only_its_own_export(spark, data_dir, scratch):
    from marketlake import jobs
    sellers = spark.read.parquet(str(data_dir / "sf0.001" / "sellers.parquet"))
    sellers.write.parquet(f"{scratch}/sellers.parquet")
    staged = jobs.stage_sellers(spark, scratch)
    assert staged.count() == sellers.select("seller_id").dropna().distinct().count()
    assert plan(staged).count("FileScan") == 1


@pytest.mark.parametrize("report, key", [
    (analytics.seller_key_metrics, "seller_sk"), (reports.kpi_top_categories, "product_sk"),
    (reports.top_categories_share, "product_sk")], ids=lambda x: getattr(x, "__name__", x))
def test_fact_rows_are_grouped_before_a_dimension_is_joined(spark, star, report, key):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(report(star))
        below_join = text.split("SortMergeJoin", 1)[1]
        assert f"HashAggregate(keys=[{key}" in below_join
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
