"""Runnable jobs: each takes a session and an export folder and returns a DataFrame.

The export folder holds one Parquet file per raw export (``customers.parquet``,
``market_orders.parquet`` and so on).  Jobs on staging tables and dimensions read
only the exports that these depend on.  Report jobs share one star schema per
session and folder (see :func:`marketlake.plans.star.cached_star`); jobs that
write (refresh, publish, streams) work under a new folder below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import dimensions
from marketlake.operators import fact as fact_ops
from marketlake.operators import quality
from marketlake.plans import analytics, approximate, reports
from marketlake.plans.star import ExportStaging, cached_star
from marketlake.schemas import EXPORT_FILE_NAMES
from marketlake.session import new_warehouse_root
from marketlake.sources.exports import read_export, read_exports


def _star(spark: SparkSession, folder: str):
    return cached_star(spark, folder)


# --- staging and star tables --------------------------------------------------

def stage_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Staged category translations."""
    return ExportStaging(spark, folder).category_translation


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers."""
    return ExportStaging(spark, folder).customers


def stage_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sellers."""
    return ExportStaging(spark, folder).sellers


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Staged products."""
    return ExportStaging(spark, folder).products


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders."""
    return ExportStaging(spark, folder).orders


def stage_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order items."""
    return ExportStaging(spark, folder).order_items


def stage_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payments."""
    return ExportStaging(spark, folder).order_payments


def stage_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Staged reviews."""
    return ExportStaging(spark, folder).order_reviews


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension of a first load."""
    return dimensions.dim_date(ExportStaging(spark, folder).orders)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension of a first load."""
    return dimensions.dim_customer(ExportStaging(spark, folder).customers)


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension of a first load."""
    return dimensions.dim_seller(ExportStaging(spark, folder).sellers)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension of a first load."""
    staging = ExportStaging(spark, folder)
    return dimensions.dim_product(staging.products, staging.category_translation)


def dim_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Order status dimension of a first load."""
    return dimensions.dim_order_status(ExportStaging(spark, folder).orders)


def dim_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Payment type dimension of a first load."""
    return dimensions.dim_payment_type(ExportStaging(spark, folder).order_payments)


def last_payment_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the payment with the highest sequence number."""
    return fact_ops.last_payment(ExportStaging(spark, folder).order_payments)


def latest_review_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the review answered last."""
    return fact_ops.latest_review(ExportStaging(spark, folder).order_reviews)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact with surrogate keys."""
    return _star(spark, folder).fact


def fact_with_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys with the order's status text."""
    return reports.fact_with_order_status(_star(spark, folder))


# --- data quality on raw exports -----------------------------------------------

def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated staging keys in the raw exports."""
    return quality.duplicate_key_report(read_exports(spark, folder))


def null_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in key and NOT NULL columns of the raw exports."""
    return quality.null_violation_report(read_exports(spark, folder))


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan foreign keys in the raw exports."""
    return quality.orphan_report(read_exports(spark, folder))


def staging_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row accounted for: staged, or why staging drops it."""
    from marketlake.operators.load_audit import staging_load_audit as audit
    return audit(read_exports(spark, folder))


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every raw table as CSV, read it back and compare, repeats counted."""
    from marketlake.session import scratch_dir
    from marketlake.sources import exact_csv
    raw = {name: read_export(spark, folder, table) for table, name in EXPORT_FILE_NAMES.items()}
    return exact_csv.round_trip_report(raw, scratch_dir(spark, "csv"))


# --- KPI views ------------------------------------------------------------------

def kpi_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders, GMV and average review."""
    return reports.kpi_monthly(_star(spark, folder))


def kpi_sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and GMV per customer state."""
    return reports.kpi_sales_by_state(_star(spark, folder))


def kpi_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Items and item revenue per category."""
    return reports.kpi_top_categories(_star(spark, folder))


def kpi_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders and average days late per month."""
    return reports.kpi_sla(_star(spark, folder))


def kpi_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and repeated last-payment amount per payment type."""
    return reports.kpi_payment_mix(_star(spark, folder))


def monthly_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly GMV, orders and average order value."""
    return reports.monthly_gmv(_star(spark, folder))


def review_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows and share per review score."""
    return reports.review_distribution(_star(spark, folder))


def delivery_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Days late and late rate per customer state."""
    return reports.delivery_by_state(_star(spark, folder))


def top_categories_share(spark: SparkSession, folder: str) -> DataFrame:
    """GMV and share of total per category."""
    return reports.top_categories_share(_star(spark, folder))


# --- dashboard endpoints -----------------------------------------------------------

def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers."""
    return reports.kpi_overview(_star(spark, folder))


def sales_trend_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders and GMV."""
    return reports.sales_trend(_star(spark, folder), "day")


def sales_trend_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly orders and GMV."""
    return reports.sales_trend(_star(spark, folder), "hour")


def transaction_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """GMV per purchase year."""
    return reports.transaction_by_year(_star(spark, folder))


def best_category_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The eight categories with the most orders, as the dashboard asks."""
    return reports.best_category_by_orders(_star(spark, folder), 8)


def payment_mix_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows per cleaned payment type."""
    return reports.payment_mix_rows(_star(spark, folder))


def orders_revenue_by_dow(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per ISO weekday."""
    return reports.orders_revenue_by_dow(_star(spark, folder))


def orders_revenue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per hour of day."""
    return reports.orders_revenue_by_hour(_star(spark, folder))


def state_key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state orders, revenue and AOV."""
    return reports.state_key_metrics(_star(spark, folder))


def state_key_metrics_total(spark: SparkSession, folder: str) -> DataFrame:
    """The state table's total row."""
    return reports.state_key_metrics_total(_star(spark, folder))


def category_key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category orders, revenue, AOV and basket size."""
    return reports.category_key_metrics(_star(spark, folder))


def category_key_metrics_total(spark: SparkSession, folder: str) -> DataFrame:
    """The category table's total row."""
    return reports.category_key_metrics_total(_star(spark, folder))


def category_cancel_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Category metrics with cancel rates, plus the total row."""
    return reports.category_cancel_rate(_star(spark, folder))


# --- analyses ----------------------------------------------------------------------

def customer_purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: orders, GMV, first and last purchase."""
    return analytics.customer_purchase_history(_star(spark, folder))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts and their repeat buyers."""
    return analytics.monthly_cohort_retention(_star(spark, folder))


def repeat_customer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of people who bought more than once."""
    return analytics.repeat_customer_share(_star(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Items plus freight against payments, per staged order."""
    return analytics.payment_reconciliation(ExportStaging(spark, folder))


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders per status."""
    return analytics.orders_by_status(ExportStaging(spark, folder))


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered after their estimated date."""
    return analytics.late_orders(_star(spark, folder))


def review_score_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Average score by lateness bucket."""
    return analytics.review_score_by_lateness(_star(spark, folder))


def review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Answered reviews and answer time per month."""
    return analytics.review_response_time(ExportStaging(spark, folder))


def review_text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Comment presence and length per score."""
    return analytics.review_text_stats(ExportStaging(spark, folder))


def seller_key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-seller items, orders, revenue and late rate."""
    return analytics.seller_key_metrics(_star(spark, folder))


def top_sellers_by_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty sellers with the highest GMV."""
    return analytics.top_sellers_by_gmv(_star(spark, folder))


def state_category_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """GMV per (state, category)."""
    return analytics.state_category_gmv(_star(spark, folder))


def category_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Categories ranked by GMV within each month."""
    return analytics.category_monthly_rank(_star(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products that an order holds, with its lift."""
    from marketlake.plans.baskets import bought_together
    return bought_together(ExportStaging(spark, folder).order_items)


def shipping_lane_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, freight and late deliveries per seller state and customer state."""
    from marketlake.plans.shipping import shipping_lanes
    return shipping_lanes(ExportStaging(spark, folder), read_export(spark, folder, "geolocation"))


def untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories sold without an English name."""
    return analytics.untranslated_categories(_star(spark, folder))


def seller_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's share of every month's GMV."""
    return analytics.seller_monthly_share(_star(spark, folder))


def seller_late_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's monthly late-delivery rate."""
    return analytics.seller_late_rate_trend(_star(spark, folder))


def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct people per month."""
    return approximate.approx_customers_by_month(_star(spark, folder))


def approx_delivery_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delivery-time quantiles per state."""
    return approximate.approx_delivery_days_quantiles(_star(spark, folder))


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products above half a percent of all item rows."""
    return approximate.approx_heavy_products(_star(spark, folder))


# --- persisted warehouse --------------------------------------------------------------

def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse from the exports; the published fact with natural keys."""
    from marketlake.plans import warehouse
    result = warehouse.refresh(spark, read_exports(spark, folder), new_warehouse_root(spark))
    return warehouse.fact_with_natural_keys(result.star)


def publish_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage, audit and publish the eight staging tables; rows published per table."""
    from marketlake.plans import warehouse
    root = new_warehouse_root(spark)
    warehouse.ensure_layout(spark, root)
    _, counts = warehouse.publish_staging(spark, read_exports(spark, folder), root)
    return counts


def delete_orders_cascade(spark: SparkSession, folder: str,
                          cutoff: str = "2022-03-01 00:00:00") -> DataFrame:
    """Publish staging, then delete orders bought before ``cutoff`` (or never) with children."""
    from marketlake.plans import warehouse
    root = new_warehouse_root(spark)
    warehouse.ensure_layout(spark, root)
    warehouse.publish_staging(spark, read_exports(spark, folder), root)
    orders = warehouse.read_staging(spark, root).orders
    ts = F.col("order_purchase_timestamp")
    doomed = orders.where(ts.isNull() | (ts < F.lit(cutoff).cast("timestamp_ntz")))
    return warehouse.delete_orders(spark, root, doomed.select("order_id"))


def star_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse and check the published star's keys and references."""
    from marketlake.plans import warehouse
    root = new_warehouse_root(spark)
    warehouse.refresh(spark, read_exports(spark, folder), root)
    return warehouse.audit_star(warehouse.read_star(spark, root))


def dashboard_page_load(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse, then serve one dashboard page from its published snapshot."""
    from marketlake.plans import dashboard, warehouse
    root = new_warehouse_root(spark)
    warehouse.refresh(spark, read_exports(spark, folder), root)
    return dashboard.page_load(warehouse.read_star(spark, root))


# --- landed files --------------------------------------------------------------------

def _ingest_all(spark: SparkSession, folder: str) -> str:
    from marketlake.plans.ingest import ingest_landed
    root = new_warehouse_root(spark)
    ingest_landed(spark, spark.read.parquet(f"{folder.rstrip('/')}/landed_files.parquet"), root)
    return root


def ingest_landed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file once; the review rows it committed."""
    from marketlake.plans.ingest import landed_rows
    return landed_rows(spark, _ingest_all(spark, folder), "order_reviews")


def ingest_landed_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file once; the payment rows it committed."""
    from marketlake.plans.ingest import landed_rows
    return landed_rows(spark, _ingest_all(spark, folder), "order_payments")


def quarantine_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file once; the malformed records it set aside."""
    from marketlake.plans.ingest import quarantined
    return quarantined(spark, _ingest_all(spark, folder))


def stream_dropzone_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the drop zone listing to completion; one summary row per loaded file."""
    from marketlake.session import scratch_dir
    from marketlake.streaming.dropzone import dropzone_summary, start_dropzone_stream
    work = scratch_dir(spark, "dropzone")
    query = start_dropzone_stream(spark, f"{folder.rstrip('/')}/landed_files.parquet",
                                  f"{work}/warehouse", f"{work}/checkpoint")
    query.awaitTermination()
    return dropzone_summary(spark, f"{work}/warehouse")


def load_landed_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily exports of all nine raw tables; record counts per file."""
    from marketlake.plans import ingest
    landed = spark.read.parquet(_export_file(folder, "landed_exports"))
    return ingest.load_log(ingest.ingest_landed(spark, landed, new_warehouse_root(spark), strict_header=True))


def _load_drop_zones(spark: SparkSession, folder: str, root: str) -> None:
    from marketlake.plans.ingest import ingest_landed
    ingest_landed(spark, spark.read.parquet(_export_file(folder, "landed_exports")), root, strict_header=True)
    ingest_landed(spark, spark.read.parquet(_export_file(folder, "landed_files")), root)


def _new_warehouse(spark: SparkSession, folder: str) -> str:
    """The root of a warehouse whose raw tables hold the exports."""
    from marketlake.plans.ingest import load_exports
    root = new_warehouse_root(spark)
    load_exports(spark, read_exports(spark, folder, list(EXPORT_FILE_NAMES)), root)
    return root


def daily_load_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly run: load all landed files, then refresh; the published fact with natural keys."""
    from marketlake.plans import ingest, warehouse
    root = _new_warehouse(spark, folder)
    _load_drop_zones(spark, folder, root)
    result = warehouse.refresh(spark, ingest.raw_tables(spark, root), root)
    return warehouse.fact_with_natural_keys(result.star)


def refresh_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows that a nightly run added, removed or changed, with the columns that differ."""
    from marketlake.operators.changes import rows_of_changed_keys, sales_changes
    from marketlake.plans import ingest, warehouse
    root = _new_warehouse(spark, folder)
    before = warehouse.refresh(spark, ingest.raw_tables(spark, root), root)
    _load_drop_zones(spark, folder, root)
    after = warehouse.refresh(spark, ingest.raw_tables(spark, root), root)
    # Both facts take the later dimensions: Spark treats two scans of a folder as one, whatever files
    # it held when each was planned.
    # They keep a member's key for good, so facts that are equal with these keys are equal without.
    facts = rows_of_changed_keys(before.star.fact, after.star.fact, ["order_id", "order_item_id"])
    return sales_changes(*(warehouse.fact_with_natural_keys(replace(after.star, fact=fact)) for fact in facts))


def warehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse, then list its tables and views by name from another session."""
    from marketlake.plans import ingest, warehouse
    root = _new_warehouse(spark, folder)
    name = f"w{uuid.uuid4().hex[:12]}_"
    warehouse.refresh(spark, ingest.raw_tables(spark, root), root, catalog=name)
    return warehouse.catalog_contents(spark.newSession(), name)


# --- streams -----------------------------------------------------------------------------

def _export_file(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_dedup_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the items export into a clean table without exact repeats."""
    from marketlake.session import scratch_dir
    from marketlake.streaming import streams
    work = scratch_dir(spark, "dedup_items")
    streams.start_dedup_items(spark, _export_file(folder, "order_items"), f"{work}/items",
                              f"{work}/checkpoint").awaitTermination()
    return streams.deduplicated_items(spark, f"{work}/items")


def stream_hourly_order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the orders export into running hourly order counts."""
    from marketlake.session import scratch_dir
    from marketlake.streaming import streams
    work = scratch_dir(spark, "hourly_intake")
    streams.start_hourly_intake(spark, _export_file(folder, "market_orders"), f"{work}/out",
                                f"{work}/checkpoint").awaitTermination()
    return streams.hourly_intake(spark, f"{work}/out")


def stream_review_daily_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the reviews export into daily review counts and average scores."""
    from marketlake.session import scratch_dir
    from marketlake.streaming import streams
    work = scratch_dir(spark, "review_scores")
    streams.start_review_daily_scores(spark, _export_file(folder, "order_reviews"),
                                      f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return streams.review_daily_scores(spark, f"{work}/out")


def upsert_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the orders export into a current-orders table merged by order id."""
    from marketlake.session import scratch_dir
    from marketlake.streaming import streams
    work = scratch_dir(spark, "orders_upsert")
    streams.start_orders_upsert(spark, _export_file(folder, "market_orders"), f"{work}/out",
                                f"{work}/checkpoint").awaitTermination()
    return streams.current_orders(spark, f"{work}/out")


# --- learning jobs ---------------------------------------------------------------------

def late_delivery_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each open order arrives after its estimate."""
    from marketlake.plans import models
    return models.late_delivery_classifier(_star(spark, folder)).scored


def review_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted review score of each order without a review."""
    from marketlake.plans import models
    return models.review_score_model(_star(spark, folder)).scored


def daily_gmv_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily GMV forecast for the 28 days after the last sale."""
    from marketlake.plans import models
    return models.daily_gmv_forecast(_star(spark, folder)).scored
