"""Every exact report, staging table and data check against its SQL restatement.

The SQL runs in DuckDB over the same Parquet exports; the odd tables carry
NULLs, exact repeats, repeated keys and orphans.
"""

from __future__ import annotations

import pytest

from marketlake.operators import fact as fact_ops
from marketlake.operators import quality
from marketlake.operators.quality_sql import QUALITY_SQL
from marketlake.operators.staging_sql import STAGE_SQL
from marketlake.plans import analytics, reports
from marketlake.plans.analytics_sql import ANALYTICS_SQL
from marketlake.plans.reports_sql import REPORT_SQL
from marketlake.plans.star import cached_star
from marketlake.sources.exports import read_exports
from tests.conftest import duckdb_over, normalised

STAGING = ["category_translation", "customers", "sellers", "products", "orders", "order_items",
           "order_payments", "order_reviews"]


def spark_result(spark, folder: str, name: str):
    star = cached_star(spark, folder)
    if name.startswith("stage_"):
        return getattr(star.staging, name[len("stage_"):])
    if name == "last_payment_per_order":
        return fact_ops.last_payment(star.staging.order_payments)
    if name == "latest_review_per_order":
        return fact_ops.latest_review(star.staging.order_reviews)
    if name == "best_category_by_orders":
        return reports.best_category_by_orders(star, 8)
    if name == "dim_date":
        return star.dim_date
    if name == "refresh_warehouse":
        from marketlake.plans.warehouse import fact_with_natural_keys
        return fact_with_natural_keys(star)
    if name in QUALITY_SQL:
        return getattr(quality, name)(read_exports(spark, folder))
    if name in ("payment_reconciliation", "orders_by_status", "review_response_time",
                "review_text_stats"):
        return getattr(analytics, name)(star.staging)
    if hasattr(reports, name):
        return getattr(reports, name)(star)
    return getattr(analytics, name)(star)


CASES = {**STAGE_SQL, **QUALITY_SQL, **REPORT_SQL, **ANALYTICS_SQL}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return data_dir / request.param


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, con, name):
    got = normalised(spark_result(spark, str(folder), name).collect())
    want = normalised(con.sql(CASES[name]).fetchall())
    assert got == want


def test_stage_columns_keep_export_order(spark, data_dir):
    star = cached_star(spark, str(data_dir / "odd"))
    raw = read_exports(spark, str(data_dir / "odd"))
    for table in STAGING:
        assert getattr(star.staging, table).columns == raw[table].columns


def test_dimension_keys_unique_and_not_null(spark, data_dir):
    star = cached_star(spark, str(data_dir / "odd"))
    for name, (natural, sk) in {"dim_customer": ("customer_id", "customer_sk"),
                                "dim_seller": ("seller_id", "seller_sk"),
                                "dim_product": ("product_id", "product_sk"),
                                "dim_order_status": ("order_status", "order_status_sk"),
                                "dim_payment_type": ("payment_type", "payment_type_sk")}.items():
        dim = getattr(star.dims, name)
        n = dim.count()
        assert dim.select(sk).where(f"{sk} IS NOT NULL").distinct().count() == n
        assert dim.select(natural).distinct().count() == n


def test_stored_star_is_reused_for_unchanged_exports(spark, data_dir):
    from marketlake.plans import star as star_module
    folder = str(data_dir / "sf0.001")
    first = cached_star(spark, folder)
    star_module._CACHE.clear()
    second = cached_star(spark, folder)
    assert first.fact.inputFiles() == second.fact.inputFiles()
    assert second.fact.count() == first.fact.count()
