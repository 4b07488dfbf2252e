"""Reports over the hand-made golden case, against results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from marketlake.plans import reports as R
from marketlake.plans.star import build_star, materialize
from tests.golden import golden_raw


@pytest.fixture(scope="module")
def star(spark):
    import tempfile
    return materialize(spark, golden_raw(spark), tempfile.mkdtemp(prefix="golden-"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_set(df):
    return set(rows(df))


def test_staging_counts(star):
    counts = {t: df.count() for t, df in star.staging.tables().items()}
    assert counts["customers"] == 3
    assert counts["orders"] == 5
    assert counts["order_items"] == 5
    assert counts["order_payments"] == 3
    assert counts["order_reviews"] == 3
    assert star.dim_date.count() == 29
    assert star.fact.count() == 4


def test_unknown_product_twin_does_not_displace_valid_item(star):
    kept = star.staging.order_items.where("order_id = 'o3'").collect()
    assert [(r.product_id, r.price) for r in kept] == [("p3", D("30.00"))]


def test_calendar_names(star):
    first = star.dim_date.orderBy("date_id").first()
    assert (first.date_id, first.month_name, first.day_name, first.is_weekend) == \
        (20180106, "Jan", "Sat", True)


def test_kpi_views(star):
    assert rows(R.kpi_monthly(star)) == [(2018, 1, 2, D("185.35"), D("4.00")),
                                         (2018, 2, 1, D("30.00"), None)]
    assert rows(R.kpi_sales_by_state(star)) == [("SP", 1, D("160.00")), (None, 1, D("30.00")),
                                                ("RJ", 1, D("25.35"))]
    assert rows(R.kpi_top_categories(star)) == [("alpha", 2, D("120.00")), ("cat_b", 1, D("50.00")),
                                                ("unknown", 1, D("30.00"))]
    assert rows(R.kpi_sla(star)) == [(2018, 1, 2, D("1.00"))]
    assert rows(R.kpi_payment_mix(star)) == [("credit_card", 1, D("200.00")),
                                             ("boleto", 1, D("25.35")), ("unknown", 1, D("0.00"))]
    assert rows(R.monthly_gmv(star)) == [(date(2018, 1, 1), D("185.35"), 2, D("92.68")),
                                         (date(2018, 2, 1), D("30.00"), 1, D("30.00"))]
    assert rows(R.review_distribution(star)) == [(2, 1, D("33.33")), (5, 2, D("66.67"))]
    assert as_set(R.delivery_by_state(star)) == {("SP", D("0.00"), D("0.00"), 2),
                                                 ("RJ", D("3.00"), D("100.00"), 1)}
    assert as_set(R.top_categories_share(star)) == {("alpha", D("135.35"), D("62.85"), 2),
                                                    ("cat_b", D("50.00"), D("23.22"), 1),
                                                    ("unknown", D("30.00"), D("13.93"), 1)}


def test_dashboard_endpoints(star):
    assert rows(R.kpi_overview(star)) == [(3, D("215.35"), 2, D("4.000"))]
    assert rows(R.sales_trend(star, "day")) == [("2018-01-06", 1, D("160.00")),
                                                ("2018-01-07", 1, D("25.35")),
                                                ("2018-02-01", 1, D("30.00"))]
    assert rows(R.sales_trend(star, "HOUR")) == [("2018-01-06 10:00", 1, D("160.00")),
                                                 ("2018-01-07 10:00", 1, D("25.35")),
                                                 ("2018-02-01 23:00", 1, D("30.00"))]
    assert rows(R.transaction_by_year(star)) == [(2018, D("215.35"))]
    assert rows(R.best_category_by_orders(star, 2)) == [("alpha", 2), ("cat_b", 1)]
    assert rows(R.payment_mix_rows(star)) == [("credit_card", 2), ("boleto", 1), ("unknown", 1)]
    assert rows(R.orders_revenue_by_dow(star)) == [(4, "Thu", 1, D("30.00")),
                                                   (6, "Sat", 1, D("160.00")),
                                                   (7, "Sun", 1, D("25.35"))]
    assert rows(R.orders_revenue_by_hour(star)) == [(10, 2, D("185.35")), (23, 1, D("30.00"))]
    assert as_set(R.state_key_metrics(star)) == {("RJ", 1, D("25.35"), D("25.35")),
                                                 ("SP", 1, D("160.00"), D("160.00")),
                                                 (None, 1, D("30.00"), D("30.00"))}
    assert rows(R.state_key_metrics_total(star)) == [("Total", 3, D("215.35"), D("71.78"))]
    assert as_set(R.category_key_metrics(star)) == {
        ("alpha", 2, D("135.35"), D("67.68"), D("1.00"), None),
        ("cat_b", 1, D("50.00"), D("50.00"), D("1.00"), None),
        ("unknown", 1, D("30.00"), D("30.00"), D("1.00"), None)}
    assert rows(R.category_key_metrics_total(star)) == [
        ("Total", 3, D("215.35"), D("71.78"), D("1.33"), None)]
    rates = {r.category: r.cancel_rate for r in R.category_cancel_rate(star).collect()}
    assert rates == {"alpha": D("0.0000"), "cat_b": D("0.0000"), "unknown": D("1.0000"),
                     "Total": D("0.3333")}


@pytest.mark.parametrize("limit,expected", [(0, 1), (99, 30), ("x", 10), ("8", 8), (None, 10)])
def test_limit_is_clamped(limit, expected):
    assert R.clamp_limit(limit) == expected


@pytest.mark.parametrize("grain,expected", [("HOUR", "hour"), ("week", "day"), (None, "day")])
def test_grain(grain, expected):
    assert R.normalise_grain(grain) == expected


def test_labels_ignore_session_zone(spark, star):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        labels = [r.label for r in R.sales_trend(star, "hour").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert labels[0] == "2018-01-06 10:00"


def test_empty_input_gives_zero_totals(spark):
    empty = {t: df.limit(0) for t, df in golden_raw(spark).items()}
    s = build_star(empty)
    assert rows(R.kpi_overview(s)) == [(0, D("0.00"), 0, D("0.000"))]
    assert rows(R.state_key_metrics_total(s)) == [("Total", 0, D("0.00"), D("0.00"))]
    assert rows(R.category_key_metrics_total(s)) == [("Total", 0, D("0.00"), D("0.00"),
                                                      D("0.00"), None)]
    assert s.dim_date.count() == 0
    assert R.kpi_monthly(s).count() == 0


def test_dashboard_page_carries_every_endpoint(star):
    import json
    from marketlake.plans import dashboard
    page = dashboard.page_load(star).collect()
    by_endpoint: dict = {}
    for row in page:
        by_endpoint.setdefault(row.endpoint, []).append((row.row_no, json.loads(row.payload)))
    assert set(by_endpoint) == set(dashboard.endpoints(star))
    overview = by_endpoint["kpi_overview"]
    assert overview == [(1, {"orders_cnt": 3, "gmv_brl": 215.35, "unique_customers": 2,
                             "avg_review": 4.0})]
    trend = [doc["label"] for _, doc in sorted(by_endpoint["sales_trend"])]
    assert trend == ["2018-01-06", "2018-01-07", "2018-02-01"]
    states = [doc["state"] for _, doc in sorted(by_endpoint["state_key_metrics"])]
    assert states[-1] == "Total" and len(states) == 4


def test_dashboard_page_counts_orders_by_packed_ids(star, monkeypatch):
    from marketlake.plans import dashboard
    snapshots, endpoints = [], dashboard.endpoints
    monkeypatch.setattr(dashboard, "endpoints", lambda s: snapshots.append(s) or endpoints(s))
    dashboard.page_load(star)
    assert dict(snapshots[0].fact.dtypes)["order_id"] == "binary"


def test_gmv_agrees_across_reports(spark, data_dir):
    from marketlake.plans import analytics
    from marketlake.plans.star import cached_star
    s = cached_star(spark, str(data_dir / "odd"))
    total = R.kpi_overview(s).first().gmv_brl

    def summed(df, col):
        return sum((r[col] for r in df.collect()), D("0.00"))

    assert summed(R.kpi_monthly(s), "gmv") == total
    assert summed(R.kpi_sales_by_state(s), "gmv") == total
    assert summed(R.monthly_gmv(s), "gmv_brl") == total
    assert summed(R.top_categories_share(s), "gmv_brl") == total
    assert summed(R.sales_trend(s, "day"), "gmv_brl") == total
    assert summed(R.sales_trend(s, "hour"), "gmv_brl") == total
    assert summed(R.transaction_by_year(s), "gmv_brl") == total
    assert summed(R.orders_revenue_by_dow(s), "gross_revenue") == total
    assert summed(R.orders_revenue_by_hour(s), "gross_revenue") == total
    assert summed(R.state_key_metrics(s), "gross_revenue") == total
    assert R.state_key_metrics_total(s).first().gross_revenue == total
    assert R.category_key_metrics_total(s).first().gross_revenue == total
    assert summed(analytics.state_category_gmv(s), "gmv_brl") == total
    overview = R.kpi_overview(s).first()
    assert R.state_key_metrics_total(s).first().total_orders == overview.orders_cnt


def test_zero_prices_give_no_share(spark):
    from pyspark.sql import functions as F
    raw = golden_raw(spark)
    raw["order_items"] = (raw["order_items"]
                          .withColumn("price", F.lit(0).cast("decimal(18,2)"))
                          .withColumn("freight_value", F.lit(0).cast("decimal(18,2)")))
    shares = {r.category: r.revenue_share_pct
              for r in R.top_categories_share(build_star(raw)).collect()}
    assert shares and all(v is None for v in shares.values())


def test_registered_views_equal_their_reports(spark, star):
    names = R.register_views(star)
    assert len(names) == 9
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    for name in names:
        view = sorted((tuple(r) for r in spark.sql(f"SELECT * FROM {name}").collect()), key=key)
        direct = sorted((tuple(r) for r in R.KPI_VIEWS[name](star).collect()), key=key)
        assert view == direct, name
