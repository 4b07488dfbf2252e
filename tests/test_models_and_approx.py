"""Approximate measures against exact counts; models against simple baselines, out of time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.functions.measures import month_start
from marketlake.plans import approximate, models
from marketlake.plans.star import cached_star


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return cached_star(spark, str(data_dir / "sf0.01"))


def test_approx_customers_within_five_percent(star):
    approx = {r.month: r.approx_customers
              for r in approximate.approx_customers_by_month(star).collect()}
    people = star.fact.join(star.dim_customer, "customer_sk").where("customer_unique_id IS NOT NULL")
    exact = {r.month: r.n for r in people.groupBy(month_start("order_purchase_ts").alias("month"))
             .agg(F.countDistinct("customer_unique_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_are_near_exact_ranks(star):
    lead = (F.timestamp_diff("SECOND", F.col("order_purchase_ts"), F.col("delivered_customer_ts"))
            / F.lit(86400.0))
    orders = (star.fact.where("delivered_customer_ts IS NOT NULL")
              .select("order_id", "customer_sk", lead.alias("d")).distinct()
              .join(star.dim_customer, "customer_sk"))
    values: dict = {}
    for r in orders.select("customer_state", "d").collect():
        values.setdefault(r.customer_state, []).append(r.d)
    for r in approximate.approx_delivery_days_quantiles(star).collect():
        xs = sorted(values[r.customer_state])
        assert r.orders == len(xs)
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            rank = sum(1 for x in xs if x <= got)
            assert got in xs
            assert abs(rank - q * len(xs)) <= 0.01 * len(xs) + 1


def test_heavy_products_meet_the_bounds(star):
    n = star.fact.count()
    exact = {r.product_id: r.c for r in star.fact.join(star.dim_product, "product_sk")
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.product_id: r.approx_items for r in approximate.approx_heavy_products(star).collect()}
    assert {p for p, c in exact.items() if c > 0.005 * n} <= set(got)
    assert all(exact[p] >= 0.004 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_late_delivery_classifier_beats_chance(star):
    fitted = models.late_delivery_classifier(star)
    assert fitted.metric > 0.6
    scored = fitted.scored.collect()
    assert scored and all(0.0 <= r.probability_late <= 1.0 for r in scored)


def test_review_model_beats_the_mean(star):
    fitted = models.review_score_model(star)
    assert fitted.metric < fitted.baseline
    assert all(1.0 <= r.predicted_score <= 5.0 for r in fitted.scored.collect())


def test_forecast_covers_the_next_four_weeks(star):
    fitted = models.daily_gmv_forecast(star)
    days = [r.day for r in fitted.scored.orderBy("day").collect()]
    last = star.fact.agg(F.max(F.to_date("order_purchase_ts"))).first()[0]
    assert len(days) == 28 and (days[0] - last).days == 1
    assert fitted.metric < fitted.baseline


def test_a_training_row_does_not_enter_its_own_target_mean(spark):
    from marketlake.plans.models import target_mean, with_target_mean
    rows = spark.createDataFrame([("a", 1.0), ("a", 0.0), ("b", 1.0)], "key string, label double")
    means, overall = target_mean(rows, "key", "label", "mean", weight=3.0)
    found = with_target_mean(rows, means, overall, "key", "mean", own="label")
    assert found.columns == ["key", "label", "mean"]
    got = {(r["key"], r["label"]): round(r["mean"], 6) for r in found.collect()}
    # Overall mean 2/3 with weight 3: each mean is (the other rows' sum + 2) / (other rows + 3).
    assert got == {("a", 1.0): 0.5, ("a", 0.0): 0.75, ("b", 1.0): round(2 / 3, 6)}


def test_rows_of_a_fit_are_stored_as_parquet(spark):
    from marketlake.plans.models import _kept
    kept = _kept(spark.range(10))
    assert kept.count() == 10
    assert kept.inputFiles()
