"""The persisted warehouse: audited publishing, insert-only dimensions, reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.plans import warehouse as W
from tests.conftest import normalised
from tests.golden import golden_raw


def dims_snapshot(spark, root):
    return {name: normalised(df.collect()) for name, df in W.read_dimensions(spark, root).tables().items()}


def test_refresh_then_rerun_changes_nothing(spark, scratch):
    raw = golden_raw(spark)
    first = W.refresh(spark, raw, scratch)
    fact1 = normalised(W.fact_with_natural_keys(first.star).collect())
    dims1 = dims_snapshot(spark, scratch)
    second = W.refresh(spark, raw, scratch)
    assert second.run_id != first.run_id
    assert normalised(W.fact_with_natural_keys(second.star).collect()) == fact1
    assert dims_snapshot(spark, scratch) == dims1
    assert W.current_run(spark, scratch, "staging") == second.run_id
    audit = W.audit_star(W.read_star(spark, scratch)).where("violations > 0").count()
    assert audit == 0
    assert set(second.views) >= {"v_kpi_monthly", "v_monthly_gmv", "v_top_categories"}
    assert spark.sql("SELECT COUNT(*) AS n FROM v_monthly_gmv").first().n == 2


def test_changed_input_only_adds_members(spark, scratch):
    raw = golden_raw(spark)
    W.refresh(spark, raw, scratch)
    before = {r.customer_id: (r.customer_sk, r.customer_state)
              for r in W.read_dimensions(spark, scratch).dim_customer.collect()}
    changed = dict(raw)
    moved = raw["customers"].withColumn(
        "customer_state", F.when(F.col("customer_id") == "c1", "MG").otherwise(F.col("customer_state")))
    changed["customers"] = moved.where("customer_id IS NULL OR customer_id <> 'c2'").unionByName(
        spark.createDataFrame([("c7", "u7", None, None, "BA")], raw["customers"].schema))
    changed["category_translation"] = raw["category_translation"].unionByName(
        spark.createDataFrame([("cat_b", "beta")], raw["category_translation"].schema))
    result = W.refresh(spark, changed, scratch)
    after = {r.customer_id: (r.customer_sk, r.customer_state)
             for r in W.read_dimensions(spark, scratch).dim_customer.collect()}
    assert {k: after[k] for k in before} == before  # c1 keeps SP, c2 stays
    assert set(after) - set(before) == {"c7"}
    assert after["c7"][0] not in {v[0] for v in before.values()}
    products = {r.product_id: r.category_english
                for r in W.read_dimensions(spark, scratch).dim_product.collect()}
    assert products["p2"] is None  # a late translation never reaches a loaded product
    fact_orders = {r.order_id for r in result.star.fact.select("order_id").distinct().collect()}
    assert "o2" not in fact_orders  # c2 left staging, so its order left the fact


def test_failed_audit_keeps_previous_run(spark, scratch):
    raw = golden_raw(spark)
    W.ensure_layout(spark, scratch)
    good_run, _ = W.publish_staging(spark, raw, scratch)
    tables = W.current_tables(spark, scratch, "staging")
    broken = dict(tables)
    broken["customers"] = tables["customers"].unionByName(tables["customers"])  # repeated keys
    with pytest.raises(W.AuditFailed) as failure:
        W.publish_staging_tables(spark, broken, scratch)
    assert any(v[0] == "duplicate" and v[1] == "customers" for v in failure.value.violations)
    assert W.current_run(spark, scratch, "staging") == good_run
    assert W.read_staging(spark, scratch).customers.count() == 3


def test_delete_orders_cascades_and_is_idempotent(spark, scratch):
    W.ensure_layout(spark, scratch)
    W.publish_staging(spark, golden_raw(spark), scratch)
    doomed = spark.createDataFrame([("o1",)], "order_id string")
    first = {r.table_name: tuple(r)[1:] for r in W.delete_orders(spark, scratch, doomed).collect()}
    assert first == {"orders": (5, 1, 4), "order_items": (5, 2, 3),
                     "order_payments": (3, 2, 1), "order_reviews": (3, 2, 1)}
    again = {r.table_name: tuple(r)[1:] for r in W.delete_orders(spark, scratch, doomed).collect()}
    assert all(v[1] == 0 for v in again.values())
    staging = W.read_staging(spark, scratch)
    assert staging.customers.count() == 3  # parents untouched


def test_ensure_layout_is_repeatable(spark, scratch):
    W.ensure_layout(spark, scratch)
    W.ensure_layout(spark, scratch)
    assert spark.read.parquet(f"{scratch}/raw/order_items").count() == 0
    assert W.current_run(spark, scratch, "staging") is None


def test_reordering_input_changes_nothing(spark, scratch, data_dir):
    from marketlake.plans.star import materialize
    from marketlake.sources.exports import read_exports
    raw = read_exports(spark, str(data_dir / "odd"))
    shuffled = {t: df.repartition(7, F.rand(seed=3)) for t, df in raw.items()}
    a = materialize(spark, raw, f"{scratch}/a")
    b = materialize(spark, shuffled, f"{scratch}/b")
    cols = ["order_id", "order_item_id", "item_price", "freight_value", "payment_value",
            "review_score"]
    assert normalised(a.fact.select(*cols).collect()) == normalised(b.fact.select(*cols).collect())
    key = ["customer_id", "customer_sk"]
    assert normalised(a.dim_customer.select(*key).collect()) == \
        normalised(b.dim_customer.select(*key).collect())


def test_bucketed_order_tables_join_without_shuffles(spark, scratch, data_dir):
    from marketlake.operators.fact import fact_sales
    from marketlake.plans.star import dimensions_from_staging, stage_and_store
    from marketlake.sources.exports import read_exports
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        raw = read_exports(spark, str(data_dir / "odd"))
        plain = W.refresh(spark, raw, f"{scratch}/plain")
        bucketed = W.refresh(spark, raw, f"{scratch}/bucketed", order_buckets=8)
        cols = ["order_id", "order_item_id", "item_price", "payment_value", "review_score",
                "customer_id", "seller_id", "product_id", "order_status", "payment_type"]
        assert normalised(W.fact_with_natural_keys(plain.star).select(*cols).collect()) == \
            normalised(W.fact_with_natural_keys(bucketed.star).select(*cols).collect())
        staging, _ = stage_and_store(spark, raw, f"{scratch}/probe", order_buckets=8)
        dims = dimensions_from_staging(staging)
        fact = fact_sales(staging.orders, staging.order_items, staging.order_payments,
                          staging.order_reviews, dims, co_partitioned=True)
        text = fact._jdf.queryExecution().executedPlan().toString()
        order_shuffles = [line for line in text.split("\n")
                          if "Exchange hashpartitioning(order_id" in line]
        assert order_shuffles == []
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_stored_tables_use_a_codec_that_shortens_ids(spark, scratch):
    W.refresh(spark, golden_raw(spark), scratch)
    star = W.read_star(spark, scratch)
    stored = [star.fact, star.dim_customer, star.staging.orders, star.staging.order_items]
    assert all(".zstd." in f for df in stored for f in df.inputFiles())


def test_rows_with_natural_keys_meet_customers_last(spark, scratch):
    W.refresh(spark, golden_raw(spark), scratch)
    rows = W.fact_with_natural_keys(W.read_star(spark, scratch))
    tree = rows._jdf.queryExecution().optimizedPlan().toString()
    assert tree.index("(customer_sk") < tree.index("(product_sk") < tree.index("(seller_sk")
