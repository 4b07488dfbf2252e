"""Load audit, exact CSV copies, product pairs and shipping lanes against hand-worked and counted results."""

from __future__ import annotations

import collections
import itertools
import math
from datetime import datetime
from decimal import Decimal

import pytest

from marketlake import jobs
from marketlake.operators.load_audit import staging_load_audit
from marketlake.operators.staging import Staging, stage_all
from marketlake.plans.baskets import bought_together, product_pairs
from marketlake.plans.shipping import shipping_lanes, zip_places
from marketlake.schemas import RAW_SCHEMAS
from marketlake.sources import exact_csv
from marketlake.sources.exports import read_exports
from tests.conftest import normalised


def test_every_raw_row_is_accounted_for(spark, data_dir):
    raw = read_exports(spark, str(data_dir / "odd"))
    staged = {t: df.count() for t, df in stage_all(raw).tables().items()}
    for r in staging_load_audit(raw).collect():
        assert r.raw_rows == raw[r.table_name].count()
        assert r.raw_rows == r.null_key_rows + r.orphan_rows + r.duplicate_rows + r.staged_rows
        assert r.staged_rows == staged[r.table_name]


def test_load_audit_takes_the_first_reason(spark):
    empty = {t: spark.createDataFrame([], s) for t, s in RAW_SCHEMAS.items()}
    customers = spark.createDataFrame([("c1", *[None] * 4), ("c1", *[None] * 4), (None, *[None] * 4)], RAW_SCHEMAS["customers"])
    orders = [("o1", "c1"), ("o1", "c1"), ("o1", "gone"), ("o2", None), (None, None)]
    orders = spark.createDataFrame([(*o, *[None] * 6) for o in orders], RAW_SCHEMAS["orders"])
    found = {r.table_name: tuple(r)[1:] for r in staging_load_audit(empty | {"customers": customers, "orders": orders}).collect()}
    assert found["customers"] == (3, 1, 0, 1, 1) and found["orders"] == (5, 1, 2, 1, 1)
    assert found["order_items"] == (0, 0, 0, 0, 0)


def test_csv_copies_keep_every_value(spark, scratch):
    texts = [None, "", " ", " padded ", "\\N", "\\", "\\n", "\\\\s\\", "a\r\nb\rc\n", '"', '""', 'say "hi", ok', ",", "é😀",
             "001", "null", "#", "\t", "x" * 5000 + "\n", "'"]
    rows = [(i, t, t, Decimal("1.50") if i % 2 else None, datetime(2024, 2, 29, 1, 2, 3, i) if i % 3 else None)
            for i, t in enumerate(texts)] + [(None,) * 5] * 2 + [(1, "", None, None, None)] * 3
    df = spark.createDataFrame(rows, "a int, b string, c string, d decimal(24,20), e timestamp_ntz")
    exact_csv.write_exact_csv(df, f"{scratch}/t")
    copy = exact_csv.read_exact_csv(spark, f"{scratch}/t", df.schema)
    assert normalised(copy.collect()) == normalised(df.collect())
    other = copy.where("a is null or a <> 3").union(copy.where("a = 5"))
    r = exact_csv.comparison(df, other).first()
    assert (r.row_count, r.distinct_rows, r.lost_rows, r.extra_rows) == (len(rows), len(texts) + 1, 1, 1)


def test_csv_values_that_do_not_fit_are_errors(spark, scratch):
    spark.createDataFrame([("x",)], "a string").write.option("header", True).csv(f"{scratch}/t")
    with pytest.raises(Exception, match="(?i)malformed"):
        exact_csv.read_exact_csv(spark, f"{scratch}/t", spark.createDataFrame([], "a int").schema).collect()


def test_csv_round_trip_of_exports(spark, data_dir):
    found = jobs.csv_round_trip(spark, str(data_dir / "odd")).collect()
    assert len(found) == 9 and all(r.lost_rows == r.extra_rows == 0 < r.row_count for r in found)


def test_pairs_match_all_pairs_of_each_order(spark, data_dir):
    rows = [("big", f"p{i:02}") for i in range(40)] + [("o1", "p01"), ("o1", "p02"), ("o1", "p01"), ("o2", "p02"),
                                                     ("o3", "p02"), ("o3", "Z"), ("o3", "é")]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    baskets = collections.defaultdict(set)
    for order, product in rows:
        baskets[order].add(product)
    together = collections.Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    for block in (7, 500):
        pairs = product_pairs(items.distinct(), block).collect()
        assert collections.Counter((r.product_a, r.product_b) for r in pairs) == together
    single = collections.Counter(p for b in baskets.values() for p in b)
    for r in bought_together(items).collect():
        a, b = r.product_a, r.product_b
        assert (r.orders_together, r.orders_a, r.orders_b) == (together[a, b], single[a], single[b])
        assert math.isclose(r.lift, together[a, b] * len(baskets) / (single[a] * single[b]))


def test_shipping_lanes_of_a_worked_case(spark):
    points = [("1", "0", "0"), ("1", "0", "0"), ("1", "0", "2"), ("2", "0", "91"), ("2", "100", "5"), ("2", None, "5"),
              (None, "1", "1"), ("3", "-120", "10")]
    geo = spark.createDataFrame([(z, lat and Decimal(lat), lng and Decimal(lng), None, None) for z, lat, lng in points],
                                RAW_SCHEMAS["geolocation"])
    assert {(r.zip, r.lat, r.lng) for r in zip_places(geo).collect()} == {("1", 0.0, 1.0), ("2", 0.0, 91.0)}
    day = datetime(2024, 1, 2)

    def table(name, *records):
        columns = RAW_SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in records], RAW_SCHEMAS[name])

    customers = table("customers", dict(customer_id="c1", customer_zip_code_prefix="2", customer_state="SP"),
                      dict(customer_id="c2", customer_zip_code_prefix="3"))
    orders = table("orders",
                   dict(order_id="o1", customer_id="c1", order_delivered_customer_date=datetime(2024, 1, 3, 1),
                        order_estimated_delivery_date=day),
                   dict(order_id="o2", customer_id="c1", order_delivered_customer_date=datetime(2024, 1, 2, 23),
                        order_estimated_delivery_date=day), dict(order_id="o3", customer_id="c2"))
    items = table("order_items", *[dict(order_id=o, order_item_id=i, seller_id="s1", freight_value=f) for o, i, f in [
        ("o1", 1, Decimal("1.00")), ("o1", 2, Decimal("1.01")), ("o2", 1, None), ("o3", 1, None)]])
    sellers = table("sellers", dict(seller_id="s1", seller_zip_code_prefix="1", seller_state="RJ"))
    staging = Staging(customers=customers, sellers=sellers, orders=orders, order_items=items, products=None,
                      category_translation=None, order_payments=None, order_reviews=None)
    found = {r.customer_state: r for r in shipping_lanes(staging, geo).collect()}
    near, unknown = found["SP"], found[None]
    assert (near.items, near.located_items, near.avg_freight, near.late_rate_pct) == (3, 3, Decimal("1.01"), Decimal("66.67"))
    assert math.isclose(near.avg_distance_km, 6371 * math.pi / 2)
    assert tuple(unknown)[2:] == (1, 0, None, None, None)
