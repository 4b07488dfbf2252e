"""A small hand-made marketplace (invented rows) with dirty cases and known results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from marketlake.schemas import RAW_SCHEMAS


def _ts(text: str | None):
    return datetime.fromisoformat(text) if text else None


def _money(text: str | None):
    return Decimal(text) if text is not None else None


def _rows(table: str, rows: list[dict]) -> list[tuple]:
    names = RAW_SCHEMAS[table].fieldNames()
    return [tuple(r.get(n) for n in names) for r in rows]


def golden_raw(spark) -> dict:
    """Raw tables of the golden case; every row below is made up for the tests."""
    customers = [
        dict(customer_id="c1", customer_unique_id="u1", customer_state="SP"),
        dict(customer_id="c1", customer_unique_id="u1", customer_state="SP"),  # exact repeat
        dict(customer_id="c2", customer_unique_id="u1", customer_state="RJ"),  # same person as c1
        dict(customer_id="c3", customer_unique_id="u3", customer_state=None),
        dict(customer_id=None, customer_unique_id="u4", customer_state="MG"),  # NULL key
    ]
    sellers = [dict(seller_id="s1")]
    translation = [dict(product_category_name="cat_a", product_category_name_english="alpha")]
    products = [dict(product_id="p1", product_category_name="cat_a"),
                dict(product_id="p2", product_category_name="cat_b"),
                dict(product_id="p3", product_category_name=None)]

    def order(oid, cid, status, bought, delivered, estimated):
        return dict(order_id=oid, customer_id=cid, order_status=status,
                    order_purchase_timestamp=_ts(bought),
                    order_delivered_customer_date=_ts(delivered),
                    order_estimated_delivery_date=_ts(estimated))

    orders = [
        order("o1", "c1", "delivered", "2018-01-06T10:15", "2018-01-20T23:00", "2018-01-20T00:00"),
        order("o2", "c2", "delivered", "2018-01-07T10:45", "2018-01-25T08:00", "2018-01-22T00:00"),
        order("o3", "c3", "canceled", "2018-02-01T23:59", None, "2018-02-10T00:00"),
        order("o4", "c9", "delivered", "2018-03-01T00:00", None, None),  # unknown customer
        order("o5", "c1", "created", None, None, None),  # staged, never in the fact
        order("o6", "c1", "shipped", "2018-02-03T09:00", None, None),  # no items
    ]

    def item(oid, n, pid, price, freight):
        return dict(order_id=oid, order_item_id=n, product_id=pid, seller_id="s1",
                    price=_money(price), freight_value=_money(freight))

    items = [item("o1", 1, "p1", "100.00", "10.00"), item("o1", 2, "p2", "50.00", None),
             item("o2", 1, "p1", "20.00", "5.35"),
             item("o3", 1, "p0", "999.00", "0.00"),  # unknown product, dropped before dedup
             item("o3", 1, "p3", "30.00", "0.00"),
             item("o4", 1, "p1", "80.00", "8.00"), item("o5", 1, "p1", "70.00", "7.00")]
    payments = [
        dict(order_id="o1", payment_sequential=1, payment_type="voucher",
             payment_installments=1, payment_value=_money("60.00")),
        dict(order_id="o1", payment_sequential=2, payment_type="credit_card",
             payment_installments=3, payment_value=_money("100.00")),
        dict(order_id="o2", payment_sequential=1, payment_type="boleto",
             payment_installments=1, payment_value=_money("25.35")),
    ]
    reviews = [
        dict(review_id="r1", order_id="o1", review_score=1),
        dict(review_id="r2", order_id="o1", review_score=5,
             review_answer_timestamp=_ts("2018-01-21T00:00")),
        dict(review_id="r3", order_id="o2", review_score=2),
    ]
    tables = {"customers": customers, "sellers": sellers, "category_translation": translation,
              "products": products, "orders": orders, "order_items": items,
              "order_payments": payments, "order_reviews": reviews}
    return {t: spark.createDataFrame(_rows(t, rows), RAW_SCHEMAS[t]) for t, rows in tables.items()}
