"""Landed exports on their way into the raw tables, the refreshed warehouse and its catalog."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators.changes import changed_rows
from marketlake.plans import ingest
from marketlake.plans import reports
from marketlake.plans import warehouse as W
from marketlake.schemas import RAW_SCHEMAS
from marketlake.sources import landed as L
from tests.conftest import normalised
from tests.golden import golden_raw


def landing(spark, files):
    rows = [(i, f"dropzone/{target}/20250101/{i}.csv", target, datetime(2025, 1, 1), text)
            for i, (target, text) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id long, file_name string, target_table string, "
                                       "landed_at timestamp_ntz, content string")


def csv(table, *records):
    return "\n".join([",".join(RAW_SCHEMAS[table].fieldNames()), *records]) + "\n"


def all_raw(spark):
    return golden_raw(spark) | {"geolocation": spark.createDataFrame([], RAW_SCHEMAS["geolocation"])}


# Made-up exports of one day: a new order with all that belongs to it, and some bad records.
DAY = [
    ("customers", csv("customers", "c77,u77,01001,São X,SP", "short,record")),
    ("sellers", csv("sellers", "s9,01002,,RJ")),
    ("products", csv("products", 'p9,cat_b,1,2,3,4,5,6,7', "p10,cat_b,4.0,2,3,4,5,6,7")),
    ("category_translation", csv("category_translation", "cat_b,beta")),
    ("orders", csv("orders", "o9,c77,delivered,2025-01-01 10:00:00,,,2025-01-04 00:00:00,2025-01-05 00:00:00",
                   "o10,c77,delivered,2025-02-30 10:00:00,,,,")),
    ("order_items", csv("order_items", 'o9,1,p9,s9,,10.50,1', 'o9,2,p9,s9,,"12,50",1')),
    ("order_payments", csv("order_payments", 'o9,1,credit 5" card,1,11.50', "o9,2,boleto,1,1", "o9,3,boleto,1,1.005")),
    ("order_reviews", csv("order_reviews", 'r9,o9,4,"a ""b""","line\nbreak, comma",2025-01-05 00:00:00,')),
    ("geolocation", csv("geolocation", "01001,-23.12345678901234567890,-46.5,São X,SP", "01001,12345.0,1,x,SP")),
    ("geolocation", "geolocation_lat,geolocation_zip_code_prefix\n1,2\n"),
    ("unknown", "a,b\n1,2\n"),
]


def test_a_quote_within_a_field_opens_nothing():
    text = 'a,b\no1,credit 5" card\no2,"x\ny ""z"""\r\n"o3"",",4\n\no4,"never closed\n5,6'
    assert L.split_records(text) == [
        "a,b", 'o1,credit 5" card', 'o2,"x\ny ""z"""', '"o3"",",4', "", 'o4,"never closed\n5,6']
    assert L.split_records("") == [] and L.split_records("\n") == [""]
    assert len(L.split_records('a,b\n' + '"' + 'x""\n' * 200_000 + '",1\n2,3')) == 3


def test_landed_rows_reach_the_fact_once(spark, scratch):
    ingest.load_exports(spark, all_raw(spark), scratch)
    before = W.refresh(spark, ingest.raw_tables(spark, scratch), scratch)
    old = normalised(W.fact_with_natural_keys(before.star).collect())
    run = ingest.ingest_landed(spark, landing(spark, DAY), scratch, strict_header=True)
    log = {r.file_name.split("/")[1] + r.file_name[-5]: (r.good_rows, r.bad_rows)
           for r in ingest.load_log(run).collect()}
    assert log == {"customers0": (1, 1), "sellers1": (1, 0), "products2": (1, 1), "category_translation3": (1, 0),
                   "orders4": (1, 1), "order_items5": (1, 1), "order_payments6": (2, 1), "order_reviews7": (1, 0),
                   "geolocation8": (1, 1), "geolocation9": (0, 1), "unknown0": (0, 1)}
    raw = ingest.raw_tables(spark, scratch)
    assert raw["order_payments"].where("order_id = 'o9'").orderBy("payment_sequential").first().payment_type == 'credit 5" card'
    assert raw["order_reviews"].where("order_id = 'o9'").first().review_comment_message == "line\nbreak, comma"
    assert raw["geolocation"].first().geolocation_lat == Decimal("-23.12345678901234567890")
    after = W.refresh(spark, raw, scratch)
    new = set(normalised(W.fact_with_natural_keys(after.star).collect())) - set(old)
    assert [(r[0], r[1], r[3], r[8], r[12]) for r in new] == [("o9", 1, "c77", Decimal("10.50"), 4)]
    again = ingest.ingest_landed(spark, landing(spark, DAY), scratch, strict_header=True)
    assert again.files.count() == 0
    assert {t: df.count() for t, df in ingest.raw_tables(spark, scratch).items()} == {t: df.count() for t, df in raw.items()}


def test_an_unfinished_load_stays_unseen(spark, scratch, monkeypatch):
    ingest.load_exports(spark, all_raw(spark), scratch)
    W.refresh(spark, ingest.raw_tables(spark, scratch), scratch)
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "_commit", lambda *_: (_ for _ in ()).throw(OSError("storage gone")))
        with pytest.raises(OSError):
            ingest.ingest_landed(spark, landing(spark, DAY), scratch)
    assert ingest.raw_tables(spark, scratch)["sellers"].where("seller_id = 's9'").count() == 0
    assert W.read_star(spark, scratch).fact.count() == 4
    ingest.ingest_landed(spark, landing(spark, DAY), scratch)
    assert ingest.raw_tables(spark, scratch)["sellers"].where("seller_id = 's9'").count() == 1


def test_catalog_outlives_the_session_and_follows_refreshes(spark, scratch):
    ingest.load_exports(spark, all_raw(spark), scratch)
    star = W.refresh(spark, ingest.raw_tables(spark, scratch), scratch, catalog="t1_").star
    other = spark.newSession()
    found = {(r.layer, r.object_name): (r.kind, r.row_count) for r in W.catalog_contents(other, "t1_").collect()}
    assert len(found) == 33 and sum(kind == "view" for kind, _ in found.values()) == 9
    assert found["dm", "fact_sales"] == ("table", 4) and found["raw", "geolocation"] == ("table", 0)
    for name, report in reports.KPI_VIEWS.items():
        expected = report(star)
        view = other.table(f"t1_dm.{name}")
        assert view.schema.simpleString() == expected.schema.simpleString(), name
        assert normalised(view.collect()) == normalised(expected.collect()), name
    ingest.ingest_landed(spark, landing(spark, DAY), scratch)
    W.refresh(spark, ingest.raw_tables(spark, scratch), scratch, catalog="t1_")
    other = spark.newSession()
    assert other.table("t1_dm.fact_sales").count() == 5
    assert other.table("t1_raw.sellers").where("seller_id = 's9'").count() == 1
    assert other.table("t1_dm.v_monthly_gmv").where("month = '2025-01-01'").first().gmv_brl == Decimal("11.50")


def test_empty_warehouse_has_all_tables(spark, scratch):
    names = W.register_catalog(spark, scratch, "t2_")
    assert len(names) == 33
    assert {r.row_count for r in W.catalog_contents(spark, "t2_").where("kind = 'table'").collect()} == {0}


def test_kpi_views_match_reports_on_exports(spark, scratch, data_dir):
    from marketlake.sources.exports import read_exports
    star = W.refresh(spark, read_exports(spark, str(data_dir / "odd")), scratch, catalog="t3_").star
    for name, report in reports.KPI_VIEWS.items():
        assert normalised(spark.table(f"t3_dm.{name}").collect()) == normalised(report(star).collect()), name


def test_changed_rows(spark):
    schema = "k int, a string, b decimal(9,2)"
    before = spark.createDataFrame([(1, "x", None), (2, None, None), (3, "é", Decimal(1)), (4, "y", None)], schema)
    after = spark.createDataFrame([(1, "x", None), (2, "", Decimal(2)), (3, "É", Decimal(1)), (5, None, None)], schema)
    found = {r.k: (r.change, r.changed_columns) for r in changed_rows(before, after, ["k"]).collect()}
    assert found == {2: ("changed", "a,b"), 3: ("changed", "a"), 4: ("removed", None), 5: ("added", None)}


def test_change_report_accounts_for_gmv(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    gmv = F.sum(F.expr("coalesce(item_price, 0) + coalesce(freight_value, 0)"))
    total = [job(spark, folder).agg(gmv).first()[0] for job in (jobs.refresh_warehouse, jobs.daily_load_refresh)]
    changes = jobs.refresh_change_report(spark, folder).toPandas()
    assert set(changes.change) == {"added", "changed", "removed"} or set(changes.change) == {"added", "changed"}
    assert changes.gmv_after.dropna().sum() - changes.gmv_before.dropna().sum() == total[1] - total[0]
    assert not changes.duplicated(["order_id", "order_item_id"]).any()


def test_csv_exports_keep_records_that_do_not_parse(spark, scratch, tmp_path):
    # made-up export with a decimal comma and a missing field
    (tmp_path / "items.csv").write_text(csv("order_items", "o1,1,p,s,,1.50,2", 'o2,1,p,s,,"1,50",2', "o3,1,p"))
    found = ingest.load_csv_exports(spark, {"order_items": str(tmp_path / "items.csv")}, scratch).collect()
    assert [tuple(r) for r in found] == [("order_items", 1)]
    bad = ingest.quarantined(spark, scratch).collect()
    assert sorted(r.raw_record for r in bad) == ['o2,1,p,s,,"1,50",2', "o3,1,p"]
    assert all(r.file_name.endswith("items.csv") for r in bad)
