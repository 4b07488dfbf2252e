"""Landed CSV files: record splitting, typing, quarantine and exactly-once loading."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from marketlake.plans import ingest
from marketlake.sources import landed as L

REVIEW_HEADER = ("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp")


def test_split_records_handles_quotes_and_line_ends():
    # made-up file: BOM, CR LF ends, a quoted line break, doubled quotes, no final break
    text = '﻿a,b\r\n1,"x\r\ny"\r\n2,"say ""hi"", ok"\r\n3,'
    assert L.split_records(text) == ["a,b", '1,"x\r\ny"', '2,"say ""hi"", ok"', "3,"]
    assert L.split_fields('2,"say ""hi"", ok"') == ["2", 'say "hi", ok']
    assert L.split_records("a,b\n1,2\n") == ["a,b", "1,2"]
    assert L.split_records("a,b") == ["a,b"]


def test_file_records_follow_the_header_order():
    recs = L.file_records("b,a\n2,1\n", ["a", "b"])
    assert recs == [{"record_no": 1, "raw_record": "2,1", "fields": ["1", "2"]}]
    wrong = L.file_records("a,z\n1,2\n", ["a", "b"])
    assert len(wrong[0]["fields"]) != 2  # an unknown header fails every record


def _landed(spark, files):
    rows = [(i, name, target, datetime(2023, 1, 1 + i), text)
            for i, (name, target, text) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id long, file_name string, target_table string, "
                                       "landed_at timestamp_ntz, content string")


def test_typing_and_quarantine(spark, scratch):
    # made-up drop zone: good rows, malformed rows, a header-only file and a re-landed copy
    reviews = (REVIEW_HEADER + "\r\n"
               'r1,o1,5,,"ok, ""fine""\r\nthanks",2023-01-01 00:00:00,2023-01-02 10:00:00\r\n'
               "r2,o2,zz,,,2023-01-01 00:00:00,\r\n"
               "r3,o3,4.0,,,2023-01-01 00:00:00,\r\n"
               "r4,o4,3,,,31/02/2023 25:00,\r\n"
               "r5,o5,+2,,  padded  ,,\r\n"
               "r6,o6,1,\r\n")
    payments = ("order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
                "o1,1, voucher ,1,10.50\n"
                'o2,1,credit_card,2,"96,86"\n'
                "o3,1,boleto,x,5.00\n"
                "o4,1,boleto,1,5.00,extra\n"
                "o5,,,,\n")
    landed = _landed(spark, [("a.csv", "order_reviews", reviews),
                             ("b.csv", "order_payments", payments),
                             ("empty.csv", "order_reviews", REVIEW_HEADER + "\n"),
                             ("a.csv", "order_reviews", reviews)])
    run = ingest.ingest_landed(spark, landed, scratch)
    good = {r.record_no: r for r in ingest.landed_rows(spark, scratch, "order_reviews").collect()}
    assert sorted(good) == [1, 5]
    assert good[1].review_comment_message == 'ok, "fine"\r\nthanks'
    assert good[1].review_answer_timestamp == datetime(2023, 1, 2, 10)
    assert good[5].review_score == 2 and good[5].review_comment_message == "  padded  "
    assert good[5].review_creation_date is None
    pays = {r.record_no: r for r in ingest.landed_rows(spark, scratch, "order_payments").collect()}
    assert sorted(pays) == [1, 5]
    assert pays[1].payment_type == " voucher " and pays[1].payment_value == Decimal("10.50")
    assert pays[5].payment_sequential is None
    bad = {(r.file_name, r.record_no): r.raw_record for r in ingest.quarantined(spark, scratch).collect()}
    assert set(bad) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 6),
                        ("b.csv", 2), ("b.csv", 3), ("b.csv", 4)}
    assert bad[("b.csv", 2)] == 'o2,1,credit_card,2,"96,86"'
    log = {r.file_name: (r.good_rows, r.bad_rows) for r in run.files.collect()}
    assert log == {"a.csv": (2, 4), "b.csv": (2, 3), "empty.csv": (0, 0)}


def test_every_record_lands_in_exactly_one_output_and_only_once(spark, scratch, data_dir):
    landed = spark.read.parquet(str(data_dir / "sf0.01" / "landed_files.parquet"))
    ingest.ingest_landed(spark, landed, scratch)
    again = ingest.ingest_landed(spark, landed, scratch)
    assert again.files.count() == 0
    files = L.earliest_landings(landed)
    total = L.records(files).count()
    good = sum(ingest.landed_rows(spark, scratch, t).count() for t in L.LANDED_TARGETS)
    bad = ingest.quarantined(spark, scratch).count()
    assert good + bad == total
    keys = ingest.landed_rows(spark, scratch, "order_reviews").select("file_name", "record_no")
    assert keys.distinct().count() == keys.count()


def test_any_record_has_fields_and_short_headers_none():
    # made-up records with stray marks
    long = "x" * 200_000
    assert L.split_fields(f'a\rb,{long},c"d"') == ["a\rb", long, 'c"d"']
    assert L.split_fields('"a,""b""\nc",,"open, end') == ['a,"b"\nc', "", "open, end"]
    assert L.split_fields("") == []
    assert L.file_records("a,b\n1,2\n", ["a", "b", "c"])[0]["fields"] == []


def test_numbers_end_where_the_field_ends(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    rows = spark.createDataFrame([("1",), ("1\n",)], "v string")
    found = rows.select(L.typed_value(F.col("v"), T.IntegerType())[1].alias("ok")).collect()
    assert [r["ok"] for r in found] == [True, False]


def test_records_leave_a_task_in_small_batches():
    import pyarrow as pa
    text = "a,b\n" + "1,2\n" * (2 * L.RECORDS_AT_ONCE + 1)  # made up for this test
    batch = pa.RecordBatch.from_pydict({
        "file_name": ["x", "y"], "target_table": ["t", None], "landed_at": pa.array([None, None], pa.timestamp("us")),
        "content": [text, None]})
    sizes = [part.num_rows for part in L._splitter(False)(iter([batch]))]
    assert sizes == [L.RECORDS_AT_ONCE, L.RECORDS_AT_ONCE, 1]
