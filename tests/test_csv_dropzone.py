"""Dropped CSV files: typed rows, quarantined records, archived files, no double loads."""

from __future__ import annotations

import os

from marketlake.streaming.csv_dropzone import loaded_rows, quarantined_records, start_csv_dropzone

HEADER = "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"


def drop(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_csv_dropzone_loads_each_file_once(spark, scratch):
    zone, out, archive, cp = (f"{scratch}/zone", f"{scratch}/out", f"{scratch}/archive",
                              f"{scratch}/cp")
    # made-up payment files: a byte-order mark, a padded type, a malformed integer
    drop(zone, "a.csv", "﻿" + HEADER + "o1,1, voucher ,1,10.50\no2,1,boleto,zz,5.00\n")
    start_csv_dropzone(spark, zone, "order_payments", out, archive, cp).awaitTermination()
    drop(zone, "b.csv", HEADER + "o3,2,credit_card,3,99.99")
    start_csv_dropzone(spark, zone, "order_payments", out, archive, cp).awaitTermination()
    rows = sorted((r.order_id, r.payment_type, str(r.payment_value))
                  for r in loaded_rows(spark, out, "order_payments").collect())
    assert rows == [("o1", " voucher ", "10.50"), ("o3", "credit_card", "99.99")]
    bad = [(os.path.basename(r.file_name), r.raw_record)
           for r in quarantined_records(spark, out).collect()]
    assert bad == [("a.csv", "o2,1,boleto,zz,5.00")]
    start_csv_dropzone(spark, zone, "order_payments", out, archive, cp).awaitTermination()
    assert loaded_rows(spark, out, "order_payments").count() == 2
    archived = [f for _, _, files in os.walk(archive) for f in files]
    assert "a.csv" in archived


def test_csv_export_reader_keeps_text_exact(spark, scratch):
    from marketlake.sources.exports import read_csv_export
    # made-up exports: a byte-order mark, a zip with leading zeros, a quoted line break
    drop(f"{scratch}/customers", "c.csv",
         "﻿customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
         "c1,u1,01001,são paulo,SP\n")
    drop(f"{scratch}/reviews", "r.csv",
         "review_id,order_id,review_score,review_comment_title,review_comment_message,"
         "review_creation_date,review_answer_timestamp\r\n"
         'r1,o1,5,,"chegou, ""bem""\r\nobrigado",2023-01-01 00:00:00,2023-01-02 10:00:00\r\n')
    customer = read_csv_export(spark, f"{scratch}/customers", "customers").first()
    assert (customer.customer_id, customer.customer_zip_code_prefix, customer.customer_city) == \
        ("c1", "01001", "são paulo")
    review = read_csv_export(spark, f"{scratch}/reviews", "order_reviews", line_sep="\r\n").first()
    assert review.review_comment_message == 'chegou, "bem"\r\nobrigado'
    assert review.review_score == 5
    detected = read_csv_export(spark, f"{scratch}/reviews", "order_reviews").first()
    assert detected.review_comment_message == 'chegou, "bem"\nobrigado'  # terminator not stated
