"""Staging decides most rows by hashes and sends only doubtful ones through joins and windows."""

from marketlake.operators.changes import rows_of_changed_keys
from marketlake.operators.exceptions import stage_exceptions, without_keys
from marketlake.operators.keys import packed_id, unpacked_id
from marketlake.operators.staging import stage_order_payments
from marketlake.schemas import PRIMARY_KEYS, RAW_SCHEMAS


def test_only_repeats_and_orphans_are_compared(spark):
    def payment(order, number, kind="card"):
        return (order, number, kind, 1, None)

    rows = [payment(f"o{i}", 1) for i in range(500)]
    doubtful = [payment("o1", 2, "cash"), payment("o1", 2), payment("o1", 2), payment("gone", 1)]
    nulls = [payment(None, 1), payment("o2", None)]
    raw = spark.createDataFrame(rows + doubtful + nulls, RAW_SCHEMAS["order_payments"])
    orders = spark.createDataFrame([(f"o{i}",) for i in range(500)], "order_id string")
    seen = []

    def stage(checked, parents):
        seen.append(checked.count())
        return stage_order_payments(checked, parents)

    found = stage_exceptions(raw, PRIMARY_KEYS["order_payments"], {"order_id": orders}, stage)
    assert sorted(map(tuple, found.collect())) == sorted(
        map(tuple, stage_order_payments(raw, orders).collect()))
    assert found.count() == 501
    assert seen == [len(doubtful)]


def test_only_rows_of_changed_keys_are_compared(spark):
    schema = "k long, a long, b long"
    same = [(i, i, None) for i in range(500)]
    before = spark.createDataFrame([*same, (1000, 7, None), (1001, 1, 1)], schema)
    after = spark.createDataFrame([*same, (1000, None, 7), (1002, 1, 1)], schema)
    old, new = rows_of_changed_keys(before, after, ["k"])
    assert sorted(map(tuple, old.collect())) == [(1000, 7, None), (1001, 1, 1)]
    assert sorted(map(tuple, new.collect())) == [(1000, None, 7), (1002, 1, 1)]


def test_rows_without_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    gone = spark.createDataFrame([("a",), ("c",)], "k string")
    assert sorted(r.v for r in without_keys(rows, "k", gone).collect()) == [3, 4]
    plan = without_keys(rows, "k", gone)._jdf.queryExecution().optimizedPlan().toString()
    assert "__gone" in plan  # rows with other keys pass by the join


def test_packed_ids_are_short_and_come_back(spark):
    ids = ["0123456789abcdef" * 2, "0123456789abcdeF" * 2, "", "é x", None, "a" * 33, "0" * 32 + "\n"]
    packed = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id("id").alias("p"))
    found = packed.select("id", "p", unpacked_id("p").alias("back")).collect()
    assert all(r.id == r.back for r in found)
    assert len(found[0].p) == 16 and len({None if r.p is None else bytes(r.p) for r in found}) == len(ids)
