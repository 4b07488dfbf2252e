"""Where the rows of a staging load go: staged, or dropped for one of three reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import FOREIGN_KEYS, PRIMARY_KEYS


def staging_load_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per staging table: raw_rows and its parts null_key_rows, orphan_rows, duplicate_rows and
    staged_rows.

    The reasons apply in this order: a NULL in the table's key, a parent that is NULL or not staged
    itself, another row kept for the same key.  Only the keys of staged parents are needed, so no table
    is staged whole, and each is read in one pass.
    """
    staged, counts = {}, []
    for table in ("customers", "sellers", "products", "category_translation", "orders", "order_items",
                  "order_payments", "order_reviews"):
        key = PRIMARY_KEYS[table]
        parents = [(column, parent) for child, column, parent, _ in FOREIGN_KEYS if child == table]
        rows = raw[table].select(*{*key, *(column for column, _ in parents)})
        for i, (column, parent) in enumerate(parents):
            rows = rows.join(staged[parent].select(F.col(PRIMARY_KEYS[parent][0]).alias(column),
                                                   F.lit(True).alias(f"parent{i}")), column, "left")
        has_key = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        complete = reduce(lambda a, b: a & b, [has_key, *(F.col(f"parent{i}").isNotNull() for i in range(len(parents)))])
        staged[table] = rows.where(complete).select(*key).distinct()
        # Counted by key first, so that a much repeated key is reduced before rows move.
        per_key = rows.select(F.when(complete, F.struct(*key)).alias("key"), has_key.alias("has_key")).groupBy(
            "key", "has_key").count()
        kept, left = F.col("key").isNotNull(), F.col("key").isNull()
        counts.append(per_key.agg(
            _total(F.lit(True), "raw_rows"), _total(left & ~F.col("has_key"), "null_key_rows"),
            _total(left & F.col("has_key"), "orphan_rows"), _total(kept, "kept"),
            F.count_if(kept).alias("staged_rows")).select(
            F.lit(table).alias("table_name"), "raw_rows", "null_key_rows", "orphan_rows",
            (F.col("kept") - F.col("staged_rows")).alias("duplicate_rows"), "staged_rows"))
    return reduce(DataFrame.unionByName, counts)


def _total(condition, name: str):
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).alias(name)
