"""Data-quality checks: repeated keys, NULLs in NOT NULL columns, orphan foreign keys.

Parquet tables enforce none of these constraints, so each is a query that
returns the violations.  The staging publish step refuses to switch to a run
whose audit finds anything.  Every check is an aggregation with map-side
combining; none gathers a table in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.exceptions import fingerprint
from marketlake.schemas import EXPORT_FILE_NAMES, FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row, with row and distinct-row counts.

    Rows with a NULL key column are ignored.  ``distinct_rows`` of 1 means the
    key repeats only through exact copies.  Keys are counted first, so whole
    rows move only for keys that repeat.
    """
    rows = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(repeated, key, "left_semi")
    return (rows.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct(F.struct(*df.columns)).alias("distinct_rows"))
            .where(F.col("row_count") > 1)
            .select(_key_text(key).alias("key_value"), "row_count", "distinct_rows"))


def _short(df: DataFrame, key: list[str]) -> list[Column]:
    """What to group or join a key by: its fingerprint if it holds text, which is longer."""
    text = any(df.schema[c].dataType.typeName() == "string" for c in key)
    return fingerprint(*key) if text else [F.col(c).alias(f"h{i}") for i, c in enumerate(key, 1)]


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """One row: how many non-NULL key values are held by more than one row."""
    rows = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    return (rows.groupBy(*_short(df, key)).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .agg(F.count(F.lit(1)).alias("violations")))


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: NULL rows and all rows of ``df`` (one pass over the table)."""
    counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"n_{i}")
                      for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_rows"),
                              F.col("total_rows")) for i, c in enumerate(columns)])
    return counts.select(F.inline(rows))


def orphans(child: DataFrame, parent: DataFrame, column: str,
            parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` names no parent row."""
    keys = (parent.select(F.col(parent_column or column).alias(column))
            .where(F.col(column).isNotNull()).distinct())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def _orphan_rows(child: DataFrame, parent: DataFrame, column: str, parent_column: str) -> DataFrame:
    """One row: how many child rows name no parent row."""
    values = child.where(F.col(column).isNotNull()).select(*_short(child, [column]))
    known = parent.where(F.col(parent_column).isNotNull()).select(*_short(parent, [parent_column]))
    return values.join(known, values.columns, "left_anti").agg(F.count(F.lit(1)).alias("violations"))


def orphan_counts(child: DataFrame, parent: DataFrame, column: str,
                  parent_column: str | None = None) -> DataFrame:
    """One row: orphan child rows and distinct orphan key values."""
    return orphans(child, parent, column, parent_column).agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.countDistinct(column).alias("orphan_keys"))


def duplicate_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Repeated staging keys in every raw table, by export table name."""
    return _union([duplicate_keys(raw[t], key).select(
        F.lit(EXPORT_FILE_NAMES[t]).alias("table_name"), "key_value", "row_count",
        "distinct_rows") for t, key in PRIMARY_KEYS.items()])


def null_violation_report(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL counts in every raw column that staging declares key or NOT NULL."""
    return _union([null_counts(raw[t], cols).select(
        F.lit(EXPORT_FILE_NAMES[t]).alias("table_name"), "column_name", "null_rows",
        "total_rows") for t, cols in NOT_NULL.items()])


def orphan_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows and keys for the six staging foreign keys, over raw tables."""
    return _union([orphan_counts(raw[child], raw[parent], col, pcol).select(
        F.lit(EXPORT_FILE_NAMES[child]).alias("child_table"), F.lit(col).alias("column_name"),
        F.lit(EXPORT_FILE_NAMES[parent]).alias("parent_table"), "orphan_rows", "orphan_keys")
        for child, col, parent, pcol in FOREIGN_KEYS])


def staging_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of staging's keys, NOT NULL columns and foreign keys.

    One row per check: ``check_kind`` ('duplicate', 'null', 'orphan'),
    ``table_name``, ``column_name`` and ``violations``.
    """
    checks = []
    for t, key in PRIMARY_KEYS.items():
        checks.append(repeated_keys(tables[t], key)
                      .select(F.lit("duplicate").alias("check_kind"), F.lit(t).alias("table_name"),
                              F.lit(",".join(key)).alias("column_name"), "violations"))
    for t, cols in NOT_NULL.items():
        checks.append(null_counts(tables[t], cols).select(
            F.lit("null").alias("check_kind"), F.lit(t).alias("table_name"), "column_name",
            F.col("null_rows").alias("violations")))
    for child, col, parent, pcol in FOREIGN_KEYS:
        checks.append(_orphan_rows(tables[child], tables[parent], col, pcol)
                      .select(F.lit("orphan").alias("check_kind"), F.lit(child).alias("table_name"),
                              F.lit(col).alias("column_name"), "violations"))
    return _union(checks)


# Foreign keys of the fact: (fact column, dimension, dimension column).
FACT_FOREIGN_KEYS = [
    ("order_date_id", "dim_date", "date_id"),
    ("customer_sk", "dim_customer", "customer_sk"),
    ("seller_sk", "dim_seller", "seller_sk"),
    ("product_sk", "dim_product", "product_sk"),
    ("order_status_sk", "dim_order_status", "order_status_sk"),
    ("payment_type_sk", "dim_payment_type", "payment_type_sk"),
]

# Columns that must hold unique values, per star table (composite keys as lists).
STAR_UNIQUE = [
    ("dim_date", ["date_id"]), ("dim_date", ["full_date"]),
    ("dim_customer", ["customer_sk"]), ("dim_customer", ["customer_id"]),
    ("dim_seller", ["seller_sk"]), ("dim_seller", ["seller_id"]),
    ("dim_product", ["product_sk"]), ("dim_product", ["product_id"]),
    ("dim_order_status", ["order_status_sk"]), ("dim_order_status", ["order_status"]),
    ("dim_payment_type", ["payment_type_sk"]), ("dim_payment_type", ["payment_type"]),
    ("fact_sales", ["order_id", "order_item_id"]),
]

FACT_NOT_NULL = ["order_id", "order_item_id", "order_date_id", "customer_sk", "seller_sk",
                 "product_sk"]


def star_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of the star schema's unique keys, NOT NULL columns and foreign keys."""
    checks = []
    for t, key in STAR_UNIQUE:
        checks.append(repeated_keys(tables[t], key)
                      .select(F.lit("duplicate").alias("check_kind"), F.lit(t).alias("table_name"),
                              F.lit(",".join(key)).alias("column_name"), "violations"))
    checks.append(null_counts(tables["fact_sales"], FACT_NOT_NULL).select(
        F.lit("null").alias("check_kind"), F.lit("fact_sales").alias("table_name"),
        "column_name", F.col("null_rows").alias("violations")))
    for col, dim, dim_col in FACT_FOREIGN_KEYS:
        checks.append(_orphan_rows(tables["fact_sales"], tables[dim], col, dim_col)
                      .select(F.lit("orphan").alias("check_kind"),
                              F.lit("fact_sales").alias("table_name"),
                              F.lit(col).alias("column_name"), "violations"))
    return _union(checks)
