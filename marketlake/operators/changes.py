"""What differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.measures import gmv_line
from marketlake.operators.exceptions import marked


def changed_rows(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Rows that only one version has, or that differ in any column; NULL equals NULL.

    ``key`` is unique and non-NULL in both versions, which have the same columns.  Returns the key,
    ``change`` ('added', 'removed' or 'changed'), ``changed_columns`` (names of the differing columns
    in table order, comma-separated; NULL unless 'changed'), and the whole rows as structs ``before``
    and ``after``.
    """
    old, new = (df.select(*key, F.struct(*before.columns).alias(side))
                for df, side in ((before, "before"), (after, "after")))
    differing = F.concat_ws(",", *[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), c) for c in before.columns if c not in key])
    change = (F.when(F.col(f"before.{key[0]}").isNull(), "added")
              .when(F.col(f"after.{key[0]}").isNull(), "removed")
              .when(differing != "", "changed"))
    found = old.join(new, key, "full_outer").withColumn("change", change).where("change is not null")
    return found.select(*key, "change", F.when(F.col("change") == "changed", differing).alias("changed_columns"),
                        "before", "after")


def rows_of_changed_keys(before: DataFrame, after: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both versions without most rows that are the same in both; a key stays in both or in neither.

    Only hashes of the rows are shuffled.  ``key`` is unique in both versions, which have the same columns.
    """
    missing = [F.col(c).isNull() for c in before.columns]  # a hash passes over NULLs
    hashed = before.union(after.select(*before.columns)).select(
        F.xxhash64(*key).alias("key"), F.xxhash64(F.lit(1), *before.columns, *missing).alias("row"))
    changed = hashed.groupBy("key", "row").agg(F.count("*").alias("n")).where("n % 2 = 1")
    old, new = (marked(df, F.xxhash64(*key), changed, "__changed").where("__changed").select(*before.columns)
                for df in (before, after))
    return old, new


def sales_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changed rows of two sales facts with natural keys, and the GMV of each side."""
    def gmv(side: str):
        value = gmv_line(f"{side}.item_price", f"{side}.freight_value").cast(T.DecimalType(18, 2))
        return F.when(F.col(f"{side}.order_id").isNotNull(), value).alias(f"gmv_{side}")

    found = changed_rows(before, after, ["order_id", "order_item_id"])
    return found.select("order_id", "order_item_id", "change", "changed_columns", gmv("before"), gmv("after"))
