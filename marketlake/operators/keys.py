"""Stable surrogate keys for insert-only dimensions, assigned in parallel.

A global ``row_number`` would run in one task and ``monotonically_increasing_id``
changes with the partitioning, so new members are numbered inside hash
buckets instead: ``sk = existing max + rows in earlier buckets + position in
the bucket``.  The per-bucket counts are a table of at most ``buckets`` rows;
it is the only thing broadcast.  Keys depend only on the set of new natural
keys and the existing maximum, so a rerun on the same input gives the same
keys, and existing members are never renumbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.joins import attach_one_row

DEFAULT_BUCKETS = 4096


def packed_id(column: str) -> Column:
    """An id for joins, as bytes: half as long if it is a hash in 32 lowercase hex digits.

    Different ids stay different: packed ones have 16 bytes, all others have 17 or more.
    """
    text = F.col(column)
    return F.when(text.rlike(r"^[0-9a-f]{32}\z"), F.unhex(text)).otherwise(
        F.concat(text.cast("binary"), F.lit(bytes(17)))).alias(column)


def unpacked_id(column: str) -> Column:
    """The id that :func:`packed_id` was given."""
    packed = F.col(column)
    return F.when(F.length(packed) == 16, F.lower(F.hex(packed))).otherwise(
        F.substring(packed, F.lit(1), F.length(packed) - 17).cast("string")).alias(column)


def new_members(incoming: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``incoming`` whose natural key the dimension does not hold yet."""
    if existing is None:
        return incoming
    return incoming.join(existing.select(key), on=key, how="left_anti")


def assign_keys(new: DataFrame, key: str, sk: str, existing: DataFrame | None = None,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Give each row of ``new`` (unique, non-NULL ``key``) a fresh ``bigint`` key ``sk``."""
    bucket = "__sk_bucket"
    staged = new.withColumn(bucket, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    counts = staged.groupBy(bucket).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        bucket,
        (F.sum("__n").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    if existing is not None:
        base = existing.agg(F.coalesce(F.max(sk), F.lit(0)).cast("long").alias("__base"))
        offsets = attach_one_row(offsets, base)
    else:
        offsets = offsets.withColumn("__base", F.lit(0).cast("long"))
    position = F.row_number().over(Window.partitionBy(bucket).orderBy(F.col(key)))
    numbered = staged.withColumn("__pos", position)
    keyed = numbered.join(F.broadcast(offsets), on=bucket, how="inner")
    sk_col = (F.col("__base") + F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__pos")).cast("long")
    out_cols = [sk_col.alias(sk)] + [F.col(c) for c in new.columns]
    return keyed.select(*out_cols)
