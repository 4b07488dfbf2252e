"""Set apart the rows that may break a key or a foreign key, so that the others need no shuffle.

In most loads nearly all rows have a key of their own and known parents.  Short hashes of the keys show
which rows may not; only those rows go through the joins and windows that decide it exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap that every task gets; 4 MB whatever the data.
BITMAP_BITS = 1 << 25


def fingerprint(*columns: str) -> list[Column]:
    """Two independent 64-bit hashes, which together tell apart the keys of any table."""
    return [F.xxhash64(*columns).alias("h1"), F.xxhash64(F.lit(1), *columns).alias("h2")]


def marked(rows: DataFrame, key: Column, wanted: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column that is true where the key, a hash, is among ``wanted`` (key).

    It is also true for some other rows, the more the fuller the bitmap.
    """
    def place(of: Column) -> Column:
        return of.cast("long").bitwiseAND(F.lit(BITMAP_BITS - 1))

    def bit(of: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), place(of).bitwiseAND(F.lit(63)).cast("int"))

    word, bits = f"{name}_word", f"{name}_bits"
    bitmap = wanted.groupBy(F.shiftright(place(F.col("key")), 6).alias(word)).agg(
        F.bit_or(bit(F.col("key"))).alias(bits))
    found = rows.join(F.broadcast(bitmap), F.shiftright(place(key), 6) == F.col(word), "left")
    hit = F.coalesce(F.col(bits).bitwiseAND(bit(key)) != 0, F.lit(False))
    return found.withColumn(name, hit).drop(word, bits)


def without_keys(rows: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` is not among ``gone`` (same column); only rows that may be are shuffled."""
    found = marked(rows, F.xxhash64(column), gone.select(F.xxhash64(column).alias("key")), "__gone")
    doubtful = found.where("__gone").join(gone, column, "left_anti")
    return found.where("not __gone").select(*rows.columns).union(doubtful.select(*rows.columns))


def _without_parent(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Hashes (key) of the values of ``column`` that no row of ``parent`` has in the same column."""
    values = rows.select(*fingerprint(column)).distinct()
    known = parent.where(F.col(column).isNotNull()).select(*fingerprint(column))
    return values.join(known, ["h1", "h2"], "left_anti").select(F.col("h1").alias("key"))


def stage_exceptions(rows: DataFrame, key: list[str], parents: dict[str, DataFrame],
                     stage: Callable[..., DataFrame]) -> DataFrame:
    """The same rows as ``stage(rows, *parents.values())``, which shuffles only the rows that need it.

    ``stage`` must drop rows with a NULL in ``key`` or without a parent, then keep one row per key.
    ``parents`` maps each foreign key to the table that holds it in a column of the same name.
    """
    needed = dict.fromkeys([*key, *parents])
    whole = rows.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in needed]))
    repeated = whole.groupBy(F.hash(*key).alias("key")).agg(F.count("*").alias("n")).where("n > 1")
    found = marked(whole, F.hash(*key), repeated, "__repeated")
    for column, parent in parents.items():
        found = marked(found, F.xxhash64(column), _without_parent(whole, column, parent), f"__{column}")
    doubtful = reduce(lambda a, b: a | b, [F.col("__repeated"), *(F.col(f"__{c}") for c in parents)])
    checked = found.where(doubtful).select(*rows.columns)
    asked = [marked(parent.select(c), F.xxhash64(c), checked.select(F.xxhash64(c).alias("key")), "__asked")
             .where("__asked").select(c) for c, parent in parents.items()]
    return found.where(~doubtful).select(*rows.columns).union(stage(checked, *asked).select(*rows.columns))
