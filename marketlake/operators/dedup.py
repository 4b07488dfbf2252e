"""Keep one row per key under a fixed, total order of the remaining columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the first by ``order`` (default: the other columns).

    Every order column is ascending with NULLs last; strings compare by code
    point.  ``row_number() == 1`` is planned as a window group limit on both
    sides of the shuffle, so a key held by many rows is cut to one row per
    input partition before it is shuffled.
    """
    order = order if order is not None else [c for c in df.columns if c not in key]
    spec = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    rn = "__keep_first_rn"
    return df.withColumn(rn, F.row_number().over(spec)).filter(F.col(rn) == 1).drop(rn)
