"""Joins to one-row totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row global aggregate (a total, a bound) to every row of ``df``.

    ``one_row`` must be an aggregate without grouping, which has exactly one
    row; it is broadcast, so each row of ``df`` meets it once and no pairs
    of ``df`` rows are ever formed.
    """
    return df.crossJoin(F.broadcast(one_row))
