"""CSV files that keep every value: NULL and empty text apart, and a record on each line.

Text is written with ``\\s``, ``\\n`` and ``\\r`` for backslashes and line breaks, empty text as ``\\e`` and NULL
as ``\\N``, which no other text can then contain.  So files can be split at any line, whatever the text holds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: In this order when writing; backwards when reading, so that backslashes come back last.
_ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]
_EMPTY = "\\e"
_OPTIONS = {"header": True, "nullValue": "\\N", "escape": '"', "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def _escaped(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return F.when(text == "", _EMPTY).otherwise(text)


def _unescaped(text: Column) -> Column:
    for plain, written in [("", _EMPTY), *reversed(_ESCAPES)]:
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files with headers."""
    _texts(df, _escaped).write.options(**_OPTIONS).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read such files with declared types; a value that doesn't fit its type is an error."""
    rows = spark.read.options(**_OPTIONS, mode="FAILFAST", enforceSchema=False, maxCharsPerColumn=-1).schema(schema).csv(path)
    return _texts(rows, _unescaped)


def comparison(table: DataFrame, copy: DataFrame) -> DataFrame:
    """One row that compares a table with its copy, repeated rows counted and NULL equal to NULL.

    Rows of both are counted in one grouping, so neither is sorted or held whole.
    """
    columns = copy.columns
    both = table.select(*columns, F.lit(1).alias("theirs"), F.lit(0).alias("ours")).union(
        copy.select(*columns, F.lit(0), F.lit(1)))
    groups = both.groupBy(*columns).agg(F.sum("theirs").alias("theirs"), F.sum("ours").alias("ours"))
    nulls = sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0))
    texts = [f.name for f in copy.schema.fields if isinstance(f.dataType, T.StringType)]
    chars = sum((F.coalesce(F.length(c), F.lit(0)).cast("long") for c in texts), F.lit(0))
    totals = {"row_count": F.col("ours"), "distinct_rows": (F.col("ours") > 0).cast("long"),
              "null_values": nulls * F.col("ours"), "text_chars": chars * F.col("ours"),
              "lost_rows": F.greatest(F.col("theirs") - F.col("ours"), F.lit(0)),
              "extra_rows": F.greatest(F.col("ours") - F.col("theirs"), F.lit(0))}
    return groups.agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("long").alias(k) for k, v in totals.items()])


def round_trip_report(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table under ``folder``, read it back and compare; one row per table."""
    found = []
    for name, table in tables.items():
        write_exact_csv(table, f"{folder}/{name}")
        copy = read_exact_csv(table.sparkSession, f"{folder}/{name}", table.schema)
        found.append(comparison(table, copy).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)
