"""Read raw marketplace exports into typed raw tables.

Exports are read with their declared schema, never inferred.  Parquet exports
are conformed to it column by column (a missing optional column becomes a typed
NULL), CSV exports are parsed with it.  Repeats and orphans are kept: cleaning
is the staging layer's job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import EXPORT_FILE_NAMES, RAW_SCHEMAS
from marketlake.sources.landed import typed_value

# Tables a refresh needs; geolocation is declared but read by no report.
REQUIRED_TABLES = ["customers", "sellers", "products", "category_translation", "orders",
                   "order_items", "order_payments", "order_reviews"]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the declared raw schema of ``table``."""
    schema = RAW_SCHEMAS[table]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table from ``<folder>/<export name>.parquet``."""
    path = f"{folder.rstrip('/')}/{EXPORT_FILE_NAMES[table]}.parquet"
    return conform(spark.read.parquet(path), table)


def read_exports(spark: SparkSession, folder: str,
                 tables: list[str] | None = None) -> dict[str, DataFrame]:
    """The raw tables a refresh reads, keyed by raw table name."""
    return {t: read_export(spark, folder, t) for t in (tables or REQUIRED_TABLES)}


def read_csv_records(spark: SparkSession, path: str, table: str, multiline: bool | None = None,
                     line_sep: str | None = None, corrupt: str | None = None) -> DataFrame:
    """The records of one CSV export as text, under the column names of ``table``.

    The header is required, a byte-order mark is skipped, quoted fields may
    hold commas, doubled quotes and (for reviews) line breaks.  Only the
    reviews export needs ``multiLine``, which makes a file unsplittable, so it
    is enabled for that table alone unless asked otherwise.

    ``line_sep`` states the files' record terminator.  Left unset, the
    terminator is detected, and in files ending records with CR LF a CR LF
    inside a quoted field is read back as LF; pass ``"\r\n"`` for such
    files to keep quoted text exactly.

    A record with too many or too few fields is an error, unless ``corrupt``
    names a further column for its text.
    """
    if multiline is None:
        multiline = table == "order_reviews"
    names = [*RAW_SCHEMAS[table].fieldNames(), *([corrupt] if corrupt else [])]
    reader = spark.read.schema(T.StructType([T.StructField(name, T.StringType()) for name in names]))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if corrupt:
        reader = reader.option("columnNameOfCorruptRecord", corrupt)
    return (reader.option("header", True)
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("mode", "PERMISSIVE" if corrupt else "FAILFAST")
            .option("enforceSchema", False)
            .csv(path))


def read_csv_export(spark: SparkSession, path: str, table: str,
                    multiline: bool | None = None, line_sep: str | None = None) -> DataFrame:
    """One CSV export with the declared types of ``table``; see :func:`read_csv_records`.

    Values are typed here and not by the CSV reader, which takes ``1,50`` for 150.  One that doesn't
    fit its column is an error.
    """
    rows = read_csv_records(spark, path, table, multiline, line_sep)
    columns = []
    for field in RAW_SCHEMAS[table].fields:
        typed, fits = typed_value(F.col(field.name), field.dataType)
        wrong = F.raise_error(F.concat(F.lit(f"{table}.{field.name} can't be "), F.col(field.name)))
        columns.append(F.when(fits, typed).otherwise(wrong).cast(field.dataType).alias(field.name))
    return rows.select(*columns)


def read_csv_exports(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Every CSV export in ``paths`` (raw table name to file or folder)."""
    return {table: read_csv_export(spark, path, table) for table, path in paths.items()}
