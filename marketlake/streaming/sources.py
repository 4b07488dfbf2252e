"""Streaming reads of exports stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of part files, or one ``<name>.parquet`` file.

    The file source watches folders, so a single file is addressed by a glob
    that matches only it, with its folder as the base path.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet"):
        folder, _, name = path.rstrip("/").rpartition("/")
        stem = name[: -len(".parquet")]
        return reader.option("basePath", folder).parquet(f"{folder}/{stem}[.]parquet")
    return reader.parquet(path)
