"""Stream CSV files dropped in a folder into a raw table, archiving each file once loaded.

This is the file-system form of the drop zone: files arrive in a folder
(one folder per target table) and Spark's CSV reader parses them with the
declared schema.  A record that does not fit the schema keeps its text in
``_corrupt_record``; each micro-batch is persisted before it is split into
good rows and quarantined records, because a pruned re-read could otherwise
skip the corrupt-record check.  Loaded files are moved to the archive folder
by the file source itself (``cleanSource=archive``), and the checkpoint
guarantees each file is read in one batch only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import RAW_SCHEMAS
from marketlake.streaming.changelog import read_changelog, write_batch

CORRUPT = "_corrupt_record"


def csv_stream(spark: SparkSession, dropzone: str, table: str, archive: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Parsed CSV rows of a drop-zone folder, with the source file and corrupt-record text."""
    schema = T.StructType(RAW_SCHEMAS[table].fields + [T.StructField(CORRUPT, T.StringType())])
    reader = (spark.readStream.schema(schema)
              .option("header", True)
              .option("enforceSchema", False)  # columns in another order are an error
              .option("multiLine", table == "order_reviews")
              .option("escape", '"')
              .option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT)
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
              .option("cleanSource", "archive")
              .option("sourceArchiveDir", archive))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(dropzone).withColumn("file_name", F.col("_metadata.file_path"))


def split_malformed(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, malformed records) of one parsed batch; persist the batch first."""
    good = batch.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = batch.where(F.col(CORRUPT).isNotNull()).select(
        "file_name", F.col(CORRUPT).alias("raw_record"))
    return good, bad


def start_csv_dropzone(spark: SparkSession, dropzone: str, table: str, out: str,
                       archive: str, checkpoint: str, files_per_batch: int | None = None,
                       available_now: bool = True):
    """Load dropped CSV files of ``table`` into ``out/rows`` and ``out/quarantine``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = split_malformed(parsed)
            write_batch(good, f"{out}/rows", batch_id)
            write_batch(bad, f"{out}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    writer = (csv_stream(spark, dropzone, table, archive, files_per_batch).writeStream
              .foreachBatch(load).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def loaded_rows(spark: SparkSession, out: str, table: str) -> DataFrame | None:
    """Every good row loaded so far, with its source file."""
    rows = read_changelog(spark, f"{out}/rows")
    return None if rows is None else rows.select(*RAW_SCHEMAS[table].fieldNames(), "file_name")


def quarantined_records(spark: SparkSession, out: str) -> DataFrame | None:
    """Every malformed record set aside so far, with its source file."""
    bad = read_changelog(spark, f"{out}/quarantine")
    return None if bad is None else bad.select("file_name", "raw_record")
