"""Stream the drop zone listing into the raw layer, one micro-batch per ingest run.

Each micro-batch runs :func:`marketlake.plans.ingest.ingest_landed` with the
run id ``epoch-<batch id>``.  Spark's checkpoint records which source files a
batch covered; if the job stops after writing a batch but before the
checkpoint commits it, the restarted query replays the same batch id, which
overwrites the same run partitions, so nothing is loaded twice.  A file name
committed by an earlier batch is skipped when it lands again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.plans.ingest import ingest_landed, loaded_files
from marketlake.streaming.sources import stream_parquet

LANDED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])


def run_id_for_batch(batch_id: int) -> str:
    return f"epoch-{batch_id:012d}"


def start_dropzone_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream over landed-file listings (a Parquet folder or file)."""
    stream = stream_parquet(spark, source, LANDED_SCHEMA, files_per_batch)

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_landed(batch.sparkSession, batch, root, run_id_for_batch(batch_id))

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def dropzone_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded file name: target, first landing and record counts."""
    log = loaded_files(spark, root)
    if log is None:
        return spark.createDataFrame([], "file_name string, target_table string, "
                                         "landed_at timestamp_ntz, good_rows bigint, bad_rows bigint")
    return log.select("file_name", "target_table", "landed_at", "good_rows", "bad_rows")
