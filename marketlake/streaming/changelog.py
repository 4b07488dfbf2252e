"""Idempotent micro-batch sinks: each batch writes its own partition of a changelog.

A ``foreachBatch`` sink writes a batch's rows to ``<path>/batch_id=<id>``,
overwriting that partition only.  A batch replayed after a restart has the
same id and therefore rewrites the same partition with the same rows, so
the sink is exactly-once without a transactional table format.  Readers
resolve a changelog to its current state with one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own changelog partition (replay-safe)."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_changelog(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _newest_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, int] | None:
    snapshots = read_changelog(spark, f"{path}/_compacted")
    if snapshots is None:
        return None
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return None
    return snapshots.where(F.col("upto") == upto).drop("upto"), int(upto)


def current(spark: SparkSession, path: str, key: list[str]) -> DataFrame | None:
    """The newest row per key: the newest compacted snapshot plus later batches only.

    Batches up to the snapshot are skipped by partition pruning on
    ``batch_id``, so a read costs the snapshot plus the batches since.
    """
    changes = read_changelog(spark, path)
    if changes is None:
        return None
    snapshot = _newest_snapshot(spark, path)
    if snapshot is None:
        return latest(changes, key)
    rows, upto = snapshot
    newer = changes.where(F.col("batch_id") > upto)
    return latest(rows.unionByName(newer.select(*rows.columns)), key)


def compact(spark: SparkSession, path: str, key: list[str]) -> int | None:
    """Write the current state as a snapshot up to the newest batch; returns that batch id.

    Snapshots are written to a new ``upto=<batch id>`` folder and never
    replace anything, so a reader that resolved an older snapshot keeps
    reading it safely.
    """
    changes = read_changelog(spark, path)
    if changes is None:
        return None
    upto = changes.agg(F.max("batch_id")).first()[0]
    state = current(spark, path, key)
    (state.withColumn("batch_id", F.lit(upto))
     .write.mode("overwrite").parquet(f"{path}/_compacted/upto={upto}"))
    return int(upto)


def latest(changes: DataFrame, key: list[str]) -> DataFrame:
    """The newest version of every key: the row from the highest batch id."""
    values = [c for c in changes.columns if c not in key and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
    return changes.groupBy(*key).agg(newest).select(*key, *[F.col(f"__v.{c}").alias(c)
                                                           for c in values])
