"""Session settings the library relies on, and where its scratch data lives."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here assumes: zone-less timestamps are never shifted by a
# session zone, adaptive execution re-plans joins and splits skewed partitions,
# and streaming state (one entry per distinct key) lives in RocksDB on local
# disk rather than in the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

#: Codec of stored tables.  Their ids are random hex digits, which Spark's usual codec leaves at full length.
TABLE_CODEC = "zstd"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marketlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage.  Only a local
    session without the setting gets a fresh private folder, which is then
    registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="marketlake-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/marketlake/{purpose}/{uuid.uuid4().hex}"


def new_warehouse_root(spark: SparkSession) -> str:
    """A new warehouse folder under the checkpoint root."""
    return scratch_dir(spark, "warehouse")


__all__ = ["build_session", "checkpoint_root", "scratch_dir", "new_warehouse_root",
           "RECOMMENDED_CONF", "TABLE_CODEC"]

