"""Streaming jobs: several micro-batches, a stop and restart, same result as one batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake.streaming import streams
from marketlake.streaming.dropzone import dropzone_summary, start_dropzone_stream
from marketlake.streaming.streams_sql import STREAM_SQL
from tests.conftest import duckdb_over, normalised


def split_source(spark, data_dir, table: str, out: str, parts: int = 4):
    """Write an export as ``parts`` files, late rows first, then return their folders."""
    df = spark.read.parquet(str(data_dir / "odd" / f"{table}.parquet"))
    chunks = df.withColumn("__part", F.abs(F.xxhash64(*df.columns)) % parts)
    folders = []
    for i in range(parts):
        folder = f"{out}/drop{i}"
        chunks.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def flat_source(folders, source, first: int = 0):
    """Part files of all folders in one source folder (the file source is not recursive)."""
    import glob
    import os
    import shutil
    os.makedirs(source, exist_ok=True)
    for i, folder in enumerate(folders, start=first):
        for j, part in enumerate(sorted(glob.glob(f"{folder}/part-*"))):
            shutil.copy(part, f"{source}/batch{i:03d}-{j}.parquet")


def staged_restart(spark, start, folders, work):
    """First half of the files, a stop, the second half, a restart from the checkpoint."""
    import glob
    import shutil
    source = f"{work}/source"
    half = len(folders) // 2
    flat_source(folders[:half], source)
    start(spark, source, f"{work}/out", f"{work}/cp", files_per_batch=1).awaitTermination()
    flat_source(folders[half:], f"{work}/later", first=half)
    for path in sorted(glob.glob(f"{work}/later/*.parquet")):
        shutil.copy(path, source)
    start(spark, source, f"{work}/out", f"{work}/cp", files_per_batch=1).awaitTermination()


def test_orders_upsert_over_batches_and_restart(spark, scratch, data_dir):
    folders = split_source(spark, data_dir, "market_orders", f"{scratch}/parts")
    staged_restart(spark, streams.start_orders_upsert, folders, scratch)
    got = normalised(streams.current_orders(spark, f"{scratch}/out").collect())
    want = normalised(duckdb_over(data_dir / "odd").sql(STREAM_SQL["upsert_orders_stream"]).fetchall())
    assert got == want
    assert streams.compact_current_orders(spark, f"{scratch}/out") is not None
    assert normalised(streams.current_orders(spark, f"{scratch}/out").collect()) == want


def test_hourly_intake_over_batches_and_restart(spark, scratch, data_dir):
    folders = split_source(spark, data_dir, "market_orders", f"{scratch}/parts")
    staged_restart(spark, streams.start_hourly_intake, folders, scratch)
    got = normalised(streams.hourly_intake(spark, f"{scratch}/out").collect())
    want = normalised(duckdb_over(data_dir / "odd").sql(
        STREAM_SQL["stream_hourly_order_intake"]).fetchall())
    assert got == want


def test_review_scores_over_batches_and_restart(spark, scratch, data_dir):
    folders = split_source(spark, data_dir, "order_reviews", f"{scratch}/parts")
    staged_restart(spark, streams.start_review_daily_scores, folders, scratch)
    got = normalised(streams.review_daily_scores(spark, f"{scratch}/out").collect())
    want = normalised(duckdb_over(data_dir / "odd").sql(
        STREAM_SQL["stream_review_daily_scores"]).fetchall())
    assert got == want


def test_item_dedup_over_batches_and_restart(spark, scratch, data_dir):
    folders = split_source(spark, data_dir, "order_items", f"{scratch}/parts")
    staged_restart(spark, streams.start_dedup_items, folders, scratch)
    got = normalised(streams.deduplicated_items(spark, f"{scratch}/out").collect())
    want = normalised(duckdb_over(data_dir / "odd").sql(
        STREAM_SQL["stream_dedup_order_items"]).fetchall())
    assert got == want


def test_dropzone_stream_equals_one_batch(spark, scratch, data_dir):
    from marketlake.plans import ingest
    landed = spark.read.parquet(str(data_dir / "sf0.01" / "landed_files.parquet"))
    folders = []
    for i, row in enumerate(landed.orderBy("landed_at").collect()):
        folder = f"{scratch}/parts/f{i}"
        spark.createDataFrame([row], landed.schema).coalesce(1).write.parquet(folder)
        folders.append(folder)
    staged_restart(spark, lambda s, src, out, cp, files_per_batch: start_dropzone_stream(
        s, src, out, cp, files_per_batch), folders, scratch)
    streamed = normalised(dropzone_summary(spark, f"{scratch}/out").collect())
    batch_root = f"{scratch}/batch"
    ingest.ingest_landed(spark, landed, batch_root)
    once = normalised(dropzone_summary(spark, batch_root).collect())
    assert streamed == once
    assert len({r[0] for r in streamed}) == len(streamed)


def test_changelog_compaction_mid_stream(spark, scratch):
    from marketlake.streaming.changelog import compact, current, write_batch
    path = f"{scratch}/log"
    schema = "k string, v int"
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), path, 0)
    write_batch(spark.createDataFrame([("a", 2)], schema), path, 1)
    assert compact(spark, path, ["k"]) == 1
    write_batch(spark.createDataFrame([("b", 3), ("c", 1)], schema), path, 2)
    write_batch(spark.createDataFrame([("b", 3), ("c", 1)], schema), path, 2)  # a replayed batch
    got = sorted(tuple(r) for r in current(spark, path, ["k"]).collect())
    assert got == [("a", 2), ("b", 3), ("c", 1)]
