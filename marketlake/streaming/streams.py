"""Stateful streaming jobs over the raw exports.

All four read an export as a stream, keep their running state in Spark's
state store (checkpointed, so a stopped query resumes where it committed),
and write through replay-safe sinks.  None of them can bound its state with
a watermark: rows may arrive arbitrarily late and must still count, so the
state holds one entry per distinct key seen.  On a cluster, use the RocksDB
state store provider so that state lives on local disk rather than in the
executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.measures import hour_label, ratio
from marketlake.schemas import RAW_SCHEMAS
from marketlake.streaming.changelog import current, write_batch
from marketlake.streaming.sources import stream_parquet


def _run(writer, available_now: bool):
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- exact-repeat removal ----------------------------------------------------------

def start_dedup_items(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True):
    """Append each distinct order-item row once to a Parquet table, across all batches.

    ``dropDuplicates`` over every column keeps one state entry per distinct
    row; the file sink's own log makes appends exactly-once.
    """
    stream = stream_parquet(spark, source, RAW_SCHEMAS["order_items"], files_per_batch)
    writer = (stream.dropDuplicates().writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def deduplicated_items(spark: SparkSession, sink: str) -> DataFrame:
    """The clean items table written by :func:`start_dedup_items`."""
    return spark.read.schema(RAW_SCHEMAS["order_items"]).parquet(sink)


# --- hourly order intake -----------------------------------------------------------

class QueryGroup:
    """Streaming queries started together over one source, waited on and stopped together."""

    def __init__(self, queries: list):
        self.queries = queries

    def awaitTermination(self) -> None:
        for query in self.queries:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_hourly_intake(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True):
    """Maintain rows and distinct orders per purchase hour as order rows arrive.

    Two stateful queries read the same export: one removes repeated
    (hour, order id) pairs and counts the rest per hour, the other counts all
    rows per hour.  Each batch writes only the hours it changed, so a batch
    costs in proportion to its own size, not to the history.
    """
    def hours():
        orders = stream_parquet(spark, source, RAW_SCHEMAS["orders"], files_per_batch)
        return (orders.where(F.col("order_id").isNotNull()
                             & F.col("order_purchase_timestamp").isNotNull())
                .select(hour_label("order_purchase_timestamp").alias("label"), "order_id"))

    distinct_orders = (hours().dropDuplicates(["label", "order_id"]).groupBy("label")
                       .agg(F.count(F.lit(1)).alias("orders")))
    all_rows = hours().groupBy("label").agg(F.count(F.lit(1)).alias("raw_rows"))
    started = []
    for name, frame in (("orders", distinct_orders), ("rows", all_rows)):
        writer = (frame.writeStream.outputMode("update")
                  .foreachBatch(lambda batch, batch_id, name=name:
                                write_batch(batch, f"{out}/{name}", batch_id))
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        started.append(_run(writer, available_now))
    return QueryGroup(started)


def hourly_intake(spark: SparkSession, out: str) -> DataFrame:
    """Current rows and distinct orders per purchase hour."""
    orders = current(spark, f"{out}/orders", ["label"])
    rows = current(spark, f"{out}/rows", ["label"])
    if orders is None or rows is None:
        return spark.createDataFrame([], "label string, orders bigint, raw_rows bigint")
    return orders.join(rows, "label").select(
        "label", F.col("orders").cast("long"), F.col("raw_rows").cast("long"))


# --- daily review scores ---------------------------------------------------------------

def start_review_daily_scores(spark: SparkSession, source: str, out: str, checkpoint: str,
                              files_per_batch: int | None = None, available_now: bool = True):
    """Maintain distinct reviews, scored reviews and score sums per creation day.

    Whole rows repeated exactly count once, in whichever batch they arrive:
    the deduplication keeps every distinct row in state ahead of the
    aggregation, whose updated days are written to a changelog per batch.
    """
    reviews = stream_parquet(spark, source, RAW_SCHEMAS["order_reviews"], files_per_batch)
    daily = (reviews.dropDuplicates()
             .groupBy(F.to_date("review_creation_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("reviews"), F.count("review_score").alias("scored"),
                  F.sum("review_score").alias("score_sum")))
    writer = (daily.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, out, batch_id))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def review_daily_scores(spark: SparkSession, out: str) -> DataFrame:
    """Current distinct reviews, scored reviews and average score per creation day."""
    state = current(spark, out, ["day"])
    if state is None:
        return spark.createDataFrame(
            [], "day date, reviews bigint, scored bigint, avg_score decimal(10,2)")
    return state.select(
        "day", "reviews", "scored",
        ratio(F.col("score_sum"), F.col("scored"), 2, precision=10).alias("avg_score"))


# --- current orders ---------------------------------------------------------------------

ORDER_VALUE_COLUMNS = ["customer_id", "order_status", "order_purchase_timestamp",
                       "order_approved_at", "order_delivered_carrier_date",
                       "order_delivered_customer_date", "order_estimated_delivery_date"]


def _preference(cols: list[str]):
    """A struct whose minimum is the preferred row: each column ascending, NULLs last."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.struct(*parts)


def start_orders_upsert(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True):
    """Merge arriving order rows into a current-orders table keyed by order id.

    The state holds the preferred row per order id (the minimum of a
    NULLs-last ordering, so the result is independent of arrival order).
    Each batch writes the orders whose current row changed to a changelog;
    reading resolves the changelog to the newest row per order id.
    """
    orders = stream_parquet(spark, source, RAW_SCHEMAS["orders"], files_per_batch)
    current = (orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
               .agg(F.min(_preference(ORDER_VALUE_COLUMNS)).alias("__best"))
               .select("order_id", *[F.col(f"__best.{c}").alias(c) for c in ORDER_VALUE_COLUMNS]))
    writer = (current.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, out, batch_id))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def current_orders(spark: SparkSession, out: str) -> DataFrame:
    """The current-orders table: one row per order id."""
    state = current(spark, out, ["order_id"])
    if state is None:
        return spark.createDataFrame([], RAW_SCHEMAS["orders"])
    return state.select(*RAW_SCHEMAS["orders"].fieldNames())


def compact_current_orders(spark: SparkSession, out: str) -> int | None:
    """Resolve the current-orders changelog into a snapshot; later reads start from it."""
    from marketlake.streaming.changelog import compact
    return compact(spark, out, ["order_id"])
