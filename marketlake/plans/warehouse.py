"""The persisted warehouse: raw, staging and mart layers under one root folder.

Layout (every table is a Parquet folder)::

    <root>/raw/<table>/run_id=<run>/         raw rows as landed, one folder per load
    <root>/staging/runs/<run>/<table>/       one folder per staging run
    <root>/mart/dim_<name>/                  insert-only dimensions (append-only)
    <root>/mart/runs/<run>/fact_sales/       one fact version per refresh
    <root>/<layer>/_manifest/                published runs: run, table, path, rows

Parquet has neither transactions nor ``MERGE``, so a layer changes by
*write, audit, publish*: tables of a run are written to a fresh folder, the
audit reads them back, and only a clean run gets manifest rows.  A manifest
entry is one small file written by one task, so it appears whole or not at
all, and readers resolve the newest published run once and then read only
its paths.  A failed audit or a crash leaves the previous run current; a
rerun writes a new run folder and publishes the same content.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from marketlake.operators import dimensions as dims_ops
from marketlake.operators.exceptions import without_keys
from marketlake.operators.fact import Dimensions, fact_sales
from marketlake.operators.keys import packed_id, unpacked_id
from marketlake.operators.quality import staging_audit, star_audit
from marketlake.operators.staging import Staging
from marketlake.plans.concurrent import run_together
from marketlake.plans.kpi_views import KPI_VIEW_SQL
from marketlake.plans.reports import register_views
from marketlake.plans.star import Star, stage_and_store
from marketlake.schemas import RAW_FILE_COLUMNS, RAW_SCHEMAS, STAGING_TABLES, STAR_SCHEMAS
from marketlake.session import TABLE_CODEC

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

DIMENSIONS = ["dim_date", "dim_customer", "dim_seller", "dim_product", "dim_order_status",
              "dim_payment_type"]


#: The run of the tables as first created, without rows.
FIRST_RUN = "0"


class AuditFailed(RuntimeError):
    """A run broke a key, NOT NULL or foreign-key rule and was not published."""

    def __init__(self, violations: list[tuple]):
        super().__init__(f"audit found violations: {violations}")
        self.violations = violations


def new_run_id() -> str:
    """A run id that sorts by creation time and is unique across writers."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None):
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def ensure_layout(spark: SparkSession, root: str) -> None:
    """Create all tables of the three layers, empty, if absent; safe to repeat.

    The empty staging tables and fact belong to a run of their own, which is never published.
    """
    targets = {f"raw/{t}/run_id={FIRST_RUN}": schema for t, schema in RAW_SCHEMAS.items()}
    targets.update({f"mart/{d}": STAR_SCHEMAS[d] for d in DIMENSIONS})
    targets.update({f"staging/runs/{FIRST_RUN}/{t}": RAW_SCHEMAS[t] for t in STAGING_TABLES})
    targets[f"mart/runs/{FIRST_RUN}/fact_sales"] = STAR_SCHEMAS["fact_sales"]

    def create(path: str, schema: T.StructType):
        return lambda: spark.createDataFrame([], schema).write.mode("ignore").parquet(
            f"{root}/{path}", compression=TABLE_CODEC)

    run_together({path: create(path, schema) for path, schema in targets.items()})


# --- manifests ----------------------------------------------------------------

def manifest(spark: SparkSession, root: str, layer: str) -> DataFrame | None:
    """All published entries of a layer, or None before the first publish."""
    return _read_or_none(spark, f"{root}/{layer}/_manifest", MANIFEST_SCHEMA)


def current_run(spark: SparkSession, root: str, layer: str) -> str | None:
    """The newest published run of a layer (one scalar brought to the driver)."""
    entries = manifest(spark, root, layer)
    if entries is None:
        return None
    row = entries.agg(F.max_by("run_id", F.struct("published_at", "run_id")).alias("r")).first()
    return row["r"] if row else None


def current_tables(spark: SparkSession, root: str, layer: str,
                   run_id: str | None = None) -> dict[str, DataFrame]:
    """The tables of one published run (default: the current one), by table name."""
    run_id = run_id or current_run(spark, root, layer)
    if run_id is None:
        raise LookupError(f"nothing published in {root}/{layer}")
    entries = manifest(spark, root, layer).where(F.col("run_id") == run_id) \
        .select("table_name", "path").collect()
    return {r["table_name"]: spark.read.parquet(r["path"]) for r in entries}


def _publish(spark: SparkSession, root: str, layer: str, run_id: str,
             paths: dict[str, str], counts: dict[str, int]) -> None:
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, now, t, paths[t], int(counts[t])) for t in paths]
    (spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root}/{layer}/_manifest"))


def _written(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    paths = {}
    for name, df in tables.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path, compression=TABLE_CODEC)
        paths[name] = path
    return paths


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one job (one small row per table to the driver)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n")
             for t, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["t"]: int(r["n"]) for r in union.collect()}


def _violations(audit: DataFrame) -> list[tuple]:
    """Failed checks only; the audit has one row per check, a bounded handful."""
    return [tuple(r) for r in audit.where(F.col("violations") > 0).collect()]


# --- staging ----------------------------------------------------------------

def publish_staging(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                    run_id: str | None = None,
                    order_buckets: int | None = None) -> tuple[str, DataFrame]:
    """Write, audit and publish the eight staging tables as one run.

    Returns the run id and one row per table with the published row count.
    Raises :class:`AuditFailed` (publishing nothing) if any check fails.
    """
    run_id, _, counts = _stage_publish(spark, raw, root, run_id, order_buckets)
    return run_id, counts


def _stage_publish(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                   run_id: str | None, order_buckets: int | None):
    run_id = run_id or new_run_id()
    staging, paths = stage_and_store(spark, raw, f"{root}/staging/runs/{run_id}",
                                     order_buckets)
    _, counts = _audit_and_publish(spark, root, run_id, paths)
    return run_id, staging, counts


def publish_staging_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                           run_id: str | None = None,
                           reuse: dict[str, str] | None = None) -> tuple[str, DataFrame]:
    """Write ``tables`` as a staging run, audit all eight tables, publish on success.

    ``reuse`` maps tables left unchanged to the paths of an earlier run, so a
    run that changes a few tables still publishes a complete set of eight.
    """
    run_id = run_id or new_run_id()
    paths = _written(spark, tables, f"{root}/staging/runs/{run_id}")
    paths.update(reuse or {})
    return _audit_and_publish(spark, root, run_id, paths)


def _audit_and_publish(spark: SparkSession, root: str, run_id: str,
                       paths: dict[str, str]) -> tuple[str, DataFrame]:
    stored = {t: spark.read.parquet(p) for t, p in paths.items()}
    missing = [t for t in STAGING_TABLES if t not in stored]
    if missing:
        raise ValueError(f"staging run lacks tables: {missing}")
    bad = _violations(staging_audit(stored))
    if bad:
        raise AuditFailed(bad)
    counts = row_counts({t: stored[t] for t in STAGING_TABLES})
    _publish(spark, root, "staging", run_id, {t: paths[t] for t in STAGING_TABLES}, counts)
    result = spark.createDataFrame([(t, counts[t]) for t in STAGING_TABLES],
                                   "table_name string, row_count bigint")
    return run_id, result


def read_staging(spark: SparkSession, root: str, run_id: str | None = None) -> Staging:
    """The staging tables of the current (or given) published run."""
    return Staging(**current_tables(spark, root, "staging", run_id))


def delete_orders(spark: SparkSession, root: str, order_ids: DataFrame) -> DataFrame:
    """Remove orders and their items, payments and reviews from staging, as one new run.

    ``order_ids`` has an ``order_id`` column.  The four changed tables are
    written under a new run; the four untouched ones are published by
    reference.  Returns rows before, removed and after for the four tables.
    """
    base_run = current_run(spark, root, "staging")
    before = current_tables(spark, root, "staging", base_run)
    doomed = order_ids.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    changed = {t: without_keys(before[t], "order_id", doomed)
               for t in ("orders", "order_items", "order_payments", "order_reviews")}
    entries = manifest(spark, root, "staging").where(F.col("run_id") == base_run) \
        .select("table_name", "path", "row_count").collect()
    old_paths = {r["table_name"]: r["path"] for r in entries}
    old_counts = {r["table_name"]: r["row_count"] for r in entries}
    reuse = {t: p for t, p in old_paths.items() if t not in changed}
    _, counts = publish_staging_tables(spark, changed, root, reuse=reuse)
    after = {r["table_name"]: r["row_count"] for r in counts.collect()}
    rows = [(t, int(old_counts[t]), int(old_counts[t] - after[t]), int(after[t]))
            for t in ("orders", "order_items", "order_payments", "order_reviews")]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


# --- mart -----------------------------------------------------------------------

def read_dimensions(spark: SparkSession, root: str) -> Dimensions:
    """All members of the six stored dimensions."""
    return Dimensions(**{d: spark.read.schema(STAR_SCHEMAS[d]).parquet(f"{root}/mart/{d}")
                         for d in DIMENSIONS})


def load_dimensions(spark: SparkSession, staging: Staging, root: str) -> Dimensions:
    """Append unseen members to each dimension and return all members.

    Each dimension is read, anti-joined with the staged natural keys and only
    the new members are appended, so existing rows and keys never change.
    A rerun after a crash finds the members already written and adds nothing.
    """
    existing = read_dimensions(spark, root)
    new = {
        "dim_date": dims_ops.dim_date(staging.orders, existing.dim_date),
        "dim_customer": dims_ops.dim_customer(staging.customers, existing.dim_customer),
        "dim_seller": dims_ops.dim_seller(staging.sellers, existing.dim_seller),
        "dim_product": dims_ops.dim_product(staging.products, staging.category_translation,
                                            existing.dim_product),
        "dim_order_status": dims_ops.dim_order_status(staging.orders, existing.dim_order_status),
        "dim_payment_type": dims_ops.dim_payment_type(staging.order_payments,
                                                      existing.dim_payment_type),
    }
    def append(name: str, df: DataFrame):
        return lambda: df.select(*STAR_SCHEMAS[name].fieldNames()).write.mode("append").parquet(
            f"{root}/mart/{name}", compression=TABLE_CODEC)

    run_together({name: append(name, df) for name, df in new.items()})
    return read_dimensions(spark, root)


def load_fact(spark: SparkSession, staging: Staging, dims: Dimensions, root: str,
              run_id: str, co_partitioned: bool = False) -> DataFrame:
    """Write a full new version of the fact and publish it; returns the stored fact."""
    path = f"{root}/mart/runs/{run_id}/fact_sales"
    fact = fact_sales(staging.orders, staging.order_items, staging.order_payments,
                      staging.order_reviews, dims, co_partitioned)
    fact.write.mode("overwrite").parquet(path, compression=TABLE_CODEC)
    stored = spark.read.parquet(path)
    _publish(spark, root, "mart", run_id, {"fact_sales": path}, {"fact_sales": stored.count()})
    return stored


def read_star(spark: SparkSession, root: str) -> Star:
    """The current published fact and all dimension members."""
    fact = current_tables(spark, root, "mart")["fact_sales"]
    return Star(fact=fact, dims=read_dimensions(spark, root), staging=read_staging(spark, root))


@dataclass
class Refresh:
    """Outcome of one warehouse refresh."""

    run_id: str
    staging_counts: DataFrame
    star: Star
    views: list[str]


def refresh(spark: SparkSession, raw: dict[str, DataFrame], root: str,
            order_buckets: int | None = None, catalog: str | None = None) -> Refresh:
    """Raw tables to staging, insert-only dimensions, a new fact and the KPI views.

    ``catalog`` is the prefix under which :func:`register_catalog` names the warehouse's tables and
    views; they then show the new run.

    ``order_buckets`` writes the order-level staging tables bucketed by
    ``order_id`` so the fact build joins them without shuffles (see
    :func:`marketlake.plans.star.stage_and_store`); results are the same.
    """
    ensure_layout(spark, root)
    run_id, staging, counts = _stage_publish(spark, raw, root, None, order_buckets)
    dims = load_dimensions(spark, staging, root)
    fact = load_fact(spark, staging, dims, root, run_id, co_partitioned=bool(order_buckets))
    star = Star(fact=fact, dims=dims, staging=staging)
    views = register_views(star)
    if catalog is not None:
        register_catalog(spark, root, catalog)
    return Refresh(run_id=run_id, staging_counts=counts, star=star, views=views)


def fact_with_natural_keys(star: Star) -> DataFrame:
    """The fact with natural keys in place of surrogate keys.

    Ids are packed while rows are shuffled.  Customers come last: they have the most ids, and rows
    that hold one aren't shuffled again.
    """
    rows = star.fact.withColumn("order_id", packed_id("order_id"))
    for name in ("seller", "product", "customer"):
        members = getattr(star, f"dim_{name}").select(f"{name}_sk", packed_id(f"{name}_id"))
        rows = rows.join(members, f"{name}_sk")
    ids = {c: unpacked_id(c) for c in ("order_id", "seller_id", "product_id", "customer_id")}
    return (rows.join(star.dim_order_status, "order_status_sk", "left")
            .join(star.dim_payment_type, "payment_type_sk", "left")
            .withColumns(ids)
            .select("order_id", "order_item_id", "order_date_id", "customer_id", "seller_id",
                    "product_id", "order_status", "payment_type", "item_price", "freight_value",
                    "payment_value", "payment_installments", "review_score", "order_purchase_ts",
                    "delivered_customer_ts", "estimated_delivery_ts"))


def audit_star(star: Star) -> DataFrame:
    """Key, NOT NULL and foreign-key checks of a star; every count should be 0."""
    tables = dict(star.dims.tables())
    tables["fact_sales"] = star.fact
    return star_audit(tables)


def compare_dimension_runs(spark: SparkSession, first: dict[str, DataFrame],
                           second: dict[str, DataFrame], root: str) -> DataFrame:
    """Refresh twice into one warehouse and compare customer members across the runs."""
    refresh(spark, first, root)
    run1 = read_dimensions(spark, root).dim_customer.select(
        "customer_id", F.col("customer_city").alias("customer_city_run1"),
        F.col("customer_sk").alias("sk1"))
    snapshot = f"{root}/compare/{new_run_id()}/dim_customer_run1"
    run1.write.mode("overwrite").parquet(snapshot, compression=TABLE_CODEC)
    run1 = spark.read.parquet(snapshot)
    refresh(spark, second, root)
    run2 = read_dimensions(spark, root).dim_customer.select(
        "customer_id", F.col("customer_city").alias("customer_city_run2"),
        F.col("customer_sk").alias("sk2"))
    short = packed_id("customer_id")
    both = run1.withColumn("customer_id", short).join(
        run2.withColumn("customer_id", short), "customer_id", "full_outer")
    return both.select(
        unpacked_id("customer_id"), "customer_city_run1", "customer_city_run2",
        F.when(F.col("sk1").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("sk1") == F.col("sk2")).alias("same_key"))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_catalog(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Name the warehouse's 24 tables and nine KPI views in the session's catalog.

    Databases ``raw``, ``stg`` and ``dm`` (with ``prefix``) are created if absent, and so is what they
    hold, which every session of the catalog can query.  Raw tables gain the committed loads as
    partitions; staging tables and the fact are pointed at the current published run, which the
    views show without being defined again.  A session that read a table before needs ``REFRESH TABLE``.
    """
    ensure_layout(spark, root)
    raw, stg, dm = (f"{prefix}{layer}" for layer in ("raw", "stg", "dm"))
    for db in (raw, stg, dm):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/catalog/{db}.db'")
    log = _read_or_none(spark, f"{root}/raw/_loaded_files")
    loads = log.select("target_table", "run_id").distinct().collect() if log is not None else []
    for table, schema in RAW_SCHEMAS.items():
        columns = _ddl(T.StructType([*schema.fields, *RAW_FILE_COLUMNS]))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {raw}.{table} ({columns}, run_id string) "
                  f"USING parquet PARTITIONED BY (run_id) LOCATION '{root}/raw/{table}'")
        runs = " ".join(f"PARTITION (run_id='{r.run_id}')" for r in loads if r.target_table == table)
        if runs:
            spark.sql(f"ALTER TABLE {raw}.{table} ADD IF NOT EXISTS {runs}")
    paths = {f"{dm}.{d}": (STAR_SCHEMAS[d], f"{root}/mart/{d}") for d in DIMENSIONS}
    paths |= {f"{stg}.{t}": (RAW_SCHEMAS[t], path) for t, path in _current_paths(
        spark, root, "staging", STAGING_TABLES).items()}
    paths |= {f"{dm}.{t}": (STAR_SCHEMAS[t], path) for t, path in _current_paths(
        spark, root, "mart", ["fact_sales"]).items()}
    for name, (schema, path) in paths.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    for name, query in KPI_VIEW_SQL.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {dm}.{name} AS {query.format(dm=dm)}")
    return [*(f"{raw}.{t}" for t in RAW_SCHEMAS), *paths, *(f"{dm}.{v}" for v in KPI_VIEW_SQL)]


def _current_paths(spark: SparkSession, root: str, layer: str, tables: list[str]) -> dict[str, str]:
    """Where the current run of a layer keeps its tables; the empty first ones before any is published."""
    run_id = current_run(spark, root, layer)
    if run_id is None:
        return {t: f"{root}/{layer}/runs/{FIRST_RUN}/{t}" for t in tables}
    entries = manifest(spark, root, layer).where(F.col("run_id") == run_id).collect()
    return {r["table_name"]: r["path"] for r in entries}


def catalog_contents(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Row counts of everything that :func:`register_catalog` named, read by name from ``spark``."""
    counts = []
    for layer in ("raw", "stg", "dm"):
        for found in spark.sql(f"SHOW TABLES IN {prefix}{layer}").where("NOT isTemporary").collect():
            kind = "view" if found.tableName in KPI_VIEW_SQL else "table"
            counts.append(spark.table(f"{prefix}{layer}.{found.tableName}").agg(
                F.count("*").alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(found.tableName).alias("object_name"),
                F.lit(kind).alias("kind"), "row_count"))
    return reduce(DataFrame.unionByName, counts)
