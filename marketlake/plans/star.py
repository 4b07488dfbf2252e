"""Build the star schema (staging, six dimensions, fact) from raw tables.

:func:`build_star` composes everything as one lazy plan; :func:`materialize`
writes each layer to Parquet and reads it back, which is what reports use:
:func:`cached_star` builds the star of an export folder once and reuses it
for every report (and for later sessions over unchanged exports).  The
persisted warehouse refresh in :mod:`marketlake.plans.warehouse` adds
audits, manifests and insert-only appends on top of the same functions.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.dimensions import (
    dim_customer, dim_date, dim_order_status, dim_payment_type, dim_product, dim_seller,
)
from marketlake.operators import staging as st
from marketlake.operators.exceptions import stage_exceptions
from marketlake.operators.fact import Dimensions, fact_sales
from marketlake.operators.staging import Staging, stage_all
from marketlake.plans.concurrent import run_together
from marketlake.schemas import EXPORT_FILE_NAMES, PRIMARY_KEYS
from marketlake.session import TABLE_CODEC, checkpoint_root
from marketlake.sources.exports import read_export, read_exports


class ExportStaging:
    """The staging tables of an export folder, each planned from the exports it depends on only.

    Asking for ``sellers`` reads no other export; nothing is stored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._raw = partial(read_export, spark, folder)

    @cached_property
    def category_translation(self) -> DataFrame:
        return st.stage_category_translation(self._raw("category_translation"))

    @cached_property
    def customers(self) -> DataFrame:
        return st.stage_customers(self._raw("customers"))

    @cached_property
    def sellers(self) -> DataFrame:
        return st.stage_sellers(self._raw("sellers"))

    @cached_property
    def products(self) -> DataFrame:
        return st.stage_products(self._raw("products"))

    @cached_property
    def orders(self) -> DataFrame:
        return st.stage_orders(self._raw("orders"), self.customers)

    @cached_property
    def order_items(self) -> DataFrame:
        return st.stage_order_items(self._raw("order_items"), self.orders, self.products, self.sellers)

    @cached_property
    def order_payments(self) -> DataFrame:
        return st.stage_order_payments(self._raw("order_payments"), self.orders)

    @cached_property
    def order_reviews(self) -> DataFrame:
        return st.stage_order_reviews(self._raw("order_reviews"), self.orders)


@dataclass
class Star:
    """The fact and its six dimensions, plus the staging tables they came from."""

    fact: DataFrame
    dims: Dimensions
    staging: Staging | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("dim_"):
            return getattr(self.dims, name)
        raise AttributeError(name)


def dimensions_from_staging(staging: Staging) -> Dimensions:
    """All six dimensions of a first load (each starts empty)."""
    return Dimensions(
        dim_date=dim_date(staging.orders),
        dim_customer=dim_customer(staging.customers),
        dim_seller=dim_seller(staging.sellers),
        dim_product=dim_product(staging.products, staging.category_translation),
        dim_order_status=dim_order_status(staging.orders),
        dim_payment_type=dim_payment_type(staging.order_payments),
    )


def build_star(raw: dict[str, DataFrame]) -> Star:
    """Stage the raw tables and build dimensions and fact as one lazy plan."""
    staging = stage_all(raw)
    dims = dimensions_from_staging(staging)
    fact = fact_sales(staging.orders, staging.order_items, staging.order_payments,
                      staging.order_reviews, dims)
    return Star(fact=fact, dims=dims, staging=staging)


ORDER_LEVEL_TABLES = ("orders", "order_items", "order_payments", "order_reviews")


def stage_and_store(spark: SparkSession, raw: dict[str, DataFrame], folder: str,
                    order_buckets: int | None = None) -> tuple[Staging, dict[str, str]]:
    """Build the eight staging tables and write each under ``folder``, parents first.

    Each child is checked against its parents as written, so no table is
    computed twice, and each returned table is a short Parquet scan.  Only rows
    that may be repeats or orphans are shuffled.

    With ``order_buckets``, the four order-level tables are written bucketed
    and sorted by ``order_id`` into that many buckets (as session catalog
    tables over the same folders).  Joins and windows on ``order_id`` between
    them then need no shuffle, which matters most for the fact build over the
    largest table, the items.
    """
    paths = {t: f"{folder}/{t}" for t in (
        "category_translation", "customers", "sellers", "products", "orders", "order_items",
        "order_payments", "order_reviews")}
    tag = uuid.uuid4().hex[:12]

    def writer(name: str, build):
        def write() -> DataFrame:
            if order_buckets and name in ORDER_LEVEL_TABLES:
                table = f"marketlake_{tag}_{name}"
                (build().write.mode("overwrite").bucketBy(order_buckets, "order_id")
                 .sortBy("order_id").option("path", paths[name]).option("compression", TABLE_CODEC)
                 .saveAsTable(table))
                return spark.table(table)
            build().write.mode("overwrite").parquet(paths[name], compression=TABLE_CODEC)
            return spark.read.parquet(paths[name])
        return write

    def staged(name: str, stage, **parents: DataFrame) -> DataFrame:
        return stage_exceptions(raw[name], PRIMARY_KEYS[name], parents, stage)

    parents = run_together({
        "customers": writer("customers", lambda: staged("customers", st.stage_customers)),
        "sellers": writer("sellers", lambda: st.stage_sellers(raw["sellers"])),
        "products": writer("products", lambda: staged("products", st.stage_products)),
        "category_translation": writer("category_translation", lambda: (
            st.stage_category_translation(raw["category_translation"]))),
    })
    customers, products, sellers = (parents[t] for t in ("customers", "products", "sellers"))
    orders = writer("orders", lambda: staged("orders", st.stage_orders, customer_id=customers))()
    children = run_together({
        "order_items": writer("order_items", lambda: staged(
            "order_items", st.stage_order_items, order_id=orders, product_id=products,
            seller_id=sellers)),
        "order_payments": writer("order_payments", lambda: staged(
            "order_payments", st.stage_order_payments, order_id=orders)),
        "order_reviews": writer("order_reviews", lambda: staged(
            "order_reviews", st.stage_order_reviews, order_id=orders)),
    })
    staging = Staging(orders=orders, **parents, **children)
    return staging, paths


def materialize(spark: SparkSession, raw: dict[str, DataFrame], folder: str) -> Star:
    """Build the star, writing every table to Parquet under ``folder``; return the stored star."""
    staging, _ = stage_and_store(spark, raw, f"{folder}/staging")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}", compression=TABLE_CODEC)
        return spark.read.parquet(f"{folder}/{name}")

    dims = Dimensions(**run_together({
        name: (lambda name=name, df=df: stored(name, df))
        for name, df in dimensions_from_staging(staging).tables().items()}))
    fact = stored("fact_sales", fact_sales(staging.orders, staging.order_items,
                                           staging.order_payments, staging.order_reviews, dims))
    return Star(fact=fact, dims=dims, staging=staging)


_CACHE: dict[tuple[int, str], tuple[object, Star]] = {}

STAR_TABLES = ["category_translation", "customers", "sellers", "products", "orders",
               "order_items", "order_payments", "order_reviews"]


#: Raise it when a change of code changes what the stored star contains.
STAR_VERSION = 2


def export_fingerprint(spark: SparkSession, folder: str) -> str:
    """A digest of the export files' paths, sizes and modification times.

    The binary-file source without its ``content`` column yields one row per
    file from the listing alone, so no export data is read.
    """
    parts = []
    for table in STAR_TABLES:
        path = f"{folder.rstrip('/')}/{EXPORT_FILE_NAMES[table]}.parquet"
        parts.append(spark.read.format("binaryFile").load(path).select(
            F.lit(table).alias("t"), "path", "length",
            F.col("modificationTime").cast("string").alias("m")))
    files = parts[0]
    for part in parts[1:]:
        files = files.unionByName(part)
    found = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*files.columns).cast(
        "decimal(38,0)")).alias("total")).first()  # one row, however many files
    return hashlib.sha256(f"{STAR_VERSION} {found['n']} {found['total']}".encode()).hexdigest()[:32]


def _stored_star(spark: SparkSession, folder: str) -> Star:
    staging = Staging(**{t: spark.read.parquet(f"{folder}/staging/{t}") for t in STAR_TABLES})
    dims = Dimensions(**{d: spark.read.parquet(f"{folder}/{d}") for d in (
        "dim_date", "dim_customer", "dim_seller", "dim_product", "dim_order_status",
        "dim_payment_type")})
    return Star(fact=spark.read.parquet(f"{folder}/fact_sales"), dims=dims, staging=staging)


def _completed_build(spark: SparkSession, base: str) -> str | None:
    """Folder of a finished build for this input, if any session completed one."""
    try:
        row = spark.read.parquet(f"{base}/_complete").orderBy("build").first()
    except AnalysisException:
        return None
    return row["build"] if row else None


def cached_star(spark: SparkSession, folder: str) -> Star:
    """The star of an export folder, built once and stored as Parquet.

    Tables are written below the session's ``spark.checkpoint.dir`` (shared
    storage on a cluster) in a folder named by a fingerprint of the export
    files, so later sessions over unchanged exports reuse them and a change within
    one session is seen.  A build goes
    to its own folder and is announced by a marker written last, so a reader
    never sees a half-written star.
    """
    key = (id(spark), folder.rstrip("/"))
    fingerprint = export_fingerprint(spark, folder)
    entry = _CACHE.get(key)
    if entry is not None and entry[0] is spark and entry[1] == fingerprint:
        return entry[2]
    base = f"{checkpoint_root(spark)}/marketlake/star/{fingerprint}"
    build = _completed_build(spark, base)
    if build is None:
        build = f"{base}/build-{uuid.uuid4().hex}"
        materialize(spark, read_exports(spark, folder), build)
        (spark.createDataFrame([(build,)], "build string").coalesce(1)
         .write.mode("append").parquet(f"{base}/_complete"))
    star = _stored_star(spark, build)
    _CACHE[key] = (spark, fingerprint, star)
    return star
