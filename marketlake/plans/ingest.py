"""Load exports and landed CSV files into the raw tables exactly once.

A raw table is a base load plus the rows of all later loads.  Each load writes, under its own
``run_id=<run>`` partition:

* good rows per target table   -> ``<root>/raw/<table>/``
* malformed records            -> ``<root>/quarantine/``
* the loaded files themselves  -> ``<root>/archive/``
* one log row per file         -> ``<root>/raw/_loaded_files/``  (written last)

The log row is the commit: readers take rows only from runs that reached the
log, a file name already in the log is never loaded again, and a run that is
replayed (same run id) overwrites its own partitions with the same content.
Parsed records are written once and read back, so the Python splitting step
runs once per file however many outputs are derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from marketlake.plans.concurrent import run_together
from marketlake.plans.warehouse import new_run_id, row_counts
from marketlake.schemas import RAW_FILE_COLUMNS, RAW_SCHEMAS
from marketlake.session import TABLE_CODEC
from marketlake.sources import landed as L
from marketlake.sources.exports import read_csv_records

LOG_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("good_rows", T.LongType()),
    T.StructField("bad_rows", T.LongType()),
    T.StructField("run_id", T.StringType()),
])


def _read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    return _read(spark, f"{root}/raw/_loaded_files", LOG_SCHEMA)


def loaded_files(spark: SparkSession, root: str) -> DataFrame | None:
    """The log of landed files: one row per loaded file name with its record counts."""
    log = _log(spark, root)
    return log.where("file_name is not null") if log is not None else None


def _committed(spark: SparkSession, root: str, df: DataFrame | None) -> DataFrame | None:
    log = _log(spark, root)
    if df is None or log is None:
        return None
    return df.join(log.select("run_id").distinct(), "run_id", "left_semi")


def _raw_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Committed rows of a raw table with the file and record that brought them, NULL for exports."""
    schema = T.StructType([*RAW_SCHEMAS[table].fields, *RAW_FILE_COLUMNS, T.StructField("run_id", T.StringType())])
    rows = _committed(spark, root, _read(spark, f"{root}/raw/{table}", schema))
    return rows if rows is not None else spark.createDataFrame([], schema)


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All raw tables as one version: the rows of every load committed when this is called."""
    return {table: _raw_rows(spark, root, table).select(*schema.fieldNames())
            for table, schema in RAW_SCHEMAS.items()}


def landed_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Committed rows that landed files brought to one raw table, with file name and record number."""
    return _raw_rows(spark, root, table).where("file_name is not null").drop("run_id")


def quarantined(spark: SparkSession, root: str) -> DataFrame | None:
    """Committed malformed records with their file, target and position."""
    rows = _committed(spark, root, _read(spark, f"{root}/quarantine"))
    if rows is None:
        return None
    return rows.select("file_name", "target_table", "record_no", "raw_record")


def load_exports(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                 run_id: str | None = None) -> str:
    """Append whole exports to the raw tables as one committed run; returns its id."""
    run_id = run_id or new_run_id()
    paths = {table: f"{root}/raw/{table}/run_id={run_id}" for table in tables}
    run_together({table: (lambda t=table, df=df: df.select(*RAW_SCHEMAS[t].fieldNames()).write.mode(
        "overwrite").parquet(paths[t], compression=TABLE_CODEC)) for table, df in tables.items()})
    counts = row_counts({table: spark.read.parquet(path) for table, path in paths.items()})
    rows = [(None, table, None, n, 0) for table, n in counts.items()]
    _commit(spark.createDataFrame(rows, T.StructType(LOG_SCHEMA.fields[:-1])), root, run_id)
    return run_id


def load_csv_exports(spark: SparkSession, paths: dict[str, str], root: str) -> DataFrame:
    """Append CSV exports (raw table to file or folder) to the raw tables as one committed run.

    Repeats and orphans are kept.  Records that don't fit the table go to quarantine with their file.
    Returns one row per table with the rows that it holds after the load.
    """
    run_id = new_run_id()
    good, bad = {}, []
    for table, path in paths.items():
        parsed = f"{root}/ingest/csv/run_id={run_id}/{table}"
        rows = read_csv_records(spark, path, table, corrupt="corrupt").withColumn("source", F.col("_metadata.file_path"))
        rows.write.parquet(parsed, compression=TABLE_CODEC)  # read back, because Spark can't select unparsed records alone
        fields = RAW_SCHEMAS[table].fields
        typed = [L.typed_value(F.col(field.name), field.dataType) for field in fields]
        rows = spark.read.parquet(parsed)
        rows = rows.withColumn("fits", reduce(Column.__and__, [ok for _, ok in typed], F.col("corrupt").isNull()))
        good[table] = rows.where("fits").select(
            *[value.cast(f.dataType).alias(f.name) for f, (value, _) in zip(fields, typed, strict=True)])
        record = F.coalesce("corrupt", F.to_csv(F.struct(*[f.name for f in fields])))
        bad.append(rows.where("not fits").select(
            F.col("source").alias("file_name"), F.lit(table).alias("target_table"),
            F.lit(None).cast("int").alias("record_no"), record.alias("raw_record")))
    reduce(DataFrame.unionByName, bad).write.parquet(f"{root}/quarantine/run_id={run_id}")
    load_exports(spark, good, root, run_id)
    counts = row_counts({table: df for table, df in raw_tables(spark, root).items() if table in paths})
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def _commit(entries: DataFrame, root: str, run_id: str) -> None:
    entries.coalesce(1).write.mode("overwrite").parquet(f"{root}/raw/_loaded_files/run_id={run_id}")


@dataclass
class IngestRun:
    """What one ingest run committed."""

    run_id: str
    files: DataFrame


def ingest_landed(spark: SparkSession, landed: DataFrame, root: str, run_id: str | None = None,
                  strict_header: bool = False) -> IngestRun:
    """Load every landed file whose name is not loaded yet; returns the run's file log.

    Records of a file whose target isn't a raw table are malformed, like any that doesn't fit.
    ``strict_header`` asks for headers that name a target's columns in their declared order.
    """
    run_id = run_id or new_run_id()
    part = f"run_id={run_id}"
    files = L.earliest_landings(landed)
    log = loaded_files(spark, root)
    if log is not None:
        earlier = log.where(F.col("run_id") != run_id).select("file_name")
        files = files.join(earlier, "file_name", "left_anti")

    records_path = f"{root}/ingest/records/{part}"
    L.records(files, strict_header).write.mode("overwrite").parquet(records_path, compression=TABLE_CODEC)
    recs = spark.read.parquet(records_path)
    found = {r[0] for r in landed.select("target_table").distinct().collect() if r[0] in RAW_SCHEMAS}
    typed = {table: L.typed_records(recs, table) for table in sorted(found)}
    unknown = recs.where(~F.coalesce(F.col("target_table").isin(*RAW_SCHEMAS), F.lit(False))).withColumn("ok", F.lit(False))
    every = [*typed.values(), unknown]
    writes = {
        table: (lambda t=table: L.good_rows(typed[t], t).write.mode("overwrite").parquet(
            f"{root}/raw/{t}/{part}", compression=TABLE_CODEC))
        for table in typed}
    writes["quarantine"] = lambda: reduce(DataFrame.unionByName, map(L.bad_rows, every)).write.mode(
        "overwrite").parquet(f"{root}/quarantine/{part}", compression=TABLE_CODEC)
    writes["archive"] = lambda: files.select(
        "file_id", "file_name", "target_table", "landed_at", "content").write.mode(
        "overwrite").parquet(f"{root}/archive/{part}", compression=TABLE_CODEC)
    run_together(writes)

    checked = reduce(DataFrame.unionByName, [df.select("file_name", "ok") for df in every])
    per_file = checked.groupBy("file_name").agg(
        F.count_if("ok").alias("good_rows"), F.count_if(~F.col("ok")).alias("bad_rows"))
    entries = (files.select("file_name", "target_table", "landed_at")
               .join(per_file, "file_name", "left")
               .select("file_name", "target_table", "landed_at",
                       F.coalesce("good_rows", F.lit(0)).cast("long").alias("good_rows"),
                       F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows")))
    _commit(entries, root, run_id)
    return IngestRun(run_id=run_id, files=spark.read.parquet(f"{root}/raw/_loaded_files/{part}"))


def load_log(run: IngestRun) -> DataFrame:
    """One row per file of a run: its target, first landing and record counts."""
    return run.files.select("file_name", "target_table", "landed_at", "good_rows", "bad_rows")
