"""Parse landed CSV files (one row per file, the whole text in ``content``).

Files land in a drop zone listing with their text; each is read once, from
its earliest landing.  A file is split into records, each record into fields,
and fields are typed with the target table's declared schema.  A record that
does not fit the schema is set aside whole, with its file and position,
instead of being dropped or guessed at.

Files are split in Arrow batches, one file per row, so Spark spreads files over
tasks; a task holds some thousand records at a time, however many its files have.
The per-record typing and validation are JVM expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import RAW_SCHEMAS

LANDED_TARGETS = tuple(RAW_SCHEMAS)

RECORD_SCHEMA = ("file_name string, target_table string, landed_at timestamp_ntz, record_no int, "
                 "raw_record string, fields array<string>")
#: So many records leave a task's Python process together.
RECORDS_AT_ONCE = 5000

BOM = "﻿"


# A field: if it begins with a quote, all up to the closing one (or the end) belongs to it.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,\n]*+'
_RECORD = re.compile(f"{_FIELD}(?:,{_FIELD})*+(?:\n|\\Z)")


def split_records(text: str) -> list[str]:
    """Records of a CSV text: line breaks inside quoted fields do not end a record.

    Only a quote at the start of a field opens it; any other is ordinary text.  Terminators are LF or
    CR LF and are not part of the record; a final line break does not start an empty record.  A
    leading byte-order mark is dropped.
    """
    found = [m[0] for m in _RECORD.finditer(text, len(BOM) if text.startswith(BOM) else 0)]
    if found and not found[-1]:
        found.pop()
    return [r.removesuffix("\n").removesuffix("\r") for r in found]


def split_fields(record: str) -> list[str]:
    """Fields of one record; doubled quotes inside quoted fields become one quote.

    Any record has fields: a quote within an unquoted field is ordinary text, text after a closing
    quote belongs to the field, and a quote that never closes takes the rest of the record.
    """
    fields, at = [], 0
    while record:
        text = []
        if record.startswith('"', at):
            at += 1
            while (end := record.find('"', at)) >= 0 and record.startswith('"', end + 1):
                text.append(record[at:end + 1])
                at = end + 2
            end = end if end >= 0 else len(record)
            text.append(record[at:end])
            at = end + 1
        comma = record.find(",", at)
        fields.append("".join(text) + record[at:comma if comma >= 0 else len(record)])
        if comma < 0:
            break
        at = comma + 1
    return fields


def file_records(text: str, columns: list[str], strict_header: bool = False) -> list[dict]:
    """All that :func:`each_record` finds in a file."""
    return list(each_record(text, columns, strict_header))


def each_record(text: str, columns: list[str], strict_header: bool = False) -> Iterator[dict]:
    """Data records of one file, one by one, with fields in ``columns`` order.

    The header names the columns; when it holds exactly the declared names in
    any order, fields are reordered to the declared order.  Otherwise, or if
    ``strict_header`` asks for the declared order, every record is malformed
    and has no fields.
    """
    records = split_records(text)
    if not records:
        return
    header = split_fields(records[0])
    order = [header.index(c) for c in columns] if sorted(header) == sorted(columns) else None
    if strict_header and header != columns:
        order = None
    for i, raw in enumerate(records[1:], start=1):
        fields = split_fields(raw)
        if order is not None and len(fields) == len(columns):
            fields = [fields[j] for j in order]
        elif order is None:
            fields = []
        yield {"record_no": i, "raw_record": raw, "fields": fields}


def _splitter(strict_header: bool):
    columns = {t: RAW_SCHEMAS[t].fieldNames() for t in LANDED_TARGETS}

    def output(batch: pa.RecordBatch, rows: list[int], found: list[dict]) -> pa.RecordBatch:
        files = batch.select(["file_name", "target_table", "landed_at"]).take(pa.array(rows))
        return pa.RecordBatch.from_arrays([
            *files.columns, pa.array([r["record_no"] for r in found], pa.int32()),
            pa.array([r["raw_record"] for r in found], pa.string()),
            pa.array([r["fields"] for r in found], pa.list_(pa.string()))],
            [*files.schema.names, "record_no", "raw_record", "fields"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (text, target) in enumerate(zip(batch["content"], batch["target_table"], strict=True)):
                for record in each_record(text.as_py() or "", columns.get(target.as_py(), []), strict_header):
                    rows.append(row)
                    found.append(record)
                    if len(found) == RECORDS_AT_ONCE:
                        yield output(batch, rows, found)
                        rows, found = [], []
            if found:
                yield output(batch, rows, found)
    return split


def earliest_landings(landed: DataFrame) -> DataFrame:
    """One row per file name: its earliest landing (smallest landed_at, then file_id).

    Landings are chosen by name, time and id alone; file texts stay where they are read.  A landing
    has an id of its own.
    """
    order = F.struct(F.col("landed_at").isNull(), "landed_at", F.col("file_id").isNull(), "file_id")
    first = landed.groupBy("file_name").agg(F.min(order).alias("first")).select(
        "file_name", "first.landed_at", "first.file_id")
    same = [landed[c].eqNullSafe(first[c]) for c in first.columns]
    return landed.join(first, same[0] & same[1] & same[2], "left_semi")


def records(files: DataFrame, strict_header: bool = False) -> DataFrame:
    """Every data record of the given files: file, target, position, raw text and fields."""
    return files.select("file_name", "target_table", "landed_at", "content").mapInArrow(
        _splitter(strict_header), RECORD_SCHEMA)


# --- typing -----------------------------------------------------------------------

_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{1,%d})?\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _field(i: int) -> Column:
    """The i-th field (0-based); an empty field is NULL."""
    value = F.get(F.col("fields"), i)
    return F.when(value != "", value)


def typed_value(value: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, ok) for one field under the declared type."""
    if isinstance(dtype, T.IntegerType):
        typed = F.when(value.rlike(_INT), value.try_cast("int"))
    elif isinstance(dtype, T.DecimalType):
        typed = F.when(value.rlike(_DECIMAL % dtype.scale), value.try_cast(dtype))
    elif isinstance(dtype, T.TimestampNTZType):
        typed = F.when(value.rlike(_TIMESTAMP), value.try_cast("timestamp_ntz"))
    else:
        return value, F.lit(True)
    return typed, value.isNull() | typed.isNotNull()


def typed_records(recs: DataFrame, table: str) -> DataFrame:
    """Records of ``table`` with typed columns and an ``ok`` flag for well-formed ones."""
    schema = RAW_SCHEMAS[table]
    cols, checks = [], [F.size("fields") == len(schema.fields)]
    for i, field in enumerate(schema.fields):
        value, ok = typed_value(_field(i), field.dataType)
        cols.append(value.cast(field.dataType).alias(field.name))
        checks.append(ok)
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return recs.where(F.col("target_table") == table).select(
        *cols, "file_name", "record_no", "raw_record", "target_table",
        F.coalesce(ok, F.lit(False)).alias("ok"))


def good_rows(typed: DataFrame, table: str) -> DataFrame:
    """Well-formed records as typed raw rows with their file and position."""
    return typed.where("ok").select(*RAW_SCHEMAS[table].fieldNames(), "file_name", "record_no")


def bad_rows(typed: DataFrame) -> DataFrame:
    """Malformed records, whole, with their file, target and position."""
    return typed.where(~F.col("ok")).select("file_name", "target_table", "record_no",
                                            "raw_record")
