"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints link if at most two of their 64 bits differ.  Cut into two halves, one half then
differs by at most one bit.  So every half is indexed with each of its bits left out in turn, and
documents meet where such variants are equal.  Buckets of two are verified as a pair.  Buckets of
more would mean all pairs of a group, so their members are indexed anew with two bits left out of
the whole fingerprint: all that meet there are linked, and a star to the smallest says as much.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2
_CHUNK = 1 << 16


def simhash(text: bytes) -> int:
    """The fingerprint of one UTF-8 text; 0 if it has no word."""
    words = text.lower().split()  # of bytes: only A-Z change, only ASCII space divides
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    totals = np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        upto = min(at + _CHUNK, count)
        spans = zip(starts[at:upto].tolist(), ends[at + size - 1:upto + size - 1].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(totals * 2 > count, bitorder="little").view("<i8")[0])


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([simhash(t.as_py() or b"") for t in texts.cast(pa.binary())], pa.int64())


def fingerprint(text: str | Column) -> Column:
    """The SimHash of a text's three-word shingles as a 64-bit integer; 0 for null."""
    return F.arrow_udf(_fingerprints, "bigint")(text)


def _half_variants(prints: DataFrame) -> DataFrame:
    """Each fingerprint 64 times: a half, with one of its bits cleared, and which bit that is."""
    bit = F.explode(F.sequence(F.lit(0), F.lit(63)))
    half = F.expr("if(bit < 32, fp & 4294967295L, shiftrightunsigned(fp, 32))")
    return prints.select("fp", bit.alias("bit")).select(
        "fp", "bit", half.bitwiseAND(F.expr("~shiftleft(1L, bit % 32)")).alias("half"))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints (column fp, distinct) up to two bits apart."""
    variants = _half_variants(prints)
    buckets = variants.groupBy("bit", "half").agg(
        F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1")
    buckets = buckets.checkpoint()
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = buckets.where("n = 2").where(apart <= MAX_DIFFERING_BITS).select("a", "b")
    crowded = variants.join(buckets.where("n > 2").select("bit", "half"), ["bit", "half"], "left_semi")
    masks = F.array(*[F.lit(~(1 << i | 1 << j) if j < 63 else (1 << 63) - 1 - (1 << i))
                      for j in range(64) for i in range(j)])
    stars = crowded.select("fp").distinct().select("fp", F.posexplode(masks).alias("place", "mask"))
    stars = stars.groupBy("place", F.col("fp").bitwiseAND(F.col("mask")).alias("rest")).agg(
        F.min("fp").alias("a"), F.collect_set("fp").alias("all"))
    return pairs.union(stars.where("size(all) > 1").select("a", F.explode("all").alias("b")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    A component is all documents reachable over links; its id is their smallest doc_id (null only
    if none has one).  Null and empty texts have fingerprint 0, which links like any other.
    """
    prints = docs.select("doc_id", fingerprint("text").alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    groups = distinct.join(_components(distinct.select("fp")), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")).checkpoint()
    ids = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(ids, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def _components(prints: DataFrame) -> DataFrame:
    return connected_components(linked_fingerprints(prints)).withColumnRenamed("node", "fp")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document left of each component: the one with the smallest
    doc_id (nulls last), or the first of equal ones.

    ``docs`` must be a stored table, so that reading it again numbers its rows alike.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    prints = rows.select(fingerprint("text").alias("fp"), key.alias("key")).groupBy("fp").agg(
        F.min("key").alias("key")).checkpoint()
    groups = prints.join(_components(prints.select("fp")), "fp", "left")
    kept = groups.groupBy(F.coalesce("component", "fp").alias("component")).agg(
        F.min("key").alias("key")).select(F.col("key.row").alias("kept_row"))
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    kept_rows = numbered.join(kept, F.col("row") == F.col("kept_row"), "left_semi")
    return kept_rows.select(*[F.col("doc")[c].alias(c) for c in docs.columns])
