"""Lines that occur more than once, exactly or nearly, across all documents.

Equal lines are found by hash.  For nearly equal ones, each line gets a MinHash signature over its
character shingles, cut into bands.  Lines that share a band are compared: first by sketches, which
rule out most unlike pairs, then by the exact Jaccard similarity of the same shingles.  Lines linked
that way form components, and of each component only the first line stays.

Signatures are made in Arrow batches, because dozens of hashes for every character are many times
slower as SQL expressions.  Everything else is built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.textblocks import Block, blocks, mix, sums
from marketlake.session import scratch_dir

SIMILARITY = 0.8
SHINGLE_CHARS = 5
#: A pair that is 80 % alike shares a band with a probability of 1 - (1 - 0.8**5)**12 = 99.2 %, one
#: that is 85 % alike with 99.9 %, and one that is 10 % alike, as unrelated lines may be, with 0.01 %.
BANDS, ROWS = 12, 5
#: A sketch holds one bit of each minimum.  Unequal minima differ in it half the time, so a pair that is
#: 80 % alike differs in 6 of 60 bits on average, and in more than 17 about once in 100,000 pairs.
SKETCH_DISTANCE = 17
#: Fine sketches hold four bits of each minimum.  A pair that is 80 % alike differs in 11 of 60 minima on
#: average, and in more than 25 about once in 100,000 pairs; one that is 40 % alike does nearly always.
FINE_DISTANCE = 25
_FINE_WORDS, _FINE_MINIMA = 4, 15
#: Shingles are hashed this many at a time, which keeps them in the processor's cache.
HASH_STEP = 1 << 15
#: Lines are cut into pieces of this length before their shingles are taken one by one.
PIECE_CHARS = 32
#: Bits of the bitmap that keeps rows without a partner out of a shuffle; 4 MB whatever the data.
BITMAP_BITS = 1 << 25

#: One odd factor for each hash function.
_FACTORS = np.random.default_rng(5).integers(1 << 20, 1 << 31, BANDS * ROWS).astype(np.uint32) * 2 + 1
_SIGNATURE = "line_id long, keys array<long>, sketch long, fine array<long>"


def document_lines(docs: DataFrame) -> DataFrame:
    """Every line with a visible character: (row, place, line, line_id).

    ``row`` numbers the rows of ``docs``, which must be a stored table, so that reading it again
    gives the same numbers.  ``line_id`` is a 64-bit hash of the line.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "text")
    lines = rows.select("row", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("line_id", F.xxhash64("line"))


def _shingles(line: str) -> Column:
    """The set of a line's shingles, by hash; the last ones are shorter."""
    longest = PIECE_CHARS + SHINGLE_CHARS - 1
    pieces = F.regexp_extract_all(
        F.lower(line), F.lit(rf"(?s)(?=(.{{1,{longest}}})).{{1,{PIECE_CHARS}}}"), F.lit(1))
    return F.array_distinct(F.flatten(F.transform(pieces, lambda piece: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(PIECE_CHARS), F.length(piece))),
        lambda i: F.hash(F.substring(piece, i, F.lit(SHINGLE_CHARS)))))))


def _shingle_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash of each shingle of a block's lines, and where each line's shingles begin."""
    lengths = sums((block.data & 0xC0) != 0x80, block.offsets)
    starts = np.cumsum(lengths) - lengths
    codes = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    left = np.repeat(starts + lengths, lengths) - np.arange(len(codes))
    hashes = np.zeros(len(codes), np.uint32)
    for i in range(SHINGLE_CHARS):
        hashes *= np.uint32(0x01000193)
        hashes[:len(codes) - i] += np.where(left[:len(codes) - i] > i, codes[i:] + np.uint32(1), np.uint32(0))
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        hashes ^= hashes >> np.uint32(shift)
        hashes *= np.uint32(factor)
    return hashes ^ (hashes >> np.uint32(16)), starts


def _minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per line, the least value of its shingles under each of BANDS * ROWS hash functions."""
    least = np.full((len(_FACTORS), len(starts)), np.iinfo(np.uint32).max, np.uint32)
    for begin in range(0, len(hashes), HASH_STEP):
        part = hashes[begin:begin + HASH_STEP]
        first = int(np.searchsorted(starts, begin, "right")) - 1
        last = int(np.searchsorted(starts, begin + len(part)))
        cuts = np.maximum(starts[first:last] - begin, 0)
        for row, factor in zip(least, _FACTORS, strict=True):
            np.minimum(row[first:last], np.minimum.reduceat(part * factor, cuts), out=row[first:last])
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys and sketch of each line, from batches of (line_id, line in lower case)."""
    for batch in batches:
        _, once = np.unique(batch.column(0).to_numpy(), return_index=True)
        batch = batch.take(pa.array(once))
        for block in blocks(batch.column(1)):
            least = _minima(*_shingle_hashes(block)).astype(np.uint64)
            keys = np.empty((block.rows, BANDS), np.uint64)
            for band in range(BANDS):
                key = np.full(block.rows, band + 1, np.uint64)
                for row in least[band * ROWS:(band + 1) * ROWS]:
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
                keys[:, band] = key
            parts = (least & np.uint64(15)).reshape(_FINE_WORDS, _FINE_MINIMA, block.rows)
            parts = parts << (np.arange(_FINE_MINIMA, dtype=np.uint64) * np.uint64(4))[:, None]
            fine = np.ascontiguousarray(np.bitwise_or.reduce(parts, axis=1).T)
            bits = (least & np.uint64(1)) << np.arange(len(least), dtype=np.uint64)[:, None]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first_row, block.rows),
                pa.ListArray.from_arrays(np.arange(block.rows + 1, dtype=np.int32) * BANDS,
                                         keys.view(np.int64).ravel()),
                pa.array(np.bitwise_or.reduce(bits, axis=0).view(np.int64)),
                pa.ListArray.from_arrays(np.arange(block.rows + 1, dtype=np.int32) * _FINE_WORDS,
                                         fine.view(np.int64).ravel())],
                names=["line_id", "keys", "sketch", "fine"])


def _alike(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) of line_ids whose sketches (line_id, sketch) differ in few bits."""
    return _joined(pairs, sketches).where(_close("of_a", "of_b")).select("a", "b")


def _close(one: str, other: str) -> Column:
    return F.bit_count(F.col(one).bitwiseXOR(F.col(other))) <= SKETCH_DISTANCE


def _close_in_detail(one: str, other: str) -> Column:
    """Whether two fine sketches differ in few minima."""
    differing = []
    for word in range(_FINE_WORDS):
        bits = F.col(one)[word].bitwiseXOR(F.col(other)[word])
        bits = bits.bitwiseOR(F.shiftright(bits, 1))
        bits = bits.bitwiseOR(F.shiftright(bits, 2))
        differing.append(F.bit_count(bits.bitwiseAND(F.lit(0x1111_1111_1111_1111))))
    return sum(differing[1:], differing[0]) <= FINE_DISTANCE


def likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key, a 64-bit hash, is among ``wanted`` (same column), and some others.

    The wanted keys set bits in a bitmap of fixed size, which every task gets.  An equality join
    must follow; this only spares it most rows that have no partner.
    """
    return maybe_among(rows, key, wanted, "__likely").where("__likely").drop("__likely")


def maybe_among(rows: DataFrame, key: str, wanted: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a boolean column ``flag``: false only if the key is not among ``wanted``."""
    def word(column: str) -> Column:
        return F.shiftright(F.col(column).bitwiseAND(F.lit(BITMAP_BITS - 1)), 6)

    bit = F.expr(f"shiftleft(1L, cast({key} & 63 as int))")
    bitmap = wanted.groupBy(word(key).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return rows.join(F.broadcast(bitmap), word(key) == F.col("word"), "left").withColumn(flag, found).drop(
        "word", "bits")


def _joined(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs (a, b) of line_ids with the value of each line (line_id, value) as of_a and of_b."""
    return pairs.join(values.toDF("a", "of_a"), "a").join(values.toDF("b", "of_b"), "b")


def _similar(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets of shingles, of_a and of_b, are similar."""
    both = pairs.withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
    total = F.size("of_a") + F.size("of_b") - F.col("common")
    return both.where(F.col("common") >= SIMILARITY * total).select("a", "b")


def similar_lines(lines: DataFrame) -> DataFrame:
    """Components (node, component) of the distinct lines (line, line_id) that are similar.

    Lines that share a band are compared with the band's first line.  Where that leaves lines of a
    band in different components, they are compared across those components.  Pairs within a
    component can't change it and are left out.  Many lines that share a long passage and differ in
    the rest stay apart, though, and cost a comparison of sketches for each pair.
    """
    spark = lines.sparkSession
    folder = scratch_dir(spark, "line-signatures")
    lines.select("line_id", F.lower("line").alias("line")).mapInArrow(_sign, _SIGNATURE).write.parquet(folder)
    signed = spark.read.parquet(folder)
    sketches = signed.select("line_id", "sketch").distinct()
    exploded = signed.select("line_id", F.explode("keys").alias("key"))
    # A line that several tasks have signed counts several times in n, which may only send its band
    # down the longer way.
    # Most keys occur once.  Counting them by half their bits finds those that may be shared, and only
    # these are shuffled together with their lines.
    half = F.col("key").bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
    repeated = exploded.groupBy(half.alias("key")).agg(F.count("*").alias("n")).where("n > 1")
    shared = likely(exploded, "key", repeated.select(F.col("key").cast("long"))).groupBy("key").agg(
        F.count("*").alias("n"), F.min("line_id").alias("a"), F.max("line_id").alias("b"))
    shared = shared.where("a < b").checkpoint()
    several = shared.where("n > 2").select("key", "a")
    crowded = likely(exploded, "key", several).join(several, "key").select(
        "key", "a", F.col("line_id").alias("b")).where("a != b").distinct().checkpoint()
    pairs = shared.where("n = 2").select("a", "b").union(crowded.select("a", "b")).distinct()
    pairs = _alike(pairs, sketches).checkpoint()

    def texts(of: DataFrame) -> DataFrame:
        wanted = of.select(F.explode(F.array("a", "b")).alias("line_id")).distinct().checkpoint()
        return likely(lines, "line_id", wanted).join(wanted, "line_id").select(
            "line_id", "line").dropDuplicates(["line_id"])

    # Comparing takes long for the size of its rows, so these are dealt to all tasks, not packed into few.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = _joined(pairs, texts(pairs)).repartition(tasks, "a", "b").select(
        "a", "b", _shingles("of_a").alias("of_a"), _shingles("of_b").alias("of_b"))
    component = connected_components(_similar(both))
    placed = crowded.select("key", "b").join(
        component.withColumnRenamed("node", "b"), "b", "left").select(
        "key", "b", F.coalesce("component", "b").alias("of"))
    apart = placed.groupBy("key").agg(F.min("of").alias("low"), F.max("of").alias("high")).where(
        "low < high").select("key")
    one = placed.join(apart, "key").join(sketches.withColumnRenamed("line_id", "b"), "b").checkpoint()
    rest = one.alias("x").join(one.alias("y"), "key").where("x.b < y.b and x.of != y.of")
    rest = rest.where(_close("x.sketch", "y.sketch")).select(
        F.col("x.b").alias("a"), F.col("y.b").alias("b")).distinct()
    rest = rest.checkpoint()
    ends = rest.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    fine = likely(signed.select("line_id", "fine"), "line_id", ends).dropDuplicates(["line_id"])
    rest = _joined(rest, fine).where(_close_in_detail("of_a", "of_b")).select("a", "b")
    rest = rest.repartition(tasks, "a", "b").checkpoint()
    # Few lines in many pairs: their sets are made once for each line.
    sets = texts(rest).select("line_id", _shingles("line").alias("shingles")).checkpoint()
    links = component.toDF("b", "a").select("a", "b").union(_similar(_joined(rest, sets)))
    return connected_components(links)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Which lines to remove: (row, places), for rows of ``docs`` that have any.

    The first line of each component in the order of the rows stays.  Blank lines always stay.
    """
    lines = document_lines(docs)
    component = similar_lines(lines.select("line", "line_id"))
    distinct = lines.groupBy("line_id").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "place")).alias("first"))
    grouped = distinct.join(component.withColumnRenamed("node", "line_id"), "line_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "line_id"))
    firsts = grouped.groupBy("component").agg(
        F.min("first").alias("kept"), F.sum("n").alias("lines")).where("lines > 1")
    repeated = grouped.join(firsts, "component").select("line_id", "kept")
    gone = lines.select("row", "place", "line_id").join(repeated, "line_id").where(
        F.struct("row", "place") != F.col("kept"))
    return gone.groupBy("row").agg(F.sort_array(F.collect_list("place")).alias("places"))


def line_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, its number of lines, how many of them repeat an earlier
    line, and their places from 0.  A null text has no lines."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    rows = rows.join(repeated_lines(docs), "row", "left")
    places = F.coalesce("places", F.array().cast("array<int>"))
    return rows.select("doc_id", F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                       F.size(places).cast("long").alias("n_removed"), places.alias("removed_lines"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with the repeated lines cut out of their texts.

    A document made of repeated lines only keeps its row, with an empty text.
    """
    removed = repeated_lines(docs).toDF("removed_row", "places")
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    rows = rows.join(removed, F.col("row") == F.col("removed_row"), "left")
    lines = F.split("doc.text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("places"))
    text = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(stay, lambda i: lines[i]), "\n"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
