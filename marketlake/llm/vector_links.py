"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a key, the signs of its projections on random directions one after the
other, and orders all vectors by it.  Similar vectors share long beginnings of their keys, so each is
compared with its next neighbours in the order.  Positions, not keys, cut the order into blocks, so
every block has the same size however the vectors are spread.

A pair that meets in several passes counts in the first one alone.  Each vector carries its positions
in all passes, which tells the passes a pair meets in, so no pair ever leaves its task: blocks give
sums, and links enough to connect what is connected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components

MIN_COSINE = 0.9
#: How many following vectors each one is compared with in a pass.
WINDOW = 1024
#: Wanted share of pairs just at the limit that meet in some pass.
RECALL = 0.99
_BLOCK = 8 * WINDOW
_BITS = 31
_RESULT = "node long, links long, root long"


def passes_needed(vectors: int, min_cosine: float = MIN_COSINE, window: int = WINDOW,
                  recall: float = RECALL) -> int:
    """Passes after which a pair at the limit has met with probability ``recall``.

    Both vectors lie on one side of a random plane with probability 1 - angle / pi.  Windows reach
    as far as the vectors that share the first log2(vectors / window) signs.
    """
    same_side = 1 - math.acos(min_cosine) / math.pi
    meet = same_side ** max(0.0, math.log2(max(vectors, 1) / window))
    return max(1, math.ceil(math.log(1 - recall) / math.log(max(1 - meet, 1e-9))))


def _usable(vector: Column, size: int) -> Column:
    """Whether a vector has the common length, finite components only, and one that isn't 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(vectors: Column, passes: int) -> Column:
    """Per pass, the signs of a vector's projections as the bits of a number."""
    def project(batch: pa.Array) -> pa.Array:
        if not len(batch):
            return pa.array([], pa.list_(pa.int64()))
        unit = _unit(batch)
        directions = np.random.default_rng(7).standard_normal((passes, unit.shape[1], _BITS))
        keys = np.stack([(unit @ d > 0) @ (1 << np.arange(_BITS)[::-1]) for d in directions], axis=1)
        offsets = np.arange(len(unit) + 1, dtype=np.int32) * passes
        return pa.ListArray.from_arrays(offsets, keys.astype(np.int64).ravel())

    return F.arrow_udf(project, "array<bigint>")(vectors)


def _positions(keyed: DataFrame, count: int) -> DataFrame:
    """Every node's place in the order of each pass, as an array.  Equal keys are shuffled anew in
    each pass, so crowds of like vectors get other neighbours each time."""
    entries = keyed.select("node", F.posexplode("keys").alias("pass", "key"))
    order = ["pass", "key", F.xxhash64("pass", "node"), "node"]
    ordered = entries.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.select("node", "pass", F.monotonically_increasing_id().alias("at")).checkpoint()
    part = F.shiftright("at", 33)  # the id holds the partition and the row's number in it
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("part")).count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) - F.col("pass") * count
    placed = ordered.withColumn("part", part).join(F.broadcast(parts), "part")  # a row per partition
    found = placed.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("pass", place.alias("place")))).alias("p"))
    return found.select("node", F.col("p.place").alias("places"))


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give everything that the links a-b connect the smallest of its labels."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _compare(min_cosine: float):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        """Link each vector of a block with those up to WINDOW places behind it."""
        number, block = key[0].as_py(), key[1].as_py()
        places = table["places"].combine_chunks()
        places = places.flatten().to_numpy().reshape(len(places), -1)
        order = np.argsort(places[:, number])
        places = places[order]
        unit = _unit(table["vector"].combine_chunks())[order]
        node, copies = (table[c].to_numpy()[order] for c in ("node", "copies"))
        links, labels = np.zeros(len(node), np.int64), np.arange(len(node))
        own = np.searchsorted(places[:, number], (block + 1) * _BLOCK)
        for start in range(0, own, WINDOW):
            end = min(start + WINDOW, own)
            near = unit[start:end] @ unit[start:end + WINDOW].T >= min_cosine
            a, b = np.nonzero(near)
            new = (b > a) & (b - a <= WINDOW)
            a, b = a[new] + start, b[new] + start
            for earlier in range(number):
                new = np.abs(places[a, earlier] - places[b, earlier]) > WINDOW
                a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            _join_labels(labels, a, b)
        found = links > 0
        return pa.table({"node": node[found], "links": links[found], "root": node[labels[found]]})
    return compare


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE,
                   passes: int | None = None) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors found with a cosine of at least ``min_cosine``, exact copies
    included; the component is all that links reach, named by its smallest vec_id, whose row is kept.
    Vectors link with nothing if they are null, empty or zero, hold a null or non-finite component, or
    have another length than most.  In a crowd of more than WINDOW like vectors, n_links counts
    those that met, which grow with the number of passes.
    """
    size = vectors.agg(F.mode(F.size("embedding"))).first()[0] or 0
    usable = _usable(F.col("embedding"), size)
    # Two hashes tell vectors apart; rows without a usable vector get keys that match none.
    ids = [F.when(usable, F.xxhash64("embedding")).otherwise(F.xxhash64("vec_id")).alias("h1"),
           F.when(usable, F.xxhash64(F.lit(1), "embedding")).alias("h2")]
    distinct = vectors.where(usable).groupBy(F.col("embedding").alias("vector")).agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    distinct = distinct.select(
        F.monotonically_increasing_id().alias("node"), "vector", "copies", "least",
        F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")).checkpoint()
    count = distinct.count()
    keyed = distinct.select("node", _keys(F.col("vector"), passes or passes_needed(count, min_cosine)).alias("keys"))
    placed = distinct.join(_positions(keyed, count), "node").select(
        "node", "vector", "copies", "places", F.posexplode("places").alias("pass", "place"))
    block = F.floor(F.col("place") / _BLOCK)
    behind = (F.col("place") % _BLOCK < WINDOW) & (block > 0)
    blocks = F.explode(F.when(behind, F.array(block, block - 1)).otherwise(F.array(block)))
    found = placed.select("pass", blocks.alias("block"), "node", "vector", "copies", "places").groupBy(
        "pass", "block").applyInArrow(_compare(min_cosine), _RESULT).checkpoint()
    named = distinct.drop("vector").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
        connected_components(found.select("node", "root")), "node", "left").withColumn(
        "component", F.coalesce("component", "node")).checkpoint()
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.join(least, "component").select(
        "h1", "h2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return vectors.select("vec_id", *ids).join(classes, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
