"""Toxic documents by a linear classifier over character n-grams.

Whether an n-gram occurs in a document is a feature; its value is the naive Bayes log-count ratio
of the n-gram between toxic and other labelled documents.  Logistic regression weighs these values.
N-grams are counted in hash buckets over all labelled training documents of a bounded sample, and
only the buckets that tell the classes apart best enter the regression, so the model stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.textblocks import Block, blocks

NGRAM_CHARS = (4, 5, 6)
BUCKETS = 1 << 20
#: Bounds of the training sample and of the features that the regression sees.
MAX_TRAINING_DOCS = 20_000
MAX_FEATURES = 1024
LEARNING_STEPS = 400
PENALTY = 1e-3
#: Text whose n-grams a task holds at once; each byte takes some 50 while they are counted.
BLOCK_BYTES = 256 << 10

# Letters count in lower case; ASCII digits, punctuation and white space are all one space.
_PLAIN = np.arange(256, dtype=np.uint64)
_PLAIN[:128] = 32
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)


def ngram_buckets(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: where n-grams begin in the block, and their hash buckets."""
    data = _PLAIN[block.data]
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    code, taken = np.zeros(len(data), np.uint64), 0
    for size in NGRAM_CHARS:
        while taken < size:
            code[:len(data) - taken] |= data[taken:] << np.uint64(8 * taken)
            taken += 1
        at = np.flatnonzero(np.arange(len(data)) + size <= ends)
        key = (code[at] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        yield at, (key >> np.uint64(44)).astype(np.int64)


def _present(block: Block, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each wanted bucket that a row has, once: rows and buckets."""
    found = []
    for at, bucket in ngram_buckets(block):
        hit = wanted[bucket]
        rows = np.searchsorted(block.offsets, at[hit], "right") - 1
        found.append(np.unique(rows * BUCKETS + bucket[hit]))
    return np.divmod(np.unique(np.concatenate(found)), BUCKETS)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per feature bucket, and the score's offset."""

    buckets: tuple[int, ...]
    weights: tuple[float, ...]
    offset: float

    def score(self, text: str | Column) -> Column:
        """Probability that a text is toxic; null counts as an empty text."""
        buckets, values, offset = np.array(self.buckets, np.int64), np.array(self.weights), self.offset

        def score(texts: pa.Array) -> pa.Array:
            weights = np.zeros(BUCKETS)
            weights[buckets] = values
            out = np.zeros(len(texts))
            for block in blocks(texts, BLOCK_BYTES):
                rows, found = _present(block, weights != 0)
                out[block.first_row:block.first_row + block.rows] = np.bincount(
                    rows, weights[found], block.rows)
            return pa.array(1 / (1 + np.exp(-np.clip(out + offset, -500, 500))))

        return F.arrow_udf(score, "double")(text)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, in how many toxic and other documents each bucket occurs."""
    counts = np.zeros((2, BUCKETS), np.int64)
    everything = np.ones(BUCKETS, bool)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            rows, found = _present(block, everything)
            flags = toxic[block.first_row + rows]
            for flag in (0, 1):
                counts[flag] += np.bincount(found[flags == flag], minlength=BUCKETS)
    seen = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]),
                                      pa.array(counts[1][seen])], ["bucket", "clean", "toxic"])


def _features(buckets: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(BUCKETS, -1)
        place[buckets] = np.arange(len(buckets))
        for batch in batches:
            for block in blocks(batch.column("text"), BLOCK_BYTES):
                row, found = _present(block, place >= 0)
                ends = np.searchsorted(row, np.arange(block.rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(block.first_row, block.rows),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place[found], pa.int32()))],
                    ["toxic", "features"])
    return rows


def fit(rows: np.ndarray, features: np.ndarray, values: np.ndarray,
        toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps with momentum (Adam); returns weights and offset."""
    weights, offset = np.ones(len(values)), np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))
    state = np.zeros((2, len(values) + 1))
    for step in range(1, LEARNING_STEPS + 1):
        margin = np.bincount(rows, (weights * values)[features], len(toxic)) + offset
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic) / max(len(toxic), 1)
        slope = np.bincount(features, error[rows], len(values)) * values + PENALTY * weights
        slope = np.append(slope, error.sum())
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        move = 0.05 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, offset = weights - move[:-1], offset - move[-1]
    return weights, float(offset)


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs``.

    At most ``max_docs`` labels are used, the first by hash of doc_id; rows without a doc_id or a
    label are not.  Without any labelled text the model scores every document 0.5.
    """
    sample = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("labelled"), "toxic").limit(max_docs)
    texts = docs.where("text is not null").select("doc_id", "text").join(
        F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("text", "toxic").checkpoint()
    total = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    clean, toxic = total.get(0, 0), total.get(1, 0)
    if not clean + toxic:
        return ToxicityModel((), (), 0.0)
    counts = texts.mapInArrow(_count_buckets, "bucket long, clean long, toxic long").groupBy(
        "bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = [F.col("toxic") / max(toxic, 1), F.col("clean") / max(clean, 1)]
    both = (F.col("toxic") + F.col("clean")) / (clean + toxic)
    apart = F.pow(share[0] - share[1], 2) / (both * (1 - both) + 1e-3)  # as in a chi-square test
    chosen = counts.orderBy(apart.desc(), "bucket").limit(MAX_FEATURES).collect()
    buckets = np.array([r["bucket"] for r in chosen], np.int64)
    ratios = np.array([np.log((r["toxic"] + 1) / (toxic + 2)) - np.log((r["clean"] + 1) / (clean + 2))
                       for r in chosen])
    found = texts.mapInArrow(_features(buckets), "toxic int, features array<int>").toArrow()
    lists = found.column("features").combine_chunks()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    weights, offset = fit(rows, lists.flatten().to_numpy(), ratios, found.column("toxic").to_numpy())
    return ToxicityModel(tuple(buckets.tolist()), tuple((weights * ratios).tolist()), offset)
