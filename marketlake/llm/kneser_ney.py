"""Text quality by perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over bytes.  Its counts are Spark tables,
one per order, spread over shards by n-gram; joins of n-grams, their histories and the next lower
order give the probabilities.  The result grows with the number of different n-grams, far slower
than the text, and is looked up by every task.  A document is kept if its perplexity is not above that of nearly all
trusted documents in its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.line_dedup import maybe_among
from marketlake.llm.textblocks import Block, blocks

ORDER = 5
#: The quantile of trusted documents' perplexity that still passes.
QUANTILE = 0.999
#: Texts are short of evidence: so many bytes of average trusted text count with each.
STEADYING_BYTES = 100
_BOUNDARY = 10  # stands before the first byte of a text


def ngram_codes(block: Block) -> np.ndarray:
    """Per byte, it and the ORDER - 1 bytes before it in its text as one number, last byte lowest."""
    into = np.arange(len(block.data)) - np.repeat(block.offsets[:-1], np.diff(block.offsets))
    code = block.data.astype(np.int64)
    for back in range(1, ORDER):
        earlier = np.full(len(code), _BOUNDARY, np.int64)
        earlier[back:] = block.data[:-back] if len(code) > back else 0
        earlier[into < back] = _BOUNDARY
        code |= earlier << 8 * back
    return code


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            codes, counts = np.unique(ngram_codes(block), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["gram", "n"])


def _discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes from n-grams seen once, twice, and three times or more."""
    seen = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (max(seen.get(k, 0), 1) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1)]


def probabilities(texts: DataFrame) -> DataFrame:
    """The model learnt from ``texts`` (text): rows (key, value) for every n-gram and history.

    An n-gram's value is its log-probability after its history, a history's is the log of the
    weight that the next lower order has after it.  See :func:`gram_key` for the keys.
    """
    counts = texts.mapInArrow(_count_ngrams, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))
    tables = {ORDER: counts.checkpoint()}
    for order in range(ORDER - 1, 0, -1):  # in how many ways each shorter n-gram is continued
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
        tables[order] = tables[order + 1].groupBy(shorter.alias("gram")).agg(
            F.count("*").alias("n")).checkpoint()
    lower, out = None, None
    for order in range(1, ORDER + 1):
        once, twice, more = _discounts(tables[order])
        grams = tables[order].withColumn("history", F.shiftright("gram", 8))
        taken = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        histories = grams.groupBy("history").agg(
            F.sum("n").alias("total"), F.sum(taken).alias("taken"))
        joined = grams.join(histories, "history").withColumn("rest", F.col("taken") / F.col("total"))
        below = F.lit(1 / 256)
        if lower is not None:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
            joined = joined.withColumn("shorter", shorter).join(
                lower.select(F.col("gram").alias("shorter"), F.col("p").alias("below")), "shorter")
            below = F.col("below")
        p = (F.col("n") - taken) / F.col("total") + F.col("rest") * below
        lower = joined.select("gram", p.alias("p")).checkpoint()
        rows = lower.select(gram_key("gram", order, False).alias("key"), F.log("p").alias("value")).union(
            histories.select(gram_key("history", order, True).alias("key"),
                             F.log(F.col("taken") / F.col("total")).alias("value")))
        out = rows if out is None else out.union(rows)
    return out


def gram_key(gram: str | int | np.ndarray, order: int, history: bool):
    """One number for an n-gram of an order, or for the history of n-grams of that order."""
    mark = (order << 1 | history) << 8 * ORDER
    return F.col(gram).bitwiseOR(F.lit(mark)) if isinstance(gram, str) else gram | mark


class NgramTable:
    """An open-addressing hash table from keys to values in NumPy arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        size = 1 << max(int(2 * len(keys)).bit_length(), 4)
        self.shift, self.mask = 64 - size.bit_length() + 1, size - 1
        self.keys, self.values = np.full(size, -1, np.int64), np.zeros(size, np.float32)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[left[free]]  # of several, the last one stays
            placed = self.keys[slot] == keys[left]
            self.values[slot[placed]] = values[left[placed]]
            left, slot = left[~placed], (slot[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(self.shift)).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values (0 for keys that aren't there), and which keys are there."""
        slot = self._slot(keys)
        found = self.keys[slot]
        values = np.where(found == keys, self.values[slot], np.float32(0))
        there = found == keys
        left = np.flatnonzero(~there & (found != -1))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self.mask
            found = self.keys[slot]
            hit = found == keys[left]
            values[left[hit]], there[left[hit]] = self.values[slot[hit]], True
            go_on = ~hit & (found != -1)
            left, slot = left[go_on], slot[go_on]
        return values, there


def log_probabilities(table: NgramTable, codes: np.ndarray) -> np.ndarray:
    """Natural log-probability of the last byte of each n-gram of full order."""
    out, left = np.zeros(len(codes)), np.arange(len(codes))
    for order in range(ORDER, 0, -1):
        gram = codes[left] & ((1 << 8 * order) - 1)
        value, seen = table.get(gram_key(gram, order, False))
        out[left] += value
        left, gram = left[~seen], gram[~seen]
        if not len(left):
            return out
        out[left] += table.get(gram_key(gram >> 8, order, True))[0]
    out[left] -= np.log(256)
    return out


@lru_cache(maxsize=1)
def _table(shared) -> NgramTable:
    return NgramTable(*shared.value)


def text_log_probability(text: str | Column, model: DataFrame) -> Column:
    """A struct per text: its bytes and their total log-probability; null counts as empty."""
    rows = model.toArrow()
    shared = model.sparkSession.sparkContext.broadcast(
        (rows.column("key").to_numpy(), rows.column("value").to_numpy().astype(np.float32)))

    def score(texts: pa.Array) -> pa.Array:
        sizes, totals = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for block in blocks(texts, 1 << 19):
            log = np.concatenate([[0], np.cumsum(log_probabilities(_table(shared), ngram_codes(block)))])
            rows = slice(block.first_row, block.first_row + block.rows)
            sizes[rows] = np.diff(block.offsets)
            totals[rows] = log[block.offsets[1:]] - log[block.offsets[:-1]]
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(totals)], ["n_bytes", "log_p"])

    return F.arrow_udf(score, "struct<n_bytes:bigint,log_p:double>")(text)


def texts_of(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The texts (text) of the rows of ``docs`` whose doc_id is among ``known`` (trusted_id, each once).

    Texts are long, so a join that shuffles them costs as much as the whole corpus.  A bitmap of the
    known ids picks the rows in place.  The ids it picks by mistake are found from ids alone and get a
    bitmap of their own; only the few rows in both bitmaps are in doubt, and these are joined.
    """
    same = F.col("doc_id") == F.col("trusted_id")
    hashed = docs.withColumn("id_hash", F.xxhash64("doc_id"))
    of_known = known.select(F.xxhash64("trusted_id").alias("id_hash"))
    picked = maybe_among(hashed.select("doc_id", "id_hash"), "id_hash", of_known, "known").where("known")
    mistaken = picked.select("doc_id", "id_hash").checkpoint().join(known, same, "left_anti").select(
        "id_hash").checkpoint()
    marked = maybe_among(hashed.select("doc_id", "text", "id_hash"), "id_hash", of_known, "known")
    marked = maybe_among(marked, "id_hash", mistaken, "doubtful").where("known")
    # Not a semi-join: Spark would move that below the bitmaps, to all texts.
    return marked.where("NOT doubtful").select("text").union(
        marked.where("doubtful").join(known, same).select("text"))


def classify_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): perplexity per byte, threshold and verdict.

    ``trusted`` lists the doc_id of trusted documents.  All of them train the
    model, and their perplexity sets each language's threshold.  Languages
    without trusted documents use the threshold over all languages.  Null and empty texts have no
    evidence against them but no content either: their perplexity is null and they are not kept.
    Without any trusted document nothing is kept.
    """
    known = trusted.select(F.col("doc_id").alias("trusted_id")).dropna().distinct()
    model = probabilities(texts_of(docs, known))
    scored = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"),
                         text_log_probability("text", model).alias("s"))
    scored = scored.select("doc_id", "lang", "s.*").checkpoint()
    of_trusted = scored.where("n_bytes > 0").join(known, F.col("doc_id") == F.col("trusted_id"), "left_semi")
    usual = of_trusted.agg(F.sum("log_p") / F.sum("n_bytes")).first()[0] or 0.0
    perplexity = F.when(F.col("n_bytes") > 0, F.exp(
        -(F.col("log_p") + usual * STEADYING_BYTES) / (F.col("n_bytes") + STEADYING_BYTES)))
    most = F.percentile_approx(perplexity, QUANTILE, 10_000).alias("threshold")
    overall = of_trusted.agg(most).first()[0]
    by_lang = of_trusted.groupBy("lang").agg(most)
    judged = scored.join(by_lang, "lang", "left").select(
        "doc_id", F.col("lang"), "n_bytes", perplexity.alias("perplexity"),
        F.coalesce("threshold", F.lit(overall).cast("double")).alias("threshold"))
    return judged.withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))
