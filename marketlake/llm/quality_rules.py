"""Document quality by weak supervision.

Several rules each vote good, bad or nothing on a document.  How reliable each rule is gets
estimated without labels, by expectation-maximisation over how often each combination of votes
occurs in the whole corpus.  A document is then kept if its votes make good quality likelier than
not, rather than only if it passes every rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.textblocks import (IS_SPACE, Block, blocks, hash_segments, mix, rows_of, runs,
                                       sums, words)

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_upper", "n_letters", "n_bare", "n_stutter"]
GOOD, BAD, NONE = 1, 0, 2
#: Each rule: the measure, at most this is good, and at least this is bad; otherwise no vote.
#: Most can only tell a defect: that a text has none of one kind says little about the others.
RULES = {
    "letters": ("1 - n_letters / greatest(word_chars, 1)", 0.1, 0.2),
    "symbols": ("n_symbols / greatest(n_words, 1)", None, 0.1),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 5)", None, 0.3),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", None, 0.3),
    "upper_case": ("n_upper / greatest(n_letters, 1)", None, 0.4),
    "bare_marks": ("n_bare / greatest(n_words, 1)", None, 0.2),
    "stutter": ("n_stutter / greatest(n_words, 1)", None, 0.2),
    "word_length": ("abs(word_chars / greatest(n_words, 1) - 6)", None, 5.0),
}

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 192)
_WORD_CHAR = _LETTER | ((np.arange(256) >= 48) & (np.arange(256) <= 57)) | (np.arange(256) >= 128)
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur before, and which occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    before, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:][same]] = True
    several[order[1:][same]] = True
    several[order[:-1][same]] = True
    return before, several


def _repeated_words(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which words lie in a window of WINDOW words that its text holds twice or more."""
    covered = np.zeros(len(hashes), bool)
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return covered
    at = np.flatnonzero(rows[:n] == rows[WINDOW - 1:])
    key = mix(rows[at].astype(np.uint64) + np.uint64(1))
    for k in range(WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k]
    edges = np.zeros(len(hashes) + 1, np.int64)
    found = at[_repeats(key)[1]]
    edges[found] += 1
    edges[found + WINDOW] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(block: Block) -> np.ndarray:
    """The COUNTS of each row of a block, one column each."""
    found, data, offsets = words(block), block.data, block.offsets

    def per_row(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=block.rows)

    starts, ends = runs(data != 10, offsets)
    inner = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
    real = inner[ends] > inner[starts]
    starts, ends = starts[real], ends[real]
    line_rows = rows_of(starts, offsets)
    again = _repeats(mix(hash_segments(data, starts, ends) + mix(line_rows + 1)))[0]
    in_words = np.concatenate([[0], np.cumsum(_WORD_CHAR[data])])
    bare = in_words[found.ends] == in_words[found.starts]
    stutter = (found.hashes[1:] == found.hashes[:-1]) & (found.rows[1:] == found.rows[:-1])
    return np.stack([
        per_row(found.rows),
        sums(_FIRST_BYTE[data] & ~IS_SPACE[data], offsets),
        sums(_SYMBOL[data], offsets),
        per_row(line_rows[again]),
        per_row(found.rows[_repeated_words(found.hashes, found.rows)]),
        per_row(line_rows),
        sums(_UPPER[data], offsets),
        sums(_LETTER[data], offsets),
        per_row(found.rows[bare]),
        per_row(found.rows[1:][stutter]),
    ], axis=1)


def _count(texts: pa.Array) -> pa.Array:
    found = [measure(b) for b in blocks(texts)] or [np.zeros((0, len(COUNTS)), np.int64)]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in np.concatenate(found).T],
                                      COUNTS)


def text_counts(text: str | Column) -> Column:
    """A struct of word, line and character counts; all 0 for null or empty texts."""
    return F.arrow_udf(_count, "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">")(text)


def votes() -> Column:
    """All rules' votes as one number in base 3, the first rule lowest."""
    total = F.lit(0)
    for place, (value, good, bad) in enumerate(RULES.values()):
        vote = F.when((F.col("n_words") == 0) | (F.expr(value) >= bad), BAD)
        vote = (vote if good is None else vote.when(F.expr(value) <= good, GOOD)).otherwise(NONE)
        total = total + vote * 3**place
    return total


def estimate(counts: dict[int, int], rounds: int = 100) -> np.ndarray:
    """The probability of good quality for every combination of votes.

    ``counts`` says how many documents cast each combination.  Starting from documents without a
    bad vote as good, each round estimates how often every rule votes good, bad or nothing on
    documents of either quality, and from that the probability anew.  Prior counts, in which bad
    votes on good documents are rare, keep tiny or one-sided corpora and silent rules stable.
    """
    n = len(RULES)
    table = np.arange(3**n)[:, None] // 3**np.arange(n) % 3
    weight = np.zeros(3**n)
    weight[list(counts)] = list(counts.values())
    p = np.where((table == BAD).any(1), 0.1, 0.9)
    prior = max(weight.sum() * 0.01, 10.0) * np.array([[0.25, 0.25, 0.5], [0.01, 0.49, 0.5]])
    for _ in range(rounds):
        rate = np.stack([[np.bincount(table[:, r], weight * q, 3) + prior[k] for r in range(n)]
                         for k, q in enumerate((1 - p, p))])
        rate /= rate.sum(2, keepdims=True)
        share = (weight @ p + 1) / (weight.sum() + 2)
        log = np.log(rate[:, np.arange(n), table]).sum(2)
        p = 1 / (1 + np.exp(np.clip(log[0] - log[1] + np.log((1 - share) / share), -50, 50)))
    return p


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed``, ``quality`` and ``kept``.

    A document fails outright with fewer than 20 words, or when windows of eight words that it
    repeats cover over 30 % of it.  ``quality`` is the probability that the votes give.  Votes are
    counted over all documents; what reaches the driver is one number per combination of votes.
    """
    counted = docs.select("doc_id", text_counts("text").alias("c")).select("doc_id", "c.*")
    counted = counted.withColumn("votes", votes()).checkpoint()
    p = estimate({r["votes"]: r["count"] for r in counted.groupBy("votes").count().collect()})
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in p)), ",").cast("array<double>")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counted.withColumns({"base_failed": failed, "quality": table[F.col("votes")]})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "quality")
