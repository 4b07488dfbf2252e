"""Secrets in texts: fixed patterns, and strings that look random.

Everything here is built-in SQL functions.  Two Markov models over characters, one of random
strings and one of ordinary words and identifiers, are counted from labelled samples.  A token is
reported as random if the first model explains its characters better than the second, by a margin
per character.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.textspans import labelled, with_spans

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=-]+")
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: Candidates for the random-string model. Without a letter it is a number or a ruled line: any order
#: of digits is an ordinary number.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+"
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": TOKEN}
_VALUE = r"^(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
MARGIN_PER_CHAR = 0.5


@dataclass(frozen=True)
class RandomStringModel:
    """Log-likelihood ratios (random over ordinary) of one character after another."""

    ratios: tuple[float, ...]

    def ratio(self, token: Column) -> Column:
        """Mean log-likelihood ratio per character pair of a token; 0 for fewer than two."""
        size = len(ALPHABET) + 1
        table = F.split(F.lit(",".join(f"{r:.4f}" for r in self.ratios)), ",").cast("array<double>")

        def code(i: Column) -> Column:
            return F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1)))

        total = F.aggregate(F.sequence(F.lit(2), F.greatest(F.length(token), F.lit(2))),
                            F.lit(0.0), lambda s, i: s + table[code(i - 1) * size + code(i)])
        return F.when(F.length(token) >= 2, total / (F.length(token) - 1)).otherwise(0.0)


def train_random_strings(samples: DataFrame) -> RandomStringModel:
    """Count both models from ``samples`` (token string, is_random boolean) and compare them.

    The counts per character pair are the only rows that reach the driver: at most two for each
    pair of the alphabet.  One is added to each count, so no samples at all give ratios of 0.
    """
    size = len(ALPHABET) + 1
    pairs = samples.where("token is not null and is_random is not null").select(
        "is_random", F.explode(F.regexp_extract_all("token", F.lit("(?=(..))"), F.lit(1))).alias("pair"))
    code = [F.instr(F.lit(ALPHABET), F.substring("pair", i, 1)) for i in (1, 2)]
    rows = pairs.groupBy("is_random", (code[0] * size + code[1]).alias("pair")).count().collect()
    counts = {flag: [1.0] * size * size for flag in (True, False)}
    for row in rows:
        counts[row["is_random"]][row["pair"]] += row["count"]
    ratios = []
    for first in range(size):
        part = {f: c[first * size:(first + 1) * size] for f, c in counts.items()}
        total = {f: sum(c) for f, c in part.items()}
        ratios += [math.log(a / total[True]) - math.log(b / total[False])
                   for a, b in zip(part[True], part[False], strict=True)]
    return RandomStringModel(tuple(ratios))


def labelled_samples(docs: DataFrame, n_docs: int = 2000) -> DataFrame:
    """Labelled tokens from a bounded sample of documents, the first ``n_docs`` by hash of the text.

    Values of credential assignments and access keys that hold a digit are samples of random
    strings; words without a digit, cut out of what remains, are samples of ordinary ones.
    """
    texts = docs.where("text is not null").select("text").orderBy(F.xxhash64("text")).limit(n_docs)
    known = F.concat(
        F.transform(F.regexp_extract_all("text", F.lit(f"({ASSIGN})"), F.lit(1)),
                    lambda m: F.regexp_extract(m, _VALUE, 1)),
        F.regexp_extract_all("text", F.lit(f"({ACCESS})"), F.lit(1)))
    plain = F.regexp_replace("text", f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    words = F.filter(F.split(plain, "[^A-Za-z0-9+/_=-]+"), lambda w: w.rlike("^[A-Za-z+/_=-]{4,}$"))
    samples = F.concat(
        F.transform(F.filter(known, lambda v: (F.length(v) >= 16) & v.rlike("[0-9]")),
                    lambda v: F.struct(v.alias("token"), F.lit(True).alias("is_random"))),
        F.transform(words, lambda v: F.struct(v.alias("token"), F.lit(False).alias("is_random"))))
    return texts.select(F.explode(samples).alias("s")).select("s.*")


def find_secrets(docs: DataFrame, model: RandomStringModel) -> DataFrame:
    """One row per row of ``docs``: doc_id and an array of spans per kind of ``PATTERNS``.

    Matches of one kind never overlap, those of different kinds may; a random token that a fixed
    pattern also covers is not reported again.  Null counts as an empty text without spans.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_spans(rows, "text", PATTERNS).drop("text")
    found = found.withColumn("assign", F.filter(
        "assign", lambda s: F.length(F.regexp_extract(s["value"], _VALUE, 1)) >= 6))
    fixed = F.concat("assign", "access", "hex")
    return found.withColumn("random", F.filter("random", lambda s: F.when(
        F.exists(fixed, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])), False)
        .otherwise(model.ratio(s["value"]) >= MARGIN_PER_CHAR)))


def secrets_report(docs: DataFrame, model: RandomStringModel) -> DataFrame:
    """Per document: counts of the fixed patterns, a digest of their spans, and all spans.

    ``spans`` lists ``kind:start:end`` by start and then kind, comma-joined; ``base_sha256`` is the
    SHA-256 of the same list without the random tokens.
    """
    base = ["assign", "access", "hex"]
    found = find_secrets(docs, model)

    def sortable(place: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"),
            F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("label")))

    def ordered(kinds: list[str]) -> Column:
        spans = F.array_sort(F.concat(*[sortable(n, k) for n, k in enumerate(kinds)]))
        return F.array_join(F.transform(spans, lambda s: s["label"]), ",")

    joined = found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
                          ordered(base).alias("certain"), ordered(list(PATTERNS)).alias("spans"))
    return joined.select("doc_id", *[f"n_{k}" for k in base],
                         F.sha2("certain", 256).alias("base_sha256"), "spans")
