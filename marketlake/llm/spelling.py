"""Groups words with their misspellings by PartEnum signatures.

A word's letters, each as often as it occurs, are a binary vector.  Replacing one letter changes two
of its bits, and adding or leaving out a letter changes one.  The alphabet is cut into parts, and a
word is indexed once for each way to leave out as many parts as bits may change: near words agree on
the letters that are left for at least one of them.  As one edit also leaves the first or the last
half of a word alone, signatures hold one half too, which keeps anagrams apart.  Words with equal
signatures are then compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times more frequent than a word its usual form is.
FORM_RATIO = 10
#: One in so many word uses, chosen by hash, loses a letter; None leaves texts as they are.
MISSPELT = 31

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lower-case letters and those from U+00C0 to U+00FF, from frequent to rare in European languages.
_LETTERS = "eaionrtslcdumpghbvfyqzxkjw" + "".join(map(chr, range(0xC0, 0x100)))
_PARTS = 4


def word_counts(docs: DataFrame, misspelt: int | None = MISSPELT) -> DataFrame:
    """Words of at least MIN_LENGTH letters, in lower case, that texts use MIN_COUNT times or more."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _UPPER.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    used = docs.select("doc_id", F.explode(runs).alias("word")).where(F.length("word") >= MIN_LENGTH)
    if misspelt:
        draw = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("word")))
        at = (F.col("draw") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        used = used.withColumn("draw", draw).select(
            F.when(F.col("draw") % misspelt == 0, shorter).otherwise(F.col("word")).alias("word"))
    return used.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def _signatures(bits: int, shorter: Column) -> Column:
    """The signatures of ``word`` for vectors that differ in up to ``bits`` bits.

    ``shorter`` is the length of the shorter word of a pair, which both must halve alike.
    """
    half = F.floor(shorter / 2).cast("int")
    parts = [_LETTERS[i::_PARTS] for i in range(_PARTS)]
    out = []
    for left_out in combinations(parts, bits):
        rest = F.translate("letters", "".join(left_out), "")
        out += [F.xxhash64(shorter, rest, F.lit(side), F.call_function(side, F.col("word"), half))
                for side in ("left", "right")]
    return F.explode(F.array(*out)).alias("signature")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of ``words`` (word, n) that one inserted, deleted or replaced letter turns into
    each other, once each, with their counts n_a and n_b."""
    letters = F.array_join(F.array_sort(F.split("word", "")), "").alias("letters")
    words = words.select("word", "n", letters)
    length = F.length("word")
    left, right = F.struct("word", "n").alias("a"), F.struct("word", "n").alias("b")
    alike = words.select(F.struct("word", "n").alias("w"), _signatures(2, length))
    same_length = alike.withColumnRenamed("w", "a").join(
        alike.withColumnRenamed("w", "b"), "signature").where("a.word < b.word")
    one_longer = words.select(left, _signatures(1, length)).join(
        words.select(right, _signatures(1, length - 1)), "signature")
    near = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = same_length.where(near).select("a", "b").union(one_longer.where(near).select("a", "b"))
    return pairs.select(F.col("a.word").alias("a"), F.col("b.word").alias("b"),
                        F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that forms lead to, for each word with a form.  Each step doubles its reach, and
    counts grow tenfold along the way, so a handful of steps is enough."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left").checkpoint()
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, misspelt: int | None = MISSPELT) -> DataFrame:
    """One row per word of ``docs`` (doc_id, text): word, form, root, n, n_near and form_n.

    ``n`` counts the word's uses and ``n_near`` the words one letter away.  The most frequent of
    these (the first in code-point order among equals) is the word's ``form`` if it is used at least
    FORM_RATIO times as often; following forms to the end gives ``root``, the word itself if it has
    none.  Null and empty texts have no words; documents without doc_id lose no letters.
    """
    words = word_counts(docs, misspelt).checkpoint()
    pairs = near_words(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(
        pairs.select("b", "a", "n_a"))
    best = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= FORM_RATIO * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n"))
    found = found.checkpoint()
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
