"""Benchmark items that documents contain, up to a share of edited characters.

An item of m characters may differ in k of them.  Cut into k + 1 pieces, at least one piece then
occurs unchanged.  One automaton finds all pieces of all items in a single pass over a text; where
a piece is found, Myers' bit-parallel algorithm measures the edit distance of the whole item.
Case of ASCII letters and the kind of white space don't matter.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edited characters allowed, as a share of the item's length.
ERROR_SHARE = 0.08
#: Shorter items say too little about where a text comes from.
MIN_ITEM_CHARS = 30
#: Items are searched in blocks of so many characters, which bounds each automaton.
BLOCK_CHARS = 8_000_000
_MATCHES = "array<struct<item_id:bigint,edits:int,at:bigint>>"
_SPACES = bytes.maketrans(b"\n\r\t\x0b\x0c", b"     ")


def plain(text: str) -> str:
    """Lower-case ASCII letters, one kind of white space, same length."""
    return text.encode("utf-8", "replace").lower().translate(_SPACES).decode()


def edit_distance(item: str, text: str, most: int) -> int:
    """The least edit distance between the item and any part of the text, or most + 1."""
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, fewer, distance, best = every, 0, len(item), most + 1
    for char in text:
        equal = masks.get(char, 0)
        diagonal = ((equal & more) + more ^ more) | equal | fewer
        up, down = fewer | ~(diagonal | more) & every, more & diagonal
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
        up, down = up << 1 & every, down << 1 & every
        more, fewer = down | ~(diagonal | up) & every, up & diagonal
        if distance < best:
            best = distance
    return best


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[int, str], ...]) -> ahocorasick.Automaton:
    pieces: dict[str, list[tuple[int, int]]] = {}
    for number, (_, item) in enumerate(items):
        parts = int(len(item) * ERROR_SHARE) + 1
        for p in range(parts):
            start, end = len(item) * p // parts, len(item) * (p + 1) // parts
            pieces.setdefault(item[start:end], []).append((number, end))
    found = ahocorasick.Automaton()
    for piece, places in pieces.items():
        found.add_word(piece, places)
    found.make_automaton()
    return found


def find_items(text: str, items: tuple[tuple[int, str], ...]) -> list[tuple[int, int, int]]:
    """(item_id, edits, position) of each item that a plain text holds, at its best place."""
    tried: set[tuple[int, int]] = set()
    best: dict[int, tuple[int, int]] = {}
    for end, places in _automaton(items).iter(text):
        for number, piece_end in places:
            start = end + 1 - piece_end
            item_id, item = items[number]
            most = int(len(item) * ERROR_SHARE)
            if (number, start) in tried or best.get(number, (1,))[0] == 0:
                continue
            tried.add((number, start))
            low = max(start - most, 0)
            edits = 0 if start >= 0 and text.startswith(item, start) else edit_distance(
                item, text[low:start + len(item) + most], most)
            if edits <= most:
                best[number] = min(best.get(number, (edits, max(start, 0))), (edits, max(start, 0)))
    return sorted((items[n][0], edits, at) for n, (edits, at) in best.items())


def _search(items: tuple[tuple[int, str], ...]):
    def search(texts: pa.Array) -> pa.Array:
        found = [[{"item_id": i, "edits": e, "at": at} for i, e, at in find_items(plain(text), items)]
                 if (text := value.as_py()) else [] for value in texts]
        return pa.array(found, pa.list_(pa.struct(
            [("item_id", pa.int64()), ("edits", pa.int32()), ("at", pa.int64())])))
    return search


def benchmark_matches(text: str | Column, benchmark: DataFrame) -> Column:
    """An array per text: the items (item_id, text) of ``benchmark`` in it, edits, and where.

    Items are read in blocks of BLOCK_CHARS characters, and each text is searched for one block
    after another.  Items that are null, without an id or shorter than MIN_ITEM_CHARS are not
    searched; null texts hold none.
    """
    searched: list[Column] = []
    block: list[tuple[int, str]] = []
    size = 0
    for row in benchmark.select("item_id", "text").dropna().distinct().toLocalIterator():
        item = plain(row["text"].strip())
        if len(item) >= MIN_ITEM_CHARS:
            block.append((row["item_id"], item))
            size += len(item)
        if size > BLOCK_CHARS:
            searched.append(F.arrow_udf(_search(tuple(block)), _MATCHES)(text))
            block, size = [], 0
    if block or not searched:
        searched.append(F.arrow_udf(_search(tuple(block)), _MATCHES)(text))
    return F.concat(*searched) if len(searched) > 1 else searched[0]


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id, item_id, edits, at.

    ``at`` is the code point where the item begins, exact if there are no edits.
    """
    found = docs.select("doc_id", benchmark_matches("text", benchmark).alias("found"))
    return found.select("doc_id", F.explode("found").alias("m")).select("doc_id", "m.*")


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    return docs.where(F.size(benchmark_matches("text", benchmark)) == 0)
