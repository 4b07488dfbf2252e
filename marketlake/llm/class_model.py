"""Class-based bigram language model: learns from a corpus and scores its texts.

Words are counted over all training texts.  Every word seen at least MIN_COUNT times is a type of
its own; a rarer word belongs to the type of its ending.  Exchange clustering sorts the types into
classes so that one class tells most about the next: first on the driver for the most frequent
words and the endings, then in sweeps over all types, which Spark's tasks share.  A text's
probability is the product, over its words and a final end token, of three estimates: the class
after the class before it, the type within its class, and the word within its type.

Words are told apart by a 64-bit hash of their bytes with A-Z in lower case.  Each task holds the
hash, count and class of every word with a type of its own, 17 bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.textblocks import Block, blocks, mix, words

#: Words seen less often say too little about their neighbours to have a class of their own.
MIN_COUNT = 5
#: The most frequent words, which get their classes first; other words start with their ending's.
SEEDS = 1000
ENDINGS = 256
CLASSES = 32
SWEEPS = 8
#: Sweeps over all types end when one raises the log-likelihood by less than this part of it.
CONVERGED = 1e-3
END = np.int64(1)
_NO_ENDING = ENDINGS  # of the end token


@dataclass
class Tokens:
    """The words of a block's rows, with an end token after each row."""

    keys: np.ndarray
    endings: np.ndarray
    rows: np.ndarray


def tokens(block: Block) -> Tokens:
    block = block.lower()
    found = words(block)
    total = len(found.starts) + block.rows
    keys, endings = np.full(total, END), np.full(total, _NO_ENDING)
    at = np.arange(len(found.starts)) + found.rows
    keys[at] = found.hashes.view(np.int64)
    tail = np.zeros(len(found.starts), np.uint64)
    for back in (1, 2, 3):
        inside = found.ends - back >= found.starts
        tail[inside] |= block.data[found.ends[inside] - back].astype(np.uint64) << np.uint64(8 * back)
    endings[at] = (mix(tail) % np.uint64(ENDINGS)).astype(np.int64)
    per_row = np.bincount(found.rows, minlength=block.rows) + 1
    return Tokens(keys, endings, np.repeat(np.arange(block.rows), per_row))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [tokens(b) for b in blocks(batch.column("text"))]
        if parts:
            keys, first, counts = np.unique(np.concatenate([p.keys for p in parts]),
                                            return_index=True, return_counts=True)
            endings = np.concatenate([p.endings for p in parts])[first]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(endings), pa.array(counts)],
                                             ["word", "ending", "n"])


@dataclass(frozen=True)
class Vocabulary:
    """Words with a type of their own by hash, with counts and endings; totals of all words.

    A type is a word's place here, or for rarer words ``len(words)`` plus the ending.
    ``rare`` has the number of tokens and of distinct words of each ending's type.
    """

    words: np.ndarray
    counts: np.ndarray
    endings: np.ndarray
    n_tokens: int
    n_distinct: int
    rare: np.ndarray

    @property
    def n_types(self) -> int:
        return len(self.words) + ENDINGS + 1

    def look_up(self, found: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: whether its word has a type of its own, its count (0 if not) and its type."""
        at = np.minimum(np.searchsorted(self.words, found.keys), len(self.words) - 1)
        known = self.words[at] == found.keys
        return (known, np.where(known, self.counts[at], 0),
                np.where(known, at, len(self.words) + found.endings))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """What every task needs of the counts (word, ending, n)."""
    own = (F.col("n") >= MIN_COUNT) | (F.col("word") == int(END))
    top = counts.where(own).toArrow()
    keys, endings, n = (top.column(c).to_numpy() for c in ("word", "ending", "n"))
    rare = np.zeros((2, ENDINGS + 1))
    for row in counts.where(~own).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        rare[:, row["ending"]] = row["n"], row["v"]
    if not len(keys):  # nothing to learn from: the end token is a word never seen
        return Vocabulary(np.array([END]), np.array([0]), np.array([_NO_ENDING]), 0, 0, rare)
    order = np.argsort(keys)
    return Vocabulary(keys[order], n[order], endings[order], int(n.sum() + rare[0].sum()),
                      int(len(keys) + rare[1].sum()), rare)


_PACKED = "share int, size int, keys binary, counts binary"
_PACKED_SCHEMA = pa.schema([("share", pa.int32()), ("size", pa.int32()),
                            ("keys", pa.binary()), ("counts", pa.binary())])


def _pack(share: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    """A row of ascending keys and their counts; the steps between keys compress well."""
    return {"share": share, "size": len(keys),
            "keys": pa.compress(np.diff(keys, prepend=0).tobytes(), "zstd", asbytes=True),
            "counts": pa.compress(counts.astype(np.int64).tobytes(), "zstd", asbytes=True)}


def _unpack(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for row in rows.select(["size", "keys", "counts"]).to_pylist():
        keys, counts = (np.frombuffer(pa.decompress(row[c], 8 * row["size"], "zstd"), np.int64)
                        for c in ("keys", "counts"))
        yield np.cumsum(keys), counts


def _count_neighbours(known: Vocabulary, shares: int):
    """Counts each type's neighbours: key (2 * type + side) * n_types + neighbour, side 1 is before."""
    size = known.n_types

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for block in blocks(batch.column("text")):
                kinds = known.look_up(tokens(block))[2]
                before = np.concatenate([kinds[-1:], kinds[:-1]])  # an end token before the first
                pairs.append(before * size + kinds)
            if not pairs:
                continue
            pairs, n = np.unique(np.concatenate(pairs), return_counts=True)
            before, after = np.divmod(pairs, size)
            rows = []
            for own, side, other in ((before, 0, after), (after, 1, before)):
                share = (own % shares).astype(np.min_scalar_type(shares))
                order = np.argsort(share, kind="stable")
                keys, counts = ((2 * own + side) * size + other)[order], n[order]
                ends = np.cumsum(np.bincount(share, minlength=shares))
                for k, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                    if start < end:
                        by_key = np.argsort(keys[start:end], kind="stable")
                        rows.append(_pack(k, keys[start:end][by_key], counts[start:end][by_key]))
            yield from pa.Table.from_pylist(rows, _PACKED_SCHEMA).to_batches()
    return count


def _merge(rows: pa.Table) -> pa.Table:
    """One row of all that tasks counted for a share of the types."""
    keys, counts = (np.concatenate(c) for c in zip(*_unpack(rows), strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return pa.Table.from_pylist([_pack(rows["share"][0].as_py(), keys[first],
                                       np.add.reduceat(counts[order], first))], _PACKED_SCHEMA)


def _class_pairs(neighbours: DataFrame, group: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each other, for types sorted into classes by ``group``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes)
        for batch in batches:
            for keys, n in _unpack(batch):
                own, after = np.divmod(keys, len(group))
                one = own % 2 == 0
                total += np.bincount(group[own[one] >> 1].astype(np.int64) * classes + group[after[one]],
                                     n[one], len(total))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs].astype(np.int64))],
                                         ["pair", "n"])

    found = neighbours.mapInArrow(count, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).toArrow()
    return np.bincount(found.column("pair").to_numpy(), found.column("n").to_numpy(),
                       classes * classes).reshape(classes, classes)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _gains(table: np.ndarray, after: np.ndarray, before: np.ndarray, itself: np.ndarray) -> np.ndarray:
    """What the log-likelihood gains if a type joins each class.

    ``table`` counts class pairs without the type, ``after`` and ``before`` the classes next to it
    and ``itself`` how often it follows itself.  Leading dimensions are for several types.
    """
    now, itself = _xlogx(table), np.asarray(itself)[..., None]
    gain = (_xlogx(table + after[..., None, :]) - now).sum(-1)
    gain += (_xlogx(table + before[..., :, None]) - now).sum(-2)
    corner = np.diagonal(table, axis1=-2, axis2=-1)
    gain += (_xlogx(corner + after + before + itself) - _xlogx(corner + after)
             - _xlogx(corner + before) + _xlogx(corner))
    for side, sums in ((after, table.sum(-1)), (before, table.sum(-2))):
        gain -= _xlogx(sums + side.sum(-1, keepdims=True) + itself) - _xlogx(sums)
    return gain


def exchange_clustering(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Sort types into classes: each moves to where it raises the likelihood most, in turn.

    ``pairs[a, b]`` counts type b after type a.  Stops when a sweep moves nothing.
    """
    pairs = pairs.astype(float)
    order = np.argsort(-pairs.sum(0), kind="stable")
    group = np.zeros(len(pairs), np.int64)
    group[order] = np.minimum(np.arange(len(pairs)), classes - 1)
    hot = np.eye(classes)[group]
    table = hot.T @ pairs @ hot
    for _ in range(sweeps):
        moved = False
        for kind in order:
            old, itself = group[kind], pairs[kind, kind]
            after = np.bincount(group, pairs[kind], classes)
            before = np.bincount(group, pairs[:, kind], classes)
            after[old] -= itself
            before[old] -= itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            gain = _gains(table, after, before, itself)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else int(old)
            group[kind] = new
            moved |= new != old
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
        if not moved:
            break
    return group


def _best_classes(group: np.ndarray, table: np.ndarray, half: int):
    """For each type of one half, the class it fits best while all others stay where they are."""
    classes = len(table)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in _unpack(batch):
                own, other = np.divmod(keys, len(group))
                wanted = mix(own >> 1) % np.uint64(2) == half
                own, other, n = own[wanted], other[wanted], n[wanted]
                side, own = own & 1, own >> 1
                first = np.diff(own, prepend=-1) != 0
                place, kinds = np.cumsum(first) - 1, own[first]
                near = np.bincount((place * 2 + side) * classes + group[other], n,
                                   len(kinds) * 2 * classes).reshape(-1, 2, classes)
                itself = np.bincount(place, n * ((own == other) & (side == 0)), len(kinds))
                old = group[kinds].astype(np.int64)
                near[np.arange(len(kinds)), :, old] -= itself[:, None]
                new = old.copy()
                for start in range(0, len(kinds), 256):
                    part = slice(start, start + 256)
                    at, home = np.arange(len(old[part])), old[part]
                    after, before = near[part, 0], near[part, 1]
                    rest = np.repeat(table[None], len(at), 0)
                    rest[at, home] -= after
                    rest[at, :, home] -= before
                    rest[at, home, home] -= itself[part]
                    gain = _gains(rest, after, before, itself[part])
                    new[part] = np.where(gain.max(1) > gain[at, home] + 1e-6, gain.argmax(1), home)
                moved = new != old
                yield pa.RecordBatch.from_arrays([pa.array(kinds[moved]), pa.array(new[moved])],
                                                 ["type", "class"])
    return move


def _likelihood(table: np.ndarray) -> float:
    return _xlogx(table).sum() - _xlogx(table.sum(0)).sum() - _xlogx(table.sum(1)).sum()


def cluster_types(neighbours: DataFrame, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The class of each type, and how often each class follows each other.

    A sweep moves one half of the types at once and then the other, so that types that attract each other don't swap
    places for ever.  Stops when a sweep hardly raises the likelihood any more.
    """
    coarse = np.concatenate([SEEDS + known.endings, SEEDS + np.arange(ENDINGS + 1)])
    seeds = np.argsort(-known.counts, kind="stable")[:SEEDS]
    coarse[seeds] = np.arange(len(seeds))
    n_coarse = SEEDS + ENDINGS + 1
    group = exchange_clustering(_class_pairs(neighbours, coarse, n_coarse))[coarse].astype(np.uint8)
    table = _class_pairs(neighbours, group, CLASSES)
    for _ in range(SWEEPS):
        start = _likelihood(table)
        for half in (0, 1):
            moves = neighbours.mapInArrow(_best_classes(group, table, half), "type long, class long").toArrow()
            moved = group.copy()
            moved[moves.column("type").to_numpy()] = moves.column("class").to_numpy()
            follow = _class_pairs(neighbours, moved, CLASSES)
            if _likelihood(follow) > _likelihood(table):
                group, table = moved, follow
        if _likelihood(table) - start <= CONVERGED * abs(start):
            break
    return group, table


def class_tables(follow: np.ndarray, seen: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 of a class after another, and of a type within its class, both smoothed."""
    share = (follow.sum(0) + 1) / (follow.sum() + CLASSES)
    follow = (follow + 10 * share) / (follow.sum(1, keepdims=True) + 10)
    seen = seen + 1
    return np.log10(follow), np.log10(seen / np.bincount(group, seen, CLASSES)[group])


def _score(known: Vocabulary, group: np.ndarray, follow: np.ndarray, emit: np.ndarray):
    log_total = np.log10(known.n_tokens + known.n_distinct + 1)
    log_ending = np.log10(known.rare.sum(0) + 1)

    def score(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[], [], [], [], [], []]
        for block in blocks(texts):
            found = tokens(block)
            frequent, count, kinds = known.look_up(found)
            classes = group[kinds]
            before = np.concatenate([classes[-1:], classes[:-1]])
            word = np.log10(count + 1.0)
            model = follow[before, classes] + emit[kinds]
            model[~frequent] += word[~frequent] - log_ending[kinds[~frequent] - len(known.words)]
            rare = found.keys[~frequent]
            ends = np.concatenate([[0], np.cumsum(np.bincount(found.rows[~frequent], minlength=block.rows))])
            for column, values in zip(columns, (
                    np.bincount(found.rows, minlength=block.rows),
                    np.bincount(found.rows, frequent, block.rows).astype(np.int64),
                    np.bincount(found.rows, word - log_total, block.rows),
                    np.bincount(found.rows, model, block.rows)), strict=False):
                column.append(values)
            columns[4].append(rare)
            columns[5].append(np.diff(ends))
        counts = np.concatenate(columns[5]) if columns[5] else np.zeros(0, np.int64)
        rare = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
            pa.array(np.concatenate(columns[4]) if counts.size else np.zeros(0, np.int64)))
        flat = [pa.array(np.concatenate(c) if c else [], kind) for c, kind in zip(
            columns[:4], [pa.int64(), pa.int64(), pa.float64(), pa.float64()], strict=True)]
        return pa.StructArray.from_arrays([*flat, rare],
                                          ["n_tokens", "n_known", "base_score", "score", "rare"])
    return score


def score_corpus(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents that are not ``held_out`` and score all.

    Returns per row of ``docs``: doc_id, held_out, n_tokens, n_known (tokens that training texts
    have), train_tokens, base_score (log10 by word counts alone, one added to each) and score
    (log10 by the class model).  Null counts as an empty text, which is one end token.  A null
    ``held_out`` counts as false.
    """
    flagged = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = flagged.where("not held_out").select("text")
    counts = training.mapInArrow(_count_words, "word long, ending long, n long")
    counts = counts.groupBy("word", "ending").agg(F.sum("n").alias("n")).checkpoint()
    known = vocabulary(counts)
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    neighbours = training.mapInArrow(_count_neighbours(known, shares), _PACKED)
    neighbours = neighbours.groupBy("share").applyInArrow(_merge, _PACKED).checkpoint()
    group, follow = cluster_types(neighbours, known)
    seen = np.concatenate([known.counts, known.rare[0]])
    kind = "struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double,rare:array<bigint>>"
    scored = flagged.select("doc_id", "held_out", F.arrow_udf(
        _score(known, group, *class_tables(follow, seen, group)), kind)("text").alias("s"))
    scored = scored.select("doc_id", "held_out", "s.*").checkpoint()
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.explode("rare").alias("word")).join(
        counts.select("word", "n"), "word").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(known.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
