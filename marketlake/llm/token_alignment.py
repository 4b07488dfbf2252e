"""Aligns the tokens of two tokenizers over the same bytes of a text.

Both token sequences end at the same byte, so a text is one interval with a shared end.  An interval
is cut at a shared end near its middle, found by bisection among the other tokenizer's ends, and both
halves are treated alike; one without a shared end inside is a group.  All intervals of a batch take
each step together.

Tokens of a group are linked with each other.  How many documents link two token ids is counted over
the whole corpus, and tells a usual counterpart from a chance one.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import scratch_dir

#: How a byte-level vocabulary splits texts into words before it merges their bytes.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: No token of either vocabulary reaches over the space behind such a character.
_BEFORE_SPACE = re.compile(r"(?<=[\w!-~])(?= )")
_SPACE = "▁"
#: Probes near the middle before all ends of an interval are looked up at once.
_PROBES = 16
#: Groups with more links than this are reduced to distinct ids first.
_CROWDED = 4096
#: Characters of text handled at once, and tokens whose intervals are cut side by side.
_BLOCK_CHARS = 1 << 20
_BLOCK_TOKENS = 1 << 15


def _byte_level_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary: printable Latin-1
    characters for themselves, and those from U+0100 on for the other bytes in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenPair:
    """A byte-level vocabulary (A) and a SentencePiece one (B), and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        model = json.loads(byte_level)["model"]
        alphabet = _byte_level_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in model["vocab"].items()
                 if alphabet.keys() >= set(token) and not re.fullmatch(r"<\|\w+\|>", token)}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the merges are not in the order of the token ids")
        self.a = tiktoken.Encoding("byte_level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = _by_id({i: token for token, i in ranks.items()})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(r"[^▁]▁", name) for name in names):
            raise ValueError("pieces that reach over a space are not supported")
        self.b_bytes = _by_id({i: bytes([int(name[3:5], 16)]) if self.b.is_byte(i)
                               else name.replace(_SPACE, " ").encode() for i, name in enumerate(names)})
        self.space = self.b.piece_to_id(_SPACE)
        ids = [str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.labels = pa.array([i + mark for mark in (",", "|", ";", "") for i in ids])

    def encode(self, words: list[str]) -> tuple[_Tokens, _Tokens]:
        """The tokens of stretches of text that begin with a space."""
        b = self.b.encode([w[1:] for w in words], num_threads=1)  # it adds the space itself
        return (_Tokens.of(list(map(self.a.encode_ordinary, words)), self.a_bytes),
                _Tokens.of([ids or [self.space] for ids in b], self.b_bytes))


def _by_id(names: dict[int, bytes]) -> pa.Array:
    return pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.binary())


class _Tokens:
    """The token ids of many stretches of text one after the other, and how many each has."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, names: pa.Array):
        self.ids, self.counts, self.names = ids, counts, names

    @classmethod
    def of(cls, lists: list[list[int]], names: pa.Array) -> _Tokens:
        return cls(np.fromiter(chain.from_iterable(lists), np.int64),
                   np.fromiter(map(len, lists), np.int64, len(lists)), names)

    def take(self, which: np.ndarray, owner: np.ndarray, owners: int) -> _Tokens:
        """The chosen stretches joined into texts: ``owner`` is the text of each."""
        first = np.cumsum(self.counts) - self.counts
        counts = self.counts[which]
        within = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
        return _Tokens(self.ids[np.repeat(first[which], counts) + within],
                       np.bincount(owner, counts, owners).astype(np.int64), self.names)

    def only(self, filled: np.ndarray) -> _Tokens:
        """Without texts that have no tokens."""
        return _Tokens(self.ids, self.counts[filled], self.names)

    def ends(self) -> np.ndarray:
        """The byte at which each token ends, counted over all texts."""
        return np.cumsum(pc.binary_length(self.names).to_numpy()[self.ids], dtype=np.int64)

    def spell(self, words: list[bytes]) -> np.ndarray:
        """Whether the tokens of each stretch have exactly its bytes."""
        texts = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(self.counts)]), pa.int32()), self.names.take(pa.array(self.ids)))
        return pc.equal(pc.binary_join(texts, b""), pa.array(words, pa.binary())).to_numpy(zero_copy_only=False)


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where groups end, as numbers of A tokens, in order.

    ``a_ends`` and ``b_ends`` are ascending byte positions; ``last`` numbers the A tokens that end a
    text, where both meet.
    """
    def shared(at: np.ndarray) -> np.ndarray:
        return b_ends[np.searchsorted(b_ends, a_ends[at])] == a_ends[at]

    low, high = np.concatenate([[0], last[:-1] + 1]), last
    tried, groups = np.zeros(len(low), np.int64), []
    while len(low):
        inside = high - low  # the end at ``high`` is shared, those before it may be
        whole = tried >= inside
        groups.append(high[whole])
        for i in np.flatnonzero(~whole & (tried == _PROBES)).tolist():
            ends = np.arange(low[i], high[i])
            ends = ends[shared(ends)]
            whole[i] = True
            if len(ends):
                cut = ends[np.abs(ends - (low[i] + high[i]) // 2).argmin()]
                low, high = np.append(low, [low[i], cut + 1]), np.append(high, [cut, high[i]])
                tried, whole = np.append(tried, [0, 0]), np.append(whole, [False, False])
            else:
                groups.append(high[i:i + 1])
        low, high, tried = low[~whole], high[~whole], tried[~whole]
        inside = high - low
        going = tried < inside
        step = np.where(tried % 2, -(tried + 1) // 2, tried // 2)
        probe = low + (inside // 2 + step) % np.maximum(inside, 1)
        cut = going & shared(np.where(going, probe, high))
        tried = np.where(cut, 0, tried + going)
        low, high, tried = (np.concatenate([low, probe[cut] + 1]),
                            np.concatenate([np.where(cut, probe, high), high[cut]]),
                            np.concatenate([tried, np.zeros(int(cut.sum()), np.int64)]))
    return np.sort(np.concatenate(groups)) + 1 if groups else np.zeros(0, np.int64)


class _Groups:
    """The groups of some texts: where each ends among the tokens of A and B, and its text."""

    def __init__(self, a: _Tokens, b: _Tokens):
        a_ends, b_ends = a.ends(), b.ends()
        a_last, b_last = np.cumsum(a.counts), np.cumsum(b.counts)
        cuts, row = [np.zeros(0, np.int64)], 0
        while row < len(a_last):
            i, j = (a_last[row - 1], b_last[row - 1]) if row else (0, 0)
            end = max(row + 1, int(np.searchsorted(a_last, i + _BLOCK_TOKENS)))
            cuts.append(i + shared_cuts(a_ends[i:a_last[end - 1]], b_ends[j:b_last[end - 1]], a_last[row:end] - 1 - i))
            row = end
        self.a, self.b = a, b
        self.a_cut = np.concatenate(cuts)
        self.b_cut = np.searchsorted(b_ends, a_ends[self.a_cut - 1]) + 1
        self.n_a, self.n_b = np.diff(self.a_cut, prepend=0), np.diff(self.b_cut, prepend=0)
        self.text = np.searchsorted(a_last, self.a_cut)

    def written(self, labels: pa.Array) -> pa.Array:
        """Each text's groups: ids of A, a bar and ids of B, with semicolons between groups."""
        size = len(labels) // 4
        flat = np.empty(len(self.a.ids) + len(self.b.ids), np.int64)
        a_mark, b_mark = np.zeros(len(self.a.ids), np.int64), np.zeros(len(self.b.ids), np.int64)
        a_mark[self.a_cut - 1], b_mark[self.b_cut - 1] = 1, 2
        b_mark[np.cumsum(self.b.counts) - 1] = 3
        flat[np.arange(len(a_mark)) + np.repeat(self.b_cut - self.n_b, self.n_a)] = a_mark * size + self.a.ids
        flat[np.arange(len(b_mark)) + np.repeat(self.a_cut, self.n_b)] = b_mark * size + self.b.ids
        ends = np.concatenate([[0], np.cumsum(self.a.counts + self.b.counts)])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), labels.take(pa.array(flat))), "")

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct linked id pairs of each text: text, pair and how many token pairs it has."""
        base, per_text = len(self.b.names), len(self.a.names) * len(self.b.names)
        crowded = self.n_a * self.n_b > _CROWDED
        times = np.repeat(np.where(crowded, 0, self.n_b), self.n_a)
        left = np.repeat(np.repeat(self.text, self.n_a) * per_text + self.a.ids * base, times)
        first = np.repeat(np.repeat(self.b_cut - self.n_b, self.n_a), times)
        pairs, counts = np.unique(left + self.b.ids[first + np.arange(len(left)) - np.repeat(
            np.cumsum(times) - times, times)], return_counts=True)
        if crowded.any():
            found, n = [pairs], [counts]
            for g in np.flatnonzero(crowded).tolist():
                a, n_a = np.unique(self.a.ids[self.a_cut[g] - self.n_a[g]:self.a_cut[g]], return_counts=True)
                b, n_b = np.unique(self.b.ids[self.b_cut[g] - self.n_b[g]:self.b_cut[g]], return_counts=True)
                found.append((self.text[g] * per_text + a[:, None] * base + b).ravel())
                n.append(np.outer(n_a, n_b).ravel())
            pairs, which = np.unique(np.concatenate(found), return_inverse=True)
            counts = np.bincount(which, np.concatenate(n)).astype(np.int64)
        return pairs // per_text, pairs % per_text, counts


@lru_cache(maxsize=1)
def _token_pair(byte_level: str, pieces: bytes) -> TokenPair:
    return TokenPair(byte_level, pieces)


def _align(tokenizers: TokenPair, texts: list[str], digests_only: bool) -> dict[str, pa.Array]:
    """The columns of _ALIGNED, but doc_id and block, for some texts."""
    rows = [i for i, t in enumerate(texts) if t]
    split = [_BEFORE_SPACE.split(" " + texts[i]) for i in rows]
    index: dict[str, int] = {}
    which = np.fromiter((index.setdefault(w, len(index)) for words in split for w in words), np.int64)
    owner = np.repeat(np.array(rows, np.int64), list(map(len, split)))
    words = list(index)
    a, b = tokenizers.encode(words)
    spelt = [w.encode() for w in words]
    exact = np.ones(len(texts), bool)
    exact[owner[~(a.spell(spelt) & b.spell(spelt))[which]]] = False
    which, owner = which[exact[owner]], owner[exact[owner]]
    a, b = a.take(which, owner, len(texts)), b.take(which, owner, len(texts))
    filled = np.flatnonzero(a.counts)
    groups = _Groups(a.only(filled), b.only(filled))
    text, pairs, times = groups.links()
    written = np.full(len(texts), "", object)
    written[filled] = groups.written(tokenizers.labels).to_pylist()
    if digests_only:
        written[filled] = [hashlib.sha256(t.encode()).hexdigest() for t in written[filled]]
    ends = np.concatenate([[0], np.cumsum(np.bincount(filled[text], minlength=len(texts)))])
    return {
        "n_a": pa.array(a.counts), "n_b": pa.array(b.counts),
        "n_groups": pa.array(np.bincount(filled[groups.text], minlength=len(texts))),
        "n_links": pa.array(np.bincount(filled[text], times, len(texts)).astype(np.int64)),
        "groups": pa.array(written, pa.string()),
        "pairs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs)),
        "times": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times))}


_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "block long, pairs array<long>, times array<long>")
_SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"


def _aligner(byte_level: str, pieces: bytes, digests_only: bool) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _token_pair(byte_level, pieces)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            row = 0
            while row < len(ends):
                upto = (ends[row - 1] if row else 0) + _BLOCK_CHARS
                end = max(int(np.searchsorted(ends, upto, "right")), row + 1)
                part = batch.slice(row, end - row)
                columns = _align(tokenizers, part["text"].to_pylist(), digests_only)
                columns = {"doc_id": part["doc_id"]} | columns | {"block": pa.array([block] * len(part), pa.int64())}
                yield pa.RecordBatch.from_pydict(columns).select(
                    [f.strip().split(" ")[0] for f in _ALIGNED.split(",")])
                row, block = end, block + 1
    return align


def _score(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up a block's pairs: the documents that link each, and whether its A id has no better one."""
    pairs, times = docs["pairs"].combine_chunks(), docs["times"].combine_chunks().flatten().to_numpy()
    order = np.argsort(counts["pair"].to_numpy())
    at = order[np.searchsorted(counts["pair"].to_numpy(), pairs.flatten().to_numpy(), sorter=order)]
    row = np.repeat(np.arange(len(docs)), pc.list_value_length(pairs).to_numpy())
    sums = {"n_best": times * counts["best"].to_numpy()[at], "count_sum": times * counts["n"].to_numpy()[at]}
    out = docs.drop_columns(["block", "pairs", "times"])
    for name, values in sums.items():
        total = np.zeros(len(docs), np.int64)
        np.add.at(total, row, values)
        out = out.append_column(name, pa.array(total))
    return out


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str,
                 digests_only: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its aligned tokens.

    A is the byte-level vocabulary, applied to a space and the text, and B the SentencePiece one, which
    adds the space.  ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` the token
    pairs that share a group.  ``groups`` lists ids as ``a,a|b;a|b,b``, or holds the SHA-256 of that
    text with ``digests_only``.  ``count_sum`` adds up, over all links, how many documents link the two
    ids, and ``n_best`` counts links that no other id links its A id in more documents.
    Null and empty texts, and texts that one vocabulary doesn't spell exactly, have zeros and ''.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        byte_level, pieces = a.read(), b.read()
    align = _aligner(byte_level, pieces, digests_only)
    size = sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()
    folder = scratch_dir(docs.sparkSession, "token-alignment")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED).write.parquet(folder)
    aligned = docs.sparkSession.read.parquet(folder)
    pairs = aligned.select(F.col("block").alias("user"), F.explode("pairs").alias("pair"))
    most = F.max("n").over(Window.partitionBy("a"))
    counts = pairs.groupBy("pair").agg(F.count("*").alias("n")).withColumn("a", F.floor(F.col("pair") / size))
    counts = counts.select("pair", "n", (F.col("n") == most).cast("long").alias("best"))
    used = pairs.distinct().join(counts, "pair")
    scored = aligned.where("n_links > 0").groupBy("block").cogroup(used.groupBy("user")).applyInArrow(_score, _SCORED)
    none = F.lit(0).cast("long")
    rest = aligned.where("n_links = 0").drop("block", "pairs", "times")
    return scored.union(rest.select("*", none, none))
