"""Encoding and decoding with a merge-type SentencePiece vocabulary.

The encoder keeps an agenda of adjacent symbol pairs in the order of vocabulary scores, then of
positions, and merges the first pair until none is left.  Characters outside the vocabulary become
byte pieces.  Where no piece of the vocabulary spans a word border, each distinct word of an Arrow
batch is encoded once, all words side by side, and compared with the sentencepiece library; the
library's ids win should they ever differ.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.textblocks import hash_segments, mix

SPACE = "▁"
#: Text that a task encodes at once; each character takes some 100 bytes meanwhile.
BLOCK_CHARS = 1 << 19
#: Longer words are merged one by one, with a heap as their agenda.
LONG_WORD = 48
_ENCODED = "struct<n_tokens:bigint,ids:binary,decoded:string,library_differs:bigint>"
_DIGESTS = ("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string,"
            "library_differs:bigint>")


class MergeEncoder:
    """Encodes texts with the merges of one serialized vocabulary model."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        self.pieces = {lib.id_to_piece(i).replace(SPACE, " "): (-lib.get_score(i), i)
                       for i in range(lib.get_piece_size())
                       if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)
                               or lib.is_unused(i))}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.words_apart = not any(re.search(r"[^ ] |.\n|\n.", p, re.DOTALL) for p in self.pieces)
        self.differing = 0
        names = list(self.pieces)
        number = {name: i for i, name in enumerate(names)}
        self.piece_id = np.array([self.pieces[n][1] for n in names], np.uint32)
        self.symbol = np.full(0x110000, -1, np.int64)
        for name, i in number.items():
            if len(name) == 1:
                self.symbol[ord(name)] = i
        self.char_values = mix(np.arange(1, 0x110001, dtype=np.uint64))
        ranks = {s: r for r, s in enumerate(sorted({v[0] for v in self.pieces.values()}))}
        pairs = [(number[p[:k]] << 20 | number[p[k:]], ranks[self.pieces[p][0]], number[p])
                 for p in names for k in range(1, len(p)) if p[:k] in number and p[k:] in number]
        self.keys, self.ranks, self.merged = np.array(sorted(pairs), np.int64).reshape(-1, 3).T
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * 0x9E3779B1 >> 12) & ((1 << 22) - 1)

    def merge(self, word: str) -> list[int]:
        """The ids of one stretch of text, in which spaces stand for themselves."""
        pieces = self.pieces
        symbols: list[str | None] = list(word)
        n = len(symbols)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(pieces[pair][0], i, i + 1, pair) for i in range(n - 1)
                  if (pair := symbols[i] + symbols[i + 1]) in pieces]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            a, b = symbols[left], symbols[right]
            if a is None or b is None or following[left] != right or len(a) + len(b) != len(pair):
                continue
            symbols[left], symbols[right] = pair, None
            after, before = following[right], previous[left]
            following[left] = after
            if after < n:
                previous[after] = left
                if (longer := pair + symbols[after]) in pieces:
                    heappush(agenda, (pieces[longer][0], left, after, longer))
            if before >= 0 and (longer := symbols[before] + pair) in pieces:
                heappush(agenda, (pieces[longer][0], before, left, longer))
        ids: list[int] = []
        for symbol in symbols:
            if symbol in pieces:
                ids.append(pieces[symbol][1])
            elif symbol is not None:
                ids.extend(self.bytes[b] for b in symbol.encode())
        return ids

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which entry of the merge table each pair of symbols is, or -1."""
        keys = left << 20 | right
        out = np.full(len(keys), -1, np.int64)
        at = np.flatnonzero(self.maybe[self._slot(keys)])
        keys = keys[at]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        out[at] = np.where(self.keys[found] == keys, found, -1)
        return out

    def merge_all(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words side by side; returns ids and the word of each.

        Each pass takes the first agenda entry of every word, by score and then by position,
        merges it and renews the entries beside it.  Words without an entry are done.
        """
        ids, owners = [], []
        pair = np.full(len(symbols), -1, np.int64)  # of a symbol and the next one
        same = np.flatnonzero(owner[:-1] == owner[1:])
        pair[same] = self._pairs(symbols[same], symbols[same + 1])
        while len(symbols):
            at = np.flatnonzero(pair >= 0)
            word = owner[at]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            if len(first) < len(np.flatnonzero(np.diff(owner, prepend=-1))):
                active = np.zeros(int(owner[-1]) + 1, bool)
                active[word] = True
                rest = active[owner]
                ids.append(self.piece_id[symbols[~rest]])
                owners.append(owner[~rest])
                symbols, owner, pair = symbols[rest], owner[rest], pair[rest]
                if not len(at):
                    break
                at = np.flatnonzero(pair >= 0)
            best = np.minimum.reduceat(self.ranks[pair[at]] << 32 | at, first) & ((1 << 32) - 1)
            symbols[best] = self.merged[pair[best]]
            rest = np.ones(len(symbols), bool)
            rest[best + 1] = False
            best -= np.arange(len(best))  # one symbol went in each earlier word
            symbols, owner, pair = symbols[rest], owner[rest], pair[rest]
            for left in (best, best[best > 0] - 1):
                inside = left[left + 1 < len(owner)]
                pair[left] = -1
                inside = inside[owner[inside] == owner[inside + 1]]
                pair[inside] = self._pairs(symbols[inside], symbols[inside + 1])
        if not ids:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(ids)[order], owner[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has; checked against the library."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, owner = self.symbol[codes], np.repeat(np.arange(len(words)), lengths)
        alone = lengths > LONG_WORD
        alone[owner[symbols < 0]] = True
        side_by_side = ~alone[owner]
        ids, owner = self.merge_all(symbols[side_by_side], owner[side_by_side])
        counts = np.bincount(owner, minlength=len(words))
        if alone.any():
            by_hand = {i: self.merge(words[i]) for i in np.flatnonzero(alone).tolist()}
            ids = np.concatenate([ids, np.fromiter(chain(*by_hand.values()), np.uint32)])
            owner = np.concatenate([owner, np.repeat(list(by_hand), list(map(len, by_hand.values())))])
            ids, counts = ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))
        # The library itself puts a space before a text; a word without one follows a line break.
        texts = [w[1:] if w[0] == " " and len(w) > 1 else "\n" + w for w in words]
        lead = len(self.library.encode("\n"))
        theirs = [x if t[0] != "\n" else x[lead:]
                  for t, x in zip(texts, self.library.encode(texts, num_threads=1), strict=True)]
        flat = np.fromiter(chain.from_iterable(theirs), np.uint32)
        sizes = np.fromiter(map(len, theirs), np.int64, len(words))
        if not (np.array_equal(sizes, counts) and np.array_equal(flat, ids)):
            self.differing += 1
        return flat, sizes

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, without begin and end ids."""
        if not self.words_apart:
            return self._encode_whole(texts.to_pylist())
        texts = pc.replace_substring(texts, SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
        joined = "".join(texts.to_pylist())
        if not joined:
            return [np.zeros(0, np.uint32)] * len(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        space, line = codes == 32, codes == 10
        begins = line.copy()
        begins[1:] |= line[:-1] | (space[1:] & ~space[:-1])
        row_starts = np.concatenate([[0], ends[:-1]])
        begins[row_starts[row_starts < len(codes)]] = True
        starts = np.flatnonzero(begins)
        stops = np.append(starts[1:], len(codes))
        _, index, which = np.unique(hash_segments(codes, starts, stops, self.char_values),
                                    return_index=True, return_inverse=True)
        ids, sizes = self.encode_words(
            [joined[a:b] for a, b in zip(starts[index].tolist(), stops[index].tolist(), strict=True)])
        first = np.cumsum(sizes) - sizes
        counts = sizes[which]
        upto = np.cumsum(counts)
        flat = ids[np.repeat(first[which] - (upto - counts), counts) + np.arange(int(upto[-1]))]
        borders = np.concatenate([[0], upto])[np.searchsorted(starts, np.append(row_starts, len(codes)))]
        return [flat[a:b] for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True)]

    def _encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        """For vocabularies whose pieces span words: each text is one stretch."""
        out = []
        for text, ids in zip(texts, self.library.encode(texts, num_threads=1), strict=True):
            self.differing += ids != (self.merge(" " + text.replace(SPACE, " ")) if text else [])
            out.append(np.array(ids, np.uint32))
        return out


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> MergeEncoder:
    return MergeEncoder(model)


def _parts(texts: pa.Array):
    """Slices of at most BLOCK_CHARS characters, or one longer text."""
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        upto = (ends[row - 1] if row else 0) + BLOCK_CHARS
        end = max(int(np.searchsorted(ends, upto, "right")), row + 1)
        yield texts.slice(row, end - row)
        row = end


def encoded(text: str | Column, model_file: str, digests_only: bool = False) -> Column:
    """A struct per text: number of ids, the ids, the text decoded from them by the library, and
    whether the library encoded some word of its batch otherwise (0 unless the two disagree).

    ``ids`` holds little-endian unsigned 32-bit integers with the begin and end ids.  With
    ``digests_only`` the ids and the decoded text are replaced by their SHA-256 in lowercase hex.
    Null counts as an empty text, which has just the begin and end ids.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        counts, ids, decoded, differing = [], [], [], []
        for part in _parts(texts.fill_null("")):
            before = encoder.differing
            for row in encoder.encode(part):
                full = [encoder.begin, *row.tolist(), encoder.end]
                packed = np.array(full, "<u4").tobytes()
                plain = encoder.library.decode(full)
                counts.append(len(full))
                ids.append(hashlib.sha256(packed).hexdigest() if digests_only else packed)
                decoded.append(hashlib.sha256(plain.encode()).hexdigest() if digests_only else plain)
            differing += [int(encoder.differing > before)] * len(part)
        suffix = "_sha256" if digests_only else ""
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids, pa.string() if digests_only else pa.binary()),
             pa.array(decoded, pa.string()), pa.array(differing, pa.int64())],
            ["n_tokens", "ids" + suffix, "decoded" + suffix, "library_differs"])

    return F.arrow_udf(encode, _DIGESTS if digests_only else _ENCODED)(text)


def encode_documents(docs: DataFrame, model_file: str, digests_only: bool = False) -> DataFrame:
    """One row per row of ``docs``: its doc_id and the fields of :func:`encoded`."""
    rows = docs.select("doc_id", encoded("text", model_file, digests_only).alias("found"))
    return rows.select("doc_id", "found.*")
