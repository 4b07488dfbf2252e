"""Token alignment, vector links and spelling variants against brute force.

All texts and vectors below are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import spelling, token_alignment, vector_links
from marketlake.session import checkpoint_root

ODD = [None, "", " ", " \n\t ", "x ", "  x", "é😀 ▁ü", "a\x00b\r\n\nc", "w" * 5000, "日本語 text 日本語 ", "=" * 3000,
       "<s> </s> <|endoftext|>", "don't  it's so　wide and ﬁne", "\x1c a\x85 b ﻿ c", "0123456789 " * 40]


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    checkpoint_root(spark)


def token_bytes(name: str) -> bytes:
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return bytes(ord(c) if ord(c) < 256 else hidden[ord(c) - 256] for c in name)


def test_token_alignment_matches_pairwise_links(spark, data_dir):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    docs = spark.read.parquet(str(data_dir / "sf0.001/documents.parquet"))
    texts = ODD + [r["text"] for r in docs.where("n_chars < 3000").orderBy("doc_id").limit(60).collect()]
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    groups, links, documents = {}, {}, collections.Counter()
    for i, text in enumerate(texts):
        groups[i], links[i] = [], collections.Counter()
        if not text:
            continue
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        names = ([token_bytes(a.id_to_token(t)) for t in ids[0]],
                 [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t)
                  else b.id_to_piece(t).replace("▁", " ").encode() for t in ids[1]])
        if any(b"".join(n) != (" " + text).encode() for n in names):
            continue
        ends = [np.cumsum(list(map(len, n))).tolist() for n in names]
        before = 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            sides = [[t for t, e in zip(ids[k], ends[k], strict=True) if before < e <= cut] for k in (0, 1)]
            groups[i].append(sides)
            links[i].update((x, y) for x in sides[0] for y in sides[1])
            before = cut
        documents.update(links[i].keys())
    best = collections.Counter()
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("block", F.lit("clash"))
    found = {r["doc_id"]: r for r in token_alignment.align_tokens(rows, *files).collect()}
    digests = {r["doc_id"]: r["groups"] for r in token_alignment.align_tokens(rows, *files, digests_only=True).collect()}
    assert len(found) == len(texts) and sum(not g for g in groups.values()) >= 3
    for i in range(len(texts)):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups[i])
        assert found[i]["groups"] == written
        assert digests[i] == (hashlib.sha256(written.encode()).hexdigest() if written else "")
        assert [found[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] == [
            sum(len(g[0]) for g in groups[i]), sum(len(g[1]) for g in groups[i]), len(groups[i]),
            sum(links[i].values()), sum(n for p, n in links[i].items() if documents[p] == best[p[0]]),
            sum(n * documents[p] for p, n in links[i].items())]


def test_cuts_are_all_shared_ends():
    draw = np.random.default_rng(1)
    for size in (1, 2, 50, 3000):
        a, b = (np.unique(np.append(draw.integers(1, size * 9, size * 2), size * 9)) for _ in range(2))
        a, b = np.append(a[a < size], size * 9), np.append(b[b < size], size * 9)  # nothing shared behind
        a = np.unique(np.concatenate([a, np.arange(size + 1, size * 8, 2)]))
        b = np.unique(np.concatenate([b, np.arange(size + 2, size * 8, 2)]))
        b = b[~np.isin(b, np.arange(size + 1, size * 8, 2))]
        cuts = token_alignment.shared_cuts(a, b, np.array([len(a) - 1]))
        assert np.array_equal(a[cuts - 1], np.intersect1d(a, b))


def test_linked_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((300, 24))
    near = base[:100] + draw.standard_normal((100, 24)) * draw.uniform(0.1, 0.7, (100, 1))
    crowd = base[0] + draw.standard_normal((1500, 24)) * 0.05
    vectors = np.concatenate([base, near, crowd, base[5:6].repeat(40, 0), base[:20] * 7, [[0.0] * 24]])
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    for _ in range(50):
        group = np.minimum(group, np.where(linked, group, len(vectors)).min(axis=1))
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [1.0] * 3]
    rows += [(len(rows) + i, v, "clash") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    found = vector_links.linked_vectors(table, passes=12).toPandas().sort_values("vec_id")
    assert found.vec_id.tolist() == list(range(len(rows)))
    assert found.component_id.tolist() == group.tolist() + list(range(len(vectors), len(rows)))
    assert (found.kept == (found.vec_id == found.component_id)).all()
    counts = linked.sum(axis=1)
    assert (found.n_links[:len(vectors)] <= counts).all() and (found.n_links[len(vectors):] == 0).all()
    assert found.n_links.sum() >= 0.99 * counts.sum()
    assert vector_links.linked_vectors(table.limit(0)).count() == 0


def test_passes_grow_slowly():
    assert vector_links.passes_needed(0) == vector_links.passes_needed(1000) == 1
    assert vector_links.passes_needed(50_000) < vector_links.passes_needed(10**9) < 150


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    stems = ["mountain", "Überraschung", "straßenbahn", "evening", "callings", "fallings", "ballings", "aaaaaaaa"]
    texts = [None, "", "short words only", "a" * 3000 + " mountaineering" * 3]
    for i in range(600):
        word = stems[min(int(draw.exponential(1.5)), len(stems) - 1)]
        at = int(draw.integers(len(word)))
        if i % 7 == 0:
            word = word[:at] + "abcxyzéÉ"[i % 8] + word[at + i // 7 % 2:]
        texts.append(f"{word} {word.upper()}, {word}!" * (1 + i % 3))
    texts += ["evening " * 4000, "eveninges " * 300, "eveningest " * 25, "eveningestx " * 2]
    counts = collections.Counter()
    for i, text in enumerate(texts):
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("word", F.lit("clash"))
    found = {r["word"]: r for r in spelling.spelling_variants(rows).collect()}
    assert found.keys() == words.keys() and len(words) > 60
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        r = found[w]
        assert (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) == (
            n, len(near[w]), form[w], words.get(form[w]), root)
    assert spelling.spelling_variants(rows.limit(0)).count() == 0
