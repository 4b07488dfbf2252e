"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, names, numbers and credentials below are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import (class_model, decontamination, kneser_ney, line_dedup, pii, quality_rules,
                            secrets, sentencepieces, simhash, toxicity)
from marketlake.session import checkpoint_root

PROSE = ("the river runs past old mills and quiet fields where people walk in the evening and talk "
         "about rain, bread and the price of wool before the bells call them home again").split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(PROSE, n))


ODD = [None, "", " \n\t ", "x", "é😀 ▁ü", "a\x00b\r\n\nc", "w" * 5000]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Stores (doc_id, text) rows, with a column that clashes with the operators' own names."""
    checkpoint_root(spark)

    def store(texts, ids=None):
        rows = list(zip(ids or range(len(texts)), texts, strict=True))
        path = str(tmp_path_factory.mktemp("docs") / "t")
        spark.createDataFrame(rows, "doc_id long, text string").withColumn(
            "row", F.lit("clash")).withColumn("lang", F.lit("en")).coalesce(1).write.parquet(path)
        return spark.read.parquet(path)
    return store


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_personal_data(stored):
    found = by_id(pii.pii_report(stored([
        "a@b.com_x@y.zz x@y 10.0.0.256 é 1.2.3.4", "4111 1111 1111 1111, 4111-1111-1111-1112",
        "+1 (555) 123-4567 +12", "iban GB82 WEST 1234 5698 7654 32", "order 555 123-4567",
        "phone 555 123-4567", *ODD])))
    assert [found[i]["spans"] for i in range(6)] == [
        "email:0:7,email:7:14,ip:32:39", "card:0:19", "phone:0:17", "iban:5:32", "", "local:6:18"]
    assert found[0]["base_sha256"] == hashlib.sha256(found[0]["spans"].encode()).hexdigest()
    assert all(found[i]["spans"] == "" for i in range(6, 13))


def test_secrets(stored):
    docs = stored([f"token = \"{hashlib.sha256(b'%d' % i).hexdigest()}\" {prose(i, 50)}" for i in range(30)]
                  + ["password=a token=token:abcdefg Api_Key: 'xyz1234'", "see 7f3a9c1e5b2d8f4a6c0e9b7d here",
                     "key q8f3k2m9x4b7v1c6z5n0", *ODD])
    model = secrets.train_random_strings(secrets.labelled_samples(docs))
    found = by_id(secrets.secrets_report(docs, model))
    assert found[30]["spans"] == "assign:31:48"
    assert found[31]["spans"] == "hex:4:28"
    assert found[32]["n_assign"] == found[32]["n_hex"] == 0
    assert all(found[i]["spans"] == "" for i in range(33, 40))


def test_random_strings_of_letters_alone(spark, stored):
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    draw = np.random.default_rng(4).choice
    made_up = ["".join(draw([*letters, *"0123456789"], 32)) for _ in range(500)]  # not real keys
    plain = [*PROSE, *map(str.upper, PROSE), *map(str.title, PROSE), "and-where-people"] * 50
    samples = [(t, True) for t in made_up] + [(w, False) for w in plain]
    model = secrets.train_random_strings(spark.createDataFrame(samples, "token string, is_random boolean"))
    key = "".join(draw([*letters], 20))
    found = by_id(secrets.secrets_report(stored([
        f"a {key}", "theriverrunspastoldmills", "quiet-fields-where-people-walk", "1234567890123456789"]), model))
    assert [found[i]["spans"] for i in range(4)] == ["random:2:22", "", "", ""]


def test_quality_counts_and_verdict(stored):
    texts = [prose(i, 60) for i in range(40)] + ["%%% ".join(PROSE * 3)] * 3 + ["a b c d e f g h " * 5, *ODD]
    found = by_id(quality_rules.judge_quality(stored(texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1
                   for j in range(8)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(covered))
    assert all(found[i]["kept"] for i in range(40))
    assert not any(found[i]["kept"] for i in range(40, len(texts)))


def test_near_duplicates_match_all_pairs(stored):
    base = prose(1, 400).split()
    texts = [prose(i, 80) for i in range(20)] + [" ".join(base)] * 3
    texts += [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 400, 8)] + ODD
    docs = stored(texts)
    found = by_id(simhash.near_duplicates(docs))
    prints = [simhash.simhash((t or "").encode()) & (2**64 - 1) for t in texts]
    group = list(range(len(texts)))
    for _ in group:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    kept = simhash.without_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert kept.columns == docs.columns


def test_toxicity_on_unseen_documents(spark, stored):
    texts = [prose(i, 60) + (" you vile rotten villain" if i % 3 == 0 else "") for i in range(120)]
    docs = stored(texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(80)], "doc_id long, toxic int")
    found = by_id(docs.select("doc_id", toxicity.train(docs, labels).score("text").alias("score")))
    assert all((found[i]["score"] >= 0.5) == (i % 3 == 0) for i in range(80, 120))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = toxicity.train(docs, labels.where("false"))
    assert docs.select(nothing.score("text").alias("s")).distinct().first()["s"] == 0.5


def test_pieces_equal_the_library(stored):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [prose(i, 40).title() + "\n\n  " + prose(i, 5) for i in range(20)] + ODD
    found = by_id(sentencepieces.encode_documents(stored(texts), file))
    library = sentencepieces.sentencepiece.SentencePieceProcessor(model_file=file)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert (found[i]["decoded"], found[i]["library_differs"]) == (library.decode(ids), 0)


def test_decontamination(spark, stored):
    item = prose(7, 30)
    edited = item[:40] + "zz" + item[41:90] + item[92:]
    docs = stored([f"{prose(1, 50)} {item.upper()} {prose(2, 9)}", edited, item[:60], prose(3, 90), *ODD])
    bench = spark.createDataFrame([(5, item), (6, None), (7, ""), (None, item)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_contamination(docs, bench).collect()}
    assert {i: r["edits"] for i, r in found.items()} == {0: 0, 1: 4}
    assert decontamination.without_contamination(docs, bench).count() == 2 + len(ODD)
    assert decontamination.edit_distance("kitten", "a sitting cat", 6) == 2


def test_kneser_ney_sums_to_one_and_separates(spark, stored):
    docs = stored([prose(i, 80) for i in range(60)] + ["#!? 0x9 ^^ {}" * 20, None, ""])
    rows = kneser_ney.probabilities(docs.where("text is not null").select("text")).toPandas()
    table = kneser_ney.NgramTable(rows["key"].to_numpy(), rows["value"].to_numpy(np.float32))
    for history in (b"\n\n\n\n", b" the", b"zzzz"):
        codes = np.array([int.from_bytes(history + bytes([i]), "big") for i in range(256)], np.int64)
        assert np.exp(kneser_ney.log_probabilities(table, codes)).sum() == pytest.approx(1, abs=1e-4)
    trusted = spark.range(40).withColumnRenamed("id", "doc_id")
    found = by_id(kneser_ney.classify_quality(docs, trusted))
    assert sum(found[i]["kept"] for i in range(60)) >= 54
    assert not any(found[i]["kept"] for i in (60, 61, 62))


def test_class_model_counts(stored):
    texts = [prose(i, 50) for i in range(30)] + ["The unseenword", *ODD]
    found = by_id(class_model.score_corpus(stored(texts), F.col("doc_id") >= 20))
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts = collections.Counter(w for t in tokens[:20] for w in t)
    total = sum(counts.values())
    for i, text in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(text), sum(w in counts for w in text))
        assert found[i]["train_tokens"] == total and found[i]["score"] < 0


def test_class_model_clusters_words_beyond_the_most_frequent(stored):
    # Made-up words: nouns follow "the" and verbs follow "to"; the rarer ones all end alike.
    nouns = [f"n{i}" for i in range(600)] * 12 + [f"noun{i}ing" for i in range(20)] * 6
    verbs = [f"v{i}" for i in range(600)] * 12 + [f"verb{i}ing" for i in range(20)] * 6
    draw = np.random.default_rng(1).permutation
    told = [f"the {n} to {v}" for n, v in zip(draw(nouns), draw(verbs), strict=True)]
    texts = [" ".join(told[i::20]) for i in range(20)]
    tried = ["the noun3ing to verb4ing", "the verb4ing to noun3ing"]
    found = by_id(class_model.score_corpus(stored(texts + tried), F.col("doc_id") >= 20))
    assert found[20]["score"] > found[21]["score"] + 1


def test_account_number_beside_an_invoice(stored):
    found = by_id(pii.pii_report(stored(["invoice GB82 WEST 1234 5698 7654 32", "invoice GB82 WEST 1234 5698 7654 33"])))
    assert [found[i]["spans"] for i in range(2)] == ["iban:8:35", ""]


def test_repeated_lines(stored):
    line = prose(3, 40)
    near = line.replace("river", "stream", 1).replace("wool", "flax", 1)
    docs = stored([f"{prose(5, 30)}\n{line}\n", f"{near}\n\n{prose(6, 30)}", f"{line}\n{line}", *ODD])
    found = by_id(line_dedup.line_report(docs))
    assert [found[i]["removed_lines"] for i in range(3)] == [[], [0], [0, 1]]
    shorter = line_dedup.without_repeated_lines(docs)
    texts = {r["doc_id"]: r["text"] for r in shorter.collect()}
    assert texts[1] == "\n" + prose(6, 30) and texts[2] == "" and len(texts) == 3 + len(ODD)
    assert shorter.columns == docs.columns


def test_line_groups_match_all_pairs(stored):
    words, lines = prose(11, 60).split(), []
    for k in range(30):  # each line is close to the next one only
        words[2 * k] = f"changed{k}"
        lines.append(" ".join(words))
    lines += [" ".join([*words[:35], *prose(100 + k, 25).split()]) for k in range(12)]
    sets = [{line[i:i + 5] for i in range(len(line))} for line in lines]
    group = list(range(len(lines)))
    for _ in group:
        group = [min(group[j] for j, b in enumerate(sets) if len(a & b) >= 0.8 * len(a | b)) for a in sets]
    found = by_id(line_dedup.line_report(stored(lines)))
    assert [found[i]["n_removed"] for i in range(len(lines))] == [int(g != i) for i, g in enumerate(group)]


def test_lines_with_scattered_typos_are_found(stored):
    rng = np.random.default_rng(8)
    lines = []
    for _ in range(200):  # made-up lines, each followed by a copy with three changed letters
        line = " ".join("".join(rng.choice([*"abcdefghijklmnopqrst"], 6)) for _ in range(22))
        near = [*line]
        for at in (20, 70, 120):
            near[at + int(rng.integers(20))] = "z"
        lines += [line, "".join(near)]
    sets = [{line[i:i + 5] for i in range(len(line))} for line in lines]
    alike = [len(a & b) / len(a | b) for a, b in zip(sets[::2], sets[1::2], strict=True)]
    assert 0.8 <= min(alike) and max(alike) < 0.85
    found = by_id(line_dedup.line_report(stored(lines)))
    assert sum(found[i]["n_removed"] for i in range(len(lines))) >= 198


def test_no_rows(stored):
    empty = stored([None]).where("doc_id < 0")
    assert line_dedup.line_report(empty).count() == simhash.near_duplicates(empty).count() == 0
    assert class_model.score_corpus(empty, F.lit(False)).count() == 0
    assert quality_rules.judge_quality(empty).count() == 0


def test_every_trusted_document_trains_the_quality_model(spark):
    ids = spark.range(5200).select(F.col("id").alias("doc_id"))
    last = ids.orderBy(F.xxhash64("doc_id").desc()).first()[0]
    text = F.when(F.col("doc_id") == last, "zqxj" * 50).otherwise("plain words")
    docs = ids.select("doc_id", text.alias("text"), F.lit("en").alias("lang"))
    found = kneser_ney.classify_quality(docs, ids).where(F.col("doc_id") == last).first()
    assert found["perplexity"] < 20


def test_fine_sketches_rule_out_lines_that_are_half_alike(spark):
    words = [f"word{i * 7919 % 1000}" for i in range(100)]
    lines = [" ".join(words), " ".join([*words[:97], "others"]), " ".join([*words[:50], *words[:49:-1]])[::-1]]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").coalesce(1)
    fine = {r["line_id"]: r["fine"] for r in rows.mapInArrow(line_dedup._sign, line_dedup._SIGNATURE).collect()}
    pairs = spark.createDataFrame([(fine[0], fine[1]), (fine[0], fine[2])], "a array<long>, b array<long>")
    assert [r[0] for r in pairs.select(line_dedup._close_in_detail("a", "b")).collect()] == [True, False]


@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_only_texts_in_doubt_are_joined_with_trusted_ids(spark, stored, monkeypatch, bits):
    monkeypatch.setattr(line_dedup, "BITMAP_BITS", bits)
    docs = stored([f"text {i}" for i in range(300)])
    texts = kneser_ney.texts_of(docs, spark.range(0, 600, 7).toDF("trusted_id"))
    assert sorted(r.text for r in texts.collect()) == sorted(f"text {i}" for i in range(0, 300, 7))
    tree = texts._jdf.queryExecution().optimizedPlan().toString()
    joined = tree[tree.index("= trusted_id"):]
    assert "Filter coalesce" in joined[:joined.index("parquet")]  # the bitmaps' filter is below the join
