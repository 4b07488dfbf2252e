"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), stored as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (class_model, decontamination, kneser_ney, line_dedup, pii, quality_rules,
                            secrets, sentencepieces, simhash, spelling, token_alignment, toxicity,
                            vector_links)
from marketlake.session import checkpoint_root

TOKENIZER_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the corpus tables.  Also names the session's checkpoint folder where none is set."""
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _held_out(parts: int, part: int):
    return F.expr(f"coalesce(crc32(cast(doc_id as string)) % {parts} = {part}, false)")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.pii_report(read(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat a line of the corpus, exactly or nearly."""
    return line_dedup.line_report(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the quality verdict of the voting rules for every document."""
    return quality_rules.judge_quality(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The classifier learnt from four fifths of the labels, chosen by doc_id."""
    labels = read(spark, folder, "labels").where(~_held_out(5, 0))
    return toxicity.train(read(spark, folder, "documents"), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; ``held_out`` marks those that no label was learnt from."""
    scored = read(spark, folder, "documents").select(
        "doc_id", _held_out(5, 0).alias("held_out"),
        toxicity_model(spark, folder).score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document."""
    docs = read(spark, folder, "documents")
    model = secrets.train_random_strings(secrets.labelled_samples(docs))
    return secrets.secrets_report(docs, model)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read(spark, folder, "documents")
    return sentencepieces.encode_documents(docs, tokenizer_file(), digests_only=True)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with few edits or none."""
    return decontamination.find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def trusted_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is low enough."""
    trusted = read(spark, folder, "labels").where("quality = 1")
    return kneser_ney.classify_quality(read(spark, folder, "documents"), trusted)


def corpus_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a class-based model of six sevenths of the corpus."""
    return class_model.score_corpus(read(spark, folder, "documents"), _held_out(7, 2))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of every document's tokens under two tokenizers, aligned by byte."""
    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE)
    found = token_alignment.align_tokens(read(spark, folder, "documents"), byte_level, tokenizer_file(),
                                         digests_only=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near duplicates and the group that they connect."""
    return vector_links.linked_vectors(read(spark, folder, "embeddings"))


def usual_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated long word of the corpus with its usual form, one letter away."""
    return spelling.spelling_variants(read(spark, folder, "documents"))
