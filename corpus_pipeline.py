"""Prepares a document corpus for training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet and read
again for the next.  All stages but the last return the columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import decontamination, jobs, line_dedup, sentencepieces, simhash
from marketlake.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't call toxic."""
    return docs.where(jobs.toxicity_model(spark, folder).score("text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier line repeats or nearly repeats."""
    checkpoint_root(spark)
    shorter = line_dedup.without_repeated_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    checkpoint_root(spark)
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_contamination(docs, jobs.read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as token ids, with the text decoded from them."""
    return sentencepieces.encode_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; intermediate tables go to the shared checkpoint folder."""
    docs = jobs.read(spark, folder, "documents")
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
