"""Corpus preparation from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept and the folder of the input tables, and returns documents
again; the last returns packed sequences. :func:`run` applies them to the
``documents`` table, storing each step's result for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.llm import language, mixing, packing, quality, simhash
from salescast.llm.staging import keep_latest_table, staged, tables_made


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that read like junk beside reviewed ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good_documents(docs, quality.trusted_documents(labels))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are not mainly in one known language."""
    return language.keep_identified(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and thins out documents so that the sources meet their target weights."""
    return mixing.mix_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokenised documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near-duplicate removal", near_dedup),
    ("source mix", source_mix),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences made from the ``documents`` table: token ids of every piece with its sequence and offset.

    Only one stage's result is stored at a time: what led to it is removed once it is written.
    """
    docs, start = spark.read.parquet(f"{sf_dir}/documents.parquet"), tables_made()
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        keep_latest_table(spark, start)
    return STAGES[-1][1](spark, docs, sf_dir)
