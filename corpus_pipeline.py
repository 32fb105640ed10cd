"""Preparing a training corpus: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept, works on all of
them and writes its result as parquet, so a stage that loses executors is
repeated without the others.  ``run`` applies the stages in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.llm import chosen_path_join, language_mixture, packing, personal_data
from linkgraph.llm.jobs import TOKENIZER_FILE
from linkgraph.llm.vocabulary import vocabulary_file
from linkgraph.plans.tables import read_table, write_table

#: A text in which no language has this share is rejected.
MAIN_LANGUAGE = 0.4
#: Name of a column that tells rows apart whose id repeats or is null: a hash of id and text.
ROW = "__row"


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language.

    The model learns from the documents' own ``lang``; if none has one, nothing
    is rejected.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    rows = docs.withColumn(ROW, F.xxhash64("doc_id", "text"))
    found = language_mixture.identify(rows.withColumn("doc_id", F.col(ROW)), docs)
    rejected = found.where((F.col("lang_pred") == language_mixture.UNDETERMINED) | (F.col("score") < MAIN_LANGUAGE))
    return rows.join(rejected.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows that repeat both id and text are kept once.
    """
    rows = docs.withColumn(ROW, F.xxhash64("doc_id", "text"))
    found = chosen_path_join.similar_texts(rows.select(F.col(ROW).alias("doc_id"), "text"))
    surplus = found.where(F.col("class_id") != F.col("doc_id")).select(F.col("doc_id").alias(ROW))
    return rows.join(surplus, ROW, "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, IP addresses, card and phone numbers by their kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences; one row per piece."""
    return packing.pack_documents(docs, vocabulary_file(TOKENIZER_FILE))


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", keep_one_of_similar),
    ("personal data masking", mask_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), storage.new_work_dir(spark, "corpus"))
    return docs
