"""End-to-end jobs over a folder of parquet tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import byte_bpe, chosen_path_join, language_mixture, license_scan, order_minhash, packing, personal_data, projection_search, token_counts, toxicity
from linkgraph.llm.vocabulary import vocabulary_file
from linkgraph.plans.tables import read_table

#: Vocabulary files in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Texts of more tokens than this exceed the context of small models.
TOKEN_LIMIT = 512


def round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    found = byte_bpe.round_trip(read_table(spark, folder, "documents"), vocabulary_file(RANK_FILE))
    return found.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def edit_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they are."""
    return order_minhash.edit_fingerprints(read_table(spark, folder, "documents"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds :data:`TOKEN_LIMIT`."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary_file(TOKENIZER_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the packed training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_file(TOKENIZER_FILE))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return projection_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learnt from two thirds of them; ``held_out`` marks the rest."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(language_mixture.training_third(F.col("doc_id")) == 1, F.lit(False))
    found = language_mixture.identify(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, with a digest of what is in standard form."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(f"n_{kind}" for kind in personal_data.KINDS),
        F.sha2("standard_spans", 256).alias("base_sha256"),
        "spans",
    )


def similar_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicate texts and number of links of every document."""
    return chosen_path_join.similar_texts(read_table(spark, folder, "documents"))


def licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.find_licenses(read_table(spark, folder, "documents"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; ``held_out`` marks the rest."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = toxicity.score_toxicity(docs, toxicity.learn(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
