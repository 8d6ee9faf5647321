"""The operators applied to a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.contamination import find_contamination
from eventmart.llm.equal_texts import group_equal_texts
from eventmart.llm.language import identify_language, learn_profiles
from eventmart.llm.near_copies import group_near_copies
from eventmart.llm.neighbours import neighbour_graph, search_graph, usable_vectors
from eventmart.llm.passages import remove_repeated_passages
from eventmart.llm.pieces import encode_documents
from eventmart.llm.repeats import remove_repeats
from eventmart.llm.scoring import score_documents
from eventmart.llm.text import held_out
from eventmart.llm.toxicity import fit_toxicity, toxicity_score
from eventmart.llm.whitening import whiten, whole_vectors
from eventmart.session import materialize, prepare

# Scores from here on count as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables}/{name}.parquet")


def piece_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digest of every document's piece ids and of the text they decode to."""
    coded = encode_documents(_table(spark, tables, "documents"), piece_model_path())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def identify_document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them."""
    docs = _table(spark, tables, "documents")
    profiles = learn_profiles(docs.filter(~held_out("doc_id", 5, 0)))
    return identify_language(docs, profiles).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score"
    )


def score_document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs = _table(spark, tables, "documents")
    labels = _table(spark, tables, "labels").filter(~held_out("doc_id", 4, 2))
    score = toxicity_score(fit_toxicity(docs, labels))
    return docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int")
    )


def remove_document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occurred earlier."""
    return remove_repeated_passages(_table(spark, tables, "documents"), length=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def find_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold text of the benchmark, with the items and where the text lies."""
    return find_contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark")).drop("row_key")


def group_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies of every document, on three-word shingles and a similarity of 0.85."""
    grouped = group_near_copies(_table(spark, tables, "documents"), shingle=3, percent=85)
    return grouped.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def find_nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    vectors = materialize(usable_vectors(_table(spark, tables, "embeddings"), "vec_id", "embedding"), "vectors")
    queries = vectors.filter(F.col("id") % 50 == 0)
    return search_graph(neighbour_graph(vectors), vectors, queries, nearest=5)


def score_document_probability(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document, learnt from six sevenths of them."""
    docs = _table(spark, tables, "documents")
    return score_documents(docs, docs.filter(~held_out("doc_id", 7, 2))).select(
        "doc_id", held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def remove_document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice anywhere."""
    return remove_repeats(_table(spark, tables, "documents"), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def whiten_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector along the four leading components of all different vectors."""
    vectors = whole_vectors(_table(spark, tables, "embeddings"), "vec_id", "embedding")
    return whiten(vectors, 4).withColumnRenamed("id", "vec_id")


def group_equal_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The document that stays for every document; the lower half of the ids is the known history."""
    docs = _table(spark, tables, "documents")
    ends = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = sum(end or 0 for end in ends) // 2
    return group_equal_texts(docs, F.col("doc_id") <= middle).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
