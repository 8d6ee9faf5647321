"""Turns a table of raw documents into clean, tokenised training text, stage by stage.

Every stage takes the documents that the one before kept and is written before the next reads it, so
that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.contamination import find_contamination
from eventmart.llm.near_copies import group_near_copies
from eventmart.llm.passages import remove_repeated_passages
from eventmart.llm.pieces import encode_documents
from eventmart.llm.queries import TOXIC, piece_model_path
from eventmart.llm.text import held_out
from eventmart.llm.toxicity import fit_toxicity, toxicity_score
from eventmart.session import materialize, prepare

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def _key() -> Column:
    """The key by which the operators tell documents apart."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row_key")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score is under the limit."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out("doc_id", 4, 2))
    score = toxicity_score(fit_toxicity(docs, labels))
    return docs.select(*DOCUMENT).filter(score("text") < TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    kept = group_near_copies(docs).filter(F.col("row_key") == F.col("first_key")).select("row_key")
    return docs.select(*DOCUMENT, _key()).join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*DOCUMENT)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents without passages of 50 words that occurred earlier; the others keep their text as it is."""
    marked = docs.withColumn("no_text", F.col("text").isNull())
    cut = remove_repeated_passages(marked, also=("lang", "source", "no_text"))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).when(~F.col("no_text"), F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).select("row_key").distinct()
    return docs.select(*DOCUMENT, _key()).join(found, "row_key", "left_anti").select(*DOCUMENT)


def tokenise(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, packed piece ``ids`` and the text they decode to."""
    return encode_documents(docs, piece_model_path()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("decoded").alias("text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder of tables."""
    docs = prepare(spark).read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
