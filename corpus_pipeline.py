"""Clean a document collection and pack it into training sequences, stage by stage.

Each stage reads what the one before it kept. All but the last return the columns of
``documents`` (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.contamination import contaminated
from paylens.llm.near_copies import near_duplicates, text_key
from paylens.llm.packing import pack_documents
from paylens.llm.repeats import remove_repeats
from paylens.llm.store import new_folder, written
from paylens.llm.toxicity import DECISION, fit_classifier, toxicity_scores

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't find toxic."""
    docs = docs.select(*COLUMNS)
    model = fit_classifier(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    return toxicity_scores(docs, model, keep=COLUMNS).filter(F.col("score") < DECISION).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    docs = docs.select(*COLUMNS)
    classes = near_duplicates(docs, new_folder(spark, "near_copies"))
    first = (classes.filter(F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key")))
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    keyed = docs.withColumn("_key", text_key(F.col("text")))
    kept = keyed.join(first.withColumnRenamed("_key", "_first"), (F.col("_key") == F.col("_first")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return kept.dropDuplicates(["_key"]).select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that an earlier document has; emptied ones go."""
    kept = remove_repeats(docs.select(*COLUMNS), keep=("lang", "source"))
    left = kept.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return left.select("doc_id", F.col("kept_text").alias("text"), "lang", "source", F.length("kept_text").cast("long").alias("n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs = docs.select(*COLUMNS)
    folder = new_folder(spark, "contamination")
    found = contaminated(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")), folder)
    leaked = written(found.select(F.col("doc_id").alias("_id")).distinct(), os.path.join(folder, "leaked"))
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(docs, ranks, new_folder(spark, "packing"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("benchmark_items", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next."""
    folder = new_folder(spark, "pipeline")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), os.path.join(folder, name))
    return docs
