"""From raw documents to packed training sequences, in stages that each work on what the last one kept.

Run with ``run(spark, folder)``; ``folder`` holds the tables ``documents`` and
``benchmark``. Each stage's result is written as Parquet and read again, so a
lost executor costs one stage at most.

Rows that share a doc_id are copies of one document, of which one stays. Rows
without a doc_id are left out: sequences name their documents by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.decontamination import remove_contaminated
from recspark.llm.near_duplicates import similar_groups
from recspark.llm.packing import pack_documents
from recspark.llm.quality import judge_quality
from recspark.llm.queries import tokenizer_file
from recspark.llm.secret_scan import find_secrets, labelled_samples, redact, train_character_models
from recspark.session import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return docs.join(judge_quality(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies, and one row of it."""
    kept = similar_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in the place of each secret; n_chars follows the text."""
    # The row travels as one column, so that none of its own is taken for what the search adds.
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    found = find_secrets(rows, train_character_models(labelled_samples(docs)))
    values = {name: F.col("row").getField(name) for name in docs.columns} | {"text": redact(F.col("text"), F.col("secrets"))}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.when(F.size("secrets") > 0, F.length(values["text"]).cast("long")).otherwise(values["n_chars"])
    return found.select(*[value.alias(name) for name, value in values.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        written = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
