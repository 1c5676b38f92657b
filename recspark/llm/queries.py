"""One job for each operator over a folder of tables, with the settings it runs with in production."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.decontamination import mark_contaminated
from recspark.llm.fingerprints import fingerprint_groups
from recspark.llm.license_scan import scan_licenses
from recspark.llm.main_text import extract_main_text
from recspark.llm.near_duplicates import similar_groups
from recspark.llm.packing import pack_documents
from recspark.llm.quality import judge_quality
from recspark.llm.secret_scan import FORMS, find_secrets, labelled_samples, train_character_models
from recspark.llm.token_counts import count_tokens
from recspark.llm.token_files import read_token_index, write_token_files
from recspark.llm.web_archive import archive_pages
from recspark.llm.whitening import whiten
from recspark.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back as one ordered history.

    The table has no capture times; pages count as captured one second apart, by id.
    """
    time = F.date_format(F.timestamp_seconds("page_id"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    history = archive_pages(_table(spark, folder, "pages").withColumn("captured_at", time))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return history.select(*first, *[name for name in history.columns if name not in first])


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return scan_licenses(_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and read back: where each one's ids lie, and their checksum."""
    files = new_work_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), files, tokenizer_file(), end_id=0)
    return read_token_index(spark, files)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents, and which to keep."""
    judged = judge_quality(_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "distance")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and a digest of those items."""
    marked = mark_contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(_table(spark, folder, "pages"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed 1,024 tokens."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file(), limit=1024)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(_table(spark, folder, "documents"), width=3, similarity=Fraction(9, 10))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file(), size=2048, end_id=1)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts of the known forms, and the spans of all."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents, train_character_models(labelled_samples(documents)))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMS), F.sha2(written("known"), 256).alias("base_sha256"), written("secrets").alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight largest principal components, in standard deviations.

    ``deviation`` is null where it exceeds a long (from some three million unit vectors on); ``exact_deviation`` has it always.
    """
    whitened = whiten(_table(spark, folder, "embeddings"))
    return whitened.select(
        "vec_id", "component", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", "explained", "identity_error",
        F.col("deviation").alias("exact_deviation"),
    )


def documents_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in four bits or fewer."""
    return fingerprint_groups(_table(spark, folder, "documents"), width=4, most=4)
