"""Token ids of a corpus as compact files in document order, and reading them back."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recspark.llm.arrow_text import slices
from recspark.llm.id_coder import Stripe, decode_ids, encode_ids
from recspark.llm.pieces import read_text_file, shared_encoder

#: Documents are coded together up to this many ids; a longer one is coded alone, whole.
STRIPE_IDS = 4 << 20
FIELDS = {
    "stripe": pa.int64(), "n_ids": pa.int64(), "doc_ids": pa.list_(pa.int64()), "doc_tokens": pa.list_(pa.int64()),
    "alphabet": pa.binary(), "shares": pa.binary(), "block_words": pa.binary(), "checksums": pa.binary(), "words": pa.binary(),
}
STRIPES = "stripe long, n_ids long, doc_ids array<long>, doc_tokens array<long>, alphabet binary, shares binary, block_words binary, checksums binary, words binary"
ARRAYS = ["alphabet", "shares", "block_words", "checksums", "words"]


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(tokenizer_json)
    held: list[np.ndarray] = []
    doc_ids: list[int] = []
    doc_tokens: list[int] = []
    number = 0

    def stripe() -> pa.RecordBatch:
        coded = encode_ids(np.concatenate(held))
        arrays = [getattr(coded, name).astype("<u4").tobytes() for name in ARRAYS]
        values = [number, coded.n_ids, doc_ids, doc_tokens, *arrays]
        return pa.record_batch([pa.array([value], kind) for value, kind in zip(values, FIELDS.values())], list(FIELDS))

    for rows, _, _ in slices(batches, "text"):
        ids, offsets = encoder.encode(rows.column("text").fill_null(""), end_id)
        if held and sum(map(len, held)) + len(ids) > STRIPE_IDS:
            yield stripe()
            held, doc_ids, doc_tokens, number = [], [], [], number + 1
        held.append(ids)
        doc_ids += rows.column("doc_id").to_pylist()
        doc_tokens += np.diff(offsets).tolist()
    if held:
        yield stripe()


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of doc_id.

    Each task writes the documents of one range of ids. A file's rows are
    stripes: whole documents in order, their ids in coded blocks with a
    checksum each. ``shard`` and ``stripe`` give the order of the stripes.
    """
    encode = partial(_encode, tokenizer_json=read_text_file(tokenizer_path), end_id=end_id)
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    stripes = ordered.mapInArrow(encode, STRIPES).withColumn("shard", F.spark_partition_id())
    stripes.write.option("compression", "uncompressed").parquet(folder)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            value = {name: batch.column(name)[row] for name in batch.schema.names}
            arrays = {name: np.frombuffer(value[name].as_buffer(), "<u4") for name in ARRAYS}
            ids = decode_ids(Stripe(value["n_ids"].as_py(), **arrays)).astype("<u4")
            sizes = np.asarray(value["doc_tokens"].values)
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
            place = [pa.array(np.full(len(sizes), value[name].as_py(), np.int64)) for name in ("shard", "stripe")]
            columns = [*place, value["doc_ids"].values, pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
            yield pa.record_batch(columns, ["shard", "stripe", "doc_id", "within", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all files; per document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    stripes = spark.read.parquet(folder)
    # One row for each stripe of millions of ids.
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("shard", "stripe").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stripes.select("shard", "stripe", before.alias("before"))
    index = stripes.mapInArrow(_decode, "shard long, stripe long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return index.join(starts, ["shard", "stripe"]).select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
