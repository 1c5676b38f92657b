"""Packing documents into sequences of fixed length, by the histogram of their lengths."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.arrow_text import slices
from recspark.llm.pieces import read_text_file, shared_encoder
from recspark.operators.ranking import global_position

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SLOTS = "length long, first long, last long, sequence long, offset long"


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(tokenizer_json)
    for rows, _, _ in slices(batches, "text"):
        ids, offsets = encoder.encode(rows.column("text").fill_null(""), end_id)
        out = []
        for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
            out += [(doc_id, k - a, min(size, b - k), zlib.crc32(ids[k : min(k + size, b)].astype("<u4")), b - a) for k in range(a, b, size)]
        columns = zip(*out)
        yield pa.record_batch([pa.array(column, pa.int64()) for column in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Patterns (lengths in a sequence) and how many sequences follow each, for so many pieces of each length.

    Lengths are placed longest first, each into the pack that is shortest so
    far, or a new one if it doesn't fit there. Packs of one pattern are handled
    together, so the work depends on the number of lengths, not of pieces.
    """
    by_room: dict[int, list[tuple[list[int], int]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max(by_room, default=0)
            if room < length:
                by_room.setdefault(size - length, []).append(([length], left))
                break
            pattern, packs = by_room[room].pop()
            placed = min(left, packs)
            if packs > placed:
                by_room[room].append((pattern, packs - placed))
            if not by_room[room]:
                del by_room[room]
            by_room.setdefault(room - length, []).append(([*pattern, length], placed))
            left -= placed
    return [group for room in sorted(by_room) for group in by_room[room]]


def slots_of(patterns: list[tuple[list[int], int]], counts: dict[int, int]) -> list[tuple[int, int, int, int, int]]:
    """Which pieces fill each place of each pattern.

    Pieces are numbered from 1, longest first. A slot takes pieces ``first`` to
    ``last``; the first goes to ``sequence`` at ``offset``, the next to the next sequence.
    """
    taken, before = {}, 1
    for length in sorted(counts, reverse=True):
        taken[length], before = before, before + counts[length]
    slots, sequence = [], 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], taken[length] + packs - 1, sequence, offset))
            taken[length] += packs
            offset += length
        sequence += packs
    return slots


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``size`` tokens.

    A document is its token ids, then ``end_id``; a null or empty text is
    ``end_id`` alone. Documents are cut only where they exceed ``size``. Returns
    doc_id, start (its document's ids before it), length, ids_crc32 (of the ids
    as little-endian 32-bit integers), doc_tokens, sequence_id and offset. Only
    ``doc_id`` and ``text`` are read. Repeated rows are packed each; an empty
    table gives an empty result. The driver holds the histogram (at most
    ``size`` lengths) and its patterns, never rows.
    """
    spark = documents.sparkSession
    cut = partial(_cut, tokenizer_json=read_text_file(tokenizer_path), end_id=end_id, size=size)
    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES).checkpoint()  # sorting reads it twice
    placed = global_position(pieces, [F.col("length").desc(), F.col("doc_id"), F.col("start"), F.col("ids_crc32")])
    counts = {row.length: row["count"] for row in placed.groupBy("length").count().collect()}
    slots = spark.createDataFrame(slots_of(pack_histogram(counts, size), counts), SLOTS).withColumnRenamed("length", "slot_length")
    # At most a few slots for each of at most ``size`` lengths, however many documents there are.
    inside = (F.col("length") == F.col("slot_length")) & F.col("position").between(F.col("first"), F.col("last"))
    return placed.join(F.broadcast(slots), inside).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.col("position") - F.col("first")).alias("sequence_id"), "offset",
    )
