"""Finding passages of benchmark items in documents, and taking them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.llm.text_columns import NOT_ALPHANUMERIC, ascii_lower, windows, words


def item_windows(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Every distinct window of the benchmark: hash, size, item_words and the items that hold it.

    A window is ``width`` consecutive words; an item of fewer words, but some,
    is one window. Items without an id or without words have none.
    """
    items = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("string"), words(ascii_lower(F.col("text")), NOT_ALPHANUMERIC).alias("words")
    )
    items = items.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(width)))
    starts = items.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    cut = starts.select("item_id", "size", F.slice("words", F.col("at"), F.col("size")).alias("item_words"))
    return cut.groupBy("size", "item_words").agg(F.collect_set("item_id").alias("items")).withColumn("hash", F.xxhash64("item_words"))


def _covered(spans: Column) -> Column:
    """How many words lie in any of the sorted spans (first word, number of words)."""
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    end = lambda span: span["at"] + span["size"]
    step = lambda done, span: F.struct(
        (done["words"] + F.greatest(end(span) - F.greatest(done["end"], span["at"]), F.lit(0))).alias("words"),
        F.greatest(done["end"], end(span)).alias("end"),
    )
    return F.aggregate(spans, zero, step, lambda done: done["words"])


#: Size of the bit array that sorts out windows, in words of 64 bits, at most: 8 MB.
MOST_SLOTS = 1 << 20


def _bits(hashes: DataFrame, size: int) -> Column:
    """A bit array of ``size`` words with the bit of each hash set, as one value made by Spark."""
    places = hashes.selectExpr(f"shiftright(hash, 6) & {size - 1} as slot", "shiftleft(1L, cast(hash & 63 as int)) as bits")
    empty = hashes.sparkSession.range(size).selectExpr("id as slot", "0L as bits")
    slots = places.unionByName(empty).groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    return slots.agg(F.transform(F.sort_array(F.collect_list(F.struct("slot", "bits"))), lambda slot: slot["bits"])).scalar()


def find_passages(documents: DataFrame, benchmark: DataFrame, width: int = 10, most_broadcast: int = 200_000) -> DataFrame:
    """Per document with a benchmark passage: doc_id, spans (at, size in words), n_hit and the sorted items.

    Each benchmark window sets a bit of an array that every task gets, and a
    document's windows without their bit are dropped at once. What is left is
    looked up and verified word by word, in a hash set of up to
    ``most_broadcast`` windows, or in a join by shuffle. Up to a million windows
    take 64 bits each, so that few others pass; more share what there is.
    """
    wanted = item_windows(benchmark, width).checkpoint()
    counted = wanted.groupBy("size").count().collect()  # at most ``width`` rows
    small = sum(row["count"] for row in counted) <= most_broadcast
    texts = documents.select("doc_id", words(ascii_lower(F.col("text")), NOT_ALPHANUMERIC).alias("words"))
    found = documents.limit(0).selectExpr("doc_id", "named_struct('at', 0, 'size', 0) span", "array('') items")
    for size, n in counted:
        own = wanted.where(F.col("size") == size)
        slots = min(MOST_SLOTS, 1 << (n - 1).bit_length())
        hashed = texts.select("doc_id", "words", windows("words", size).alias("hashes")).withColumn("bits", _bits(own, slots))
        held = f"(shiftright(bits[cast(shiftright(hashes[i - 1], 6) & {slots - 1} as int)], cast(hashes[i - 1] & 63 as int)) & 1) = 1"
        places = F.expr(f"filter(sequence(1, greatest(size(hashes), 1)), i -> i <= size(hashes) and {held})")
        passage = F.transform(places, lambda i: F.struct((i - 1).alias("at"), F.slice("words", i, size).alias("item_words")))
        # Spark would test the plain inline() for rows beforehand, and work out every hash anew to do so.
        hits = hashed.select("doc_id", F.inline_outer(passage)).join(F.broadcast(own) if small else own, "item_words")
        found = found.unionByName(hits.select("doc_id", F.struct("at", "size").alias("span"), "items"))
    spans = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("span")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    return spans.select("doc_id", "spans", _covered(F.col("spans")).alias("n_hit"), "items")


def mark_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside passages), items and contaminated.

    A null or wordless text has no words. Only ``doc_id`` and ``text`` are read.
    Documents need distinct ids: rows that share one share their hits. An empty
    benchmark marks nothing; an empty table gives an empty result.
    """
    passages = find_passages(documents, benchmark, width)
    counts = documents.select("doc_id", F.size(words(F.col("text"), NOT_ALPHANUMERIC)).cast("long").alias("n_words"))
    return counts.join(passages, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = 10, spans_only: bool = False) -> DataFrame:
    """The documents without those that hold benchmark passages, or, with ``spans_only``, without the passages.

    A passage goes with the characters before each of its words. All columns are kept as they are.
    """
    passages = find_passages(documents, benchmark, width)
    if not spans_only:
        return documents.join(passages.select("doc_id"), "doc_id", "left_anti").select(documents.columns)
    spans = passages.select("doc_id", F.col("spans").alias("_spans"))
    parts = F.regexp_extract_all("text", F.lit(f"{NOT_ALPHANUMERIC}*[^{NOT_ALPHANUMERIC[1:]}+|{NOT_ALPHANUMERIC}+$"), F.lit(0))
    outside = lambda _, i: ~F.exists("_spans", lambda span: (span["at"] <= i) & (i < span["at"] + span["size"]))
    cleaned = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join(F.filter(parts, outside), ""))
    return documents.join(spans, "doc_id", "left").withColumn("text", cleaned).select(documents.columns)
