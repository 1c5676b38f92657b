"""Secrets in texts: known forms, and random strings told apart by character models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.llm.text_columns import WHITE_SPACE, words

#: Known forms in the order that spans of one start are listed: pattern, the group whose length counts, its least length.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
#: Only texts with these are searched for the form at all.
HINTS = {"assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", "access": r"AKIA[A-Z0-9]{12}", "hex": r"[0-9a-f]{32}"}
#: Strings that the character models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPANS = "array<struct<start:int,form:int,end:int,kind:string>>"


def _matches(text: Column, pattern: str, group: int, least: int, kind: str, order: int) -> Column:
    """Spans of a pattern's matches, leftmost first and without overlap, that are long enough."""
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(
        F.transform(between, F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(group + 1)), F.length).alias("value"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))  # the last gap has no match after it
        span = F.struct(start.alias("start"), F.lit(order).alias("form"), end.alias("end"), F.lit(kind).alias("kind"))
        spans = F.when(match["value"] >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(found, empty, add, lambda done: done["spans"])


def known_forms(text: Column) -> Column:
    """Spans of all known forms, by start and then form."""
    none = F.array().cast(SPANS)
    found = [
        F.when(text.rlike(HINTS[kind]), _matches(text, *FORMS[kind], kind, order)).otherwise(none) for order, kind in enumerate(FORMS)
    ]
    return F.array_sort(F.concat(*found))


def _letters(string: Column) -> Column:
    """Each character's number among LETTERS, from 1; 0 for any other."""
    return F.transform(F.split(string, ""), lambda char: F.instr(F.lit(LETTERS), char))


def sample_documents(documents: DataFrame, most: int) -> DataFrame:
    """The documents of ``most`` ids, chosen by hash. Only ids are sorted; the texts stay where they are."""
    texts = documents.where("text is not null")
    ids = texts.select(F.col("doc_id").alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(most)
    return texts.join(F.broadcast(ids), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def labelled_samples(documents: DataFrame, most: int = 5_000) -> DataFrame:
    """Strings to train on (string, random), from ``most`` documents that hold no known form.

    Their words of 6 characters or more are the ordinary strings. The random
    ones are digests made from their ids, in base 64 and in hexadecimal.
    """
    # Checkpointed, so that known forms are sought in these documents only.
    chosen = sample_documents(documents.select("doc_id", "text"), most).checkpoint()
    clean = chosen.where(F.size(known_forms(F.col("text"))) == 0)
    ordinary = clean.select(F.explode(words(F.col("text"), WHITE_SPACE)).alias("string")).where(F.length("string") >= 6).distinct()
    digests = F.transform(F.sequence(F.lit(1), F.lit(10)), lambda k: F.sha2(F.concat_ws("-", "doc_id", k), 256))
    coded = F.flatten(F.transform(digests, lambda digest: F.array(F.base64(F.unhex(digest)), digest, F.upper(digest))))
    return ordinary.withColumn("random", F.lit(False)).unionByName(
        clean.select(F.explode(coded).alias("string")).withColumn("random", F.lit(True))
    )


def train_character_models(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each step from one character to the next, random over ordinary.

    Two first-order Markov models over LETTERS, from the samples' (string,
    random). A step's chance leans on how common its second character is, with
    the weight of 5 occurrences, so that rare steps are judged too. The driver
    gets one number for each pair of letters and label.
    """
    size = len(LETTERS) + 1
    coded = samples.where("string is not null").select("random", _letters(F.col("string")).alias("s"))
    steps = coded.withColumn("step", F.explode(F.expr(f"transform(filter(s, (x, i) -> i > 0), (x, i) -> s[i] * {size} + x)")))
    counts = np.zeros((2, size * size))
    for row in steps.groupBy("random", "step").count().collect():
        counts[int(row["random"]), row["step"]] += row["count"]
    counts = counts.reshape(2, size, size)
    common = counts.sum(axis=1, keepdims=True) + 0.5
    common /= common.sum(axis=2, keepdims=True)
    chances = np.log((counts + 5 * common) / (counts.sum(axis=2, keepdims=True) + 5))
    return (chances[1] - chances[0]).reshape(-1)


def _uncovered(span: Column, known: Column) -> Column:
    """The parts of a span that no known one covers; ``known`` is in order of start."""
    part = lambda start, end: F.struct(start.alias("start"), span["form"].alias("form"), end.alias("end"), span["kind"].alias("kind"))
    first = F.struct(span["start"].alias("at"), F.array().cast(SPANS).alias("parts"))

    def cut(done: Column, other: Column) -> Column:
        before = F.least(other["start"], span["end"])
        parts = F.when(before > done["at"], F.concat(done["parts"], F.array(part(done["at"], before)))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], other["end"]).alias("at"), parts.alias("parts"))

    rest = lambda done: F.when(done["at"] < span["end"], F.concat(done["parts"], F.array(part(done["at"], span["end"])))).otherwise(done["parts"])
    return F.aggregate(known, first, cut, rest)


def random_strings(text: Column, known: Column, ratios: np.ndarray, least: float) -> Column:
    """Spans of strings, or what known forms leave of them, that the models take for random by at least ``least``."""
    size = len(LETTERS) + 1
    strings = _matches(text, CANDIDATE, 0, 20, "random", len(FORMS))
    spans = F.when(F.size(known) > 0, F.flatten(F.transform(strings, lambda span: _uncovered(span, known)))).otherwise(strings)

    def evidence(span: Column) -> Column:
        string = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        first = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last"))
        step = lambda done, letter: F.struct(
            (done["sum"] + F.when(done["last"] < 0, F.lit(0.0)).otherwise(F.lit(ratios)[done["last"] * size + letter])).alias("sum"), letter.alias("last")
        )
        return F.aggregate(_letters(string), first, step, lambda done: done["sum"])

    return F.when(text.rlike(CANDIDATE), F.filter(spans, lambda span: evidence(span) >= least)).otherwise(F.array().cast(SPANS))


def find_secrets(documents: DataFrame, ratios: np.ndarray, least: float = 15.0) -> DataFrame:
    """The given columns with ``known`` and ``secrets``: spans of known forms, and those with random strings added.

    Spans count code points from 0, end exclusive. Where a known form covers
    part of a string, the rest is judged by itself. A null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.withColumn("known", known_forms(text)).withColumn("_random", random_strings(text, F.col("known"), ratios, least))
    return found.withColumn("secrets", F.array_sort(F.concat("known", "_random"))).drop("_random")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with a mark for each span, or run of overlapping spans."""
    first = F.struct(F.lit("").alias("out"), F.lit(0).alias("end"))
    step = lambda done, span: F.struct(
        F.concat(
            done["out"], F.substring(text, done["end"] + 1, F.greatest(span["start"] - done["end"], F.lit(0))),
            F.when((span["start"] >= done["end"]), F.lit(mark)).otherwise(F.lit("")),
        ).alias("out"),
        F.greatest(done["end"], span["end"]).alias("end"),
    )
    rest = lambda done: F.concat(done["out"], F.substring(text, done["end"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, first, step, rest)).otherwise(text)
