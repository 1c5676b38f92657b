"""Column expressions that cut whole texts into words with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Patterns of the characters between words. The second leaves letters, digits and all beyond ASCII.
WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case."""
    return F.translate(text, CAPITALS, SMALL)


def words(text: Column, separator: str) -> Column:
    """The words of a text, as runs without separators; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{separator}+"), "")


def windows(of: str, width: int | Column) -> Column:
    """A 64-bit hash of each run of ``width`` entries of an array column, in order."""
    entries, width = F.col(of), F.lit(width) if isinstance(width, int) else width
    last = F.size(entries) - width
    return F.when(last < 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(last + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(entries, i, width)))
    )
