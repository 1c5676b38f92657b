"""Whole columns of text as byte arrays, cut into words and hashed without a loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows are taken together up to this many bytes of text; a longer text is taken alone, whole.
SLICE_BYTES = 2 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Between words of running text: space, tab and the other ASCII line and page controls.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Between words of letters and digits: every other ASCII character. Capitals are letters here.
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of each batch with their texts: (rows, all bytes, where each row's bytes begin and the end).

    A null text counts as an empty one.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            own = offsets[first : last + 1]
            yield batch.slice(first, last - first), data[own[0] : own[-1]], own - own[0]
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: a longest run of bytes that are no separators, within one row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    held = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[held] = inside[1:-1][held]
    ends[offsets[1:][offsets[:-1] < offsets[1:]] - 1] |= inside[1:-1][offsets[1:][offsets[:-1] < offsets[1:]] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def _grow_powers(size: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < size:
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverse_powers = np.multiply.accumulate(steps)


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all of them; one value to one value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_EXACT, _LOWER = _byte_values(False), _byte_values(True)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process; ``lower``: A-Z count as a-z.

    A word's hash is its polynomial over random byte values, taken as the
    difference of two running sums and shifted back by the word's place.
    """
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _EXACT)[data] * _powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverse_powers[starts] + (ends - starts).astype(np.uint64))


def hash_phrase(words: list[str]) -> np.ndarray:
    """The hashes of given words, as :func:`word_hashes` gives them."""
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), WHITE_SPACE)
    return word_hashes(data, starts, ends)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, n_rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct runs of ``width`` words, as sorted hashes, and the row of each.

    A row with fewer words, but some, has its whole sequence as one shingle.
    """
    counts = np.bincount(rows, minlength=n_rows)
    firsts = np.cumsum(counts) - counts
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(n_rows), n)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + firsts[owner]
    length = np.minimum(counts, width)[owner]
    hashes = length.astype(np.uint64)
    for k in range(width):
        inside = k < length
        hashes[inside] = mix(hashes[inside] + words[at[inside] + k] * np.uint64(2 * k + 3))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]
