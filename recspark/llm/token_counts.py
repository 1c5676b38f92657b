"""Token counts of whole texts, by merging all distinct words of a batch at once."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from recspark.llm.arrow_text import slices
from recspark.llm.pieces import distinct_pieces, is_byte_level, read_text_file, special_strings, whole_only

#: How byte-level tokenizers split a text before they merge bytes.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class MergeCounter:
    """Counts the tokens of words under a byte-pair vocabulary.

    The words of a batch lie end to end in one array of symbols. In each round
    every word joins its pair of lowest rank, wherever that stands in the word;
    words without a mergeable pair are done. What is left is the count.
    """

    def __init__(self, tokenizer_json: str, most_kept: int = 400_000):
        if not is_byte_level(tokenizer_json) or json.loads(tokenizer_json)["model"]["type"] != "BPE":
            raise ValueError("counting by merges needs a byte-level BPE tokenizer")
        model = json.loads(tokenizer_json)["model"]
        vocabulary = model["vocab"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.specials = special_strings(Tokenizer.from_str(tokenizer_json))
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or r"(?!)")
        self.n_ids = max(vocabulary.values()) + 1
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letter = {byte: split.pre_tokenize_str(chr(byte))[0][0] for byte in range(128)}
        spare = sorted(set(pre_tokenizers.ByteLevel.alphabet()) - set(letter.values()), key=ord)
        kept = [byte for byte in range(128, 256) if chr(byte) in spare]
        letter |= {byte: chr(byte) for byte in kept}
        rest = [char for char in spare if ord(char) > 255]
        letter |= dict(zip([byte for byte in range(128, 256) if byte not in letter], rest))
        self.byte_ids = np.array([vocabulary[letter[byte]] for byte in range(256)], np.int64)
        pairs = np.array([vocabulary[a] * self.n_ids + vocabulary[b] for a, b in merges], np.int64)
        joined = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.joined = pairs[order], order.astype(np.int64), joined
        self.most_kept, self.known = most_kept, {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.n_ids + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], len(self.pairs))

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, none of them empty."""
        encoded = [word.encode() for word in words]
        lengths = np.array([len(word) for word in encoded], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        counts = np.ones(len(words), np.int64)
        rows = np.repeat(np.arange(len(words)), lengths)
        while len(symbols):
            ranks = np.full(len(symbols), len(self.pairs))
            ranks[:-1] = np.where(rows[:-1] == rows[1:], self._rank(symbols[:-1], symbols[1:]), len(self.pairs))
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            size = np.diff(first, append=len(rows))
            lowest = np.minimum.reduceat(ranks, first)
            done = lowest == len(self.pairs)
            counts[rows[first[done]]] = size[done]
            hit = (ranks == np.repeat(lowest, size)) & (ranks < len(self.pairs))
            # In a run such as "aaaa" hits overlap: of hits in a row, every second is left out.
            place = np.flatnonzero(hit)
            run = np.flatnonzero(np.diff(place, prepend=-2) != 1)
            place = place[(np.arange(len(place)) - np.repeat(run, np.diff(run, append=len(place)))) % 2 == 0]
            symbols[place] = self.joined[ranks[place]]
            keep = np.repeat(~done, size)
            keep[place + 1] = False
            symbols, rows = symbols[keep], rows[keep]
        return counts

    def _counts(self, words: list[str]) -> list[int]:
        if len(self.known) > self.most_kept:
            self.known = {}
        new = list({word for word in words if word not in self.known})
        self.known.update(zip(new, self.count_words(new).tolist()))
        return [self.known[word] for word in words]

    def _count_pieces(self, pieces: list[str]) -> np.ndarray:
        cut = [WORDS.findall(piece) for piece in pieces]
        counts = self._counts([word for words in cut for word in words])
        rows = np.repeat(np.arange(len(pieces)), [len(words) for words in cut])
        return np.bincount(rows, counts, len(pieces)).astype(np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a special string within it counts as one."""
        whole = whole_only(texts, self.specials)
        totals = np.zeros(len(texts), np.int64)
        if not whole.all():
            pieces, codes, counts = distinct_pieces(texts.filter(pa.array(~whole)))
            rows = np.repeat(np.flatnonzero(~whole), counts)
            totals += np.bincount(rows, self._count_pieces(pieces)[codes], len(texts)).astype(np.int64)
        for row, text in zip(np.flatnonzero(whole), texts.filter(pa.array(whole)).to_pylist()):
            parts = self.special_pattern.split(text)
            totals[row] = self._count_pieces(parts).sum() + len(parts) - 1
        return totals


def _count(batches: Iterator[pa.RecordBatch], tokenizer_json: str, limit: int) -> Iterator[pa.RecordBatch]:
    counter = MergeCounter(tokenizer_json)
    for rows, _, offsets in slices(batches, "text"):
        counts = counter.count(rows.column("text").fill_null(""))
        yield pa.record_batch(
            [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(counts), pa.array(counts > limit)],
            ["doc_id", "n_bytes", "n_tokens", "over_limit"],
        )


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (more than ``limit`` tokens).

    The file describes a byte-level BPE tokenizer. No begin or end token is
    counted, and nothing is cut or padded. A null text has no bytes and no
    tokens. Only ``doc_id`` and ``text`` are read; repeated rows are counted
    each, and an empty table gives an empty result.
    """
    count = partial(_count, tokenizer_json=read_text_file(tokenizer_path), limit=limit)
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
