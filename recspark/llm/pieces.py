"""Texts cut into pieces that byte-level tokenizers treat one by one, so each distinct piece is worked on once."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space after white space and before more of it, or the end: here the text can't be cut at each space.
_RUNS = f"{_SPACE} ({_SPACE}|$)"


def read_text_file(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def special_strings(tokenizer: Tokenizer) -> list[str]:
    """Strings that stand for one id wherever they occur in a text."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def is_byte_level(tokenizer_json: str) -> bool:
    """Whether texts are split by the usual byte-level pattern, unchanged and without an added space."""
    parts = json.loads(tokenizer_json)
    split = parts.get("pre_tokenizer") or {}
    return not parts.get("normalizer") and split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)


def whole_only(texts: pa.Array, specials: list[str]) -> np.ndarray:
    """Which texts must be taken whole, since a special string or a long run of spaces joins their pieces."""
    pattern = "|".join([_RUNS, *map(re.escape, specials)])
    return np.asarray(pc.match_substring_regex(texts, pattern))


def distinct_pieces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts cut before each space: the distinct pieces, each piece's number among them, and each text's count."""
    cut = pc.split_pattern(texts, " ")
    counts = np.diff(np.asarray(cut.offsets)).astype(np.int64)
    coded = cut.flatten().dictionary_encode()
    codes, words = np.asarray(coded.indices).astype(np.int64), coded.dictionary.to_pylist()
    first = (np.cumsum(counts) - counts)[counts > 0]
    openers = {}
    own = [openers.setdefault(words[k], len(openers)) for k in codes[first].tolist()]
    codes[first] = len(words) + np.array(own, np.int64)
    return [f" {word}" for word in words] + list(openers), codes, counts


class PieceEncoder:
    """Token ids of whole texts, as the tokenizers library gives them, without begin or end tokens.

    The ids of pieces seen before are kept, up to ``most_kept`` pieces; then the store starts anew.
    """

    def __init__(self, tokenizer_json: str, most_kept: int = 2_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = special_strings(self.tokenizer)
        self.by_piece = is_byte_level(tokenizer_json)
        self.most_kept = most_kept
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """Where each piece lies in the store, which first learns those it lacks."""
        if len(self.known) + len(pieces) > max(self.most_kept, len(pieces)):
            self._forget()
        new = [piece for piece in pieces if piece not in self.known]
        if new:
            encoded = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(new))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, np.array(encoded.ids, np.uint32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        return np.array([self.known[piece] for piece in pieces], np.int64)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and where each text's begin and the end. ``end_id`` follows each text."""
        whole = whole_only(texts, self.specials) if self.by_piece else np.ones(len(texts), bool)
        lengths = np.zeros(len(texts), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        if not whole.all():
            pieces, codes, counts = distinct_pieces(texts.filter(pa.array(~whole)))
            place = self._numbers(pieces)[codes]
            first, size = self.starts[place], self.starts[place + 1] - self.starts[place]
            before = np.cumsum(size) - size
            ids = self.ids[np.repeat(first - before, size) + np.arange(size.sum())]
            row = np.repeat(np.flatnonzero(~whole), counts)
            lengths += np.bincount(row, size, len(texts)).astype(np.int64)
            parts.append((np.flatnonzero(~whole), ids))
        if whole.any():
            encoded = self.tokenizer.encode_batch_fast(texts.filter(pa.array(whole)).to_pylist(), add_special_tokens=False)
            lengths[whole] = [len(x) for x in encoded]
            parts.append((np.flatnonzero(whole), np.array([i for x in encoded for i in x.ids], np.uint32)))
        room = lengths + (end_id is not None)
        offsets = np.concatenate([[0], np.cumsum(room)])
        out = np.full(offsets[-1], end_id or 0, np.uint32)
        for rows, ids in parts:
            own = lengths[rows]
            out[np.repeat(offsets[rows] - (np.cumsum(own) - own), own) + np.arange(own.sum())] = ids
        return out, offsets


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share what it has learnt."""
    return PieceEncoder(tokenizer_json)
