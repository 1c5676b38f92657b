"""Lossless coding of token ids in small blocks, many blocks side by side.

A range coder turns choices into bytes; the likelier the outcome, the fewer.
For each id the model says first whether its guess is right, then, if not,
which id it is:

* Order 2 and order 1 each remember which id last followed the previous two
  ids, and the previous one, and how often that came true. The surer one gives
  the guess. How likely it is right is mixed from what each order's
  confidence has been worth in the block, with weights that follow the better
  estimate.
* Order 0 codes the ids that weren't guessed, each by its share of the stripe.
  These shares stand in the stripe's header and don't change within it, so
  that an id takes one step rather than one for each bit.

A block starts with an empty model and can be read without the others. All
blocks of a stripe take each step together, as numpy arrays.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 1024
#: Entries each order has for its guesses in a block, a power of two; rarer contexts share.
GUESSES = 256
_WORD = np.uint64(32)
_LOW_WORD = np.uint64(0xFFFFFFFF)
_CHANCE_BITS = np.uint64(16)


@dataclass
class Stripe:
    """Coded blocks and what it takes to read them."""

    n_ids: int
    alphabet: np.ndarray  # ids in use
    shares: np.ndarray  # of each, out of the sum of all, a power of two
    block_words: np.ndarray  # 32-bit words of each block
    checksums: np.ndarray  # crc32 of each block's ids
    words: np.ndarray


def _shares(counts: np.ndarray) -> np.ndarray:
    """Whole shares in proportion to the counts, none below 1, that add up to a power of two."""
    total = 1 << max(16, int(len(counts)).bit_length() + 3)
    shares = np.maximum(1, counts * (total - len(counts)) // counts.sum())
    shares[np.argmax(shares)] += total - shares.sum()
    return shares


class _Writer:
    """Range coder of many blocks: each has the low end and the width of what its decisions leave."""

    def __init__(self, n: int):
        self.low, self.width = np.zeros(n, np.uint64), np.full(n, 2**64 - 1, np.uint64)
        self.out: list[tuple[np.ndarray, np.ndarray]] = []

    def decide(self, n: int, chance: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Code a yes or no for the first ``n`` blocks; ``chance`` of a yes is in 65536ths."""
        low, width = self.low[:n], self.width[:n]
        share = (width >> _CHANCE_BITS) * chance.astype(np.uint64)
        self._store(slice(0, n), low + share * ~bit, np.where(bit, share, width - share))
        return bit

    def choose(self, at: np.ndarray, first: np.ndarray, shares: np.ndarray, bits: np.uint64, chosen: np.ndarray) -> np.ndarray:
        """Code a choice for the blocks ``at``; ``first`` has the sum of the shares before each."""
        part = self.width[at] >> bits
        self._store(at, self.low[at] + part * first[chosen], part * shares[chosen])
        return chosen

    def _store(self, at: np.ndarray | slice, low: np.ndarray, width: np.ndarray) -> None:
        narrow = np.flatnonzero(width <= _LOW_WORD)
        if len(narrow):
            a, w = low[narrow], width[narrow]
            # The upper word is settled, unless the range crosses into the next one: then the larger side stays.
            rest = (~a & _LOW_WORD) + np.uint64(1)
            crosses, upper = rest < w, (rest < w) & (rest < w - rest)
            w = np.where(upper, w - rest, np.where(crosses, rest, w))
            a = np.where(upper, a + rest, a)
            self._shift(narrow if isinstance(at, slice) else at[narrow], a)
            low[narrow], width[narrow] = a << _WORD, w << _WORD
        self.low[at], self.width[at] = low, width

    def _shift(self, at: np.ndarray, low: np.ndarray) -> None:
        self.out.append((at, (low >> _WORD).astype(np.uint32)))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """All words, block by block, and how many each has."""
        every = np.arange(len(self.low))
        for _ in range(2):
            self._shift(every, self.low)
            self.low = self.low << _WORD
        blocks = np.concatenate([at for at, _ in self.out])
        order = np.argsort(blocks, kind="stable")
        return np.concatenate([words for _, words in self.out])[order], np.bincount(blocks, minlength=len(every))


class _Reader(_Writer):
    """Makes the writer's decisions again, from its words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        super().__init__(len(counts))
        self.words = np.append(words, np.uint32(0)).astype(np.uint64)
        self.next = np.cumsum(counts) - counts
        self.code = (self.words[self.next] << _WORD) | self.words[self.next + 1]
        self.next += 2
        self.owner: np.ndarray | None = None

    def decide(self, n: int, chance: np.ndarray, bit: np.ndarray | None = None) -> np.ndarray:
        bit = self.code[:n] - self.low[:n] >= (self.width[:n] >> _CHANCE_BITS) * chance.astype(np.uint64)
        return super().decide(n, chance, ~bit)

    def choose(self, at: np.ndarray, first: np.ndarray, shares: np.ndarray, bits: np.uint64, chosen: np.ndarray | None = None) -> np.ndarray:
        if self.owner is None:
            self.owner = np.repeat(np.arange(len(shares)), shares.astype(np.int64))
        place = (self.code[at] - self.low[at]) // (self.width[at] >> bits)
        return super().choose(at, first, shares, bits, self.owner[place.astype(np.int64)])

    def _shift(self, at: np.ndarray, low: np.ndarray) -> None:
        self.code[at] = (self.code[at] << _WORD) | self.words[np.minimum(self.next[at], len(self.words) - 1)]
        self.next[at] += 1


class _Guesses:
    """One order's guesses: the id that followed each context, and the confidence in it, 0 to 3."""

    def __init__(self, n: int):
        # An entry is an id's place in the alphabet times 4, plus the confidence.
        self.entries = np.zeros(n * GUESSES, np.int32)
        self.worth = np.tile(np.array([8_192, 24_576, 40_960, 53_248], np.int32), n)
        self.block, self.worth_block = np.arange(n) * GUESSES, np.arange(n) * 4

    def look(self, n: int, context: np.ndarray) -> None:
        self.at = self.block[:n] + (context & (GUESSES - 1))
        entry = self.entries.take(self.at)
        self.guess, self.sure = entry >> 2, entry & 3
        self.worth_at = self.worth_block[:n] + self.sure
        self.chance = self.worth.take(self.worth_at)

    def learn(self, chosen: np.ndarray) -> None:
        """Note what came; chances move toward it, always leaving room for both outcomes."""
        right = self.guess == chosen
        self.worth[self.worth_at] = self.chance + ((right * 65_408 + 64 - self.chance) >> 5)
        kept = (self.guess << 2) + np.where(right, np.minimum(self.sure + 1, 3), self.sure - 1)
        self.entries[self.at] = np.where(right | (self.sure > 0), kept, chosen << 2)


def _run(coder: _Writer, lengths: np.ndarray, shares: np.ndarray, chosen: np.ndarray, reading: bool) -> None:
    """Take all blocks through the model, id by id. ``chosen`` has a row for each step; reading fills it.

    Only the last block may be shorter than the others.
    """
    total = int(shares.sum())
    bits, first = np.uint64(total.bit_length() - 1), (np.cumsum(shares) - shares).astype(np.uint64)
    shares = shares.astype(np.uint64)
    one, two = _Guesses(len(lengths)), _Guesses(len(lengths))
    weight = np.full(len(lengths), 128, np.int32)
    last = before = np.zeros(len(lengths), np.int32)
    for step in range(int(lengths[0])):
        n = len(lengths) - int(lengths[-1] <= step)
        last, before = last[:n], before[:n]
        one.look(n, last)
        two.look(n, last * 31 + before * 977 + 1)
        guess = np.where(two.sure > 0, two.guess, one.guess)
        apart = two.chance - one.chance
        chance = one.chance + (apart * weight[:n] >> 8)
        if reading:
            hit = coder.decide(n, chance)
            now = guess
            missed = np.flatnonzero(~hit)
            now[missed] = coder.choose(missed, first, shares, bits)
            chosen[step, :n] = now
        else:
            now = chosen[step, :n]
            hit = coder.decide(n, chance, now == guess)
            missed = np.flatnonzero(~hit)
            coder.choose(missed, first, shares, bits, now[missed])
        weight[:n] = np.minimum(np.maximum(weight[:n] + (hit == (apart > 0)) * 8 - 4, 0), 256)
        one.learn(now)
        two.learn(now)
        last, before = now, last


def _block_lengths(n_ids: int) -> np.ndarray:
    """Full blocks, and what is left as a last one."""
    return np.array([BLOCK_IDS] * (n_ids // BLOCK_IDS) + [n_ids % BLOCK_IDS] * (n_ids % BLOCK_IDS > 0), np.int64)


def _checksums(ids: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(ids[k : k + BLOCK_IDS].astype("<u4")) for k in range(0, len(ids), BLOCK_IDS)], np.uint32)


def encode_ids(ids: np.ndarray) -> Stripe:
    """Code a sequence of ids."""
    if not len(ids):
        return Stripe(0, *(np.zeros(0, np.uint32) for _ in range(5)))
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    counts, place_of = counts[used], np.zeros(len(counts), np.int32)
    place_of[used] = np.arange(len(used))
    lengths = _block_lengths(len(ids))
    chosen = np.zeros(len(lengths) * BLOCK_IDS, np.int32)
    chosen[: len(ids)] = place_of[ids]
    coder, shares = _Writer(len(lengths)), _shares(counts)
    _run(coder, lengths, shares, np.ascontiguousarray(chosen.reshape(-1, BLOCK_IDS).T), reading=False)
    words, sizes = coder.finish()
    return Stripe(len(ids), used.astype(np.uint32), shares.astype(np.uint32), sizes.astype(np.uint32), _checksums(ids), words)


def decode_ids(stripe: Stripe) -> np.ndarray:
    """The ids of a stripe; raises ValueError if a block's checksum doesn't match."""
    lengths = _block_lengths(stripe.n_ids)
    if not len(lengths):
        return np.zeros(0, np.uint32)
    chosen = np.zeros((BLOCK_IDS, len(lengths)), np.int32)
    _run(_Reader(stripe.words, stripe.block_words.astype(np.int64)), lengths, stripe.shares.astype(np.int64), chosen, reading=True)
    ids = stripe.alphabet[chosen.T.reshape(-1)[: stripe.n_ids]]
    wrong = np.flatnonzero(_checksums(ids) != stripe.checksums)
    if len(wrong):
        raise ValueError(f"blocks with a wrong checksum: {wrong.tolist()}")
    return ids
