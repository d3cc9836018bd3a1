"""A counting quotient filter over phrases of word numbers that loses nothing.

A phrase of up to three word numbers is one long key.  A Feistel network shuffles its bits,
which can be undone, so equal-sized ranges of shuffled keys hold about equally many phrases
whatever the words.  The first part of the shuffled key, the quotient, is not stored with
each entry: entries lie sorted by it, and one bit string tells how many each quotient has.
The whole rest, the remainder, is stored, so that no two phrases can be taken for one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def _mix(values: np.ndarray, multiplier: int, bits: int) -> np.ndarray:
    """``bits`` hash bits of each value."""
    x = (values ^ (values >> np.uint64(29))) * np.uint64(multiplier)
    return (x ^ (x >> np.uint64(32))) * np.uint64(multiplier) >> np.uint64(64 - bits)


def shuffle(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotients (``bits`` wide) and remainders (twice that) of rows of three word numbers."""
    first, second, third = words.astype(np.uint64)
    remainder, quotient = (first << np.uint64(bits)) | second, third
    for i, multiplier in enumerate(_MULTIPLIERS):
        if i % 2 == 0:
            quotient = quotient ^ _mix(remainder, multiplier, bits)
        else:
            remainder = remainder ^ _mix(quotient, multiplier, 2 * bits)
    return quotient, remainder


def unshuffle(quotient: np.ndarray, remainder: np.ndarray, bits: int) -> np.ndarray:
    """The word numbers that :func:`shuffle` was given."""
    for i, multiplier in reversed(list(enumerate(_MULTIPLIERS))):
        if i % 2 == 0:
            quotient = quotient ^ _mix(remainder, multiplier, bits)
        else:
            remainder = remainder ^ _mix(quotient, multiplier, 2 * bits)
    low = np.uint64((1 << bits) - 1)
    return np.stack((remainder >> np.uint64(bits), remainder & low, quotient)).astype(np.int64)


def _narrow(values: np.ndarray, width: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _widen(data: bytes, width: int) -> np.ndarray:
    values = np.zeros((len(data) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return values.reshape(-1).view("<u8")


class PhraseFilter(NamedTuple):
    """Phrases of one range of quotients with their counts, sorted by quotient and remainder."""

    quotient: np.ndarray
    remainder: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, quotient: np.ndarray, remainder: np.ndarray, count: np.ndarray) -> PhraseFilter:
        """A filter of phrases in any order; counts of equal ones add up."""
        order = np.lexsort((remainder, quotient))
        quotient, remainder = quotient[order], remainder[order]
        new = np.ones(len(order), bool)
        new[1:] = (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])
        start = np.flatnonzero(new)
        total = np.add.reduceat(count[order], start) if len(start) else count[:0]
        return cls(quotient[start], remainder[start], total)

    @classmethod
    def merged(cls, parts: list[PhraseFilter]) -> PhraseFilter:
        return cls.of(*map(np.concatenate, zip(*parts)))

    def ranges(self, edges: np.ndarray) -> list[tuple[int, PhraseFilter]]:
        """The filter cut at the quotients ``edges``; only ranges that hold phrases."""
        cut = np.searchsorted(self.quotient, edges).tolist()
        return [(i, PhraseFilter(*(x[a:b] for x in self))) for i, (a, b) in enumerate(zip(cut, cut[1:])) if a < b]

    def stored(self, first: int, last: int, bits: int) -> tuple[bytes, bytes, bytes]:
        """Run bits, remainders and counts, for quotients from ``first`` up to ``last``."""
        places = self.quotient.astype(np.int64) - first + np.arange(len(self.quotient))
        runs = np.zeros(last - first + len(self.quotient), np.uint8)
        runs[places] = 1
        width = (int(self.count.max()).bit_length() + 7) // 8
        return np.packbits(runs).tobytes(), _narrow(self.remainder, (2 * bits + 7) // 8), bytes([width]) + _narrow(self.count, width)

    @classmethod
    def load(cls, runs: bytes, remainders: bytes, counts: bytes, first: int, bits: int) -> PhraseFilter:
        places = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8)))
        quotient = (places - np.arange(len(places)) + first).astype(np.uint64)
        return cls(quotient, _widen(remainders, (2 * bits + 7) // 8), _widen(counts[1:], counts[0]).astype(np.int64))
