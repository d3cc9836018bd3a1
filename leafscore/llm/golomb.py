"""Golomb coding of sorted, distinct integers with numpy.

The gaps of a sorted hash list are close to geometric, for which Golomb codes are the
shortest.  The divisor is a power of two near the mean gap.  All quotients (unary) come
first and all remainders (fixed width) after them, so that both directions need no
loop over values.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<BQ")


def encode(values: np.ndarray) -> bytes:
    """Code of ascending distinct non-negative integers; ``decode`` needs their number."""
    values = np.asarray(values, dtype=np.int64)
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=-1) - 1
    width = int(max(1.0, float(gaps.mean()) * 0.69)).bit_length() - 1
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(int(ends[-1]), dtype=np.uint8)
    unary[ends - 1] = 1
    low = ((gaps[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    return _HEADER.pack(width, len(unary)) + np.packbits(unary).tobytes() + np.packbits(low).tobytes()


def decode(code: bytes, n: int) -> np.ndarray:
    """The ``n`` values of a code."""
    if not n:
        return np.empty(0, dtype=np.int64)
    width, length = _HEADER.unpack_from(code)
    data = np.frombuffer(code, dtype=np.uint8, offset=_HEADER.size)
    split = (length + 7) // 8
    ends = np.flatnonzero(np.unpackbits(data[:split], count=length)) + 1
    quotients = np.diff(ends, prepend=0) - 1
    low = np.unpackbits(data[split:], count=n * width).reshape(n, width).astype(np.int64)
    gaps = (quotients << width) + low @ (np.int64(1) << np.arange(width, dtype=np.int64))
    return np.cumsum(gaps + 1) - 1
