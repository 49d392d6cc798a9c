"""Golomb-Rice codes for sorted unsigned 64-bit numbers."""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<IBIQ")


def encode(values: np.ndarray) -> bytes:
    """Code strictly increasing ``uint64`` values by their gaps.

    Each gap is split at the bit that suits the mean gap: the high part is
    written in unary, the low part in plain bits, each in a stream of its own.
    """
    count = len(values)
    if not count:
        return _HEAD.pack(0, 0, 0, 0)
    gaps = np.diff(values)
    low = int(gaps.mean()).bit_length() - 1 if len(gaps) and gaps.mean() >= 1 else 0
    high = (gaps >> np.uint64(low)).astype(np.int64)
    ends = np.cumsum(high + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    places = np.arange(low, dtype=np.uint64)
    rest = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return (_HEAD.pack(count, low, len(unary), int(values[0]))
            + np.packbits(unary).tobytes() + np.packbits(rest).tobytes())


def decode(code: bytes) -> np.ndarray:
    """The numbers that ``encode`` was given."""
    count, low, unary_bits, first = _HEAD.unpack_from(code)
    if not count:
        return np.zeros(0, np.uint64)
    body = np.frombuffer(code, np.uint8, offset=_HEAD.size)
    cut = -(-unary_bits // 8)
    ends = np.flatnonzero(np.unpackbits(body[:cut], count=unary_bits))
    high = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(body[cut:], count=(count - 1) * low).reshape(count - 1, low)
    gaps = high.astype(np.uint64) << np.uint64(low)
    for place in range(low):
        gaps |= bits[:, place].astype(np.uint64) << np.uint64(place)
    return np.concatenate([[np.uint64(first)], np.uint64(first) + np.cumsum(gaps, dtype=np.uint64)])
