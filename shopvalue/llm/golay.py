"""The binary Golay code of length 23, as hash keys that survive bit errors.

The code has 4,096 words, and every 23-bit value lies within 3 bits of exactly one of
them. ``nearby`` gives the numbers of all code words within 4 bits of a value: one to
six of them. If two values differ in at most one bit, the nearest code word of either is
among the nearby ones of the other: it is at most 3 bits from the first, so at most 4
from the second.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

BITS = 23
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011
_PARITY_BITS = 11
MOST_NEARBY = 6


def _remainder(value: np.ndarray) -> np.ndarray:
    """Each value modulo the generator; 0 exactly for code words."""
    value = value.astype(np.int64)
    for bit in range(BITS - 1, _PARITY_BITS - 1, -1):
        value = np.where(value >> bit & 1, value ^ (GENERATOR << (bit - _PARITY_BITS)), value)
    return value


@lru_cache(maxsize=1)
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """Per remainder, the error patterns of up to 4 bits, lightest first; and their number."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(BITS), n)])
    table = np.zeros((1 << _PARITY_BITS, MOST_NEARBY), dtype=np.int64)
    count = np.zeros(1 << _PARITY_BITS, dtype=np.int64)
    for pattern, rest in zip(patterns.tolist(), _remainder(patterns).tolist(), strict=True):
        table[rest, count[rest]] = pattern
        count[rest] += 1
    return table, count


def nearby(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (0 to 4,095) of the code words near each value, the nearest one first.

    Returns an array of ``MOST_NEARBY`` columns and how many of them hold for each row.
    """
    table, count = _errors()
    rest = _remainder(values)
    return (values.astype(np.int64)[:, None] ^ table[rest]) >> _PARITY_BITS, count[rest]
