"""Hashes of many substrings at once, from running sums over all bytes."""

from __future__ import annotations

import numpy as np

from travelbill.llm.common import worker_tables

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
worker_tables.append(_powers)


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread all bits of each hash over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def substring_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``text[start:end]``; equal strings have equal hashes wherever they lie."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(text)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(text) + 1)[starts])
