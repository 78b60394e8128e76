"""Word hashes of whole batches of texts, computed by numpy on their bytes.

A word is a run of bytes other than space and the controls 9 to 13. Its hash
is a polynomial of its bytes; sums over a prefix of the batch give it for all
words at once. The lowest eight bits tell the word's last two bytes apart, so
that words can be pooled by their ending.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

POOLS = 256
_BASE = 0x9E3779B97F4A7C15
_GAP = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_AT_ONCE = 1 << 20


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, from the zeroth."""
    up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(21, (size - 1).bit_length()))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    gap = _GAP[data]
    first = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    last = np.flatnonzero(~gap[:-1] & gap[1:])
    up, down = _powers_to(len(data))
    sums = np.cumsum(_CODES[data] * up[: len(data)], dtype=np.uint64)
    hashes = _mix((sums[last] - sums[first - 1]) * down[first])
    ending = data[last].astype(np.uint64) * np.uint64(31) + np.where(last > first, data[last - 1], 0).astype(np.uint64) * np.uint64(7)
    hashes = (hashes & ~np.uint64(POOLS - 1)) | (ending % np.uint64(POOLS))
    bounds = np.cumsum([1] + [len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(first, bounds))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and the number of words of each text."""
    hashes, counts, start, size = [], [], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _AT_ONCE or i == len(texts) - 1:
            h, n = _batch(texts[start:i + 1])
            hashes.append(h), counts.append(n)
            start, size = i + 1, 0
    return np.concatenate(hashes or [np.zeros(0, np.uint64)]), np.concatenate(counts or [np.zeros(0, np.int64)])


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, one for each place where such a run begins."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers_to(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])
    return _mix((sums[length:] - sums[:-length]) * down[: len(words) - length + 1])
