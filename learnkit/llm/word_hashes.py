"""64-bit hashes of the words of many texts at once."""

from __future__ import annotations

import functools

import numpy as np

# A-Z in lower case; ASCII white space as a blank.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 2**64)


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    def grow(factor: int) -> np.ndarray:
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return grow(_BASE), grow(_INVERSE)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(1 << max(20, (n - 1).bit_length()))
    return up[:n], down[:n]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (and the last end).

    Words are parted by ASCII white space; A-Z count as a-z.  A word's hash is a
    difference of running sums over the bytes, moved to the same power.
    """
    folded = [t.encode("utf-8", "replace").translate(_FOLD) for t in texts]
    joined = np.frombuffer(b" " + b" ".join(folded) + b" ", np.uint8)
    ends = np.cumsum([len(f) + 1 for f in folded])
    up, down = powers(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    inside = joined != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, last = edges[::2], edges[1::2]
    mixed = (sums[last] - sums[first]) * down[first]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    return mixed ^ (mixed >> np.uint64(28)), np.r_[0, np.searchsorted(first, ends, side="left")]
