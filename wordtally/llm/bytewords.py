"""Words of UTF-8 bytes as numpy arrays: where they start and end, and 64-bit hashes."""

from __future__ import annotations

import numpy as np

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_BYTE_VALUES = np.random.default_rng(20231).integers(1, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1), modulo 2 ** 64."""
    steps = np.full(max(count, 1), base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(raw: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that aren't ASCII white space.

    ``breaks`` marks positions where a run is cut in two.
    """
    inside = ~SPACE[raw]
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    first, last = inside & ~before, inside & ~after
    if breaks is not None:
        cut = breaks & inside & before
        first |= cut
        last[:-1] |= cut[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; the spans may not overlap and may not be empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    values = _BYTE_VALUES[raw[place + np.repeat(starts, lengths)]] * powers(_STEP, int(lengths.max()))[place]
    return mix(np.add.reduceat(values, first))
