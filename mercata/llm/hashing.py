"""Hashes of the words and shingles of whole texts, computed on arrays of bytes."""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)
BLOCK = 1 << 18
IS_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS, INVERSES = _powers(MULTIPLIER), _powers(pow(MULTIPLIER, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def _block_hashes(data: np.ndarray) -> np.ndarray:
    # A word's hash is a difference of prefix sums, moved to the word's own start.
    edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_WHITE[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * POWERS[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * INVERSES[starts])


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the text's words in order, with A-Z lower-cased."""
    raw = text.encode().lower()
    if len(raw) <= BLOCK:
        return _block_hashes(np.frombuffer(raw, np.uint8))
    parts, words = [], raw.split()  # long texts go block by block, and a word longer than a block by pieces
    held, size = [], 0
    for w in words:
        if size + len(w) + 1 > BLOCK and held:
            parts.append(_block_hashes(np.frombuffer(b" ".join(held), np.uint8)))
            held, size = [], 0
        if len(w) > BLOCK:
            pieces = [_block_hashes(np.frombuffer(w[i:i + BLOCK], np.uint8)) for i in range(0, len(w), BLOCK)]
            parts.append(_fold(np.concatenate(pieces)))
            continue
        held.append(w)
        size += len(w) + 1
    if held:
        parts.append(_block_hashes(np.frombuffer(b" ".join(held), np.uint8)))
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _fold(h: np.ndarray) -> np.ndarray:
    """One hash for a sequence of hashes."""
    with np.errstate(over="ignore"):
        total = np.uint64(len(h))
        for x in h:
            total = total * np.uint64(MULTIPLIER) + x
    return mix(np.array([total], np.uint64))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_set(text: str, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one, an empty one has none."""
    h = word_hashes(text)
    if len(h) < width:
        return _fold(h) if len(h) else h
    n = len(h) - width + 1
    out = h[:n].copy()
    for k in range(1, width):
        out *= np.uint64(MULTIPLIER)
        out += h[k:n + k]
    return distinct(mix(out))
