"""Hashes of all words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, np.bool_)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: An odd multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes handled at a time; a longer word is handled whole.
PIECE = 1 << 18
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of `base` modulo 2**64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, PIECE + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that every bit depends on all others; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string or binary array end to end, and where each text starts and the last ends."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64) - int(offsets[0])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words (A-Z only) of all texts, in order, and how many each text has.

    A word's hash is a polynomial in its bytes, taken from running sums, so the work is a
    few array operations for all words together.
    """
    hashes, starts = [], []
    at = 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data):  # up to the next space or start of a text, so that no word is cut
            spaces = np.flatnonzero(SPACES[data[end:end + PIECE]])
            stop = end + int(spaces[0]) if len(spaces) else min(end + PIECE, len(data))
            text = int(bounds[np.searchsorted(bounds, end)])
            if text <= stop or len(spaces):
                end = min(text, stop)
                break
            end = stop
        part = LOWER[data[at:end]]
        inside = ~SPACES[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        own = bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, end)] - at
        first[own] = inside[own]
        last[own - 1] = inside[own - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * powers(BASE, len(part)), out=sums[1:])
        hashes.append(scramble((sums[last + 1] - sums[first]) * powers(INVERSE, len(part))[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), bounds))


def slices(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """Consecutive parts of an array with about `size` bytes of text each."""
    lengths = np.diff(text_bytes(texts)[1])
    at = 0
    for cut in [*np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1, len(texts)]:
        if cut > at:
            yield texts[at:int(cut)]
            at = int(cut)
