"""Vectorised hashing of words and word shingles over Arrow batches of text.

Words are maximal runs of bytes other than space and ``\\t``-``\\r``, with A-Z
lower-cased.  A batch's text buffer is hashed as one byte array: no Python loop
over words, and memory follows the block size and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at once; blocks end at white space, so a longer word widens its block.
BLOCK_BYTES = 1 << 20

_RNG = np.random.default_rng(20_25)
_BYTE_VALUE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_power_cache: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_power_cache.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 4096)
        _power_cache["up"] = _powers(_BASE, size)
        _power_cache["down"] = _powers(_BASE_INVERSE, size)
    return _power_cache["up"][:n], _power_cache["down"]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that arrays over a batch's text stay small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and each text's start in them
    (one more entry for the end).  Null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if pa.types.is_large_string(texts.type):
        width = np.int64
    else:
        width = np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def _block_ends(space: np.ndarray, n: int) -> Iterator[int]:
    end = 0
    while end < n:
        end = min(end + BLOCK_BYTES, n)
        while end < n and not space[end]:
            ahead = np.flatnonzero(space[end:end + BLOCK_BYTES])
            end = end + int(ahead[0]) if len(ahead) else min(end + BLOCK_BYTES, n)
        yield end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word and the index of each text's first word
    (one more entry for the end)."""
    raw, bounds = text_bytes(texts)
    n = len(raw)
    space = _SPACE[raw]
    starts_mask = ~space
    starts_mask[1:] &= space[:-1]
    inner = bounds[(bounds > 0) & (bounds < n)]
    starts_mask[inner] = ~space[inner]  # a text's first byte begins a word even without white space before it
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    hashes, begin = [], 0
    for end in _block_ends(space, n):
        starts = np.flatnonzero(starts_mask[begin:end])
        if len(starts):
            up, down = _power_tables(end - begin)
            value = _BYTE_VALUE[raw[begin:end]]
            value *= up
            value[space[begin:end]] = 0
            total = np.add.reduceat(value, starts)
            hashes.append(mix(total * down[starts]))
        begin = end
    word_starts = np.flatnonzero(starts_mask)
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), np.searchsorted(word_starts, bounds)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=first[1:])
    return hashes[first]


def shingle_runs(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the hashes of its ``width``-word shingles, in text order.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words, first = word_hashes(texts)
    step = _STEP[:width]
    full = len(words) - width + 1
    if full > 0:
        rolled = words[:full] * step[0]
        for j in range(1, width):
            rolled += words[j:full + j] * step[j]
        rolled = mix(rolled)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= width:
            yield rolled[begin:end - width + 1]
        elif end > begin:
            short = (words[begin:end] * step[:end - begin]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(end - begin)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles."""
    return map(_distinct, shingle_runs(texts, width))
