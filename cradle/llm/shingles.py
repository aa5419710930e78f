"""Words and word shingles of a batch of texts as 64-bit hashes, in NumPy.

Works on the UTF-8 bytes of an Arrow string array, so no Python string is made
per text or word.  Texts are taken whole, in groups of about ``GROUP_BYTES``;
memory is bounded by the larger of that size and the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_rng = np.random.Generator(np.random.PCG64(7))
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]  # A-Z count as a-z
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for positions below ``n``."""
    if n > len(_powers.get("up", ())):
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(n, GROUP_BYTES), base)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets) for runs of whole texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, white: np.ndarray = _WHITE,
                beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, in order, and the index of each text's first word.

    A word is a run of bytes outside ``white``; it never spans two texts.  With
    ``beginnings`` each word is followed by its first so many bytes, for every length
    given (a shorter word by itself again).
    """
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    gap = white[data]
    before = np.empty(n + 1, bool)
    before[1:] = gap
    before[offsets] = True  # a text's first byte starts a word, and ends the one before it
    starts = np.flatnonzero(before[:-1] & ~gap)
    ends = np.flatnonzero(_ends(gap, offsets)) + 1
    up, down = _power(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * up, out=total[1:])
    first = np.searchsorted(starts, offsets)
    if beginnings:
        ends = np.column_stack([ends, *(np.minimum(starts + k, ends) for k in beginnings)]).ravel()
        starts, first = np.repeat(starts, 1 + len(beginnings)), first * (1 + len(beginnings))
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64)), first


def _ends(gap: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    after = np.empty(len(gap), bool)
    after[:-1] = gap[1:]
    after[-1] = True
    after[offsets[(offsets > 0)] - 1] = True
    return after & ~gap


def shingles(words: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words, and the index of each text's first run.

    A text of fewer words, but not none, has its whole sequence as one run.
    """
    n = len(words)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs += padded[k:k + n] * _PLACE[k]
    begin, end = first[:-1], first[1:]
    whole = np.ones(n, bool)
    for k in range(1, size):
        whole[(end - k)[end - k >= begin]] = False
    short = (end > begin) & (end - begin < size)
    at, length = begin[short], (end - begin)[short]
    if len(at):
        runs[at] = length.astype(np.uint64)
        for k in range(size - 1):
            runs[at] += np.where(k < length, padded[at + k] * _PLACE[k], np.uint64(0))
        whole[at] = True
    counts = np.where(short, 1, np.maximum(end - begin - size + 1, 0))
    return mix(runs[whole]), np.concatenate([[0], np.cumsum(counts)])


def distinct(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and the index of each text's first."""
    parts, sizes = [], np.zeros(len(first), np.int64)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b > a:
            own = np.sort(values[a:b])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            parts.append(own)
            sizes[i + 1] = len(own)
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), np.cumsum(sizes)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, distinct shingles, offsets) for runs of texts."""
    for start, data, offsets in groups(texts):
        yield start, *distinct(*shingles(*word_hashes(data, offsets), size))


def fingerprints(sets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums over each set; equal sets have equal sums."""
    out = []
    for salt in (_BASE, _INVERSE):
        total = np.zeros(len(sets) + 1, np.uint64)
        np.cumsum(mix(sets + salt), out=total[1:])
        out.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
    return out[0], out[1]
