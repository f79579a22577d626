"""Words of whole texts as numpy arrays: splitting, hashing, and windows of several words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Nothing is normalized unless asked for. Texts arrive as Arrow
columns; :func:`text_chunks` keeps the working arrays small however many rows a batch
has, and a text longer than a chunk is handled whole, alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
# A word's hash is a polynomial in this number over random values of its bytes, modulo 2 ** 64.
_BASE = 0xD1342543DE82EF95


def _tables(seed: int) -> np.ndarray:
    """A random 64-bit number for each byte value."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 64, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to ``n`` of ``base``."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_TABLES = {seed: _tables(seed) for seed in (1, 2)}
_POWERS = [_powers(base, 1 << 16) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Words:
    """The words of several texts: byte offsets into ``data``, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of text i
    text_start: np.ndarray  # text_start[i]:text_start[i + 1] are the bytes of text i

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column of about ``limit`` bytes, each with the index of its first row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (nulls as empty) and each text's offsets into them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split every text into words; ``lower`` lower-cases the letters A to Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets < len(data))]
    begins[edges] = inside[edges]  # a text's first byte never continues the text before it
    start = np.flatnonzero(begins)
    stops = ~inside
    stops[offsets] = True
    end = np.flatnonzero(stops[1:] & inside[:-1]) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


def hash_words(words: Words, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each word's bytes.

    Running sums over a stretch of text give the polynomial of every word in it; dividing
    by the power at the word's start makes it the same wherever the word stands.
    """
    out = np.empty(len(words.start), np.uint64)
    at = 0
    while at < len(out):
        begin = words.start[at]
        to = max(at + 1, int(np.searchsorted(words.end, begin + len(_POWERS[0]), side="left")))
        start, end = words.start[at:to] - begin, words.end[at:to] - begin
        power, inverse = _POWERS if end[-1] < len(_POWERS[0]) else (_powers(int(x[1]), int(end[-1])) for x in _POWERS)
        sums = np.zeros(end[-1] + 1, np.uint64)
        np.cumsum(_TABLES[seed][words.data[begin : begin + end[-1]]] * power[: end[-1]], out=sums[1:])
        out[at:to] = (sums[end] - sums[start]) * inverse[start]
        at = to
    return mix(out + (words.end - words.start).astype(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one mapping)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_windows(hashes: np.ndarray, first: np.ndarray, size: int, factor: int = 0x9E3779B97F4A7C15) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word.

    Another odd ``factor`` gives hashes that collide independently.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= np.uint64(factor)
        total += hashes[k : k + n]
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(size, size + n) <= last)
    return mix(total[at]), at


def covered(at: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a run of ``size`` words that starts at one of ``at``."""
    steps = np.bincount(at, minlength=n_words + 1)[: n_words + 1] - np.bincount(at + size, minlength=n_words + 1)[: n_words + 1]
    return np.cumsum(steps)[:n_words] > 0


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The texts made of the words to ``keep``, one space between them."""
    doc = np.repeat(np.arange(len(words.first) - 1), words.counts())[keep]
    start, length = words.start[keep], words.end[keep] - words.start[keep]
    last = np.ones(len(doc), bool)
    last[:-1] = doc[1:] != doc[:-1]
    taken = length + ~last  # with the space after it
    stop = np.cumsum(taken)
    source = np.arange(taken.sum()) + np.repeat(start - (stop - taken), taken)
    data = words.data[np.minimum(source, len(words.data) - 1)] if len(source) else np.empty(0, np.uint8)
    data[stop[~last] - 1] = 32
    offsets = np.concatenate([[0], np.cumsum(np.bincount(doc, weights=taken, minlength=len(words.first) - 1))]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())
