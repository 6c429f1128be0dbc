"""Splitting whole Arrow text columns into words with numpy.

A batch of texts is handled as one byte buffer: words are runs of word bytes, and every
text starts a new word. All separators used here are ASCII bytes, so splitting bytes is
the same as splitting characters."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Words of a batch of texts: their bytes without separators, the start of each word in
    them (one more at the end), the index of each text's first word (one more at the end)
    and where each word begins in the batch's bytes."""

    data: np.ndarray
    starts: np.ndarray
    texts: np.ndarray
    origin: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts) - 1), np.diff(self.texts))

    def as_arrow(self) -> pa.Array:
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self.origin), [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        )


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offset of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_binary()) for c in texts.chunks] or [pa.array([], pa.large_binary())])
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes = SPACES, lower: bool = False) -> Words:
    """Maximal runs of bytes outside ``separators``; ``lower`` first folds A-Z, and nothing else."""
    data, offsets = text_bytes(texts)
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        data = fold[data]
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    packed = data[inside]
    starts = np.append(np.flatnonzero(first[inside]), len(packed)).astype(np.int64)
    origin = np.flatnonzero(first)
    return Words(packed, starts, np.searchsorted(origin, offsets).astype(np.int64), origin)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: random numbers by byte, times powers of an odd number by place."""
    if not len(words.origin):
        return np.zeros(0, np.uint64)
    powers = np.full(int(words.lengths.max()), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    sums = np.empty(len(words.origin), np.uint64)
    for i in range(0, len(sums), 1 << 14):  # pieces that stay in the processor's cache
        starts = words.starts[i : i + (1 << 14) + 1]
        first = starts[:-1] - starts[0]
        place = np.arange(starts[-1] - starts[0]) - np.repeat(first, np.diff(starts))
        sums[i : i + (1 << 14)] = np.add.reduceat(values[words.data[starts[0] : starts[-1]]] * powers[place], first)
    return mix(sums + words.lengths.astype(np.uint64))


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes in their order."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29))))


def slices(texts: pa.Array | pa.ChunkedArray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``most_bytes`` together, or a single longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) if len(texts) else np.zeros(0, np.int64)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield at, to
        at = to
