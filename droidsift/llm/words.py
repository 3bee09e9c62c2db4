"""Vectorised word arithmetic over Arrow text columns.

Words are maximal runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are handled as bytes: the functions here find the
words of a whole batch at once and hash words, lines and runs of words to 64 bits with
numpy, so a task spends no Python time per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which bounds a task's memory.
# A longer text forms a slice of its own.
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64))


@dataclass
class Texts:
    """Consecutive texts as bytes; text i is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of consecutive texts; those of text i are first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of bounded size; null counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def lower_ascii(texts: Texts) -> Texts:
    """The same texts with A-Z in lower case."""
    return Texts(texts.first_row, _LOWER[texts.data], texts.offsets)


def find_words(texts: Texts, breaks: np.ndarray = _SPACE) -> Words:
    """Maximal runs of bytes that aren't marked in `breaks`, by default those that aren't space."""
    inside = ~breaks[texts.data]
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[texts.offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs data[starts[i]:ends[i]], none of them empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), 0xD1342543DE82EF95, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    codes = _BYTE_CODES[data[np.repeat(starts, lengths) + within]] * powers[within]
    return mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64) * _STEP)


def hash_runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive words, across texts too."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD1342543DE82EF95) + words[k : k + count]
    return mix(total)


def runs_inside(first: np.ndarray, width: int) -> np.ndarray:
    """Start words of the runs of `width` words that lie within one text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(first[:-1] - before, counts)


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of `width` words.

    A text with fewer words has its whole word sequence as one shingle, a text without
    words the empty set.
    """
    found = find_words(texts)
    hashes = hash_spans(texts.data, found.starts, found.ends)
    runs = hash_runs(hashes, width)
    sets = []
    for low, high in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if high - low >= width:
            sets.append(np.unique(runs[low : high - width + 1]))
        else:
            sets.append(hash_runs(hashes[low:high], high - low) if high > low else np.zeros(0, np.uint64))
    return sets
