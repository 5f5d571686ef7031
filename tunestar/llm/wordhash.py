"""Words of many texts as 64-bit hashes, computed on whole Arrow buffers.

A word is a run of bytes other than ASCII white space. Its hash is a polynomial
over its bytes, equal in every process and on every machine, so that hashes made
by different tasks can be counted and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finalizer)."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256))
_WORD_VALUES = np.where(_SPACE, np.uint64(0), _BYTE_VALUES)


@lru_cache(maxsize=4)
def _powers(size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, 0x5851F42D4C957F2D, np.uint64))


def _segment_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of ``values`` from one start to the next."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = values[starts[0] :]
    lengths = np.diff(np.append(starts, starts[0] + len(values)))
    place = np.arange(len(values)) - np.repeat(starts - starts[0], lengths)
    powers = _powers(1 << int(lengths.max()).bit_length())
    return mix(np.add.reduceat(values * powers[place], starts - starts[0]))


class Texts(NamedTuple):
    """Consecutive texts: their bytes, and where each begins (one more entry: the end)."""

    data: np.ndarray
    offsets: np.ndarray

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, places, side="right") - 1

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


class Words(NamedTuple):
    """Words in text order: hash, index of their text, first byte, length in bytes."""

    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows of a few MB of text (NULL counts as empty).

    One text is never cut, so a slice can be as large as the longest text.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1, first + 1)
        last = min(last, len(texts))
        yield (
            batch.slice(first, last - first),
            Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]),
        )
        first = last


def find_words(texts: Texts, lower: bool = True) -> Words:
    """The words of all texts; ``lower`` ignores the case of A to Z."""
    data = LOWER[texts.data] if lower else texts.data
    space = _SPACE[data]
    begins = ~space
    if len(data):
        after = np.concatenate([[True], space[:-1]])
        after[texts.offsets[texts.offsets < len(data)]] = True
        begins &= after
    starts = np.flatnonzero(begins)
    lengths = np.add.reduceat(~space, starts, dtype=np.int64) if len(starts) else starts
    return Words(_segment_hashes(_WORD_VALUES[data], starts), texts.text_of(starts), starts, lengths)


class Lines(NamedTuple):
    """Lines with at least one word: hash of their bytes and index of their text."""

    hashes: np.ndarray
    text: np.ndarray


def find_lines(texts: Texts, words: Words) -> Lines:
    """The lines that hold a word; equal lines have equal hashes."""
    newline = texts.data == 10
    begins = np.zeros(len(texts.data), bool)
    begins[texts.offsets[texts.offsets < len(texts.data)]] = True
    begins[1:] |= newline[:-1]
    starts = np.flatnonzero(begins)
    values = np.where(newline, np.uint64(0), _BYTE_VALUES[texts.data])
    used = np.unique(np.searchsorted(starts, words.starts, side="right") - 1)
    return Lines(_segment_hashes(values, starts)[used], texts.text_of(starts[used]))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the run's first word."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x5851F42D4C957F2D) + words.hashes[i : i + count]
    first = np.flatnonzero(words.text[:count] == words.text[size - 1 :])
    return mix(total[first]), first
