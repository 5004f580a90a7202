"""Words and five-word shingles of text columns as 64-bit hashes.

The functions take one Arrow column (a batch of texts inside a Spark task) and
work on its UTF-8 bytes with numpy, so a word costs a few dozen nanoseconds and
no Python string is made. A NULL text counts as an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Words per shingle wherever texts are compared for near copies.
SHINGLE_WORDS = 5

_SPACES = b" \t\n\v\f\r"
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LONG_WORD = 256


def _lookup(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Byte classes that end a word: white space only, or ASCII punctuation as well.
SPACES = _lookup(_SPACES)
SPACES_AND_PUNCTUATION = _lookup(_SPACES + _PUNCTUATION)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def mix(x: np.ndarray | np.uint64, salt: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of text at most (one row
    at least), so that the arrays made from them stay small."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < len(ends):
            until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, until - at)
            at = until


class Words(NamedTuple):
    """Words of a batch in text order; text ``i`` owns ``ends[i-1]:ends[i]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ends)), self.counts())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n+1 offsets of its texts in them."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, separators: np.ndarray = SPACES) -> Words:
    """Runs of bytes outside ``separators``, with A-Z lower-cased."""
    data, offsets = text_bytes(column)
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first] = inside[first]
    stops[last] = inside[last]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(stops) + 1 - starts
    return Words(_LOWER[data], starts, lengths, np.searchsorted(starts, offsets[1:]))


def hash_words(words: Words, most: int | None = None) -> np.ndarray:
    """One 64-bit hash a word, read eight bytes at a time; ``most`` hashes only a
    word's first bytes, which gives words with a common beginning one hash."""
    starts, lengths = words.starts, words.lengths
    if most is not None:
        lengths = np.minimum(lengths, most)
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    loads = np.ndarray(len(padded) - 7, "<u8", buffer=padded, strides=(1,))
    hashes = mix(loads[starts] & _KEEP[np.minimum(lengths, 8)], 1)
    rest = np.flatnonzero(lengths > 8)
    long = rest[lengths[rest] > _LONG_WORD]
    rest = rest[lengths[rest] <= _LONG_WORD]
    at = 8
    while len(rest):
        left = np.minimum(lengths[rest] - at, 8)
        with np.errstate(over="ignore"):
            hashes[rest] = mix(hashes[rest] * np.uint64(0xD6E8FEB86659FD93) ^ (loads[starts[rest] + at] & _KEEP[left]))
        at += 8
        rest = rest[lengths[rest] > at]
    for i in long:
        word = words.data[starts[i]:starts[i] + lengths[i]]
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes


class Shingles(NamedTuple):
    """Shingle hashes of a batch in text order and the text each belongs to;
    ``words`` holds the batch position of each shingle's first word."""

    hashes: np.ndarray
    owners: np.ndarray
    words: np.ndarray


def shingle(words: Words, hashes: np.ndarray, size: int = SHINGLE_WORDS) -> Shingles:
    """Hashes of every ``size`` neighbouring words; a text with fewer words has one
    shingle of all its words, and a text without words has none."""
    n = len(hashes)
    counts, ends = words.counts(), words.ends
    owners = words.owners()
    left = ends[owners] - np.arange(n)
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for j in range(size):
            factor = np.uint64((0xA0761D6478BD642F * (2 * j + 1)) % 2**64 | 1)
            part = hashes[j:] * factor
            total[:n - j] += np.where(left[:n - j] > j, part, np.uint64(0)) if j else part
    keep = left >= size
    short = (counts > 0) & (counts < size)
    keep[(ends - counts)[short]] = True
    at = np.flatnonzero(keep)
    return Shingles(mix(total[at], 2), owners[at], at)


class Bags(NamedTuple):
    """Multisets of shingles: a row for each text and distinct shingle. ``keys`` tell
    (text, shingle) pairs apart and are sorted."""

    keys: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def bags(shingles: Shingles) -> Bags:
    """Count each text's repeated shingles."""
    keys = mix(shingles.hashes ^ mix(shingles.owners.astype(np.uint64), 3), 4)
    keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return Bags(keys, shingles.hashes[first], shingles.owners[first], counts)


def text_bags(column: pa.Array) -> Bags:
    """The five-word shingle multisets of a column of texts; words are lower-cased
    and ASCII punctuation separates them."""
    words = split_words(column, SPACES_AND_PUNCTUATION)
    return bags(shingle(words, hash_words(words)))
