"""Benchmark passages inside documents.

A document is read through windows of a benchmark item's own length; one that is shorter
than the item is a single window. Every window that could match has a SimHash fingerprint, 64 bits in which similar windows differ little.
Items are indexed by each of the fingerprint's eight bytes with up to two of its bits
flipped; two fingerprints that differ in at most 23 bits agree that closely in at least
one byte, so the index misses none of them. Each candidate is then verified by the
weighted Jaccard similarity of its five-word shingles with the item's, 0.8 or more.

A window as long as the item can only reach 0.8 if eight ninths of its shingles occur in
some item (a shorter one needs four ninths of its own and the item's number together), so
windows with fewer are passed over before they get a fingerprint.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import SHINGLE_WORDS, SPACES_AND_PUNCTUATION, bounded, hash_words, mix, shingle, split_words
from tidewater.session import job
from tidewater.sources.tables import read_table

SIMILARITY = 0.8
RADIUS = 23
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_AT_ONCE = 20_000
_FLIPS = np.array([0] + [1 << i for i in range(8)] + [1 << i | 1 << j for i, j in combinations(range(8), 2)], np.uint8)
_BITS = np.arange(64, dtype=np.uint64)


def fingerprint(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes: a bit is set where most shingles set it."""
    votes = np.zeros((len(shingles), 64), np.int32)
    for column in shingles.T:
        votes += (mix(column, 51)[:, None] >> _BITS & np.uint64(1)).astype(np.int32)
    return ((votes * 2 > shingles.shape[1]) * (np.uint64(1) << _BITS)).sum(1, dtype=np.uint64)


class _Items:
    """One block of items, ready to be looked up. Items of fewer than five words are
    matched on all their words at once."""

    def __init__(self, ids: list, texts: list):
        words = split_words(pa.array(texts, pa.string()), SPACES_AND_PUNCTUATION)
        found, lengths = shingle(words, hash_words(words)), words.counts()
        self.ids = ids
        self.bags = [found.hashes[a:b] for a, b in zip(*[np.searchsorted(found.owners, np.arange(len(ids)) + k) for k in (0, 1)])]
        self.prints = np.array([fingerprint(b[None])[0] if len(b) else 0 for b in self.bags], np.uint64)
        self.shingles = np.unique(found.hashes)
        self.by_length: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        for i in np.flatnonzero(lengths):
            index = self.by_length[int(lengths[i])]
            for byte, value in enumerate(self.prints[i:i + 1].view(np.uint8)):
                for near in value ^ _FLIPS:
                    index[byte, int(near)].append(int(i))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.shingles >> np.uint64(44)).astype(np.int64)] = True

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in some item; a bit table settles most of them."""
        hits = self.seen[(shingles >> np.uint64(44)).astype(np.int64)]
        some = np.flatnonzero(hits)
        at = np.minimum(np.searchsorted(self.shingles, shingles[some]), len(self.shingles) - 1)
        hits[some] = self.shingles[at] == shingles[some]
        return hits

    def match(self, length: int, windows: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(window, item, similarity) of all matches between rows of shingles, as many as
        the items' or fewer, and the items of ``length`` words."""
        index = self.by_length[length]
        prints = fingerprint(windows)
        for w, parts in enumerate(prints.view(np.uint8).reshape(-1, 8).tolist()):
            near = {i for key in enumerate(parts) for i in index.get(key, ())}
            bag = Counter(windows[w].tolist()) if near else None
            for i in near:
                if int(prints[w] ^ self.prints[i]).bit_count() <= RADIUS:
                    common = (bag & Counter(self.bags[i].tolist())).total()
                    similarity = common / (windows.shape[1] + len(self.bags[i]) - common)
                    if similarity >= SIMILARITY:
                        yield w, i, similarity


def _search(items: _Items, texts: pa.Array) -> list[tuple[int, int, int, int, float]]:
    """(text, item, first word, words, similarity), the best window of each text and item."""
    words = split_words(texts, SPACES_AND_PUNCTUATION)
    hashes, best = hash_words(words), {}
    for size in {min(n, SHINGLE_WORDS) for n in items.by_length}:
        found = shingle(words, hashes, size)
        held = items.holds(found.hashes)
        hit = np.unique(found.owners[held])
        inside = np.flatnonzero(np.isin(found.owners, hit))
        owners, shingles = found.owners[inside], found.hashes[inside]
        starts = found.words[inside] - (words.ends - words.counts())[owners]
        until = np.concatenate([[0], np.cumsum(held[inside])])
        whole = np.flatnonzero(np.diff(owners, prepend=-1))
        sizes = np.diff(whole, append=len(owners))
        by_size = {int(m): whole[sizes == m] for m in np.unique(sizes[sizes < max(items.by_length)])}
        for length in items.by_length:
            n = length - size + 1
            if min(length, SHINGLE_WORDS) != size:
                continue
            least = SIMILARITY / (1 + SIMILARITY)
            windows = [(m, f[until[f + m] - until[f] >= least * (m + n) - 1e-9])
                       for m in range(math.ceil(SIMILARITY * n - 1e-9), n) if (f := by_size.get(m)) is not None]
            if len(inside) >= n:
                windows.append((n, np.flatnonzero((until[n:] - until[:-n] >= least * 2 * n - 1e-9)
                                                  & (owners[n - 1:] == owners[:len(owners) - n + 1]))))
            for m, first in windows:
                for at in range(0, len(first), 10_000):
                    some = first[at:at + 10_000]
                    for w, i, similarity in items.match(length, shingles[some[:, None] + np.arange(m)]):
                        key = int(owners[some[w]]), i
                        if similarity > best.get(key, (0, 0, 0.0))[2]:
                            best[key] = int(starts[some[w]]), m + size - 1, similarity
    return [(*key, *value) for key, value in best.items()]


FOUND = "doc_id long, item_id long, first_word int, n_words int, similarity double"


def find_passages(docs: DataFrame, items: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Every occurrence of an item of ``items`` (``item_id long, text string``) in
    ``docs`` (``doc_id long, text string``; more columns of either are ignored).

    Returns one row per document row and item it holds: ``doc_id``, ``item_id``,
    ``first_word`` and ``n_words`` of the best window, and its ``similarity``. Words are
    lower-cased and parted by white space and ASCII punctuation. Items or documents
    without words (NULL, empty) match nothing, and a document shorter than an item is
    compared with it as a whole. Items stream to the driver in blocks of ``items_at_once``, each of
    which is one pass over the documents; no items give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    result = spark.createDataFrame([], FOUND)
    rows = items.select(F.col("item_id").cast("long"), "text").filter("text is not null").toLocalIterator()
    while block := list(islice(rows, items_at_once)):
        shared = spark.sparkContext.broadcast([tuple(r) for r in block])

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = _Items(*zip(*shared.value))
            for batch in bounded(batches) if len(index.shingles) else ():
                if found := _search(index, batch.column("text")):
                    text, item, first, length, similarity = zip(*found)
                    yield pa.record_batch({
                        "doc_id": batch.column("doc_id").take(pa.array(text)), "item_id": pa.array([index.ids[i] for i in item], pa.int64()),
                        "first_word": pa.array(first, pa.int32()), "n_words": pa.array(length, pa.int32()), "similarity": pa.array(similarity)})

        result = result.union(docs.mapInArrow(search, FOUND))
    return result


@job
def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return find_passages(read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark"))
