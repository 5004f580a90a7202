"""Draw documents that look like a target text collection, by importance resampling.

Words and word pairs are hashed into a fixed number of buckets. A bucket's gain is the
logarithm of how much more often the target hits it than the documents do; a document's
weight is the mean gain of its features, looked up in one array. With Gumbel noise added
to the weights, the documents with the highest scores are a draw without replacement in
proportion to the weights.

The cutoff score is found exactly without a global sort: every partition names the median
of the keys it still has, the median of these, weighted by the partitions' sizes, splits
all keys so that at least a quarter lies on either side, and the side without the cutoff
is discarded. Only the documents drawn are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import bounded, split_words
from tidewater.operators.ids import assign_ids
from tidewater.session import job, run_dir
from tidewater.sources.tables import read_table

BUCKETS = 10_000
#: Share of the documents with at least FEWEST_WORDS words that is drawn, in per cent.
PERCENT, FEWEST_WORDS = 25, 20
#: Keys left when the search for the cutoff sorts them at once.
FEW_KEYS = 10_000

#: Bytes that end a word: ASCII other than letters and digits.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of a word whose checksums are computed side by side; longer words are finished alone.
_SIDE_BY_SIDE = 48


def _checksum_steps() -> np.ndarray:
    """What each byte contributes to a CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _checksum_steps()


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """CRC-32 of many byte strings in ``data``, each continued from the checksum ``before``."""
    sums = ~np.broadcast_to(np.asarray(before, np.uint32), starts.shape)
    live = np.flatnonzero(lengths)
    for j in range(_SIDE_BY_SIDE):
        if not len(live):
            break
        old = sums[live]
        sums[live] = _STEPS[(old ^ data[starts[live] + j]) & 255] ^ old >> 8
        live = live[lengths[live] > j + 1]
    sums = ~sums
    for i in live:
        sums[i] = zlib.crc32(data[starts[i] + _SIDE_BY_SIDE:starts[i] + lengths[i]], int(sums[i]))
    return sums


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, the text each belongs to, and words by text."""
    words = split_words(column, _SEPARATORS)
    owners = words.owners()
    single = checksums(words.data, words.starts, words.lengths)
    first = np.flatnonzero(owners[1:] == owners[:-1])
    spaced = _STEPS[(~single[first] ^ np.uint32(32)) & 255] ^ ~single[first] >> 8
    pairs = checksums(words.data, words.starts[first + 1], words.lengths[first + 1], ~spaced)
    return np.concatenate([single, pairs]) % BUCKETS, np.concatenate([owners, owners[first]]), words.counts()


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in bounded(batches):
            total += np.bincount(_features(batch.column("text"))[0], minlength=BUCKETS)
        hit = np.flatnonzero(total)
        yield pa.record_batch([pa.array(hit), pa.array(total[hit])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down: the logarithm of its frequency in
    the texts of ``target`` over that in ``docs``, with one added to every count."""
    have, want = _bucket_counts(docs), _bucket_counts(target)
    return np.floor(1000 * np.log((want + 1) * (have.sum() + BUCKETS) / ((have + 1) * (want.sum() + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down; 0
    without features) of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            buckets, owners, words = _features(batch.column("text"))
            sizes = np.bincount(owners, minlength=len(words))
            sums = np.zeros(len(words), np.int64)
            np.add.at(sums, owners, gains[buckets])
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, (words, sizes, sums // np.maximum(sizes, 1)))],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, drawn from a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The (lower) median key of a partition and its number of keys."""
    keys = pa.Table.from_batches(batches) if (batches := [b for b in batches if len(b)]) else None
    if keys is not None:
        columns = [c.to_numpy() for c in keys.columns]
        middle = np.lexsort(columns[::-1])[(len(keys) - 1) // 2]
        yield pa.record_batch([pa.array([c[middle]]) for c in [*columns, np.full(len(keys), len(keys))]], names=["a", "b", "c", "n"])


def cutoff_key(keys: DataFrame, place: int, few: int = FEW_KEYS) -> tuple[int, int, int]:
    """The key that comes at ``place`` (from 1) in ascending order of ``keys``, which has
    three long columns without NULLs and no row twice."""
    keys = keys.toDF("a", "b", "c")
    key = F.struct("a", "b", "c")

    def literal(values: tuple[int, ...]) -> Column:
        return F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip("abc", values)])

    while True:
        medians = sorted((r.a, r.b, r.c, r.n) for r in keys.mapInArrow(_medians, "a long, b long, c long, n long").collect())
        sizes = np.cumsum([m[3] for m in medians])
        if sizes[-1] <= max(few, 1):
            return tuple(sorted(map(tuple, keys.collect()))[place - 1])
        pivot = literal(medians[int(np.searchsorted(2 * sizes, sizes[-1]))][:3])
        below = keys.filter(key <= pivot).count()
        keys = keys.filter(key <= pivot if place <= below else key > pivot)
        place -= 0 if place <= below else below


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, fewest_words: int = FEWEST_WORDS,
             seed: int = 7, few: int = FEW_KEYS) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (``doc_id long, text string``; more columns are
    ignored) that have ``fewest_words`` words or more, preferring those like the texts of
    ``target`` (``text string``).

    Words are runs of letters and digits (all of those outside ASCII included), with A-Z
    lower-cased. Returns one row per row of ``docs``: ``doc_id``, ``n_features`` (words
    and pairs of neighbouring words), ``weight``, ``score`` and ``rank`` (from 1 by score,
    ties to the smaller id; NULL if not drawn). A repeated row has an equal score and is
    drawn on its own. A NULL id is one more id, last in ties. NULL and empty texts have weight 0 and are not
    drawn. With an empty target all documents are weighed against even frequencies; an
    empty ``docs`` gives no rows.
    """
    scored = weigh(docs, bucket_gains(docs, target)).withColumn("score", F.col("weight") + _noise(seed))
    folder = run_dir(docs.sparkSession, "resampled")
    last = F.coalesce("doc_id", F.lit(2**63 - 1))
    scored.withColumns({"row": F.monotonically_increasing_id(), "behind": -F.col("score"), "id": last}).write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    columns = ["doc_id", "n_features", "weight", "score"]
    order, fits = ["behind", "id", "row"], F.col("n_words") >= fewest_words
    drawn = scored.filter(fits).count() * percent // 100
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last_key = cutoff_key(scored.filter(fits).select(order), drawn, few)
    chosen = fits & (F.struct(*order) <= F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(order, last_key)]))
    ranked = assign_ids(scored.filter(chosen).orderBy(*order).select(columns), 1, "rank")
    return ranked.select(*columns, "rank").union(scored.filter(~chosen).select(*columns, F.lit(None).cast("long")))


@job
def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the ``documents`` table drawn towards the texts of ``benchmark``."""
    return resample(read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark", ["text"]))
