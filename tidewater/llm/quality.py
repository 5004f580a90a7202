"""Document quality from weak labels.

Simple heuristics (shouting, symbol noise, tables of fragments, repeated words, and so
on) each vote that a text is good or poor, or abstain. None is reliable alone. An
expectation-maximisation run over how often each combination of votes occurs estimates
every heuristic's accuracy and, from it, how likely each combination is a poor text.
Those posteriors are the labels a hashed linear model learns from; it scores texts by
the shapes of their words, so it also judges texts on which the heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import bounded, hash_words, mix, split_words, text_bytes
from tidewater.session import job
from tidewater.sources.tables import read_table

#: Different texts the linear model is fitted on: those with the lowest hashes.
TRAINING_TEXTS = 20_000
BUCKETS = 4096
POOR = 0.5

#: Each heuristic looks at the share of a text's words with a trait. A text votes
#: "poor" at or above the second value, "good" below the first, else it abstains.
HEURISTICS = {
    "shouting": (0.05, 0.2),        # words of three or more letters, all upper case
    "symbol_tail": (0.02, 0.1),     # words that end in two or more symbols
    "lone_symbols": (0.02, 0.1),    # words made of symbols alone
    "repeats": (0.03, 0.1),         # words equal to the word before
    "few_different": (0.7, 0.9),    # words that occur before in the text
    "rare_letters": (0.05, 0.25),   # words with more digits and symbols than letters
}

_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[ord("a"):ord("z") + 1] = ord("a")
_CLASSES[128:] = ord("a")
_CLASSES[ord("A"):ord("Z") + 1] = ord("A")
_CLASSES[ord("0"):ord("9") + 1] = ord("0")
_SYMBOL = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)])


class _Traits(NamedTuple):
    owners: np.ndarray
    counts: np.ndarray
    shares: np.ndarray
    buckets: np.ndarray


def _traits(column: pa.Array) -> _Traits:
    """Shares of words with each trait, and each word's shape as a bucket number."""
    words = split_words(column)
    raw = text_bytes(column)[0]
    n, owners, counts = len(column), words.owners(), words.counts()
    hashes, starts, lengths = hash_words(words), words.starts, words.lengths
    last = starts + lengths - 1
    upper, letter = _CLASSES[raw] == ord("A"), np.isin(_CLASSES[raw], [ord("a"), ord("A")])
    until = lambda marks: np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    uppers, letters = until(upper), until(letter)
    own_upper, own_letters = uppers[last + 1] - uppers[starts], letters[last + 1] - letters[starts]
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
    seen = np.ones(len(hashes), bool)
    seen[np.unique(mix(hashes ^ mix(owners.astype(np.uint64), 31)), return_index=True)[1]] = False
    marks = [(own_upper >= 3) & (own_upper * 2 > own_letters), (lengths > 2) & _SYMBOL[raw[last]] & _SYMBOL[raw[np.maximum(last - 1, 0)]],
             own_letters == 0, same, seen, own_letters * 2 < lengths]
    shares = np.stack([np.bincount(owners, m, n) for m in marks], 1) / np.maximum(counts, 1)[:, None]
    shape = np.zeros(len(hashes), np.uint64)
    for back in range(3):
        shape = shape * np.uint64(256) + np.where(lengths > back, _CLASSES[raw[np.maximum(last - back, 0)]], 0).astype(np.uint64)
    shape = shape * np.uint64(256) + _CLASSES[raw[starts]].astype(np.uint64)
    shape = shape * np.uint64(4) + same * np.uint64(2) + seen
    return _Traits(owners, counts, shares, (mix(shape, 32) % np.uint64(BUCKETS)).astype(np.int64))


def _votes(traits: _Traits) -> np.ndarray:
    """One number for each text: a base-3 digit per heuristic (0 abstains, 1 good, 2
    poor). Texts without words have no votes."""
    good, poor = np.array(list(HEURISTICS.values())).T
    votes = np.where(traits.shares >= poor, 2, np.where(traits.shares < good, 1, 0))
    votes[traits.counts == 0] = 0
    return votes @ 3 ** np.arange(len(HEURISTICS))


def poor_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How likely each vote pattern is a poor text, from the patterns' frequencies alone.

    Expectation: each pattern's chance of being poor under the current accuracies.
    Maximisation: accuracies and the share of poor texts under those chances. It starts
    from the plain majority, which also fixes which of the two classes is the poor one.
    """
    digits = patterns[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    votes = digits[:, :, None] == np.arange(3)
    poor = (1 + (digits == 2).sum(1) * 2) / (2 + (digits == 2).sum(1) * 2 + (digits == 1).sum(1))
    for _ in range(rounds):
        chance = []
        for weight in (counts * poor, counts * (1 - poor)):
            rates = (np.einsum("p,phv->hv", weight, votes) + 0.1) / (weight.sum() + 0.3)
            chance.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + (votes * np.log(rates)).sum((1, 2)))
        poor = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -50, 50)))
    return poor


class QualityModel(NamedTuple):
    """Weight of each bucket and the constant; ``posteriors`` keeps the vote patterns'
    chances for a look at the heuristics."""

    weights: np.ndarray
    constant: float
    posteriors: dict[int, float]


def _rows(traits: _Traits, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse inputs of the linear model: text, bucket and square root of its share."""
    keys, counts = np.unique(traits.owners * BUCKETS + traits.buckets, return_counts=True)
    owners = keys // BUCKETS
    return owners, keys % BUCKETS, np.sqrt(counts / traits.counts[owners])


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        yield pa.record_batch({"pattern": pa.array(_votes(_traits(batch.column("text")))), "hash": batch.column("hash")})


def _inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        found = _traits(batch.column("text"))
        owners, buckets, values = _rows(found, batch.num_rows)
        ends = pa.array(np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32))
        yield pa.record_batch({
            "pattern": pa.array(_votes(found)), "hash": batch.column("hash"),
            "buckets": pa.ListArray.from_arrays(ends, pa.array(buckets.astype(np.int32))),
            "values": pa.ListArray.from_arrays(ends, pa.array(values.astype(np.float32)))})


def learn_quality(docs: DataFrame, training: int = TRAINING_TEXTS) -> QualityModel:
    """Fit on ``docs`` (``text string``). Votes are counted over all rows; the linear
    model is fitted on ``training`` different texts at most, chosen by hash. No rows give
    a model that calls every text good."""
    hashed = docs.select("text", F.xxhash64("text").alias("hash"))
    counts = hashed.mapInArrow(_vote, "pattern long, hash long").groupBy("pattern").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("hash").alias("texts")).toPandas()
    if not len(counts):
        return QualityModel(np.zeros(BUCKETS), -10.0, {})
    patterns = counts["pattern"].to_numpy()
    posteriors = dict(zip(patterns.tolist(), poor_posteriors(patterns, counts["rows"].to_numpy(float)).tolist()))
    sample = (hashed.filter(F.col("hash") <= _highest_hash(training, int(counts["texts"].sum())))
              .mapInArrow(_inputs, "pattern long, hash long, buckets array<int>, values array<float>")
              .dropDuplicates(["hash"]).orderBy("hash").limit(training).toPandas())
    return QualityModel(*_fit(sample, posteriors), posteriors)


def _highest_hash(wanted: int, texts: int) -> int:
    """A hash that somewhat more than ``wanted`` of about ``texts`` different texts don't
    exceed, so that the others need not be sorted."""
    return min(int(2**64 * (1.5 * wanted + 100) / texts), 2**64 - 1) - 2**63


def _fit(sample, posteriors: dict[int, float], rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps."""
    target = sample["pattern"].map(posteriors).to_numpy(float)
    rows = np.repeat(np.arange(len(sample)), sample["buckets"].map(len))
    buckets = np.concatenate([*sample["buckets"], np.zeros(0, int)]).astype(np.int64)
    values = np.concatenate([*sample["values"], np.zeros(0)]).astype(float)
    weights, constant, speed, speed0 = np.zeros(BUCKETS), 0.0, np.zeros(BUCKETS), 0.0
    for _ in range(rounds):
        margin = np.bincount(rows, values * (weights + 0.9 * speed)[buckets], len(sample)) + constant + 0.9 * speed0
        error = target - 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        speed = 0.9 * speed + np.bincount(buckets, values * error[rows], BUCKETS) / len(sample) - 1e-5 * weights
        speed0 = 0.9 * speed0 + error.mean()
        weights, constant = weights + speed, constant + speed0
    return weights, constant


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` (``text string`` and any columns but the one added) with ``poor double``,
    the chance that the text is poor. The whole text is read. A text without words
    (NULL, empty) is neither shown good nor poor and gets 0."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.constant))
    docs = docs.drop("poor")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, constant = shared.value
        for batch in bounded(batches):
            found = _traits(batch.column("text"))
            owners, buckets, values = _rows(found, batch.num_rows)
            margin = np.bincount(owners, values * weights[buckets], batch.num_rows) + constant
            poor = np.where(found.counts > 0, 1 / (1 + np.exp(-np.clip(margin, -50, 50))), 0.0)
            yield pa.record_batch([*batch.columns, pa.array(poor)], names=[*batch.schema.names, "poor"])

    return docs.mapInArrow(score, docs.withColumn("poor", F.lit(0.0)).schema)


@job
def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of being poor, and the verdict, for every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return score_quality(docs, learn_quality(docs)).select(
        "doc_id", "poor", (F.col("poor") < POOR).alias("kept"))
