"""Toxic passages by maximum-scoring segments.

Every word has a log-odds score: how much more likely a labelled text that holds it is
toxic than any text, under a Dirichlet prior at the overall share, so rare words need
evidence. A word without clear evidence of its own takes the score of its longest
beginning that has some, which catches inflected forms. In a text, one linear pass
finds all maximal runs of words whose scores add up to more than any extension would.
Where a run repeats toxic words, it is parted into the passages that score highest when
a word counts once in each passage, so one word said often is no evidence by itself, but
the same words make every passage that holds them toxic.

Long clean texts reach higher sums by chance. Extreme-value theory says how likely a
clean text of n words holds a run scoring s or more: 1 - exp(-n K e^(-L s)), where L
and K follow from the word scores in clean texts. Passages below a significance are
reported, and the best one's chance becomes the text's score with the share of toxic
texts as the prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import SPACES_AND_PUNCTUATION, Words, bounded, hash_words, mix, split_words
from tidewater.session import job, run_dir
from tidewater.sources.tables import read_table

#: Size of the model: the features with the clearest evidence are kept.
FEATURES = 65_536
#: Weight of the Dirichlet prior in texts, and standard errors a feature must show.
PRIOR_TEXTS, CLEAR = 2.0, 5.0
#: Taken from every word's score, so that passages end where toxic words thin out.
DRIFT = 0.1
#: Beginnings of words that are features too, in bytes.
STEMS = (8, 7, 6, 5)
SIGNIFICANT = 0.01
TOXIC = 0.7


class ToxicityModel(NamedTuple):
    """Sorted feature hashes with their scores, the decay L and factor K of chance
    runs, and the share of toxic texts among the labelled ones."""

    features: np.ndarray
    scores: np.ndarray
    decay: float
    factor: float
    share: float


def _features(column: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """The words of a batch, and for each its features from the most to the least
    specific."""
    words = split_words(column, SPACES_AND_PUNCTUATION)
    return words, [hash_words(words), *(mix(hash_words(words, n), n) for n in STEMS)]


#: Rows that hold the numbers of texts and words instead of a feature's.
_TEXTS, _WORDS = 0, 1


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        words, features = _features(batch.column("text"))
        owners = words.owners()
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
        seed, found = mix(owners.astype(np.uint64), 22), []
        for names in features:
            once = np.unique(mix(names ^ seed), return_index=True)[1]
            names, at = np.unique(names[once], return_inverse=True)
            hits = np.bincount(at, toxic[owners[once]], len(names))
            found.append((names, hits, np.bincount(at, minlength=len(names)) - hits))
        names, hits, rest = (np.concatenate(x) for x in zip(*found))
        labels = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
        texts, said = (labels.sum(), (~labels).sum()), words.counts()
        yield pa.record_batch({"feature": pa.array([_TEXTS, _WORDS, *names.view(np.int64)]),
                               "toxic": pa.array([texts[0], said[labels].sum(), *hits.astype(np.int64)]),
                               "clean": pa.array([texts[1], said[~labels].sum(), *rest.astype(np.int64)])})


def _distinct_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each labelled text once, with its label. Copies are found by two hashes, so texts
    move only once, to their labels."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    prints = docs.filter("text is not null").select("doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    first = prints.join(known, "doc_id").groupBy("a", "b").agg(F.min(F.struct("doc_id", "toxic")).alias("x"))
    return docs.filter("text is not null").select("doc_id", "text").join(first.select("x.*"), "doc_id").select("text", "toxic")


def learn_toxicity(docs: DataFrame, labels: DataFrame, features: int = FEATURES) -> ToxicityModel:
    """Fit on all ``docs`` (``doc_id, text string``) that ``labels`` (``doc_id, toxic
    int``) marks 0 or 1; NULL texts are left out, and copies of a text count once. Counts
    are aggregated over the cluster, and only the ``features`` clearest features come to
    the driver. Without both toxic and clean rows no word has a score."""
    folder = run_dir(docs.sparkSession, "toxicity")
    _distinct_texts(docs, labels).mapInArrow(_count_features, "feature long, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    totals = {r.feature: r for r in counts.filter(F.col("feature").isin(_TEXTS, _WORDS)).collect()}
    texts = totals[_TEXTS] if totals else None
    share = texts.toxic / (texts.toxic + texts.clean) if texts else 0
    if share in (0, 1):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0, 1.0, share)
    counts = counts.filter(~F.col("feature").isin(_TEXTS, _WORDS))
    seen = F.col("toxic") + F.col("clean")
    surplus = (F.col("toxic") - seen * share) / F.sqrt((seen + 5 * PRIOR_TEXTS) * share * (1 - share))
    kept = (counts.withColumn("z", F.abs(surplus)).filter(F.col("z") >= CLEAR)
            .orderBy(F.desc("z"), "feature").limit(features).toPandas())
    names = kept["feature"].to_numpy(np.int64).view(np.uint64)
    toxic, clean = kept["toxic"].to_numpy(float) + PRIOR_TEXTS * share, kept["clean"].to_numpy(float) + PRIOR_TEXTS * (1 - share)
    scores, order = np.log(toxic / clean) - np.log(share / (1 - share)), np.argsort(names)
    decay, factor = _chance_runs(scores - DRIFT, clean / max(totals[_WORDS].clean, 1))
    return ToxicityModel(names[order], scores[order], decay, factor, share)


def _chance_runs(scores: np.ndarray, shares: np.ndarray) -> tuple[float, float]:
    """L and K of chance runs: L > 0 makes exp(L x score) average 1 over the words of
    clean texts; K is what the words above zero contribute to that average."""
    rest, low, high = max(1 - shares.sum(), 0.0), 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = rest * np.exp(-middle * DRIFT) + (shares * np.exp(middle * scores)).sum()
        low, high = (low, middle) if mean > 1 else (middle, high)
    return low, float((shares * np.exp(low * scores))[scores > 0].sum())


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, end, sum), in one pass: each run of
    positive scores joins earlier segments while that makes a higher sum."""
    positive = scores > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], positive, [False]]).astype(np.int8)))
    sums = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    # First word, end, sum before it, sum through it, and the last segment that begins lower.
    found: list[tuple[int, int, float, float, int]] = []
    for first, end in edges.reshape(-1, 2).tolist():
        before, through, k = sums[first], sums[end], len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= through:
                break
            first, _, before, _, lower = found[k]
            del found[k:]
            k = lower
        found.append((first, end, before, through, k))
    return [(a, b, float(y - x)) for a, b, x, y, _ in found]


def _last_places(names: np.ndarray) -> np.ndarray:
    """For each name the place before it that has the same name, or -1."""
    order = np.argsort(names, kind="stable")
    same = np.flatnonzero(names[order[1:]] == names[order[:-1]])
    last = np.full(len(names), -1)
    last[order[same + 1]] = order[same]
    return last


def part_repeats(scores: np.ndarray, names: np.ndarray) -> list[tuple[int, int, float]]:
    """The passage with the highest sum when each word above zero counts once in it, then
    the same to its left and right, as (first, end, sum) in text order. A repeated word
    only costs the drift.

    One sweep finds the best start for every end. A start whose sum has fallen below zero
    can't be the best again, so the sweep looks back no further than toxic words outweigh
    the drift; right of a passage only the ends within that reach are swept again.
    """
    at = np.flatnonzero(scores > 0)
    last, gains, falls = _last_places(names[at]).tolist(), (scores[at] + DRIFT).tolist(), scores.copy()
    falls[at] = -DRIFT
    through = np.cumsum(falls)[at]
    before, through = (through + DRIFT).tolist(), through.tolist()
    sums, best = np.zeros(len(at)), np.zeros(len(at))
    start, reach = [0] * len(at), [-1] * len(at)

    def sweep(low: int, high: int) -> None:
        oldest = low
        for k in range(low, high):
            if reach[k] >= low:
                return
            sums[k] = -before[k]
            sums[max(last[k] + 1, oldest):k + 1] += gains[k]
            start[k] = oldest + int(sums[oldest:k + 1].argmax())
            best[k], reach[k] = sums[start[k]] + through[k], oldest
            while sums[oldest] + through[k] < -1e-9:
                oldest += 1

    sweep(0, len(at))
    found, ranges = [], [(0, len(at))]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            k = low + int(best[low:high].argmax())
            found.append((int(at[start[k]]), int(at[k]) + 1, float(best[k])))
            sweep(k + 1, high)
            ranges += [(low, start[k]), (k + 1, high)]
    return sorted(found)


def toxic_segments(scores: np.ndarray, names: np.ndarray, least: float = 0.0) -> list[tuple[int, int, float]]:
    """Maximal scoring segments in which a repeated word counts once: the best one and all
    whose sums reach ``least``. Counting repeats once only lowers a sum, so segments that
    are too low already are not parted."""
    found, best = [], 0.0
    for first, end, total in sorted(best_segments(scores), key=lambda s: -s[2]):
        if total < least and total <= best:
            break
        high = names[first:end][scores[first:end] > 0]
        if len(high) == 1 or len(np.unique(high)) == len(high):
            parts = [(first, end, total)]
        else:
            parts = [(first + a, first + b, s) for a, b, s in part_repeats(scores[first:end], names[first:end])]
        found += parts
        best = max(best, *(s for _, _, s in parts))
    return sorted(found)


PASSAGES = "array<struct<first_word: int, n_words: int, score: double>>"


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (``text string`` and any columns but the two added) with ``score
    double`` (0 to 1, higher: more likely toxic) and ``passages``, the significant
    toxic passages as first word, number of words and sum of log-odds.

    The whole text is read. A text without words (NULL, empty) scores below the
    share of toxic texts, like every text without a toxic word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "passages")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in bounded(batches):
            words, features = _features(batch.column("text"))
            values = _scores(m, words, features)
            counts, found = words.counts(), [[] for _ in range(batch.num_rows)]
            chance = np.ones(batch.num_rows)
            for i in np.unique(words.owners()[values > 0]):
                end = words.ends[i]
                least = np.log(counts[i] * m.factor / -np.log1p(-SIGNIFICANT)) / m.decay - 1e-6
                segments = toxic_segments(values[end - counts[i]:end], features[0][end - counts[i]:end], least)
                chances = -np.expm1(-counts[i] * m.factor * np.exp(-m.decay * np.array([s[2] for s in segments])))
                chance[i] = chances.min()
                found[i] = [{"first_word": a, "n_words": b - a, "score": s}
                            for (a, b, s), c in zip(segments, chances) if c <= SIGNIFICANT]
            scores = m.share / (m.share + (1 - m.share) * chance) if m.share else np.zeros(len(chance))
            yield pa.record_batch([*batch.columns, pa.array(scores), pa.array(found, _PASSAGES_ARROW)],
                                  names=[*batch.schema.names, "score", "passages"])

    schema = docs.withColumns({"score": F.lit(0.0), "passages": F.array().cast(PASSAGES)}).schema
    return docs.mapInArrow(score, schema)


_PASSAGES_ARROW = pa.list_(pa.struct({"first_word": pa.int32(), "n_words": pa.int32(), "score": pa.float64()}))


def _scores(model: ToxicityModel, words: Words, features: list[np.ndarray]) -> np.ndarray:
    """Each word's log-odds less the drift."""
    values = np.zeros(len(words.starts))
    open_words = np.arange(len(values))
    for names in features if len(model.features) else ():
        names = names[open_words]
        at = np.minimum(np.searchsorted(model.features, names), len(model.features) - 1)
        known = model.features[at] == names
        values[open_words[known]] = model.scores[at[known]]
        open_words = open_words[~known]
    return values - DRIFT


def held_out_third(doc_id: Column) -> Column:
    """A third of the ids, by checksum, that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def learn_from_table(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model of the labelled documents that are open to learning."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return learn_toxicity(docs.filter(~held_out_third(F.col("doc_id"))), read_table(spark, folder, "labels", ["doc_id", "toxic"]))


@job
def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document under a model learnt from two thirds of the labels."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    scored = score_toxicity(docs, learn_from_table(spark, folder))
    return scored.select("doc_id", F.coalesce(held_out_third(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")
