"""Bigram language model with deleted interpolation, learnt and applied on a cluster.

A word's probability mixes three maximum-likelihood estimates: its frequency after the
word before, its frequency overall, and one over the vocabulary. How much each counts
depends on how often the word before was seen, so every bucket of context frequencies
has weights of its own. They are learnt by expectation-maximisation on a tenth of the
training texts, whose own counts are taken out of ("deleted" from) the estimates first.

Texts are dealt into blocks of bounded size. A block asks for the counts of its
distinct words and word pairs, once each; the names are dealt out by hash, summed over
all blocks, and the totals return to the blocks that asked, in the order of the
question. So counts stay distributed however large the vocabulary gets, and a very
frequent word costs one entry in each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import hash_words, mix, split_words
from tidewater.session import job, run_dir
from tidewater.sources.tables import read_table

#: Bytes of text in a block.
BLOCK_BYTES = 12_000_000
#: A token's smoothing count in the base score.
ADDED = 0.1
_END = np.uint64(0x5851F42D4C957F2D)
_BINS, _BIN_WIDTH = 256, 0.25


class _Block(NamedTuple):
    """Tokens of a block: every word, then one end for each text."""

    owners: np.ndarray
    names: tuple[np.ndarray, np.ndarray]
    at: tuple[np.ndarray, np.ndarray]
    context: np.ndarray


def _read_block(texts: pa.ChunkedArray) -> _Block:
    words = split_words(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts)
    owners = np.repeat(np.arange(len(words.ends)), words.counts() + 1)
    tokens = np.full(len(owners), _END)
    tokens[np.arange(len(words.starts)) + words.owners()] = hash_words(words)
    before = np.concatenate([[_END], tokens[:-1]])
    single, at_single = np.unique(tokens, return_inverse=True)
    pairs, at_pair = np.unique(mix(tokens ^ mix(before, 41), 42), return_inverse=True)
    return _Block(owners, (single, pairs), (at_single, at_pair), np.searchsorted(single, before))


def _pack(names: np.ndarray) -> bytes:
    """Sorted names as gaps, highest bytes first, so that compression finds the zeros."""
    return np.diff(names, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(gaps, dtype=np.uint64)


ASKED = "part int, block long, names binary, counts array<int>, tuned array<int>"
TOTALS = "part int, block long, counts array<long>, tuned array<long>, seen long, tokens long, tuned_tokens long"


def _ask(parts: int):
    """Distinct names of a block with their counts in training texts and, apart, in the
    texts that tune the weights; word pairs follow the parts of single words."""

    def run(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        block, rows = _read_block(docs["text"]), []
        roles = docs["role"].to_numpy()[block.owners]
        for kind, (names, at) in enumerate(zip(block.names, block.at)):
            counts, tuned = (np.bincount(at, roles >= least, len(names)).astype(np.int32) for least in (1, 2))
            part = ((names >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            edges = np.searchsorted(part, np.arange(parts + 1))
            rows += [(kind * parts + p, key[0].as_py(), _pack(names[a:b]), counts[a:b], tuned[a:b])
                     for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), _ASKED_TYPES)], names=["part", "block", "names", "counts", "tuned"])

    return run


_ASKED_TYPES = (pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()))


def _total(key: tuple[pa.Scalar, ...], asked: pa.Table) -> pa.Table:
    """Sums over all blocks, in the order in which each block named them."""
    names = [_unpack(x.as_buffer().to_pybytes()) for x in asked["names"]]
    distinct, at = np.unique(np.concatenate(names), return_inverse=True)
    ends = np.cumsum([0] + [len(n) for n in names]).astype(np.int32)
    columns, sums = {}, {}
    for name in ("counts", "tuned"):
        sums[name] = np.bincount(at, asked[name].combine_chunks().flatten().to_numpy(), len(distinct))
        columns[name] = pa.ListArray.from_arrays(pa.array(ends), pa.array(sums[name][at].astype(np.int64)))
    first = np.arange(len(names)) == 0
    return pa.table({"part": asked["part"], "block": asked["block"], **columns,
                     "seen": pa.array(first * int((sums["counts"] > 0).sum())), "tokens": pa.array(first * int(sums["counts"].sum())),
                     "tuned_tokens": pa.array(first * int(sums["tuned"].sum()))})


class _Estimates(NamedTuple):
    """Counts of each token of a block, and its bucket and maximum-likelihood estimates."""

    count: np.ndarray
    bucket: np.ndarray
    pair: np.ndarray
    single: np.ndarray


def _estimate(block: _Block, totals: pa.Table, tokens: int, deleted: bool) -> _Estimates:
    totals = totals.sort_by("part")
    values = totals["counts"].combine_chunks().flatten().to_numpy()
    if deleted:
        values = values - totals["tuned"].combine_chunks().flatten().to_numpy()
    singles, pairs = values[:len(block.names[0])], values[len(block.names[0]):]
    count, context = singles[block.at[0]], singles[block.context]
    return _Estimates(count, np.ceil(np.log2(context + 1)).astype(np.int64), pairs[block.at[1]] / np.maximum(context, 1),
                      count / max(tokens, 1))


def _bins(ratio: np.ndarray) -> np.ndarray:
    """Bin 0 for an estimate of zero, else its size over the uniform one in steps of a
    quarter of a doubling."""
    with np.errstate(divide="ignore"):
        return np.where(ratio > 0, np.clip(np.round(np.log2(ratio) / _BIN_WIDTH), -60, _BINS - 62) + 61, 0).astype(np.int64)


def mixture_weights(held_out: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weights of (pair, single, uniform) for each bucket of context frequency by
    expectation-maximisation. ``held_out`` has rows of bucket, bin of the pair estimate,
    bin of the single one, and number of tokens. A bucket without tokens leans on the
    single words."""
    size = lambda bins: np.where(bins > 0, 2.0 ** ((bins - 61) * _BIN_WIDTH), 0)
    weights = np.tile([0.1, 0.8, 0.1], (65, 1))
    for bucket in np.unique(held_out[:, 0]):
        rows = held_out[held_out[:, 0] == bucket]
        likely = np.stack([size(rows[:, 1]), size(rows[:, 2]), np.ones(len(rows))], 1)
        for _ in range(rounds):
            share = likely * weights[bucket]
            share *= (rows[:, 3] / share.sum(1))[:, None]
            weights[bucket] = (share.sum(0) + 0.01) / (share.sum() + 0.03)
    return weights


SCORES = ("doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id long, text string, role
    int``; more columns are ignored) under a model learnt from some of them.

    ``role`` is 0 for texts that are only scored, 1 for training texts and 2 for training
    texts that tune the mixture weights. Tokens are runs of bytes other than ASCII white
    space, with A-Z lower-cased, and one end per text. Returns one row per row of
    ``docs``: ``doc_id, n_tokens, n_known`` (tokens seen in training), ``train_tokens``
    (of the whole training set), ``base_score`` (smoothed frequencies of single tokens)
    and ``score``. A NULL text is empty and has one token. Without training texts every
    token is unknown. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.col("role").cast("int"))
    size = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    # Texts that tune the weights have blocks of their own, so tuning reads only those.
    dealt = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.when(F.col("role") == 2, blocks // 8 + 1).otherwise(blocks))
    docs = docs.withColumn("block", F.when(F.col("role") == 2, -1 - dealt).otherwise(dealt))
    # The numbers of tasks follow the data, not the session's shuffle setting.
    docs = docs.repartition(2 * blocks, "block")
    asked = docs.groupBy("block").applyInArrow(_ask(blocks), ASKED)
    asked.repartition(2 * blocks, "part").groupBy("part").applyInArrow(_total, TOTALS).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    tokens, tuned = (int(x or 0) for x in totals.filter(F.col("part") < blocks).agg(F.sum("tokens"), F.sum("tuned_tokens")).first())
    vocabulary = totals.filter(F.col("part") < blocks).agg(F.sum("seen")).first()[0] or 0
    replies = totals.select("part", "block", "counts", "tuned").repartition(2 * blocks, "block")

    def tune(key: tuple[pa.Scalar, ...], texts: pa.Table, counts: pa.Table) -> pa.Table:
        found = _estimate(_read_block(texts["text"]), counts, tokens - tuned, deleted=True)
        keys, n = np.unique((found.bucket * _BINS + _bins(found.pair * (vocabulary + 1))) * _BINS + _bins(found.single * (vocabulary + 1)),
                            return_counts=True)
        return pa.table({"bucket": keys // _BINS**2, "pair": keys // _BINS % _BINS, "single": keys % _BINS, "n": n})

    histogram = (docs.filter("role = 2").groupBy("block").cogroup(replies.filter("block < 0").groupBy("block"))
                 .applyInArrow(tune, "bucket long, pair long, single long, n long")
                 .groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n")).toPandas())
    weights = mixture_weights(histogram.to_numpy(np.int64).reshape(-1, 4))

    def score(key: tuple[pa.Scalar, ...], texts: pa.Table, counts: pa.Table) -> pa.Table:
        block = _read_block(texts["text"])
        found, n = _estimate(block, counts, tokens, deleted=False), texts.num_rows
        base = np.log10((found.count + ADDED) / (tokens + ADDED * (vocabulary + 1)))
        by = weights[found.bucket]
        mixed = np.log10(by[:, 0] * found.pair + by[:, 1] * found.single + by[:, 2] / (vocabulary + 1))
        add = lambda values: np.bincount(block.owners, values, n)
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": add(None).astype(np.int64),
                         "n_known": add(found.count > 0).astype(np.int64), "train_tokens": np.full(n, tokens),
                         "base_score": add(base), "score": add(mixed)})

    return docs.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, SCORES)


@job
def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table, learnt from nine tenths of
    it by checksum of the id; another tenth of the table tunes the weights."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10, F.lit(0))
    scored = score_texts(docs.withColumn("role", F.when(fold == 0, 0).when(fold == 9, 2).otherwise(1)))
    return scored.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
