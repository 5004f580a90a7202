"""Near-duplicate documents by weighted MinHash over shingle multisets.

Two documents are near copies when the weighted Jaccard similarity of their
five-word shingle multisets (sum of smaller counts over sum of larger counts) is
at least 0.8.

A document's signature is built from Poisson processes: every shingle owns a
process over time and weight, and a document whose count of the shingle is w sees
the points at weights up to w. Each point falls on one of the signature's slots,
and a slot keeps its earliest point. Two documents then agree in a slot with a
probability equal to their weighted Jaccard similarity. The weight axis is cut
into doubling levels (0-1, 1-2, 2-4, ...), each a process of its own, so a
document never looks at points far above its counts.

Documents that share a band of slots are candidates, and every candidate is
verified on its texts. Within a band all members are compared with one hub first;
those it leaves over are compared with a second hub, and what is then still in
different components is compared across them where the rarer shingles of both allow
it. So no link within a band is lost, while a group of thousands of copies costs
thousands of comparisons, not millions, and so do thousands of texts of one mould.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.text import Bags, bounded, mix, text_bags
from tidewater.session import job, run_dir, shared_dir
from tidewater.sources.tables import read_table

SIMILARITY = 0.8
#: 24 bands of 5 slots find a pair at exactly 0.8 with probability 0.9999.
BANDS, BAND_SLOTS = 24, 5
SLOTS = BANDS * BAND_SLOTS
#: Longs in a text's bitmap of shingles.
BITMAP = [f"bits{i}" for i in range(8)]


def signatures(bags: Bags, n_texts: int, slots: int = SLOTS) -> np.ndarray:
    """Earliest point per text and slot as an (n_texts, slots) array of times;
    infinite for texts without shingles."""
    times = np.full(n_texts * slots, np.inf)
    weights = np.bincount(bags.owners, bags.counts, n_texts)
    levels = np.ceil(np.log2(bags.counts)).astype(np.int64) + 1
    feature = np.repeat(np.arange(len(bags.hashes)), levels)
    level = np.arange(len(feature)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1.0))
    length = np.maximum(low, 1.0)
    seed = mix(bags.hashes[feature] ^ level.astype(np.uint64), 5)
    owner, count = bags.owners[feature], bags.counts[feature].astype(float)
    # Up to this time a text's slots are all hit with high probability; texts with
    # a free slot left go on to twice the time.
    with np.errstate(divide="ignore"):
        until = (np.log(slots) + 4) / weights
    open_rows = np.arange(len(feature))
    while len(open_rows):
        rows, clock, step = open_rows, np.zeros(len(open_rows)), 0
        while len(rows):
            drawn = mix(seed[rows], 6 + 2 * step)
            more = mix(drawn, 7)
            clock = clock - np.log(((drawn >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / (slots * length[rows])
            alive = clock <= until[owner[rows]]
            rows, clock, more = rows[alive], clock[alive], more[alive]
            height = low[rows] + length[rows] * ((more >> np.uint64(32)).astype(float) + 1) * 2.0**-32
            seen = height <= count[rows]
            slot = ((more & np.uint64(0xFFFFFFFF)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(times, owner[rows[seen]] * slots + slot[seen], clock[seen])
            step += 1
        free = np.isinf(times.reshape(n_texts, slots)).any(1) & (weights > 0)
        until[free] *= 2
        open_rows = np.flatnonzero(free[owner])
    return times.reshape(n_texts, slots)


def _prints(found: Bags, n_texts: int, k: int) -> np.ndarray:
    """A fingerprint of each text's shingle multiset; ``k`` tells independent ones apart."""
    prints = np.zeros(n_texts, np.uint64)
    np.add.at(prints, found.owners, mix(mix(found.hashes, 9 + k) ^ found.counts.astype(np.uint64), 11 + k))
    return prints


def _bitmaps(found: Bags, n_texts: int) -> np.ndarray:
    """A bitmap of each text in which every shingle with an odd count flips one bit. Two
    bitmaps differ in no more bits than the multisets differ in shingles."""
    bit = mix(found.hashes, 13) % np.uint64(64 * len(BITMAP))
    odd = (found.counts % 2).astype(np.uint64)
    maps = np.zeros((n_texts, len(BITMAP)), np.uint64)
    np.bitwise_xor.at(maps, (found.owners, (bit >> np.uint64(6)).astype(np.int64)), odd << (bit & np.uint64(63)))
    return maps


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text and distinct shingle; ``size`` counts all the text's shingles.
    One of a text's rows has its bitmap."""
    for batch in bounded(batches):
        found, n = text_bags(batch.column("text")), batch.num_rows
        sizes = np.bincount(found.owners, found.counts, n).astype(np.int32)
        maps, others = _bitmaps(found, n).view(np.int64)[found.owners], np.ones(len(found.owners), bool)
        others[np.unique(found.owners, return_index=True)[1]] = False
        yield pa.record_batch({
            "first_id": batch.column("doc_id").take(pa.array(found.owners)),
            "print": pa.array(_prints(found, n, 0).view(np.int64)[found.owners]), "size": pa.array(sizes[found.owners]),
            "shingle": pa.array(found.hashes.view(np.int64)), "copies": pa.array(found.counts.astype(np.int32)),
            **{name: pa.array(maps[:, i], mask=others) for i, name in enumerate(BITMAP)}})


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        found, n = text_bags(batch.column("text")), batch.num_rows
        times = signatures(found, n).view(np.uint64).reshape(n, BANDS, BAND_SLOTS)
        bands = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for slot in range(BAND_SLOTS):
            bands = mix(bands ^ times[:, :, slot], 8)
        prints = [_prints(found, n, k) for k in range(2)]
        filled = np.bincount(found.owners, minlength=n) > 0
        yield pa.record_batch({
            "doc_id": batch.column("doc_id").cast(pa.int64()),
            "print": pa.array(prints[0].view(np.int64)), "print2": pa.array(prints[1].view(np.int64)),
            "bands": pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel())),
            "filled": pa.array(filled)})


def _similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets, text by text."""
    a, b, n = text_bags(left), text_bags(right), len(left)
    _, in_a, in_b = np.intersect1d(a.keys, b.keys, assume_unique=True, return_indices=True)
    common = np.bincount(a.owners[in_a], np.minimum(a.counts[in_a], b.counts[in_b]), n)
    total = np.bincount(a.owners, a.counts, n) + np.bincount(b.owners, b.counts, n)
    return common / np.maximum(total - common, 1)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text_b", 2_000_000):
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "similarity": pa.array(
            _similarities(batch.column("text_a"), batch.column("text_b")))})


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Similarity of each (a, b). The side met many times joins last, when rows are
    wide enough for adaptive execution to split a busy document."""
    wide = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return wide.select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long, similarity double")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group near copies among ``docs`` (``doc_id long, text string``, more columns allowed).

    Returns one row per document id: ``doc_id long``, ``group_id long`` (the
    smallest id reachable over near-copy links, itself included) and ``kept
    boolean`` (doc_id = group_id). A text without words (NULL, empty, punctuation
    only) is nobody's copy. A text of fewer than five words is one shingle. Equal
    multisets are collapsed before any comparison. Rows that repeat an id count as
    one document that has all their texts. A NULL id is no document. An empty table
    gives no rows.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    sketches = docs.mapInArrow(
        _sketch, "doc_id long, print long, print2 long, bands array<long>, filled boolean").checkpoint()
    same = sketches.filter("filled").groupBy("print", "print2").agg(F.min_by(
        F.struct("doc_id", "bands"), "doc_id").alias("first"))
    classes = same.select("print", "print2", F.col("first.doc_id").alias("first_id"), "first.bands")
    members = _with_hubs(classes.select("first_id", F.explode("bands").alias("band")), 0).checkpoint()
    # Most texts share no band with another. Only the others move again in the comparisons.
    folder = run_dir(docs.sparkSession, "near-copies")
    docs.join(members.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi").write.parquet(folder)
    links = _links(members, docs.sparkSession.read.parquet(folder))
    to_first = sketches.filter("filled").select("doc_id", "print", "print2").join(
        classes.select("print", "print2", "first_id"), ["print", "print2"]).select("doc_id", "first_id")
    groups = connected_components(links)
    grouped = to_first.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "first_id").alias("group_id"))
    result = grouped.union(sketches.filter("not filled").select("doc_id", F.col("doc_id").alias("group_id")))
    return result.groupBy("doc_id").agg(F.min("group_id").alias("group_id")).withColumn(
        "kept", F.col("doc_id") == F.col("group_id"))


def _links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all near copies among the members (first_id) of each
    band with its hub: verified ones, or to the smallest id that verified ones reach."""
    first = _compare_with_hubs(members, texts)
    lost = first.filter(F.col("near") < SIMILARITY)
    second = _compare_with_hubs(_with_hubs(lost.select("band", "first_id"), 1), texts)
    links = first.union(second).filter((F.col("near") >= SIMILARITY) & (F.col("hub") != F.col("first_id"))).select(
        F.least("hub", "first_id").alias("a"), F.greatest("hub", "first_id").alias("b")).distinct().checkpoint()
    # What is left are pairs of different components in bands where some member is no
    # near copy of the hub. All pairs with a hub are settled.
    parts = connected_components(links).withColumnRenamed("node", "first_id")
    others = (first.filter("first_id != hub").join(parts, "first_id", "left")
              .select("band", "first_id", F.coalesce("component", "first_id").alias("part"), (F.col("near") < SIMILARITY).alias("apart")))
    crowded = others.groupBy("band").agg(
        F.count("*").alias("n"), F.count_if("apart").alias("n_apart"), F.min("part").alias("low"), F.max("part").alias("high")
    ).filter("n_apart > 0 and low < high and not (n = 2 and n_apart = 2)")
    left = others.join(crowded, "band", "left_semi").groupBy("first_id", "part").agg(F.bool_or("apart").alias("apart")).checkpoint()
    across = _compare(_pairs_across(left, texts), texts).filter(F.col("similarity") >= SIMILARITY).select("a", "b")
    return parts.select("first_id", "component").union(across).toDF("a", "b")


def _pairs_across(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``members`` (first_id, part, apart) in different parts, at least
    one of them apart, that may be near copies.

    Each text's shingles are put in one order, rarest first. Near copies share so many
    that their first common shingle stands early in both: what follows it must suffice
    for the similarity. Texts of one mould share its frequent shingles, which stand
    last, so they only meet where they share rare ones too. Those that meet must also
    have bitmaps that differ in no more bits than near copies differ in shingles.
    """
    folder = run_dir(texts.sparkSession, "shingles")
    (texts.join(members.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
     .mapInArrow(_shingle_rows, "first_id long, print long, size int, shingle long, copies int, " + ", ".join(f"{b} long" for b in BITMAP)).write.parquet(folder))
    found = texts.sparkSession.read.parquet(folder)
    shared = found.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    following = Window.partitionBy("print").orderBy(F.desc("n"), "shingle")
    sizes = found.groupBy("first_id", "print", "size").agg(*[F.max(b).alias(b) for b in BITMAP]).join(members, "first_id")
    early = (found.select("print", "shingle", "copies").join(shared, "shingle")
             .withColumn("rest", F.sum("copies").over(following)).select("print", "shingle", "rest").join(sizes, "print")
             .filter(F.col("rest") >= SIMILARITY * F.col("size")).drop("print").checkpoint())
    other = early.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("first_id", "size", "rest", "part", "apart", *BITMAP)])
    enough = SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("size_b")) - 1e-9
    differing = reduce(add, [F.bit_count(F.col(b).bitwiseXOR(F.col(f"{b}_b"))) for b in BITMAP])
    return (early.filter("apart").join(other, "shingle")
            .filter((F.col("part") != F.col("part_b")) & (F.least("rest", "rest_b") >= enough)
                    & (differing <= F.col("size") + F.col("size_b") - 2 * enough)
                    & (~F.col("apart_b") | (F.col("first_id") < F.col("first_id_b"))))
            .select(F.least("first_id", "first_id_b").alias("a"), F.greatest("first_id", "first_id_b").alias("b")).distinct())


def _with_hubs(members: DataFrame, salt: int) -> DataFrame:
    """Members of bands that hold several, with the band's hub: the first in a random
    order that all bands share, so that a large group of copies likely supplies it."""
    order = F.xxhash64("first_id", F.lit(salt))
    hubs = members.groupBy("band").agg(F.min_by("first_id", order).alias("hub"), F.count("*").alias("n"))
    return members.join(hubs.filter("n > 1").drop("n"), "band")


def _compare_with_hubs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Each member's similarity to its hub as ``near``; 1 for the hub itself."""
    pairs = members.filter("first_id != hub").select(F.col("hub").alias("a"), F.col("first_id").alias("b")).distinct()
    known = _compare(pairs, texts).select(F.col("a").alias("hub"), F.col("b").alias("first_id"), "similarity")
    return members.join(known, ["hub", "first_id"], "left").select(
        "band", "hub", "first_id", F.coalesce("similarity", F.lit(1.0)).alias("near")).checkpoint()


@job
def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups over the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents", ["doc_id", "text"]))
