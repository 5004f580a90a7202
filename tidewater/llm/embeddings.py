"""Near-duplicate embeddings by spherical-cap filters.

A filter is a random direction; a vector belongs to every filter whose direction it
comes close enough to, and two vectors at a small angle share filters. The directions
form a product code: each is one codeword for the first half of a randomly rotated
vector joined with one for the second half, so a vector's filters are found by
scoring two short code lists and listing the pairs whose sum is high enough. Vectors
that share a filter (and a label) are compared exactly.

No link is ever a row. A comparison of two vectors counts in the first filter they
share and nowhere else, so links add up to a number for each vector, and every filter
passes on a spanning forest of its links for the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.session import job, run_dir
from tidewater.sources.tables import read_table

SIMILARITY = 0.93
#: Filters a vector falls into on average; a pair at cosine 0.93 shares each of one
#: vector's filters with a probability of about one half.
FILTERS_PER_VECTOR = 40
#: A vector in a corner that the code covers thinly gets wider caps until it has these.
FEWEST_FILTERS = 30
#: Members of a filter that are compared in one task; larger filters are cut into
#: parts, and each pair of parts is a task.
PART_ROWS = 1500


class _Caps:
    """The filters of one dimension. The caps shrink as the number of vectors grows,
    which keeps the members of a filter about as many."""

    def __init__(self, dimension: int, vectors: int):
        half = (dimension + 1) // 2
        share = min(0.02, 1000 / max(vectors, 1))
        codewords = int(np.ceil(np.sqrt(FILTERS_PER_VECTOR / share)))
        rng = np.random.default_rng([dimension, codewords])
        self.pad = 2 * half - dimension
        self.rotation = np.linalg.qr(rng.standard_normal((2 * half, 2 * half)))[0]
        self.codes = rng.standard_normal((2, codewords, half))
        self.codes /= np.linalg.norm(self.codes, axis=2, keepdims=True)
        self.least = NormalDist().inv_cdf(1 - share) / np.sqrt(2 * half) * np.sqrt(2)

    def decode(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Sorted numbers of all filters whose caps hold each unit vector."""
        turned = np.pad(vectors, ((0, 0), (0, self.pad))) @ self.rotation
        half = turned.shape[1] // 2
        left, right = turned[:, :half] @ self.codes[0].T, turned[:, half:] @ self.codes[1].T
        order = np.argsort(right, 1)
        found = []
        for a, b, by in zip(left, right, order):
            least = self.least
            while (sizes := len(b) - (first := np.searchsorted(b[by], least - a))).sum() < FEWEST_FILTERS:
                least -= 0.01
            rows = np.repeat(np.arange(len(a)), sizes)
            at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)
            found.append(np.sort(rows * len(b) + by[at]).astype(np.int32))
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimension)


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest position that each member reaches over ``linked``."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots, len(roots)).min(1))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _compare(similarity: float):
    """Compares the members of one filter (or of two of its parts)."""

    def run(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        members = members.sort_by("first_id")
        number, crossing = key[2].as_py(), key[3].as_py() != key[4].as_py()
        units = _unit(_matrix(members["embedding"], key[1].as_py()))
        linked = units @ units.T >= similarity
        np.fill_diagonal(linked, False)
        if crossing:
            part = members["part"].to_numpy()
            linked &= part[:, None] != part
        some = np.flatnonzero(linked.any(1))
        linked = linked[np.ix_(some, some)]
        members = members.take(pa.array(some))
        ids, copies = members["first_id"].to_numpy(), members["copies"].to_numpy()
        lists = members["filters"].combine_chunks()
        filters, owners = lists.flatten().to_numpy(), np.repeat(np.arange(len(some)), lists.value_lengths().to_numpy())
        earlier = filters < number
        names, columns = np.unique(filters[earlier], return_inverse=True)
        has = np.zeros((len(some), len(names)), np.float32)
        has[owners[earlier], columns] = 1
        new = linked & (has @ has.T == 0)
        return pa.table({"first_id": ids, "links": new @ copies, "root": ids[_roots(linked)] if len(ids) else ids})

    return run


def similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links between ``vectors`` (``vec_id long, embedding array<float>, label int``;
    more columns are ignored) of one label whose cosine is at least ``similarity``.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links long`` (other
    vectors linked directly), ``component_id long`` (smallest vec_id reachable,
    itself included) and ``kept boolean`` (whether it is its component's smallest).
    A vector that is NULL, empty, all zero or holds a NULL, NaN or infinity links with
    nothing, nor does one with a NULL label; vectors of different lengths don't link.
    Equal vectors link with each other and are compared with others once. Cosines are
    computed in double precision, so no pair below the limit is linked; nearly every
    pair above it is found. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = F.coalesce(F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    clean = vectors.filter(usable).withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0).cast("float")))
    folder = run_dir(spark, "similar-vectors")
    clean.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    count = distinct.count()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caps: dict[int, _Caps] = {}
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                cap = caps.setdefault(size, _Caps(int(size), count))
                found = cap.decode(_unit(_matrix(rows.column("embedding"), int(size))))
                yield pa.record_batch([*rows.columns, pa.array(found, pa.list_(pa.int32()))], names=[*rows.schema.names, "filters"])

    distinct.mapInArrow(assign, distinct.withColumn("filters", F.array().cast("array<int>")).schema).write.parquet(f"{folder}/filtered")
    filtered = spark.read.parquet(f"{folder}/filtered").withColumn("size", F.size("embedding"))
    key = ["label", "size", "filter"]
    sizes = filtered.select("label", "size", F.explode("filters").alias("filter")).groupBy(*key).agg(F.count("*").alias("n"))
    sizes.filter(f"n > {PART_ROWS}").withColumn("parts", F.ceil(F.col("n") / PART_ROWS).cast("int")).write.parquet(f"{folder}/large")
    members = (filtered.withColumn("filter", F.explode("filters"))
               .join(spark.read.parquet(f"{folder}/large").drop("n"), key, "left")
               .withColumn("parts", F.coalesce("parts", F.lit(1)))
               .withColumn("part", F.pmod(F.xxhash64("first_id"), "parts").cast("int"))
               .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
               .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))
    compared = (members.select(*key, "low", "high", "part", "first_id", "copies", "embedding", "filters")
                .groupBy(*key, "low", "high").applyInArrow(_compare(similarity), "first_id long, links long, root long").checkpoint())
    links = compared.groupBy("first_id").agg(F.sum("links").alias("links"))
    parts = connected_components(compared.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(links, "first_id", "left").join(parts, F.col("first_id") == F.col("node"), "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first_id").alias("component_id")))
    linked = clean.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.union(vectors.filter(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


@job
def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the whole ``embeddings`` table."""
    return similar_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"]))
