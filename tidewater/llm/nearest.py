"""Nearest neighbours of many vectors at once, as a join of matrix blocks.

Queries and candidates are dealt into blocks, and every block of queries meets every
block of candidates in one task. There both are rounded to 8-bit integers, and products
of integer tiles give all inner products up to a bound that follows from the rounding
errors. Only pairs whose upper bound reaches the k-th best product known so far are
computed again from the original numbers. Each query keeps its best k in a heap, first
over the tiles of a task and then over all tasks.
"""

from __future__ import annotations

from heapq import heappush, heapreplace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import job
from tidewater.sources.tables import read_table

NEIGHBOURS = 20
#: Bytes of the vectors in a block, and rows of queries and candidates in a tile.
BLOCK_BYTES, TILE = 16_000_000, (512, 4096)
#: Pairs whose products are computed again at a time.
_PAIRS = 50_000


class _Block(NamedTuple):
    """Vectors with their 8-bit forms: ``small * scale`` misses ``vectors`` by ``rest``."""

    ids: np.ndarray
    vectors: np.ndarray
    small: np.ndarray
    scale: np.ndarray
    rest: np.ndarray
    norm: np.ndarray

    def rows(self, start: int, size: int) -> _Block:
        return _Block(*[x[start:start + size] for x in self])


def _block(rows: pa.Table, dimension: int, equals: int | None = None) -> _Block:
    """The distinct rows by id. Of equal vectors, only those with the ``equals`` smallest
    ids stay, as no others can be among the nearest."""
    ids = rows["vec_id"].to_numpy()
    vectors = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension) + np.float32(0)
    _, same = np.unique(np.ascontiguousarray(vectors).view(f"V{4 * dimension}").ravel(), return_inverse=True)
    order = np.lexsort((ids, same))
    order = order[np.append(True, (np.diff(same[order]) != 0) | (np.diff(ids[order]) != 0))]
    if equals is not None:
        first = np.flatnonzero(np.append(True, np.diff(same[order]) != 0))
        order = order[np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order)))) < equals]
    order = order[np.argsort(ids[order], kind="stable")]
    vectors = vectors[order].astype(float)
    scale = np.abs(vectors).max(1) / 127
    small = np.rint(vectors / scale[:, None])
    exact = np.float32 if dimension * 127**2 < 2**24 else np.float64
    return _Block(ids[order], vectors, small.astype(exact), scale, np.linalg.norm(vectors - small * scale[:, None], axis=1), np.linalg.norm(vectors, axis=1))


def _survivors(queries: _Block, tile: _Block, known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a tile that can be among a query's k nearest, given its k-th best product
    so far. Rounding moves a product by at most the misses times the other vector's norm;
    the last term covers single precision."""
    products = queries.small @ tile.small.T
    products *= (tile.scale / tile.scale.max()).astype(products.dtype)
    unit = queries.scale * tile.scale.max()
    error = queries.rest * tile.norm.max() + (queries.norm + queries.rest) * (tile.rest.max() + 1e-6 * tile.norm.max())
    open_ = np.flatnonzero(np.isneginf(known))
    if len(open_) and len(tile.ids) > k:
        known = known.copy()
        known[open_] = np.partition(products[open_], -k - 1, 1)[:, -k - 1] * unit[open_] - error[open_]
    return np.nonzero(products >= ((known - error) / unit)[:, None])


def _search(k: int):
    """The k nearest candidates of one block for each query of another."""

    def run(key: tuple[pa.Scalar, ...], queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(queries) and len(candidates):
            every, others = _block(queries, key[0].as_py()), _block(candidates, key[0].as_py(), k + 1)
            for start in range(0, len(every.ids), TILE[0]):
                some = every.rows(start, TILE[0])
                heaps: list[list[tuple[float, int]]] = [[] for _ in some.ids]
                for at in range(0, len(others.ids), TILE[1]):
                    tile = others.rows(at, TILE[1])
                    known = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
                    rows, columns = _survivors(some, tile, known, k)
                    for i in range(0, len(rows), _PAIRS):
                        a, b = rows[i:i + _PAIRS], columns[i:i + _PAIRS]
                        products = np.einsum("ij,ij->i", some.vectors[a], tile.vectors[b])
                        other = some.ids[a] != tile.ids[b]
                        for row, product, name in zip(a[other].tolist(), products[other].tolist(), tile.ids[b[other]].tolist()):
                            heap, entry = heaps[row], (product, -name)
                            if len(heap) < k:
                                heappush(heap, entry)
                            elif entry > heap[0]:
                                heapreplace(heap, entry)
                found += [(q, -name, product) for q, heap in zip(some.ids.tolist(), heaps) for product, name in heap]
        names, types = ["query_id", "vec_id", "score"], [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else ([], [], []), types)], names=names)

    return run


def _usable() -> Column:
    """Whether a vector has numbers only, and one that is not zero."""
    return (F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products with each row of
    ``queries`` (both ``vec_id long, embedding array<float>``; more columns are ignored),
    leaving out the query's own id. The result is exact.

    Returns ``query_id, rank int`` (from 1, nearest first, ties to the smaller id),
    ``vec_id`` and ``score double``, the product in double precision; fewer rows where
    there are fewer candidates. Vectors that are NULL, empty, zero, without an id or hold
    a NULL, NaN or infinity take no part, and vectors of different lengths do not meet. A
    row given twice counts once. An empty table on either side gives no rows.
    """
    spark = vectors.sparkSession
    queries, vectors = (t.select("vec_id", "embedding").filter(_usable()).withColumn("size", F.size("embedding")) for t in (queries, vectors))
    (asked, _), (rows, longest) = (t.agg(F.count("*"), F.max("size")).first() for t in (queries, vectors))
    fit = max(1, BLOCK_BYTES // (4 * (longest or 1)))
    across, down = -(-asked // fit) or 1, max(-(-rows // fit), min(2 * spark.sparkContext.defaultParallelism, -(-rows // 500)), 1)

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    key = ["size", "across", "down"]
    best = (dealt(queries, "across", across, "down", down).groupBy(*key)
            .cogroup(dealt(vectors, "down", down, "across", across).groupBy(*key))
            .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


@job
def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(vectors.filter("vec_id % 20 = 0"), vectors)
