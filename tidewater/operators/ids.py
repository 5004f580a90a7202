"""Dense, unique ids for new rows without a global single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """The largest id of ``df`` (0 for an empty table)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, start: int, id_col: str = "id") -> DataFrame:
    """Number the rows of ``df`` ``start``, ``start + 1``, ... in a distributed way.

    The input is checkpointed to the shared checkpoint folder first, so its
    partitions (and the ids drawn from them) stay the same if a task is re-run
    after an executor loss. Each partition then counts its rows; the counts
    (one number per partition) become per-partition offsets, and each row's id
    is ``start + offset[partition] + position in partition``.
    """
    shared_dir(df.sparkSession)
    stable = df.checkpoint(eager=True)
    tagged = stable.select("*", F.spark_partition_id().alias("__pid"),
                           F.monotonically_increasing_id().alias("__mono"))
    counts = sorted((r["__pid"], r["count"]) for r in tagged.groupBy("__pid").count().collect())
    offsets: dict[int, int] = {}
    running = 0
    for pid, n in counts:
        offsets[pid] = running
        running += n
    if not offsets:
        return stable.withColumn(id_col, F.lit(None).cast("bigint"))
    # One row per partition, so the table stays small however many rows there are.
    starts = df.sparkSession.createDataFrame(list(offsets.items()), "__pid int, __offset long")
    local = F.col("__mono") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(starts), "__pid").withColumn(
        id_col, (F.lit(start) + F.col("__offset") + local).cast("bigint"))
    return numbered.drop("__pid", "__mono", "__offset")
