"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every node in ``links`` (``a long, b long``).

    Returns ``node long, component long`` with one row per node that has a link to
    another node. Each round points all neighbours of a node at its smallest
    neighbour, first the larger ones, then the smaller ones, until every component
    is a star; links that are stars already take no round, others a number that grows
    with the logarithm of the longest chain. A round's links are checkpointed to the
    shared folder. Per-node minima are partly aggregated before the shuffle, and the
    join back has one small row per node, so a node with very many links can be split
    over tasks. NULL ends and self links are ignored; no links give no rows.
    """
    shared_dir(links.sparkSession)
    links = (links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = (both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .filter("a != b").distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.*").filter("a != b").distinct())
        links = smaller.checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether each node of ``links`` (a > b) has one lower neighbour and no other, or
    only higher ones."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("lower")), F.struct(F.col("b").alias("node"), F.lit(0).alias("lower")))).alias("x"))
    nodes = ends.groupBy("x.node").agg(F.sum("x.lower").alias("lower"), F.count("*").alias("n"))
    return nodes.filter("lower > 0 and n > 1").isEmpty()
