"""Connected components of a large graph, by joins that halve paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b: bigint).

    ``component`` is the smallest node reachable. Nodes take turns in pointing their
    larger and their smaller neighbours at the smallest one; the number of turns grows
    with the logarithm of the longest path. Each turn is cut off by a checkpoint.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def turn(links: DataFrame, larger: bool) -> DataFrame:
        """Links all larger (or else smaller) neighbours of a node to its smallest one."""
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        near = both.where("b > a") if larger else both
        moved = near.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (moved if larger else moved.union(lowest.select("a", F.col("m").alias("b")))).where("a <> b").distinct()

    links, last = edges.where("a <> b").select("a", "b").distinct().checkpoint(), None
    while True:
        links = turn(turn(links, True), False).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
