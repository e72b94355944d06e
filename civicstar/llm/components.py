"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.session import written


def _toward_smallest(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest among them and the node itself."""
    both = pairs if not only_larger else pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = both.join(smallest, "a")
    if only_larger:
        linked = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b"))
        )
    return linked.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every node of ``edges`` (columns a and b, whole numbers).

    Star contraction: nodes alternately link their larger and their smaller
    neighbours to the smallest one, which leaves one star per component after a
    number of rounds that grows with the logarithm of the graph.  Every round is
    a join and an aggregation on the node, with no row larger than one link.
    """
    pairs = written(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = None
    while True:
        pairs = written(_toward_smallest(_toward_smallest(pairs, only_larger=True), only_larger=False))
        reached = pairs.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if reached == state:
            break
        state = reached
    centres = pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(centres)
