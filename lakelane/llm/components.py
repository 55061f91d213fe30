"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelane.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to its smallest neighbour (or itself)."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("_least"))
    return (
        both.where(F.col("b") > F.col("a"))
        .join(least, "a")
        .select(F.col("b").alias("a"), F.col("_least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("_least"))
    tied = edges.join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return tied.where(F.col("a") != F.col("b")).union(least.select("a", F.col("_least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns node and root, its smallest node.

    links has integer columns a and b, in any order and with repeats. Roots
    have a row too. Two steps alternate until every node hangs directly on its
    root; each is a join and an aggregation with partial results, so a node
    with very many links is no obstacle, and is written before the next.
    """
    edges = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root"))
    )
