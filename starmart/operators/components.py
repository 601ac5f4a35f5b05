"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node``, ``root``.

    ``edges`` has columns ``a`` and ``b`` of one type; direction and repeats
    don't matter, rows with a NULL or a == b are ignored.  Large-star and
    small-star steps alternate until every edge joins a node to the smallest
    of its component.  Each step is a partial aggregation and a join on single
    edges, so a hub's edges can be split over tasks; nothing is collected but
    two figures a round.
    """
    links = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        # Large star: every larger neighbour of a node joins the smallest of its neighbourhood.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: a node's smaller neighbours, and the node itself, join the smallest.
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                                 .alias("a"), F.col("m").alias("b"))
        kept = small.unionByName(smallest.select("a", F.col("m").alias("b")))
        links = staged(kept.where("a <> b").distinct(), "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
