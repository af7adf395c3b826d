"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long), component = its smallest node.

    Each round links all larger neighbours of a node to its smallest neighbour, then all
    its smaller neighbours, itself included, to the smallest of them. Paths shrink to
    stars in about log2(n) rounds. A hub's neighbours are joined to one row with the
    hub's smallest neighbour, so no group is gathered anywhere. Links with a null and
    links from a node to itself are ignored.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.distinct(), "large-stars")
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")), "least")
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = stored(least.select("a", F.col("least").alias("b")).union(small).distinct(), "links")
        # Stars: every node has one smaller neighbour, and that one has none.
        if small.isEmpty() and after.join(after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
        links = after
    roots = after.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
