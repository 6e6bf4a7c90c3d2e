"""Connected components of a table of links, without collecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.tables import written


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each node's links with ``least``, the smallest of the node and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def component_labels(links: DataFrame) -> DataFrame:
    """For links (a, b): one row (node, component) per linked node.

    The component is its smallest node.  Larger neighbours, then smaller ones, are
    hooked to the smallest neighbour in turn, until every component is a star.
    That takes a number of rounds logarithmic in its size.  Each step is an
    aggregation and a join, so that a node with very many links can be split.
    """
    edges = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "components")
    summary = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_least_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .filter("a <> b").distinct())
        hooked = _least_neighbour(large)
        small = (hooked.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(hooked.select("a", F.col("least").alias("b"))).filter("a <> b").distinct())
        edges = written(small, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == summary:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        summary = now
