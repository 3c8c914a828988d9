"""Connected components of a table of links, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import keep


def _attach(links: DataFrame, bigger_only: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node among it and them.

    With ``bigger_only`` only the neighbours above the node are moved, else the
    node itself and those below it.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if bigger_only else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if bigger_only:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = joined.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component's name is its smallest node.

    Alternates the large-star and small-star steps, which keep what is
    connected and end in stars around the smallest nodes. Nodes without a link
    to another node are left out.
    """
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        links = keep(_attach(_attach(links, True).filter("a > b").distinct(), False).filter("a > b").distinct(), "links")
