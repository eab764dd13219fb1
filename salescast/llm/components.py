"""Connected components of a large set of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.staging import staged


def _to_least_neighbour(links: DataFrame, least: DataFrame) -> DataFrame:
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; ``links`` holds long columns a and b.

    The component is its smallest node. Each round ties all larger neighbours
    of a node to its smallest neighbour, then all smaller ones; it ends when a
    round changes nothing. The links stay distributed throughout.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = staged(links, "links"), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        state = mark
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = _to_least_neighbour(both.where("b > a"), least).distinct()
        larger = staged(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = staged(_to_least_neighbour(larger, least).union(least).distinct(), "links")
