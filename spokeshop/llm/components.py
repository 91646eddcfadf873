"""Connected components of a graph given as links between long node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshop.llm.tables import staged


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), every node that has one, with the smallest node it can reach as ``root``.

    Rounds alternate between linking a node's larger neighbours to its smallest neighbour and
    linking its smaller neighbours to that one, until every component is a star around its
    smallest node; their number grows with the logarithm of the component size. Each round is
    grouped minimums joined back to the links, so adaptive execution can split a node with
    very many links, and each round is written to the shared folder.
    """
    current = staged(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "components"
    )
    before = _signature(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (
            both.filter("b > a").join(nearest, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(lowest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()
        )
        current = staged(small, "components")
        after = _signature(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
