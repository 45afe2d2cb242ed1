"""Connected components of a table of links, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ._common import store


def _pull(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    return both.where("b > a").join(lowest, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _settle(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Links run from larger a to smaller b."""
    lowest = links.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
    rest = links.join(lowest, F.col("a") == F.col("n")).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.unionByName(lowest.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct()


def components(links: DataFrame, folder: str, name: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; the root is the smallest node of its component.

    The links shrink to stars around the roots in a number of rounds that
    grows with the logarithm of the longest chain. A node with very many links
    is reduced by a partial minimum and a join that Spark can split.
    """
    state = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, f"{name}-0")
    seen, step = None, 0
    while seen != (now := tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())):
        seen, step = now, step + 1
        state = store(_settle(_pull(state)), folder, f"{name}-{step}")
    return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
