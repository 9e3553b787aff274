"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.llm.common import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in reach of it."""
    both = edges.select("hi", "lo").union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.least(F.min("lo"), F.first("hi")).alias("m")).withColumnRenamed("hi", "node")
    return (both.where("lo > hi").join(least, F.col("hi") == F.col("node"))
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = (edges.join(least.withColumnRenamed("hi", "node"), F.col("hi") == F.col("node"))
             .where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return moved.union(least.select("hi", F.col("m").alias("lo"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of the links (a, b).

    Each pass keeps at most as many links as it got and shortens paths; passes
    end once every node is linked to its root alone.  Only a count and a
    checksum of the links reach the driver.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .where("hi > lo"), "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if state == seen or not state[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("root"))).distinct()
        seen = state
        edges = staged(_small_star(_large_star(edges)), "components")
