"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.tables import stored


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    h = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(F.shiftright(h, 20)), F.bit_xor(h)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``.

    The component is the smallest node that the edges reach.  Each step links
    every node's neighbours to the smallest node among them, which halves
    distances, so the number of steps grows with the logarithm of the longest
    chain.  A hub costs one row a neighbour, never a pair of neighbours.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "components")
    before = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Every larger neighbour is linked to the smallest node around.
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (
            both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        # Every smaller neighbour, and the node itself, too.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(low, "a")
            .select(F.explode(F.array("a", "b")).alias("x"), "low")
            .where("x <> low")
            .select(F.col("x").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        links = stored(small, "components")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
