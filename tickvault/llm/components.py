"""Connected components of a large graph, as rounds of joins on the nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mark(links: DataFrame) -> tuple:
    """A fingerprint of a set of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _lowest(links: DataFrame) -> DataFrame:
    """The least neighbour of each node; stored, so that a join with it can split a node of many links."""
    return links.groupBy("a").agg(F.min("b").alias("low")).checkpoint()


def connected(edges: DataFrame) -> DataFrame:
    """The least node that each linked node can reach.

    ``edges`` has two columns of whole numbers. Every round links the larger neighbours of a node to its
    least one, then the smaller ones, until each component is a star; the rounds grow with the logarithm
    of a component's size. Loops and repeated edges are allowed. Returns ``node, root`` for all nodes
    with an edge to another node.
    """
    x, y = edges.columns
    links = edges.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    links = links.distinct().checkpoint()
    mark = _mark(links)
    while mark[0]:
        both = links.union(links.select("b", "a"))
        low = _lowest(both).withColumn("low", F.least("a", "low"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.distinct().checkpoint()
        low = _lowest(links)
        links = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.union(low).distinct().checkpoint()
        before, mark = mark, _mark(links)
        if mark == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
