"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import cut_lineage


def _towards_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours ``b`` of every ``a`` to the least node among them and ``a``."""
    if both_ways:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = edges.join(least, "a")
    if both_ways:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of numbers).

    A component is named by its least node. Large and small star steps take turns (R. Kiveris
    et al., "Connected components in MapReduce and beyond", 2014): each ties neighbours to the
    least one near, until all nodes hang on their component's least node. A node with very many
    neighbours is pre-aggregated before the shuffle, and each round is written and read back.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    stars = cut_lineage(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where("a > b").distinct(), "component-edges")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        large = _towards_least(stars, both_ways=True).where("a > b").distinct()
        stars = cut_lineage(_towards_least(large, both_ways=False).where("a > b").distinct(),
                            "component-edges")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
