"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its least neighbour to the neighbours above it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = (both.groupBy("high").agg(F.min("low").alias("least"))
             .select(F.col("high").alias("node"), F.least("high", "least").alias("least")))
    # Seen from the lower end, each link carries its upper end to the lower end's least neighbour.
    return (links.join(least, links["low"] == least["node"])
            .select("high", F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node joins itself and its lower neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where("low != least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every component is a star: no upper end has two lower ends or is one itself."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("n")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("n")))
    found = ends.groupBy("node").agg(F.sum("n").alias("up"), F.min("n").alias("least"))
    return not found.where("up > 1 or (up = 1 and least = 0)").head(1)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that is not itself the least of its component.

    `links` has two columns of one orderable type; direction, repeats and
    self-links don't matter. Alternating large-star and small-star steps turn
    each component into a star around its least node in a number of steps that
    grows with the logarithm of the graph, and no step gathers a component in
    one place. An empty table of links gives an empty result.
    """
    a, b = links.columns
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        if _is_settled(links):
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
