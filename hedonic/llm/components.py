"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.llm.tables import saved


def _point_to_least(links: DataFrame) -> DataFrame:
    """Replace the links (a, b) of each node a by links from its b, and from a, to the least of them."""
    least = saved(links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    moved = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, which has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("top"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("top").alias("top")).where("up + top > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component for every node of ``links`` (a, b): component is the least node it is connected to.

    Alternates two steps until all links point at such a node: every node links
    its larger neighbours to the least one, then its smaller neighbours
    likewise. The number of rounds grows with the logarithm of the longest
    path. Nodes without a link to another node are left out.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while not _is_settled(links):
        both = links.union(links.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        links = saved(_point_to_least(saved(larger, "links")), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
