"""Connected components of a graph held in a DataFrame, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.session import cut_lineage


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For pairs (a, b): each b with the smallest vertex of a's neighbourhood, a included."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(low, "a").select("a", "b", F.least("a", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a long, b long); root is the smallest node.

    Each round links, for every node, its larger neighbours to the smallest one it knows
    (which shortens paths), then its smaller neighbours to the smallest (which keeps the graph
    connected), until every node points at its root.  A round is two joins on node ids, whose
    hot ids Spark can split; the number of rounds grows with the logarithm of a component's
    size.  Loops and repeated edges are allowed; no edges give no rows.
    """
    links = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        signature = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if signature == mark or not signature[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b")).distinct()
        mark = signature
        both = links.union(links.select("b", "a"))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _to_smallest(larger.distinct())
        links = cut_lineage(
            smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smaller.select("a", "low")).distinct())
