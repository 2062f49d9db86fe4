"""Connected components of an edge list, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.frames import saved


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of ``edges`` with the smallest node it is connected to.

    Returns (node, component). Each pass takes the smallest label among a node's neighbours and
    then follows that label's own label, so the number of passes grows with the logarithm of a
    chain's length. Each pass is stored as a table, whose reader assumes nothing about how adaptive
    execution had partitioned it. Edges with a null end are ignored. ``edges`` is evaluated once: an
    edge list that picks other, equally valid edges each time it is computed gives whole components.
    """
    pairs = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    both_ways = F.array(*(F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ((a, b), (b, a))))
    links = saved(pairs.select(F.inline(both_ways)).distinct(), "component-links")
    labels = saved(links.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "component-labels")
    while True:
        known = labels.select(F.col("node").alias("other"), F.col("component").alias("near"))
        nearest = links.join(known, "other").groupBy("node").agg(F.min("near").alias("near"))
        hooked = labels.join(nearest, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        jumps = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = saved(hooked.join(jumps, "component").select(
            "node", F.least("component", "next").alias("component"),
            (F.least("component", "next") < F.col("was")).alias("moved")), "component-labels")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
