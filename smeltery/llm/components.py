"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup
from smeltery.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``pairs`` is a two-column undirected edge list and may contain duplicates. Edges are directed to the smaller
    node, and a node's parent is its smallest target. Each iteration replaces every edge's destination with that
    destination's parent. For non-parent edges, the source is also replaced with its parent. Path lengths halve until
    only star graphs remain. The edge count never grows, and no step collects a node's adjacency list.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"),
        F.least(*pairs.columns).alias("target"),
    )
    edges = materialize(edges.filter("node > target").distinct(), "edges")
    while True:
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        with_parents = lookup(
            lookup(edges, parents, "node"),
            parents.toDF("target", "target_parent"),
            "target",
        )
        src = F.expr("if(target = parent, node, parent)")
        dst = F.coalesce("target_parent", "target")
        updated_edges = with_parents.filter(src != dst).select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("target"),
            F.expr("target != parent OR target_parent IS NOT NULL").alias("has_moved"),
        )
        updated_edges = materialize(updated_edges, "edges")
        edges = updated_edges.drop("has_moved")
        if updated_edges.filter("has_moved").isEmpty():
            return edges.distinct().toDF("node", "root")
