"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.operators.skew import skew_join
from threadmood.sources.scratch import ScratchDirectory


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    Input edges must have ``parent`` < ``node``. Component roots have no output row. Each iteration
    keeps a node's minimum parent, links its other parents to that one, and points the node at its
    grandparent (pointer jumping). The edge count never grows, and a chain of n nodes converges in
    about log n iterations.
    """
    edges = scratch.table(edges.select("node", "parent").distinct())
    while True:
        min_parents = scratch.table(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        relinked_edges = (
            skew_join(edges, min_parents, "node", right_is_even=True)
            .where("parent != lowest")
            .selectExpr("parent AS node", "lowest AS parent", "true AS moved")
            .distinct()
        )
        grandparents = min_parents.toDF("lowest", "grandparent")
        shortcut_edges = skew_join(
            min_parents, grandparents, "lowest", "left"
        ).selectExpr(
            "node",
            "coalesce(grandparent, lowest) AS parent",
            "grandparent IS NOT NULL AS moved",
        )
        edges = scratch.table(relinked_edges.unionByName(shortcut_edges))
        if edges.where("moved").count() == 0:
            return edges.drop("moved")
