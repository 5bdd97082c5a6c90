"""Connected components using minimum-neighbour hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.sources.scratch import materialise


def _hook_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Make each node's smallest neighbour its parent, and attach its other neighbours to that parent."""
    neighbours = F.sort_array(F.collect_set("other")).alias("others")
    adjacency = edges.groupBy("node").agg(neighbours, F.bool_or("moved").alias("moved"))
    edges_with_parent = adjacency.selectExpr(
        "node", "moved", "others[0] AS parent", "explode(others) AS other"
    )
    hooked_edges = edges_with_parent.selectExpr(
        "if(other = parent, node, other) AS node",
        "parent AS other",
        "other = parent AS is_parent",
        "moved OR other != parent AS moved",
    )
    return materialise(hooked_edges, "links")


def _pointer_jump(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's parent.

    Both sides of the join are plain scans, so adaptive query execution can split the skewed
    partition for a large component's root across many tasks.
    """
    parents = edges.filter("is_parent").selectExpr("node AS other", "other AS parent")
    return edges.join(parents, "other", "left").selectExpr(
        "node",
        "coalesce(parent, other) AS other",
        "parent IS NOT NULL OR NOT is_parent AS moved",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, the smallest node reachable from it.

    `edges` has two integer columns and should be sparse, such as a union of spanning forests. Each
    iteration roughly halves every path, and no task holds an entire component.
    """
    endpoint_cols = edges.columns
    pointers = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("other")
    )
    pointers = _hook_to_min_neighbour(
        pointers.filter("node > other").withColumn("moved", F.lit(True))
    )
    while pointers.filter("moved").count():
        pointers = _hook_to_min_neighbour(_pointer_jump(pointers))
    roots = pointers.selectExpr("other AS node", "other AS component").distinct()
    return roots.union(pointers.select("node", "other"))
