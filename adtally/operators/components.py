"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
edge count never increases, and the number of iterations grows with the logarithm of a component's size,
not with its diameter. Edges always point from a ``node`` to a smaller ``root``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.lookup import join_lookup
from adtally.workspace import checkpoint_dataframe


def _find_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest neighbour, if it has a smaller one."""
    next_roots = _find_min_roots(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, next_roots, "root").selectExpr(
        "node", "nvl(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _find_min_roots(edges), "node")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a root has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, has_root)"
    )
    vertex_status = endpoints.groupBy("vertex").agg(
        F.expr("any(has_root) AND count(*) > 1 AS unsettled")
    )
    return vertex_status.where("unsettled").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest node of its component.

    ``input_edges`` has two columns of non-null node ids. Root nodes have no output row. Neighbours are
    only aggregated or joined, never collected into a list, so nodes of any degree are supported.
    """
    directed_edges = input_edges.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = checkpoint_dataframe(directed_edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(_small_star(_large_star(edges)))
    return edges
