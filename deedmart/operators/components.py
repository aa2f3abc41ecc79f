"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in component size, the edge count never grows, and no task has to hold an entire
component.
"""

from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.operators.lookup import lookup
from deedmart.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given edges between ``a`` and ``b``.

    A component's id is its smallest node id. Self-loops are ignored.
    """
    directed_df = edges_df.where("a != b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    current_edges_df = materialize(directed_df.distinct())
    while not _has_converged(current_edges_df):
        current_edges_df = materialize(
            _small_star(materialize(_large_star(current_edges_df)))
        )
    components_df = current_edges_df.selectExpr(
        "explode(array(child, parent)) AS node", "parent AS component"
    )
    return components_df.distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every child has exactly one edge, to its component's smallest node."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        *exprs("bool_or(is_child) AND count(*) > 1 AS inner_node")
    )
    return nodes_df.where("inner_node").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour."""
    grandparents_df = edges_df.selectExpr("child AS parent", "parent AS lowest")
    joined_df = lookup(
        edges_df, grandparents_df, ["parent"], ["lowest"], spread_by="child"
    )
    return joined_df.selectExpr("child", "coalesce(lowest, parent) AS parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    parents_df = edges_df.selectExpr("child", "parent AS lowest")
    joined_df = lookup(edges_df, parents_df, ["child"], ["lowest"], spread_by="parent")
    reparented_df = joined_df.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )
    return reparented_df.distinct()
