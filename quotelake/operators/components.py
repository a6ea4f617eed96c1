"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with the longest path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.operators.skew import join_lookup
from quotelake.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbour_df = (
        edges.groupBy("node")
        .agg(expr("min(root) AS least"))
        .withColumnRenamed("node", "root")
    )
    return join_lookup(edges, min_neighbour_df, ["root"], "left").selectExpr(
        "node", "nvl(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges.groupBy("node").agg(expr("min(root) AS least"))
    relinked_df = join_lookup(edges, min_neighbour_df, ["node"]).selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )
    return relinked_df.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints_df = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS up), struct(root AS id, 0 AS up)))"
    )
    return (
        endpoints_df.groupBy("id")
        .agg(expr("sum(up) > 1 OR min(up) < max(up) AS loose"))
        .filter("loose")
        .isEmpty()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given undirected edges between columns ``a`` and ``b``.

    The root is the minimum node in the component. Roots themselves, including isolated nodes, have no row.
    """
    edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    # Materialize each iteration as a table. A checkpoint would retain the planner's size estimate, which every
    # self-join squares. After about a dozen iterations that number has so many digits that planning stalls.
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges
