"""Connected components, using the large-star/small-star algorithm of Kiveris et al. (2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
Each step aggregates a minimum per node and joins it back, so no task collects a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dimhist.operators.joins import join_null_safe, join_salted, join_with_hot_keys
from dimhist.operators.skew import HotKeys, find_hot_keys
from dimhist.sources.scratch import materialize, replace_materialized


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node (``root``) and ``size``.

    ``nodes`` has one column of distinct, orderable IDs, and ``edges`` has two columns of those IDs.
    """
    leaves = find_roots(edges)
    sizes = leaves.groupBy("root").agg(expr("count(*) + 1 AS size"))
    connected = join_salted(leaves, sizes, ["root"]).unionByName(
        sizes.withColumn("node", col("root"))
    )
    labelled = join_null_safe(nodes.toDF("node"), connected, ["node"], "left")
    return labelled.selectExpr(
        "node", "nvl(root, node) AS root", "nvl(size, 1) AS size"
    )


def find_roots(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its component's minimum node (``root``), omitting the roots themselves."""
    endpoints = input_edges.toDF("a", "b").where("a != b")
    edges = materialize(
        endpoints.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = replace_materialized(
            edges, _small_star(_large_star(edges), find_hot_keys(edges, ["node"]))
        )
    return edges.withColumnRenamed("parent", "root")


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(parent) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if any."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    return join_salted(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "nvl(least, parent) AS parent"
    )


def _small_star(edges: DataFrame, hot_nodes: HotKeys | None) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    with_min_parent = join_with_hot_keys(
        edges, _find_min_parents(edges), ["node"], hot_nodes
    )
    return with_min_parent.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("posexplode(array(node, parent)) AS (is_parent, node)")
    nodes = endpoints.groupBy("node").agg(
        expr("count_if(is_parent = 0) + max(is_parent) AS ties")
    )
    return nodes.where("ties > 1").count() == 0
