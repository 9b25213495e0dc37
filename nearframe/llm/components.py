"""Connected components of a graph of document ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.llm.documents import materialize_lookup, create_iteration_table
from nearframe.session import ObservedMetrics


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to a ``component_id``, the smallest id in its component.

    ``links`` is an edge list with two id columns. In each iteration, every node takes its smallest
    neighbor as its parent, and edges are rewired to the parents of their endpoints (Liu and Tarjan,
    2019). The edge count never grows, and path lengths halve. The result omits the smallest id of
    each component, and is materialized and hinted for joining to a large table.
    """

    def orient_edges(pairs: DataFrame) -> DataFrame:
        endpoints = pairs.toDF("a", "b").filter("a != b")
        return endpoints.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")

    edges = orient_edges(links)
    state_table = create_iteration_table(links.sparkSession)
    while True:
        parents = materialize_lookup(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        rewired = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .selectExpr(
                "IF(low = parent, high, parent) AS a",
                "coalesce(low_parent, low) AS b",
                "low != parent OR low_parent IS NOT NULL AS has_moved",
            )
        )
        metrics = ObservedMetrics(rewired, moves="count_if(has_moved)")
        edges = orient_edges(state_table.write(metrics.frame).drop("has_moved"))
        if not metrics.totals()["moves"]:
            state_table.retire(keep=0)
            return parents.toDF("doc_id", "component_id")
        state_table.retire(keep=1)
