"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, some, when

from gridgauge.llm.storage import shuffles_released, stored
from gridgauge.sinks.workspace import materialize_with_metrics, drop_materialized


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.where(col("node") != col("other")).select(*endpoints)


def _find_parents(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's smallest lower-ID neighbour, and whether every component is a star."""
    endpoints = edges.selectExpr("stack(2, node, other, other, NULL) AS (node, lower)")
    has_higher = some(col("lower").isNull())
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("parent"),
        (has_higher | (F.min("lower") != F.max("lower"))).alias("unsettled"),
    )
    with shuffles_released(edges.sparkSession):
        parents, (n_unconverged,) = materialize_with_metrics(
            nodes.where(col("parent").isNotNull()), "parents", count_if("unsettled")
        )
    return parents, not n_unconverged


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Link each node to its grandparent, and redirect its other edges to the endpoints' parents."""
    # Both sides are materialized, so adaptive query execution can split skewed join keys.
    parents = parents.select("node", "parent")
    joined = edges.join(parents, "node").join(
        parents.toDF("other", "beyond"), "other", "left"
    )
    is_parent_edge = col("other") == col("parent")
    contracted = joined.select(
        when(is_parent_edge, col("node")).otherwise(col("parent")).alias("node"),
        coalesce("beyond", "other").alias("other"),
    )
    return _orient_edges(contracted)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each `node` to `root`, its component's smallest node.

    Roots have no output row. The edge count never grows, and even a long chain converges in a
    logarithmic number of iterations (Liu and Tarjan, "Simple Concurrent Connected Components").
    """
    edges = stored(_orient_edges(input_edges).distinct(), "edges")
    while True:
        parents, converged = _find_parents(edges)
        if converged:
            drop_materialized(edges)
            return parents.select("node", col("parent").alias("root"))
        edges, previous_edges = stored(_contract_edges(edges, parents), "edges"), edges
        drop_materialized(previous_edges)
        drop_materialized(parents)
