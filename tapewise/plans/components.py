"""Compute connected components using joins and aggregations.

Each iteration applies the connect, shortcut and alter steps from Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components" (2019). It converges in few iterations even for long chains and never
collects a node's neighbors into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tapewise.plans.lineage import IterationTable
from tapewise.plans.lookup import lookup_join

_EDGES_PER_TASK = 1_000_000


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    spark = edge_list.sparkSession
    edge_table = IterationTable(spark)
    parent_table = IterationTable(spark)
    edges = edge_table.replace(_orient_edges(edge_list))
    # The session's shuffle partitions are sized for the source data, which is usually far larger than the edge list.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, edges.count() // _EDGES_PER_TASK
    )
    while not _is_star_forest(edges, num_partitions):
        parents = parent_table.replace(
            edges.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .coalesce(num_partitions)
        )
        edges = edge_table.replace(
            _orient_edges(_contract_edges(edges, parents)).coalesce(num_partitions)
        )
    return edges


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    return edges.filter(col("node") != col("root")).distinct()


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.max("points_down").alias("points_down")
    )
    return (
        degrees.filter((col("points_down") == 1) & (col("degree") > 1))
        .coalesce(num_partitions)
        .isEmpty()
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and replace the endpoints of all other edges with their parents."""
    with_parents = lookup_join(
        lookup_join(edges, parents, ["node"]),
        parents.toDF("root", "root_parent"),
        ["root"],
        "left",
    )
    source_node = when(col("root") == col("parent"), col("node")).otherwise(
        col("parent")
    )
    return with_parents.select(
        source_node.alias("node"), coalesce("root_parent", "root").alias("root")
    )
