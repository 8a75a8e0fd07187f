"""Distributed connected components on a DataFrame edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from shelfcast.llm.staging import staged
from shelfcast.session import materialize


@staged
def connected_components(links: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the smallest node in its component.

    In each iteration, a node takes its smallest neighbour as its parent, shortcuts to its grandparent (pointer
    jumping) and rewires its other edges to the parents of their endpoints. The graph converges to a set of stars in
    O(log n) iterations. Minima are aggregated map-side, so no task collects the neighbours of a high-degree node.
    """
    edges = materialize(_orient_edges(links, col("a"), col("b"), lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        edges_with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        src = when(is_parent_edge, col("high")).otherwise(col("parent"))
        changed = ~is_parent_edge | col("low_parent").isNotNull()
        edges = materialize(
            _orient_edges(
                edges_with_parents, src, coalesce("low_parent", "low"), changed
            )
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _orient_edges(df: DataFrame, a: Column, b: Column, changed: Column) -> DataFrame:
    """Orient edges from the higher to the lower node, dropping self-loops and duplicates."""
    edges = df.filter(a != b).select(
        greatest(a, b).alias("high"), least(a, b).alias("low"), changed.alias("moved")
    )
    return edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
