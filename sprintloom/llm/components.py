"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge
count or collects adjacency lists: each computes a minimum per node and joins it back to the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from sprintloom.llm.frames import aggregate_by_key, materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each `node` connected by the edges `(left, right)`, with the smallest node in its `component`.

    Edges are undirected and may contain duplicates. Self-loops and edges with a null endpoint are ignored.
    """
    endpoints = greatest("left", "right").alias("high"), least("left", "right").alias(
        "low"
    )
    edges = materialize(
        pairs.filter(col("left") != col("right")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors = aggregate_by_key(
        edges, "high", lowest=F.min("low")
    ).withColumnRenamed("high", "low")
    return edges.join(min_neighbors, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    edges_with_min = edges.join(
        aggregate_by_key(edges, "high", lowest=F.min("low")), "high"
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either a single edge, to a smaller node, or edges to larger nodes only."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("is_high") + 1 - F.min("is_high")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0
