"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.skew import lookup_join
from tillvoice.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a ``node``/``neighbour`` edge list with the minimum node ID in its ``component``.

    The iteration count grows with the logarithm of a component's size, not with its diameter. Neighbourhoods are
    reduced with aggregations and joins, so the edges of a high-degree node are never collected in a single task.
    """
    current_edges = materialize(_canonicalize_edges(edges))
    while not _is_forest_of_stars(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    members = F.explode(F.array("node", "neighbour"))
    return current_edges.select(
        members.alias("node"), F.col("neighbour").alias("component")
    ).distinct()


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``node`` > ``neighbour``, and deduplicate."""
    endpoints = ("node", "neighbour")
    non_loops = edges.filter(F.col("node") != F.col("neighbour"))
    return non_loops.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    joined = lookup_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "neighbour"),
        ["neighbour"],
    )
    return joined.select(
        "node", F.coalesce("least", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    endpoints = F.explode(F.array("node", "neighbour"))
    return _canonicalize_edges(
        joined.select(endpoints.alias("node"), F.col("least").alias("neighbour"))
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
