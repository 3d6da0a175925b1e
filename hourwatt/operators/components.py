"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from hourwatt.operators.groups import with_group_min
from hourwatt.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``member`` of a two-column edge list to ``root``, the lowest ID in its component. Roots get no row.

    The number of iterations is logarithmic in the longest path, and the number of edges never increases.
    """
    endpoint_cols = links.columns
    edges = links.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    ).filter("high != low")
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("member", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest ID among the node and its neighbours."""
    higher_neighbours = with_group_min(
        _symmetrize_edges(edges), ["node"], "neighbour", "least"
    ).filter("neighbour > node")
    return higher_neighbours.select(
        col("neighbour").alias("high"), least("node", "least").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest ID among them."""
    lower_neighbours = with_group_min(edges, ["high"], "low", "least")
    relinked_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return lower_neighbours.select(
        relinked_node.alias("high"), col("least").alias("low")
    ).distinct()
