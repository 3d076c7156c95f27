"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In practice the
algorithm converges in a logarithmic number of iterations, even on long chains, and it never
increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from marketlake.operators.joins import balanced_join
from marketlake.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node, ``root``.

    Roots are omitted from the result, and therefore so are isolated nodes.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    edges = materialize(edges.distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrise_edges(edges)
    larger_neighbours = symmetric_edges.filter(col("neighbour") > col("node"))
    return balanced_join(
        larger_neighbours, _min_neighbours(symmetric_edges), ["node"]
    ).select(col("neighbour").alias("node"), least("node", "least").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_src = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    joined = balanced_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        new_src.alias("node"), col("least").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))
