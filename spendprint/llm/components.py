"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Every edge points from a ``node`` to a smaller ``root``. Both steps find each node's smallest
neighbour with a partial aggregate and propagate it through a join that Spark can split on skew, so no
task has to hold a whole neighbourhood. Each iteration is checkpointed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.cluster import materialise
from spendprint.operators.joins import null_safe_join


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the smallest node in its component.

    ``raw_edges`` has two id columns. Edge direction, duplicates, self-loops and edges to null are ignored.
    """
    endpoint_cols = raw_edges.columns
    directed_edges = raw_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialise(directed_edges.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges


def with_roots(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with the smallest node in its component."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("root", node_col)).select(*df.columns)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return null_safe_join(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = null_safe_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg((F.max("points") * F.count("*")).alias("edges"))
        .where("edges > 1")
        .count()
        == 0
    )
