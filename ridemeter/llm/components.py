"""Distributed connected components for graphs too large for a single task.

Each iteration points every node at its smallest neighbour, flattens the resulting trees by pointer
jumping, and contracts each tree to its root. The node count at least halves every two iterations.
Every step is materialized, which truncates the lineage and makes both sides of each join plain scans,
so adaptive query execution (AQE) can split the skewed partitions caused by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(node, target)``, map each ``node`` to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    edges = materialize(_canonicalize_edges(edges))
    forests = []
    while not edges.isEmpty():
        forest = _compress_paths(
            edges.groupBy("node").agg(F.min("target").alias("target"))
        )
        forests.append(forest)
        edges = materialize(
            _canonicalize_edges(
                _follow_pointers(
                    _follow_pointers(edges, "node", forest), "target", forest
                )
            )
        )
    roots = forests.pop() if forests else edges
    for forest in reversed(forests):
        roots = materialize(
            _follow_pointers(forest, "target", roots).select("node", "target")
        ).unionByName(roots)
    return roots.select("node", F.col("target").alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "target")
    return (
        edges.filter("node != target")
        .select(F.greatest(*endpoints), F.least(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if any, and flag the updated rows in ``moved``."""
    parents = pointers.select(
        F.col("node").alias(column), F.col("target").alias("next")
    )
    joined = df.join(parents, column, "left")
    return joined.withColumns(
        {column: F.coalesce("next", column), "moved": F.col("next").isNotNull()}
    ).drop("next")


def _compress_paths(pointers: DataFrame) -> DataFrame:
    pointers = materialize(pointers)
    while True:
        pointers = materialize(_follow_pointers(pointers, "target", pointers))
        if pointers.filter("moved").isEmpty():
            return pointers.drop("moved")
