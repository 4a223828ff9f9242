"""Connected components of a distributed graph.

Every join input is checkpointed first. This truncates the lineage and makes the join a plain
shuffle join, so adaptive query execution can split partitions skewed by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.sources.folders import checkpoint_with_file_packing


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    `edges` has two node columns; self-loops and duplicate edges are ignored. Each iteration links
    every node to its smallest neighbour and contracts the resulting trees to their roots. Every
    two iterations at least halve the number of nodes that still have edges.
    """
    edges = checkpoint_with_file_packing(_canonicalise_edges(edges))
    all_parents = edges.limit(0)
    while not edges.isEmpty():
        parents = _compress_paths(
            edges.groupBy("node").agg(F.min("root").alias("root"))
        )
        all_parents = all_parents.union(parents)
        edges = checkpoint_with_file_packing(
            _canonicalise_edges(
                _replace_with_parents(
                    _replace_with_parents(edges, "node", parents), "root", parents
                )
            )
        )
    return _compress_paths(all_parents)


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `root`, dropping self-loops and duplicates."""
    endpoints = edges.toDF("a", "b").where("a != b")
    return endpoints.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    joined = df.join(parents.toDF(column, "above"), column, "left")
    return joined.withColumn(column, F.coalesce("above", column)).select(df.columns)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, which halves the tree depth per iteration."""
    parents = checkpoint_with_file_packing(parents)
    while True:
        grandparents = checkpoint_with_file_packing(
            parents.join(parents.toDF("root", "above"), "root", "left")
        )
        if grandparents.dropna(subset="above").isEmpty():
            return parents
        parents = grandparents.selectExpr("node", "nvl(above, root) AS root")
