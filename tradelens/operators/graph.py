"""Path traversal and connected components in a logarithmic number of iterations.

Each iteration is materialized to the shared scratch directory. This truncates the lineage, survives executor loss,
and gives Spark accurate size statistics for the remaining data.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.joins import skew_join
from tradelens.sources.scratch import materialize_as_parquet

_JUMPS_PER_PASS = 3


def _extend_paths(paths_df: DataFrame, known_paths_df: DataFrame) -> DataFrame:
    """Extend each path with the known path from its current end node (pointer jumping)."""
    next_paths_df = known_paths_df.toDF("end", "next_end", "next_hops", "next_done")
    return skew_join(paths_df, next_paths_df, "end", "left").select(
        "node",
        F.coalesce("next_end", "end").alias("end"),
        (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
        (F.col("done") | F.coalesce("next_done", F.lit(True))).alias("done"),
    )


def find_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Follow ``(node, next node)`` edges from each node to the first node with no outgoing edge.

    Each node must have at most one outgoing edge. Returns ``node``, ``end`` and ``hops``; the last two are null if
    the path enters a cycle. Each iteration multiplies the distance covered, so at least one path terminates per
    iteration until only those that enter a cycle remain.
    """
    initial_df = edges_df.toDF("node", "end").withColumns(
        {"hops": F.lit(1).cast("bigint"), "done": F.lit(False)}
    )
    active_df = materialize_as_parquet(initial_df, "walks")
    completed_dfs: list[DataFrame] = []
    while True:
        known_paths_df = reduce(DataFrame.union, completed_dfs, active_df)
        for _ in range(_JUMPS_PER_PASS):
            active_df = _extend_paths(active_df, known_paths_df)
        paths_df = materialize_as_parquet(active_df, "walks")
        completed_dfs.append(paths_df.filter("done"))
        active_df = paths_df.filter(~F.col("done"))
        if active_df.isEmpty() or completed_dfs[-1].isEmpty():
            break
    return reduce(DataFrame.union, completed_dfs, active_df).select(
        "node",
        *[F.when(F.col("done"), F.col(name)).alias(name) for name in ("end", "hops")]
    )


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace the nodes in a column with the roots they were merged into."""
    joined_df = skew_join(df, roots_df.toDF(column, "_root"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of a two-column edge list with the smallest node in its connected component.

    Returns ``node`` and ``component``, omitting nodes that are their own label. In each iteration, every node points
    to its smallest lower-valued neighbour, the resulting trees are contracted to their roots, and only edges between
    different trees are kept. Any two iterations at least halve the number of nodes.
    """
    root_mappings: list[DataFrame] = []
    edges_df = edges_df.toDF("high", "low")
    while True:
        cross_edges_df = edges_df.filter(F.col("high") != F.col("low")).select(
            F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")
        )
        edges_df = materialize_as_parquet(cross_edges_df.distinct(), "edges")
        if edges_df.isEmpty():
            break
        roots_df = find_terminal_nodes(
            edges_df.groupBy("high").agg(F.min("low"))
        ).select("node", "end")
        root_mappings.append(roots_df)
        edges_df = _replace_with_roots(
            _replace_with_roots(edges_df, "high", roots_df), "low", roots_df
        )

    labels_df = root_mappings.pop() if root_mappings else edges_df
    for mapping_df in reversed(root_mappings):
        labels_df = materialize_as_parquet(
            _replace_with_roots(mapping_df, "end", labels_df).union(labels_df),
            "components",
        )
    return labels_df.toDF("node", "component")
