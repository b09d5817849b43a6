"""Group near-duplicate pairs into connected components."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.graph import connected_components
from tradelens.sources.scratch import materialize_as_parquet


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    if not (batches := list(batches)):
        return
    nodes, edges = np.unique(
        [column.to_numpy() for column in pa.concat_batches(batches).columns],
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges[:, roots[edges[0]] != roots[edges[1]]]]
    is_merged = nodes[roots] != nodes
    yield pa.record_batch(
        [nodes[is_merged], nodes[roots][is_merged]], ["node", "component"]
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest id reachable from it.

    The smallest node of each component is omitted. Edges are split into partitions of bounded size, and each partition
    is contracted to star graphs in memory. Global passes are then needed only to merge stars across partitions.
    """
    edges = materialize_as_parquet(
        edges.toDF("one", "other").filter(F.col("one") != F.col("other")), "links"
    )
    num_partitions = max(ceil(edges.count() / edges_per_task), 1)
    star_edges = materialize_as_parquet(
        edges.repartition(num_partitions).mapInArrow(
            _to_star_edges, "node bigint, component bigint"
        ),
        "stars",
    )
    return star_edges if num_partitions == 1 else connected_components(star_edges)
