"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products with proven error bounds.

Each unit vector ``u`` is quantised to int8 codes and a scale, and stored with the norm ``e`` of its quantisation error.
By Cauchy-Schwarz, the dot product of two quantised vectors is within ``e1 + e2 + e1 * e2`` of their cosine similarity.
The first pass multiplies the codes in each tile and resolves every pair whose bounds lie on one side of the threshold.
Full vectors are shuffled only for the unresolved pairs, which a second pass recomputes in double precision.

Tasks never emit the full pair list: a tile outputs each vector's link count and one edge for connected components.
Because the search is exact, the work per label is quadratic in its distinct vectors, as is the number of tiles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.arrays import (
    label_connected_components,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tradelens.llm.batches import to_binary_array, buffers, map_groups
from tradelens.llm.components import find_connected_components
from tradelens.operators.joins import skew_join
from tradelens.sources.scratch import materialize_as_parquet

_MAX_QUANTISED_VALUE = 127

# Dot products of codes are exact in float32 as long as the sum stays below 2 ** 24.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // _MAX_QUANTISED_VALUE**2

# Safety margin, well above any error that float64 rounding can add to a bound.
_ROUNDING_TOLERANCE = 1e-9

_STRIP_ROWS = 256
_TILE_SCHEMA = (
    "tile string, id bigint, side int, links bigint, first bigint, unsettled boolean"
)


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scale the vectors to unit L2 norm and return their flattened values and offsets."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    segment_ids = offsets_to_segment_ids(offsets)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[segment_ids]
    return (
        values / np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[segment_ids],
        offsets,
    )


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _STRIP_ROWS):
            rows = batch[start : start + _STRIP_ROWS]
            unit_vectors, offsets = _normalize_vectors(rows["vector"])
            scales = (
                np.maximum.reduceat(np.abs(unit_vectors), offsets[:-1])
                / _MAX_QUANTISED_VALUE
            )
            step_sizes = scales[offsets_to_segment_ids(offsets)]
            codes = np.rint(unit_vectors / step_sizes)
            errors = (
                np.sqrt(
                    np.add.reduceat(
                        (unit_vectors - codes * step_sizes) ** 2, offsets[:-1]
                    )
                )
                + _ROUNDING_TOLERANCE
            )
            new_columns = [
                to_binary_array(codes.astype(np.int8), offsets).cast(pa.binary()),
                scales,
                errors,
            ]
            yield pa.record_batch(
                rows.columns + new_columns,
                [*rows.schema.names, "codes", "scale", "error"],
            )


def _classify_pairs_by_bounds(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the pairs proven to meet the threshold and those left unresolved. Each pair is marked once."""
    codes = buffers(tile["codes"])[0].view(np.int8).reshape(tile.num_rows, -1)
    codes = codes.astype(
        np.float32 if codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    )
    scales, errors, sides = (
        tile[name].to_numpy() for name in ("scale", "error", "side")
    )
    confirmed, unresolved = np.zeros((2, tile.num_rows, tile.num_rows), bool)
    left_end, right_start = np.searchsorted(sides, [1, 0])
    for start in range(0, left_end, _STRIP_ROWS):
        left = slice(start, min(start + _STRIP_ROWS, left_end))
        right = slice(max(start, right_start), None)
        margin = (codes[left] @ codes[right].T) * scales[left, None] * scales[
            right
        ] - threshold
        bound = (1 + errors[left, None]) * (1 + errors[right]) - 1
        confirmed[left, right] = np.triu(margin >= bound, left.start - right.start + 1)
        unresolved[left, right] = np.triu(
            np.abs(margin) < bound, left.start - right.start + 1
        )
    return confirmed, unresolved


def _iter_tile_rows(
    tile: pa.RecordBatch, adjacency: np.ndarray, is_unresolved: np.ndarray
) -> Iterator[tuple]:
    """Emit one row for each vector in the tile that has a link or an unresolved pair."""
    indices = np.flatnonzero(
        adjacency.any(axis=0) | adjacency.any(axis=1) | is_unresolved
    )
    tile, adjacency = tile.take(indices), adjacency[np.ix_(indices, indices)]
    adjacency |= adjacency.T
    copy_counts = tile["copies"].to_numpy()
    link_counts = [int(copy_counts[row].sum()) for row in adjacency]
    columns = [
        tile["tile"],
        tile["id"],
        tile["side"],
        pa.array(link_counts),
        tile["id"].take(label_connected_components(adjacency)),
    ]
    return zip(
        *(column.to_pylist() for column in columns), is_unresolved[indices].tolist()
    )


def _sort_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
    return tile.sort_by([("side", "ascending"), ("id", "ascending")])


def _screen_tile(tile: pa.RecordBatch, threshold: float) -> Iterator[tuple]:
    tile = _sort_tile(tile)
    confirmed, unresolved = _classify_pairs_by_bounds(tile, threshold)
    return _iter_tile_rows(
        tile, confirmed, unresolved.any(axis=0) | unresolved.any(axis=1)
    )


def _recompute_tile_exact(tile: pa.RecordBatch, threshold: float) -> Iterator[tuple]:
    tile = _sort_tile(tile)
    _, adjacency = _classify_pairs_by_bounds(tile, threshold)
    unit_vectors = _normalize_vectors(tile["vector"])[0].reshape(tile.num_rows, -1)
    for row in np.flatnonzero(adjacency.any(axis=1)):
        candidates = np.flatnonzero(adjacency[row])
        adjacency[row, candidates] = (
            unit_vectors[candidates] @ unit_vectors[row] >= threshold
        )
    return _iter_tile_rows(tile, adjacency, np.zeros(tile.num_rows, bool))


def _assign_tiles(quantised: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector's codes to one tile per block in its group. ``side`` is 0 for diagonal tiles."""
    codes = quantised.drop("vector")
    block_counts = codes.groupBy("label", "width").agg(
        F.min("id").alias("group"), F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block = F.pmod(F.xxhash64("id"), "blocks")
    other_block = F.col("partner")
    block_ids = F.sequence(F.lit(0), F.col("blocks") - 1)
    tiled = skew_join(codes, block_counts, ["label", "width"]).withColumn(
        "partner", F.explode(block_ids)
    )
    return tiled.select(
        F.concat_ws(
            ":", "group", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        F.signum(block - other_block).cast("int").alias("side"),
        *("id", "copies", "codes", "scale", "error"),
    )


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    block_size: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors with the same label and dimension whose cosine similarity is at least ``threshold``.

    For each integer id, returns ``n_links`` (the number of directly linked vectors), ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether it represents that component). Identical vectors are deduplicated
    before comparison and linked to each other. A vector has no links if its id or label is null, or if it is null,
    empty, all zeros or contains a null or non-finite element. Rows with the same id are deduplicated to the valid one
    that sorts last. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    inputs = embeddings.select(
        F.col(id_column).cast("bigint"), label_column, vector_column
    ).toDF("id", "label", "vector")
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda x: x != 0)
    )
    deduplicated = inputs.groupBy("id").agg(
        F.max(F.when(is_valid, F.struct("label", "vector"))).alias("usable")
    )
    vectors = materialize_as_parquet(deduplicated.select("id", "usable.*"), "vectors")

    distinct = vectors.filter(F.col("label").isNotNull()).groupBy(
        "label", "vector", F.size("vector").alias("width")
    )
    distinct = distinct.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    schema = f"{distinct.schema.toNullable().toDDL()}, codes binary, scale double, error double"
    quantised = materialize_as_parquet(
        distinct.mapInArrow(_quantise_batches, schema), "codes"
    )

    screened = map_groups(
        _assign_tiles(quantised, block_size),
        "tile",
        partial(_screen_tile, threshold=threshold),
        _TILE_SCHEMA,
    )
    screened = materialize_as_parquet(screened, "tiles")
    unresolved = skew_join(
        screened.filter("unsettled").select("tile", "id", "side"),
        quantised.drop("label"),
        "id",
    )
    recomputed = materialize_as_parquet(
        map_groups(
            unresolved,
            "tile",
            partial(_recompute_tile_exact, threshold=threshold),
            _TILE_SCHEMA,
        ),
        "tiles",
    )
    tile_results = screened.union(recomputed)

    link_counts = tile_results.groupBy("id").agg(F.sum("links").alias("links"))
    components = find_connected_components(tile_results.select("id", "first")).toDF(
        "id", "component"
    )
    vector_results = (
        quantised.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    component = F.coalesce("component", "id")
    return skew_join(vectors, vector_results, ["label", "vector"], "left").select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        F.equal_null(F.col("id"), component).alias("kept"),
    )
