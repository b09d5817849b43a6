"""Near-duplicate detection by a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Deduplicate documents with identical shingle sets, so that exact duplicates add no further work.
2. In each of several independent trees, assign sets to nodes by one of their MinHash tokens. Nodes too large to
   compare are split on further tokens chosen by their path. The trees store 256-byte signatures, never texts.
3. Compare all signature pairs within small nodes, then verify the candidates on their full shingle sets. Each group
   emits one edge per document, which is enough to compute connected components.
4. A node that splitting does not shrink is a dense node of similar texts. A few probe blocks connect most members in
   linear time. The rest are compared with the whole node, tile by tile, so node size is never capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.arrays import label_connected_components
from tradelens.llm.batches import to_binary_array, buffers, map_groups, map_texts
from tradelens.llm.components import find_connected_components
from tradelens.llm.shingles import (
    compute_minhash_tokens,
    compute_intersection_sizes,
    compute_set_digests,
    compute_shingle_sets,
)
from tradelens.operators.joins import broadcast_if_small, skew_join
from tradelens.sources.scratch import materialize_as_parquet

_SIGNATURE_TOKENS = 128
_TOKEN_TYPE = np.dtype(np.uint16)
_CHUNK_BYTES = 256 * 1024
_STRIP_ROWS = 16

# A set gets one unit of weight per this many shingles, which bounds the memory used by a node's full shingle sets.
_SHINGLES_PER_WEIGHT = 2048

# Number of random probe blocks in which each member of a dense node is first compared.
_DENSE_NODE_PROBES = 3

_MEMBER_COLUMNS = ("digest", "id", "weight", "signature")


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Two documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.
    ``recall`` is the probability of finding a pair exactly at that threshold, at any tree depth.
    ``leaf_size`` is the maximum number of documents in a node that is compared exhaustively.
    """

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.9999
    leaf_size: int = 512

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.recall < 1
            and min(self.shingle_words, self.leaf_size) > 0
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def branches(self) -> int:
        """Number of tokens sampled per node, chosen so that a matching pair shares at least 1.5 on average."""
        return ceil(150 / self.percent)

    @property
    def trees(self) -> int:
        """Number of trees needed to reach ``recall``, given the probability that one tree misses a matching pair."""
        similarity, miss_prob = self.percent / 100, 0.0
        for _ in range(100):
            miss_prob = 1 - similarity + similarity * miss_prob**self.branches
        return ceil(log(1 - self.recall) / log(miss_prob)) if miss_prob else 1

    @property
    def least_matches(self) -> int:
        """Minimum number of matching signature tokens for a candidate pair. Uses 1% of the false-negative budget."""
        similarity = self.percent / 100
        n = _SIGNATURE_TOKENS
        probabilities = (
            comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n + 1)
        )
        return sum(
            tail <= (1 - self.recall) / 100 for tail in accumulate(probabilities)
        )


def _compute_signatures(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute the size, digest and MinHash signature of each document's shingle set, and its root token per tree."""
    num_trees = settings.trees

    def hash_chunk(chunk: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(chunk, settings.shingle_words)
        tokens = compute_minhash_tokens(
            shingles, offsets, num_trees + _SIGNATURE_TOKENS
        )
        signatures = [
            row.tobytes() for row in tokens[:, num_trees:].astype(_TOKEN_TYPE)
        ]
        return [
            np.diff(offsets),
            compute_set_digests(shingles, offsets),
            signatures,
            list(tokens[:, :num_trees].view(np.int64)),
        ]

    schema = "n_shingles bigint, digest binary, signature binary, roots array<bigint>"
    return map_texts(texts, "text", hash_chunk, schema, ["id"], _CHUNK_BYTES)


def _with_node_loads(members: DataFrame) -> DataFrame:
    """Add the total weight of each ``node`` as ``load``, and drop single-member nodes."""
    loads = members.groupBy("node").agg(
        F.sum("weight").alias("load"), F.count("*").alias("members")
    )
    return skew_join(members, loads.filter("members > 1").drop("members"), "node")


def _split_nodes(members: DataFrame, num_branches: int) -> DataFrame:
    """Assign each member to one child node per branch, keyed by a later signature token that its node selects."""
    branch = F.col("branch")
    position = (
        F.col("position")
        + 1
        + branch
        + num_branches * F.pmod(F.hash("node", branch), 2)
    ) % _SIGNATURE_TOKENS
    token = F.substring(
        "signature", _TOKEN_TYPE.itemsize * position + 1, _TOKEN_TYPE.itemsize
    )
    return members.withColumn(
        "branch", F.explode(F.lit(list(range(num_branches))))
    ).select(
        F.xxhash64("node", branch, token).alias("node"),
        *_MEMBER_COLUMNS,
        position.alias("position"),
        F.col("load").alias("parent_load"),
    )


def _build_trees(
    distinct_sets: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Build all trees together, level by level, and return the leaf and dense-node members with their ``node``."""
    is_leaf = F.col("load") <= settings.leaf_size
    # Above this fraction of the parent's load, further splitting would replicate members more than tiling does.
    is_dense = ~is_leaf & (
        F.col("load") > F.col("parent_load") * settings.branches**-0.5
    )

    roots = _with_node_loads(
        distinct_sets.select(
            F.posexplode("roots").alias("tree", "node"), "digest", "weight"
        )
    )
    level = roots.join(
        distinct_sets.select("digest", "id", "signature"), "digest"
    ).withColumns(
        {
            "position": F.col("tree") * (_SIGNATURE_TOKENS // settings.trees),
            "parent_load": F.lit(float("inf")),
        }
    )
    levels = []
    while True:
        levels.append(
            materialize_as_parquet(
                level.select(
                    "node", *_MEMBER_COLUMNS, "position", "parent_load", "load"
                ),
                "tree-level",
            )
        )
        to_split = levels[-1].filter(~is_leaf & ~is_dense)
        if to_split.isEmpty():
            break
        level = _with_node_loads(_split_nodes(to_split, settings.branches))
    nodes = reduce(DataFrame.union, levels)
    return nodes.filter(is_leaf).select("node", *_MEMBER_COLUMNS), nodes.filter(
        is_dense
    ).select("node", *_MEMBER_COLUMNS)


def _build_probe_blocks(dense_nodes: DataFrame, leaf_size: int) -> DataFrame:
    """Hash-partition a few of each member's dense nodes into blocks.

    Each node is partitioned differently, so the blocks overlap and connect transitively.
    """
    rank = F.row_number().over(Window.partitionBy("digest").orderBy("node"))
    probes = _with_node_loads(
        dense_nodes.withColumn("place", rank).filter(
            F.col("place") <= _DENSE_NODE_PROBES
        )
    )
    block = F.pmod(F.xxhash64("node", "digest"), F.ceil(F.col("load") / leaf_size))
    return probes.select(F.xxhash64("node", block).alias("node"), *_MEMBER_COLUMNS)


def _with_component(df: DataFrame, *mappings: DataFrame) -> DataFrame:
    """Add the final ``component`` of each ``id`` by applying the component mappings in order."""
    df = df.withColumn("component", F.col("id"))
    for mapping in mappings:
        df = skew_join(df, mapping.toDF("component", "merged"), "component", "left")
        df = df.withColumn("component", F.coalesce("merged", "component")).drop(
            "merged"
        )
    return df


def _build_remaining_tiles(
    dense_nodes: DataFrame, components: DataFrame, leaf_size: int
) -> DataFrame:
    """Build tiles (block pairs) that pair each member outside its dense node's largest component with all the others.

    Dense nodes with the same largest component hold the same texts in different trees, so they are tiled together.
    Each member's ``id`` is replaced by its component, so that only edges between components are searched for.
    """
    labelled = _with_component(dense_nodes, components)
    sizes = labelled.groupBy("node", "component").count()
    largest = sizes.groupBy("node").agg(
        F.max(F.struct("count", "component"))["component"].alias("crowd")
    )
    members = materialize_as_parquet(
        skew_join(labelled, largest, "node").drop("node").distinct(), "crowds"
    )

    is_outside = F.col("component") != F.col("crowd")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight"))) / leaf_size)

    block_counts = members.groupBy("crowd").agg(
        count_blocks(is_outside).alias("outside"),
        count_blocks(~is_outside).alias("inside"),
    )
    num_outside = F.col("outside")
    num_inside = F.col("inside")
    digest_hash = F.xxhash64("digest")
    block = F.when(is_outside, F.pmod(digest_hash, num_outside)).otherwise(
        num_outside + F.pmod(digest_hash, num_inside)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_outside, num_outside + num_inside).otherwise(num_outside) - 1,
    )
    tiled = skew_join(members, block_counts.filter(num_outside > 0), "crowd").select(
        "*",
        block.alias("block"),
        F.explode(F.array_remove(paired_blocks, block)).alias("partner"),
    )
    tile_id = F.xxhash64(
        "crowd", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return tiled.withColumn("id", F.col("component")).select(
        tile_id.alias("node"), *_MEMBER_COLUMNS
    )


def _count_matching_tokens(signatures: pa.Array) -> np.ndarray:
    """Return the number of matching tokens for every pair of signatures."""
    tokens = (
        buffers(signatures)[0].view(_TOKEN_TYPE).reshape(-1, _SIGNATURE_TOKENS).T.copy()
    )
    strips = (
        tokens[:, start : start + _STRIP_ROWS, None]
        for start in range(0, len(signatures), _STRIP_ROWS)
    )
    return np.concatenate(
        [
            (strip == tokens[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
            for strip in strips
        ]
    )


def _suspects(nodes: DataFrame, least_matches: int) -> DataFrame:
    """Find candidate groups of sets connected by similar signatures within each node, deduplicated across nodes."""

    def find_candidate_groups(node: pa.RecordBatch) -> Iterator[tuple]:
        ids = node["id"].to_numpy()
        is_candidate = (_count_matching_tokens(node["signature"]) >= least_matches) & (
            ids[:, None] != ids
        )
        if not is_candidate.any():
            return
        labels = label_connected_components(is_candidate)
        digests = node["digest"].to_pylist()
        weights = node["weight"].to_pylist()
        for label in np.flatnonzero(np.bincount(labels) > 1):
            rows = np.flatnonzero(labels == label)
            group_id = (
                xxhash.xxh3_64_intdigest(b"".join(sorted(digests[row] for row in rows)))
                >> 1
            )
            yield from (
                (group_id, digests[row], ids[row], weights[row]) for row in rows
            )

    groups = map_groups(
        nodes,
        "node",
        find_candidate_groups,
        "group bigint, digest binary, id bigint, weight bigint",
    )
    return materialize_as_parquet(groups.distinct(), "suspects")


def _merge_candidate_groups(candidates: DataFrame, leaf_size: int) -> DataFrame:
    """Merge overlapping groups that together fit in one leaf, so that their shingle sets are shuffled only once.

    Each tree finds a different part of the same cluster of texts. Larger clusters keep their original groups.
    """
    clusters = find_connected_components(
        candidates.select("id", F.min("id").over(Window.partitionBy("group")))
    )
    members = _with_component(candidates, clusters)
    distinct_sets = members.groupBy("component", "digest", "weight").agg(
        F.min("group").alias("group")
    )
    merged_groups = distinct_sets.groupBy("component").agg(
        F.when(F.sum("weight") <= leaf_size, F.min("group")).alias("pool")
    )
    regrouped = skew_join(members, merged_groups, "component").select(
        F.coalesce("pool", "group").alias("group"), "digest", "id"
    )
    return materialize_as_parquet(regrouped.distinct(), "pools")


def _compute_candidate_shingles(
    texts: DataFrame, ids: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute shingle sets only for the documents that need verification."""

    def shingle_chunk(chunk: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(chunk, shingle_words)
        return [
            compute_set_digests(shingles, offsets),
            to_binary_array(shingles, offsets),
        ]

    candidate_texts = skew_join(texts, broadcast_if_small(ids), "id", "left_semi")
    shingle_sets = map_texts(
        candidate_texts, "text", shingle_chunk, "digest binary, shingles binary"
    )
    return materialize_as_parquet(shingle_sets.dropDuplicates(["digest"]), "shingles")


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Check exact Jaccard similarity per group, and return edges with the same connectivity as all matching pairs."""

    def verify_group(group: pa.RecordBatch) -> Iterator[tuple]:
        group = group.sort_by("id")
        packed, byte_offsets = buffers(group["shingles"])
        shingles = packed.view(np.uint64)
        offsets = byte_offsets // shingles.itemsize
        sizes = np.diff(offsets)
        intersections = compute_intersection_sizes(shingles, offsets)
        ids = group["id"].to_numpy()
        min_ids = ids[
            label_connected_components(
                100 * intersections
                >= percent * (sizes[:, None] + sizes - intersections)
            )
        ]
        return zip(ids[ids != min_ids].tolist(), min_ids[ids != min_ids].tolist())

    return map_groups(
        skew_join(candidates, shingle_sets, "digest").drop("digest"),
        "group",
        verify_group,
        "id bigint, to bigint",
    )


def find_near_duplicates(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer id column, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Every edge is verified
    on the full shingle sets of untruncated texts. Null texts and texts without words match nothing. Rows that share an
    id are treated as one document with the edges of all its texts, and each gets an output row. A row with a null id
    matches nothing, has a null component and is kept. Other columns are ignored. The input is read twice.
    """
    texts = documents.select(F.col(id_column).cast("bigint"), text).toDF("id", "text")
    signatures = materialize_as_parquet(
        _compute_signatures(texts, settings), "profiles"
    )
    eligible = signatures.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    deduplicated = eligible.groupBy("digest", "n_shingles", "signature", "roots").agg(
        F.min("id").alias("id")
    )
    distinct_sets = materialize_as_parquet(
        deduplicated.withColumn(
            "weight", F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT)
        ),
        "sets",
    )
    exact_edges = skew_join(
        eligible.select("digest", "id"),
        distinct_sets.select("digest", F.col("id").alias("to")),
        "digest",
    )

    leaves, dense_nodes = _build_trees(distinct_sets, settings)
    candidates = _suspects(
        leaves.union(_build_probe_blocks(dense_nodes, settings.leaf_size)),
        settings.least_matches,
    )
    shingle_sets = _compute_candidate_shingles(
        texts,
        candidates.select("id").union(dense_nodes.select("id")),
        settings.shingle_words,
    )
    verified_edges = _verify_candidates(
        _merge_candidate_groups(candidates, settings.leaf_size),
        shingle_sets,
        settings.percent,
    )
    mappings = [
        find_connected_components(exact_edges.drop("digest").union(verified_edges))
    ]
    if not dense_nodes.isEmpty():
        candidates = _suspects(
            _build_remaining_tiles(dense_nodes, mappings[0], settings.leaf_size),
            settings.least_matches,
        )
        mappings.append(
            find_connected_components(
                _verify_candidates(candidates, shingle_sets, settings.percent)
            )
        )

    return _with_component(signatures.select("id", "n_shingles"), *mappings).select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.equal_null("id", "component").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns."""
    duplicates = (
        find_near_duplicates(documents, settings, id_column, text)
        .filter(~F.col("kept"))
        .select(id_column)
    )
    keyed_rows = documents.select(
        F.col(id_column).alias("id"), F.struct("*").alias("row")
    )
    duplicate_ids = broadcast_if_small(
        materialize_as_parquet(duplicates.toDF("id").distinct(), "dropped")
    )
    return skew_join(keyed_rows, duplicate_ids, "id", "left_anti").select("row.*")
