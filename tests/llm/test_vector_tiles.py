"""Tests that quantised tiles produce the same edges and connected components as exact cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import to_multiset
from tests.llm.corpora import compute_reference_components, get_expected_rows
from tradelens.llm import queries
from tradelens.llm.vector_tiles import find_similar_vectors

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clustered_vectors(count):
    """Generate vectors around three centroids, with enough noise that many cosine similarities fall near the threshold."""
    rng = np.random.default_rng(3)
    return rng.normal(size=(3, 48))[np.arange(count) % 3] + 0.3 * rng.normal(
        size=(count, 48)
    )


def test_tiled_search_matches_double_precision_brute_force(frame):
    vectors = np.concatenate(
        [generate_clustered_vectors(400), generate_clustered_vectors(400)[[0] * 100]]
    )
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    adjacency = (similarities >= 0.93) & (labels[:, None] == labels)
    components = compute_reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert (np.abs(similarities - 0.93) < 0.001).sum() > 500

    result_df = find_similar_vectors(
        frame(zip(components, vectors.tolist(), labels.tolist()), SCHEMA), block_size=40
    )
    assert to_multiset(result_df) == to_multiset(
        (vec_id, adjacency[vec_id].sum() - 1, root_id, vec_id == root_id)
        for vec_id, root_id in components.items()
    )


def test_similar_vectors_matches_reference_sql(spark, tmp_path):
    columns = {
        "vec_id": range(90),
        "embedding": list(generate_clustered_vectors(90).astype(np.float32)),
        "label": [1, 2] * 45,
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    actual = to_multiset(queries.similar_vectors(spark, str(tmp_path)))
    assert actual == to_multiset(
        get_expected_rows(queries.similar_vectors, tmp_path, "embeddings")
    )
    assert not all(is_kept for *_, is_kept in actual)


def test_handles_threshold_boundary_and_edge_case_rows(frame):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *[(1, [1.0, 0.0], 0)] * 2,
        (1, None, 0),
        *[
            (2, make_unit_vector(0.93 + 1e-12, 1), 0),
            (3, make_unit_vector(0.93 - 1e-12, -1), 0),
            (4, [1.0, 0.0, 0.0], 0),
        ],
        *[
            (5, [1e300, 1e300], 1),
            (6, [1e-300, 1e-300], 1),
            (7, [1.0] * 3000, 1),
            (8, [2.0] * 3000, 1),
        ],
        *[(None, [1.0, 0.0], 0), (9, [1.0, 0.0], None), (10, [1.0, 0.0], None)],
        *[(20 + index, vector, 0) for index, vector in enumerate(invalid_vectors * 2)],
    ]
    matched_rows = [
        (vec_id, 1, root_id, vec_id == root_id)
        for root_id in (1, 5, 7)
        for vec_id in (root_id, root_id + 1)
    ]
    singleton_rows = [
        (vec_id, 0, vec_id, True) for vec_id in (3, 4, None, 9, 10, *range(20, 32))
    ]
    assert to_multiset(find_similar_vectors(frame(rows, SCHEMA))) == to_multiset(
        matched_rows + singleton_rows
    )


def test_empty_input_returns_no_rows(frame):
    assert find_similar_vectors(frame([], SCHEMA)).isEmpty()
