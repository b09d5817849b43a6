"""Tests that the chosen-path similarity join finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.helpers import to_multiset
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    generate_random_words,
    compute_reference_components,
    get_expected_rows,
)
from tradelens.llm import chosen_path, queries
from tradelens.llm.chosen_path import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicates,
)


def brute_force_near_duplicates(texts):
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in texts
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    components = compute_reference_components(range(len(shingles)), edges)
    return to_multiset(
        (doc_id, len(shingles[doc_id]), component, doc_id == component)
        for doc_id, component in components.items()
    )


def apply_random_edits(words, num_edits, seed):
    words = list(words)
    for position, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        generate_random_words(num_edits, f"edit {seed}"),
    ):
        words[position] = word
    return words


def test_near_duplicates_query_matches_reference_sql(spark, corpus_dir):
    actual = to_multiset(queries.near_duplicates(spark, corpus_dir))
    assert actual == to_multiset(
        get_expected_rows(queries.near_duplicates, corpus_dir, "documents")
    )
    assert not all(is_kept for *_, is_kept in actual)


def test_matches_brute_force_when_nodes_exceed_leaf_size(frame):
    base = generate_random_words(150, "base")
    passage = generate_random_words(40, "passage")
    base_variants = [
        apply_random_edits(base, 1 + seed % 5, seed) for seed in range(150)
    ]
    shared_prefix_texts = [
        passage + generate_random_words(35, seed) for seed in range(80)
    ]
    shared_prefix_variants = [
        apply_random_edits(words, 2, seed)
        for seed, words in enumerate(shared_prefix_texts[::4])
    ]
    sliding_windows = [
        generate_random_words(400, "chain")[start : start + 100]
        for start in range(0, 300, 12)
    ]
    texts = (
        base_variants
        + shared_prefix_texts
        + shared_prefix_variants
        + sliding_windows
        + [passage] * 30
    )
    random.Random(1).shuffle(texts)
    result_df = find_near_duplicates(
        frame(enumerate(map(" ".join, texts))), JoinSettings(leaf_size=12)
    )
    assert to_multiset(result_df) == brute_force_near_duplicates(texts)


def test_large_near_duplicate_cluster_has_linear_cost_and_bounded_group_size(
    frame, monkeypatch
):
    find_candidates = chosen_path._suspects
    node_sizes = []

    def find_candidates_spy(nodes, least_matches):
        node_sizes.extend(
            row["count"] for row in nodes.groupBy("node").count().collect()
        )
        return find_candidates(nodes, least_matches)

    monkeypatch.setattr(chosen_path, "_suspects", find_candidates_spy)
    base = generate_random_words(200, "base")
    docs_df = frame(
        (seed, " ".join(apply_random_edits(base, 1, seed))) for seed in range(1_500)
    )
    result_df = find_near_duplicates(docs_df, JoinSettings(leaf_size=32))
    assert to_multiset(result_df.select("component_id")) == {(0,): 1_500}
    assert max(node_sizes) <= 3 * 32 and sum(node_sizes) <= 6 * 1_500


def test_merges_overlapping_groups_only_within_leaf_size(spark):
    groups = {10: [1, 2], 11: [2, 3], 12: [3, 4], 20: [5, 6], 21: [6, 7], 30: [8, 9]}
    weights = dict.fromkeys(range(10), 1) | {7: 3}
    rows = [
        (group, bytes([doc_id]), doc_id, weights[doc_id])
        for group, doc_ids in groups.items()
        for doc_id in doc_ids
    ]
    candidates_df = spark.createDataFrame(
        rows, "group bigint, digest binary, id bigint, weight bigint"
    )
    expected = {10: [1, 2, 3, 4], 20: [5, 6], 21: [6, 7], 30: [8, 9]}
    merged_df = chosen_path._merge_candidate_groups(candidates_df, leaf_size=4).select(
        "group", "id"
    )
    assert to_multiset(merged_df) == to_multiset(
        (group, doc_id) for group, doc_ids in expected.items() for doc_id in doc_ids
    )


def test_handles_threshold_boundary_short_texts_and_edge_case_rows(frame):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (6, LONG_TEXT + " and an ending"),
        (7, "A\vROW  that\fcomes\r\ntwice "),
        (8, "a row without an id"),
        *[(10, "p q r s t u v"), (11, "p q r s t u v w"), (12, "p q r s t u")],
        *[
            (20, "Two words"),
            (21, "two  words"),
            (22, "words two"),
            (23, "two words"),
            (24, "É"),
            (25, "é"),
        ],
    ]
    expected_duplicates = [
        (6, 69_814, 5, False),
        (7, 1, 4, False),
        (11, 4, 10, False),
        (21, 1, 20, False),
    ]
    shingle_counts = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (4, 1),
        (None, 1),
        (5, 69_811),
        (2**62, 1),
        (8, 1),
        (10, 3),
        (12, 2),
    ]
    expected_kept = [
        (doc_id, count, doc_id, True)
        for doc_id, count in shingle_counts
        + [(doc_id, 1) for doc_id in (20, 22, 23, 24, 25)]
    ]
    assert to_multiset(find_near_duplicates(frame(rows))) == to_multiset(
        expected_duplicates + expected_kept
    )


def test_empty_input_preserves_columns(no_documents):
    result_df = drop_near_duplicates(no_documents)
    assert result_df.isEmpty() and result_df.columns == no_documents.columns


def test_higher_recall_requires_more_trees():
    assert [JoinSettings(recall=recall).trees for recall in (0.9, 0.9999)] == [3, 9]
    assert (
        JoinSettings(percent=100).trees,
        JoinSettings(percent=100).least_matches,
    ) == (1, 128)
    with pytest.raises(ValueError, match="out of range"):
        JoinSettings(recall=1)
