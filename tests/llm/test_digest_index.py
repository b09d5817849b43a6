"""Tests for exact deduplication and the persistent digest index."""

import pytest

from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS, get_expected_rows
from tradelens.llm import queries
from tradelens.llm.digest_index import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    text_digest,
)


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "Zoë's index"), buckets=3)


def test_exact_duplicates_query_matches_reference_sql(spark, corpus_dir):
    actual = to_multiset(queries.exact_copies(spark, corpus_dir))
    assert actual == to_multiset(
        get_expected_rows(queries.exact_copies, corpus_dir, "documents")
    )


def test_ignores_only_ascii_case_and_handles_edge_case_rows(frame, index):
    extra_rows = [
        (6, LONG_TEXT + "!"),
        (7, "A Row Without An ID"),
        (10, "É Ab"),
        (11, "É aB"),
        (12, "é ab"),
        (None, "lone"),
    ]
    result_df = find_exact_duplicates(
        frame(EDGE_CASE_DOCUMENTS + extra_rows), index, batches=3
    ).drop("digest")
    duplicate_ids = [
        (1, 2),
        (2, 2),
        (4, 4),
        (4, 4),
        (None, 7),
        (7, 7),
        (10, 11),
        (11, 11),
    ]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 5, 6, 12, 2**62, None)]
    assert to_multiset(result_df) == to_multiset(
        [(doc_id, keep_id, 2, doc_id == keep_id) for doc_id, keep_id in duplicate_ids]
        + unique_rows
    )


def test_reopened_index_deduplicates_incrementally_and_idempotently(
    spark, frame, index, tmp_path
):
    find_exact_duplicates(frame([(1, "old")]), index)
    spark.sql(f"DROP TABLE {index.table}")
    reopened_index = DigestIndex(spark, str(tmp_path / "Zoë's index"))
    second_batch_df = frame([(2, "OLD"), (3, "new"), (4, "new"), (4, "new")])
    for _ in range(2):
        deduplicated_df = drop_exact_duplicates(second_batch_df, reopened_index)
        assert to_multiset(deduplicated_df) == to_multiset(
            second_batch_df.filter("doc_id = 4").distinct()
        )
    assert reopened_index.buckets == 3
    assert to_multiset(reopened_index.entries().select("keep_id")) == to_multiset(
        [(1,), (4,)]
    )


def test_reopened_index_includes_writes_from_another_session(
    spark, frame, index, tmp_path
):
    index_dir = str(tmp_path / "Zoë's index")
    other_session = spark.newSession()
    assert index.entries().isEmpty()
    find_exact_duplicates(
        other_session.sql("SELECT 1 AS doc_id, 'seen' AS text"),
        DigestIndex(other_session, index_dir),
    )
    assert drop_exact_duplicates(
        frame([(2, "SEEN")]), DigestIndex(spark, index_dir)
    ).isEmpty()


def test_compaction_preserves_entries_and_writes_one_file_per_bucket(
    frame, index, tmp_path
):
    find_exact_duplicates(
        frame((doc_id, f"text {doc_id}") for doc_id in range(40)), index, batches=2
    )
    compacted_index = index.compacted(str(tmp_path / "compacted"), buckets=2)
    assert to_multiset(compacted_index.entries()) == to_multiset(index.entries())
    assert (
        len(index.entries().inputFiles()),
        len(compacted_index.entries().inputFiles()),
    ) == (6, 2)


def test_sort_merge_join_does_not_shuffle_index(frame, index):
    docs_df = frame([(1, "one"), (2, "two")])
    find_exact_duplicates(docs_df, index)
    digests_df = docs_df.select(
        docs_df.doc_id.alias("id"), text_digest("text").alias("digest")
    )
    plan = get_physical_plan(index.unseen(digests_df))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_handles_empty_input(no_documents, index):
    assert find_exact_duplicates(no_documents, index, batches=2).isEmpty()
    assert drop_exact_duplicates(no_documents, index).columns == no_documents.columns
