"""Tests that importance resampling keeps documents similar to the target set and samples in proportion to weight."""

import math
from types import SimpleNamespace

import pytest

from tests.extracts import read_rows
from tests.helpers import to_multiset, values
from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from tradelens.llm import queries
from tradelens.llm.quality import (
    ResamplingSettings,
    fit_importance,
    rate_quality,
    resample,
)


def test_filter_matches_held_out_quality_labels(spark, corpus_dir):
    documents_df, labels_df = (
        queries.read_table(spark, corpus_dir, table)
        for table in ("documents", "labels")
    )
    model = fit_importance(
        documents_df,
        labels_df.filter("quality = 1 AND doc_id % 2 = 0").select("doc_id"),
    )
    scored_df = rate_quality(documents_df, model)
    confusion = to_multiset(
        scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").select(
            "quality", "kept"
        )
    )
    assert confusion[1, True] >= 100 * confusion[1, False] and confusion[
        0, False
    ] >= max(20 * confusion[0, True], 10)
    assert to_multiset(
        resample(documents_df.repartition(3), model).select("doc_id")
    ) == to_multiset(scored_df.filter("kept").select("doc_id"))


def test_keeps_high_quality_text_when_its_duplicates_are_a_third_of_corpus(
    spark, frame, corpus_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
    duplicated_id, *target_ids = [
        row["doc_id"] for row in read_rows(corpus_dir, "labels") if row["quality"] == 1
    ]
    documents_df = frame(
        [
            *texts.items(),
            *((-i, texts[duplicated_id]) for i in range(1, len(texts) // 2)),
        ]
    )
    model = fit_importance(
        documents_df, spark.createDataFrame(zip(target_ids), "id bigint")
    )
    assert all(
        values(rate_quality(documents_df, model).filter("doc_id < 0").select("kept"))
    )


def test_quality_weights_scores_every_document(spark, corpus_dir):
    scored_df = queries.quality_weights(spark, corpus_dir)
    assert sorted(values(scored_df)) == sorted(
        row["doc_id"] for row in read_rows(corpus_dir, "documents")
    )


def test_resample_respects_sample_size_and_weights(frame):
    model = SimpleNamespace(
        log_weights=lambda texts: [math.log(int(text)) for text in texts.to_pylist()]
    )
    documents_df = frame(enumerate(["1", "3"] * 10_000))
    sample_dfs = (
        resample(documents_df, model, ResamplingSettings(800, seed=seed))
        for seed in (0, 1)
    )
    samples = [
        dict(sample_df.select("doc_id", "text").collect()) for sample_df in sample_dfs
    ]
    assert samples[0] != samples[1]
    for sample in samples:
        assert len(sample) == 800
        assert list(sample.values()).count("3") / 800 == pytest.approx(0.75, abs=0.05)


@pytest.mark.parametrize(
    "target_ids",
    [[], [(4,), (4,), (5,), (None,), (404,), (2**62,)]],
    ids=["none", "odd"],
)
def test_edge_case_rows_are_dropped_only_if_they_have_no_words(
    spark, odd_documents, target_ids
):
    model = fit_importance(
        odd_documents, spark.createDataFrame(target_ids, "id bigint")
    )
    scored_df = rate_quality(odd_documents, model).select("doc_id", "kept")
    assert to_multiset(scored_df) == to_multiset(
        (doc_id, doc_id not in (1, 2, 3)) for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert to_multiset(resample(odd_documents, model)) == to_multiset(
        odd_documents.filter("doc_id IS NULL OR doc_id > 3")
    )


def test_resample_keeps_all_rows_tied_at_cutoff(frame):
    documents_df = frame([(1, "same")] * 3)
    assert (
        resample(
            documents_df,
            fit_importance(documents_df, documents_df.select("doc_id")),
            ResamplingSettings(size=1),
        ).count()
        == 3
    )


def test_empty_input_returns_no_rows(no_documents):
    model = fit_importance(no_documents, no_documents.select("doc_id"))
    assert (
        rate_quality(no_documents, model).isEmpty()
        and resample(no_documents, model).isEmpty()
    )
