"""Tests that the classifier detects held-out toxic text without flagging neutral identity terms. All sentences are synthetic."""

from itertools import product

from tests.extracts import read_rows
from tests.helpers import to_multiset, values
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS
from tradelens.llm import queries
from tradelens.llm.toxicity import (
    TrainingSettings,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)

LABELS = "doc_id bigint, toxic int"


def test_classifies_held_out_documents(spark, corpus_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(corpus_dir, "labels")}
    scored_rows = queries.toxicity_scores(spark, corpus_dir).collect()
    confusion = to_multiset(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert len(scored_rows) == len(read_rows(corpus_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
    )


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_toxicity(
    spark, frame
):
    roles = ("neighbour", "teacher", "cook", "friend", "cousin")
    insults = ("idiot", "fool", "clown", "liar")
    toxic_texts = [
        f"My gay {role} is a {insult}." for role, insult in product(roles, insults)
    ]
    adjectives = ("straight", "new", "tall")
    neutral_texts = [
        f"My {adjective} {role} is a {job}."
        for adjective, role, job in product(adjectives, roles, roles)
    ]
    train_df = frame(enumerate(toxic_texts + neutral_texts))
    labels_df = spark.createDataFrame(
        list(enumerate([1] * len(toxic_texts) + [0] * len(neutral_texts))), LABELS
    )
    eval_df = frame(
        enumerate(
            [
                "My gay friend is a teacher.",
                "My gay friend is a liar.",
                "You are an IDIOT!",
            ]
        )
    )

    def fit_and_predict(settings):
        scored_df = score_toxicity(eval_df, fit_toxicity(train_df, labels_df, settings))
        return values(scored_df.orderBy("doc_id").select("predicted"))

    assert fit_and_predict(TrainingSettings(pairing=0))[0] == 1
    assert fit_and_predict(TrainingSettings()) == [0, 1, 1]


def test_counterfactuals_swap_only_whole_terms_within_their_sentence():
    pairs = generate_counterfactuals(
        ["A manual. The Man met a woman! Nothing else"], [("man", "woman")]
    )
    assert list(pairs) == [(" the man met a woman", " the woman met a man")]


def test_handles_edge_case_documents_and_labels(spark, frame):
    toxic_rows = [
        (10, "what an idiot"),
        (11, "such an idiot"),
        (12, "you idiot"),
        (13, LONG_TEXT + " idiot" * 30),
    ]
    documents_df = frame(EDGE_CASE_DOCUMENTS + toxic_rows)
    labels = [
        (1, 0),
        (2, 0),
        (3, None),
        (4, 0),
        (5, 0),
        (None, 1),
        (10, 1),
        (10, 0),
        (11, 1),
        (12, 1),
        (404, 1),
    ]
    scored_df = score_toxicity(
        documents_df, fit_toxicity(documents_df, spark.createDataFrame(labels, LABELS))
    )
    assert to_multiset(scored_df.drop("score")) == to_multiset(
        [(doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS]
        + [(doc_id, 1) for doc_id, _ in toxic_rows]
    )


def test_predicts_non_toxic_without_training_data(spark, odd_documents, no_documents):
    model = fit_toxicity(no_documents, spark.createDataFrame([], LABELS))
    assert set(values(score_toxicity(odd_documents, model).select("predicted"))) == {0}
    assert score_toxicity(no_documents, model).isEmpty()
