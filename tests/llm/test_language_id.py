"""Tests for prediction by partial matching (PPM) code lengths and language identification on held-out documents."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from tests.extracts import read_rows
from tests.helpers import to_multiset
from tradelens.llm import queries
from tradelens.llm.language_id import fit_languages, identify_languages

SCHEMA = "doc_id bigint, text string, lang string"
ENGLISH_TEXTS = [
    "a row that comes twice without a word",
    "the other words are in that row",
    "a",
]


def compute_reference_code_length(training_texts, text, order):
    """Compute the code length in bits using PPM method C with exclusions, recounting each context for every byte."""
    *training_texts, text = (
        b"\xff" * order + doc.encode() for doc in [*training_texts, text]
    )
    bits = 0.0
    for position in range(order, len(text)):
        excluded = set()
        for context_length in range(order, -1, -1):
            context = text[position - context_length : position]
            training_positions = (
                (doc, i) for doc in training_texts for i in range(order, len(doc))
            )
            next_bytes = (
                doc[i]
                for doc, i in training_positions
                if doc[i - context_length : i] == context
            )
            counts = Counter(next_bytes)
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits += (
                math.log2(total / (counts[text[position]] or len(counts)))
                if counts
                else 0
            )
            if counts[text[position]]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(frame, order):
    models = fit_languages(
        frame([(1, text, "en") for text in ENGLISH_TEXTS], SCHEMA), order
    )
    texts = ["the row", "", "a", "that other thing", "zebra 🧩 without"]
    expected = [
        compute_reference_code_length(ENGLISH_TEXTS, text, order) for text in texts
    ]
    assert models.code_lengths(pa.array(texts))[:, 0].tolist() == pytest.approx(
        expected
    )


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(corpus_dir, "documents")}
    predictions = queries.document_languages(spark, corpus_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_edge_case_rows_and_tied_scores(frame, odd_documents):
    training_rows = [
        (1, ENGLISH_TEXTS[0], "twin"),
        (2, ENGLISH_TEXTS[0], "en"),
        (3, None, "xx"),
        (4, "", "yy"),
        (5, "no label", None),
    ]
    predictions_df = identify_languages(
        odd_documents, fit_languages(frame(training_rows, SCHEMA), sample_bytes=1)
    ).drop("bits")
    expected_ties = [(doc_id, "en", 0.5) for doc_id in (4, 4, None, 5, 2**62)]
    assert to_multiset(predictions_df) == to_multiset(
        [(doc_id, "und", 0) for doc_id in (1, 2, 3)] + expected_ties
    )


def test_language_is_undetermined_without_training_data(
    frame, odd_documents, no_documents
):
    models = fit_languages(frame([], SCHEMA))
    assert to_multiset(identify_languages(odd_documents, models).drop("doc_id")) == {
        ("und", 0, None): 8
    }
    assert identify_languages(no_documents, models).isEmpty()


def test_rejects_too_many_distinct_language_labels(frame):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(
            frame([(1, "text", lang) for lang in "abc"], SCHEMA), max_languages=2
        )
