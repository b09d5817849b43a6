"""Tests for invalid UTF-8, which Spark strings allow and web crawls contain. The corrupted texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset
from tradelens.llm.bpe import encode
from tradelens.llm.language_id import fit_languages, identify_languages
from tradelens.llm.packing import pack
from tradelens.llm.pii import find_personal_data, mask_personal_data
from tradelens.llm.toxicity import fit_toxicity, score_toxicity

RAW_TEXT_BYTES = [
    b"caf\xe9 at jo@example.org",
    b"cut off \xf0\x9f",
    b"\xff\xfe",
    "intact é".encode(),
    None,
]


@pytest.fixture(scope="module")
def broken(frame):
    return frame(enumerate(RAW_TEXT_BYTES), "doc_id bigint, text binary").withColumn(
        "text", F.col("text").cast("string")
    )


@pytest.fixture(scope="module")
def repaired(frame):
    return frame(
        enumerate(
            raw_bytes and raw_bytes.decode(errors="replace")
            for raw_bytes in RAW_TEXT_BYTES
        )
    )


def test_pii_spans_and_tokens_treat_invalid_utf8_as_replacement_characters(
    broken, repaired, codec
):
    assert to_multiset(find_personal_data(broken)) == to_multiset(
        find_personal_data(repaired)
    )
    assert to_multiset(encode(broken, codec)) == to_multiset(encode(repaired, codec))
    actual_df, expected_df = (
        pack(df, 1, content="text", codec=codec).select("doc_id", "ids")
        for df in (broken, repaired)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_classifiers_fit_and_score_invalid_utf8(broken, repaired):
    language_models = fit_languages(broken.withColumn("lang", F.lit("en")))
    assert to_multiset(identify_languages(broken, language_models)) == to_multiset(
        identify_languages(repaired, language_models)
    )
    toxicity_model = fit_toxicity(broken, broken.select("doc_id", F.col("doc_id") % 2))
    assert to_multiset(score_toxicity(broken, toxicity_model)) == to_multiset(
        score_toxicity(repaired, toxicity_model)
    )


def test_masking_preserves_bytes_of_texts_without_pii(broken):
    masked_df = mask_personal_data(broken).select(
        "doc_id", F.col("text").cast("binary")
    )
    assert to_multiset(masked_df) == to_multiset(
        enumerate(["caf� at [EMAIL]".encode(), *RAW_TEXT_BYTES[1:]])
    )
