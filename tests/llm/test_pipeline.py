"""Tests for the corpus pipeline and its stages. All documents and the email address are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.extracts import read_rows
from tests.helpers import to_multiset
from tradelens.llm.bpe import ID_TYPE

NON_BLANK_IDS = [4, 4, None, 5, 2**62]
IDS_AFTER_STAGE = {
    "quality": NON_BLANK_IDS,
    "exact_dedup": [2, 3, 4, None, 5, 2**62],
    "near_dedup": [1, 2, 3, *NON_BLANK_IDS],
    "pii": [1, 2, 3, *NON_BLANK_IDS],
    "packing": [1, 2, 3, *NON_BLANK_IDS],
}


def write_labels(output_dir, high_quality_ids):
    pq.write_table(
        pa.table({"doc_id": high_quality_ids, "quality": [1] * len(high_quality_ids)}),
        output_dir / "labels.parquet",
    )


def test_pipeline_filters_deduplicates_masks_pii_and_packs(
    spark, corpus_dir, tmp_path, library_tokenizer
):
    samples = read_rows(corpus_dir, "documents")[:50]
    vocabulary = [
        word for row in samples for word in row["text"].split() if word.isalpha()
    ]
    clean_texts = [
        " ".join(words).lower()
        for words in np.random.default_rng(0).choice(vocabulary, (60, 200))
    ]
    texts = dict(enumerate(clean_texts)) | {
        100: "BUY!! NOW!! " * 200,
        101: clean_texts[1].capitalize(),
        102: f"{clean_texts[2]} and so on",
        103: f"{' '.join(reversed(clean_texts[3].split()))} jo@example.org",
    }
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    write_labels(tmp_path, list(range(40)))

    token_ids_by_doc = {}
    for segment in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, ID_TYPE).tolist()
        )
    expected = {
        doc_id: text.replace("jo@example.org", "[EMAIL]")
        for doc_id, text in texts.items()
        if doc_id not in (1, 100, 102)
    }
    assert {
        doc_id: library_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=IDS_AFTER_STAGE)
def test_stage_handles_edge_cases_and_empty_input(
    spark, odd_documents, no_documents, tmp_path, name, stage
):
    write_labels(tmp_path, [404])
    result_df = stage(spark, odd_documents, str(tmp_path))
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.columns == odd_documents.columns
    assert to_multiset(result_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in IDS_AFTER_STAGE[name]
    )
    assert stage(spark, no_documents, str(tmp_path)).isEmpty()
