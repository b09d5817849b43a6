"""Tests that the BPE automaton matches applying merges sequentially and that encoding and decoding round-trip."""

import json
import struct
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.extracts import read_rows
from tests.helpers import to_multiset
from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from tradelens.llm import queries
from tradelens.llm.automaton import Merge, compile_labels, compile_merges, encode_words
from tradelens.llm.batches import buffers
from tradelens.llm.bpe import decode, encode, load_codec

FRAGMENTS = [
    *"aast'  \n\t\r1.!é世😀 　\x85\x1c²",
    "'ll",
    "'re",
    "'ve",
    "'S",
    "<|endoftext|>",
    "-" * 60,
    "ab" * 40,
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=6))
def test_encoding_matches_reference_tokenizer_and_round_trips(
    codec, library_tokenizer, texts
):
    encoded = codec.encode(pa.array(texts))
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoded.to_pylist() == [
        pack_token_ids(encoding.ids) for encoding in expected
    ]
    assert codec.decode(encoded).to_pylist() == texts


def test_shuffled_vocabulary_encoding_matches_reference_tokenizer(
    codec, library_tokenizer
):
    shuffled_ids = (
        np.random.default_rng(0)
        .permutation(library_tokenizer.get_vocab_size())
        .tolist()
    )
    text = library_tokenizer.decode(shuffled_ids, skip_special_tokens=False)
    expected = library_tokenizer.encode(text, add_special_tokens=False)
    assert codec.encode(pa.array([text]))[0].as_py() == pack_token_ids(expected.ids)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 99)] * 2), max_size=14),
    st.text("ab", min_size=1, max_size=120),
)
def test_compiled_automaton_matches_sequential_merges(merge_candidates, word):
    vocab = [b"a", b"b"]
    merges = []
    tokens = ["ab".index(letter) for letter in word]
    for left, right in merge_candidates:
        left = left % len(vocab)
        right = right % len(vocab)
        if vocab[left] + vocab[right] not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    for left, right, merged in merges:
        while (left, right) in (pairs := list(pairwise(tokens))):
            position = pairs.index((left, right))
            tokens[position : position + 2] = [merged]

    automaton, unreachable = compile_merges(len(vocab), merges)
    matcher = compile_labels(vocab, sorted(set(range(len(vocab))) - unreachable))
    assert (
        encode_words(automaton, matcher, *buffers(pa.array([word])))[0].tolist()
        == tokens
    )


def test_decoding_unknown_ids_and_truncated_utf8_matches_reference_tokenizer(
    codec, library_tokenizer
):
    ids = [*library_tokenizer.encode("a 😀").ids[:-1], 999_999, 50_256]
    assert codec.decode(pa.array([pack_token_ids(ids)]))[
        0
    ].as_py() == library_tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_query_hashes_token_ids_and_decoded_text(
    spark, corpus_dir, library_tokenizer
):
    def compute_count_and_digests(text):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        return (
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = to_multiset(
        (row["doc_id"], *compute_count_and_digests(row["text"] or ""))
        for row in read_rows(corpus_dir, "documents")
    )
    assert to_multiset(queries.token_round_trip(spark, corpus_dir)) == expected


def test_edge_case_rows_and_empty_input_round_trip(odd_documents, no_documents, codec):
    decoded_df = decode(encode(odd_documents, codec), codec).select("doc_id", "text")
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert decode(encode(no_documents, codec), codec).isEmpty()


def test_decode_overwrites_text_column_and_treats_null_as_empty(frame, codec):
    df = frame(
        [("stale", pack_token_ids([64])), ("stale", None)], "text string, ids binary"
    )
    assert to_multiset(decode(df, codec).select("text", "`a.b`")) == to_multiset(
        [("a", "extra"), ("", "extra")]
    )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "words.json").write_text(
        json.dumps({"model": {"type": "WordPiece"}, "added_tokens": []})
    )
    with pytest.raises(ValueError, match="byte-level"):
        load_codec(str(tmp_path / "words.json"))
