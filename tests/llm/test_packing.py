"""Tests that sequence packing includes every token exactly once and needs little padding."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np

from tests.extracts import read_rows
from tests.helpers import to_multiset
from tradelens.llm import queries
from tradelens.llm.bpe import ID_TYPE
from tradelens.llm.packing import pack, assemble_sequences

SCHEMA = "doc_id bigint, ids binary"


def pack_token_ids(ids):
    return np.array(ids, ID_TYPE).tobytes()


def check_contiguous_lengths(chunks, group_col, offset_col):
    """Assert that each group's chunks are non-empty and contiguous from 0, and return the total length per group."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == lengths[chunk[group_col]] and chunk.length > 0
        lengths[chunk[group_col]] += chunk.length
    return lengths


def test_packs_entire_sample_corpus_with_little_padding(
    spark, corpus_dir, library_tokenizer
):
    documents = read_rows(corpus_dir, "documents")
    tokens_by_doc = {
        row["doc_id"]: [*library_tokenizer.encode(row["text"] or "").ids, 1]
        for row in documents
    }
    chunks = queries.packed_pieces(spark, corpus_dir).collect()

    assert check_contiguous_lengths(chunks, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
    }
    for chunk in chunks:
        assert chunk.ids_crc32 == crc32(
            pack_token_ids(
                tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
            )
        )
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
    _, second_shortest, *_, longest = sorted(
        check_contiguous_lengths(chunks, "sequence_id", "offset").values()
    )
    assert 2040 <= second_shortest <= longest <= 2048


def test_assigns_chunks_by_best_fit_and_emits_fullest_window(frame):
    docs_df = frame(
        [
            (doc_id, pack_token_ids([9] * (size - 1)))
            for doc_id, size in enumerate([5, 7, 2, 6, 5])
        ],
        SCHEMA,
    )
    chunks_df = pack(
        docs_df.coalesce(1).sortWithinPartitions("doc_id"),
        1,
        length=10,
        open_windows=2,
        max_padding=1,
    )
    positions = {
        chunk.doc_id: (chunk.sequence_id, chunk.offset) for chunk in chunks_df.collect()
    }
    assert [positions[doc_id] for doc_id in (1, 2, 0, 4)] == [
        (0, 0),
        (0, 7),
        (1, 0),
        (1, 5),
    ]


def test_merges_partial_sequences_across_partitions_and_preserves_all_tokens(frame):
    rng = random.Random(4)
    tokens_by_doc = {doc_id: [doc_id] * rng.randrange(250) for doc_id in range(2, 200)}
    docs_df = frame(
        [(doc_id, pack_token_ids(ids)) for doc_id, ids in tokens_by_doc.items()], SCHEMA
    ).repartition(9)
    sequences = assemble_sequences(
        pack(docs_df, 1, length=100, open_windows=8, max_padding=2),
        pad_id=0,
        length=100,
    ).collect()

    assert sum(row.n_tokens < 98 for row in sequences) <= 1
    assert all(
        len(row.ids) == 400 or row.n_tokens.bit_count() == 1 for row in sequences
    )
    tokens = np.frombuffer(b"".join(row.ids for row in sequences), ID_TYPE)
    assert sorted(tokens[tokens > 0]) == sorted(
        token for ids in tokens_by_doc.values() for token in [*ids, 1]
    )


def test_packs_edge_case_rows_and_does_not_pad_power_of_two_length(frame):
    chunks_df = pack(
        frame(
            [
                (1, None),
                (2, b""),
                *[(3, pack_token_ids([7]))] * 2,
                (None, pack_token_ids([8])),
            ],
            SCHEMA,
        ),
        1,
    )
    expected = [(1, [1]), (2, [1]), (3, [7, 1]), (3, [7, 1]), (None, [8, 1])]
    assert to_multiset(chunks_df.select("doc_id", "ids")) == to_multiset(
        (doc_id, pack_token_ids(ids)) for doc_id, ids in expected
    )
    assert [
        (row.n_tokens, len(row.ids))
        for row in assemble_sequences(chunks_df, 0).collect()
    ] == [(8, 32)]


def test_handles_empty_input(frame):
    assert assemble_sequences(pack(frame([], SCHEMA), 1), 0).isEmpty()
