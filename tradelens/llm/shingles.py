"""Word shingle sets, MinHash tokens and exact intersection sizes. Shingles are represented as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tradelens.llm.arrays import (
    combine_hashes,
    hash_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tradelens.llm.batches import buffers
from tradelens.llm.words import split_on_whitespace

_SHINGLES_PER_PRODUCT = 4096


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingles of each ASCII-lowercased text, and the offsets of the sets.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words, or none if it has no words.
    """
    data, offsets = buffers(pc.ascii_lower(texts))
    starts, ends, word_offsets = split_on_whitespace(data, offsets)
    hashes = hash_spans(data, starts, ends)
    word_counts = np.diff(word_offsets)
    remaining = np.repeat(word_offsets[1:], word_counts) - np.arange(len(hashes))
    shingles = hashes.copy()
    for step in range(1, shingle_size):
        np.copyto(
            shingles[:-step],
            combine_hashes(shingles[:-step], hashes[step:]),
            where=remaining[:-step] > step,
        )
    is_valid = remaining >= shingle_size
    is_valid[word_offsets[:-1][word_counts > 0]] = True

    shingles = mix64(shingles[is_valid])
    offsets = lengths_to_offsets(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 16-byte digest of each set, used to test sets for equality."""
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def compute_minhash_tokens(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return ``num_hashes`` MinHash tokens per set. The match rate of two sets estimates their Jaccard similarity."""
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    permuted = np.empty_like(shingles)
    tokens = np.zeros((len(is_nonempty), num_hashes), np.uint64)
    for hash_index, factor in enumerate(
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | 1
    ):
        tokens[is_nonempty, hash_index] = np.minimum.reduceat(
            np.multiply(shingles, factor, out=permuted), starts
        )
    return mix64(tokens)


def compute_intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only shingles shared by at least two sets are included, so the diagonal does not give the set sizes.
    """
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = offsets_to_segment_ids(offsets)[order]
    is_repeat = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    sizes = np.zeros((len(offsets) - 1,) * 2)
    for first_column in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _SHINGLES_PER_PRODUCT]
        )
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - first_column] = 1
        sizes += incidence @ incidence.T
    return sizes
