"""NumPy helpers for the work inside a task: hashing, ragged arrays and small graphs."""

import numpy as np
import pyarrow as pa
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_SHORT_SPAN_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine the hashes of neighbours into one that depends on their order."""
    return earlier * _GOLDEN_RATIO + later


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a byte buffer. Short spans are hashed together, eight bytes at a time."""
    eights = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix64(
        combine_hashes(
            lengths.astype(np.uint64),
            eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
    )
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _SHORT_SPAN_BYTES, 8):
        left = lengths[longer] - done
        hashes[longer] = mix64(
            hashes[longer]
            ^ (eights[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
        )
        longer = longer[left > 8]
    for span in longer:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run; zero for an empty one."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and the place of each value among them. Hashes, where ``np.unique`` would sort."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def search_sorted_keys(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted value among sorted keys, and whether it is really there."""
    if not len(keys):
        return np.zeros(len(wanted), np.intp), np.zeros(len(wanted), bool)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return places, keys[places] == wanted


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities for log odds, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def label_connected_components(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric adjacency matrix, the first node that it is connected to, or itself."""
    firsts = np.arange(len(linked))
    unseen = linked.sum(axis=1) > linked.diagonal()
    for seed in np.flatnonzero(unseen):
        frontier = [seed] if unseen[seed] else []
        while len(frontier):
            firsts[frontier], unseen[frontier] = seed, False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unseen)
    return firsts
