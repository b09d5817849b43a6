"""Compile byte-pair merges into a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

The automaton accepts exactly the token sequences that byte-pair encoding can produce, so each word corresponds
to a unique path. Encoding finds that path through table lookups instead of applying merges.
Both transition tables are split into pages shared between rows, reducing them from hundreds of MB to about 30 MB.
"""

from collections import defaultdict, deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tradelens.llm.arrays import lengths_to_offsets

_PAGE_ARCS = 1024
_PAGE_BYTES = 16

# Vectorised traversal is only efficient while many words remain, so the few longer words are encoded individually.
_LONG_WORD_BYTES = 96


class Merge(NamedTuple):
    """A BPE merge rule that replaces the adjacent tokens ``left`` and ``right`` with ``merged``."""

    left: int
    right: int
    merged: int


class TokenAutomaton(NamedTuple):
    """A DFA with a ``start`` state and one state per token. Each arc leads to the state of its token label."""

    start: int
    columns: np.ndarray
    rows: np.ndarray
    pages: np.ndarray

    def has_arc(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Check whether each state has an outgoing arc labelled with the token."""
        column = self.columns[token]
        page = self.rows[state, column // _PAGE_ARCS]
        return (
            self.pages[page, (column & (_PAGE_ARCS - 1)) >> 3] >> (column & 7)
        ) & 1 == 1


class LabelMatcher(NamedTuple):
    """An Aho-Corasick byte matcher storing each node's ``longest`` match and each label's next ``shorter`` match."""

    rows: np.ndarray
    pages: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray
    lengths: np.ndarray

    def step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """Return the next node for each node and input byte."""
        return self.pages[
            self.rows[node, byte // _PAGE_BYTES], byte & (_PAGE_BYTES - 1)
        ]


def _assign_token_columns(
    vocab_size: int, merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Assign columns in preorder: each token is followed by all tokens that extend it, latest merge first.

    Return each token's column and the exclusive end column of its subtree.
    """
    subtree_sizes = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    columns, next_column = [0] * vocab_size, 0
    for token in sorted(set(range(vocab_size)) - {merge.merged for merge in merges}):
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
    remaining = list(subtree_sizes)
    for left, _, merged in merges:
        remaining[left] -= subtree_sizes[merged]
        columns[merged] = columns[left] + remaining[left]
    return columns, [column + size for column, size in zip(columns, subtree_sizes)]


def compile_merges(
    vocab_size: int, merges: Sequence[Merge]
) -> tuple[TokenAutomaton, set[int]]:
    """Build the token automaton and return it with the unreachable tokens, whose merges can never apply.

    Start from an automaton that accepts any byte sequence and apply each merge in rank order: add a ``merged`` arc
    for every ``left, right`` path, then remove the ``right`` arc from the state for ``left``. Later extensions of
    ``right`` would inherit the missing arc, so their columns are cleared at the same time.
    """
    columns, ends = _assign_token_columns(vocab_size, merges)
    rows = np.zeros((vocab_size + 1, vocab_size // _PAGE_ARCS + 1), np.int32)
    pages = [(1 << _PAGE_ARCS) - 1]
    page_ids = {pages[0]: 0}
    unreachable: set[int] = set()
    for left, right, merged in merges:
        start, end = columns[right], ends[right]
        ends[left] = columns[merged]
        has_path = pages[rows[left, start // _PAGE_ARCS]] >> start % _PAGE_ARCS & 1
        if not has_path or left in unreachable or right in unreachable:
            unreachable.add(merged)
            continue
        rows[merged] = rows[right]
        for page_index in range(start // _PAGE_ARCS, (end - 1) // _PAGE_ARCS + 1):
            low = max(start - page_index * _PAGE_ARCS, 0)
            high = min(end - page_index * _PAGE_ARCS, _PAGE_ARCS)
            page = pages[rows[left, page_index]] & ~((1 << high) - (1 << low))
            if page not in page_ids:
                page_ids[page] = len(pages)
                pages.append(page)
            rows[left, page_index] = page_ids[page]

    is_used = np.zeros(len(pages), bool)
    is_used[rows] = True
    bits = b"".join(
        pages[page_id].to_bytes(_PAGE_ARCS // 8, "little")
        for page_id in np.flatnonzero(is_used)
    )
    table = np.frombuffer(bits, np.uint8).reshape(-1, _PAGE_ARCS // 8)
    new_page_ids = np.cumsum(is_used, dtype=np.int32) - 1
    return (
        TokenAutomaton(
            vocab_size, np.array(columns, np.int32), new_page_ids[rows], table
        ),
        unreachable,
    )


def compile_labels(token_bytes: Sequence[bytes], labels: Sequence[int]) -> LabelMatcher:
    """Build an Aho-Corasick automaton for the bytes of ``labels``, resolving failure links into direct transitions."""
    edges: dict[tuple[int, int], int] = {}
    node_labels = {}
    for label in labels:
        node = 0
        for byte in token_bytes[label]:
            node = edges.setdefault((node, byte), len(edges) + 1)
        node_labels[node] = label
    children = defaultdict(list)
    for (node, byte), child in edges.items():
        children[node].append((byte, child))

    rows = np.zeros((len(edges) + 1, 256 // _PAGE_BYTES), np.int32)
    pages = np.zeros((len(edges) + 1, _PAGE_BYTES), np.int32)
    longest = np.full(len(rows), -1, np.int32)
    shorter = np.full(len(token_bytes), -1, np.int32)
    n_pages, queue = 1, deque([(0, 0)])
    while queue:
        node, fail_node = queue.popleft()
        rows[node], longest[node], first_new_page = (
            rows[fail_node],
            node_labels.get(node, longest[fail_node]),
            n_pages,
        )
        if node in node_labels:
            shorter[node_labels[node]] = longest[fail_node]
        for byte, child in children.pop(node, ()):
            page_index, slot = divmod(byte, _PAGE_BYTES)
            if rows[node, page_index] < first_new_page:
                pages[n_pages], rows[node, page_index], n_pages = (
                    pages[rows[node, page_index]],
                    n_pages,
                    n_pages + 1,
                )
            queue.append((child, pages[rows[node, page_index], slot]))
            pages[rows[node, page_index], slot] = child
    return LabelMatcher(
        rows,
        pages[:n_pages],
        longest,
        shorter,
        np.array(list(map(len, token_bytes)), np.int32),
    )


def _traverse_batch(
    automaton: TokenAutomaton,
    matcher: LabelMatcher,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return, for each byte position, the state reached by encoding the word prefix that ends there."""
    states = np.zeros(len(data), np.int32)
    positions = starts
    nodes = np.zeros(len(starts), np.int32)
    depth = 1
    while len(positions):
        nodes = matcher.step(nodes, data[positions])
        pending = positions
        labels = matcher.longest[nodes]
        while len(pending):
            states[pending] = labels
            lengths = matcher.lengths[labels]
            prev_states = np.where(
                lengths == depth, automaton.start, states[pending - lengths]
            )
            rejected = np.flatnonzero(~automaton.has_arc(prev_states, labels))
            pending = pending[rejected]
            labels = matcher.shorter[labels[rejected]]
        active = np.flatnonzero(positions + 1 < ends)
        positions = positions[active] + 1
        ends = ends[active]
        nodes = nodes[active]
        depth = depth + 1
    return states


def _encode_word(
    automaton: TokenAutomaton, matcher: LabelMatcher, word: bytes
) -> list[int]:
    """Encode a single word as token IDs."""
    # Scalar indexing is several times faster on memoryviews than on NumPy arrays.
    automaton = TokenAutomaton(automaton.start, *map(memoryview, automaton[1:]))
    matcher = LabelMatcher(*map(memoryview, matcher))
    states, node = [automaton.start], 0
    for byte in word:
        node = matcher.step(node, byte)
        label = matcher.longest[node]
        while not automaton.has_arc(states[-matcher.lengths[label]], label):
            label = matcher.shorter[label]
        states.append(label)
    labels, position = [], len(word)
    while position:
        labels.append(states[position])
        position -= matcher.lengths[states[position]]
    return labels[::-1]


def encode_words(
    automaton: TokenAutomaton,
    matcher: LabelMatcher,
    data: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty words. Return a flat array of token IDs and each word's offsets into it."""
    starts, ends = offsets[:-1], offsets[1:]
    is_long = ends - starts > _LONG_WORD_BYTES
    active_starts = starts[~is_long]
    positions = ends[~is_long] - 1
    states = _traverse_batch(automaton, matcher, data, active_starts, positions + 1)
    is_token_end = np.zeros(len(data), bool)
    while len(positions):
        is_token_end[positions] = True
        positions = positions - matcher.lengths[states[positions]]
        active_starts, positions = (
            active_starts[positions >= active_starts],
            positions[positions >= active_starts],
        )
    for start, end in zip(starts[is_long], ends[is_long]):
        labels = _encode_word(automaton, matcher, data[start:end].tobytes())
        positions = start + lengths_to_offsets(matcher.lengths[labels])[1:] - 1
        states[positions], is_token_end[positions] = labels, True
    token_ends = np.flatnonzero(is_token_end)
    return states[token_ends], np.searchsorted(token_ends, offsets)
