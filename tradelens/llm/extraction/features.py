"""Compute DOM node features for the classifier, and decode its per-node scores into a consistent content selection."""

from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradelens.llm.arrays import offsets_to_segment_ids
from tradelens.llm.extraction.dom import BLOCK_KINDS, CUE_BITS, Forest

_KINDS = {name: kind for kind, name in enumerate(BLOCK_KINDS)}

# Phrases typical of legal notices, calls to action and ads.
_BOILERPLATE_PATTERN = r"(?i)©|cookies|advertisement|sponsored|subscribe|sign up|log in|read more|\breply\b|\bsays:|\bwrote:"


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _max_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the maximum value in each node's group, floored at zero."""
    group_max = np.zeros(len(values), values.dtype)
    np.maximum.at(group_max, groups, values)
    return group_max[groups]


class PageStructure:
    """Text statistics and landmarks of a forest's nodes. The ``*_furniture`` masks flag boilerplate around articles."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.nodes = np.arange(len(forest.kinds))
        self.pages = offsets_to_segment_ids(np.append(forest.roots, len(self.nodes)))
        self.roots = forest.roots[self.pages]
        self.lengths = np.array(list(map(len, forest.texts)))
        self.chars = forest.below(self.lengths)
        self.unlinked = np.rint(self.lengths * (1 - forest.link_shares)).astype(
            np.int64
        )
        self.link_density = 1 - _safe_ratio(forest.below(self.unlinked), self.chars)
        self.is_headline = forest.kinds == _KINDS["headline"]
        self.is_article = forest.kinds == _KINDS["article"]

        # A cue around or within the headline, such as class="with-sidebar", indicates layout rather than boilerplate.
        self.is_cued = (forest.cues & ~CUE_BITS["content"]) > 0
        self.is_furniture = self.is_cued & (
            forest.below(self.is_headline) + forest.above(self.is_headline) == 0
        )
        self.in_furniture = forest.above(self.is_furniture) > 0
        self.in_heading = (
            forest.above(self.is_headline | (forest.kinds == _KINDS["heading"])) > 0
        )
        self.own_prose = self.unlinked * ~(self.in_furniture | self.in_heading)
        self.prose = forest.below(self.own_prose)

    def _best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node of its page. Ties go to the last node."""
        return _max_per_group(
            self.roots, self.nodes * (scores == _max_per_group(self.roots, scores))
        )

    def _text_features(self) -> list[np.ndarray]:
        forest = self.forest
        texts = pa.array(self.forest.texts, pa.large_string())
        block_counts = forest.below(self.lengths > 0)
        sentence_chars, boilerplate_chars = (
            forest.below(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
                * self.lengths
            )
            for pattern in (r"[.!?。]\W?$", _BOILERPLATE_PATTERN)
        )
        return [
            *(
                self.chars,
                block_counts,
                self.link_density,
                _safe_ratio(self.chars, block_counts),
            ),
            _safe_ratio(self.chars, forest.ends - self.nodes),
            *(
                _safe_ratio(counts, self.chars)
                for counts in (sentence_chars, boilerplate_chars, self.prose)
            ),
            *(
                _safe_ratio(counts, counts[self.roots])
                for counts in (self.chars, self.prose)
            ),
        ]

    def _cue_features(self) -> list[np.ndarray]:
        forest = self.forest
        is_small_boilerplate = self.is_furniture & (
            3 * self.chars < self.chars[self.roots]
        )
        has_content = (
            forest.below(((forest.cues & CUE_BITS["content"]) > 0) & ~self.is_cued) > 0
        )
        masks = [
            self.is_cued,
            self.is_furniture,
            is_small_boilerplate,
            self.is_furniture & ~has_content,
            self.is_article,
        ]
        return [
            *(forest.above((forest.cues & bit) > 0) for bit in CUE_BITS.values()),
            *map(forest.above, masks),
            *(
                self.is_cued,
                has_content,
                has_content[self.roots],
                self.prose[self.roots],
            ),
            forest.below(self.is_article & ~self.in_furniture)[self.roots] > 0,
        ]

    def _family_features(self) -> list[np.ndarray]:
        forest, parents = self.forest, self.forest.parents
        sibling_counts = np.bincount(parents)[parents]
        kind_groups = parents * len(_KINDS) + forest.kinds
        next_node = np.minimum(forest.ends, len(parents) - 1)
        has_next = (forest.ends < len(parents)) & (parents[next_node] == parents)
        prev_sibling = np.full(len(parents), -1)
        prev_sibling[next_node[has_next]] = self.nodes[has_next]
        return [
            *(
                forest.kinds,
                forest.kinds[parents],
                forest.kinds[parents[parents]],
                self.in_heading,
            ),
            *(
                forest.above(np.ones_like(parents)),
                sibling_counts,
                np.bincount(kind_groups)[kind_groups] / sibling_counts,
            ),
            _safe_ratio(
                np.bincount(kind_groups, self.chars)[kind_groups], self.chars[parents]
            ),
            _safe_ratio(self.chars, _max_per_group(parents, self.chars)),
            *(self.link_density[parents], self.link_density[parents[parents]]),
            np.where(prev_sibling >= 0, self.link_density[prev_sibling], -1),
            np.where(has_next, self.link_density[next_node], -1),
        ]

    def _landmark_features(self) -> list[np.ndarray]:
        """Compute each node's position relative to the page headline, its enclosing article, and the densest prose."""
        forest = self.forest
        nodes = self.nodes
        parents = self.forest.parents
        title_match = np.zeros(len(nodes), np.int64)
        for node in np.flatnonzero(self.in_heading & (self.lengths > 0)):
            text = forest.texts[node]
            title = forest.titles[self.pages[node]]
            title_match[parents[node]] = (text in title) + title.startswith(text)
        headline_scores = (
            (2 * self.is_headline + 2 * title_match)
            * (1 + 2 * ~self.in_furniture)
            * (2 - self.link_density)
        )
        headline = self._best_of_page(headline_scores)

        def contains(landmark: np.ndarray) -> np.ndarray:
            return (nodes <= landmark) & (landmark < forest.ends)

        text_containers = np.where(
            forest.kinds[parents] == _KINDS["paragraph"], parents[parents], parents
        )
        densest = self._best_of_page(
            np.bincount(text_containers, self.own_prose, len(nodes))
        )
        headline = np.where(headline_scores[headline] > 0, headline, densest)
        article = self._best_of_page(contains(headline) & (self.prose > 0))
        cumulative_chars = np.cumsum(self.lengths)
        features = [
            headline_scores[headline],
            _safe_ratio(
                cumulative_chars - cumulative_chars[self.roots], self.chars[self.roots]
            ),
        ]
        is_container = forest.kinds >= _KINDS["cell"]
        for landmark in (headline, article, densest):
            common_ancestor_depth = forest.above(contains(landmark))
            side = np.select(
                [forest.ends <= landmark, nodes >= forest.ends[landmark]], [-1, 1], 0
            )
            features += [
                contains(landmark),
                side,
                common_ancestor_depth[landmark] - common_ancestor_depth,
            ]
            features.append(forest.above(is_container & ~contains(landmark)))
        return features

    def features(self) -> np.ndarray:
        """Return one feature row per node: subtree density, cues on its path, depth, siblings and page position."""
        groups = (
            self._text_features(),
            self._cue_features(),
            self._family_features(),
            self._landmark_features(),
        )
        return np.column_stack(
            [feature.astype(np.float32) for group in groups for feature in group]
        )

    def declared_articles(self) -> np.ndarray:
        """The nodes of the one article element of each page that has just one, less the furniture within it."""
        forest = self.forest
        is_candidate = self.is_article & ~self.in_furniture
        is_innermost = is_candidate & (forest.below(is_candidate) == 1)
        is_unique = is_innermost & (forest.below(is_innermost)[self.roots] == 1)
        is_declared = is_unique & (forest.below(self.is_headline) > 0)
        return (forest.above(is_declared) > 0) & ~self.in_furniture


def select_content_nodes(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Select the most likely node set that includes each node's parent and at least one child of each element."""
    parents = forest.parents.tolist()
    scores = log_odds.tolist()
    best_child: list[int | None] = [None] * len(parents)
    for node in reversed(range(len(parents))):
        if (child := best_child[node]) is not None:
            scores[node] += min(scores[child], 0)
        if (parent := parents[node]) != node:
            scores[parent] += max(scores[node], 0)
            if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    is_candidate = np.array(scores) > 0
    is_candidate[[child for child in best_child if child is not None]] = True
    return forest.above(~is_candidate) == 0


def join_selected_blocks(forest: Forest, is_selected: np.ndarray) -> list[str]:
    """Join each page's selected text blocks in document order, one per line."""
    blocks = np.flatnonzero(is_selected & (forest.kinds == _KINDS["text"]))
    pages = np.split(blocks, np.searchsorted(blocks, forest.roots[1:]))
    return ["\n".join(forest.texts[block] for block in page) for page in pages]


def label_content_nodes(forest: Forest, main_texts: list[str]) -> np.ndarray:
    """Flag the nodes whose subtree contains a line of the page's main text. Lines are matched to blocks in order."""
    is_main = np.zeros(len(forest.texts), bool)
    for root, main_text in zip(forest.roots, main_texts):
        blocks = forest.texts[root : forest.ends[root]]
        offset = 0
        for line in filter(None, main_text.split("\n")):
            with suppress(ValueError):
                offset = blocks.index(line, offset) + 1
                is_main[root + offset - 1] = True
    return forest.below(is_main) > 0
