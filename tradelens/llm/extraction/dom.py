"""Parse web pages into trees of block elements with text blocks as leaves, tolerating malformed HTML."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Block-level tags, grouped by layout role. Other elements are treated as inline.
BLOCK_KINDS = {
    "text": "",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary legend caption",
    "paragraph": "p",
    "quotation": "blockquote pre figure figcaption details",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "article": "article main",
    "section": "section",
    "division": "div center nav aside header footer form fieldset dialog address hr",
}

# Keywords in tag names and in class, id and role attributes, grouped by the type of content they indicate.
CUES = {
    "content": "article main content post entry story text body prose",
    "header": "header masthead banner topbar head branding logo",
    "footer": "footer foot contentinfo copyright legal colophon imprint",
    "navigation": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar skip toc",
    "sidebar": "aside sidebar side complementary widget rail related recommended popular trending teaser",
    "advert": "ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay paywall disclaimer",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments reply replies respond responses discussion disqus thread reactions feedback",
    "social": "share sharing social tags byline meta",
    "hidden": "",
}
CUE_BITS = {name: 1 << index for index, name in enumerate(CUES)}

_TAG_TO_KIND = {
    tag: kind for kind, tags in enumerate(BLOCK_KINDS.values()) for tag in tags.split()
}
_WORD_TO_CUE = {
    word: CUE_BITS[name] for name, words in CUES.items() for word in words.split()
}
_CUE_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))
_ATTRIBUTE_WORD = re.compile(
    r"[A-Z]?[a-z]+(?![0-9]+[a-z])|[A-Z]+(?![a-z])|[A-Za-z0-9]+"
)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Elements whose text is not rendered as prose, and elements that need no end tag or do not affect the tree.
_NON_CONTENT_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas select textarea button".split()
)
_IGNORED_TAGS = frozenset(
    "html head body meta link base img input wbr source track area col embed param".split()
)
_IGNORED_TAGS |= frozenset("b i u s em strong font small big sub sup code".split())

# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}


class Forest(NamedTuple):
    """The nodes of a batch of pages in document order. The subtree of node ``i`` is the slice ``i:ends[i]``.

    A page's root is its own parent. Other than roots, only nodes with text in their subtree are included.
    """

    roots: np.ndarray
    titles: list[str]
    texts: list[str]
    parents: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    cues: np.ndarray
    link_shares: np.ndarray

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values, dtype=np.int64))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum the values along the path from the root to each node."""
        return np.cumsum(
            values - np.bincount(self.ends, values, len(values) + 1)[:-1]
        ).astype(np.int64)


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_depth: int
    inline_cues: int
    in_link: bool
    is_mute: bool


def _extract_cues(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    cue_text, cues = tag, 0
    for name, value in attributes:
        if name in _CUE_ATTRIBUTES:
            cue_text += f" {value}"
        elif name == "hidden" or (
            name == "style" and _INVISIBLE_STYLE.search(value or "")
        ):
            cues = CUE_BITS["hidden"]
    for word in _ATTRIBUTE_WORD.findall(cue_text):
        cues |= _WORD_TO_CUE.get(word.lower(), 0)
    return cues


class _PageParser(HTMLParser):
    """Parser that appends one page's nodes to a list, each as ``[parent, end, kind, cues, link density, text]``.

    A text block inherits the cues of the inline elements that fully enclose it.
    """

    def __init__(self, nodes: list[list]) -> None:
        super().__init__()
        self.nodes, self.title = nodes, ""
        self._open = [_OpenElement("", len(nodes), 0, 0, False, False)]
        self._open_tags = Counter()
        self._pending: list[str] = []
        self._linked, self._shared_cues = 0, ~0
        nodes.append([len(nodes), 0, _TAG_TO_KIND["div"], 0, 0.0, ""])

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                link_density = min(self._linked / len(text), 1.0)
                self.nodes.append(
                    [
                        self._open[-1].node,
                        len(self.nodes) + 1,
                        0,
                        self._shared_cues,
                        link_density,
                        text,
                    ]
                )
            self._pending, self._linked, self._shared_cues = [], 0, ~0

    def _pop(self) -> str:
        if self._open[-1].block_depth == len(self._open) - 1:
            self._end_block()
            self.nodes[self._open[-1].node][1] = len(self.nodes)
            if self._open[-1].tag and self._open[-1].node == len(self.nodes) - 1:
                self.nodes.pop()
        self._open_tags[self._open[-1].tag] -= 1
        return self._open.pop().tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = (tag in _TAG_TO_KIND or "-" in tag) and not self._open[-1].is_mute
        if is_block or tag == "br":
            self._end_block()
        while is_block and (
            block_tag := self._open[self._open[-1].block_depth].tag
        ) in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self.handle_endtag(block_tag)
        if tag in _IGNORED_TAGS or tag in ("br", "hr"):
            return
        _, node, block_depth, inline_cues, in_link, skip_text = self._open[-1]
        if is_block:
            self.nodes.append(
                [
                    node,
                    0,
                    _TAG_TO_KIND.get(tag, _TAG_TO_KIND["div"]),
                    _extract_cues(tag, attrs),
                    0.0,
                    "",
                ]
            )
            node = len(self.nodes) - 1
            block_depth = len(self._open)
        else:
            inline_cues |= _extract_cues(tag, attrs)
        in_link = in_link or (tag == "a" and "href" in dict(attrs))
        self._open.append(
            _OpenElement(
                tag,
                node,
                block_depth,
                inline_cues,
                in_link,
                skip_text or tag in _NON_CONTENT_TAGS,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag] > 0 and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        tag, _, _, inline_cues, in_link, skip_text = self._open[-1]
        if not skip_text:
            self._pending.append(data)
            if visible_chars := len(data.strip()):
                self._linked += visible_chars * in_link
                self._shared_cues &= inline_cues
        elif tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def close(self) -> None:
        """Finish the page, dropping any truncated trailing tag or comment that the base parser would treat as text."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        while self._open:
            self._pop()


def parse(pages: Iterable[str]) -> Forest:
    """Parse one or more pages into a forest. Whitespace within a block is collapsed, and ``<br>`` ends a block."""
    nodes: list[list] = []
    roots, titles = [], []
    for page in pages:
        roots.append(len(nodes))
        parser = _PageParser(nodes)
        # Browsers treat marked sections as comments, whereas some versions of the parser reject them.
        parser.feed(page.replace("<![", "<!-["))
        parser.close()
        titles.append(parser.title)
    *columns, texts = zip(*nodes)
    return Forest(np.array(roots), titles, list(texts), *map(np.array, columns))
