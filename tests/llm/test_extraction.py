"""Tests for main text extraction on pages unseen in training. The pages and their reader comments are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.extracts import read_rows
from tests.helpers import to_multiset
from tradelens.llm import queries
from tradelens.llm.extraction.boosting import fit_trees
from tradelens.llm.extraction.dom import parse
from tradelens.llm.extraction.features import select_content_nodes
from tradelens.llm.extraction.main_text import (
    generate_synthetic_examples,
    extract_main_text,
    fit_extractor,
)

SCHEMA = "page_id bigint, html string, text string"

HEADLINE = "Harbour bridge reopens"
FIRST_PARAGRAPH = "The harbour bridge reopened on Monday after two years of repairs, and the first buses crossed it at dawn."
SECOND_PARAGRAPH = "Engineers replaced every cable & most of the deck. The council says the work came in under budget, for once."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p>\n<p>{html.escape(SECOND_PARAGRAPH).replace('council', '<a href=/c>council</a>')}</p><p>More soon.</p>"
MAIN_TEXT = f"{HEADLINE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nMore soon."
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>Local news</a><li><a href=/s>Sport</a></ul>"
COMMENT_HTML = (
    "<p>I have driven over that bridge for thirty years and I do not believe a word of it. "
    * 3
    + "</p>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Daily Post</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article><h1>{HEADLINE}</h1>{ARTICLE_HTML}
        </article><section id=comments><h2>Comments</h2><article>{COMMENT_HTML}</article></section></main>
        <aside><p>Our paper has served the town since 1901.</p></aside><footer>All rights reserved.</footer>""",
    "class names": f"""<div id=top-menu>{NAV_LINKS_HTML}</div><div class=cookieBanner>We use cookies. <button>OK</button></div>
        <div class="page with-sidebar"><div class=post><h1>{HEADLINE}</h1><div class=ad-slot>Buy a boat today, at half
        the price.</div>{ARTICLE_HTML}<div class=share><a href=/f>Share</a></div></div><div class=sidebar>{COMMENT_HTML}</div></div>
        <div class=comment-list><div class=comment>{COMMENT_HTML}</div></div><div class=footer>Imprint</div>""",
    "no cues": f"""<div class=a1>{NAV_LINKS_HTML}</div><div class=b2><div class=c3><h1>{HEADLINE}</h1>{ARTICLE_HTML}</div>
        <div class=d4><div><a href=/u>Sam</a>{COMMENT_HTML}</div><div><a href=/v>Kim</a>{COMMENT_HTML}</div></div></div>
        <div class=e5>&copy; 2020 Daily Post</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>{HEADLINE}</h1>{ARTICLE_HTML}<tr><td colspan=2>&copy; Daily Post</table>""",
    "furniture within": f"""<article><header><h1>{HEADLINE}</h1></header><aside>{NAV_LINKS_HTML}</aside>{ARTICLE_HTML}
        <div hidden>Loading, please wait.</div><form><p>Get our letter every week.</p><input></form>
        <span class=sponsored>Brought to you by the ferry.</span><p class=notice>This story is a year old.</p>
        <div class=comments>{COMMENT_HTML}</div><script>document.write("<p>no</p>")</script></article>""",
    "form around all": f"""<form><div class=nav>{NAV_LINKS_HTML}</div><div id=content><h1>{HEADLINE}</h1>{ARTICLE_HTML}</div>
        <div class=footer>Imprint</div></form>""",
    "bare": f"<h1>{HEADLINE}</h1>{ARTICLE_HTML}",
}


@pytest.fixture(scope="module")
def extract(spark, frame):
    model = fit_extractor(generate_synthetic_examples(spark))
    return lambda pages: extract_main_text(
        frame([(*page, "stale") for page in pages], SCHEMA), model
    )


def test_extracts_same_article_from_every_layout(extract):
    result_df = extract(
        enumerate(
            f"<title>{HEADLINE} | Daily Post</title>{body}" for body in LAYOUTS.values()
        )
    )
    assert {
        list(LAYOUTS)[row.page_id]: row.text for row in result_df.collect()
    } == dict.fromkeys(LAYOUTS, MAIN_TEXT)


def test_extracted_text_matches_article_element_on_sample_pages(spark, corpus_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (html.unescape(re.sub("<.*?>", "", block)) for block in blocks)
        return "\n".join(" ".join(text.split()) for text in texts if text.strip())

    expected = {
        (row["page_id"], row["url"]): extract_article_text(row["html"])
        for row in read_rows(corpus_dir, "pages")
    }
    assert to_multiset(queries.page_texts(spark, corpus_dir)) == to_multiset(
        (*page, text, len(text)) for page, text in expected.items()
    )


def test_handles_edge_case_long_and_deeply_nested_pages(extract):
    pages = [
        *[
            (1, None, ""),
            (2, "", ""),
            (3, "<script>only()</script></div><![odd", ""),
            (4, f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        ],
        (
            7,
            f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>Buy a boat today.</div><article></article>",
            "",
        ),
        *[(None, f"<p>{FIRST_PARAGRAPH}<a href='cut off", FIRST_PARAGRAPH)] * 2,
        (
            5,
            f"<article>{f'<p>{FIRST_PARAGRAPH}' * 12_000}</article>",
            "\n".join([FIRST_PARAGRAPH] * 12_000),
        ),
        (6, "<div>" * 3_000 + f"<h1>{HEADLINE}</h1>{ARTICLE_HTML}", MAIN_TEXT),
    ]
    result_df = extract(page[:2] for page in pages).select("page_id", "text", "n_chars")
    assert to_multiset(result_df) == to_multiset(
        (page_id, text, len(text)) for page_id, _, text in pages
    )
    assert extract([]).isEmpty()


def test_parse_splits_blocks_decodes_entities_and_normalizes_whitespace():
    forest = parse(
        [
            "<p> a\n\t<b>b</b>c &amp;&#x1F9E9;&nbsp;d<!-- e --><p>f<br>g<div>h<p></p>i</div><style>j</style>"
        ]
    )
    assert list(filter(None, forest.texts)) == ["a bc &🧩 d", "f", "g", "h", "i"]


def test_content_node_selection_matches_exhaustive_search():
    forest = parse(["<div><p>a</p><div>b<p>c</p></div></div><p>d</p>"])
    parents = forest.parents
    nodes = range(len(forest.parents))
    valid_masks = [
        mask
        for mask in map(np.array, product([False, True], repeat=len(nodes)))
        if all(
            forest.texts[node] or mask[node] == mask[1:][parents[1:] == node].any()
            for node in nodes
        )
    ]
    for log_odds in np.random.default_rng(2).normal(size=(100, len(nodes))):
        assert (
            select_content_nodes(forest, log_odds).tolist()
            == max(valid_masks, key=log_odds.dot).tolist()
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4_000, 5), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = fit_trees(features[:3_000], labels[:3_000].astype(float))
    assert ((model.log_odds(features[3_000:]) > 0) == labels[3_000:]).mean() > 0.96
