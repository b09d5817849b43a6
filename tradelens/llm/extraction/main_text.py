"""Main text extraction from web pages using gradient-boosted trees over DOM nodes.

The model scores every block element and text block by whether it contains article content. Decoding then picks the
most likely selection consistent with the DOM hierarchy: descendants of a dropped element are dropped too (such as a
long reader comment in a comments section), and an element is kept only if at least one descendant is kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.columns import quoted
from tradelens.llm.batches import iter_chunks, map_partitions, map_texts
from tradelens.llm.extraction.boosting import BoostedTrees, fit_trees
from tradelens.llm.extraction.dom import parse
from tradelens.llm.extraction.features import (
    PageStructure,
    select_content_nodes,
    join_selected_blocks,
    label_content_nodes,
)
from tradelens.llm.extraction.layouts import generate_synthetic_page
from tradelens.llm.sampling import bounded_sample


def generate_synthetic_examples(
    spark: SparkSession, num_pages: int = 1200
) -> DataFrame:
    """Generate ``html`` and ``main_text`` for ``num_pages`` synthetic pages with varied layouts."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            generate_synthetic_page(seed)
            for batch in batches
            for seed in batch["id"].to_pylist()
        )

    return map_partitions(
        spark.range(num_pages), generate_pages, "html string, main_text string"
    )


def build_weakly_labelled_examples(
    pages: DataFrame,
    max_pages: int = 200,
    max_bytes: int = 100_000,
    id_column: str = "page_id",
    html_column: str = "html",
) -> DataFrame:
    """Sample up to ``max_pages`` pages and label those whose markup declares one article with a headline.

    Returns ``html`` and ``main_text``. Pages larger than ``max_bytes`` are excluded, since the nodes of a single large
    page could dominate the training set.
    """

    def extract_declared_articles(chunk: pa.Array) -> list:
        forest = parse(chunk.to_pylist())
        return [
            chunk,
            join_selected_blocks(forest, PageStructure(forest).declared_articles()),
        ]

    sampled_ids = F.broadcast(bounded_sample(pages.select(id_column), max_pages))
    candidates = pages.join(sampled_ids, id_column, "left_semi").filter(
        F.octet_length(html_column) <= max_bytes
    )
    sample = bounded_sample(candidates.select(html_column), max_pages)
    return map_texts(
        sample, html_column, extract_declared_articles, "html string, main_text string"
    ).filter(F.col("main_text") != "")


def fit_extractor(examples: DataFrame, max_nodes: int = 120_000) -> BoostedTrees:
    """Train on at most ``max_nodes`` nodes from pages with ``html`` and ``main_text`` (one block per line).

    Rows with a null in either column are ignored. If no rows remain, the model extracts no text from any page.
    """

    def extract_labelled_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
            forest = parse(chunk["html"].to_pylist())
            yield from zip(
                PageStructure(forest).features(),
                label_content_nodes(forest, chunk["main_text"].to_pylist()).tolist(),
            )

    pages = examples.select("main_text", "html").dropna()
    nodes = bounded_sample(
        map_partitions(
            pages, extract_labelled_nodes, "features array<float>, label boolean"
        ),
        max_nodes,
    )
    table = nodes.toArrow()
    if not table.num_rows:
        return BoostedTrees([])
    features = pc.list_flatten(table["features"]).to_numpy().reshape(table.num_rows, -1)
    return fit_trees(features, table["label"].to_numpy().astype(np.float64))


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html_column: str = "html"
) -> DataFrame:
    """Replace the HTML column with the extracted article ``text`` and its length ``n_chars``, without a shuffle.

    Character references are decoded, whitespace within a block collapses to one space, and each block becomes one
    line. Pages are parsed in full regardless of length or depth; null or empty pages yield empty text. Duplicate rows
    are preserved, and existing ``text`` or ``n_chars`` columns are overwritten.
    """

    def extract_text(chunk: pa.Array) -> list:
        forest = parse(chunk.to_pylist())
        return [
            join_selected_blocks(
                forest,
                select_content_nodes(
                    forest, model.log_odds(PageStructure(forest).features())
                ),
            )
        ]

    passthrough_columns = [
        quoted(name) for name in pages.drop(html_column, "text", "n_chars").columns
    ]
    return map_texts(
        pages, html_column, extract_text, "text string", passthrough_columns
    ).withColumn("n_chars", F.length("text").cast("bigint"))
