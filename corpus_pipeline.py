"""Convert raw documents to packed training sequences: filter, deduplicate, mask PII, tokenise and pack.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the corpus directory. Every
stage except the last preserves its input columns. Run with ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tradelens.llm.chosen_path import drop_near_duplicates
from tradelens.llm.digest_index import DigestIndex, drop_exact_duplicates
from tradelens.llm.packing import pack
from tradelens.llm.pii import mask_personal_data
from tradelens.llm.quality import resample
from tradelens.llm.queries import (
    END_OF_DOCUMENT,
    load_default_codec,
    fit_quality_model,
    read_table,
    with_checksums,
)
from tradelens.session import build_session
from tradelens.sources.scratch import new_scratch_path, materialize_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling. Drop texts with no words; if there are no positive examples, keep all others."""
    return resample(docs, fit_quality_model(docs, sf_dir))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    )


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` to match. Null text stays null."""
    return mask_personal_data(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk with its position and packed token ``ids``."""
    return with_checksums(
        pack(docs, END_OF_DOCUMENT, content="text", codec=load_default_codec()), "ids"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("pii", mask_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
