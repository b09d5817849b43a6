"""Queries that run each operator on a full corpus table and return compact, comparable results.

The corpus directory contains ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.bpe import BytePairCodec, decode, encode, load_codec
from tradelens.llm.chosen_path import find_near_duplicates
from tradelens.llm.digest_index import DigestIndex, find_exact_duplicates
from tradelens.llm.extraction.main_text import (
    generate_synthetic_examples,
    extract_main_text,
    fit_extractor,
    build_weakly_labelled_examples,
)
from tradelens.llm.language_id import fit_languages, identify_languages
from tradelens.llm.packing import pack
from tradelens.llm.pii import find_personal_data
from tradelens.llm.quality import ImportanceModel, fit_importance, rate_quality
from tradelens.llm.sampling import assign_fold
from tradelens.llm.toxicity import fit_toxicity, score_toxicity
from tradelens.llm.vector_tiles import find_similar_vectors
from tradelens.sources.scratch import new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

# PII types that are detected by pattern alone, without a context keyword.
BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the byte-level BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return load_codec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def with_checksums(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the position of each packed piece and a CRC-32 checksum of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def fit_quality_model(documents: DataFrame, corpus_dir: str) -> ImportanceModel:
    """Fit importance weights, using the documents labelled as high quality as the target distribution."""
    labels = read_table(documents.sparkSession, corpus_dir, "labels")
    return fit_importance(
        documents, labels.filter(F.col("quality") == 1).select("doc_id")
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a 0.75 similarity threshold."""
    return find_near_duplicates(read_table(spark, corpus_dir, "documents"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity. The labels of one of five folds are ``held_out`` from training."""
    documents, labels = (
        read_table(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    model = fit_toxicity(
        documents,
        labels.filter(assign_fold("doc_id", 5) != 0).select("doc_id", "toxic"),
    )
    held_out = assign_fold("doc_id", 5).eqNullSafe(0).alias("held_out")
    return score_toxicity(documents, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(
        pages,
        fit_extractor(
            generate_synthetic_examples(spark).union(
                build_weakly_labelled_examples(pages)
            )
        ),
    )


def quality_weights(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality-targeted resampling selects it."""
    documents = read_table(spark, corpus_dir, "documents")
    return rate_quality(documents, fit_quality_model(documents, corpus_dir))


def similar_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's link count and component, linking same-label vectors with cosine similarity >= 0.93."""
    return find_similar_vectors(read_table(spark, corpus_dir, "embeddings"))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document. One of four folds is ``held_out`` from training."""
    documents = read_table(spark, corpus_dir, "documents")
    models = fit_languages(documents.filter(assign_fold("doc_id", 4) != 2))
    held_out = assign_fold("doc_id", 4).eqNullSafe(2).alias("held_out")
    return identify_languages(documents, models).select(
        "doc_id", held_out, "lang_pred", "score", "bits"
    )


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and its decoded text."""
    codec = load_default_codec(tokenizer_dir)
    encoded = encode(read_table(spark, corpus_dir, "documents"), codec).withColumn(
        "ids_sha256", F.sha2("ids", 256)
    )
    decoded = decode(encoded, codec).withColumn("decoded_sha256", F.sha2("text", 256))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarise the PII in each document: counts and a digest for ``BASE_KINDS``, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    documents = read_table(spark, corpus_dir, "documents")
    return with_checksums(
        pack(
            documents,
            END_OF_DOCUMENT,
            content="text",
            codec=load_default_codec(tokenizer_dir),
        )
    )


def exact_copies(
    spark: SparkSession, corpus_dir: str, index_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Map each document to the copy retained by exact deduplication. Without ``index_dir``, the index starts empty."""
    index = DigestIndex(spark, index_dir or new_scratch_path(spark, "digest-index"))
    duplicates = find_exact_duplicates(
        read_table(spark, corpus_dir, "documents"), index, batches
    )
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
