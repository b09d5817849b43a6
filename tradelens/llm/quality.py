"""Document selection by importance resampling (DSIR; Xie, Santurkar, Ma and Liang, 2023).

Two generative models are fitted over hashed n-grams: one on known high-quality target text, and one on the whole raw
corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.

The features are unigrams and bigrams of both words and word shapes. A shape encodes case, punctuation and whether the
word repeats the previous one. Shapes help detect low-quality text even when its words were never seen in training.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.arrays import combine_hashes, hash_spans, mix64, sum_segments
from tradelens.llm.batches import buffers, iter_chunks, map_partitions, map_texts
from tradelens.llm.sampling import bounded_sample, hash_to_uniform
from tradelens.llm.words import split_on_whitespace
from tradelens.operators.numbering import with_row_number
from tradelens.sources.scratch import materialize_as_parquet

# Word n-grams and shape n-grams each get their own 2**_BUCKET_BITS hash buckets.
_BUCKET_BITS = 13
_BUCKETS = 2 << _BUCKET_BITS

# Weights are normalised to a passage of this many n-grams, so documents of different lengths can be ranked together.
_PASSAGE_NGRAMS = 512

# Per-bucket pseudocount that smooths the target model towards the raw model.
_PRIOR_COUNT = 2.0

# Interpolation weight of the raw model in the target word model. Without it, a heavily duplicated high-quality text
# would make its own words look typical of raw text, and every copy would be dropped.
_RAW_WORD_FRACTION = 0.5

_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint64)
_BYTE_TO_SHAPE[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_TO_SHAPE[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_BYTE_TO_SHAPE[list(string.digits.encode())] = ord("0")


def _compute_ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of the four n-grams ending at each word (one column per word) and each text's word offsets."""
    data, byte_offsets = buffers(texts)
    starts, ends, offsets = split_on_whitespace(data, byte_offsets)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.append(np.uint64(0), values)
        shifted[offsets] = 0
        return shifted[:-1]

    word_hashes = hash_spans(data, starts, ends)
    shapes = (word_hashes == lag(word_hashes)).astype(np.uint64)
    for positions in (
        starts,
        np.minimum(starts + 1, ends - 1),
        np.maximum(ends - 2, starts),
        ends - 1,
    ):
        shapes = (shapes << 8) | _BYTE_TO_SHAPE[data[positions]]
    ngrams = (
        word_hashes,
        combine_hashes(lag(word_hashes) + 1, word_hashes),
        shapes,
        combine_hashes(lag(shapes) + 1, shapes),
    )
    buckets = np.stack(
        [mix64(hashes) >> (64 - _BUCKET_BITS) for hashes in ngrams]
    ).view(np.int64)
    buckets[2:] += 1 << _BUCKET_BITS
    return buckets, offsets


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios of the target model to the raw model."""

    log_ratios: np.ndarray

    def log_weights(self, texts: pa.Array) -> pa.Array:
        """Return the log importance weight of each text, or null if it has no words."""
        buckets, offsets = _compute_ngram_buckets(texts)
        word_counts = np.diff(offsets)
        mean_log_ratios = sum_segments(
            self.log_ratios[buckets].mean(axis=0), offsets
        ) / np.maximum(word_counts, 1)
        return pa.array(mean_log_ratios * _PASSAGE_NGRAMS, mask=word_counts == 0)


def fit_importance(
    documents: DataFrame,
    target_ids: DataFrame,
    max_targets: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ImportanceModel:
    """Fit the raw model on all documents and the target model on at most ``max_targets`` of them, in a single pass.

    ``target_ids`` has one column; null, duplicate and unknown ids have no effect. If there is no target text, the two
    models are identical and every weight is 1.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        raw_counts, target_counts = np.zeros((2, _BUCKETS), np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch):
                buckets, offsets = _compute_ngram_buckets(chunk["text"])
                is_target = np.repeat(
                    chunk["is_target"].is_valid().to_numpy(zero_copy_only=False),
                    np.diff(offsets),
                )
                raw_counts += np.bincount(buckets.ravel(), minlength=_BUCKETS)
                target_counts += np.bincount(
                    buckets.compress(is_target, axis=1).ravel(), minlength=_BUCKETS
                )
        return zip(
            np.flatnonzero(raw_counts).tolist(),
            raw_counts[raw_counts > 0].tolist(),
            target_counts[raw_counts > 0].tolist(),
        )

    sampled_ids = bounded_sample(target_ids.toDF("id").dropna().distinct(), max_targets)
    targets = sampled_ids.withColumn("is_target", F.lit(True))
    texts = documents.select(id_column, F.coalesce(text_column, F.lit(""))).toDF(
        "id", "text"
    )
    labelled_df = texts.join(F.broadcast(targets), "id", "left").select(
        "is_target", "text"
    )
    partition_counts = map_partitions(
        labelled_df, count_ngrams, "bucket int, raw bigint, target bigint"
    )
    totals = partition_counts.groupBy("bucket").sum("raw", "target")
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in totals.toArrow().columns
    )

    log_ratios = np.zeros(_BUCKETS)
    if target_counts.any():
        raw_probabilities = raw_counts / raw_counts.sum()
        ratios = (target_counts + _PRIOR_COUNT) / (
            raw_probabilities * target_counts.sum() + _PRIOR_COUNT
        )
        ratios += (1 - ratios) * _RAW_WORD_FRACTION * (buckets < 1 << _BUCKET_BITS)
        log_ratios[buckets] = np.log(ratios / (ratios @ raw_probabilities))
    return ImportanceModel(log_ratios)


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for sampling ``size`` documents, with Gumbel noise determined by ``seed``.

    If ``size`` is None, it defaults to the number of documents that resemble the target, so resampling acts as a
    quality filter. A document resembles the target if its perplexity under the target model is at most
    ``max_perplexity_ratio`` times its perplexity under the raw model.
    """

    size: int | None = None
    max_perplexity_ratio: float = 1.5
    seed: int = 0


def _with_gumbel_keys(df: DataFrame, model: ImportanceModel, seed: int) -> DataFrame:
    """Replace ``text`` with ``log_weight`` and ``gumbel_key``, the log weight plus Gumbel noise derived from ``id``."""
    passthrough_columns = [name for name in df.columns if name != "text"]
    weighted_df = map_texts(
        df,
        "text",
        lambda texts: [model.log_weights(texts)],
        "log_weight double",
        passthrough_columns,
    )
    return weighted_df.withColumn(
        "gumbel_key",
        F.col("log_weight") - F.log(-F.log(hash_to_uniform("id", F.lit(seed)))),
    )


def _is_in_top_k(scored_df: DataFrame, settings: ResamplingSettings) -> Column:
    """Return a predicate selecting the top k materialized Gumbel keys. The k-th key is found by a distributed sort."""
    sample_size = settings.size
    if sample_size is None:
        sample_size = scored_df.filter(
            F.col("log_weight") >= -_PASSAGE_NGRAMS * log(settings.max_perplexity_ratio)
        ).count()
    ranked_df = with_row_number(
        scored_df.select("gumbel_key").dropna(), [F.desc("gumbel_key")], "rank"
    )
    threshold = (
        ranked_df.filter(F.col("rank") <= sample_size)
        .agg(F.min("gumbel_key"))
        .first()[0]
    )
    return F.coalesce(F.col("gumbel_key") >= threshold, F.lit(False))


def rate_quality(
    documents: DataFrame,
    model: ImportanceModel,
    settings: ResamplingSettings = ResamplingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id column, ``log_weight`` and ``gumbel_key`` of every row, with ``kept`` flagging the sampled rows.

    Texts are scored in full regardless of length. Texts that are null or have no words get a null weight and are never
    sampled. Duplicate rows tie, and all rows tied at the cutoff are kept. Rows with null ids get the same noise. Other
    columns are ignored.
    """
    scored_df = materialize_as_parquet(
        _with_gumbel_keys(
            documents.select(id_column, text_column).toDF("id", "text"),
            model,
            settings.seed,
        ),
        "weights",
    )
    return scored_df.select(
        F.col("id").alias(id_column),
        "log_weight",
        "gumbel_key",
        _is_in_top_k(scored_df, settings).alias("kept"),
    )


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    settings: ResamplingSettings = ResamplingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``rate_quality`` keeps, with all columns. Weights are recomputed to avoid shuffling text."""
    df = documents.select(id_column, text_column, F.struct("*")).toDF(
        "id", "text", "row"
    )
    is_sampled = _is_in_top_k(
        materialize_as_parquet(
            _with_gumbel_keys(df.drop("row"), model, settings.seed), "weights"
        ),
        settings,
    )
    return (
        _with_gumbel_keys(df, model, settings.seed).filter(is_sampled).select("row.*")
    )
