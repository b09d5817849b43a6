"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; escape method C).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, after an escape from each longer context. The counts are frozen after training, and a text is assigned to
the language that encodes it in the fewest bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.arrays import factorise, search_sorted_keys, sum_segments
from tradelens.llm.batches import buffers, map_texts
from tradelens.llm.sampling import hash_to_uniform

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it can safely pad the context before the start of a text.
_START_PADDING_BYTE = 0xFF
_CHUNK_BYTES = 2 * 1024**2


def _low_byte_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte and its ``order`` preceding bytes packed as a big-endian integer, plus the text offsets."""
    data, offsets = buffers(texts)
    padded = np.append(np.full(8, _START_PADDING_BYTE, np.uint8), data)
    ngrams = np.ndarray(len(data) + 1, ">i8", padded, strides=(1,))[
        1:
    ] & _low_byte_mask(order + 1)
    for position in range(order):
        ngrams[offsets[:-1][np.diff(offsets) > position] + position] |= _low_byte_mask(
            order + 1
        ) ^ _low_byte_mask(position + 1)
    return ngrams, offsets


class _ContextLevel(NamedTuple):
    """Statistics for all contexts of one length.

    ``excluded`` is the total count, in the next shorter context, of the bytes observed after each context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.levels: list[_ContextLevel] = []
        shorter_ngrams = np.arange(256)
        shorter_counts = np.ones(256)
        for length in range(order + 1):
            level_ngrams, ngram_indices = np.unique(
                ngrams & _low_byte_mask(length + 1), return_inverse=True
            )
            level_counts = np.bincount(ngram_indices, counts)
            contexts, context_indices = np.unique(
                level_ngrams >> 8, return_inverse=True
            )
            backoff_counts = shorter_counts[
                np.searchsorted(
                    shorter_ngrams, level_ngrams & _low_byte_mask(max(length, 1))
                )
            ]
            context_sums = [
                np.bincount(context_indices, weights)
                for weights in (level_counts, None, backoff_counts)
            ]
            self.levels.append(
                _ContextLevel(level_ngrams, level_counts, contexts, *context_sums)
            )
            shorter_ngrams = level_ngrams
            shorter_counts = level_counts

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte.

        After an escape, bytes observed in that context are excluded from the shorter contexts.
        """
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            lookup_keys = ngrams[pending] & _low_byte_mask(length + 1)
            context_indices, has_context = search_sorted_keys(
                level.contexts, lookup_keys >> 8
            )
            ngram_indices, has_ngram = search_sorted_keys(level.grams, lookup_keys)
            weight = np.where(
                has_ngram, level.counts[ngram_indices], level.escapes[context_indices]
            )
            total = (
                level.totals[context_indices]
                - excluded
                + level.escapes[context_indices]
            )
            bits[pending] += np.log2(np.where(has_context, total / weight, 1))
            pending = pending[~has_ngram]
            excluded = np.where(has_context, level.excluded[context_indices], 0)[
                ~has_ngram
            ]
        bits[pending] += np.log2(256 - excluded)
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """A context tree for each language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text, with one column per language."""
        ngrams, offsets = _extract_byte_ngrams(texts, self.order)
        unique_ngrams, ngram_indices = factorise(ngrams)
        return np.column_stack(
            [
                sum_segments(tree.code_lengths(unique_ngrams)[ngram_indices], offsets)
                for tree in self.trees.values()
            ]
        )


def _sample_training_texts(
    labelled_df: DataFrame, sample_bytes: int, max_languages: int
) -> DataFrame:
    """Sample whole texts by hash, taking about ``sample_bytes`` and at least one text per language."""
    candidates = labelled_df.filter(
        F.col("lang").isNotNull() & (F.col("text") != "")
    ).withColumn("draw", hash_to_uniform("text"))
    fraction = F.greatest(sample_bytes / F.sum(F.octet_length("text")), F.min("draw"))
    fractions = (
        candidates.groupBy("lang").agg(fraction).limit(max_languages + 1).collect()
    )
    if len(fractions) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    fraction_by_language = F.create_map(
        *(F.lit(value) for pair in fractions for value in pair)
    ).cast("map<string,double>")
    return (
        candidates.filter(F.col("draw") <= fraction_by_language[F.col("lang")])
        .select("lang", "text")
        .distinct()
    )


def fit_languages(
    documents: DataFrame,
    order: int = 3,
    sample_bytes: int = 8 * 1024**2,
    max_languages: int = 255,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModels:
    """Fit PPM models with contexts of up to ``order`` (0 to 6) bytes on about ``sample_bytes`` of text per language.

    Rows with a missing language or text are ignored, and texts are deduplicated within each language.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")

    def count_ngrams(texts: pa.Array) -> list:
        ngrams, offsets = _extract_byte_ngrams(texts, order)
        return list(
            zip(
                *(
                    np.unique(text_ngrams, return_counts=True)
                    for text_ngrams in np.split(ngrams, offsets[1:-1])
                )
            )
        )

    sample = _sample_training_texts(
        documents.select(language_column, text_column).toDF("lang", "text"),
        sample_bytes,
        max_languages,
    )
    counts_per_text = map_texts(
        sample, "text", count_ngrams, "gram array<bigint>, n array<bigint>", ["lang"]
    )
    ngrams = counts_per_text.select("lang", F.inline(F.arrays_zip("gram", "n")))
    totals = ngrams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = totals.toArrow()
    trees = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        language_counts = table.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            language_counts["gram"].to_numpy(), language_counts["n"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify_languages(
    documents: DataFrame,
    models: LanguageModels,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id column, ``lang_pred``, its posterior ``score`` and its code length in ``bits``, without a shuffle.

    Texts are scored in full regardless of length, and ties go to the language that sorts first. Texts that are null or
    contain no letters get ``und`` with score 0 and null bits, as do all texts if no language was trained. Duplicate
    rows and rows with null ids are preserved, and other columns are ignored.
    """
    languages = np.array(list(models.trees), object)

    def predict_languages(texts: pa.Array) -> list:
        if not models.trees:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            ]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        bits = models.code_lengths(texts)
        min_bits = bits.min(axis=1)
        scores = has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        predictions = np.where(has_letter, languages[bits.argmin(axis=1)], UNDETERMINED)
        return [predictions, scores, pa.array(min_bits, mask=~has_letter)]

    schema = "lang_pred string, score double, bits double"
    return map_texts(
        documents, text_column, predict_languages, schema, [id_column], _CHUNK_BYTES
    )
