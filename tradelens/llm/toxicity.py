"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

A model that sees an identity term mostly in abusive text learns to flag the term itself. To reduce this bias, each
labelled sentence containing an identity term is paired with a copy that substitutes another term, and training
penalises any difference between their scores.

The model is a sparse logistic regression over word and stem frequencies. Weights are constrained to be non-negative,
so benign words cannot offset toxic ones. Spark counts all candidate features and builds the examples and pairs; only
the small matrix of selected features is collected to the driver for fitting.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.arrays import (
    factorise,
    search_sorted_keys,
    hash_spans,
    logistic,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tradelens.llm.batches import buffers, map_texts
from tradelens.llm.sampling import bounded_sample
from tradelens.llm.words import (
    LETTER,
    NUMBER,
    classify_bytes,
    character_classes,
    find_runs,
)
from tradelens.sources.scratch import materialize_as_parquet

# Neutral terms for identity groups. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "straight",
        "homosexual",
        "heterosexual",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "arab",
        "african",
        "european",
        "american",
        "mexican",
        "chinese",
        "indian",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

# Stem length range in bytes. A stem is a prefix that is shorter than the word itself.
_SHORTEST_STEM, _LONGEST_STEM = 3, 12

# Feature values start to saturate at one occurrence per this many words, so no single word dominates the score.
_SATURATING_WORDS = 100

# Smoothing added to each text's word count, because frequencies in very short texts are unreliable.
_PRIOR_WORDS = 25

# Longer texts are scored in equal passages of at most this many words, so length cannot dilute toxic content.
_PASSAGE_WORDS = 500

_SENTENCE = re.compile(r"[^.!?\n]+")
_SPARSE_ROW_SCHEMA = "columns array<int>, values array<double>"
_STEPS, _FIRST_STEP_SIZE = 400, 0.3


@dataclass(frozen=True)
class TrainingSettings:
    """Training sample limits and regularisation weights.

    ``pairing`` weights the mean squared logit difference of counterfactual pairs relative to the mean loss.
    """

    max_examples: int = 20_000
    max_features: int = 1_000
    max_pairs: int = 100_000
    pairing: float = 1.0
    sparsity: float = 0.07
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class _Matrix(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def collected(cls, table: pa.Table) -> "_Matrix":
        offsets = lengths_to_offsets(pc.list_value_length(table["columns"]).to_numpy())
        return cls(
            offsets,
            *(
                pc.list_flatten(table[name]).to_numpy()
                for name in ("columns", "values")
            ),
        )

    def as_lists(self) -> list[pa.Array]:
        return [
            pa.ListArray.from_arrays(self.offsets, values)
            for values in (self.columns, self.values)
        ]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_segment_ids(self.offsets),
            self.values * weights[self.columns],
            len(self.offsets) - 1,
        )

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            self.values * np.repeat(row_weights, np.diff(self.offsets)),
            num_columns,
        )


class _TokenizedTexts:
    """A batch of tokenized texts, with hashed features for each distinct word: its stems, then the full word."""

    def __init__(self, texts: pa.Array, char_classes: np.ndarray) -> None:
        data, byte_offsets = buffers(pc.utf8_lower(texts))
        byte_classes = classify_bytes(data, char_classes)
        starts, ends, self.offsets = find_runs(
            (byte_classes == LETTER) | (byte_classes == NUMBER), byte_offsets
        )
        word_hashes, self.places = factorise(hash_spans(data, starts, ends))
        representatives = np.empty(len(word_hashes), np.intp)
        representatives[self.places] = np.arange(len(starts))
        starts, lengths = starts[representatives], (ends - starts)[representatives]
        stem_counts = (
            np.clip(lengths, _SHORTEST_STEM, _LONGEST_STEM + 1) - _SHORTEST_STEM
        )
        stem_hashes = ~hash_spans(
            data,
            np.repeat(starts, stem_counts),
            concat_ranges(starts + _SHORTEST_STEM, stem_counts),
        )
        self.features = np.insert(stem_hashes, np.cumsum(stem_counts), word_hashes)
        self.feature_offsets = lengths_to_offsets(stem_counts + 1)

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the passages' word offsets and each text's first passage index. An empty text has one passage."""
        lengths = np.diff(self.offsets)
        counts = np.maximum(-(-lengths // _PASSAGE_WORDS), 1)
        text_ids = offsets_to_segment_ids(lengths_to_offsets(counts))
        passage_indices = concat_ranges(np.zeros_like(counts), counts)
        starts = (
            self.offsets[text_ids]
            + passage_indices * lengths[text_ids] // counts[text_ids]
        )
        return np.append(starts, self.offsets[-1]), lengths_to_offsets(counts)[:-1]

    def counts(
        self, vocabulary: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count features per segment of words. Returns segment ids, indices into the sorted vocabulary, and counts."""
        columns, is_known = search_sorted_keys(vocabulary, self.features)
        known_offsets = lengths_to_offsets(is_known)[self.feature_offsets]
        features_per_word = np.diff(known_offsets)[self.places]
        word_indices = np.flatnonzero(features_per_word)
        columns = columns[is_known][
            concat_ranges(
                known_offsets[self.places[word_indices]],
                features_per_word[word_indices],
            )
        ]
        segment_ids = np.repeat(
            np.searchsorted(offsets, word_indices, "right") - 1,
            features_per_word[word_indices],
        )
        cell_keys, counts = np.unique(segment_ids << 32 | columns, return_counts=True)
        return cell_keys >> 32, cell_keys & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class _FeatureVectorizer:
    """Converts texts to saturated term frequencies in [0, 1], with one column per feature of a sorted vocabulary."""

    vocabulary: np.ndarray
    classes: np.ndarray

    def of_runs(self, tokenized: _TokenizedTexts, offsets: np.ndarray) -> _Matrix:
        rows, columns, counts = tokenized.counts(self.vocabulary, offsets)
        values = np.tanh(
            _SATURATING_WORDS * counts / (np.diff(offsets)[rows] + _PRIOR_WORDS)
        )
        return _Matrix(np.searchsorted(rows, np.arange(len(offsets))), columns, values)

    def of(self, texts: pa.Array) -> _Matrix:
        tokenized = _TokenizedTexts(texts, self.classes)
        return self.of_runs(tokenized, tokenized.offsets)

    def differences(self, texts: pa.Array, other_texts: pa.Array) -> _Matrix:
        left, right = self.of(texts), self.of(other_texts)
        cell_keys = np.concatenate(
            [
                offsets_to_segment_ids(matrix.offsets) << 32 | matrix.columns
                for matrix in (left, right)
            ]
        )
        cell_keys, inverse = np.unique(cell_keys, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([left.values, -right.values]))
        cell_keys = cell_keys[values != 0]
        values = values[values != 0]
        return _Matrix(
            np.searchsorted(cell_keys >> 32, np.arange(len(texts) + 1)),
            cell_keys & 0xFFFFFFFF,
            values,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression model for toxicity."""

    features: _FeatureVectorizer
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, taken as the maximum over its passages."""
        tokenized = _TokenizedTexts(texts, self.features.classes)
        offsets, first_passages = tokenized.passages()
        passage_scores = self.features.of_runs(tokenized, offsets).times(self.weights)
        return logistic(np.maximum.reduceat(passage_scores, first_passages) + self.bias)


def generate_counterfactuals(
    texts: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield each lowercased sentence that has identity terms, with a copy that swaps them within their category."""
    substitutes = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        for term in terms
    }
    term_pattern = re.compile(
        rf"\b(?:{'|'.join(map(re.escape, sorted(substitutes, key=len, reverse=True)))})\b"
    )
    for text in texts if substitutes else ():
        for sentence in filter(term_pattern.search, _SENTENCE.findall(text.lower())):
            sentence_hash = crc32(sentence.encode())
            yield sentence, term_pattern.sub(
                lambda match: substitutes[match[0]][
                    sentence_hash % len(substitutes[match[0]])
                ],
                sentence,
            )


def _select_features(
    examples: DataFrame, char_classes: np.ndarray, max_features: int
) -> np.ndarray:
    """Select the features most associated with toxic examples by a likelihood-ratio test. Returns sorted hashes."""

    def count_document_frequencies(texts: pa.Array) -> list:
        tokenized = _TokenizedTexts(texts, char_classes)
        vocabulary = np.sort(factorise(tokenized.features)[0])
        return [
            vocabulary.view(np.int64),
            np.bincount(tokenized.counts(vocabulary, tokenized.offsets)[1]),
        ]

    def count_for_label(label: int) -> DataFrame:
        counts = map_texts(
            examples.filter(F.col("label") == label),
            "text",
            count_document_frequencies,
            "feature bigint, n bigint",
        )
        return counts.select("feature", (F.col("n") * label).alias("toxic"), "n")

    base_rate = examples.agg(
        (F.count_if(F.col("label") == 1) + 0.5) / (F.count("*") + 1)
    ).first()[0]
    totals = (
        count_for_label(0)
        .union(count_for_label(1))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    )
    toxic = F.col("toxic")
    non_toxic = F.col("n") - F.col("toxic")
    n = F.col("n")
    log_likelihood_ratio = toxic * F.log(toxic / n / base_rate) + F.zeroifnull(
        non_toxic * F.log(non_toxic / n / (1 - base_rate))
    )
    candidates = totals.filter(
        (toxic >= 2) & (toxic / base_rate >= 3 * non_toxic / (1 - base_rate))
    )
    selected = (
        candidates.orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_features)
        .toArrow()
    )
    return np.sort(selected["feature"].to_numpy().view(np.uint64))


def _compute_counterfactual_deltas(
    examples: DataFrame, vectorizer: _FeatureVectorizer, settings: TrainingSettings
) -> _Matrix:
    """Compute the feature deltas between labelled sentences and their identity-swapped counterfactuals."""

    def compute_deltas(texts: pa.Array) -> list:
        pairs = list(
            generate_counterfactuals(texts.to_pylist(), settings.identity_terms)
        )
        sentences, swapped = (
            pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
        )
        return vectorizer.differences(sentences, swapped).as_lists()

    deltas = map_texts(examples, "text", compute_deltas, _SPARSE_ROW_SCHEMA).filter(
        F.size("columns") > 0
    )
    return _Matrix.collected(bounded_sample(deltas, settings.max_pairs).toArrow())


def _minimise_loss(
    examples: _Matrix,
    labels: np.ndarray,
    deltas: _Matrix,
    num_features: int,
    settings: TrainingSettings,
) -> np.ndarray:
    """Minimise log loss plus elastic net and pairing penalties with Adam. Returns the weights followed by the bias."""
    pairing_weight = settings.pairing * len(labels) / max(len(deltas.offsets) - 1, 1)
    base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    params = np.append(np.zeros(num_features), np.log(base_rate / (1 - base_rate)))
    first_moment, second_moment = np.zeros((2, num_features + 1))
    for step in range(_STEPS):
        errors = logistic(examples.times(params) + params[-1]) - labels
        weight_gradient = examples.column_sums(
            errors, num_features
        ) + 2 * pairing_weight * deltas.column_sums(deltas.times(params), num_features)
        gradient = np.append(
            weight_gradient + settings.sparsity * (1 + params[:-1] / 10), errors.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        params -= (
            _FIRST_STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train on the full text of up to ``settings.max_examples`` documents labelled 0 or 1.

    ``labels`` has two columns, an id and a label. Null labels are ignored, and a document with conflicting labels is
    treated as toxic. Duplicate rows count once. If there are no toxic examples, every text scores below 0.5.
    """
    resolved_labels = (
        labels.toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
    )
    texts = documents.select(id_column, text_column).toDF("id", "text")
    examples = texts.join(
        F.broadcast(bounded_sample(resolved_labels, settings.max_examples)), "id"
    )
    examples = materialize_as_parquet(
        examples.groupBy("id", "label").agg(F.max("text").alias("text")), "examples"
    )

    char_classes = character_classes()
    vectorizer = _FeatureVectorizer(
        _select_features(examples, char_classes, settings.max_features), char_classes
    )
    feature_rows = map_texts(
        examples,
        "text",
        lambda chunk: vectorizer.of(chunk).as_lists(),
        _SPARSE_ROW_SCHEMA,
        ["id", "label"],
    )
    table = feature_rows.toArrow().sort_by("id")
    deltas = _compute_counterfactual_deltas(examples, vectorizer, settings)
    params = _minimise_loss(
        _Matrix.collected(table),
        table["label"].to_numpy(),
        deltas,
        len(vectorizer.vocabulary),
        settings,
    )
    return ToxicityModel(vectorizer, params[:-1], params[-1])


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id column, a ``score`` in [0, 1] and ``predicted`` (1 if the score is >= 0.5), without a shuffle.

    Texts are never truncated. Null or empty texts score the same as texts with no matching features.
    Duplicate rows and null ids each produce their own output row, and other columns are ignored.
    """
    scored = map_texts(
        documents,
        text_column,
        lambda texts: [model.scores(texts)],
        "score double",
        [id_column],
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
