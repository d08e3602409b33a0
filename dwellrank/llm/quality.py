"""A quality classifier: ordinal cumulative-link regression on graded ratings (McCullagh, 1980).

A single weight vector over hashed text features gives each document a latent quality score ``z``, and ordered
thresholds divide that scale into grades: ``P(grade >= k) = sigmoid(z - threshold[k])``. Sharing the weights keeps
the probabilities consistent across grades and lets rare grades benefit from examples of common ones. Filter
documents by expected grade or by the probability of reaching a minimum grade.

The features are unigrams, word-shape bigrams (case, digits, trailing punctuation, immediate repetition) and a
log-scale length bucket. A null or empty text has only the length feature. Ratings with a null id or grade are
ignored, and multiple ratings of a document are reduced to their lower median. Without ratings, all grades are
equally likely.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, isnotnull, lit

from dwellrank.llm.arrays import to_list_array, hash_pairs, offsets_to_row_indices
from dwellrank.llm.linear import (
    SampleBounds,
    SparseRows,
    adam,
    collect_examples,
    sample_labelled_docs,
    sigmoid,
)
from dwellrank.llm.words import Words, hash_strings, map_text

_BATCH_ROWS = 512


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal regression model. ``thresholds[k - 1]`` separates grade ``k`` from grade ``k - 1``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: Column | str = "text") -> Column:
        """Return an array column of ``P(grade >= k)`` for every grade ``k``, starting at 0."""

        def predict_batch(part: pa.Array) -> pa.Array:
            latent_scores = _extract_features(len(self.weights), part).times(
                self.weights
            )
            tails = _tail_probabilities(latent_scores, self.thresholds)[:, :-1]
            return to_list_array(
                tails.ravel(), np.arange(len(part) + 1) * tails.shape[1]
            )

        return map_text(predict_batch, "array<double>", text)

    def grade(self, docs: DataFrame, min_grade: int) -> DataFrame:
        """Return ``(doc_id, expected_grade, tail_probability)``, where the last column is ``P(grade >= min_grade)``."""
        return docs.select("doc_id", self.tails().alias("tails")).select(
            "doc_id",
            aggregate("tails", lit(-1.0), lambda acc, x: acc + x).alias(
                "expected_grade"
            ),
            col("tails")[min_grade].alias("tail_probability"),
        )

    def select(
        self, docs: DataFrame, min_grade: int, confidence: float = 0.5
    ) -> DataFrame:
        """Return the documents for which ``P(grade >= min_grade)`` is at least ``confidence``."""
        return docs.filter(self.tails()[min_grade] >= confidence)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    bounds: SampleBounds = SampleBounds(),
    n_features: int = 1 << 18,
    l2_penalty: float = 0.05,
) -> QualityModel:
    """Fit on a bounded sample of ``(doc_id, grade)`` ratings. Grades outside ``0 .. n_grades - 1`` are ignored."""
    if n_grades < 2:
        raise ValueError("there must be at least two grades")
    valid_df = ratings.filter(
        isnotnull("doc_id") & col("grade").between(0, n_grades - 1)
    )
    medians = valid_df.groupBy("doc_id").agg(
        expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY grade)) AS label")
    )
    features, grades = collect_examples(
        sample_labelled_docs(docs, medians, bounds),
        partial(_extract_features, n_features),
        bounds,
    )

    grade_cdf = np.cumsum(np.bincount(grades, minlength=n_grades) + 1)[:-1] / (
        len(grades) + n_grades
    )
    thresholds = np.log(grade_cdf / (1 - grade_cdf))
    parameters = np.concatenate(
        [np.zeros(n_features), thresholds[:1], np.log(np.diff(thresholds))]
    )
    if len(grades):
        batch_offsets = np.linspace(
            0, len(grades), len(grades) // _BATCH_ROWS + 2
        ).astype(int)
        batches = [
            (features.between(start, end), grades[start:end])
            for start, end in pairwise(batch_offsets)
        ]

        def compute_gradient(values: np.ndarray, step: int) -> np.ndarray:
            return loss_gradient(
                *batches[step % len(batches)],
                values,
                n_features,
                l2_penalty / len(grades),
            )

        parameters = adam(compute_gradient, parameters, steps=400, rate=0.3)
    return QualityModel(
        parameters[:n_features], _spacing_to_thresholds(parameters[n_features:])
    )


def loss_gradient(
    features: SparseRows,
    grades: np.ndarray,
    parameters: np.ndarray,
    n_features: int,
    l2_penalty: float,
) -> np.ndarray:
    """Compute the gradient of the mean negative log-likelihood plus ``l2_penalty / 2`` times the squared weights.

    ``parameters`` holds the weights, the first threshold and the log gaps between consecutive thresholds. This
    parameterization keeps the thresholds ordered.
    """
    weights = parameters[:n_features]
    spacing = parameters[n_features:]
    tails = _tail_probabilities(
        features.times(weights), _spacing_to_thresholds(spacing)
    )
    rows = np.arange(len(grades))
    p_at_least = tails[rows, grades]
    p_above = tails[rows, grades + 1]
    likelihood = np.maximum(p_at_least - p_above, 1e-12)
    threshold_grad = (
        np.bincount(
            grades, p_at_least * (1 - p_at_least) / likelihood, len(spacing) + 2
        )
        - np.bincount(
            grades + 1, p_above * (1 - p_above) / likelihood, len(spacing) + 2
        )
    )[1:-1]
    spacing_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
        1, np.exp(spacing[1:])
    )
    weight_grad = features.transposed_times(p_at_least + p_above - 1, n_features)
    return np.append(
        weight_grad / len(grades) + l2_penalty * weights, spacing_grad / len(grades)
    )


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _tail_probabilities(
    latent_scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return ``P(grade >= k)`` for each document, from ``k = 0`` (always 1) to ``k = n_grades`` (always 0)."""
    return sigmoid(
        latent_scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
    )


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1)
    punctuation = pc.if_else(
        pc.utf8_is_alnum(last_chars), "", last_chars
    ).dictionary_encode()
    shapes = hash_strings(punctuation.dictionary)[punctuation.indices.to_numpy()]
    for predicate in (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_digit):
        shapes = hash_pairs(shapes, np.asarray(predicate(vocabulary)))
    return shapes


def _extract_features(n_features: int, part: pa.Array) -> SparseRows:
    """Extract hashed features, scaling counts to ``sqrt(count / n_words)`` to normalize for text length."""
    words = Words.split(part)
    rows = offsets_to_row_indices(words.offsets)
    lengths = np.diff(words.offsets)
    shapes = _word_shapes(words.vocabulary)[words.codes]
    same_doc = rows[:-1] == rows[1:]
    bigrams = hash_pairs(
        shapes[:-1], shapes[1:] ^ (words.codes[:-1] == words.codes[1:])
    )[same_doc]
    length_buckets = hash_pairs(np.log2(lengths + 1).astype(np.int64), 0) % n_features
    counts = SparseRows.counting(
        len(part),
        np.concatenate([rows, rows[1:][same_doc], np.arange(len(part))]),
        np.concatenate(
            [
                (hash_strings(words.vocabulary) % n_features)[words.codes],
                bigrams % n_features,
                length_buckets,
            ]
        ),
    )
    frequencies = counts.values / np.maximum(lengths, 1)[counts.rows]
    return replace(
        counts,
        values=np.where(
            counts.columns == length_buckets[counts.rows], 0.5, np.sqrt(frequencies)
        ),
    )
