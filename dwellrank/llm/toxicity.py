"""A positive-unlabelled (PU) toxicity classifier, trained on confirmed toxic documents with no negative examples.

The unlabelled corpus is a mixture in which a fraction ``prior`` of the text is toxic. The loss on clean text can thus
be estimated as the loss on the corpus minus ``prior`` times the loss on the confirmed documents. A flexible model can
drive that estimate below zero by overfitting; whenever it is negative, training takes a gradient ascent step
instead (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The model is linear in *terms*: lowercased words and their prefixes, which approximate stemming. Spark counts every
term across all documents and selects those over-represented in the confirmed ones. Their weights are fitted with
NumPy on a bounded sample and constrained to be non-negative, so benign words cannot offset toxic ones.

Scores depend only on the text. Null or empty text gets the minimum score, as does text with no selected terms.
Without confirmed documents every score is about 0. Confirmed ids may be duplicated, null or unmatched.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
)

from dwellrank.llm.arrays import hash_pairs, offsets_to_row_indices, lookup_indices
from dwellrank.llm.corpus import staged, select_texts
from dwellrank.llm.linear import (
    SampleBounds,
    SparseRows,
    adam,
    collect_examples,
    sample_labelled_docs,
    sigmoid,
)
from dwellrank.llm.words import Words, hash_strings, map_text, slice_batches

_STEM_LETTERS = (4, 6)
# Minimum log-likelihood ratio for selecting a term; about 1 in 400 terms reaches it by chance.
_MIN_EVIDENCE = 4.0
# Counts are normalized by the square root of the text length. Adding this many words avoids overweighting short texts.
_LENGTH_PADDING = 100


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity score between 0 and 1. Scores of 0.5 or higher are considered toxic."""

        def predict_proba(part: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _extract_features(self.terms, part).times(self.weights) + self.bias
                )
            )

        return map_text(predict_proba, "double", text)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        return docs.filter(self.score() < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    bounds: SampleBounds = SampleBounds(documents=100_000),
    penalty: float = 0.003,
) -> ToxicityModel:
    """Fit a model using documents whose ``doc_id`` is in ``confirmed`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents in ``docs``. ``bounds`` limits the positive sample, the unlabelled
    sample, and their union.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    confirmed = confirmed.select("doc_id", lit(1).alias("label")).distinct()
    positives = staged(sample_labelled_docs(docs, confirmed, bounds), size=count("*"))
    n_positives = positives.measures["size"]
    n_docs = docs.count()
    unlabelled = select_texts(docs).withColumn("label", lit(0))
    try:
        if not n_positives or not prior:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), bias=-20.0)
        terms = _select_discriminative_terms(
            positives.rows.unionByName(unlabelled), n_positives / n_docs, prior
        )
        sample = unlabelled.filter(
            pmod(xxhash64("text", "doc_id"), lit(n_docs)) < bounds.documents
        )
        matrix, labels = collect_examples(
            positives.rows.unionByName(sample),
            partial(_extract_features, terms),
            bounds,
        )
    finally:
        positives.discard()
    risk = NonNegativeRisk(matrix, labels == 1, prior, penalty / n_positives)
    # Initialize weights above zero: the loss is flat far from the decision boundary, so a zero weight might never move.
    initial_params = np.append(np.full(len(terms), 0.5), -2.0)
    lower_bounds = np.append(np.zeros(len(terms)), -np.inf)
    fitted_params = adam(
        risk.gradient, initial_params, steps=400, rate=0.15, lowest=lower_bounds
    )
    return ToxicityModel(terms, fitted_params[:-1], float(fitted_params[-1]))


class NonNegativeRisk:
    """The class-prior-corrected risk under the sigmoid loss. The parameters are the weights followed by the bias."""

    def __init__(
        self, matrix: SparseRows, is_positive: np.ndarray, prior: float, penalty: float
    ) -> None:
        self._matrix = matrix
        self._penalty = penalty
        self._as_toxic = prior * is_positive / max(1, is_positive.sum())
        self._as_clean = ~is_positive / max(1, (~is_positive).sum()) - self._as_toxic

    def gradient(self, parameters: np.ndarray, _step: int = 0) -> np.ndarray:
        weights, bias = parameters[:-1], parameters[-1]
        scores = sigmoid(self._matrix.times(weights) + bias)
        is_overfitting = self._as_clean @ scores < 0
        logit_grad = (
            (-self._as_clean if is_overfitting else self._as_clean - self._as_toxic)
            * scores
            * (1 - scores)
        )
        return np.append(
            self._matrix.transposed_times(logit_grad, len(weights))
            + self._penalty * weights,
            logit_grad.sum(),
        )


def _hash_terms(words: Words) -> np.ndarray:
    """Return the term hashes of each distinct word, with one row for full words and one per prefix length."""
    normalized = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    forms = [
        normalized,
        *(
            pc.utf8_slice_codeunits(normalized, 0, prefix_length)
            for prefix_length in _STEM_LETTERS
        ),
    ]
    encoded = [form.dictionary_encode() for form in forms]
    return np.stack(
        [
            hash_pairs(hash_strings(form.dictionary), i)[form.indices.to_numpy()]
            for i, form in enumerate(encoded)
        ]
    )


def _extract_features(terms: np.ndarray, part: pa.Array) -> SparseRows:
    words = Words.split(part)
    term_hashes = _hash_terms(words)
    columns = lookup_indices(terms, term_hashes.ravel()).reshape(term_hashes.shape)
    matched_positions = np.flatnonzero((columns >= 0).any(axis=0)[words.codes])
    columns = columns[:, words.codes[matched_positions]]
    rows = np.broadcast_to(
        np.searchsorted(words.offsets, matched_positions, "right") - 1, columns.shape
    )
    counts = SparseRows.counting(len(part), rows[columns >= 0], columns[columns >= 0])
    length_norm = np.sqrt(
        (np.diff(words.offsets) + _LENGTH_PADDING) / (2 * _LENGTH_PADDING)
    )
    return replace(counts, values=np.log2(1 + counts.values) / length_norm[counts.rows])


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.split(batch["text"])
        rows = offsets_to_row_indices(words.offsets)
        labels = batch["label"].to_numpy()
        for term_hashes in _hash_terms(words):
            terms, columns = np.unique(term_hashes, return_inverse=True)
            doc_terms = SparseRows.counting(len(batch), rows, columns[words.codes])
            counts = np.bincount(
                2 * doc_terms.columns + labels[doc_terms.rows], minlength=2 * len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "overall": counts[::2], "confirmed": counts[1::2]}
            )


def _select_discriminative_terms(
    examples: DataFrame, positive_rate: float, prior: float
) -> np.ndarray:
    """Return terms significantly over-represented in confirmed documents, with an estimated precision of at least 0.5.

    Each occurs in at least two sampled confirmed documents, so the result scales with that sample, not the corpus.
    """
    frequencies = (
        examples.mapInArrow(
            _document_frequencies, "term long, overall long, confirmed long"
        )
        .groupBy("term")
        .agg(F.sum("overall").alias("overall"), F.sum("confirmed").alias("confirmed"))
    )
    overall = col("overall")
    confirmed = col("confirmed")

    def llr_contribution(observed: Column, expected_rate: float) -> Column:
        return coalesce(
            observed * log(try_divide(observed, overall * expected_rate)), lit(0.0)
        )

    llr = llr_contribution(confirmed, positive_rate) + llr_contribution(
        overall - confirmed, 1 - positive_rate
    )
    lift = try_divide(confirmed, overall * positive_rate)
    selected_terms = frequencies.filter(
        (confirmed > 1) & (lift > 1) & (lift * prior >= 0.5) & (llr > _MIN_EVIDENCE)
    )
    return selected_terms.orderBy(llr.desc(), "term").toArrow()["term"].to_numpy()
