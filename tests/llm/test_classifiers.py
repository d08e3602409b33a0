"""Tests for the toxicity and quality classifiers. The "insults" and low-quality texts are synthetic."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dwellrank.llm.linear import SampleBounds, SparseRows, collect_examples, sigmoid
from dwellrank.llm.quality import fit_quality_model, loss_gradient
from dwellrank.llm.toxicity import NonNegativeRisk, fit_toxicity_model
from dwellrank.session import inline_rows
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    expected_passthrough_rows,
)

INSULTS = ["zorkwit", "vexling", "quagmop"]
MATRIX = SparseRows(
    4, np.array([0, 1, 1, 2]), np.array([0, 0, 1, 1]), np.array([1.0, 0.5, 2.0, 1.0])
)


def numeric_gradient(loss, params):
    return np.array(
        [
            (loss(params + step) - loss(params - step)) / 2e-6
            for step in 1e-6 * np.eye(len(params))
        ]
    )


def test_toxicity_model_detects_unlabelled_toxic_documents(spark, odd_docs):
    rng = random.Random(8)
    texts = [
        random_words(rng, rng.randrange(10, 150))
        + rng.choices(INSULTS, k=0 if n % 5 else 3)
        for n in range(800)
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(map(" ".join, texts))])
    # Only a quarter of the toxic documents are labelled, so treating unlabelled ones as negatives would detect none.
    positives = inline_rows(
        spark,
        "doc_id long",
        [*((n,) for n in range(0, 800, 20)), (0,), (None,), (9999,)],
    )
    model = fit_toxicity_model(docs, positives, prior=0.2)
    assert {row.doc_id for row in docs.filter(model.score() >= 0.5).collect()} == set(
        range(0, 800, 5)
    )
    assert_rows_equal(
        model.drop_toxic(odd_docs), expected_passthrough_rows(EDGE_CASE_ROWS)
    )
    text_with_toxic_suffix = " ".join(
        random_words(rng, 20_000) + ["ZORKWIT!", "Vexling,", "quagmop."] * 100
    )
    assert (
        model.drop_toxic(documents(spark, [(1, text_with_toxic_suffix)])).count() == 0
    )


def test_toxicity_model_detects_rare_terms_in_large_vocabulary(spark):
    rng = random.Random(17)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(2000)]
    groups = [insults[start : start + 20] for start in range(0, 2000, 20)]
    # The 1,600 most frequent insults alone produce 4,800 terms.
    toxic = groups[:80] * 8 + groups[80:] * 5
    texts = [random_words(rng, 20) + words for words in toxic + [[]] * 4 * len(toxic)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    model = fit_toxicity_model(
        docs,
        inline_rows(spark, "doc_id long", [(n,) for n in range(len(toxic))]),
        prior=0.2,
    )
    assert {row.doc_id for row in docs.filter(model.score() >= 0.5).collect()} == set(
        range(len(toxic))
    )


def test_gradient_minimizes_risk_unless_negative_class_risk_is_below_zero():
    is_positive = np.array([True, False, False, False])

    def risk_terms(params):
        scores = sigmoid(MATRIX.times(params[:-1]) + params[-1])
        return 0.4 * (1 - scores[0]), scores[1:].mean() - 0.4 * scores[0]

    risk = NonNegativeRisk(MATRIX, is_positive, prior=0.4, penalty=0.0)
    baseline = np.array([0.3, 0.2, -0.1])
    overfit = np.array([6.0, -2, -4])
    assert risk_terms(baseline)[1] > 0 > risk_terms(overfit)[1]
    assert risk.gradient(baseline) == pytest.approx(
        numeric_gradient(lambda params: sum(risk_terms(params)), baseline)
    )
    assert risk.gradient(overfit) == pytest.approx(
        numeric_gradient(lambda params: -risk_terms(params)[1], overfit)
    )


def test_toxicity_model_drops_nothing_without_examples_or_terms(
    spark, odd_docs, no_docs
):
    positives = inline_rows(spark, "doc_id long", [(-7,)])
    for docs, labels in (
        (odd_docs, positives.limit(0)),
        (odd_docs, positives),
        (no_docs, positives),
    ):
        assert (
            fit_toxicity_model(docs, labels, prior=0.1).drop_toxic(docs).count()
            == docs.count()
        )


def test_quality_model_predicts_ordinal_grades_on_held_out_documents(spark, odd_docs):
    rng = random.Random(9)
    noise_rates = [0.9, 0.45, 0.15, 0.0]
    texts = [
        " ".join(
            w + "###" * (rng.random() < noise_rates[n % 4])
            for w in random_words(rng, 150)
        )
        for n in range(600)
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
    ratings = [
        *((n, n % 4) for n in range(400)),
        (0, 0),
        (0, 3),
        (1, None),
        (2, 17),
        (None, 1),
        (-7, 0),
    ]
    model = fit_quality_model(
        docs, inline_rows(spark, "doc_id long, grade int", ratings), n_grades=4
    )
    assert (np.diff(model.thresholds) > 0).all()

    held_out = docs.filter("doc_id BETWEEN 400 AND 599")
    predictions = model.grade(held_out, min_grade=2).collect()
    assert (
        np.mean([round(row.expected_grade) == row.doc_id % 4 for row in predictions])
        > 0.9
    )
    assert (
        np.mean(
            [
                (row.tail_probability >= 0.5) == (row.doc_id % 4 >= 2)
                for row in predictions
            ]
        )
        > 0.95
    )
    assert model.select(held_out, 2).count() == sum(
        row.tail_probability >= 0.5 for row in predictions
    )
    edge_cases = model.grade(odd_docs, min_grade=1).collect()
    assert len(edge_cases) == len(EDGE_CASE_ROWS) and all(
        0 <= row.expected_grade <= 3 for row in edge_cases
    )


def test_ordinal_loss_gradient_matches_numeric_gradient():
    grades = np.array([0, 3, 1, 2])

    def loss(params):
        thresholds = np.cumsum([params[2], *np.exp(params[3:])])
        tail_probs = sigmoid(
            MATRIX.times(params[:2])[:, None] - np.array([-np.inf, *thresholds, np.inf])
        )
        return (
            -np.log(-np.diff(tail_probs)[np.arange(4), grades]).mean()
            + 0.05 * params[:2] @ params[:2]
        )

    params = np.array([0.4, -0.7, -1.0, 0.2, -0.3])
    assert loss_gradient(MATRIX, grades, params, 2, 0.1) == pytest.approx(
        numeric_gradient(loss, params)
    )


def test_quality_model_predicts_uniform_distribution_without_ratings(spark, no_docs):
    model = fit_quality_model(
        no_docs, inline_rows(spark, "doc_id long, grade int", [(1, 1)]), n_grades=4
    )
    assert_rows_equal(
        model.grade(documents(spark, [(1, "any text")]), min_grade=3), [(1, 1.5, 0.25)]
    )
    assert model.grade(no_docs, min_grade=1).collect() == []


def test_collect_examples_respects_sample_bounds(spark):
    def featurize(batch):
        return SparseRows.counting(
            len(batch),
            np.repeat(np.arange(len(batch)), 10),
            np.tile(np.arange(10), len(batch)),
        )

    examples = spark.range(5000).select(
        col("id").alias("doc_id"), lit("").alias("text"), lit(0).alias("label")
    )
    matrix, _ = collect_examples(
        examples, featurize, SampleBounds(documents=2000, entries=5000)
    )
    assert 400 < matrix.n_rows < 600
