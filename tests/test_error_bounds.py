"""Error-bound tests for learned and approximate methods, including adversarial synthetic data unlike the samples."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dwellrank.errors import NotConvergedError
from dwellrank.model import fold_in
from dwellrank.model.problem import TrainingProblem
from dwellrank.model.retrieval import retrieve_top_brands
from dwellrank.model.segments import taste_segments
from dwellrank.model.training import fit
from dwellrank.queries.models import discover_new_brands, purchase_propensity
from dwellrank.session import inline_rows
from dwellrank.settings import ModelParams
from tests.brute_force import DenseRatings
from tests.compare import sql_rows
from tests.shops import RATINGS_SCHEMA, view


def clustered_ratings(n_groups, users_each, brands_each, per_user):
    """Generate ratings for user groups that view disjoint sets of brands, with dwell times of 40 to 60 seconds."""
    rng, rows = random.Random(1), []
    for user in range(n_groups * users_each):
        dwell_times = {
            brand: rng.randint(40, 60)
            for brand in rng.sample(range(brands_each), per_user)
        }
        total = sum(dwell_times.values())
        rows += [
            (f"u{user}", f"{user % n_groups}-{brand}", dwell / total)
            for brand, dwell in dwell_times.items()
        ]
    return rows


@pytest.mark.parametrize("n_sampled", [1500, 3])
def test_segmentation_finds_clusters_without_dominant_brand(spark, n_sampled):
    rows = clustered_ratings(n_groups=12, users_each=100, brands_each=6, per_user=6)
    assignments = taste_segments(
        inline_rows(spark, RATINGS_SCHEMA, rows), 12, n_sampled=n_sampled
    ).collect()
    dense = DenseRatings(rows)
    labels = np.array([row.segment for row in sorted(assignments)])
    distances = np.array(
        [
            np.square(dense.values - dense.values[labels == label].mean(0)).sum(1)
            for label in range(12)
        ]
    )
    assert len(Counter(labels)) == 12 and np.mean(distances.argmin(0) == labels) >= 0.95
    assert (
        sum(row.sq_distance for row in assignments)
        <= 0.9 * np.square(dense.values - dense.values.mean(0)).sum()
    )


def test_retrieval_has_full_recall_on_clustered_brands(spark):
    rows = clustered_ratings(n_groups=13, users_each=60, brands_each=40, per_user=8)
    params = ModelParams(n_epochs=6)
    ratings = inline_rows(spark, RATINGS_SCHEMA, rows)
    dense = DenseRatings(rows, params)
    retrieved = retrieve_top_brands(
        fit(TrainingProblem(ratings, params)), ratings
    ).collect()
    top_10_cutoffs = np.sort(np.where(dense.rated, -1, dense.estimates))[:, -10]
    assert len(dense.brands) == 520 and len(retrieved) == 7800
    assert all(
        row.estimate >= top_10_cutoffs[dense.row[row.userid]] - 1e-12
        for row in retrieved
    )


@pytest.mark.parametrize("penalty", [0.06, 1e-9, 0.0])
def test_active_set_solution_is_optimal_for_nearly_collinear_factors(
    monkeypatch, penalty
):
    rng = np.random.default_rng(3)
    brand_factors = [
        rng.random(20) + 1e-3 * rng.random((n, 20)) for n in rng.integers(1, 60, 300)
    ]
    systems = np.array(
        [
            q.T @ np.column_stack([q, rng.random(len(q))])
            for q in [*brand_factors, np.zeros((2, 20))]
        ]
    )
    solver_args = pa.array(list(systems.reshape(len(systems), -1))), pa.array(
        [penalty] * len(systems)
    )
    weights = np.array(fold_in._solve_active_set(*solver_args).to_pylist())
    neg_gradients = (
        systems[:, :, -1]
        - np.einsum("uij,uj->ui", systems[:, :, :-1], weights)
        - penalty * weights
    )
    assert (
        weights.min() >= 0
        and neg_gradients.max() < 1e-7
        and np.abs(neg_gradients[weights > 0]).max() < 1e-7
    )

    monkeypatch.setattr(fold_in, "_STEPS_PER_FACTOR", 0)
    with pytest.raises(NotConvergedError):
        fold_in._solve_active_set(*solver_args)


def test_discovery_outperforms_popularity_baseline_on_largest_sample(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    dense = DenseRatings(sql_rows("prepare_ratings", data_dir))
    holdout_filter = "WHERE dt BETWEEN '20240311' AND '20240317'"
    viewed = set(
        sql_rows("all_interactions", data_dir, "userid, brand_cd", holdout_filter)
    )
    popular = np.argsort(
        np.where(dense.rated, 0, -dense.rated.sum(0)), axis=1, kind="stable"
    )[:, :10]
    baseline_hits = sum(
        (user, dense.brands[i]) in viewed
        for user, row in dense.row.items()
        for i in popular[row]
    )
    hits = sum(
        (row.userid, row.brand_cd) in viewed
        for row in discover_new_brands(spark, data_dir).collect()
    )
    assert len(dense.users) >= 5000 and hits >= 1.4 * baseline_hits


def test_purchase_propensity_ranks_better_than_dwell_time_and_is_calibrated(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    rows = purchase_propensity(spark, data_dir).collect()
    dwell_times = {
        (user, brand): dwell
        for user, brand, dwell in sql_rows(
            "dwell_shares", data_dir, "userid, brand_cd, stay"
        )
    }
    assert sorted(row[:2] for row in rows) == sorted(dwell_times)
    probability = np.array([row.probability for row in rows])
    converted = np.array([row.converted for row in rows])

    def roc_auc(scores):
        negatives = np.sort(scores[~converted])
        return np.mean(
            [
                np.searchsorted(negatives, scores[converted], side)
                for side in ("left", "right")
            ]
        ) / len(negatives)

    def log_loss(predicted_prob):
        return -np.mean(np.log(np.where(converted, predicted_prob, 1 - predicted_prob)))

    assert (
        roc_auc(probability)
        >= roc_auc(np.array([dwell_times[row[:2]] for row in rows])) + 0.01
    )
    assert log_loss(probability) <= 0.87 * log_loss(converted.mean())
    assert 0.7 <= probability.mean() / converted.mean() <= 1.3
