"""Tests for the broadcast and join solvers, checkpointing, the model store and fold-in."""

from __future__ import annotations

from contextlib import closing
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from dwellrank.errors import UnusableModelError
from dwellrank.model.als import fit_als
from dwellrank.model.broadcast_solver import BroadcastSolver
from dwellrank.model.evaluation import training_error
from dwellrank.model.factors import BRAND_SIDE, ModelSize
from dwellrank.model.fold_in import fold_in
from dwellrank.model.problem import TrainingProblem
from dwellrank.model.store import ModelStore
from dwellrank.model.training import (
    MAX_BROADCAST_WEIGHTS_KEY,
    fit,
    fit_and_store,
    training_curve,
    warm_start,
)
from dwellrank.session import inline_rows
from dwellrank.settings import ModelParams
from tests.brute_force import DenseRatings, solve_nonnegative_features
from tests.compare import assert_rows_equal
from tests.failures import SimulatedCrash, crash_on_call
from tests.shops import FACTORS_SCHEMA, RATINGS_SCHEMA, random_ratings

PARAMS = ModelParams(n_factors=3, n_epochs=3)
ROWS = random_ratings(n_users=60, n_brands=12, per_user=3)


@pytest.fixture
def ratings(spark):
    return inline_rows(spark, RATINGS_SCHEMA, ROWS)


@pytest.fixture
def store(spark, folder):
    return ModelStore(spark, folder.path)


@pytest.fixture(params=["broadcast", "joins"])
def either_solver(request, set_conf, monkeypatch):
    if request.param == "joins":
        set_conf(MAX_BROADCAST_WEIGHTS_KEY, 1)
        monkeypatch.delattr(BroadcastSolver, "step")


@pytest.mark.usefixtures("either_solver")
class TestEitherSolver:
    def test_single_epoch_matches_hand_computed_weights(self, spark):
        ratings = inline_rows(
            spark, RATINGS_SCHEMA, [("u", "A", 0.75), ("u", "B", 0.25)]
        )
        initial_factors = inline_rows(
            spark,
            FACTORS_SCHEMA,
            [("u", "u", 2, [0.5, 0]), ("b", "A", 1, [1, 0]), ("b", "B", 1, [0.5, 0])],
        )
        model = fit(
            TrainingProblem(
                ratings, ModelParams(n_factors=2, n_epochs=1), start=initial_factors
            )
        )
        weights = [row.features for row in model.factors.orderBy("id").collect()]
        np.testing.assert_allclose(
            weights, [[1.209677, 0], [0.403226, 0], [0.638686, 0]], atol=1e-6
        )

    def test_groups_train_independently_with_per_group_params(self, spark):
        groups = {(2, 0.5): ROWS, (3, 0.01): ROWS[:100]}
        rows = [
            (*group, *row) for group, group_rows in groups.items() for row in group_rows
        ]
        ratings = inline_rows(
            spark, f"n_factors int, penalty double, {RATINGS_SCHEMA}", rows
        )
        expected = [
            (n_factors, penalty, *row)
            for (n_factors, penalty), group_rows in groups.items()
            for row in DenseRatings(
                group_rows, replace(PARAMS, n_factors=n_factors, penalty=penalty)
            ).factor_rows()
        ]
        assert_rows_equal(
            fit(TrainingProblem(ratings, PARAMS, ("n_factors", "penalty"))).factors,
            expected,
        )

    def test_training_curve_reports_metrics_per_epoch(self, ratings):
        expected = []
        for epoch in range(3):
            dense = DenseRatings(ROWS, replace(PARAMS, n_epochs=epoch))
            predictions = (dense.weights[0] @ dense.weights[1].T)[dense.rated]
            rmse = np.sqrt(np.mean(np.square(dense.values[dense.rated] - predictions)))
            expected.append(
                (
                    epoch,
                    dense.loss(*dense.weights),
                    float(rmse),
                    float(predictions.mean()),
                )
            )
        assert_rows_equal(
            training_curve(ratings, replace(PARAMS, n_epochs=2)), expected
        )


def test_als_minimizes_same_loss_as_reference(ratings):
    params = replace(PARAMS, n_epochs=5)
    dense = DenseRatings(ROWS, params)
    model = fit_als(ratings, params)
    features = {(row.side, row.id): row.features for row in model.factors.collect()}
    user_factors = np.array([features["u", user] for user in dense.users])
    brand_factors = np.array([features["b", brand] for brand in dense.brands])
    for user_idx, rated_mask in enumerate(dense.rated):
        expected = solve_nonnegative_features(
            brand_factors[rated_mask],
            dense.values[user_idx, rated_mask],
            params.penalty,
        )
        np.testing.assert_allclose(user_factors[user_idx], expected, atol=1e-4)
    rmse = np.sqrt(
        np.mean(np.square(dense.values - user_factors @ brand_factors.T)[dense.rated])
    )
    assert_rows_equal(
        training_error(model, ratings),
        [(dense.loss(user_factors, brand_factors), float(rmse))],
    )


def test_seeded_initialization_is_deterministic(spark):
    model = fit(
        TrainingProblem(
            inline_rows(spark, RATINGS_SCHEMA, [("7", "A", 1.0)]),
            ModelParams(n_epochs=0),
        )
    )
    assert model.users.first().features[0] == 0.5801566016161814


def test_weights_are_unaffected_by_task_count_and_cache_eviction(spark, ratings):
    problem = TrainingProblem(ratings, PARAMS)
    brand_factors = problem.at_start(
        problem.vocabulary(BRAND_SIDE), BRAND_SIDE
    ).toArrow()
    with closing(BroadcastSolver(problem, brand_factors, n_tasks=20)) as solver:
        for _ in range(PARAMS.n_epochs):
            solver.step()
            spark.catalog.clearCache()
        assert_rows_equal(solver.factors(), DenseRatings(ROWS, PARAMS).factor_rows())


def test_interrupted_training_resumes_from_checkpoint(ratings, store):
    params = replace(PARAMS, n_epochs=5)
    with crash_on_call(BroadcastSolver, "step", call=4), pytest.raises(SimulatedCrash):
        fit_and_store(TrainingProblem(ratings, params), store, save_every=2)
    with pytest.raises(UnusableModelError):
        store.load()

    with crash_on_call(BroadcastSolver, "step", call=4):
        model = fit_and_store(
            TrainingProblem(ratings.repartition(3), params), store, save_every=2
        )
        fit_and_store(TrainingProblem(ratings, params), store)
    assert_rows_equal(model.factors, DenseRatings(ROWS, params).factor_rows())
    assert (store.load().params, store.load().size) == (
        params,
        ModelSize(60, 12, len(ROWS)),
    )


def test_changed_ratings_trigger_retraining_and_keep_previous_model_readable(
    spark, ratings, store
):
    previous_model = fit_and_store(TrainingProblem(ratings, PARAMS), store)
    changed_rows = [(*ROWS[0][:2], 0.9), *ROWS[1:]]
    fit_and_store(
        TrainingProblem(inline_rows(spark, RATINGS_SCHEMA, changed_rows), PARAMS), store
    )
    assert_rows_equal(
        store.load().factors, DenseRatings(changed_rows, PARAMS).factor_rows()
    )
    assert_rows_equal(previous_model.factors, DenseRatings(ROWS, PARAMS).factor_rows())


def test_missing_and_incomplete_models_are_rejected(ratings, store):
    with pytest.raises(UnusableModelError, match="no finished model"):
        store.load()
    fit_and_store(TrainingProblem(ratings, PARAMS), store)
    max(
        Path(store.folder.path).rglob("*.parquet"), key=lambda file: file.stat().st_size
    ).unlink()
    with pytest.raises(UnusableModelError, match="instead of"):
        store.load()


def test_warm_start_reuses_known_factors_and_drops_stale_ids(spark, ratings):
    previous_model = fit(TrainingProblem(ratings, PARAMS))
    new_ratings = inline_rows(
        spark, RATINGS_SCHEMA, [("u1", "0", 0.5), ("newcomer", "0", 0.5)]
    )
    initial_features = {
        row.id: row.features
        for row in fit(
            warm_start(new_ratings, previous_model, n_epochs=0)
        ).factors.collect()
    }
    previous_features = {
        row.id: row.features for row in previous_model.factors.collect()
    }
    assert initial_features.keys() == {"u1", "newcomer", "0"}
    assert (initial_features["u1"], initial_features["0"]) == (
        previous_features["u1"],
        previous_features["0"],
    )
    assert min(initial_features["newcomer"]) > 0


@pytest.mark.parametrize("brands_per_group", [2, 100])
def test_fold_in_minimizes_loss(spark, ratings, brands_per_group):
    dense = DenseRatings(ROWS, PARAMS)
    shares = ratings.union(
        inline_rows(
            spark,
            RATINGS_SCHEMA,
            [("u1", "unknown", 0.5), ("stranger", "unknown", 1.0)],
        )
    )
    rows = fold_in(
        fit(TrainingProblem(ratings, PARAMS)), shares, brands_per_group
    ).collect()
    assert sorted(row.userid for row in rows) == dense.users
    for row in rows:
        rated_mask = dense.rated[dense.row[row.userid]]
        expected = solve_nonnegative_features(
            dense.weights[1][rated_mask],
            dense.values[dense.row[row.userid], rated_mask],
            PARAMS.penalty,
        )
        assert row.n_shares == rated_mask.sum()
        np.testing.assert_allclose(row.features, expected, atol=1e-7)
