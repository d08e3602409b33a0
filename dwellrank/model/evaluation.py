"""Model evaluation: holdout validation, grid search and solver comparison."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from dwellrank.functions.vectors import dot
from dwellrank.model.als import fit_als
from dwellrank.model.factors import FactorModel, with_features
from dwellrank.model.problem import TrainingProblem
from dwellrank.model.training import fit
from dwellrank.session import inline_rows
from dwellrank.settings import ModelParams

_HYPERPARAM_COLUMNS = ("n_factors", "penalty")


def with_holdout_flag(
    ratings: DataFrame, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a ``held_out`` flag by hashing the user-brand pair, so it is stable across retries and repartitioning."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), "userid", "brand_cd"), 11) / 2**53
    return ratings.withColumn("held_out", uniform < fraction)


def holdout_estimates(
    split: DataFrame, params: ModelParams = ModelParams(), by: Sequence[str] = ()
) -> DataFrame:
    """Train without the ``held_out`` ratings and add an ``estimate`` to every row (null for ids unseen in training)."""
    model = fit(TrainingProblem(split.filter("NOT held_out"), params, tuple(by)))
    return model.estimate(split).select(*split.columns, "estimate")


def grid_estimates(
    split: DataFrame,
    factor_counts: Sequence[int],
    penalties: Sequence[float],
    params: ModelParams = ModelParams(),
) -> DataFrame:
    """Compute ``holdout_estimates`` for every combination of ``n_factors`` and ``penalty`` in one training run."""
    grid_ratings = split.withColumn(
        "n_factors", explode(lit(list(factor_counts)))
    ).withColumn("penalty", explode(lit([float(penalty) for penalty in penalties])))
    return holdout_estimates(
        grid_ratings, replace(params, n_factors=max(factor_counts)), _HYPERPARAM_COLUMNS
    )


def grid_errors(
    estimates: DataFrame, factor_counts: Sequence[int], penalties: Sequence[float]
) -> DataFrame:
    """Return train and test RMSE per grid point. ``best`` flags the lowest test RMSE; ties go to the simplest model."""
    squared_error = "pow(staytime_ratio - estimate, 2)"
    errors = estimates.groupBy(*_HYPERPARAM_COLUMNS).agg(
        expr("count(*) AS n_ratings"),
        expr("count_if(held_out AND estimate IS NOT NULL) AS n_test"),
        expr(f"sqrt(avg(if(held_out, NULL, {squared_error}))) AS train_rmse"),
        expr(f"sqrt(avg(if(held_out, {squared_error}, NULL))) AS test_rmse"),
    )
    param_grid = list(itertools.product(factor_counts, map(float, penalties)))
    # An unpartitioned window is safe here: there is only one row per grid point.
    rank = row_number().over(
        Window.orderBy(asc_nulls_last("test_rmse"), "n_factors", desc("penalty"))
    )
    return (
        inline_rows(estimates.sparkSession, "n_factors int, penalty double", param_grid)
        .join(errors, list(_HYPERPARAM_COLUMNS), "left")
        .fillna(0, ["n_ratings", "n_test"])
        .withColumn("best", rank == 1)
    )


def training_error(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return one row with the model's ``loss`` and unclipped ``rmse`` on its training ratings."""
    n_factors = model.params.n_factors
    user_col = "user_features"
    brand_col = "brand_features"
    squared_error = (col("staytime_ratio") - dot(user_col, brand_col, n_factors)) ** 2
    penalty_cost = model.params.penalty * (
        dot(user_col, user_col, n_factors) + dot(brand_col, brand_col, n_factors)
    )
    loss_terms = with_features(ratings, model.factors).select(
        squared_error.alias("error"), penalty_cost.alias("cost")
    )
    return loss_terms.selectExpr(
        "sum(error + cost) AS loss", "sqrt(avg(error)) AS rmse"
    )


def compare_solvers(
    ratings: DataFrame, params: ModelParams, n_alternations: int = 8
) -> DataFrame:
    """Return ``(solver, n_epochs, loss, rmse)`` for multiplicative updates and ALS; empty if there are no ratings."""
    results = inline_rows(
        ratings.sparkSession,
        "solver string, n_epochs int, loss double, rmse double",
        [],
    )
    if ratings.isEmpty():
        return results
    models = {
        "multiplicative": fit(TrainingProblem(ratings, params)),
        "als": fit_als(ratings, replace(params, n_epochs=n_alternations)),
    }
    for name, model in models.items():
        results = results.union(
            training_error(model, ratings).select(
                lit(name), lit(model.params.n_epochs), "*"
            )
        )
    return results
