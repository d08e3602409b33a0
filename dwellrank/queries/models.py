"""Queries that train, evaluate and inspect models of the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from dwellrank.model import evaluation, propensity, scoring, segments, training
from dwellrank.model.discovery import discover_brands
from dwellrank.model.fold_in import fold_in
from dwellrank.model.problem import TrainingProblem
from dwellrank.operators.interactions import aggregate_interactions
from dwellrank.operators.purchases import bought_brands
from dwellrank.operators.shares import positive_shares
from dwellrank.operators.skew import with_membership_flag
from dwellrank.plans.ratings import TARGET, ratings_by_target
from dwellrank.queries.standard import (
    NEXT_WEEK,
    SETTINGS,
    WINDOW,
    StandardRun,
    Workspace,
)
from dwellrank.sources.catalog import replace_table
from dwellrank.sources.scratch import materialize
from dwellrank.sources.shop import Shop


def train_brand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and brand factors to the ratings with checkpointing, and return the stored factors."""
    problem = TrainingProblem(StandardRun(spark, data_dir).ratings, SETTINGS.model)
    return training.fit_and_store(problem, Workspace(spark).model_store()).factors


def seeded_brand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per model weight for auditing, reproducible on any cluster from the seed and ratings."""
    factors = StandardRun(spark, data_dir).model.factors
    return factors.select(
        "side", "id", posexplode("features").alias("factor", "weight")
    )


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loss and error per epoch to check whether training converges or shrinks the weights to zero."""
    return training.training_curve(StandardRun(spark, data_dir).ratings, SETTINGS.model)


def solver_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training loss with alternating least squares to measure the gap left by the cheaper updates."""
    return evaluation.compare_solvers(
        StandardRun(spark, data_dir).ratings, SETTINGS.model
    )


def warm_start_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the previous day's stored model and train for ten epochs on the target date's ratings."""
    workspace = Workspace(spark)
    windows = [WINDOW.shifted(-1), WINDOW]
    ratings = materialize(
        ratings_by_target(Shop.from_folder(spark, data_dir), windows, SETTINGS.minimums)
    )
    old_ratings, new_ratings = (
        ratings.filter(col(TARGET) == window.target_label).drop(TARGET)
        for window in windows
    )
    old_store, new_store = (
        workspace.model_store(f"model-{window.target_label}") for window in windows
    )

    training.fit_and_store(TrainingProblem(old_ratings, SETTINGS.model), old_store)
    old_model = old_store.load()
    new_model = training.fit_and_store(
        training.warm_start(new_ratings, old_model, n_epochs=10), new_store
    )
    flagged_factors = with_membership_flag(
        new_model.factors, old_model.factors.select("side", "id"), "carried"
    )
    return flagged_factors.select("side", "id", "carried", "n_ratings", "features")


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for the user-brand pairs viewed in the following week, flagging cold-start pairs."""
    run = StandardRun(spark, data_dir)
    viewed_pairs = aggregate_interactions(
        run.shop.item_views.filter(NEXT_WEEK.covers()), run.lookups
    )
    return scoring.predict_pairs(
        run.model, run.ratings, viewed_pairs.filter("brand_cd IS NOT NULL")
    )


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for pruned users so that they can be scored without retraining."""
    run = StandardRun(spark, data_dir)
    return fold_in(
        run.model,
        positive_shares(
            run.prepared.totals.join(run.model.users, "userid", "left_anti")
        ),
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its prediction from a model trained with 20% of the ratings held out."""
    return evaluation.holdout_estimates(
        evaluation.with_holdout_flag(StandardRun(spark, data_dir).ratings),
        SETTINGS.model,
    )


def tune_brand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout error for six hyperparameter combinations, saving the split and all predictions as tables."""
    run = StandardRun(spark, data_dir)
    workspace = Workspace(spark)
    factor_counts = (5, 20)
    reg_params = (0.02, 0.06, 0.12)
    split = replace_table(
        evaluation.with_holdout_flag(run.prepared.ratings()), workspace.table("split")
    )
    predictions = evaluation.grid_estimates(
        split, factor_counts, reg_params, SETTINGS.model
    )
    return evaluation.grid_errors(
        replace_table(predictions, workspace.table("estimates")),
        factor_counts,
        reg_params,
    )


def similar_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's ten nearest neighbors in the latent factor space."""
    return scoring.similar_brands(StandardRun(spark, data_dir).model)


def discover_new_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten brands that each user with ratings is most likely to view for the first time."""
    return discover_brands(StandardRun(spark, data_dir).ratings)


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by their brand shares into twelve segments for campaign targeting."""
    return segments.taste_segments(StandardRun(spark, data_dir).ratings, 12)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that a member device orders a viewed brand within a week, and the outcome."""
    shop = Shop.from_folder(spark, data_dir)
    return with_membership_flag(
        propensity.predict_purchase_propensity(shop, WINDOW),
        bought_brands(shop, NEXT_WEEK),
        "converted",
    )
