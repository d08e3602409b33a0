"""Train factor models from seeded initial weights, a previous model (warm start) or a checkpoint."""

from __future__ import annotations

import logging
from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bit_xor, col, count, explode, xxhash64

from dwellrank.model.broadcast_solver import BroadcastSolver
from dwellrank.model.factors import BRAND_SIDE, FactorModel, ModelSize
from dwellrank.model.join_solver import JoinSolver
from dwellrank.model.problem import TrainingProblem
from dwellrank.model.store import ModelStore
from dwellrank.session import inline_rows
from dwellrank.settings import ModelParams
from dwellrank.sources.scratch import ScratchTable

log = logging.getLogger(__name__)

# Broadcast up to this many brand weights (8 MB). Larger models use the join solver.
MAX_BROADCAST_WEIGHTS_KEY = "spark.dwellrank.maxBroadcastWeights"
_MAX_BROADCAST_WEIGHTS = 1_000_000


def _choose_solver(problem: TrainingProblem) -> BroadcastSolver | JoinSolver:
    """Choose the broadcast or join solver by collecting at most one brand more than the broadcast limit."""
    max_weights = int(
        problem.ratings.sparkSession.conf.get(
            MAX_BROADCAST_WEIGHTS_KEY, str(_MAX_BROADCAST_WEIGHTS)
        )
    )
    max_brands = max_weights // problem.params.n_factors
    brands = (
        problem.at_start(problem.vocabulary(BRAND_SIDE), BRAND_SIDE)
        .limit(max_brands + 1)
        .toArrow()
    )
    if 0 < len(brands) <= max_brands:
        return BroadcastSolver(
            problem,
            brands.sort_by([(name, "ascending") for name in (*problem.by, "id")]),
        )
    return JoinSolver(problem)


def fit(problem: TrainingProblem) -> FactorModel:
    """Train a model for use within the current Spark application."""
    with closing(_choose_solver(problem)) as solver:
        for _ in range(problem.params.n_epochs):
            if not solver.step().n_ratings:
                break
        factors = ScratchTable(solver.factors(), **ModelSize.measures())
    return FactorModel(
        factors.rows, problem.params, ModelSize(**factors.measures), problem.by
    )


def fit_and_store(
    problem: TrainingProblem, store: ModelStore, save_every: int = 10
) -> FactorModel:
    """Train a model with periodic checkpoints, save it to ``store`` and return the reloaded model.

    If the latest snapshot belongs to the same problem, training resumes from it. A restarted
    job therefore repeats at most ``save_every`` epochs, and none if training had finished.
    """
    params = problem.params
    fingerprint = _fingerprint(problem)
    epochs_done = 0
    if (latest := store.latest()) and (latest.fingerprint, latest.model.params) == (
        fingerprint,
        params,
    ):
        saved_model = store.verified(latest.model)
        if latest.is_finished:
            return saved_model
        log.info("resuming training after epoch %d", latest.epochs_done)
        problem = replace(problem, start=saved_model.factors)
        epochs_done = latest.epochs_done
    with closing(_choose_solver(problem)) as solver:
        for epoch in range(epochs_done + 1, params.n_epochs + 1):
            if not solver.step().n_ratings:
                break
            if epoch % save_every == 0 and epoch < params.n_epochs:
                store.save(solver.factors(), params, problem.by, epoch, fingerprint)
        return store.save(
            solver.factors(), params, problem.by, params.n_epochs, fingerprint
        )


def _fingerprint(problem: TrainingProblem) -> str:
    """Compute a digest of the ratings and initial factors that is independent of row order."""
    rating_hash = xxhash64(
        *problem.by, "userid", "brand_cd", col("staytime_ratio").cast("float")
    )
    hashes = problem.ratings.select(rating_hash.alias("hash"))
    if problem.start is not None:
        hashes = hashes.union(problem.start.select(xxhash64(*problem.start.columns)))
    n_rows, digest = hashes.agg(count("*"), bit_xor("hash")).first()
    return f"{n_rows}:{digest}"


def warm_start(
    ratings: DataFrame, base_model: FactorModel, n_epochs: int
) -> TrainingProblem:
    """Build a training problem that fine-tunes ``base_model`` on new ratings for ``n_epochs``.

    Trained weights are much smaller than seeded ones. Initial weights for new ids are scaled down to match;
    otherwise their first estimates would be far too high and distort the weights of the ids they interact with.
    """
    mean_weight = (
        base_model.factors.select(explode("features").alias("weight"))
        .agg(avg("weight"))
        .first()[0]
    )
    seed_scale = 2 * mean_weight if mean_weight else 1.0
    return TrainingProblem(
        ratings,
        replace(base_model.params, n_epochs=n_epochs),
        base_model.by,
        base_model.factors,
        seed_scale,
    )


def training_curve(
    ratings: DataFrame, params: ModelParams = ModelParams()
) -> DataFrame:
    """Return ``(epoch, loss, rmse, mean_fit)`` for the initial weights (epoch 0) and after every epoch.

    Each step reports metrics for the weights before its update, so the curve costs one extra epoch.
    """
    curve = []
    with closing(_choose_solver(TrainingProblem(ratings, params))) as solver:
        for epoch in range(params.n_epochs + 1):
            if not (metrics := solver.step()).n_ratings:
                break
            curve.append((epoch, metrics.loss, metrics.rmse, metrics.mean_fit))
    return inline_rows(
        ratings.sparkSession,
        "epoch int, loss double, rmse double, mean_fit double",
        curve,
    )
