"""Alternating least squares (ALS) for the same model, used to cross-check the default solver.

Each half-step solves one side exactly with the other fixed, so ALS needs fewer iterations than multiplicative updates,
but each costs more. The normal equations of a popular brand are partially aggregated across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, spark_partition_id

from dwellrank.functions.vectors import (
    flatten_values,
    from_matrix,
    list_lengths,
    to_matrix,
)
from dwellrank.model.factors import BRAND_SIDE, USER_SIDE, FactorModel, ModelSize
from dwellrank.model.fold_in import (
    solve_batch_features,
    least_squares,
    collect_share_lists,
    solve_share_lists,
    solve_partial_equations,
)
from dwellrank.model.problem import TrainingProblem
from dwellrank.model.search import VectorTable
from dwellrank.session import task_count
from dwellrank.settings import ModelParams
from dwellrank.sources.scratch import ScratchTable, materialize, scratch_scope


@scratch_scope()
def fit_als(
    ratings: DataFrame, params: ModelParams, max_sent_brands: int = 8192
) -> FactorModel:
    """Fit non-negative factors to a materialized ratings table with ``params.n_epochs`` ALS iterations.

    Up to ``max_sent_brands`` brands are broadcast to every task, and the ratings are shuffled only once. Above that
    threshold, each half-step joins the ratings to the fixed side's factors.
    """
    problem = TrainingProblem(ratings, params)
    start = problem.at_start(problem.vocabulary(BRAND_SIDE), BRAND_SIDE)
    start = ScratchTable(
        start.selectExpr("id AS brand_cd", "n_ratings AS n_shares", "features"),
        n=count("*"),
    )
    run_als = (
        _run_als_with_broadcast
        if 0 < start.measures["n"] <= max_sent_brands
        else _run_als_with_joins
    )
    users, brands = run_als(ratings, start, params)
    factors = users.select(lit(USER_SIDE), "*").union(
        brands.select(lit(BRAND_SIDE), "*")
    )
    table = ScratchTable(
        factors.toDF("side", "id", "n_ratings", "features"), **ModelSize.measures()
    )
    return FactorModel(table.as_result(), params, ModelSize(**table.measures))


def _run_als_with_joins(
    ratings: DataFrame, brands: ScratchTable, params: ModelParams
) -> tuple[DataFrame, DataFrame]:
    def solve_side(key: str, fixed: ScratchTable, fixed_key: str) -> DataFrame:
        return least_squares(
            ratings,
            key,
            VectorTable(fixed.rows, fixed_key, fixed.measures["n"]),
            params.penalty,
        )

    users = ScratchTable(solve_side("userid", brands, "brand_cd"), n=count("*"))
    for _ in range(params.n_epochs):
        brands.replace(solve_side("brand_cd", users, "userid"), n=count("*"))
        users.replace(solve_side("userid", brands, "brand_cd"), n=count("*"))
    return users.rows, brands.rows


def _run_als_with_broadcast(
    ratings: DataFrame, start: ScratchTable, params: ModelParams
) -> tuple[DataFrame, DataFrame]:
    """Run ALS with broadcast brand factors. User factors are derived within each task and only output at the end."""
    spark = ratings.sparkSession
    brands = start.rows.toArrow().sort_by("brand_cd")
    n_tasks = task_count(
        spark, int(brands["n_shares"].to_numpy().sum()), fewest=25_000, most=1_000_000
    )
    users = materialize(
        collect_share_lists(
            ratings.repartition(n_tasks, "userid"),
            "userid",
            brands.select(["brand_cd"]),
        )
    )
    share_lists = users.select("slots", "ratios")
    weights = to_matrix(brands["features"]).copy()
    for _ in range(params.n_epochs):
        build_equations = partial(_build_brand_equations, weights, params.penalty)
        sums = share_lists.mapInArrow(
            build_equations, "slot long, n_shares long, equations array<double>"
        )
        solutions = solve_partial_equations(
            sums.withColumn("part", spark_partition_id()),
            "slot",
            n_tasks,
            params.penalty,
        ).toArrow()
        weights[solutions["slot"].to_numpy()] = to_matrix(solutions["features"])
    brands = brands.drop_columns("features").append_column(
        "features", from_matrix(weights)
    )
    return solve_share_lists(users, weights, params.penalty), spark.createDataFrame(
        brands
    ).coalesce(1)


def _build_brand_equations(
    brands: np.ndarray, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Solve a partition's user factors, then sum ``P' [P | r]`` per brand over rows ``[user features | rating]``."""
    n_brands, n_factors = brands.shape
    equations = np.zeros((n_brands, n_factors, n_factors + 1))
    n_shares = np.zeros(n_brands, np.int64)
    for batch in batches:
        user_features = solve_batch_features(
            brands, batch["slots"], batch["ratios"], penalty
        )
        slots = flatten_values(batch["slots"]).to_numpy()
        ratings = flatten_values(batch["ratios"]).to_numpy()
        user_idx = np.repeat(np.arange(len(batch)), list_lengths(batch["slots"]))
        rated_slots, counts = np.unique(slots, return_counts=True)
        n_shares[rated_slots] += counts
        for slot, rating_idx in zip(
            rated_slots, np.split(np.argsort(slots, kind="stable"), np.cumsum(counts))
        ):
            rater_features = user_features[user_idx[rating_idx]]
            equations[slot, :, :-1] += rater_features.T @ rater_features
            equations[slot, :, -1] += ratings[rating_idx] @ rater_features
    if len(rated_slots := np.flatnonzero(n_shares)):
        sums = from_matrix(equations[rated_slots].reshape(len(rated_slots), -1))
        yield pa.record_batch(
            {"slot": rated_slots, "n_shares": n_shares[rated_slots], "equations": sums}
        )
