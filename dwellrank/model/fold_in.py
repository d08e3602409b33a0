"""Solve for one side's features with the other side fixed, e.g. to fold in users outside the training set."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    xxhash64,
)

from dwellrank.errors import NotConvergedError
from dwellrank.functions.vectors import (
    flatten_values,
    from_matrix,
    list_lengths,
    to_matrix,
)
from dwellrank.model.factors import FactorModel
from dwellrank.model.search import VectorTable
from dwellrank.operators.skew import lookup_join

# A solution is optimal if no zero weight has a negative gradient above this fraction of the largest initial gradient.
_TOLERANCE = 1e-9
# Minimum ridge term, as a fraction of the trace. Keeps the equations non-singular when the penalty is zero.
_MIN_SHRINKAGE = 1e-12
# Iteration limit for the active-set method, which typically needs about one step per factor.
_STEPS_PER_FACTOR = 50
# Block pivoting usually converges in a few steps but can cycle. Fall back to the active-set method after this many.
_EXCHANGES = 10
_FAN_IN = 256

# Problems of equal size are solved together, in batches of about this many shares.
_SHARES_PER_STACK = 8192


def fold_in(
    model: FactorModel, shares: DataFrame, brands_per_group: int = 8192
) -> DataFrame:
    """Return ``(userid, n_shares, features)`` with non-negative features minimizing the training loss on ``shares``.

    Shares for brands missing from the model are ignored.
    """
    brands = VectorTable(model.brands, "brand_cd", model.size.n_brands)
    return least_squares(
        shares, "userid", brands, model.params.penalty, brands_per_group
    )


def least_squares(
    shares: DataFrame,
    key: str,
    fixed: VectorTable,
    penalty: float,
    group_size: int = 8192,
) -> DataFrame:
    """Return ``(key, n_shares, features)`` minimizing the loss, given the other side's ``fixed`` features.

    Each key is a small least-squares problem. Up to ``group_size`` fixed vectors are broadcast, so no features are
    shuffled. Above that, a key's normal equations are partially aggregated over groups of about that size and then
    tree-aggregated, which bounds a task's memory use for any single key.
    """
    features = fixed.rows.select(fixed.key, "features")
    if 0 < fixed.n_rows <= group_size:
        collected = features.toArrow().sort_by(fixed.key)
        return solve_share_lists(
            collect_share_lists(shares, key, collected.select([fixed.key])),
            to_matrix(collected[1]),
            penalty,
        )
    n_groups = math.ceil(max(1, fixed.n_rows) / group_size)
    sums = (
        lookup_join(shares, features, fixed.key)
        .groupBy(key, pmod(xxhash64(fixed.key), lit(n_groups)).alias("part"))
        .agg(
            F.count("*").alias("n_shares"),
            expr("collect_list(array_append(features, staytime_ratio)) AS terms"),
        )
        .select(
            key,
            "part",
            "n_shares",
            arrow_udf(_normal_equations, "array<double>")("terms").alias("equations"),
        )
    )
    return solve_partial_equations(sums, key, n_groups, penalty)


def solve_partial_equations(
    sums: DataFrame, key: str, n_parts: int, penalty: float
) -> DataFrame:
    """Tree-aggregate ``(key, part, n_shares, equations)`` by key and solve, returning ``(key, n_shares, features)``."""
    sum_expr = "reduce(parts, array_repeat(0D, size(parts[0])), (sum, one) -> zip_with(sum, one, (a, b) -> a + b))"
    while n_parts > 1:
        n_parts = math.ceil(n_parts / _FAN_IN)
        sums = (
            sums.groupBy(key, (col("part") % n_parts).alias("part"))
            .agg(
                F.sum("n_shares").alias("n_shares"),
                collect_list("equations").alias("parts"),
            )
            .withColumn("equations", expr(sum_expr))
        )
    solution = arrow_udf(_solve_active_set, "array<double>")(
        "equations", col("n_shares") * float(penalty)
    )
    return sums.select(key, "n_shares", solution.alias("features"))


def collect_share_lists(shares: DataFrame, key: str, fixed_ids: pa.Table) -> DataFrame:
    """Group shares into ``(key, n_shares, slots, ratios)``, where ``slots`` are row indices into ``fixed_ids``."""
    slots = fixed_ids.append_column("slot", pa.array(range(len(fixed_ids)), pa.int32()))
    return (
        shares.join(
            broadcast(shares.sparkSession.createDataFrame(slots)),
            fixed_ids.column_names,
        )
        .groupBy(key)
        .agg(
            expr("count(*) AS n_shares"),
            expr("sort_array(collect_list((slot, staytime_ratio))) AS rated"),
        )
        .selectExpr(
            key, "n_shares", "rated.slot AS slots", "rated.staytime_ratio AS ratios"
        )
    )


def solve_share_lists(
    share_lists: DataFrame, fixed: np.ndarray, penalty: float
) -> DataFrame:
    """Replace the arrays from ``collect_share_lists`` with fitted ``features``. ``fixed`` has one row per slot."""

    @arrow_udf("array<double>")
    def solve_features(slots: pa.Array, ratios: pa.Array) -> pa.Array:
        return from_matrix(solve_batch_features(fixed, slots, ratios, penalty))

    return share_lists.withColumn("features", solve_features("slots", "ratios")).drop(
        "slots", "ratios"
    )


def solve_batch_features(
    fixed: np.ndarray, slots: pa.Array, ratios: pa.Array, penalty: float
) -> np.ndarray:
    """Return the features that minimize the loss for each row in a batch of ``collect_share_lists`` output."""
    flat_slots = flatten_values(slots).to_numpy()
    flat_ratios = flatten_values(ratios).to_numpy()
    features = np.empty((len(slots), fixed.shape[1]))
    for list_idx, value_idx in _batch_by_length(list_lengths(slots)):
        features[list_idx] = _solve_block_pivoting(
            fixed[flat_slots[value_idx]],
            flat_ratios[value_idx][:, :, None],
            penalty * value_idx.shape[1],
        )
    return features


def _batch_by_length(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-limited batches of equal-length lists as (list indices, value indices with one row per list)."""
    offsets = np.cumsum(counts) - counts
    for count in np.unique(counts):
        list_idx = np.flatnonzero(counts == count)
        batch_size = math.ceil(_SHARES_PER_STACK / count)
        for batch in np.split(list_idx, range(batch_size, len(list_idx), batch_size)):
            yield batch, offsets[batch, None] + np.arange(count)


def _normal_equations(terms: pa.Array) -> pa.Array:
    """Compute ``Q' [Q | r]`` per key from rows ``[fixed features | share]``, batching keys with equal row counts."""
    rows = to_matrix(flatten_values(terms))
    equations = np.empty((len(terms), rows.shape[1] - 1, rows.shape[1]))
    for list_idx, value_idx in _batch_by_length(list_lengths(terms)):
        stacked = rows[value_idx]
        equations[list_idx] = stacked[:, :, :-1].transpose(0, 2, 1) @ stacked
    return from_matrix(equations.reshape(len(terms), -1))


def _solve_block_pivoting(
    design: np.ndarray, shares: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Solve non-negative ridge problems by block pivoting. Unconverged problems fall back to ``_solve_active_set``.

    With fewer shares than factors, each step solves the smaller dual system, which has one unknown per share.
    """
    n_problems, n_shares, n_factors = design.shape
    ridge = np.maximum(
        shrinkage, _MIN_SHRINKAGE * np.square(design).sum(axis=(1, 2), keepdims=True)
    )
    neg_gradient = design.transpose(0, 2, 1) @ shares
    tol = _TOLERANCE * np.abs(neg_gradient).max(axis=1, keepdims=True)
    solutions = np.empty((n_problems, n_factors))
    pending = np.arange(n_problems)
    for _ in range(_EXCHANGES if shrinkage else 0):
        free = neg_gradient > tol
        free_design = design * free.transpose(0, 2, 1)
        free_design_t = free_design.transpose(0, 2, 1)
        if n_shares < n_factors:
            kernel = free_design @ design.transpose(0, 2, 1)
            weights = free_design_t @ np.linalg.solve(
                kernel + ridge * np.eye(n_shares), shares
            )
        else:
            weights = np.linalg.solve(
                free_design_t @ free_design + ridge * np.eye(n_factors),
                free_design_t @ shares,
            )
        neg_gradient = design.transpose(0, 2, 1) @ (shares - design @ weights)
        optimal = np.where(
            free,
            (weights >= 0) & (np.abs(neg_gradient - ridge * weights) <= tol),
            neg_gradient <= tol,
        ).all(axis=(1, 2))
        solutions[pending] = np.where(free, weights, 0.0)[:, :, 0]
        if optimal.all():
            return solutions
        problems = pending, design, shares, ridge, tol, neg_gradient
        pending, design, shares, ridge, tol, neg_gradient = (
            array[~optimal] for array in problems
        )
    equations = (
        design.transpose(0, 2, 1) @ np.concatenate([design, shares], axis=2)
    ).reshape(len(pending), -1)
    solutions[pending] = to_matrix(
        _solve_active_set(from_matrix(equations), pa.array(ridge.ravel()))
    )
    return solutions


def _solve_active_set(equations: pa.Array, shrinkage: pa.Array) -> pa.Array:
    """Solve a batch of non-negative ridge problems with a vectorized Lawson-Hanson active-set method."""
    flat_equations = to_matrix(equations)
    n_factors = math.isqrt(flat_equations.shape[1])
    system = flat_equations.reshape(-1, n_factors, n_factors + 1)
    identity = np.eye(n_factors)
    ridge = np.maximum(
        shrinkage.to_numpy(), _MIN_SHRINKAGE * np.trace(system, axis1=1, axis2=2)
    )
    gram, target = system[:, :, :-1] + ridge[:, None, None] * identity, system[:, :, -1]

    solutions, pending = np.zeros_like(target), np.arange(len(target))
    weights, free = np.zeros_like(target), np.zeros(target.shape, bool)
    for _ in range(_STEPS_PER_FACTOR * n_factors):
        # Step toward the free set's unconstrained optimum. If a weight reaches zero first, stop and fix it at zero.
        free_gram = np.where(free[:, :, None] & free[:, None, :], gram, identity)
        candidate = np.linalg.solve(free_gram, (target * free)[:, :, None])[:, :, 0]
        max_step = np.divide(
            weights,
            weights - candidate,
            out=np.ones_like(candidate),
            where=candidate < 0,
        )
        step = max_step.min(axis=1, keepdims=True)
        free &= (candidate >= 0) | (max_step > step)
        weights = np.maximum(weights + step * (candidate - weights), 0.0) * free
        # Where that optimum is feasible, free the constrained weight with the steepest descent.
        feasible = (candidate >= 0).all(axis=1)
        neg_gradient = np.where(
            free, 0.0, target - np.einsum("uij,uj->ui", gram, weights)
        )
        improvable = neg_gradient.max(axis=1) > _TOLERANCE * np.abs(target).max(axis=1)
        free[np.arange(len(free)), neg_gradient.argmax(axis=1)] |= feasible & improvable

        solutions[pending] = weights
        unsolved = improvable | ~feasible
        if not unsolved.any():
            return from_matrix(solutions)
        pending, gram, target, weights, free = (
            array[unsolved] for array in (pending, gram, target, weights, free)
        )
    raise NotConvergedError(
        f"{len(pending)} least-squares problems did not reach their optimum"
    )
