"""Training without reshuffling the ratings, for brand factors small enough to broadcast.

Ratings are partitioned by user once. In each epoch, a task updates its own users and aggregates its
ratings' contributions per brand. Only these partial sums, whose size is independent of the number of users
or ratings, leave the task. Popular brands cause no skew because their ratings are spread across all tasks.

Between epochs, each batch of users stays serialized as a single binary value. Spark caches and transfers it
as raw bytes, which is much cheaper than converting every user to a row and back. Each task has one
Python worker, which receives these values in small batches regardless of the partition size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import BinaryType, StructType

from dwellrank.functions.vectors import (
    flatten_values,
    from_matrix,
    list_lengths,
    to_matrix,
)
from dwellrank.model.factors import BRAND_SIDE, USER_SIDE
from dwellrank.model.problem import FitMetrics, TrainingProblem
from dwellrank.session import configured, task_count
from dwellrank.sources.scratch import checkpoint

# Limits recomputation to this many epochs when an executor is lost.
_CHECKPOINT_EVERY = 10

# Approximate number of partial sums merged by each node of the tree aggregation.
_FAN_IN = 16

_RATINGS_PER_TASK = 1_000_000
# Each epoch, a task emits two sums per brand weight. Large models use fewer tasks to keep this under a byte per rating.
_RATINGS_PER_WEIGHT = 16

# Spark's default Arrow batch size of 10,000 rows would send a worker all of its task's serialized users at once.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}

_RATING_COLUMNS = ("slots", "ratios")
_EPOCH_OUTPUT_SCHEMA = StructType().add("users", BinaryType()).add("sums", BinaryType())


class BroadcastSolver:
    """Trains on cached user batches. ``brands`` holds the initial brand factors; the caller must check its size."""

    def __init__(
        self, problem: TrainingProblem, brands: pa.Table, n_tasks: int | None = None
    ) -> None:
        self._problem = problem
        self._spark = problem.ratings.sparkSession
        self._brands = brands
        self._brand_weights = to_matrix(brands["features"])
        self._n_ratings = int(brands["n_ratings"].to_numpy().sum())
        self._n_tasks = n_tasks or task_count(
            self._spark, self._n_ratings, fewest=25_000, most=_RATINGS_PER_TASK
        )
        max_per_task = max(
            _RATINGS_PER_TASK, _RATINGS_PER_WEIGHT * self._brand_weights.size
        )
        self._n_later_tasks = n_tasks or task_count(
            self._spark, self._n_ratings, fewest=25_000, most=max_per_task
        )
        users = self._user_rows()
        self._user_schema = users.drop(*_RATING_COLUMNS).schema
        self._state = users
        self._n_epochs = 0
        self._settings = ExitStack()
        self._settings.enter_context(configured(self._spark, _SMALL_BATCH_CONF))

    def _user_rows(self) -> DataFrame:
        """Initialize users and collect their ratings into arrays, bounded in length by the validated brand count."""
        by = self._problem.by
        slots = self._brands.select([*by, "id"]).append_column(
            "slot", pa.array(range(len(self._brands)), pa.int32())
        )
        slots = self._spark.createDataFrame(slots).withColumnRenamed("id", "brand_cd")
        users = (
            self._problem.ratings.join(broadcast(slots), [*by, "brand_cd"])
            .repartition(self._n_tasks, *by, "userid")
            .groupBy(*by, col("userid").alias("id"))
            .agg(
                expr("count(*) AS n_ratings"),
                expr("sort_array(collect_list((slot, staytime_ratio))) AS rated"),
            )
            .selectExpr(
                *by,
                "id",
                "n_ratings",
                "rated.slot AS slots",
                "rated.staytime_ratio AS ratios",
            )
        )
        return self._problem.at_start(users, USER_SIDE)

    def step(self) -> FitMetrics:
        """Run one epoch and return the fit metrics for the weights before the update."""
        previous_state = self._state
        shared_weights = self._spark.sparkContext.broadcast(self._brand_weights)
        users = previous_state
        if self._n_epochs and self._n_later_tasks < self._n_tasks:
            users, self._n_tasks = (
                previous_state.coalesce(self._n_later_tasks),
                self._n_later_tasks,
            )
        updated = users.mapInArrow(
            partial(_run_partition_epoch, shared_weights), _EPOCH_OUTPUT_SCHEMA
        )
        self._state = (
            checkpoint(updated)
            if self._n_epochs % _CHECKPOINT_EVERY == 0
            else updated.persist()
        )
        self._n_epochs += 1
        try:
            sums = self._add_up(
                self._state.selectExpr("sums").filter("sums IS NOT NULL")
            )
        finally:
            previous_state.unpersist()
            shared_weights.unpersist()

        (total_fit, squared_error, user_penalty), (observed, predicted) = _split_sums(
            sums, self._brand_weights.shape
        )
        shrinkage = self._brands["shrinkage"].to_numpy()
        brand_penalty = shrinkage @ np.square(self._brand_weights).sum(axis=1)
        self._brand_weights = _multiplicative_update(
            self._brand_weights.T, observed, predicted, shrinkage
        ).T
        return FitMetrics(
            self._n_ratings,
            float(total_fit),
            float(squared_error),
            float(user_penalty + brand_penalty),
        )

    def factors(self) -> DataFrame:
        """Return the current factor table. It must be materialized before the next ``step`` or ``close``."""
        users = self._state.mapInArrow(_extract_user_factors, self._user_schema)
        brands = self._brands.drop_columns("features").append_column(
            "features", from_matrix(self._brand_weights)
        )
        brands = self._spark.createDataFrame(brands).coalesce(1)
        combined = users.withColumn("side", lit(USER_SIDE)).unionByName(
            brands.withColumn("side", lit(BRAND_SIDE))
        )
        return self._problem.as_factors(combined)

    def close(self) -> None:
        self._settings.close()
        self._state.unpersist()

    def _add_up(self, sums: DataFrame) -> np.ndarray:
        n_rows = self._n_tasks
        while n_rows > _FAN_IN:
            n_rows = math.ceil(n_rows / _FAN_IN)
            sums = sums.repartition(n_rows).mapInArrow(
                _merge_partial_sums, "sums binary"
            )
        return sum(np.frombuffer(row.sums) for row in sums.collect())


def _multiplicative_update(
    weights: np.ndarray,
    wanted: np.ndarray,
    predicted: np.ndarray,
    shrinkage: np.ndarray,
) -> np.ndarray:
    """Apply the multiplicative update to matrices of shape ``(n_factors, n_ids)``.

    ``wanted`` and ``predicted`` are the sums of observed and predicted ratings, weighted by the other side's factors.
    """
    denominator = predicted + shrinkage * weights
    return np.divide(
        weights * wanted, denominator, out=weights.copy(), where=denominator != 0
    )


def _split_sums(
    sums: np.ndarray, brand_shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Split ``sums`` into views of (total fit, squared error, user penalty) and (observed, predicted) brand sums."""
    n_brands, n_factors = brand_shape
    return sums[:3], sums[3:].reshape(2, n_factors, n_brands)


def _run_partition_epoch(
    shared_weights: Broadcast, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one epoch on a partition. Yield its updated users as serialized batches, then one row of partial sums."""
    brand_weights = shared_weights.value
    sums = np.zeros(3 + 2 * brand_weights.size)
    null_column = pa.nulls(1, pa.binary())
    for users in _deserialize_users(rows):
        yield pa.record_batch(
            {
                "users": _serialize_users(_update_users(users, brand_weights, sums)),
                "sums": null_column,
            }
        )
    yield pa.record_batch({"users": null_column, "sums": [sums.tobytes()]})


def _update_users(
    batch: pa.RecordBatch, brand_weights: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    """Return the batch with updated user features, adding its metrics and brand contributions to ``sums`` in place."""
    n_brands, n_factors = brand_weights.shape
    metric_sums, (brand_observed, brand_predicted) = _split_sums(
        sums, brand_weights.shape
    )
    users = np.ascontiguousarray(to_matrix(batch["features"]).T)
    brands = np.ascontiguousarray(brand_weights.T)
    shrinkage = batch["shrinkage"].to_numpy()
    user_idx = np.repeat(np.arange(len(batch)), list_lengths(batch["slots"]))
    brand_idx = flatten_values(batch["slots"]).to_numpy().astype(np.intp)
    ratings = flatten_values(batch["ratios"]).to_numpy()

    predictions = sum(
        users[factor][user_idx] * brands[factor][brand_idx]
        for factor in range(n_factors)
    )
    metric_sums += (
        predictions.sum(),
        np.square(ratings - predictions).sum(),
        shrinkage @ np.square(users).sum(axis=0),
    )
    user_observed, user_predicted = np.empty((2, *users.shape))
    for factor in range(n_factors):
        user_weight = users[factor][user_idx]
        brand_weight = brands[factor][brand_idx]
        user_observed[factor] = np.bincount(user_idx, brand_weight * ratings)
        user_predicted[factor] = np.bincount(user_idx, brand_weight * predictions)
        brand_observed[factor] += np.bincount(
            brand_idx, user_weight * ratings, n_brands
        )
        brand_predicted[factor] += np.bincount(
            brand_idx, user_weight * predictions, n_brands
        )

    features = from_matrix(
        _multiplicative_update(users, user_observed, user_predicted, shrinkage).T
    )
    return batch.set_column(
        batch.schema.get_field_index("features"), "features", features
    )


def _serialize_users(users: pa.RecordBatch) -> pa.Array:
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, users.schema) as writer:
        writer.write_batch(users)
    return pa.array([stream.getvalue().to_pybytes()])


def _deserialize_users(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield deserialized user batches. The first epoch's input is not yet serialized and is passed through."""
    for batch in rows:
        if "users" in batch.schema.names:
            for serialized in batch["users"]:
                if serialized.is_valid:
                    yield from pa.ipc.open_stream(serialized.as_buffer())
        elif len(batch):
            yield batch


def _extract_user_factors(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        users.drop_columns(list(_RATING_COLUMNS)) for users in _deserialize_users(rows)
    )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(sums.as_py()) for batch in batches for sums in batch["sums"]
    )
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"sums": [total.tobytes()]})
