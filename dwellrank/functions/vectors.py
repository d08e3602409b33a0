"""Operations on dense vectors stored as ``array<double>`` columns, for Spark expressions and Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, expr, sqrt, transform


def dot(left_col: str, right_col: str, dim: int) -> Column:
    """Return the dot product of two vector columns with at most ``dim`` elements, or null if either is null.

    The sum is unrolled because higher-order functions do not support whole-stage code generation.
    """
    terms = " + ".join(
        f"coalesce(get({left_col}, {i}) * get({right_col}, {i}), 0D)"
        for i in range(dim)
    )
    return expr(f"if({left_col} IS NULL OR {right_col} IS NULL, NULL, {terms})")


def scale_vector(vector_col: str, factor: float) -> Column:
    return transform(vector_col, lambda weight: weight * factor)


def with_unit_vector(df: DataFrame, dim: int) -> DataFrame:
    """Add the L2 norm (``length``) and unit vector (``direction``) of the non-negative ``features`` column.

    Both are null for a zero vector. Dividing by the largest weight first prevents underflow when squaring tiny weights.
    """
    return (
        df.withColumn("peak", array_max("features"))
        .withColumn(
            "direction",
            expr("if(peak > 0, transform(features, weight -> weight / peak), NULL)"),
        )
        .withColumn("length", sqrt(dot("direction", "direction", dim)))
        .withColumn(
            "direction", expr("transform(direction, weight -> weight / length)")
        )
        .withColumn("length", expr("length * peak"))
        .drop("peak")
    )


def vector_sum(vector_col: str, dim: int, weight: str = "1") -> Column:
    """Aggregate the element-wise sum of ``weight * vector_col``, with map-side partial aggregation like any sum."""
    return expr(
        "array("
        + ", ".join(f"sum({weight} * {vector_col}[{i}])" for i in range(dim))
        + ")"
    )


def flatten_values(list_array: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Flatten a list column into a single array in row order."""
    return (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    ).flatten()


def list_lengths(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return np.diff(list_array.offsets.to_numpy()).astype(np.int64)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return flatten_values(vectors).to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def sparse_gram_matrix(
    rows: np.ndarray, cols: np.ndarray, values: np.ndarray, chunk_size: int = 1024
) -> np.ndarray:
    """Compute pairwise row dot products of a sparse COO matrix, densifying only ``chunk_size`` columns at a time."""
    n_rows = rows.max() + 1
    is_shared = np.bincount(cols)[cols] > 1
    gram = np.diag(np.bincount(rows, np.where(is_shared, 0.0, values * values)))
    order = np.flatnonzero(is_shared)[np.argsort(cols[is_shared], kind="stable")]
    shared_cols, dense_cols = np.unique(cols[order], return_inverse=True)
    for start in range(0, len(shared_cols), chunk_size):
        entries = slice(*np.searchsorted(dense_cols, [start, start + chunk_size]))
        dense = np.zeros((n_rows, min(chunk_size, len(shared_cols) - start)))
        dense[rows[order[entries]], dense_cols[entries] - start] = values[
            order[entries]
        ]
        gram += dense @ dense.T
    return gram


def top_k_per_row(
    scores: np.ndarray, k: int, above: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (rows, columns, values) of each row's top ``k`` scores exceeding ``above``. Ties favor lower columns."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_higher = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_higher.sum(axis=1, keepdims=True, dtype=np.int32)
    is_top_k = is_higher | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
    rows, cols = np.nonzero(is_top_k & (scores > above))
    return rows, cols, scores[rows, cols]
