"""Sparse linear models over hashed text features: bounded sampling, the feature matrix and the optimizer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, size, xxhash64

from dwellrank.llm.arrays import (
    to_list_array,
    flatten_with_offsets,
    offsets_to_row_indices,
)
from dwellrank.llm.corpus import staged, select_texts
from dwellrank.llm.words import map_text


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with ``(row, column, value)`` entries sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, n_rows: int, rows: np.ndarray, columns: np.ndarray) -> SparseRows:
        """Build a count matrix from ``(row, column)`` occurrences."""
        packed_indices, counts = np.unique(rows << 32 | columns, return_counts=True)
        return cls(n_rows, packed_indices >> 32, packed_indices & 0xFFFFFFFF, counts)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )

    def between(self, start: int, end: int) -> SparseRows:
        entries = slice(*np.searchsorted(self.rows, (start, end)))
        return SparseRows(
            end - start,
            self.rows[entries] - start,
            self.columns[entries],
            self.values[entries],
        )


@dataclass(frozen=True)
class SampleBounds:
    """Training sample limits: the maximum number of documents and an approximate cap on total matrix entries."""

    documents: int = 30_000
    entries: int = 5_000_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for a bounded sample of ``(doc_id, label)`` rows, small enough to broadcast."""
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        bounds.documents
    )
    return select_texts(docs).join(broadcast(sampled_labels), "doc_id")


def collect_examples(
    examples: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    bounds: SampleBounds,
) -> tuple[SparseRows, np.ndarray]:
    """Collect the feature matrix and labels of ``(doc_id, text, label)`` rows in deterministic pseudorandom order.

    Features are computed on the executors. If they exceed ``bounds``, rows are uniformly downsampled before collection.
    """

    def featurize_to_struct(texts: pa.Array) -> pa.Array:
        matrix = featurize(texts)
        offsets = np.searchsorted(matrix.rows, np.arange(matrix.n_rows + 1))
        fields = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
        return pa.StructArray.from_arrays(
            [to_list_array(field, offsets) for field in fields], ["columns", "values"]
        )

    features = map_text(
        featurize_to_struct, "columns array<int>, values array<float>"
    ).alias("features")
    sample_key = (xxhash64("doc_id", "text", "label") / 2.0**64 + 0.5).alias("lot")
    n_entries = F.sum(size("features.values"))
    featurized = staged(
        examples.select(sample_key, "label", features),
        rows=count("*"),
        entries=n_entries,
    )
    downsample_factor = max(
        1,
        featurized.measures["rows"] / bounds.documents,
        (featurized.measures["entries"] or 0) / bounds.entries,
    )
    sample = featurized.rows.filter(col("lot") <= 1 / downsample_factor).dropDuplicates(
        ["lot"]
    )
    table = sample.select("lot", "label", "features.*").toArrow().sort_by("lot")
    featurized.discard()
    (columns, offsets), (values, _) = flatten_with_offsets(
        table["columns"]
    ), flatten_with_offsets(table["values"])
    return (
        SparseRows(len(table), offsets_to_row_indices(offsets), columns, values),
        table["label"].to_numpy(),
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def adam(
    gradient_fn: Callable[[np.ndarray, int], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize with Adam (Kingma and Ba, 2015), with linear learning rate decay and ``lowest`` as a lower bound."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = gradient_fn(params, step)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.001 * (grad * grad - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        params = np.maximum(
            params - rate * (1 - (step - 1) / steps) * direction, lowest
        )
    return params
