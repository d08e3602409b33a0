"""Bin-pack tokenized documents into as few training sequences as possible.

A sequence holds at most two *large* pieces (longer than a third of the capacity), so placing them is a matching
problem: in descending order of length, each is paired with the largest remaining one that fits. Smaller pieces are
then placed by best-fit decreasing, starting a new sequence when no gap is large enough.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram, which has at most
``capacity`` rows regardless of corpus size. The plan is a list of *runs*, such as "assign the next 5,000 pieces of
length 300 to sequences 70 to 2,569, two per sequence". Each piece is joined to its run by its rank among pieces of
the same length. The result is identical to packing all pieces on a single machine.

A null or empty text produces a one-token piece. Duplicate rows are all packed. Ties in length are broken by a hash
of ``(doc_id, piece)``, so the result does not depend on the partitioning.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from dwellrank.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    offsets_to_positions,
)
from dwellrank.llm.corpus import staged, select_texts
from dwellrank.llm.tokenizing import TextEncoder, compute_checksums
from dwellrank.session import inline_rows

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
_RUNS_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Tokenize documents, splitting only those longer than ``capacity``.

    Returns ``(doc_id, piece, start, length, ids_crc32, ids)``.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encoder.encode(batches):
            doc_piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_idx = offsets_to_row_indices(doc_piece_offsets)
            piece_idx = offsets_to_positions(doc_piece_offsets)
            piece_bounds = np.append(
                offsets[doc_idx] + piece_idx * capacity, len(token_ids)
            )
            piece_tokens = to_list_array(token_ids, piece_bounds)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_bounds),
                    "ids_crc32": compute_checksums(piece_tokens),
                    "ids": piece_tokens,
                }
            )

    return select_texts(docs).mapInArrow(split_batches, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``split_into_pieces``.

    Drop ``ids`` from the input to compute only the layout.
    """
    spark = pieces.sparkSession
    payload = struct(pieces.drop("sequence_id", "offset").columns).alias("carried")
    staged_df = staged(
        pieces.select("length", xxhash64("doc_id", "piece").alias("lot"), payload)
    ).rows
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have between 1 and {capacity} tokens"
        )

    runs = broadcast(inline_rows(spark, _RUNS_SCHEMA, plan_runs(histogram, capacity)))
    counts = broadcast(
        inline_rows(spark, "length long, n_pieces long", list(histogram.items()))
    )
    assigned = (
        _rank_within_length(staged_df.join(counts, "length"))
        .join(runs, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "carried.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(parts.ids) ids",
        "parts.doc_id doc_ids",
        "parts.offset offsets",
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Compute the packing runs for a length histogram. There are at most about ``capacity * log(capacity)`` runs."""
    plan = _PackingPlan(histogram, capacity)
    plan.match_large_pieces()
    for length in sorted(histogram, reverse=True):
        plan.fill_gaps(length)
    return plan.runs


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length.

    To limit skew, a length with n pieces is salted into sqrt(n) buckets of about sqrt(n) rows.
    """
    salted = pieces.withColumn("part", pmod("lot", ceil(sqrt("n_pieces"))))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    bucket_offsets = (
        salted.groupBy("length", "part")
        .count()
        .withColumn("earlier", running_total - col("count"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "part").orderBy("lot")) - 1
    )
    return salted.join(bucket_offsets, ["length", "part"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.runs: list[tuple[int, ...]] = []
        self._histogram = histogram
        self._capacity = capacity
        self._left = dict(histogram)
        self._n_sequences = 0
        # Sorted (gap, first sequence, number of sequences): ranges of sequences with the same remaining capacity.
        self._gaps: list[tuple[int, int, int]] = []

    def match_large_pieces(self) -> None:
        pending = sorted(length for length in self._left if 3 * length > self._capacity)
        while pending:
            length = pending.pop()
            if 2 * length <= self._capacity and self._left[length] > 1:
                self._open(self._left[length] // 2, length, length)
            while self._left[length] and (
                n_candidates := bisect_right(pending, self._capacity - length)
            ):
                paired_length = pending[n_candidates - 1]
                self._open(
                    min(self._left[length], self._left[paired_length]),
                    length,
                    paired_length,
                )
                if not self._left[paired_length]:
                    del pending[n_candidates - 1]
            if self._left[length]:
                self._open(self._left[length], length)

    def fill_gaps(self, length: int) -> None:
        while n_remaining := self._left[length]:
            best_fit_idx = bisect_left(self._gaps, (length,))
            if best_fit_idx == len(self._gaps):
                self._open(-(-n_remaining // (self._capacity // length)))
            gap, first_sequence, n_available = self._gaps.pop(best_fit_idx)
            # Placing a piece shrinks the gap, so it remains the best fit for as many pieces as it can hold.
            per_sequence = min(gap // length, n_remaining)
            n_used = min(n_available, n_remaining // per_sequence)
            self._place(length, per_sequence, first_sequence, n_used, gap)
            insort(self._gaps, (gap - per_sequence * length, first_sequence, n_used))
            if n_used < n_available:
                insort(self._gaps, (gap, first_sequence + n_used, n_available - n_used))

    def _open(self, n_sequences: int, *lengths: int) -> None:
        first_sequence = self._n_sequences
        gap = self._capacity
        for length in lengths:
            self._place(length, 1, first_sequence, n_sequences, gap)
            gap -= length
        insort(self._gaps, (gap, first_sequence, n_sequences))
        self._n_sequences += n_sequences

    def _place(
        self,
        length: int,
        per_sequence: int,
        first_sequence: int,
        n_sequences: int,
        gap: int,
    ) -> None:
        rank = self._histogram[length] - self._left[length]
        self.runs.append(
            (
                length,
                rank,
                rank + per_sequence * n_sequences,
                per_sequence,
                first_sequence,
                self._capacity - gap,
            )
        )
        self._left[length] -= per_sequence * n_sequences
