"""Compute exact audience overlap counts between brands.

A self-join of the user-brand table would emit a row for every pair of brands of every user, and
millions for one shared device. Instead, brands are indexed and grouped into blocks, and the co-occurrence matrix
is split into one tile per pair of blocks. Each task accumulates sparse counts for its tiles, and these partial
counts are summed in stripes of whole matrix rows. Filtering and ranking happen within each stripe, so only the
returned pairs are materialized as rows. This also limits skew: a user who has viewed every brand is spread
across all tiles, and a popular brand across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from dwellrank.functions.vectors import flatten_values, list_lengths
from dwellrank.operators.skew import lookup_join
from dwellrank.session import inline_rows, task_count
from dwellrank.settings import LIST_LENGTH
from dwellrank.sources.scratch import ScratchTable

# A matrix cell is packed into one integer: the row index in the high 32 bits, the column index in the low 32.
_HALF_BITS = 32

# A stripe is 2**5 consecutive rows of the matrix.
_STRIPE_BITS = 5

# These limits bound memory per task. Reaching them splits the work into more chunks; counts remain exact.
_CELLS_PER_CHUNK = 4_000_000
_MAX_COUNTERS = 8_000_000

_STRIPE_PARTS_SCHEMA = "stripe long, cells array<long>, counts array<long>, numbers array<long>, sizes array<long>"
_OVERLAPS_SCHEMA = (
    "number long, other_number long, n_common long, jaccard double, list_pos int"
)

_Counters = tuple[np.ndarray, np.ndarray]


def audience_overlaps(
    pairs: DataFrame,
    min_common: int = 1,
    min_users: int = 1,
    block_size: int = 1024,
    *,
    min_jaccard: float = 0.0,
    k: int | None = None,
) -> DataFrame:
    """Return ``(brand_cd, other_cd, n_users, n_other_users, n_common, jaccard, list_pos)`` per ordered brand pair.

    ``pairs`` is a materialized table of distinct ``(userid, brand_cd)``. Each brand needs at least ``min_users``
    users, and the pair must meet ``min_common`` and ``min_jaccard``. ``list_pos`` ranks a brand's neighbors by
    ``jaccard``, and ``k`` limits the result to the top ``k`` per brand.
    """
    brands, n_pairs = _index_brands(pairs, max(min_users, min_common), block_size)
    baskets = (
        lookup_join(pairs.select("userid", "brand_cd"), brands, "brand_cd")
        .repartition("userid")
        .groupBy("userid", "block")
        .agg(collect_list(struct("number", "n_users")).alias("brands"))
        .selectExpr(
            "userid", "block", "brands.number AS numbers", "brands.n_users AS sizes"
        )
    )
    other_baskets = baskets.toDF(
        "userid", "other_block", "other_numbers", "other_sizes"
    )
    n_partitions = task_count(
        pairs.sparkSession, n_pairs, fewest=25_000, most=5_000_000
    )
    overlaps = (
        baskets.join(other_baskets, "userid")
        .filter("block <= other_block")
        .repartition(n_partitions, "userid", "block", "other_block")
        .selectExpr(
            "numbers",
            "sizes",
            "other_numbers",
            "other_sizes",
            "block = other_block AS same_block",
        )
        .mapInArrow(_count_cooccurrences, _STRIPE_PARTS_SCHEMA)
        .groupBy("stripe")
        .applyInArrow(
            _make_stripe_reducer(min_common, min_jaccard, k or math.inf),
            _OVERLAPS_SCHEMA,
        )
    )
    brand_lookup = brands.select("number", "brand_cd", "n_users")
    other_brand_lookup = brand_lookup.toDF("other_number", "other_cd", "n_other_users")
    joined = lookup_join(
        lookup_join(overlaps, brand_lookup, "number"),
        other_brand_lookup,
        "other_number",
    )
    return joined.select(
        "brand_cd",
        "other_cd",
        "n_users",
        "n_other_users",
        "n_common",
        "jaccard",
        "list_pos",
    )


def _index_brands(
    pairs: DataFrame, min_users: int, block_size: int
) -> tuple[DataFrame, int]:
    """Assign consecutive indices to the brands with at least ``min_users`` users.

    Returns ``(brand_cd, n_users, number, block)`` and the number of rows these brands have in ``pairs``.
    """
    sizes = (
        pairs.groupBy("brand_cd")
        .agg(count("*").alias("n_users"))
        .filter(col("n_users") >= min_users)
    )
    # The IDs follow the sort order: the partition ID is in the high bits and the row offset in the low 33.
    sorted_brands = sizes.orderBy("brand_cd").withColumn(
        "id", monotonically_increasing_id()
    )
    scratch = ScratchTable(
        sorted_brands.withColumn("part", shiftright("id", 33)), n_pairs=F.sum("n_users")
    )
    partitions = sorted(scratch.rows.groupBy("part").count().collect())
    offsets = zip(
        (part for part, _ in partitions),
        accumulate((size for _, size in partitions), initial=0),
        strict=False,
    )
    indexed = scratch.rows.join(
        inline_rows(pairs.sparkSession, "part long, first long", list(offsets)), "part"
    )
    indexed = indexed.selectExpr(
        "brand_cd", "n_users", "first + id - shiftleft(part, 33) AS number"
    )
    return (
        indexed.withColumn("block", expr(f"number div {block_size:d}")),
        scratch.measures["n_pairs"] or 0,
    )


def coviewed_brands(
    pairs: DataFrame, k: int = LIST_LENGTH, min_common: int = 2
) -> DataFrame:
    """Return each brand's top ``k`` co-viewed brands, ranked by the Jaccard similarity of their audiences."""
    return audience_overlaps(pairs, min_common, k=k).select(
        "brand_cd", "list_pos", "other_cd", "n_common", "jaccard"
    )


def similar_brand_pairs(
    pairs: DataFrame, min_jaccard: float, min_users: int
) -> DataFrame:
    """Return ``(brand_a, brand_b, users_a, users_b, jaccard)`` for pairs meeting ``min_jaccard`` and ``min_users``."""
    overlaps = audience_overlaps(
        pairs, min_users=min_users, min_jaccard=min_jaccard
    ).filter("brand_cd < other_cd")
    return overlaps.selectExpr(
        "brand_cd AS brand_a",
        "other_cd AS brand_b",
        "n_users AS users_a",
        "n_other_users AS users_b",
        "jaccard",
    )


class _AudienceSizes:
    """Task-local lookup of audience sizes by brand index, populated as batches are read."""

    def __init__(self) -> None:
        self.of = np.zeros(0, np.int64)

    def note(self, batch: pa.RecordBatch, prefix: str = "") -> pa.RecordBatch:
        indices, sizes = (
            flatten_values(batch[prefix + name]).to_numpy()
            for name in ("numbers", "sizes")
        )
        self.of = np.pad(
            self.of, (0, max(0, indices.max(initial=0) + 1 - len(self.of)))
        )
        self.of[indices] = sizes
        return batch


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences in a task's baskets and emit both matrix triangles, one row per stripe in each batch."""
    sizes = _AudienceSizes()
    tracked_batches = (sizes.note(sizes.note(batch), "other_") for batch in batches)
    chunks = (
        np.unique(cells, return_counts=True)
        for batch in tracked_batches
        for cells in _iter_cell_chunks(batch)
    )
    for upper, counts in _accumulate_counters(chunks, _MAX_COUNTERS):
        cells, counts = _merge_counters(
            [(upper, counts), (upper << _HALF_BITS | upper >> _HALF_BITS, counts)]
        )
        stripes, starts = np.unique(
            cells >> (_HALF_BITS + _STRIPE_BITS), return_index=True
        )
        by_stripe = np.split(cells, starts[1:])
        indices = [
            pa.array(np.concatenate(np.divmod(packed, 2**_HALF_BITS)))
            .unique()
            .to_numpy()
            for packed in by_stripe
        ]
        if len(stripes):
            counters = {
                "stripe": stripes,
                "cells": by_stripe,
                "counts": np.split(counts, starts[1:]),
            }
            yield pa.record_batch(
                counters
                | {"numbers": indices, "sizes": [sizes.of[idx] for idx in indices]}
            )


def _make_stripe_reducer(
    min_common: int, min_jaccard: float, k: float
) -> Callable[..., Iterator[pa.RecordBatch]]:
    def reduce_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _AudienceSizes()
        tracked_batches = map(sizes.note, batches)
        partials = (
            (
                flatten_values(batch["cells"]).to_numpy(),
                flatten_values(batch["counts"]).to_numpy(),
            )
            for batch in tracked_batches
        )
        for cells, counts in _accumulate_counters(partials, math.inf):
            rows, cols = np.divmod(cells, 2**_HALF_BITS)
            jaccard = counts / (sizes.of[rows] + sizes.of[cols] - counts)
            selected = np.flatnonzero((counts >= min_common) & (jaccard >= min_jaccard))
            # Cells are sorted and brands are indexed in brand_cd order, so a stable sort breaks ties by brand_cd.
            selected = selected[np.lexsort((-jaccard[selected], rows[selected]))]
            ranks = (
                np.arange(len(selected))
                - np.searchsorted(rows[selected], rows[selected])
                + 1
            ).astype(np.int32)
            overlaps = pa.record_batch(
                {
                    "number": rows,
                    "other_number": cols,
                    "n_common": counts,
                    "jaccard": jaccard,
                }
            )
            yield overlaps.take(selected[ranks <= k]).append_column(
                "list_pos", pa.array(ranks[ranks <= k])
            )

    return reduce_stripe


def _iter_cell_chunks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the packed matrix cells to increment for a batch of basket pairs, in chunks of bounded size."""
    lengths = list_lengths(batch["numbers"])
    other_lengths = list_lengths(batch["other_numbers"])
    indices, other_indices = (
        flatten_values(batch[name]).to_numpy().astype(np.int64)
        for name in ("numbers", "other_numbers")
    )
    pair_counts = np.repeat(other_lengths, lengths)
    other_offsets = np.repeat(np.cumsum(other_lengths) - other_lengths, lengths)
    same_block = np.repeat(batch["same_block"].to_numpy(zero_copy_only=False), lengths)
    chunk_starts = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _CELLS_PER_CHUNK)) + 1
    )
    for chunk in np.split(np.arange(len(indices)), chunk_starts):
        repeats = pair_counts[chunk]
        shift = other_offsets[chunk] - (np.cumsum(repeats) - repeats)
        left = np.repeat(indices[chunk], repeats)
        right = other_indices[np.arange(repeats.sum()) + np.repeat(shift, repeats)]
        dedup_mask = (left < right) | ~np.repeat(same_block[chunk], repeats)
        yield (np.minimum(left, right) << _HALF_BITS | np.maximum(left, right))[
            dedup_mask
        ]


def _accumulate_counters(
    partials: Iterable[_Counters], max_counters: float
) -> Iterator[_Counters]:
    """Sum sparse counters, flushing early whenever the merged result exceeds ``max_counters`` cells."""
    pending: list[_Counters] = []
    for partial in partials:
        pending.append(partial)
        if sum(len(cells) for cells, _ in pending[1:]) > max(
            len(pending[0][0]), _CELLS_PER_CHUNK
        ):
            pending = [_merge_counters(pending)]
            if len(pending[0][0]) > max_counters:
                yield pending.pop()
    if pending:
        yield _merge_counters(pending)


def _merge_counters(partials: list[_Counters]) -> _Counters:
    cells, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[starts], np.add.reduceat(counts[order], starts)
