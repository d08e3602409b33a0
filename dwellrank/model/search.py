"""Exact maximum inner product search between a table of query vectors and a table of candidate vectors.

Both tables are hash-partitioned into blocks of bounded size. Each pair of blocks (a tile) is scored by
matrix multiplication within one task. Only the top k matches per query and tile are emitted, so the full
cross join is never written, shuffled or held in memory, and neither side has to be small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dwellrank.functions.scores import SCORE_SCALE
from dwellrank.functions.vectors import (
    top_k_per_row,
    flatten_values,
    list_lengths,
    to_matrix,
)
from dwellrank.session import task_count

BLOCK_ROWS_KEY = "spark.dwellrank.searchBlockRows"

# Per-tile size limits. More rows or exclusions add tiles; results are never truncated.
_BLOCK_ROWS = 50_000
_EXCLUSIONS_PER_BLOCK_ROW = 40

# When one side is small and cheap to replicate, the other is split into blocks as small as this.
_SMALL_BLOCK_ROWS = 4096
_TILES_PER_TASK = 12

# Score each tile in chunks that fit in the CPU cache.
_SCORES_PER_CHUNK = 100_000

_COPIES_PER_TASK = 2_000_000
_MAX_TASKS = 200_000


@dataclass(frozen=True)
class VectorTable:
    """A table of approximately ``n_rows`` rows with a string ``key`` column and a ``features`` vector.

    Two rows that both satisfy their table's ``barred`` predicate are never matched.
    """

    rows: DataFrame
    key: str
    n_rows: int
    barred: str = "false"


@dataclass(frozen=True)
class Exclusions:
    """Up to ``n_rows`` key pairs to exclude, using the key column names of the two ``VectorTable`` inputs.

    If ``score`` names a column, the pairs stay eligible and that column overrides their dot product.
    """

    rows: DataFrame
    n_rows: int
    score: str = ""


def find_top_matches(
    queries: VectorTable,
    candidates: VectorTable,
    k: int,
    exclusions: Exclusions | None = None,
    by: Sequence[str] = (),
    *,
    clip: bool = True,
    rounded: bool = False,
) -> DataFrame:
    """Return a superset of each query's top ``k`` matches as ``(*by, query key, candidate key, score)``.

    Each query gets up to ``k`` rows per candidate block; apply ``top_k`` for the final ranking. Rows only match
    within the same ``by`` group. ``clip`` clamps scores to [0, 1]. ``rounded`` rounds them like ``round_score``
    before comparison. Ties go to the smallest candidate key. If the exclusions provide score overrides, an
    additional ``observed`` column flags those pairs.
    """
    n_query_blocks, n_candidate_blocks = _choose_block_counts(
        queries, candidates, exclusions
    )
    query_block = f"pmod(xxhash64(seeker), {n_query_blocks}) AS seeker_block"
    candidate_block = (
        f"pmod(xxhash64(candidate), {n_candidate_blocks}) AS candidate_block"
    )
    inputs = [
        _replicate_side(
            queries, by, "seeker", n_candidate_blocks, "candidate_block"
        ).selectExpr("*", query_block),
        _replicate_side(
            candidates, by, "candidate", n_query_blocks, "seeker_block"
        ).selectExpr("*", candidate_block),
    ]
    if exclusions is not None:
        keys = (f"{queries.key} AS seeker", f"{candidates.key} AS candidate")
        pairs = exclusions.rows.selectExpr(
            *by, *keys, f"array({exclusions.score}) AS features"
        )
        inputs.append(pairs.selectExpr("*", query_block, candidate_block))
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, by, k, clip, rounded)

    n_tiles = n_query_blocks * n_candidate_blocks
    tile_id = f"int(seeker_block * {n_candidate_blocks} + candidate_block) AS tile"
    schema = combined.selectExpr(
        *by, "seeker", "candidate", "0D AS score", "false AS observed"
    ).schema.toNullable()
    n_tasks = task_count(combined.sparkSession, n_tiles, fewest=1, most=_TILES_PER_TASK)
    matches = (
        combined.selectExpr(tile_id, *by, "seeker", "candidate", "features", "barred")
        .repartitionById(min(n_tasks, _MAX_TASKS), "tile")
        .groupBy("tile", *by)
        .applyInArrow(search, schema)
        .toDF(*by, queries.key, candidates.key, "score", "observed")
    )
    return matches if exclusions and exclusions.score else matches.drop("observed")


def _replicate_side(
    side: VectorTable,
    by: Sequence[str],
    key_alias: str,
    n_copies: int,
    block_column: str,
) -> DataFrame:
    """Replicate one side's rows once per block of the other side, repartitioning first if the output is large."""
    df = side.rows.selectExpr(
        *by, f"{side.key} AS {key_alias}", "features", f"{side.barred} AS barred"
    )
    if side.n_rows * (n_copies - 1) > _COPIES_PER_TASK:
        df = df.repartition(
            min(math.ceil(side.n_rows * n_copies / _COPIES_PER_TASK), _MAX_TASKS),
            key_alias,
        )
    return df.selectExpr("*", f"explode(sequence(0, {n_copies - 1})) AS {block_column}")


def _choose_block_counts(
    queries: VectorTable, candidates: VectorTable, exclusions: Exclusions | None
) -> tuple[int, int]:
    """Return the query and candidate block counts, splitting the larger side further if more tiles are needed."""
    spark = queries.rows.sparkSession
    smaller_side_rows = min(queries.n_rows, candidates.n_rows)
    block_rows = min(
        int(spark.conf.get(BLOCK_ROWS_KEY, str(_BLOCK_ROWS))),
        max(_SMALL_BLOCK_ROWS, smaller_side_rows),
    )
    n_query_blocks = max(1, math.ceil(queries.n_rows / block_rows))
    n_candidate_blocks = max(1, math.ceil(candidates.n_rows / block_rows))
    n_pairs = queries.n_rows * candidates.n_rows
    n_tiles = task_count(spark, n_pairs, fewest=400_000, most=block_rows**2)
    if exclusions is not None:
        n_tiles = max(
            n_tiles,
            math.ceil(
                min(exclusions.n_rows, n_pairs)
                / (_EXCLUSIONS_PER_BLOCK_ROW * block_rows)
            ),
        )
    if queries.n_rows >= candidates.n_rows:
        return (
            max(n_query_blocks, math.ceil(n_tiles / n_candidate_blocks)),
            n_candidate_blocks,
        )
    return n_query_blocks, max(n_candidate_blocks, math.ceil(n_tiles / n_query_blocks))


def _search_tile(
    tile: pa.Table, by: Sequence[str], k: int, clip: bool, rounded: bool
) -> pa.Table:
    """Return the top ``k`` matches per query within one tile.

    Each input row holds a query vector, a candidate vector, or both keys for an exclusion or score override.
    """
    is_query = pc.is_null(tile["candidate"])
    is_candidate = pc.is_null(tile["seeker"])
    queries = tile.filter(is_query)
    candidates = tile.filter(is_candidate).sort_by("candidate")
    chunk_results = [
        (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0), np.empty(0, bool))
    ]
    if len(queries) and len(candidates):
        flat_indices, overrides = _get_score_overrides(
            tile.filter(pc.invert(pc.or_(is_query, is_candidate))), queries, candidates
        )
        row_mask = queries["barred"].to_numpy()
        column_mask = candidates["barred"].to_numpy()
        query_matrix = to_matrix(queries["features"])
        candidate_matrix = to_matrix(candidates["features"])

        chunk_size = max(1, _SCORES_PER_CHUNK // len(candidates))
        for start in range(0, len(queries), chunk_size):
            scores = query_matrix[start : start + chunk_size] @ candidate_matrix.T
            if clip:
                np.clip(scores, 0.0, 1.0, out=scores)
            offset = start * len(candidates)
            low, high = np.searchsorted(flat_indices, [offset, offset + scores.size])
            scores.flat[flat_indices[low:high] - offset] = overrides[low:high]
            if rounded:
                scores = np.rint(scores * SCORE_SCALE) / SCORE_SCALE
            scores[np.ix_(row_mask[start : start + chunk_size], column_mask)] = -np.inf
            row, column, score = top_k_per_row(scores, k, above=-np.inf)
            observed = np.isin(
                offset + row * len(candidates) + column,
                flat_indices[low:high],
                kind="table",
            )
            chunk_results.append((start + row, column, score, observed))

    row, column, score, observed = map(np.concatenate, zip(*chunk_results))
    matches = (
        queries.select([*by, "seeker"])
        .take(row)
        .append_column("candidate", candidates["candidate"].take(column))
    )
    return matches.append_column("score", [score]).append_column("observed", [observed])


def _get_score_overrides(
    pairs: pa.Table, queries: pa.Table, candidates: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs' sorted indices in the tile's flattened score matrix and their scores (-inf if excluded)."""
    row = (
        pc.index_in(pairs["seeker"], queries["seeker"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    column = (
        pc.index_in(pairs["candidate"], candidates["candidate"])
        .fill_null(-1)
        .to_numpy()
    )
    scores = np.full(len(pairs), -np.inf)
    scores[list_lengths(pairs["features"]) > 0] = flatten_values(
        pairs["features"]
    ).to_numpy()
    in_tile = (row >= 0) & (column >= 0)
    flat_indices = (row * len(candidates) + column)[in_tile]
    order = np.argsort(flat_indices)
    return flat_indices[order], scores[in_tile][order]
