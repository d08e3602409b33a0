"""Exact set similarity within a family of any size, without materializing a row per pair.

Each family is partitioned into bounded-size blocks. A pair of blocks forms a *tile*, which a task evaluates as one
matrix product. Blocks of the family's main component are never compared with each other. A tile emits at most one
edge per set, which is enough to preserve the connectivity of its matching pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dwellrank.llm.arrays import flatten_with_offsets, offsets_to_row_indices
from dwellrank.operators.skew import lookup_join

# These limits bound per-task memory. They do not affect the result.
_BLOCK_SETS = 2_000
_BLOCK_SHINGLES = 600_000
_MATRIX_CELLS = 4_000_000


def find_similarity_edges(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return ``(node, parent)`` edges connecting components linked by a Jaccard similarity of at least ``percent``%.

    ``members`` is the materialized result of ``Crowd.families``, and ``shingle_sets`` holds their ``(node, shingles)``.
    """
    block_fraction = f"greatest(size / {_BLOCK_SHINGLES}, 1 / {_BLOCK_SETS})"
    block_counts = members.groupBy("family").agg(
        expr(f"ceil(sum(if(outside, {block_fraction}, 0))) AS n_outer"),
        expr(f"ceil(sum(if(outside, 0, {block_fraction}))) AS n_inner"),
    )
    blocks = lookup_join(
        members, block_counts.filter("n_outer > 0"), "family"
    ).selectExpr(
        "family",
        "node",
        "component",
        "if(outside, pmod(xxhash64(node), n_outer), n_outer + pmod(xxhash64(node), n_inner)) AS block",
        "if(outside, n_outer + n_inner, n_outer) AS n_partners",
    )
    replicated = lookup_join(blocks, shingle_sets, "node").withColumn(
        "partner", expr("explode(sequence(0, n_partners - 1))")
    )
    tiles = replicated.selectExpr(
        "family",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "component",
        "shingles",
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles, offsets = flatten_with_offsets(tile["shingles"])
        left, right = (
            np.flatnonzero(pc.equal(tile["block"], tile[side]))
            for side in ("low", "high")
        )
        sizes = np.diff(offsets)
        adjusted_overlap = (100 + percent) * _intersection_sizes(
            shingles, offsets, left, right
        ) - percent * sizes[right]
        left_idx, right_idx = np.nonzero(
            adjusted_overlap >= percent * sizes[left, None]
        )
        components, codes = np.unique(tile["component"].to_numpy(), return_inverse=True)
        roots = components[
            _connected_component_roots(
                len(components), codes[left][left_idx], codes[right][right_idx]
            )
        ]
        return pa.table({"node": components, "parent": roots}).filter(
            roots < components
        )

    return tiles.groupBy("family", "low", "high").applyInArrow(
        find_tile_edges, "node long, parent long"
    )


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right sets. Only self-pairs may be undercounted."""
    order = np.argsort(shingles)
    counts = np.unique(shingles[order], return_counts=True)[1]
    rows = offsets_to_row_indices(offsets)[order][np.repeat(counts > 1, counts)]
    n_sets = len(offsets) - 1
    n_shared = np.count_nonzero(counts > 1)
    columns = np.repeat(np.arange(n_shared), counts[counts > 1])

    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(1, _MATRIX_CELLS // n_sets)
    for start in range(0, n_shared, chunk_width):
        chunk = slice(*np.searchsorted(columns, (start, start + chunk_width)))
        incidence = np.zeros((n_sets, min(chunk_width, n_shared - start)), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int32)
    return overlaps


def _connected_component_roots(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    labels = np.arange(n_nodes)
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
