"""k-means clustering of users by their sparse dwell-share vectors.

Per-segment sums are stored with one row per brand, so neither users nor brands have to fit on one node,
and each iteration reads only observed ratings. Centroids are initialized from a bounded sample of users;
subsequent iterations use all users.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    when,
    xxhash64,
)

from dwellrank.functions.vectors import sparse_gram_matrix
from dwellrank.session import cached_by, inline_rows
from dwellrank.sources.scratch import ScratchTable

# Squared distances to the centroid within this tolerance are rounding error and count as zero.
_DISTANCE_TOLERANCE = 1e-9


def taste_segments(
    ratings: DataFrame, n_segments: int, tolerance: float = 0.02, n_sampled: int = 1500
) -> DataFrame:
    """Cluster users and return ``(userid, segment, n_ratings, sq_distance)``.

    ``sq_distance`` is the squared distance to the segment's centroid. Iteration stops when the fraction of users
    closer to another centroid is at most ``tolerance`` and no empty segment can be filled. The returned
    assignments are the ones that passed this check, and the algorithm is deterministic.
    """
    with cached_by(ratings, "userid") as by_user:
        with_counts = by_user.withColumn(
            "n_ratings", count("*").over(Window.partitionBy("userid"))
        )
        sampled = with_counts.join(
            broadcast(_init_segments(by_user, n_segments, n_sampled)), "userid"
        )
        users, next_segment = _compute_centroid_distances(
            with_counts.withColumn("segment", lit(0)), sampled, n_segments
        ), col("nearest")
        while next_segment is not None:
            assigned_ratings = by_user.join(
                users.rows.select("userid", next_segment.alias("segment"), "n_ratings"),
                "userid",
            )
            previous, users = users, _compute_centroid_distances(
                assigned_ratings, assigned_ratings, n_segments
            )
            previous.discard()
            exceeds_tolerance = (
                users.measures["n_moving"] > tolerance * users.measures["n_users"]
            )
            next_segment = (
                col("nearest")
                if exceeds_tolerance
                else _refill_empty_segments(users, n_segments)
            )
    return users.rows.select("userid", "segment", "n_ratings", "sq_distance")


def _init_segments(ratings: DataFrame, n_segments: int, n_sampled: int) -> DataFrame:
    """Return initial ``(userid, segment)`` assignments for a sample of users.

    Each segment is seeded greedily with the user who most reduces the total squared distance.
    """
    sampled_users = (
        ratings.select("userid").distinct().orderBy(xxhash64("userid")).limit(n_sampled)
    )
    sample = ratings.join(broadcast(sampled_users), "userid").toArrow()
    sample = sample.sort_by([("userid", "ascending"), ("brand_cd", "ascending")])
    rows = []
    if len(sample):
        users, brands = (
            sample[name].combine_chunks().dictionary_encode()
            for name in ("userid", "brand_cd")
        )
        gram_matrix = sparse_gram_matrix(
            *map(np.asarray, (users.indices, brands.indices, sample["staytime_ratio"]))
        )
        distances = (
            gram_matrix.diagonal()[:, None] + gram_matrix.diagonal() - 2 * gram_matrix
        )
        seeds = []
        min_distances = np.full(len(distances), np.inf)
        for _ in range(n_segments):
            seeds.append(np.minimum(distances, min_distances).sum(axis=1).argmin())
            min_distances = np.minimum(min_distances, distances[seeds[-1]])
        rows = list(
            zip(
                users.dictionary.to_pylist(),
                distances[seeds].argmin(axis=0).tolist(),
                strict=True,
            )
        )
    return inline_rows(ratings.sparkSession, "userid string, segment int", rows)


def _refill_empty_segments(users: ScratchTable, n_segments: int) -> Column | None:
    """Return a segment expression that reassigns the vectors farthest from their centroids to empty segments.

    Each distinct vector gets its own segment. Returns None if there is nothing to reassign.
    """
    empty_segments = sorted(set(range(n_segments)) - set(users.measures["filled"]))
    candidates = users.rows.filter(col("sq_distance") > _DISTANCE_TOLERANCE).groupBy(
        "taste"
    )
    farthest = (
        candidates.agg(expr("float(max(sq_distance)) AS misfit"))
        .orderBy(desc("misfit"), "taste")
        .take(len(empty_segments))
    )
    segment = col("segment")
    for row, empty_segment in zip(farthest, empty_segments, strict=False):
        segment = when(col("taste") == row.taste, empty_segment).otherwise(segment)
    return segment if farthest else None


def _compute_centroid_distances(
    ratings: DataFrame, assigned_ratings: DataFrame, n_segments: int
) -> ScratchTable:
    """Compute each user's ``sq_distance`` and ``nearest`` segment using the centroids of ``assigned_ratings``.

    Both inputs are ratings with the user's ``segment`` and ``n_ratings``. The output column ``taste`` is a hash
    of the user's vector, so users with identical vectors share a value.
    """
    segments = range(n_segments)
    # Each rating contributes 1 / n_ratings, so users are counted in the same pass as the sums.
    sums = ScratchTable(
        assigned_ratings.groupBy("brand_cd").agg(
            *(
                expr(f"sum(if(segment = {s}, staytime_ratio, 0)) AS sum_{s}")
                for s in segments
            ),
            *(
                expr(f"sum(if(segment = {s}, 1 / n_ratings, 0)) AS users_{s}")
                for s in segments
            ),
        ),
        **{f"size_{s}": expr(f"round(sum(users_{s}))") for s in segments},
        **{f"square_{s}": expr(f"sum(sum_{s} * sum_{s})") for s in segments},
    )

    def build_distance_expr(segment: int) -> str:
        size = sums.measures[f"size_{segment}"]
        sq_norm = sums.measures[f"square_{segment}"]
        if not size:
            return "double('infinity')"
        cross_terms = f"sum(staytime_ratio * (staytime_ratio - 2 * coalesce(sum_{segment}, 0) / {size!r}D))"
        return f"greatest({cross_terms} + {sq_norm / size**2!r}D, 0D)"

    # Compare at single precision so summation order does not break ties between equidistant centroids.
    nearest_expr = "if(coarse[segment] = array_min(coarse), segment, int(array_position(coarse, array_min(coarse))) - 1)"
    users = ScratchTable(
        ratings.join(sums.rows, "brand_cd", "left")
        .groupBy("userid", "segment", "n_ratings")
        .agg(
            expr(
                f"array({', '.join(map(build_distance_expr, segments))}) AS distances"
            ),
            bit_xor(xxhash64("brand_cd", "staytime_ratio")).alias("taste"),
        )
        .withColumn("coarse", col("distances").cast("array<float>"))
        .withColumns(
            {"sq_distance": expr("distances[segment]"), "nearest": expr(nearest_expr)}
        )
        .drop("distances", "coarse"),
        n_users=count("*"),
        n_moving=expr("count_if(nearest <> segment)"),
        filled=collect_set("segment"),
    )
    sums.discard()
    return users
