"""Predict which brands a user is likely to view for the first time.

The factor model is trained only on rated pairs, so it predicts dwell time given a view, not whether a view happens.
This module uses item-based collaborative filtering instead: a candidate is scored by its audience overlap with each
brand the user has viewed. The brand-by-brand similarity matrix is never materialized. A low-rank approximation is
computed by subspace iteration over all ratings (Halko, Martinsson and Tropp, "Finding Structure with Randomness",
2011), which reduces each user-brand score to a low-dimensional dot product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, arrow_udf, count, expr, log, posexplode

from dwellrank.functions.vectors import from_matrix, to_matrix, vector_sum
from dwellrank.model.search import Exclusions, VectorTable, find_top_matches
from dwellrank.operators.ranking import top_brands_by_score
from dwellrank.operators.skew import lookup_join
from dwellrank.settings import LIST_LENGTH
from dwellrank.sources.scratch import ScratchTable

# Just large enough for popularity to break ties between brands with a zero similarity score.
_POPULARITY_WEIGHT = 1e-9


def discover_brands(
    ratings: DataFrame, k: int = LIST_LENGTH, n_factors: int = 24, n_passes: int = 4
) -> DataFrame:
    """Return ``(userid, list_pos, brand_cd, score)`` for the top ``k`` unrated brands of each user in ``ratings``."""
    rated_pairs = ratings.select("userid", "brand_cd")
    initial_features = expr(
        f"transform(sequence(1, {n_factors:d}), factor -> xxhash64(brand_cd, factor) / {2.0**63}D)"
    )
    brands = ScratchTable(
        rated_pairs.groupBy("brand_cd")
        .agg(count("*").alias("n_users"))
        .withColumn("features", initial_features),
        n_brands=count("*"),
        n_ratings=expr("coalesce(sum(n_users), 0)"),
    )
    n_brands = brands.measures["n_brands"]
    n_ratings = brands.measures["n_ratings"]
    users = None
    for _ in range(n_passes):
        basis = brands.rows.withColumn(
            "features", _orthonormalize(brands.rows, n_factors)
        )
        # Down-weight co-views for popular brands and for users who have viewed many brands.
        profiles = (
            lookup_join(rated_pairs, basis, "brand_cd")
            .groupBy("userid")
            .agg(
                count("*").alias("n_brands"),
                vector_sum("features", n_factors).alias("features"),
                vector_sum("features", n_factors, "1 / sqrt(n_users)").alias("damped"),
            )
        )
        previous_users = users
        users = ScratchTable(profiles, n_users=count("*"))
        brand_sums = (
            rated_pairs.join(users.rows, "userid")
            .groupBy("brand_cd")
            .agg(
                count("*").alias("n_users"),
                vector_sum("damped", n_factors, "1 / n_brands").alias("features"),
            )
        )
        brands.replace(
            brand_sums.withColumn(
                "features", expr("transform(features, vote -> vote / sqrt(n_users))")
            )
        )
        if previous_users:
            previous_users.discard()

    queries = users.rows.withColumn(
        "features", array_append("features", _POPULARITY_WEIGHT)
    )
    candidates = brands.rows.withColumn(
        "features", array_append("features", log("n_users"))
    )
    scores = find_top_matches(
        VectorTable(queries, "userid", users.measures["n_users"]),
        VectorTable(candidates, "brand_cd", n_brands),
        k,
        Exclusions(rated_pairs, n_ratings),
        clip=False,
    )
    return top_brands_by_score(scores, k).select(
        "userid", "list_pos", "brand_cd", "score"
    )


def _orthonormalize(brands: DataFrame, n_factors: int) -> Column:
    """Transform ``features`` into an orthonormal basis of the same space. Only the small Gram matrix is collected."""
    entries = brands.select(
        "features", posexplode("features").alias("factor", "weight")
    )
    gram = np.zeros((n_factors, n_factors))
    for factor, sums in (
        entries.groupBy("factor")
        .agg(vector_sum("features", n_factors, "weight"))
        .collect()
    ):
        gram[factor] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    # With fewer brands than factors, some eigenvalues are only rounding error. Zero out those components.
    whitening = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
    )

    def change_basis(features: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(features) @ whitening)

    return arrow_udf(change_basis, "array<double>")("features")
