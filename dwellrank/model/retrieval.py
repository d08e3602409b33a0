"""Retrieve the top-k unrated brands per user without scoring every user-brand pair.

Users are bucketed into cells by their two largest factors, and each cell shortlists the brands that
score highest against its normalized centroid. A user is scored against that shortlist only. The score of
any other brand is bounded above by

    (user's projection onto the centroid) * (minimum shortlist score)
        + (norm of the user's orthogonal component) * (maximum brand vector norm),

so a user whose k-th score is below this bound falls back to a full search over all brands. The result is
therefore exact, and the shortlist size only affects how many users need the fallback.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, greatest, least, lit, sqrt

from dwellrank.functions.vectors import dot, vector_sum, with_unit_vector
from dwellrank.model.factors import FactorModel
from dwellrank.model.search import Exclusions, VectorTable, find_top_matches
from dwellrank.operators.ranking import top_brands_by_score, top_k
from dwellrank.operators.skew import lookup_join
from dwellrank.settings import LIST_LENGTH
from dwellrank.sources.scratch import ScratchTable, materialize


def retrieve_top_brands(
    model: FactorModel,
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    shortlist_size: int | None = None,
) -> DataFrame:
    """Return ``(userid, list_pos, brand_cd, estimate)`` for each user's top ``k`` unrated brands, scored exactly.

    By default, ``shortlist_size`` grows with the square root of the number of brands.
    """
    size = model.size
    n_factors = model.params.n_factors
    shortlist_size = shortlist_size or 3 * k + math.ceil(3 * math.sqrt(size.n_brands))
    top_factors = "slice(sort_array(arrays_zip(features, sequence(0, size(features) - 1)), false), 1, 2)"
    users = materialize(
        model.users.withColumn("cell", expr(f"string(sort_array({top_factors}['1']))"))
    )
    shortlists, cells = _build_shortlists(model, users, shortlist_size)

    rated_pairs = Exclusions(
        ratings.join(users.select("userid", "cell"), "userid"), size.n_ratings
    )
    matches = find_top_matches(
        VectorTable(users, "userid", size.n_users),
        VectorTable(shortlists, "brand_cd", shortlist_size),
        k,
        rated_pairs,
        ["cell"],
    )
    max_brand_norm = model.brands.select(
        sqrt(F.max(dot("features", "features", n_factors)))
    ).scalar()
    orthogonal_norm = sqrt(
        greatest(dot("features", "features", n_factors) - col("along") ** 2, lit(0.0))
    )
    upper_bound = least(
        col("along") * col("lowest") + orthogonal_norm * max_brand_norm, lit(1.0)
    )
    bounds = (
        lookup_join(users, cells, "cell")
        .withColumn("along", dot("features", "direction", n_factors))
        .select("userid", upper_bound.alias("bound"))
    )
    n_verified = count_if(col("score") >= col("bound")).over(
        Window.partitionBy("userid")
    )
    columns = ["userid", "list_pos", "brand_cd", "score"]
    verified = ScratchTable(
        top_brands_by_score(matches, k)
        .join(bounds, "userid")
        .withColumn("n_safe", n_verified)
        .filter(f"n_safe = {k:d}")[columns],
        n_users=expr("count_if(list_pos = 1)"),
    )

    n_fallback_users = size.n_users - verified.measures["n_users"]
    verified_users = verified.rows.filter("list_pos = 1").select("userid")
    fallback_matches = find_top_matches(
        VectorTable(
            users.join(verified_users, "userid", "left_anti"),
            "userid",
            n_fallback_users,
        ),
        VectorTable(model.brands, "brand_cd", size.n_brands),
        k,
        Exclusions(ratings.join(verified_users, "userid", "left_anti"), size.n_ratings),
    )
    return verified.rows.unionByName(
        top_brands_by_score(fallback_matches, k)[columns]
    ).withColumnRenamed("score", "estimate")


def _build_shortlists(
    model: FactorModel, users: DataFrame, shortlist_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shortlists as ``(cell, brand_cd, features)`` and per-cell statistics as ``(cell, direction, lowest)``."""
    n_factors = model.params.n_factors
    cell_sums = users.groupBy("cell").agg(
        vector_sum("features", n_factors).alias("features")
    )
    centroids = (
        with_unit_vector(cell_sums, n_factors)
        .filter("direction IS NOT NULL")
        .select("cell", "direction")
    )
    matches = find_top_matches(
        VectorTable(
            centroids.withColumnRenamed("direction", "features"),
            "cell",
            math.comb(n_factors + 1, 2),
        ),
        VectorTable(model.brands, "brand_cd", model.size.n_brands),
        shortlist_size,
        clip=False,
    )
    shortlists = materialize(
        top_k(matches, ["cell"], [desc("score"), "brand_cd"], shortlist_size).join(
            model.brands, "brand_cd"
        )
    )
    return shortlists, centroids.join(
        shortlists.groupBy("cell").agg(F.min("score").alias("lowest")), "cell"
    )
