"""Scoring with a fitted model: brand recommendations, brand audiences and brand similarity."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from dwellrank.functions.vectors import dot, scale_vector, with_unit_vector
from dwellrank.model.factors import BRAND_SIDE, FACTOR_COLUMNS, USER_SIDE, FactorModel
from dwellrank.model.search import Exclusions, VectorTable, find_top_matches
from dwellrank.operators.ranking import (
    top_brands_by_score,
    collect_in_rank_order,
    top_k,
)
from dwellrank.operators.restrictions import ALL_USERS, AFFINITY_COHORTS, user_affinity
from dwellrank.operators.skew import with_membership_flag, lookup_join
from dwellrank.settings import LIST_LENGTH


def rank_brands(
    model: FactorModel,
    ratings: DataFrame,
    restricted: DataFrame,
    k: int = LIST_LENGTH,
    *,
    refill: bool = False,
) -> DataFrame:
    """Return the top ``k`` brands per rated user as ``(*by, userid, list_pos, brand_cd, score, observed, hidden)``.

    The score is the observed rating if one exists and the model's estimate otherwise, rounded before
    ranking. Restricted brands count toward the top ``k`` and are then flagged ``hidden`` for users
    without affinity. With ``refill``, they are excluded from those users' candidates instead.
    """
    by = model.by
    affinity = user_affinity(ratings, restricted, by).drop("n_ratings")
    users, brands = (
        _build_search_vectors(model, affinity, restricted)
        if refill
        else _build_search_vectors(model)
    )
    rating_overrides = Exclusions(ratings, model.size.n_ratings, score="staytime_ratio")
    scores = find_top_matches(users, brands, k, rating_overrides, by, rounded=True)
    ranked = with_membership_flag(
        top_brands_by_score(scores, k, by).join(affinity, ["userid", *by]),
        restricted,
        "restricted",
    )
    hidden_expr = "restricted AND NOT has_affinity AS hidden"
    return ranked.selectExpr(
        *by, "userid", "list_pos", "brand_cd", "score", "observed", hidden_expr
    )


def rank_brand_audiences(
    model: FactorModel, ratings: DataFrame, restricted: DataFrame, k: int
) -> DataFrame:
    """Return ``(brand_cd, list_pos, userid, score)`` for each brand's top ``k`` users who have not rated it.

    A restricted brand's audience includes only users with affinity.
    """
    users, brands = _build_search_vectors(
        model, user_affinity(ratings, restricted).drop("n_ratings"), restricted
    )
    scores = find_top_matches(
        brands, users, k, Exclusions(ratings, model.size.n_ratings), rounded=True
    )
    return top_k(scores, ["brand_cd"], [desc("score"), "userid"], k).select(
        "brand_cd", "list_pos", "userid", "score"
    )


def _build_search_vectors(
    model: FactorModel,
    affinity: DataFrame | None = None,
    restricted: DataFrame | None = None,
) -> tuple[VectorTable, VectorTable]:
    """Build the user and brand vector tables.

    If ``affinity`` and ``restricted`` are given, users without affinity never match restricted brands.
    """
    size = model.size
    if affinity is None:
        return VectorTable(model.users, "userid", size.n_users), VectorTable(
            model.brands, "brand_cd", size.n_brands
        )
    return (
        VectorTable(
            model.users.join(affinity, ["userid", *model.by]),
            "userid",
            size.n_users,
            "NOT has_affinity",
        ),
        VectorTable(
            with_membership_flag(model.brands, restricted, "restricted"),
            "brand_cd",
            size.n_brands,
            "restricted",
        ),
    )


def explain(model: FactorModel, ranked: DataFrame, ratings: DataFrame) -> DataFrame:
    """Attribute each visible, unrated recommendation to the user's rated brand with the highest support.

    A rated brand's support is its rating times the dot product of the two brands' features. ``because_of``
    is the top brand, and ``support_share`` is its fraction of the total support from the user's rated brands.
    """
    recommendations = lookup_join(
        ranked.filter("NOT observed AND NOT hidden"),
        model.brands.drop("n_ratings"),
        "brand_cd",
    )
    rated_brands = lookup_join(ratings, model.brands, "brand_cd").selectExpr(
        "userid", "brand_cd AS own_brand", "staytime_ratio", "features AS own_features"
    )
    return (
        recommendations.join(rated_brands, "userid")
        .withColumn(
            "support",
            col("staytime_ratio")
            * dot("features", "own_features", model.params.n_factors),
        )
        .groupBy("userid", "list_pos", "brand_cd", "score")
        .agg(
            expr("min_by(own_brand, struct(-support, own_brand)) AS because_of"),
            expr("try_divide(max(support), sum(support)) AS support_share"),
        )
    )


def predict_pairs(
    model: FactorModel, ratings: DataFrame, pairs: DataFrame
) -> DataFrame:
    """``(userid, brand_cd, status, estimate)`` for requested pairs. Unknown ids get no estimate."""
    status_expr = """CASE WHEN NOT known_user THEN 'unknown_user'
                     WHEN NOT known_brand THEN 'unknown_brand'
                     WHEN is_rated THEN 'rated'
                     ELSE 'new' END AS status"""
    flagged_pairs = with_membership_flag(
        pairs, ratings.select("userid", "brand_cd"), "is_rated"
    )
    return model.estimate(flagged_pairs).selectExpr(
        "userid", "brand_cd", status_expr, "estimate"
    )


def similar_brands(model: FactorModel, k: int = LIST_LENGTH) -> DataFrame:
    """Return every brand with its nearest ``neighbors`` by descending cosine similarity, and their ``cosines``.

    A brand with a zero vector cannot be normalized, so it gets empty arrays and is never a neighbor.
    """
    n_brands = model.size.n_brands
    unit_vectors = with_unit_vector(model.brands, model.params.n_factors).filter(
        "direction IS NOT NULL"
    )
    unit_vectors = unit_vectors.selectExpr(
        "brand_cd", "brand_cd AS other_cd", "direction AS features"
    )
    self_pairs = Exclusions(unit_vectors.select("brand_cd", "other_cd"), n_brands)
    queries = VectorTable(unit_vectors, "brand_cd", n_brands)
    candidates = VectorTable(unit_vectors, "other_cd", n_brands)
    matches = find_top_matches(queries, candidates, k, self_pairs)
    neighbors = (
        top_k(matches, ["brand_cd"], [desc("score"), "other_cd"], k)
        .groupBy("brand_cd")
        .agg(
            collect_in_rank_order("other_cd").alias("neighbors"),
            collect_in_rank_order("score").alias("cosines"),
        )
    )
    coalesced_columns = {
        name: coalesce(name, array()) for name in ("neighbors", "cosines")
    }
    return model.brands.join(neighbors, "brand_cd", "left").withColumns(
        coalesced_columns
    )


def blend_cohorts(model: FactorModel, cohort_weight: float) -> FactorModel:
    """Blend each cohort's factors with the global (all-user) factors of a model trained by ``cohort``.

    The blended estimate weights the cohort dot product by ``cohort_weight`` and the global one by
    ``1 - cohort_weight``. Brands with no ratings in the cohort use the global dot product alone. The blend
    is itself a dot product of concatenated vectors, so it is scored like any other model.
    """
    n_factors = model.params.n_factors
    global_factors = model.factors.filter(f"cohort = '{ALL_USERS}'").selectExpr(
        "side", "id", "n_ratings", "features AS general"
    )
    cohort_factors = model.factors.selectExpr("cohort", "side", "id", "features AS own")
    features = (
        when(col("side") == USER_SIDE, concat("own", "general"))
        .when(isnull("own"), concat(array_repeat(lit(0.0), n_factors), "general"))
        .otherwise(
            concat(
                scale_vector("own", cohort_weight),
                scale_vector("general", 1 - cohort_weight),
            )
        )
    )
    factors = (
        global_factors.withColumn("cohort", explode(lit(list(AFFINITY_COHORTS))))
        .join(cohort_factors, ["cohort", "side", "id"], "left")
        .filter(f"own IS NOT NULL OR side = '{BRAND_SIDE}'")
        .withColumn("features", features)
        .select("cohort", *FACTOR_COLUMNS)
    )
    return replace(
        model, factors=factors, params=replace(model.params, n_factors=2 * n_factors)
    )
