"""Restricted brands, which are shown only to users with dwell time on at least one of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from dwellrank.operators.skew import with_membership_flag, lookup_join
from dwellrank.settings import TODDLER_CATEGORIES

ALL_USERS = "all"
AFFINITY = "affinity"
NO_AFFINITY = "no_affinity"
AFFINITY_COHORTS = (AFFINITY, NO_AFFINITY)


def restricted_brands(
    item_categories: DataFrame, categories: Sequence[str] = TODDLER_CATEGORIES
) -> DataFrame:
    """Return the distinct ``brand_cd`` values with at least one listing in the given categories."""
    listings = item_categories.filter(col("cate1").isin(list(categories))).filter(
        "brd_id IS NOT NULL"
    )
    return listings.selectExpr("brd_id AS brand_cd").distinct()


def user_affinity(
    ratings: DataFrame, restricted: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(userid, n_ratings, has_affinity)`` per user. Affinity requires a rating for a restricted brand."""
    return (
        with_membership_flag(ratings, restricted, "restricted")
        .groupBy("userid", *by)
        .agg(count("*").alias("n_ratings"), bool_or("restricted").alias("has_affinity"))
    )


def no_affinity_users(ratings: DataFrame, restricted: DataFrame) -> DataFrame:
    """Return ``(userid, n_ratings)`` for users who have ratings but are not eligible for restricted brands."""
    return (
        user_affinity(ratings, restricted)
        .filter("NOT has_affinity")
        .drop("has_affinity")
    )


def split_cohorts(ratings: DataFrame, restricted: DataFrame) -> DataFrame:
    """Emit each rating twice: once with ``cohort`` set to ``all`` and once with ``affinity`` or ``no_affinity``."""
    affinity_cohort = when(col("has_affinity"), AFFINITY).otherwise(NO_AFFINITY)
    return (
        with_membership_flag(ratings, restricted, "restricted")
        .withColumn(
            "has_affinity", bool_or("restricted").over(Window.partitionBy("userid"))
        )
        .select(
            explode(array(lit(ALL_USERS), affinity_cohort)).alias("cohort"),
            *ratings.columns,
        )
    )


def restriction_audit(
    ratings: DataFrame,
    item_categories: DataFrame,
    categories: Sequence[str] = TODDLER_CATEGORIES,
) -> DataFrame:
    """For each restricted brand, count its restricted listings and the users whose affinity depends solely on it.

    A single miscategorized listing restricts a general brand and makes all its viewers eligible for toddler
    brands. Such a brand has low ``n_restricted_listings`` relative to ``n_listings`` and high ``n_sole_affinity``.
    """
    listing_counts = (
        item_categories.groupBy(col("brd_id").alias("brand_cd"))
        .agg(
            count("cate1").alias("n_listings"),
            count_if(col("cate1").isin(list(categories))).alias(
                "n_restricted_listings"
            ),
        )
        .filter("brand_cd IS NOT NULL AND n_restricted_listings > 0")
    )
    rating_counts = (
        lookup_join(ratings, listing_counts.select("brand_cd"), "brand_cd", "left_semi")
        .withColumn("is_sole", count("*").over(Window.partitionBy("userid")) == 1)
        .groupBy("brand_cd")
        .agg(
            count("*").alias("n_ratings"), count_if("is_sole").alias("n_sole_affinity")
        )
    )
    return listing_counts.join(rating_counts, "brand_cd", "left").fillna(0)
