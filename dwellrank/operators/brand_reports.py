"""Brand reports and cold-start fallback lists computed directly from user behavior, without a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    row_number,
    size,
    try_divide,
    when,
)

from dwellrank.functions.dates import day_number
from dwellrank.functions.scores import array_to_csv
from dwellrank.operators.interactions import Lookups, aggregate_interactions, with_brand
from dwellrank.operators.members import device_grades, member_devices
from dwellrank.operators.ranking import (
    collect_in_rank_order,
    most_popular_brands,
    top_k,
)
from dwellrank.operators.skew import with_membership_flag, lookup_join
from dwellrank.settings import LIST_LENGTH, DateWindow
from dwellrank.sources.shop import Shop


def brand_scorecard(
    views: DataFrame, lookups: Lookups, restricted: DataFrame
) -> DataFrame:
    """Summarize each brand's interactions, users, multi-day users, dwell time and users whose top brand it is."""
    is_returning = expr("min(int(dt)) < max(int(dt)) AS returned")
    dwell_rank = row_number().over(
        Window.partitionBy("userid").orderBy(desc("stay"), "brand_cd")
    )
    scorecard = (
        aggregate_interactions(views, lookups, extra=[is_returning])
        .filter("brand_cd IS NOT NULL")
        .withColumn("place", dwell_rank)
        .groupBy("brand_cd")
        .agg(
            F.sum("n_events").alias("n_events"),
            count("*").alias("n_users"),
            count_if("returned").alias("n_returning"),
            F.sum("stay").alias("stay"),
            expr("count_if(place = 1 AND stay > 0) AS n_favorite"),
        )
    )
    return with_membership_flag(scorecard, restricted, "restricted")


def grade_top_brands(views: DataFrame, shop: Shop, k: int = LIST_LENGTH) -> DataFrame:
    """Return each membership grade's top ``k`` brands by distinct viewers, with reach and lift over all members."""
    # A null grade represents all members, so one aggregation yields both the per-grade counts and the baseline.
    grades = (
        device_grades(shop)
        .selectExpr("userid", "explode(array(grade, NULL)) AS grade")
        .distinct()
    )
    is_first_user_row = (
        row_number().over(Window.partitionBy("userid").orderBy("brand_cd")) == 1
    )
    overall_reach = F.max(when(isnull("grade"), col("reach"))).over(
        Window.partitionBy("brand_cd")
    )
    reach = (
        with_brand(views, Lookups(shop))
        .filter("brand_cd IS NOT NULL")
        .select("userid", "brand_cd")
        .distinct()
        .withColumn("counts_user", is_first_user_row)
        .join(grades, "userid")
        .groupBy("grade", "brand_cd")
        .agg(count("*").alias("n_users"), count_if("counts_user").alias("n_counted"))
        .withColumn(
            "reach",
            col("n_users") / F.sum("n_counted").over(Window.partitionBy("grade")),
        )
        .withColumn("lift", col("reach") / overall_reach)
        .filter("grade IS NOT NULL")
    )
    ranked = top_k(reach, ["grade"], [desc("n_users"), "brand_cd"], k)
    return ranked.select("grade", "list_pos", "brand_cd", "n_users", "reach", "lift")


def shares_of_unrated_users(shares: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the shares of users with no ratings after pruning, limited to rated brands."""
    unrated_user_shares = shares.join(
        ratings.select("userid").distinct(), "userid", "left_anti"
    )
    return lookup_join(
        unrated_user_shares,
        ratings.select("brand_cd").distinct(),
        "brand_cd",
        "left_semi",
    )


def cold_start_lists(
    devices: DataFrame,
    shares: DataFrame,
    ratings: DataFrame,
    restricted: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return a fallback list as ``(userid, brand, n_own)`` for each device in ``devices`` with no ratings.

    Each list starts with the rated brands in the user's own positive ``shares`` and is padded with the
    most frequently rated unrestricted brands. Each of the user's brands duplicates at most one of those,
    so the top ``k`` are always enough.
    """
    user_top_brands = (
        top_k(
            shares_of_unrated_users(shares, ratings),
            ["userid"],
            [desc("staytime_ratio"), "brand_cd"],
            k,
        )
        .groupBy("userid")
        .agg(collect_in_rank_order("brand_cd").alias("own"))
    )
    popular_brands = most_popular_brands(
        lookup_join(ratings, restricted, "brand_cd", "left_anti"), k
    ).selectExpr("sort_array(collect_list(struct(-n_users, brand_cd))).brand_cd")
    return (
        devices.select("userid")
        .join(ratings.select("userid").distinct(), "userid", "left_anti")
        .join(user_top_brands, "userid", "left")
        .withColumns(
            {"own": coalesce("own", array()), "popular": popular_brands.scalar()}
        )
        .select(
            "userid",
            array_to_csv(F.slice(array_union("own", "popular"), 1, k)).alias("brand"),
            size("own").alias("n_own"),
        )
    )


def brand_funnel(shop: Shop, window: DateWindow) -> DataFrame:
    """Compute each brand's funnel over member devices: viewers, buyers, conversions and mean days to order.

    A device converts if, within the window, it first ordered the brand on or after the day it first viewed it.
    """

    def get_event_days(events: DataFrame, item_col: str, day_col: str) -> DataFrame:
        branded = with_brand(
            events.filter(window.covers()), Lookups(shop), item_col
        ).filter("brand_cd IS NOT NULL")
        return branded.select("userid", "brand_cd", day_number().alias(day_col))

    views = get_event_days(shop.item_views, "itemid", "viewed")
    orders = get_event_days(shop.purchases, "prdid", "ordered")
    return (
        views.unionByName(orders, allowMissingColumns=True)
        .groupBy("userid", "brand_cd")
        .agg(F.min("viewed").alias("viewed"), F.min("ordered").alias("ordered"))
        .join(member_devices(shop), "userid")
        .groupBy("brand_cd")
        .agg(
            count("viewed").alias("n_viewers"),
            count("ordered").alias("n_buyers"),
            expr("count_if(viewed <= ordered) AS n_converted"),
            expr(
                "avg(if(viewed <= ordered, ordered - viewed, NULL)) AS mean_days_to_order"
            ),
        )
        .withColumn("conversion_rate", try_divide("n_converted", "n_viewers"))
    )
