"""Compute each brand's share of a user's total dwell time.

All window functions here run on aggregated totals, so even the most active user has only one row per brand.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, least, lit

from dwellrank.functions.dates import age_days
from dwellrank.functions.dwell import (
    decayed_dwell,
    finite_dwell,
    has_positive_dwell,
    safe_ratio,
)
from dwellrank.operators.interactions import Lookups, aggregate_interactions, with_brand
from dwellrank.operators.members import graded_links, member_devices
from dwellrank.operators.ranking import top_k
from dwellrank.operators.skew import lookup_join
from dwellrank.settings import DAILY_DECAY, DateWindow
from dwellrank.sources.shop import Shop


def with_share(
    totals: DataFrame, partition_by: Sequence[str] = ("userid",)
) -> DataFrame:
    """Add the group's total dwell time as ``tot_stay`` and each row's share of it as ``staytime_ratio``."""
    with_total = totals.withColumn(
        "tot_stay", F.sum("stay").over(Window.partitionBy(*partition_by))
    )
    return with_total.withColumn("staytime_ratio", safe_ratio("stay", "tot_stay"))


def brand_shares(
    totals: DataFrame, partition_by: Sequence[str] = ("userid",)
) -> DataFrame:
    """Compute shares per brand. Rows with a null brand are dropped but still count toward the group total."""
    return with_share(totals, partition_by).filter("brand_cd IS NOT NULL")


def positive_shares(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(userid, brand_cd, staytime_ratio)`` where the share is above 0. Of pruned totals, these are the ratings."""
    shares = brand_shares(totals, ("userid", *by))
    return shares.filter("staytime_ratio > 0").select(
        *by, "userid", "brand_cd", "staytime_ratio"
    )


def decayed_shares(
    views: DataFrame, lookups: Lookups, target: date, decay_rate: float = DAILY_DECAY
) -> DataFrame:
    """Compute shares of recency-weighted dwell time and the age of each user-brand pair's latest view."""
    min_age = F.min(age_days(target)).alias("min_age_days")
    totals = aggregate_interactions(
        views, lookups, dwell=decayed_dwell(target, decay_rate), extra=[min_age]
    )
    return brand_shares(totals).select(
        "userid", "brand_cd", "stay", "tot_stay", "staytime_ratio", "min_age_days"
    )


def deduplicated_shares(views: DataFrame, shop: Shop) -> DataFrame:
    """Compute shares after deduplicating views and memberships. ``n_raw_events`` still includes duplicates."""
    distinct_views = views.groupBy(views.columns).agg(count("*").alias("n_sent"))
    totals = (
        with_brand(distinct_views, Lookups(shop))
        .groupBy("userid", "brand_cd")
        .agg(
            count("*").alias("n_events"),
            F.sum("n_sent").alias("n_sent"),
            F.sum(finite_dwell()).alias("stay"),
        )
        .join(member_devices(shop), "userid")
        .withColumn("n_raw_events", col("n_sent") * col("n_matches"))
    )
    return brand_shares(totals).select(
        "userid", "brand_cd", "n_events", "n_raw_events", "stay", "staytime_ratio"
    )


def customer_shares(views: DataFrame, shop: Shop) -> DataFrame:
    """Compute shares per graded customer across their devices. A shared device counts fully for each customer."""
    per_device = (
        with_brand(views, Lookups(shop))
        .groupBy("userid", "brand_cd")
        .agg(F.sum(finite_dwell()).alias("stay"))
    )
    customer_devices = graded_links(shop).select("userid", "cust_no").distinct()
    totals = (
        lookup_join(customer_devices, per_device, "userid")
        .groupBy("cust_no", "brand_cd")
        .agg(count("*").alias("n_devices"), F.sum("stay").alias("stay"))
    )
    return brand_shares(totals, ["cust_no"]).drop("tot_stay")


def household_shares(views: DataFrame, shop: Shop, households: DataFrame) -> DataFrame:
    """Compute shares per ``household`` from ``device_households``, counting each member device's views once."""
    devices = households.selectExpr("pcid AS userid", "household")
    totals = (
        aggregate_interactions(views, Lookups(shop, count_once=True))
        .join(devices, "userid")
        .groupBy("household", "brand_cd")
        .agg(count("*").alias("n_devices"), F.sum("stay").alias("stay"))
    )
    return brand_shares(totals, ["household"]).drop("tot_stay")


def idle_tab_effect(views: DataFrame, shop: Shop, max_dwell: float) -> DataFrame:
    """Measure the effect of capping dwell time at ``max_dwell`` for each user with a view above the cap.

    ``drift`` and the two top brands compare the uncapped and capped shares, as in ``preference_drift``.
    ``idle_stay`` is the time above the cap. Only views with positive dwell time and a known brand count, each once.
    """
    views = views.filter(has_positive_dwell())
    capped_dwell = F.sum(least("staytime", lit(float(max_dwell)))).alias("stay_after")
    totals = aggregate_interactions(
        views, Lookups(shop, count_once=True), extra=[capped_dwell]
    )
    comparison = totals.filter("brand_cd IS NOT NULL").withColumnRenamed(
        "stay", "stay_before"
    )
    return _compare_shares(
        comparison, expr("sum(stay_before - stay_after) AS idle_stay")
    ).filter("idle_stay > 0")


def main_categories(item_categories: DataFrame) -> DataFrame:
    """Return ``(brand_cd, cate1)`` with each brand's most frequent category, breaking ties by ascending ``cate1``."""
    listing_counts = (
        item_categories.dropna()
        .groupBy(col("brd_id").alias("brand_cd"), "cate1")
        .count()
    )
    return top_k(listing_counts, ["brand_cd"], [desc("count"), "cate1"], 1).select(
        "brand_cd", "cate1"
    )


def category_shares(totals: DataFrame, item_categories: DataFrame) -> DataFrame:
    """Compute shares per main brand category. Uncategorized time gets a null category, so shares sum to 1."""
    per_category = (
        lookup_join(totals, main_categories(item_categories), "brand_cd", "left")
        .groupBy("userid", "cate1")
        .agg(count("brand_cd").alias("n_brands"), F.sum("stay").alias("stay"))
    )
    return with_share(per_category).drop("tot_stay")


def preference_drift(shop: Shop, before: DateWindow, after: DateWindow) -> DataFrame:
    """Measure the change in shares between two non-overlapping periods for each user active in both.

    ``drift`` is the total variation distance: 0 if nothing changed, 1 if the periods have no brand in common.
    """
    views = shop.item_views.filter(
        (before.covers() | after.covers()) & has_positive_dwell()
    )
    totals = (
        aggregate_interactions(
            views.withColumn("is_after", after.covers()), Lookups(shop), by=["is_after"]
        )
        .filter("brand_cd IS NOT NULL")
        .groupBy("userid", "brand_cd")
        .agg(
            expr("sum(if(is_after, 0, stay)) AS stay_before"),
            expr("sum(if(is_after, stay, 0)) AS stay_after"),
        )
    )
    return _compare_shares(
        totals, expr("count_if(stay_before > 0 AND stay_after > 0) AS n_common")
    )


def _compare_shares(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``drift`` and both top brands for users with positive ``stay_before`` and ``stay_after`` totals."""
    sides = ("before", "after")
    user_window = Window.partitionBy("userid")
    return (
        totals.withColumns(
            {f"total_{side}": F.sum(f"stay_{side}").over(user_window) for side in sides}
        )
        .filter("total_before > 0 AND total_after > 0")
        .groupBy("userid")
        .agg(
            expr(
                "least(sum(abs(stay_before / total_before - stay_after / total_after)) / 2, 1D) AS drift"
            ),
            *(
                expr(f"min_by(brand_cd, struct(-stay_{side}, brand_cd)) AS top_{side}")
                for side in sides
            ),
            *extra_aggs,
        )
    )
