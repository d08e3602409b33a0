"""Infer missing catalog data from viewing behavior: item brands, and brands that should be restricted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    min_by,
)

from dwellrank.functions.dates import is_valid_day
from dwellrank.operators.interactions import item_brands
from dwellrank.operators.ranking import top_k
from dwellrank.operators.skew import with_membership_flag, lookup_join
from dwellrank.sources.scratch import ScratchTable, materialize

_DEVICE_DAY_KEYS = ("pcid", "dt")
# Means that differ by less than this count as equal.
_ROUNDING_TOLERANCE = 1e-9


def infer_missing_brands(views: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(prd_id, n_device_days, brand_cd, n_votes, runner_up_votes)`` for each regular item without a brand.

    Each device-day with a view of the item casts one vote for every brand tied for the most distinct items viewed
    in that device-day. Vote ties go to the lowest ``brand_cd``, and an item without votes gets no inferred brand.
    """
    catalog = materialize(item_brands(products))
    unbranded = (
        catalog.groupBy("prd_id")
        .agg(count("brand_cd").alias("n"))
        .filter("n = 0")
        .select("prd_id")
    )
    valid_views = views.filter(isnotnull("pcid") & is_valid_day())
    items = catalog.filter("brand_cd IS NOT NULL").unionByName(
        unbranded, allowMissingColumns=True
    )
    # One row per device-day and brand, plus one for unbranded items. Repeat views are deduplicated before the shuffle.
    device_days = (
        lookup_join(
            valid_views.selectExpr(*_DEVICE_DAY_KEYS, "itemid AS prd_id"),
            items,
            "prd_id",
        )
        .groupBy(*_DEVICE_DAY_KEYS, "brand_cd")
        .agg(collect_set("prd_id").alias("seen"))
        .withColumn("n_items", expr("if(brand_cd IS NULL, 0, size(seen))"))
        .withColumn("seen", expr("if(brand_cd IS NULL, seen, NULL)"))
        .withColumn(
            "most", F.max("n_items").over(Window.partitionBy(*_DEVICE_DAY_KEYS))
        )
        .filter("brand_cd IS NULL OR n_items = most")
        .groupBy(*_DEVICE_DAY_KEYS)
        .agg(
            flatten(collect_list("seen")).alias("unbranded"),
            collect_list("brand_cd").alias("leaders"),
        )
    )
    item_device_days = materialize(
        device_days.select(explode("unbranded").alias("prd_id"), "leaders")
    )
    votes = item_device_days.withColumn("brand_cd", explode("leaders"))
    vote_counts = votes.groupBy("prd_id", "brand_cd").agg(count("*").alias("n"))
    inferred_brands = (
        top_k(vote_counts, ["prd_id"], [desc("n"), "brand_cd"], 2)
        .groupBy("prd_id")
        .agg(
            min_by("brand_cd", "list_pos").alias("brand_cd"),
            F.max("n").alias("n_votes"),
            expr("max(if(list_pos = 2, n, 0)) AS runner_up_votes"),
        )
    )
    device_day_counts = item_device_days.groupBy("prd_id").agg(
        count("*").alias("n_device_days")
    )
    return (
        unbranded.join(device_day_counts, "prd_id", "left")
        .join(inferred_brands, "prd_id", "left")
        .fillna(0)
    )


def restriction_gaps(
    shares: DataFrame, restricted: DataFrame, listings: DataFrame, min_users: int = 20
) -> DataFrame:
    """Return ``(brand_cd, restricted, categorized, n_users, lean, suspect)`` from users with multiple positive shares.

    A brand's ``lean`` is the mean fraction of its users' other brands that are restricted. An unrestricted brand is
    a ``suspect`` if it has at least ``min_users`` users and its ``lean`` exceeds the midpoint between the
    user-weighted means for restricted and unrestricted brands.
    """
    user_window = Window.partitionBy("userid")
    other_brand_counts = {
        "n_others": count("*").over(user_window) - 1,
        "n_restricted": count_if("restricted").over(user_window)
        - col("restricted").cast("int"),
    }
    restricted_affinity = (
        with_membership_flag(shares, restricted, "restricted")
        .withColumns(other_brand_counts)
        .filter("n_others > 0")
        .groupBy("brand_cd", "restricted")
        .agg(count("*").alias("n_users"), expr("avg(n_restricted / n_others) AS lean"))
    )
    weights = ("if(restricted, n_users, 0)", "if(restricted, 0, n_users)")
    weighted_means = (
        f"try_divide(sum(lean * {weight}), sum({weight}))" for weight in weights
    )
    brands = ScratchTable(
        restricted_affinity, bar=expr(f"({' + '.join(weighted_means)}) / 2")
    )
    exceeds_threshold = coalesce(
        col("lean") - lit(brands.measures["bar"]) > _ROUNDING_TOLERANCE, lit(False)
    )
    is_suspect = ~col("restricted") & (col("n_users") >= min_users) & exceeds_threshold
    categorized = (
        listings.filter("cate1 IS NOT NULL").selectExpr("brd_id AS brand_cd").distinct()
    )
    return with_membership_flag(brands.rows, categorized, "categorized").select(
        "brand_cd",
        "restricted",
        "categorized",
        "n_users",
        "lean",
        is_suspect.alias("suspect"),
    )
