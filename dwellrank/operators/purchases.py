"""Purchase history and next-product recommendations per device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, sort_array

from dwellrank.functions.scores import array_to_csv
from dwellrank.operators.interactions import Lookups, item_brands, with_brand
from dwellrank.operators.ranking import top_k
from dwellrank.operators.skew import lookup_join
from dwellrank.settings import DateWindow
from dwellrank.sources.scratch import materialize
from dwellrank.sources.shop import Shop


def ordered_products(purchases: DataFrame, window: DateWindow) -> DataFrame:
    """Return distinct ``(userid, prd_id)`` ordered in the window, including products missing from the catalog."""
    order_lines = purchases.filter(window.covers()).selectExpr(
        "pcid AS userid", "prdid AS prd_id"
    )
    return order_lines.filter("userid IS NOT NULL AND prd_id IS NOT NULL").distinct()


def purchase_lists(purchases: DataFrame, window: DateWindow) -> DataFrame:
    """Return ``(userid, prdid, n_products)``: each device's purchased products as an ascending, comma-separated list.

    Rows are deduplicated across the cluster first, so a task collects only the IDs in each device's output row.
    """
    product_ids_csv = array_to_csv(sort_array(collect_list("prd_id")))
    return (
        ordered_products(purchases, window)
        .groupBy("userid")
        .agg(product_ids_csv.alias("prdid"), count("*").alias("n_products"))
    )


def bought_brands(shop: Shop, window: DateWindow) -> DataFrame:
    """Distinct ``(userid, brand_cd)`` of the regular products ordered in the window."""
    order_lines = with_brand(
        shop.purchases.filter(window.covers()), Lookups(shop), item="prdid"
    )
    return (
        order_lines.filter("brand_cd IS NOT NULL")
        .select("userid", "brand_cd")
        .distinct()
    )


def item_popularity(views: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(prd_id, brand_cd, n_views)`` for every regular product with a brand, including those with no views."""
    counts = views.groupBy(col("itemid").alias("prd_id")).agg(
        count("*").alias("n_views")
    )
    return lookup_join(
        item_brands(products).filter("brand_cd IS NOT NULL"), counts, "prd_id", "left"
    ).fillna(0, "n_views")


def pick_products(
    wanted: DataFrame, items: DataFrame, ordered: DataFrame, n_candidates: int = 64
) -> DataFrame:
    """Add to each user-brand row the brand's most viewed ``prd_id`` that the user has not ordered.

    ``items`` comes from ``item_popularity`` and ``ordered`` from ``ordered_products``. ``prd_id`` and
    ``n_views`` are null if the user has ordered all of the brand's products.

    Joining users to all items of their brands would be quadratic. Almost every row is resolved from a
    candidate list of the brand's ``n_candidates`` most viewed items. Only users who ordered every candidate
    fall back to a join against the brand's full catalog.
    """
    join_keys = ["userid", "brand_cd"]
    items = materialize(
        items.withColumn("item", expr("struct(-n_views AS place, prd_id, n_views)"))
    )
    candidates = top_k(items, ["brand_cd"], ["item"], n_candidates).select(
        "brand_cd", "prd_id", "item"
    )
    candidate_lists = candidates.groupBy("brand_cd").agg(
        sort_array(collect_list("item")).alias("shelf")
    )
    purchased = (
        lookup_join(ordered, candidates, "prd_id")
        .groupBy(join_keys)
        .agg(collect_list("item").alias("taken"))
    )
    candidate_matches = materialize(
        lookup_join(
            wanted.join(purchased, join_keys, "left"),
            candidate_lists,
            "brand_cd",
            "left",
        ).select(
            *wanted.columns,
            expr(
                "get(if(taken IS NULL, shelf, array_except(shelf, taken)), 0) AS item"
            ),
        )
    )
    fallback_matches = (
        lookup_join(
            items,
            candidate_matches.filter("item IS NULL").select(join_keys),
            "brand_cd",
        )
        .join(ordered, ["userid", "prd_id"], "left_anti")
        .groupBy(join_keys)
        .agg(F.min("item").alias("deeper_item"))
    )
    return (
        candidate_matches.join(fallback_matches, join_keys, "left")
        .withColumn("item", coalesce("item", "deeper_item"))
        .select(*wanted.columns, "item.prd_id", "item.n_views")
    )
