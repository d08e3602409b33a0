"""Build interactions from view logs: members' views of regular products, joined to the product's brand."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from dwellrank.functions.dwell import finite_dwell
from dwellrank.operators.members import member_devices
from dwellrank.operators.skew import lookup_join
from dwellrank.sources.scratch import materialize
from dwellrank.sources.shop import Shop

IS_REGULAR_PRODUCT = "deal_flag = 'N'"
INTERACTION_COLUMNS = ("dt", "userid", "brand_cd", "staytime")


def item_brands(products: DataFrame) -> DataFrame:
    """Return distinct ``(prd_id, brand_cd)`` for products that are not deals. The brand may be null."""
    regular_products = products.filter(f"{IS_REGULAR_PRODUCT} AND prd_id IS NOT NULL")
    return regular_products.selectExpr("prd_id", "brd_id AS brand_cd").distinct()


def item_brands_with_counts(products: DataFrame) -> DataFrame:
    """Return ``item_brands`` with ``n_brands``, the number of brands a view of the item is attributed to."""
    pairs = item_brands(products)
    return lookup_join(
        pairs, pairs.groupBy("prd_id").agg(count("*").alias("n_brands")), "prd_id"
    )


class Lookups:
    """Brand and device lookup tables for building interactions, each derived lazily from the shop.

    ``count_once`` prevents multiple membership matches from multiplying views. ``stored`` eagerly materializes both
    tables for jobs that join them repeatedly, which also lets Spark see their actual size before shuffling any views.
    """

    def __init__(
        self, shop: Shop, *, count_once: bool = False, stored: bool = False
    ) -> None:
        self._shop = shop
        self._count_once = count_once
        if stored:
            self.brands, self.devices = materialize(self.brands), materialize(
                self.devices
            )

    @cached_property
    def brands(self) -> DataFrame:
        """Product-to-brand lookup table: ``(prd_id, brand_cd)``."""
        return item_brands(self._shop.products)

    @cached_property
    def devices(self) -> DataFrame:
        """Member device lookup table: ``(userid, n_matches)``."""
        multiplier = "1L AS n_matches" if self._count_once else "n_matches"
        return member_devices(self._shop).selectExpr("userid", multiplier)


def with_brand(events: DataFrame, lookups: Lookups, item: str = "itemid") -> DataFrame:
    """Join views or order lines to regular products, one row per ``brand_cd``, renaming ``pcid`` to ``userid``."""
    brands = lookups.brands.withColumnRenamed("prd_id", item)
    if events.schema[item].dataType != brands.schema[item].dataType:
        events, brands = (
            df.withColumn(item, col(item).cast("string")) for df in (events, brands)
        )
    return lookup_join(
        events.filter("pcid IS NOT NULL").withColumnRenamed("pcid", "userid"),
        brands,
        item,
    )


def get_member_views(views: DataFrame, lookups: Lookups) -> DataFrame:
    """Return member devices' views with their brand and ``n_matches``, the number of interactions each represents."""
    return lookup_join(with_brand(views, lookups), lookups.devices, "userid")


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, which must be at least 1."""
    return rows.withColumn("copy", expr(f"explode(sequence(1L, {count_col}))")).drop(
        "copy"
    )


def interactions(views: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per view, item brand and device membership match. ``views`` may be a streaming DataFrame.

    Prefer ``aggregate_interactions`` when only totals are needed.
    """
    return repeat_rows(get_member_views(views, lookups), "n_matches").select(
        *INTERACTION_COLUMNS
    )


def aggregate_interactions(
    views: DataFrame,
    lookups: Lookups,
    by: Sequence[str] = (),
    *,
    dwell: Column | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate interactions into ``n_events`` and ``stay`` per user, brand and the view columns in ``by``.

    Null brands form their own group. ``dwell`` overrides the dwell time expression to sum, and
    ``extra`` adds aggregates in which each view counts once.

    Views are pre-aggregated before the membership join, and the totals are scaled by ``n_matches`` instead of
    duplicating rows. Each device enters that join with one row per brand and group, regardless of its view count.
    """
    per_device = (
        with_brand(views, lookups)
        .groupBy(*by, "userid", "brand_cd")
        .agg(
            count("*").alias("n_events"),
            F.sum(finite_dwell() if dwell is None else dwell).alias("stay"),
            *extra,
        )
    )
    return (
        per_device.join(lookups.devices, "userid")
        .withColumns(
            {"n_events": expr("n_events * n_matches"), "stay": expr("stay * n_matches")}
        )
        .select(per_device.columns)
    )


def sum_interactions(rows: DataFrame, *, dwell: Column | None = None) -> DataFrame:
    """Compute the same totals as ``aggregate_interactions`` from already extracted interaction rows."""
    total_dwell = F.sum(finite_dwell() if dwell is None else dwell).alias("stay")
    return rows.groupBy("userid", "brand_cd").agg(
        count("*").alias("n_events"), total_dwell
    )


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``n_events`` and ``stay``, grouped by ``keys``."""
    return totals.groupBy(*keys).agg(
        F.sum("n_events").alias("n_events"), F.sum("stay").alias("stay")
    )
