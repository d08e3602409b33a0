"""Dwell-time share metrics for members, computed without pruning or a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellrank.operators import households, ranking, shares
from dwellrank.queries.standard import WINDOW, StandardRun
from dwellrank.settings import DateWindow
from dwellrank.sources.shop import Shop


def dwell_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of dwell time per member device."""
    return shares.brand_shares(StandardRun(spark, data_dir).totals)


def observed_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member device's top ten brands by dwell-time share."""
    return ranking.observed_top_brands(
        shares.positive_shares(StandardRun(spark, data_dir).totals)
    )


def decayed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand shares with time decay, giving recent views more weight."""
    run = StandardRun(spark, data_dir)
    return shares.decayed_shares(run.views, run.lookups, WINDOW.target)


def deduplicated_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand shares from deduplicated views and memberships to show how much duplicates inflate counts."""
    run = StandardRun(spark, data_dir)
    return shares.deduplicated_shares(run.views, run.shop)


def customer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand shares per customer across all of their devices."""
    run = StandardRun(spark, data_dir)
    return shares.customer_shares(run.views, run.shop)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each user's dwell-time shares from brands to their primary top-level categories."""
    run = StandardRun(spark, data_dir)
    return shares.category_shares(run.totals, run.shop.item_categories)


def preference_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure share drift between the last two 14-day windows to estimate how quickly lists become stale."""
    recent_window = DateWindow(WINDOW.target, 13)
    return shares.preference_drift(
        Shop.from_folder(spark, data_dir), recent_window.shifted(-14), recent_window
    )


def household_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand shares per household, for offers that target households rather than devices."""
    run = StandardRun(spark, data_dir)
    return shares.household_shares(
        run.views, run.shop, households.device_households(run.shop.device_map)
    )


def idle_tab_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how pages left open for over 30 minutes distort each affected user's shares and top brand."""
    run = StandardRun(spark, data_dir)
    return shares.idle_tab_effect(run.views, run.shop, max_dwell=1800)
