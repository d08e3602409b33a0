"""Idempotent table maintenance jobs that a scheduler can safely rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellrank.functions.dates import arrival_period_filters
from dwellrank.operators.interactions import Lookups
from dwellrank.plans import backfill
from dwellrank.plans.daily_dwell import DailyDwell
from dwellrank.plans.sliding_window import SlidingTotals
from dwellrank.plans.view_log import ViewLog
from dwellrank.queries.standard import DELIVERY_CUTOFFS, SETTINGS, WINDOW, Workspace
from dwellrank.sources.shop import Shop


def load_view_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log twice into a date-partitioned table and a quarantine table, then summarize both."""
    workspace = Workspace(spark)
    view_log = ViewLog(
        spark, workspace.table("item_views"), workspace.table("item_views_quarantine")
    )
    for _ in range(2):
        view_log.load(f"{data_dir}/item_views.parquet")
    return view_log.summary()


def merge_daily_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three log batches into daily user-brand totals, delivering the second batch twice."""
    shop = Shop.from_folder(spark, data_dir)
    workspace = Workspace(spark)
    daily_dwell = DailyDwell(
        Lookups(shop, stored=True),
        workspace.table("daily_dwell"),
        workspace.folder / "journal",
    )
    batch_filters = arrival_period_filters(DELIVERY_CUTOFFS)
    for batch_id in (0, 1, 1, 2):
        daily_dwell.merge(
            f"delivery-{batch_id}", shop.item_views.filter(batch_filters[batch_id])
        )
    return daily_dwell.read()


def slide_dwell_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that advance the previous day's window totals to the target date."""
    totals = SlidingTotals(
        Shop.from_folder(spark, data_dir),
        WINDOW.days,
        Workspace(spark).folder / "window_totals",
    )
    totals.move_to(WINDOW.shifted(-1).target)
    return totals.move_to(WINDOW.target)


def backfill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ratings for the target date and the preceding six days, matching each day's standalone run."""
    windows = [WINDOW.shifted(-days_ago) for days_ago in range(6, -1, -1)]
    table = Workspace(spark).table("ratings_by_target")
    return backfill.backfill_ratings(
        Shop.from_folder(spark, data_dir), windows, SETTINGS.minimums, table
    )
