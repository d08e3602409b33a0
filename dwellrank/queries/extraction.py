"""Queries that build lookup tables and extract interactions from the view log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellrank.operators import households, members
from dwellrank.operators.interactions import item_brands_with_counts
from dwellrank.operators.purchases import purchase_lists
from dwellrank.plans.ratings import store_interactions
from dwellrank.queries.standard import ORDER_WINDOW, WINDOW, StandardRun, Workspace
from dwellrank.settings import DateWindow
from dwellrank.sources.shop import Shop

SAMPLE_ROWS = 10_000


def extract_interactions(
    spark: SparkSession, data_dir: str, window: DateWindow = WINDOW
) -> DataFrame:
    """Write the window's member views of regular products, with their brands, to a table for downstream stages."""
    workspace = Workspace(spark)
    return store_interactions(
        workspace.catalog_shop(data_dir), window, workspace.table("interactions")
    )


def sample_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 10,000 arbitrary interactions from the window for quick tests of downstream stages."""
    return StandardRun(spark, data_dir).interactions.drop("dt").limit(SAMPLE_ROWS)


def member_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The devices of graded customers, and how many times each one's views are counted."""
    return members.member_devices(Shop.from_folder(spark, data_dir))


def product_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-to-brand lookup for regular products, showing which items map to multiple brands."""
    return item_brands_with_counts(Shop.from_folder(spark, data_dir).products)


def restricted_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands listed in toddler categories, which are shown only to users with a history in them."""
    return StandardRun(spark, data_dir).restricted


def recent_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products each device ordered on the target date or in the preceding two weeks."""
    return purchase_lists(Shop.from_folder(spark, data_dir).purchases, ORDER_WINDOW)


def device_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices linked by sign-ins to show where one household is counted as multiple users."""
    return households.device_households(Shop.from_folder(spark, data_dir).device_map)
