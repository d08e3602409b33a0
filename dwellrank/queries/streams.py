"""Streaming queries that replay the stored logs in arrival order, restarting after each batch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dwellrank.functions.dates import arrival_period_filters
from dwellrank.model.problem import TrainingProblem
from dwellrank.model.training import fit
from dwellrank.plans.ratings import prepare
from dwellrank.queries.standard import DELIVERY_CUTOFFS, SETTINGS, WINDOW, Workspace
from dwellrank.sources.scratch import materialize
from dwellrank.sources.shop import Shop
from dwellrank.streaming.activity import BrandDayStream, EligibilityStream
from dwellrank.streaming.job import StreamJob, replay
from dwellrank.streaming.purchases import RecentPurchaseStream, ViewedPurchaseStream
from dwellrank.streaming.recommendations import RecommendationStream
from dwellrank.streaming.shares import (
    DecayedDwellStream,
    DwellShareStream,
    TopBrandStream,
)
from dwellrank.streaming.views import InteractionStream, UniqueViewStream


def _replay(
    job: StreamJob, shop: Shop, *tables: str, cuts: Sequence[date] = DELIVERY_CUTOFFS
) -> DataFrame:
    return replay(
        job,
        {table: shop.table(table) for table in tables},
        arrival_period_filters(cuts),
    )


def stream_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform incoming views into interactions and append them to a date-partitioned table."""
    shop = Shop.from_folder(spark, data_dir)
    workspace = Workspace(spark)
    return _replay(
        InteractionStream(workspace.folder, shop, workspace.table("interactions")),
        shop,
        "item_views",
    )


def stream_unique_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the incoming view log."""
    return _replay(
        UniqueViewStream(Workspace(spark).folder),
        Shop.from_folder(spark, data_dir),
        "item_views",
    )


def stream_dwell_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's brand shares incrementally as views arrive."""
    shop = Shop.from_folder(spark, data_dir)
    return _replay(DwellShareStream(Workspace(spark).folder, shop), shop, "item_views")


def stream_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a serving table of each user's ten most viewed brands between nightly runs."""
    shop = Shop.from_folder(spark, data_dir)
    return _replay(TopBrandStream(Workspace(spark).folder, shop), shop, "item_views")


def stream_decayed_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a recency-weighted interest score per user and brand, independent of view arrival order."""
    shop = Shop.from_folder(spark, data_dir)
    return _replay(
        DecayedDwellStream(Workspace(spark).folder, shop), shop, "item_views"
    )


def stream_brand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic per brand, finalizing each day two days after it ends and separating later arrivals."""
    shop = Shop.from_folder(spark, data_dir)
    return _replay(BrandDayStream(Workspace(spark).folder, shop), shop, "item_views")


def stream_user_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each device reached the activity threshold and first showed interest in a restricted brand."""
    shop = Shop.from_folder(spark, data_dir)
    return _replay(EligibilityStream(Workspace(spark).folder, shop), shop, "item_views")


def stream_recent_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each device's recently ordered products as orders arrive."""
    return _replay(
        RecentPurchaseStream(Workspace(spark).folder),
        Shop.from_folder(spark, data_dir),
        "purchases",
    )


def stream_viewed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming orders to the device's recent views of the product for real-time conversion feedback."""
    shop = Shop.from_folder(spark, data_dir)
    return _replay(
        ViewedPurchaseStream(Workspace(spark).folder), shop, "item_views", "purchases"
    )


def stream_model_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an initial model on the first batch, then update recommendation lists as later views arrive."""
    shop = Shop.from_folder(spark, data_dir)
    cutoffs = [WINDOW.shifted(days).target for days in (1, 5)]
    initial_ratings = materialize(prepare(shop.as_of(cutoffs[0]), SETTINGS).ratings())
    initial_model = fit(TrainingProblem(initial_ratings, SETTINGS.model))
    job = RecommendationStream(
        Workspace(spark).folder, shop, initial_model, SETTINGS, refresh_every=3
    )
    return _replay(job, shop, "item_views", cuts=cutoffs)
