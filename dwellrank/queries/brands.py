"""Brand reports and recommendations that do not require a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellrank.operators import backtests, brand_reports, overlap, purchases
from dwellrank.operators.members import member_devices
from dwellrank.operators.ranking import observed_top_brands
from dwellrank.operators.shares import brand_shares, positive_shares
from dwellrank.queries.standard import NEXT_WEEK, ORDER_WINDOW, WINDOW, StandardRun
from dwellrank.sources.scratch import materialize


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's reach, engagement and loyalty among members."""
    run = StandardRun(spark, data_dir)
    return brand_reports.brand_scorecard(run.views, run.lookups, run.restricted)


def grade_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by reach for each membership grade, compared with all members."""
    run = StandardRun(spark, data_dir)
    return brand_reports.grade_top_brands(run.views, run.shop)


def coviewed_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by audience overlap for each brand."""
    shares = positive_shares(StandardRun(spark, data_dir).totals)
    return overlap.coviewed_brands(materialize(shares.select("userid", "brand_cd")))


def cold_start_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fallback list for each member device that the nightly job excludes for low activity."""
    run = StandardRun(spark, data_dir)
    shares = positive_shares(run.prepared.totals)
    return brand_reports.cold_start_lists(
        member_devices(run.shop), shares, run.ratings, run.restricted
    )


def product_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one product from each of a user's top three brands, excluding their recent orders."""
    run = StandardRun(spark, data_dir)
    return purchases.pick_products(
        wanted=observed_top_brands(positive_shares(run.totals), 3).drop("score"),
        items=purchases.item_popularity(run.views, run.shop.products),
        ordered=purchases.ordered_products(run.shop.purchases, ORDER_WINDOW),
    )


def share_purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether a higher dwell-time share predicts a purchase of the brand in the following week."""
    run = StandardRun(spark, data_dir)
    return backtests.purchase_rates(
        brand_shares(run.totals), purchases.bought_brands(run.shop, NEXT_WEEK)
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the user-history and popularity baselines against the following week's purchases."""
    run = StandardRun(spark, data_dir)
    shares = materialize(positive_shares(run.totals))
    return backtests.baseline_backtest(
        shares, purchases.bought_brands(run.shop, NEXT_WEEK)
    )


def brand_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view-to-order conversion and time to order per brand to distinguish purchase intent from browsing."""
    return brand_reports.brand_funnel(StandardRun(spark, data_dir).shop, WINDOW)
