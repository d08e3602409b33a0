"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dwellrank.model.problem import TrainingProblem
from dwellrank.model.scoring import rank_brands
from dwellrank.model.training import fit
from dwellrank.operators.interactions import (
    Lookups,
    aggregate_interactions,
    interactions,
)
from dwellrank.operators.members import member_devices
from dwellrank.operators.ranking import observed_top_brands
from dwellrank.operators.restrictions import user_affinity
from dwellrank.operators.shares import positive_shares
from dwellrank.operators.skew import lookup_join
from dwellrank.plans.sliding_window import view_changes
from dwellrank.session import inline_rows
from dwellrank.settings import ModelParams
from dwellrank.sources.shop import Shop
from tests.shops import RATINGS_SCHEMA, SMALL_WINDOW, random_ratings, small_shop

N_ROWS = 90_000


def final_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def too_large_to_broadcast(set_conf):
    """Disable automatic broadcast joins and lower AQE size thresholds so small tables are planned like large ones."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 64)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where ``hot`` and ``other_hot`` each have one key that accounts for a third of the rows."""
    key_exprs = ["if(id % 3 = 0, 0, id) AS hot", "if(id % 3 = 1, 0, id) AS other_hot"]
    return spark.range(0, N_ROWS, 1, 8).selectExpr(
        *key_exprs, "rand(1) AS noise", "md5(string(id)) AS name"
    )


@pytest.mark.usefixtures("too_large_to_broadcast")
class TestHotKeysAreSplit:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_lookup_join_between_aggregations_on_join_key(self, spark, skewed, how):
        lookup_df = spark.range(N_ROWS).groupBy(col("id").alias("hot")).count()
        joined_df = lookup_join(skewed, lookup_df.filter("hot != 1"), "hot", how)
        assert "skew=true" in final_plan(joined_df.groupBy("hot").sum("noise"))

    def test_hot_device_and_hot_item(self, spark, skewed):
        ids_df = spark.range(N_ROWS)
        shop = Shop.from_frames(
            item_views=skewed.selectExpr(
                "'20240110' AS dt",
                "hot AS pcid",
                "other_hot AS itemid",
                "noise AS staytime",
            ),
            device_map=ids_df.selectExpr("id AS pcid", "id AS userid"),
            member_grades=ids_df.selectExpr("id AS cust_no", "'G' AS ec_cust_grd_cd"),
            products=ids_df.selectExpr(
                "id AS prd_id", "id % 50 AS brd_id", "'N' AS deal_flag"
            ),
        )
        assert (
            final_plan(interactions(shop.item_views, Lookups(shop))).count("skew=true")
            == 2
        )
        assert (
            final_plan(aggregate_interactions(shop.item_views, Lookups(shop))).count(
                "skew=true"
            )
            == 1
        )

    def test_hot_customer(self, spark, skewed):
        shop = Shop.from_frames(
            device_map=skewed.selectExpr("name AS pcid", "hot AS userid"),
            member_grades=spark.range(N_ROWS).selectExpr(
                "id AS cust_no", "'G' AS ec_cust_grd_cd"
            ),
        )
        assert "skew=true" in final_plan(member_devices(shop))

    def test_hot_brand(self, spark, skewed):
        restricted_df = (
            spark.range(N_ROWS).selectExpr("id % 999 AS brand_cd").distinct()
        )
        ratings_df = skewed.selectExpr("name AS userid", "hot AS brand_cd")
        assert "skew=true" in final_plan(user_affinity(ratings_df, restricted_df))


def test_date_window_scan_prunes_partitions_and_columns(spark, set_conf, table):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    shop = small_shop(spark)
    shop.item_views.write.partitionBy("dt").saveAsTable(table)
    views_df = Shop.from_catalog(spark, names={"item_views": table}).item_views.filter(
        SMALL_WINDOW.covers()
    )
    plan = final_plan(
        observed_top_brands(
            positive_shares(aggregate_interactions(views_df, Lookups(shop)))
        )
    )
    [scan] = [line for line in plan.splitlines() if "FileScan" in line]
    assert "IN (20240108,20240109,20240110)" in scan.partition("PartitionFilters")[2]
    assert "logged_at" not in scan
    assert "Python" not in plan and "Arrow" not in plan


def test_sliding_window_scans_overlapping_partitions_only_for_late_arrivals(
    spark, set_conf, table
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    small_shop(spark).item_views.write.partitionBy("dt").saveAsTable(table)
    plan = final_plan(
        view_changes(spark.table(table), SMALL_WINDOW.shifted(-1), SMALL_WINDOW)
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 3
    for scan in scans:
        partition_filters, _, pushed_filters = scan.partition("PartitionFilters")[
            2
        ].partition("PushedFilters")
        assert (
            "NOT dt" in partition_filters
            or "GreaterThanOrEqual(logged_at,2024-01-10" in pushed_filters
        )


def test_scoring_avoids_cross_join_and_applies_top_k_before_shuffle(spark):
    ratings_df = inline_rows(spark, RATINGS_SCHEMA, random_ratings(20, 15, 2))
    model = fit(TrainingProblem(ratings_df, ModelParams(n_epochs=0)))
    plan = final_plan(
        rank_brands(model, ratings_df, inline_rows(spark, "brand_cd string", [("1",)]))
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
