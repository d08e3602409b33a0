"""Queries for activity pruning, ratings preparation and cohort splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dwellrank.operators import restrictions
from dwellrank.operators.audits import profile_stages
from dwellrank.operators.pruning import sweep_thresholds
from dwellrank.plans.ratings import prepare, store_ratings
from dwellrank.queries.standard import SETTINGS, StandardRun, Workspace
from dwellrank.sources.scratch import materialize
from dwellrank.sources.shop import Shop


def prepare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix of positive dwell-time shares after pruning and save it as a table."""
    return store_ratings(
        Shop.from_folder(spark, data_dir), SETTINGS, Workspace(spark).table("ratings")
    )


def prune_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune interactions until every remaining user and brand meets its activity threshold."""
    run = StandardRun(spark, data_dir)
    interactions = materialize(run.interactions)
    return prepare(run.shop, SETTINGS, extracted=interactions).pruning.keep(
        interactions
    )


def prune_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each pruning step to show what the user and brand thresholds remove."""
    return StandardRun(spark, data_dir).prepared.pruning.trace()


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data is retained under twelve pairs of activity thresholds to help tune them."""
    totals = materialize(StandardRun(spark, data_dir).totals.drop("stay"))
    return sweep_thresholds(totals, user_mins=(1, 5, 10), brand_mins=(1, 50, 500, 5000))


def interaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size and density of the user-brand data at the extraction, pruning and training stages."""
    prepared = StandardRun(spark, data_dir).prepared
    return profile_stages(
        {
            **prepared.stages(),
            "rated": prepared.ratings().withColumn("n_events", lit(1)),
        }
    )


def no_affinity_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who have ratings only for unrestricted brands and so are not shown restricted ones."""
    run = StandardRun(spark, data_dir)
    return restrictions.no_affinity_users(run.prepared.ratings(), run.restricted)


def split_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three training sets from the ratings: all users, and those with and without restricted-brand affinity."""
    run = StandardRun(spark, data_dir)
    return restrictions.split_cohorts(run.prepared.ratings(), run.restricted)
