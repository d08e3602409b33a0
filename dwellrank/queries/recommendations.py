"""The recommendation job, its variants, and reports on its output."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dwellrank.errors import EmptyInputError
from dwellrank.model import scoring, stability
from dwellrank.model.problem import TrainingProblem
from dwellrank.model.training import fit, fit_and_store
from dwellrank.operators import backtests
from dwellrank.operators.purchases import bought_brands
from dwellrank.plans.publication import Publication, list_entries
from dwellrank.plans.ratings import TARGET, ratings_by_target
from dwellrank.plans.recommend import (
    CohortModels,
    recommend,
    build_filtered_lists,
    stage_run,
    prepare_training_data,
)
from dwellrank.queries.standard import (
    NEXT_WEEK,
    SETTINGS,
    WINDOW,
    StandardRun,
    Workspace,
)
from dwellrank.settings import DAILY_DECAY, PURCHASE_DAYS, DateWindow, JobSettings
from dwellrank.sources.catalog import releases_folder, replace_table
from dwellrank.sources.scratch import materialize
from dwellrank.sources.shop import Shop

log = logging.getLogger(__name__)

_OUTPUT = "brand_lists"


def recommend_brands(
    spark: SparkSession, data_dir: str, settings: JobSettings = SETTINGS
) -> DataFrame:
    """Run the full job and publish each member device's top ten brands as an ORC table.

    ``dwellrank.cli`` runs the same job for any target date, window, thresholds, model path and table.
    """
    workspace = Workspace(spark)
    return recommend(
        workspace.catalog_shop(data_dir),
        settings,
        workspace.model_store(),
        workspace.table(_OUTPUT),
    )


def recommend_with_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job, publishing each user's recently ordered products alongside their brands."""
    return recommend_brands(
        spark, data_dir, replace(SETTINGS, purchase_days=PURCHASE_DAYS)
    )


def recommend_with_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job with time decay, giving recent views more weight."""
    return recommend_brands(spark, data_dir, replace(SETTINGS, decay_rate=DAILY_DECAY))


def recommend_with_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job, filtering restricted brands before selecting the top ten to avoid gaps in the lists."""
    return recommend_brands(spark, data_dir, replace(SETTINGS, refill=True))


def recommend_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate models and lists for all users and for those with and without restricted-brand affinity."""
    run = StandardRun(spark, data_dir)
    store = Workspace(spark).model_store()
    return CohortModels.train(
        run.prepared.ratings(), run.restricted, SETTINGS, store
    ).separate_lists()


def merge_cohort_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one list per user, averaging predictions from the all-user model and the user's cohort model."""
    training_data = prepare_training_data(Shop.from_folder(spark, data_dir), SETTINGS)
    workspace = Workspace(spark)
    models = CohortModels.train(
        training_data.ratings,
        training_data.restricted,
        SETTINGS,
        workspace.model_store(),
    )
    return replace_table(models.blended_lists(), workspace.table(_OUTPUT), "orc")


def republish_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate three nightly runs on one table: a normal run, a restart just before publishing, and empty input."""
    workspace = Workspace(spark)
    shop = workspace.catalog_shop(data_dir)
    store = workspace.model_store()
    table = workspace.table(_OUTPUT)
    recommend(shop, replace(SETTINGS, window=WINDOW.shifted(-1)), store, table)
    stage_run(shop, SETTINGS, store, table)
    recommend(shop, SETTINGS, store, table)
    try:
        recommend(
            shop, replace(SETTINGS, window=DateWindow(WINDOW.target, -1)), store, table
        )
    except EmptyInputError as exc:
        log.warning("nothing published: %s", exc)
    return spark.table(table)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's top ten brands with a saved and reloaded model, flagging those hidden by the restriction."""
    run = StandardRun(spark, data_dir)
    store = Workspace(spark).model_store()
    fit_and_store(TrainingProblem(run.ratings, SETTINGS.model), store)
    return scoring.rank_brands(store.load(), run.ratings, run.restricted)


def brand_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each brand is recommended, added by the model and hidden by the restriction."""
    run = StandardRun(spark, data_dir)
    return backtests.brand_exposure(
        scoring.rank_brands(run.model, run.ratings, run.restricted), run.ratings
    )


def brand_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a campaign audience for each brand from the top 100 users who have no rating for it yet."""
    run = StandardRun(spark, data_dir)
    return scoring.rank_brand_audiences(run.model, run.ratings, run.restricted, 100)


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each user's list against the brands they purchased in the following week."""
    run = StandardRun(spark, data_dir)
    ranked_brands = scoring.rank_brands(run.model, run.ratings, run.restricted)
    return backtests.list_backtest(ranked_brands, bought_brands(run.shop, NEXT_WEEK))


def list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each user's list against the previous day's to measure churn and send only changes downstream."""
    run = StandardRun(spark, data_dir)
    old_window = WINDOW.shifted(-1)
    new_window = WINDOW
    ratings = materialize(
        ratings_by_target(run.shop, [old_window, new_window], SETTINGS.minimums)
    )
    lists = build_filtered_lists(
        fit(TrainingProblem(ratings, SETTINGS.model, (TARGET,))),
        ratings,
        run.restricted,
        SETTINGS,
    )
    return backtests.list_changes(
        lists, TARGET, old_window.target_label, new_window.target_label
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a "because you viewed" brand for each recommended brand on which the user has no dwell time."""
    run = StandardRun(spark, data_dir)
    return scoring.explain(
        run.model,
        scoring.rank_brands(run.model, run.ratings, run.restricted),
        run.ratings,
    )


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether recommendations cover the catalog or concentrate on a few brands."""
    run = StandardRun(spark, data_dir)
    return backtests.list_diversity(
        scoring.rank_brands(run.model, run.ratings, run.restricted), run.ratings
    )


def read_published_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lists, restore them using only their path, and explode them into one row per entry."""
    workspace = Workspace(spark)
    recommend(
        Shop.from_folder(spark, data_dir),
        SETTINGS,
        workspace.model_store(),
        workspace.table(_OUTPUT),
    )
    publication = Publication.latest(releases_folder(spark, workspace.table(_OUTPUT)))
    entries = list_entries(publication.restore(Workspace(spark).table(_OUTPUT)))
    return entries.select(lit(publication.target_dt).alias("target_dt"), "*")


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lists across five random seeds to distinguish stable recommendations from noise."""
    run = StandardRun(spark, data_dir)
    seeds = range(SETTINGS.model.seed, SETTINGS.model.seed + 5)
    return stability.seed_stability(run.ratings, run.restricted, SETTINGS.model, seeds)
