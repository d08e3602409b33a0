"""Nightly job that reads the shop's tables and publishes a list of recommended brands per member device."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dwellrank.errors import EmptyInputError
from dwellrank.model.factors import FactorModel, ModelSize
from dwellrank.model.problem import TrainingProblem
from dwellrank.model.scoring import blend_cohorts, rank_brands
from dwellrank.model.store import ModelStore
from dwellrank.model.training import fit_and_store
from dwellrank.operators.purchases import purchase_lists
from dwellrank.operators.ranking import collect_lists, format_lists
from dwellrank.operators.restrictions import ALL_USERS, restricted_brands, split_cohorts
from dwellrank.plans.publication import Publication
from dwellrank.plans.ratings import StageSize, no_interactions_error, prepare
from dwellrank.settings import DateWindow, JobSettings
from dwellrank.sources.catalog import Release, stage_release
from dwellrank.sources.scratch import ScratchTable, materialize, scratch_scope
from dwellrank.sources.shop import Shop

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingData:
    """A run's materialized ratings and restricted brands, both validated as non-empty, and its pruning report."""

    ratings: DataFrame
    restricted: DataFrame
    profile: dict[str, StageSize]


@dataclass(frozen=True)
class RunReport:
    """The sizes of a run's stages. It is logged, and kept as ``_report.json`` beside the files of its lists."""

    target_dt: str
    profile: dict[str, StageSize]
    trained_on: ModelSize
    n_lists: int


@dataclass(frozen=True)
class StagedRun:
    """A run whose output is fully written but not yet published to the table."""

    release: Release
    report: RunReport

    def publish(self) -> DataFrame:
        published = self.release.publish()
        Publication.record(self.release, self.report.target_dt)
        log.info(
            "published %d lists to %s at %s",
            self.release.n_rows,
            self.release.table,
            self.release.folder.path,
        )
        if (
            published.sparkSession.conf.get("spark.sql.catalogImplementation")
            == "in-memory"
        ):
            log.warning(
                "the catalog forgets %s when this process ends; Publication can restore it",
                self.release.table,
            )
        return published


def prepare_training_data(shop: Shop, settings: JobSettings) -> TrainingData:
    """Prepare a run's inputs, or raise ``EmptyInputError`` if they could only yield empty or unrestricted lists."""
    restricted = restricted_brands(shop.item_categories, settings.restricted_categories)
    if restricted.isEmpty():
        raise EmptyInputError("no brand is listed in a restricted category")
    prepared = prepare(shop, settings)
    if not prepared.n_interactions:
        raise no_interactions_error(settings.window)
    profile = prepared.report()
    ratings = ScratchTable(prepared.ratings(), n_ratings=count("*"))
    if not ratings.measures["n_ratings"]:
        raise EmptyInputError("no ratings are left after pruning")
    return TrainingData(ratings.rows, restricted, profile)


def build_filtered_lists(
    model: FactorModel, ratings: DataFrame, restricted: DataFrame, settings: JobSettings
) -> DataFrame:
    """Return ``brands`` and ``scores`` for each user with ratings, excluding restricted brands hidden from them."""
    ranked = rank_brands(
        model, ratings, restricted, settings.list_length, refill=settings.refill
    )
    return collect_lists(ranked, model.by, where="NOT hidden")


@scratch_scope()
def stage_run(
    shop: Shop, settings: JobSettings, store: ModelStore, table: str
) -> StagedRun:
    """Train, score and stage the ORC files for the next release of ``table`` without modifying the table.

    The output has string columns ``(userid, brand, score, prdid)``; refilled lists add their length, ``n_listed``.
    Restarting with the same model store resumes training.
    """
    data = prepare_training_data(shop, settings)
    model = fit_and_store(TrainingProblem(data.ratings, settings.model), store)
    size = model.size
    log.info(
        "trained on %d ratings of %d users for %d brands",
        size.n_ratings,
        size.n_users,
        size.n_brands,
    )

    lists = build_filtered_lists(
        model, data.ratings, data.restricted, settings
    ).withColumn("n_listed", F.size("brands"))
    output = _with_purchases(format_lists(lists), shop, settings)
    columns = [
        "userid",
        "brand",
        "score",
        "prdid",
        *(["n_listed"] if settings.refill else []),
    ]
    release = stage_release(output.select(columns), table, "orc")
    report = RunReport(settings.window.target_label, data.profile, size, release.n_rows)
    (release.folder / "_report.json").write_json(asdict(report))
    return StagedRun(release, report)


def recommend(
    shop: Shop, settings: JobSettings, store: ModelStore, table: str
) -> DataFrame:
    """Run the job end to end, replace ``table`` with the new lists and return its rows."""
    return stage_run(shop, settings, store, table).publish()


def _with_purchases(lists: DataFrame, shop: Shop, settings: JobSettings) -> DataFrame:
    if settings.purchase_days is None:
        return lists.withColumn("prdid", lit(""))
    purchases = purchase_lists(
        shop.purchases, DateWindow(settings.window.target, settings.purchase_days)
    )
    return lists.join(purchases, "userid", "left").fillna("", "prdid")


@dataclass(frozen=True)
class CohortModels:
    """One model per cohort: all users, users with affinity to restricted brands, and users without it."""

    model: FactorModel
    ratings: DataFrame
    restricted: DataFrame
    settings: JobSettings

    @classmethod
    def train(
        cls,
        ratings: DataFrame,
        restricted: DataFrame,
        settings: JobSettings,
        store: ModelStore,
    ) -> CohortModels:
        """Train the models for all non-empty cohorts in a single run and save each to its own folder."""
        cohorts = materialize(split_cohorts(ratings, restricted))
        return cls(
            fit_and_store(TrainingProblem(cohorts, settings.model, ("cohort",)), store),
            cohorts,
            restricted,
            settings,
        )

    def separate_lists(self) -> DataFrame:
        """Return ``(cohort, userid, n_ratings, brand, score)``, with each list limited to its cohort's brands."""
        lists = build_filtered_lists(
            self.model, self.ratings, self.restricted, self.settings
        )
        return format_lists(
            self.model.users.drop("features").join(lists, ["cohort", "userid"])
        )

    def blended_lists(self, cohort_weight: float = 0.5) -> DataFrame:
        """Return ``(userid, cohort, brand, score)`` per user, blending their cohort model with the all-user model.

        The cohort model is specialized to similar users, while the all-user model is trained on more data.
        """
        ratings = self.ratings.filter(col("cohort") != ALL_USERS)
        lists = build_filtered_lists(
            blend_cohorts(self.model, cohort_weight),
            ratings,
            self.restricted,
            self.settings,
        )
        return format_lists(lists).select("userid", "cohort", "brand", "score")
