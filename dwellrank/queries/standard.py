"""Standard run configuration and shared inputs for the predefined queries."""

from __future__ import annotations

import uuid
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dwellrank.functions.dates import is_valid_day
from dwellrank.model.factors import FactorModel
from dwellrank.model.problem import TrainingProblem
from dwellrank.model.store import ModelStore
from dwellrank.model.training import fit
from dwellrank.operators.interactions import (
    Lookups,
    aggregate_interactions,
    interactions,
    get_member_views,
)
from dwellrank.operators.restrictions import restricted_brands
from dwellrank.plans.ratings import PreparedTotals, prepare
from dwellrank.settings import (
    PURCHASE_DAYS,
    DateWindow,
    JobSettings,
    ActivityThresholds,
)
from dwellrank.sources.catalog import sql_text
from dwellrank.sources.files import Location
from dwellrank.sources.scratch import ManagedFolder, materialize
from dwellrank.sources.shop import Shop, declared_schema

WINDOW = DateWindow(date(2024, 3, 10), 30)
SETTINGS = JobSettings(WINDOW, ActivityThresholds(adaptive=True))
NEXT_WEEK = WINDOW.following(7)
ORDER_WINDOW = DateWindow(WINDOW.target, PURCHASE_DAYS)

# Incremental and streaming jobs receive the logs in three batches, split by arrival time at midnight on these dates.
DELIVERY_CUTOFFS = (date(2024, 2, 20), date(2024, 3, 5))


class StandardRun:
    """Pipeline stages of the standard run for one data directory, each computed lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.shop = Shop.from_folder(spark, data_dir)
        self.lookups = Lookups(self.shop)

    @cached_property
    def stored_lookups(self) -> Lookups:
        """Materialized lookups for event-level joins, to avoid shuffling the views when the lookups are small."""
        return Lookups(self.shop, stored=True)

    @cached_property
    def views(self) -> DataFrame:
        """Item views within the window."""
        return self.shop.item_views.filter(WINDOW.covers())

    @cached_property
    def interactions(self) -> DataFrame:
        """Event-level interactions within the window."""
        return interactions(self.views, self.stored_lookups)

    @cached_property
    def all_member_views(self) -> DataFrame:
        """Member views across all valid dates, with their brand and multiplier."""
        return get_member_views(
            self.shop.item_views.filter(is_valid_day()), self.stored_lookups
        )

    @cached_property
    def totals(self) -> DataFrame:
        """User-brand totals for the window, neither pruned nor materialized."""
        return aggregate_interactions(self.views, self.lookups)

    @cached_property
    def restricted(self) -> DataFrame:
        return restricted_brands(self.shop.item_categories)

    @cached_property
    def prepared(self) -> PreparedTotals:
        return prepare(self.shop, SETTINGS)

    @cached_property
    def ratings(self) -> DataFrame:
        return materialize(self.prepared.ratings())

    @cached_property
    def model(self) -> FactorModel:
        return fit(TrainingProblem(self.ratings, SETTINGS.model))


class Workspace:
    """An isolated directory on the cluster's shared storage, with its own database, for one query's outputs."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = ManagedFolder(spark, "workspace")

    @cached_property
    def database(self) -> str:
        name = f"dwellrank_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE DATABASE {name} LOCATION {sql_text((self.folder / 'tables').qualified())}"
        )
        return name

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def model_store(self, name: str = "model") -> ModelStore:
        return ModelStore(self.spark, (self.folder / name).path)

    def catalog_shop(self, data_dir: str) -> Shop:
        """Return a ``Shop`` that registers each source as an external table on first use and reads it by name."""

        def load_table(name: str) -> DataFrame:
            table_path = (
                Location(self.spark, data_dir) / f"{name}.parquet"
            ).qualified()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({declared_schema(name)}) "
                f"USING parquet LOCATION {sql_text(table_path)}"
            )
            return self.spark.table(self.table(name))

        return Shop(load_table)
