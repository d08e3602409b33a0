"""Incremental model and recommendation list updates from the view stream."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when

from dwellrank.functions.dates import is_valid_day
from dwellrank.model.factors import BRAND_SIDE, USER_SIDE, FactorModel, ModelSize
from dwellrank.model.fold_in import fold_in
from dwellrank.model.store import ModelStore
from dwellrank.model.training import fit_and_store, warm_start
from dwellrank.operators.interactions import (
    Lookups,
    merge_totals,
    aggregate_interactions,
)
from dwellrank.operators.pruning import drop_inactive_users, prune
from dwellrank.operators.ranking import format_lists
from dwellrank.operators.restrictions import restricted_brands
from dwellrank.operators.shares import positive_shares
from dwellrank.operators.skew import with_membership_flag
from dwellrank.plans.recommend import build_filtered_lists
from dwellrank.settings import DateWindow, JobSettings
from dwellrank.sources.files import Location
from dwellrank.sources.keyed_table import KeyedTable
from dwellrank.sources.probing import KeyProbe
from dwellrank.sources.scratch import ScratchTable
from dwellrank.sources.shop import Shop
from dwellrank.streaming.job import MergeJob


class RecommendationStream(MergeJob):
    """Updates a trained model with each batch and emits the recommendation lists that changed.

    User and brand features are updated on different schedules. A batch refits only users with new views, holding
    the brand features fixed, so other users' lists cannot become stale. Every ``refresh_every`` batches, a full
    refresh also updates the brands: the totals are pruned again, which admits new brands, training resumes for
    ``refresh_epochs`` epochs, and all lists are recomputed.

    Lists are computed over a date window, as in the nightly job. It starts as ``settings.window`` and advances to the
    latest ``logged_at`` date. A view's ``dt`` never advances it; future-dated views count once the window covers them.
    """

    def __init__(
        self,
        folder: Location,
        shop: Shop,
        first_model: FactorModel,
        settings: JobSettings,
        refresh_every: int = 100,
        refresh_epochs: int = 5,
    ) -> None:
        super().__init__(folder)
        self.lookups = Lookups(shop, stored=True)
        self.first_model = first_model
        self.settings = settings
        self.refresh_every = refresh_every
        self.refresh_epochs = refresh_epochs
        self.restricted = restricted_brands(
            shop.item_categories, settings.restricted_categories
        )
        self.totals = self._per_user(
            "totals", "dt string, brand_cd string, n_events long, stay double"
        )
        self.users = self._per_user("users", "n_shares long, features array<double>")
        self.lists = self._per_user(
            "lists", "brand string, score string, batch_id long"
        )

    def _per_user(self, name: str, value_schema: str) -> KeyedTable:
        return KeyedTable(
            self.folder / name, f"userid string, {value_schema}", ["userid"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        window = self._move_window(batch, batch_id)
        if not self.totals.has(batch_id):
            self._add_and_expire(batch, batch_id, self.window_at(batch_id - 1), window)
        is_refresh = (batch_id + 1) % self.refresh_every == 0
        daily_totals = (
            self.totals.read(before=batch_id + 1)
            if is_refresh
            else self.totals.written_in(batch_id)
        )
        totals = merge_totals(
            daily_totals.filter(window.covers()), ["userid", "brand_cd"]
        )
        affected = (
            daily_totals.select("userid")
            .union(self.totals.written_in(batch_id).select("userid"))
            .distinct()
        )
        if is_refresh:
            materialized_totals = ScratchTable(totals, n_interactions=F.sum("n_events"))
            totals = materialized_totals.rows
            model = self._refresh(materialized_totals, batch_id)
        else:
            model = self.model_at(batch_id)
        self._relist(KeyProbe(affected, ["userid"]), totals, model, batch_id)

    def window_at(self, batch_id: int) -> DateWindow:
        """Return the date window used by a completed batch."""
        if batch_id < 0:
            return self.settings.window
        return replace(
            self.settings.window,
            target=date.fromisoformat(self._target_file(batch_id).read_json()),
        )

    def model_at(self, batch_id: int) -> FactorModel:
        """Return the model whose brand features were used by a completed batch."""
        return (
            self.first_model
            if batch_id + 1 < self.refresh_every
            else self._store(batch_id).load()
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the lists a batch changed, for downstream consumers. A null ``brand`` marks a deleted list."""
        return self.lists.written_in(batch_id)

    def result(self) -> DataFrame:
        """Return ``(userid, brand, score, batch_id)``: the current lists and the batch that last updated each."""
        return self.lists.read()

    def _target_file(self, batch_id: int) -> Location:
        return self.folder / "targets" / f"{batch_id}.json"

    def _move_window(self, batch: DataFrame, batch_id: int) -> DateWindow:
        if not self._target_file(batch_id).exists():
            [max_logged_date] = batch.agg(to_date(F.max("logged_at"))).first()
            target = max(
                self.window_at(batch_id - 1).target, max_logged_date or date.min
            )
            self._target_file(batch_id).write_json(target.isoformat())
        return self.window_at(batch_id)

    def _add_and_expire(
        self,
        batch: DataFrame,
        batch_id: int,
        old_window: DateWindow,
        window: DateWindow,
    ) -> None:
        """Rewrite the daily totals of users with new views or with dates that entered or left the window."""
        unexpired = col("dt") >= window.labels[0]
        updates = aggregate_interactions(
            batch.filter(is_valid_day() & unexpired), self.lookups, ["dt"]
        )
        if window != old_window:
            stale_users = (
                self.totals.read()
                .filter(old_window.covers() != window.covers())
                .select("userid")
                .distinct()
            )
            updates = updates.unionByName(stale_users, allowMissingColumns=True)
        probe = KeyProbe(updates, ["userid"])
        daily = self.totals.rows_for(probe).unionByName(probe.rows)
        # Expired rows collapse into a tombstone with a null dt, so a user's old rows are deleted even if all expired.
        masked = daily.withColumns(
            {
                name: when(unexpired, col(name))
                for name in daily.columns
                if name != "userid"
            }
        )
        merged = merge_totals(
            masked.repartition("userid"), ["userid", "dt", "brand_cd"]
        )
        self.totals.commit(batch_id, merged, delete_where="dt IS NULL")

    def _store(self, batch_id: int) -> ModelStore:
        n_refreshes = (batch_id + 1) // self.refresh_every
        return ModelStore(
            self.folder.spark, (self.folder / "models" / f"refresh-{n_refreshes}").path
        )

    def _refresh(self, totals: ScratchTable, batch_id: int) -> FactorModel:
        minimums = self.settings.minimums
        pruning = prune(
            totals.rows,
            minimums.user,
            minimums.brand_minimum(totals.measures["n_interactions"] or 0),
        )
        ratings = ScratchTable(positive_shares(pruning.survivors()))
        problem = warm_start(
            ratings.rows, self.model_at(batch_id - 1), self.refresh_epochs
        )
        return fit_and_store(problem, self._store(batch_id))

    def _relist(
        self, affected: KeyProbe, totals: DataFrame, model: FactorModel, batch_id: int
    ) -> None:
        """Refit the affected users on their ``totals`` and commit only the lists that changed."""
        known = with_membership_flag(
            totals, model.brands.select("brand_cd"), "is_known"
        ).filter("is_known OR brand_cd IS NULL")
        ratings = ScratchTable(
            positive_shares(
                drop_inactive_users(known, lit(self.settings.minimums.user))
            )
        )
        features = affected.rows.join(fold_in(model, ratings.rows), "userid", "left")
        self.users.commit(batch_id, features, delete_where="features IS NULL")

        refitted_model = _with_users(
            model, self.users.written_in(batch_id).filter("features IS NOT NULL")
        )
        old_lists = self.lists.rows_for(affected, before=batch_id).selectExpr(
            "userid", "(brand, score) AS before"
        )
        changed_lists = (
            format_lists(
                build_filtered_lists(
                    refitted_model, ratings.rows, self.restricted, self.settings
                )
            )
            .join(old_lists, "userid", "full")
            .filter("NOT (brand <=> before.brand AND score <=> before.score)")
            .withColumn("batch_id", lit(batch_id).cast("long"))
        )
        self.lists.commit(batch_id, changed_lists, delete_where="brand IS NULL")


def _with_users(model: FactorModel, user_features: DataFrame) -> FactorModel:
    """Return a copy of the model with its user factors replaced by the output of ``fold_in``."""
    n_users, n_shares = user_features.agg(count("*"), F.sum("n_shares")).first()
    users = user_features.selectExpr(
        f"'{USER_SIDE}' AS side", "userid AS id", "n_shares AS n_ratings", "features"
    )
    factors = users.unionByName(model.factors.filter(col("side") == BRAND_SIDE))
    return replace(
        model,
        factors=factors,
        size=ModelSize(n_users, model.size.n_brands, n_shares or 0),
    )
