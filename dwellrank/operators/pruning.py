"""Removing thin users and brands until every remaining one meets its minimum.

A pruning round first removes users with too few interactions with a known brand, then brands with too
few interactions. Who remains follows from the set of removed brands alone, so that small table is the
loop's only state. The user-brand totals are partitioned by user once and never rewritten.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    when,
)

from dwellrank.operators.skew import lookup_join
from dwellrank.session import cached_by, inline_rows
from dwellrank.sources.scratch import ScratchTable

_BRANDED_EVENTS = "if(brand_cd IS NULL, 0, n_events)"

# The pruning round of users and brands that are never removed.
_NEVER_PRUNED = 2**62


@dataclass(frozen=True)
class PruningResult:
    """The outcome of pruning ``totals``: which brands went, and in which ``round_no``."""

    totals: DataFrame
    removed_brands: DataFrame
    user_min: Column
    by: tuple[str, ...] = ()

    def survivors(self) -> DataFrame:
        """The rows of ``totals`` that remain. A null-brand row stays as long as its user does."""
        remaining = self.totals.join(
            self.removed_brands, [*self.by, "brand_cd"], "left_anti"
        )
        return drop_inactive_users(remaining, self.user_min, self.by).select(
            self.totals.columns
        )

    def keep(self, interactions: DataFrame) -> DataFrame:
        """The single interactions behind the surviving totals."""
        users = self.survivors().select(*self.by, "userid").distinct()
        remaining = interactions.join(
            self.removed_brands, [*self.by, "brand_cd"], "left_anti"
        )
        return lookup_join(remaining, users, users.columns, "left_semi").select(
            interactions.columns
        )

    def trace(self) -> DataFrame:
        """What each pruning round removed, ending with the first one that removed nothing."""
        by_user = f"user_round <= least(brand_round, {_NEVER_PRUNED - 1})"
        by_brand = "brand_round < user_round"
        removals = (
            self._removal_rounds()
            .groupBy(least("user_round", "brand_round").alias("removed_in"))
            .agg(
                expr(f"count_if({by_user} AND last_of_user) AS users_removed"),
                expr(f"sum(if({by_user}, n_events, 0)) AS user_rows_removed"),
                expr(
                    f"count(DISTINCT if({by_brand} AND brand_round < {_NEVER_PRUNED}, brand_cd, NULL)) AS brands_removed"
                ),
                expr(
                    f"sum(if({by_brand} AND brand_round < {_NEVER_PRUNED}, n_events, 0)) AS brand_rows_removed"
                ),
                F.sum("n_events").alias("n_rows"),
            )
        )
        last_round = inline_rows(
            self.totals.sparkSession, "removed_in long", [(_NEVER_PRUNED,)]
        )
        # The survivors form the last round. This window holds one row per pruning round.
        in_order = Window.orderBy("removed_in")
        rows_before = F.sum("n_rows").over(
            in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        )
        return (
            removals.join(last_round, "removed_in", "full")
            .select(
                row_number().over(in_order).alias("round_no"),
                "users_removed",
                "user_rows_removed",
                "brands_removed",
                "brand_rows_removed",
                (rows_before - expr("user_rows_removed + brand_rows_removed")).alias(
                    "rows_left"
                ),
            )
            .fillna(0)
        )

    def _removal_rounds(self) -> DataFrame:
        """The totals with the pruning rounds in which their brand and their user go, found in one pass.

        A user passes a round if enough of their interactions are with brands that last until then.
        """
        user = Window.partitionBy(*self.by, "userid")
        longest_lived_first = user.orderBy(desc("brand_round"))
        last_passed = F.max(
            when(col("lasting_events") >= self.user_min, col("brand_round"))
        ).over(user)
        return (
            self.totals.join(self.removed_brands, [*self.by, "brand_cd"], "left")
            .withColumn("brand_round", coalesce("round_no", lit(_NEVER_PRUNED)))
            .withColumn(
                "lasting_events", F.sum(expr(_BRANDED_EVENTS)).over(longest_lived_first)
            )
            .withColumn("last_of_user", row_number().over(longest_lived_first) == 1)
            .withColumn("user_round", coalesce(last_passed, lit(0)) + 1)
        )


def drop_inactive_users(
    totals: DataFrame, user_min: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the user-brand totals of users with at least ``user_min`` interactions with a known brand."""
    user_events = F.sum(expr(_BRANDED_EVENTS)).over(Window.partitionBy("userid", *by))
    return (
        totals.withColumn("is_active", user_events >= user_min)
        .filter("is_active")
        .drop("is_active")
    )


def rare_brands(
    totals: DataFrame, brand_min: Column, by: Sequence[str] = ()
) -> DataFrame:
    """The brands that occur in the totals with fewer than ``brand_min`` interactions."""
    per_brand = (
        totals.filter("brand_cd IS NOT NULL")
        .groupBy(*by, "brand_cd")
        .agg(F.sum("n_events").alias("n_events"))
    )
    return per_brand.filter(col("n_events") < brand_min).drop("n_events")


def prune(
    totals: DataFrame,
    user_min: Column | int,
    brand_min: Column | int,
    by: Sequence[str] = (),
) -> PruningResult:
    """Prune user-brand totals to the end. The minimums may be expressions over the ``by`` columns.

    Minimums count interactions, not distinct partners, and equality passes. ``totals`` is read again
    by the result, so it should be a stored table.
    """
    user_min, brand_min = lit(user_min), lit(brand_min)

    def removed_in(round_no: int, remaining: DataFrame) -> DataFrame:
        active = drop_inactive_users(remaining, user_min, by)
        return rare_brands(active, brand_min, by).withColumn("round_no", lit(round_no))

    counts = totals.filter("brand_cd IS NOT NULL").select(
        *by, "userid", "brand_cd", "n_events"
    )
    with cached_by(counts, "userid", *by) as counts:
        removed = ScratchTable(removed_in(1, counts), last_round=F.max("round_no"))
        for round_no in itertools.count(2):
            if removed.measures["last_round"] != round_no - 1:
                break
            remaining = counts.join(removed.rows, [*by, "brand_cd"], "left_anti")
            removed.replace(
                removed.rows.unionByName(removed_in(round_no, remaining)),
                last_round=F.max("round_no"),
            )
    return PruningResult(totals, removed.rows, user_min, tuple(by))


def sweep_thresholds(
    totals: DataFrame, user_mins: Sequence[int], brand_mins: Sequence[int]
) -> DataFrame:
    """What survives under every combination of the minimums. All settings are pruned in the same jobs."""
    setting = ("user_min", "brand_min")
    per_setting = totals.withColumn(
        "user_min", explode(lit(list(user_mins)))
    ).withColumn("brand_min", explode(lit(list(brand_mins))))
    sizes = (
        prune(per_setting, col("user_min"), col("brand_min"), setting)
        .survivors()
        .withColumn(
            "is_first",
            row_number().over(
                Window.partitionBy("userid", *setting).orderBy("brand_cd")
            )
            == 1,
        )
        .groupBy(*setting)
        .agg(
            F.sum("n_events").alias("n_rows"),
            count_if("is_first").alias("n_users"),
            count_distinct("brand_cd").alias("n_brands"),
            count("brand_cd").alias("n_pairs"),
        )
    )
    combinations = list(itertools.product(user_mins, brand_mins))
    grid = inline_rows(totals.sparkSession, "user_min int, brand_min int", combinations)
    return grid.join(sizes, list(setting), "left").fillna(0)
