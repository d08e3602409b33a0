"""The first stages of a run: extract a window's interactions, prune them and derive the ratings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from dwellrank.errors import EmptyInputError
from dwellrank.functions.dwell import decayed_dwell
from dwellrank.operators.audits import profile_stages
from dwellrank.operators.interactions import (
    Lookups,
    aggregate_interactions,
    interactions,
    sum_interactions,
)
from dwellrank.operators.pruning import PruningResult, prune
from dwellrank.operators.shares import positive_shares
from dwellrank.session import task_count
from dwellrank.settings import DateWindow, JobSettings, ActivityThresholds
from dwellrank.sources.catalog import replace_table
from dwellrank.sources.scratch import ScratchTable, materialize, scratch_scope
from dwellrank.sources.shop import Shop

log = logging.getLogger(__name__)

TARGET = "target_dt"


@dataclass(frozen=True)
class StageSize:
    """Size and density metrics for one stage, as returned by ``profile_stages``."""

    n_users: int
    n_brands: int
    n_rows: int
    density_pct: float | None


@dataclass(frozen=True)
class PreparedTotals:
    """A window's materialized user-brand totals and pruning result. Later stages do not rescan the view log."""

    pruning: PruningResult
    n_interactions: int

    @property
    def totals(self) -> DataFrame:
        """``(userid, brand_cd, n_events, stay)`` before pruning."""
        return self.pruning.totals

    @cached_property
    def survivors(self) -> DataFrame:
        """The totals after pruning, materialized for reuse by the ratings and the report."""
        return materialize(self.pruning.survivors())

    def ratings(self) -> DataFrame:
        """``(userid, brand_cd, staytime_ratio)``: the positive shares within what pruning left."""
        return positive_shares(self.survivors)

    def stages(self) -> dict[str, DataFrame]:
        return {"extracted": self.totals, "pruned": self.survivors}

    def report(self) -> dict[str, StageSize]:
        """Log and return the size and density of the data before and after pruning."""
        rows = profile_stages(self.stages()).collect()
        for stage, n_users, n_brands, n_rows, density in rows:
            log.info(
                "%s: %d users, %d brands, %d rows, density %.3f%%",
                stage,
                n_users,
                n_brands,
                n_rows,
                density or 0,
            )
        return {stage: StageSize(*metrics) for stage, *metrics in rows}


def no_interactions_error(window: DateWindow) -> EmptyInputError:
    return EmptyInputError(
        f"there are no interactions in the window of {window.days} days before {window.target}"
    )


@scratch_scope()
def store_interactions(shop: Shop, window: DateWindow, table: str) -> DataFrame:
    """Overwrite a table with the window's interactions and return them. Raise before writing if there are none."""
    df = interactions(
        shop.item_views.filter(window.covers()), Lookups(shop, stored=True)
    )
    # isEmpty() executes the joins, so check the target date's partition before the full window.
    if df.filter(col("dt") == window.target_label).isEmpty() and df.isEmpty():
        raise no_interactions_error(window)
    return replace_table(df, table)


def prepare(
    shop: Shop,
    settings: JobSettings,
    lookups: Lookups | None = None,
    *,
    extracted: DataFrame | None = None,
) -> PreparedTotals:
    """Aggregate the window's interactions by user and brand in a single pass over its views, then prune the totals.

    Pass already materialized interactions as ``extracted`` to avoid joining the views again.
    """
    window = settings.window
    dwell = (
        None
        if settings.decay_rate is None
        else decayed_dwell(window.target, settings.decay_rate)
    )
    if extracted is None:
        lookups = lookups or Lookups(shop, count_once=settings.count_once)
        aggregated = aggregate_interactions(
            shop.item_views.filter(window.covers()), lookups, dwell=dwell
        )
    else:
        aggregated = sum_interactions(extracted, dwell=dwell)
    totals = ScratchTable(aggregated, n_interactions=F.sum("n_events"))
    n_interactions = totals.measures["n_interactions"] or 0
    pruning = prune(
        totals.rows,
        settings.minimums.user,
        settings.minimums.brand_minimum(n_interactions),
    )
    return PreparedTotals(pruning, n_interactions)


@scratch_scope()
def store_ratings(shop: Shop, settings: JobSettings, table: str) -> DataFrame:
    """Overwrite a table with the window's ratings and return its rows."""
    prepared = prepare(shop, settings)
    prepared.report()
    return replace_table(prepared.ratings(), table)


def ratings_by_target(
    shop: Shop, windows: Sequence[DateWindow], thresholds: ActivityThresholds
) -> DataFrame:
    """Compute ratings for several windows with distinct target dates, keyed by ``target_dt``.

    Each window is pruned independently, but the views are scanned only once. Days that belong to the same
    set of windows are pre-aggregated, so the overlap between adjacent windows is not duplicated per day
    and window. Totals are pivoted to one row per user-brand pair, and the partition count for the unpivot
    is based on its output row count.
    """
    targets_by_day: dict[str, list[str]] = {}
    for window in windows:
        for day in window.labels:
            targets_by_day.setdefault(day, []).append(window.target_label)
    map_entries = ", ".join(
        f"'{day}', '{','.join(targets)}'" for day, targets in targets_by_day.items()
    )
    views = shop.item_views.filter(col("dt").isin(list(targets_by_day)))
    views = views.withColumn(
        "targets", expr(f"cast(map({map_entries}) AS map<string, string>)[dt]")
    )
    subtotals = ScratchTable(
        aggregate_interactions(views, Lookups(shop), by=["targets"]), n_rows=count("*")
    )

    targets = list(dict.fromkeys(window.target_label for window in windows))
    aggs = [
        expr(
            f"sum(if(contains(targets, '{target}'), {column}, NULL)) AS {column}_{target}"
        )
        for target in targets
        for column in ("n_events", "stay")
    ]
    event_counts = {target: F.sum(f"n_events_{target}") for target in targets}
    pivoted = (
        _repartition_by_user(subtotals.rows, subtotals.measures["n_rows"])
        .groupBy("userid", "brand_cd")
        .agg(*aggs)
    )
    pairs = ScratchTable(pivoted, n_rows=count("*"), **event_counts)
    subtotals.discard()

    def unpivot_targets(df: DataFrame) -> DataFrame:
        values = ", ".join(
            f"'{target}', n_events_{target}, stay_{target}" for target in targets
        )
        stack_sql = f"stack({len(targets)}, {values}) AS ({TARGET}, n_events, stay)"
        return df.selectExpr("userid", "brand_cd", stack_sql).filter(
            "n_events IS NOT NULL"
        )

    brand_mins = ", ".join(
        f"'{target}', {thresholds.brand_minimum(pairs.measures[target] or 0)}"
        for target in targets
    )
    pruning = prune(
        unpivot_targets(pairs.rows),
        thresholds.user,
        expr(f"map({brand_mins})[{TARGET}]"),
        [TARGET],
    )
    totals = unpivot_targets(
        _repartition_by_user(pairs.rows, pairs.measures["n_rows"] * len(targets))
    )
    return positive_shares(replace(pruning, totals=totals).survivors(), [TARGET])


def _repartition_by_user(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by user into enough partitions to aggregate or sort ``n_rows`` with low memory use per task."""
    return df.repartition(
        task_count(df.sparkSession, n_rows, fewest=25_000, most=1_000_000), "userid"
    )
