"""Streaming aggregation of item views into daily brand traffic and per-user milestones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    get,
    sort_array,
    when,
)

from dwellrank.functions.dates import (
    arrival_lag_days,
    day_number,
    format_day,
    is_valid_day,
)
from dwellrank.functions.dwell import finite_dwell, has_positive_dwell
from dwellrank.operators.interactions import (
    Lookups,
    get_member_views,
    repeat_rows,
    with_brand,
)
from dwellrank.operators.restrictions import restricted_brands
from dwellrank.operators.skew import with_membership_flag
from dwellrank.settings import TODDLER_CATEGORIES, ActivityThresholds
from dwellrank.sources.distinct_table import DistinctTable
from dwellrank.sources.files import Location
from dwellrank.sources.keyed_table import KeyedTable
from dwellrank.sources.scratch import ScratchTable, materialize
from dwellrank.sources.shop import Shop
from dwellrank.streaming.job import MergeJob


class BrandDayStream(MergeJob):
    """Aggregates event counts, exact distinct user counts and dwell time per day and brand.

    Interactions logged more than ``grace_days`` after their day ends are counted as late and routed to ``too_late()``.
    Lateness is based on log time rather than processing time, so a backlog does not change the totals.
    """

    def __init__(self, folder: Location, shop: Shop, grace_days: int = 2) -> None:
        super().__init__(folder)
        self.lookups = Lookups(shop, stored=True)
        self.grace_days = grace_days
        totals_schema = "dt string, brand_cd string, n_events long, n_users long, stay double, n_too_late long"
        self.totals = KeyedTable(folder / "totals", totals_schema, ["dt", "brand_cd"])
        self.viewers = DistinctTable(
            folder / "viewers", "dt string, brand_cd string, userid string"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Keep the arrival time through the joins only for late views, which need it for the side output.
        late_at = when(arrival_lag_days() > self.grace_days, col("logged_at")).alias(
            "late_at"
        )
        views = batch_df.filter(is_valid_day()).select(
            day_number().alias("day"), "pcid", "itemid", "staytime", late_at
        )
        branded_views = (
            get_member_views(views, self.lookups)
            .filter("brand_cd IS NOT NULL")
            .drop("itemid")
        )
        scratch_table = ScratchTable(
            branded_views, open_days=expr("collect_set(if(late_at IS NULL, day, NULL))")
        )
        events = scratch_table.rows.withColumns(
            {"dt": format_day("day"), "stay": finite_dwell() * col("n_matches")}
        )
        on_time_df = events.filter("late_at IS NULL")
        late_df = events.filter("late_at IS NOT NULL")
        exploded_late_df = repeat_rows(late_df, "n_matches")
        side_output_df = exploded_late_df.selectExpr(
            "dt", "userid", "brand_cd", "staytime", "late_at AS logged_at"
        )
        side_output_df.write.mode("overwrite").parquet(
            (self.folder / "too_late" / f"batch_id={batch_id}").path
        )
        new_viewers = self.viewers.add(
            batch_id, on_time_df, scratch_table.measures["open_days"]
        )
        increments = (
            on_time_df.selectExpr("dt", "brand_cd", "n_matches AS n_events", "stay")
            .unionByName(
                new_viewers.selectExpr("dt", "brand_cd", "1L AS n_users"),
                allowMissingColumns=True,
            )
            .unionByName(
                late_df.selectExpr("dt", "brand_cd", "n_matches AS n_too_late"),
                allowMissingColumns=True,
            )
        )
        self.totals.merge(batch_id, self._add_up(increments), self._add_up)

    def _add_up(self, partial_aggs: DataFrame) -> DataFrame:
        metrics = [name for name in self.totals.columns if name not in self.totals.keys]
        return (
            partial_aggs.groupBy(self.totals.keys)
            .agg(*(F.sum(name).alias(name) for name in metrics))
            .fillna(0)
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def too_late(self) -> DataFrame:
        """Return the interactions logged after the grace period, with the ID of the batch that processed them."""
        return self.folder.spark.read.parquet((self.folder / "too_late").path)


class EligibilityStream(MergeJob):
    """Tracks when each user reached the activity threshold and first had positive dwell time on a restricted brand.

    The state keeps each user's earliest ``min_events`` timestamps, so an out-of-order view can still
    move ``eligible_at`` earlier. Views of items without a brand are ignored.
    """

    def __init__(
        self,
        folder: Location,
        shop: Shop,
        min_events: int = ActivityThresholds.user,
        restricted_categories: Sequence[str] = TODDLER_CATEGORIES,
    ) -> None:
        super().__init__(folder)
        self.lookups = Lookups(shop, stored=True)
        self.min_events = min_events
        self.restricted = materialize(
            restricted_brands(shop.item_categories, restricted_categories)
        )
        state_schema = "userid string, n_events long, first_times array<timestamp_ntz>, affinity_at timestamp_ntz"
        self.users = KeyedTable(folder / "users", state_schema, ["userid"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(is_valid_day()).withColumn(
            "dwelt", has_positive_dwell()
        )
        views = with_membership_flag(
            with_brand(valid_df, self.lookups).filter("brand_cd IS NOT NULL"),
            self.restricted,
            "restricted",
        )
        partial_aggs = (
            views.selectExpr(
                "userid",
                "logged_at",
                "if(restricted AND dwelt, logged_at, NULL) AS affinity_at",
            )
            .sortWithinPartitions("userid", "logged_at")
            .mapInArrow(partial(_summarize_users, self.min_events), self.users.schema)
        )
        repeat_count = f"int(least(n_matches, {self.min_events:d}))"
        updates = (
            self._combine(partial_aggs)
            .join(self.lookups.devices, "userid")
            .selectExpr(
                "userid",
                "n_events * n_matches AS n_events",
                f"flatten(transform(first_times, moment -> array_repeat(moment, {repeat_count}))) AS first_times",
                "affinity_at",
            )
        )
        self.users.merge(batch_id, updates, self._combine)

    def _combine(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("userid").agg(
            F.sum("n_events").alias("n_events"),
            F.slice(
                sort_array(flatten(collect_list("first_times"))), 1, self.min_events
            ).alias("first_times"),
            F.min("affinity_at").alias("affinity_at"),
        )

    def result(self) -> DataFrame:
        eligible_at = get("first_times", self.min_events - 1).alias("eligible_at")
        return self.users.read().select(
            "userid", "n_events", eligible_at, "affinity_at"
        )


def _summarize_users(
    n_times: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate sorted views to one row per user per Arrow batch, to avoid skew from high-traffic devices."""
    for batch in batches:
        by_user = pa.table(batch).group_by("userid", use_threads=False)
        user_aggs = by_user.aggregate(
            [([], "count_all"), ("logged_at", "list"), ("affinity_at", "min")]
        )
        summary = {
            "userid": user_aggs["userid"],
            "n_events": user_aggs["count_all"],
            "first_times": pc.list_slice(user_aggs["logged_at_list"], 0, n_times),
            "affinity_at": user_aggs["affinity_at_min"],
        }
        yield from pa.table(summary).to_batches()
