"""Streaming aggregations of per-user brand shares, top brands and time-decayed interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from dwellrank.functions.dates import days_between, is_valid_day
from dwellrank.functions.dwell import has_positive_dwell
from dwellrank.functions.scores import round_score
from dwellrank.operators.interactions import (
    Lookups,
    merge_totals,
    aggregate_interactions,
)
from dwellrank.operators.ranking import top_brands_by_score, collect_lists, format_lists
from dwellrank.operators.shares import with_share
from dwellrank.settings import DAILY_DECAY, LIST_LENGTH
from dwellrank.sources.files import Location
from dwellrank.sources.keyed_table import KeyedTable
from dwellrank.sources.shop import Shop
from dwellrank.streaming.job import MergeJob


class DwellShareStream(MergeJob):
    """Maintains each user's share of dwell time per brand over all views processed so far.

    A new view changes the user's total and therefore all of their shares, so the table is keyed by user.
    """

    def __init__(self, folder: Location, shop: Shop) -> None:
        super().__init__(folder)
        self.lookups = Lookups(shop, stored=True)
        schema = "userid string, brand_cd string, n_events long, stay double, tot_stay double, staytime_ratio double"
        self.shares = KeyedTable(folder / "shares", schema, ["userid"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def recompute_shares(totals: DataFrame) -> DataFrame:
            return with_share(
                merge_totals(totals.repartition("userid"), ["userid", "brand_cd"])
            )

        self.shares.merge(
            batch_id,
            aggregate_interactions(batch.filter(is_valid_day()), self.lookups),
            recompute_shares,
        )

    def result(self) -> DataFrame:
        return self.shares.read().filter("brand_cd IS NOT NULL")


class TopBrandStream(DwellShareStream):
    """Maintains a ``(userid, brand, score)`` serving table of each user's top ``k`` brands by share.

    Lists are rebuilt from all of a user's shares, so a brand can re-enter the top ``k``. A user's row is
    deleted when negative dwell time cancels their last positive share.
    """

    def __init__(self, folder: Location, shop: Shop, k: int = LIST_LENGTH) -> None:
        super().__init__(folder, shop)
        self.k = k
        self.lists = KeyedTable(
            folder / "lists", "userid string, brand string, score string", ["userid"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        score = when(
            expr("brand_cd IS NOT NULL AND staytime_ratio > 0"),
            round_score("staytime_ratio"),
        )
        ranked = top_brands_by_score(
            self.shares.written_in(batch_id).withColumn("score", score), self.k
        )
        lists = format_lists(collect_lists(ranked, where="score IS NOT NULL"))
        self.lists.commit(batch_id, lists, delete_where="score = ''")

    def result(self) -> DataFrame:
        return self.lists.read()


class DecayedDwellStream(MergeJob):
    """Sums positive dwell time per user and brand, decayed by ``rate`` per day as of the pair's latest view.

    Sums with different reference dates are merged by decaying the older one to the newer date, so a
    late-arriving view is weighted by its event date without retaining any history.
    """

    def __init__(self, folder: Location, shop: Shop, rate: float = DAILY_DECAY) -> None:
        super().__init__(folder)
        self.lookups = Lookups(shop, stored=True)
        self.rate = rate
        schema = "userid string, brand_cd string, last_dt string, decayed_stay double, n_events long"
        self.interest = KeyedTable(folder / "interest", schema, ["userid", "brand_cd"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        daily_totals = (
            aggregate_interactions(
                batch.filter(is_valid_day() & has_positive_dwell()),
                self.lookups,
                ["dt"],
            )
            .filter("brand_cd IS NOT NULL")
            .withColumns(
                {"last_dt": col("dt"), "decayed_stay": col("stay") * self.rate}
            )
        )
        self.interest.merge(
            batch_id, daily_totals.select(self.interest.columns), self._combine
        )

    def _combine(self, partial_sums: DataFrame) -> DataFrame:
        keys = self.interest.keys
        decayed_dwell = col("decayed_stay") * F.pow(
            self.rate, days_between("summed_to", "last_dt")
        )
        return (
            partial_sums.withColumnRenamed("last_dt", "summed_to")
            .withColumn("last_dt", F.max("summed_to").over(Window.partitionBy(keys)))
            .groupBy(*keys, "last_dt")
            .agg(
                F.sum(decayed_dwell).alias("decayed_stay"),
                F.sum("n_events").alias("n_events"),
            )
        )

    def result(self) -> DataFrame:
        return self.interest.read()
