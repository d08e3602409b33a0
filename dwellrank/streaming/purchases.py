"""Streaming jobs over purchase events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct

from dwellrank.functions.dates import day_number, format_day
from dwellrank.functions.scores import array_to_csv
from dwellrank.operators.skew import lookup_join
from dwellrank.settings import PURCHASE_DAYS
from dwellrank.sources.distinct_table import DistinctTable, distinct_days
from dwellrank.sources.files import Location
from dwellrank.sources.keyed_table import KeyedTable
from dwellrank.sources.probing import KeyProbe
from dwellrank.streaming.job import MergeJob


class RecentPurchaseStream(MergeJob):
    """Tracks the products each device ordered on its latest order date or in the preceding ``days`` days.

    Each row stores the last order date of every listed product. A device's latest order date never decreases,
    so expired products can safely be evicted from the state.
    """

    def __init__(self, folder: Location, days: int = PURCHASE_DAYS) -> None:
        super().__init__(folder)
        self.days = days
        schema = (
            "userid string, last_day int, orders array<struct<prd_id: long, day: int>>"
        )
        self.devices = KeyedTable(folder / "devices", schema, ["userid"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def merge_orders(devices: DataFrame) -> DataFrame:
            return self._listed(devices.select("userid", inline("orders")))

        order_lines = (
            batch.select("pcid", "prdid", day_number())
            .toDF("userid", "prd_id", "day")
            .dropna()
        )
        self.devices.merge(batch_id, self._listed(order_lines), merge_orders)

    def _listed(self, order_lines: DataFrame) -> DataFrame:
        """Deduplicate products and drop expired ones, then collect each device's orders into one row."""
        products = order_lines.groupBy("userid", "prd_id").agg(
            F.max("day").alias("day")
        )
        last_order_days = products.groupBy("userid").agg(F.max("day").alias("last_day"))
        return (
            lookup_join(products, last_order_days, "userid")
            .filter(f"last_day - day <= {self.days:d}")
            .groupBy("userid", "last_day")
            .agg(sort_array(collect_list(struct("prd_id", "day"))).alias("orders"))
        )

    def result(self) -> DataFrame:
        last_dt = format_day("last_day").alias("last_dt")
        return self.devices.read().select(
            "userid", last_dt, array_to_csv(col("orders.prd_id")).alias("prdid")
        )


class ViewedPurchaseStream(MergeJob):
    """Joins order lines to the dates on which the same device viewed the product, up to ``days`` days earlier.

    Pass the view stream first and the purchase stream second. A match is emitted in the batch where its
    second side arrives. Both sides are stored deduplicated, so an order line joins to one row per view date
    regardless of how often the product was viewed.
    """

    _KEYS = ("pcid", "prdid")
    _MATCHES = "ord_no long, pcid string, prdid long, order_dt string, view_dt string, days_before int"

    def __init__(self, folder: Location, days: int = PURCHASE_DAYS) -> None:
        super().__init__(folder)
        self.days = days
        self.views = DistinctTable(
            folder / "views", "pcid string, prdid long", self._KEYS
        )
        self.orders = DistinctTable(
            folder / "orders", "ord_no long, pcid string, prdid long", self._KEYS
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        views, purchases = streams
        events = purchases.select("ord_no", "pcid", "prdid", "dt").unionByName(
            views.selectExpr("pcid", "itemid AS prdid", "dt"), allowMissingColumns=True
        )
        return events.filter("pcid IS NOT NULL AND prdid IS NOT NULL")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = distinct_days(
            batch.select("dt").distinct().withColumn("day", day_number())
        )
        events = batch.withColumn("day", day_number()).filter("day IS NOT NULL")
        new_views = KeyProbe(
            self.views.add(batch_id, events.filter("ord_no IS NULL"), days),
            self._KEYS,
            stored=True,
        )
        new_orders = KeyProbe(
            self.orders.add(batch_id, events.filter("ord_no IS NOT NULL"), days),
            self._KEYS,
            stored=True,
        )

        offsets = range(self.days + 1)
        views = self.views.candidates_for(
            new_orders, {day - offset for day in days for offset in offsets}
        )
        orders = self.orders.candidates_for(
            new_views, {day + offset for day in days for offset in offsets}
        )
        new_order_matches = self._match(
            new_orders.rows, views.filter(f"batch_id <= {batch_id}")
        )
        matches = new_order_matches.unionByName(
            self._match(orders.filter(f"batch_id < {batch_id}"), new_views.rows)
        )
        matches.write.mode("overwrite").parquet(
            (self.folder / "matches" / f"batch_id={batch_id}").path
        )

    def _match(self, orders: DataFrame, views: DataFrame) -> DataFrame:
        return (
            orders.join(
                views.selectExpr("pcid", "prdid", "day AS view_day"), ["pcid", "prdid"]
            )
            .withColumns(
                {"order_dt": format_day("day"), "view_dt": format_day("view_day")}
            )
            .selectExpr(
                "ord_no",
                "pcid",
                "prdid",
                "order_dt",
                "view_dt",
                "day - view_day AS days_before",
            )
            .filter(f"days_before BETWEEN 0 AND {self.days:d}")
        )

    def result(self) -> DataFrame:
        return (
            self.folder.spark.read.schema(self._MATCHES)
            .parquet((self.folder / "matches").path)
            .drop("batch_id")
        )
