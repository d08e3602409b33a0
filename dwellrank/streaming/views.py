"""Streaming jobs that clean and enrich the view log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date, unix_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dwellrank.functions.dates import is_valid_day
from dwellrank.operators.interactions import INTERACTION_COLUMNS, Lookups, interactions
from dwellrank.sources.distinct_table import DistinctTable, distinct_days
from dwellrank.sources.files import Location
from dwellrank.sources.shop import COLUMNS, Shop, declared_schema
from dwellrank.streaming.job import MergeJob, StreamJob


class InteractionStream(StreamJob):
    """Appends the interactions of every view with a valid date to a catalog table partitioned by day.

    Spark's file sink records each completed batch's files in its metadata log, so readers see only committed files.
    """

    def __init__(self, folder: Location, shop: Shop, table: str) -> None:
        super().__init__(folder)
        self.lookups = Lookups(shop, stored=True)
        self.table = table

    def prepare(self, *streams: DataFrame) -> DataFrame:
        [views] = streams
        return interactions(views.filter(is_valid_day()), self.lookups)

    def write(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.toTable(
            self.table,
            format="parquet",
            partitionBy="dt",
            path=(self.folder / "table").qualified(),
        )

    def result(self) -> DataFrame:
        self.folder.spark.catalog.refreshTable(self.table)
        return self.folder.spark.table(self.table).select(*INTERACTION_COLUMNS)


class UniqueViewStream(MergeJob):
    """Appends deduplicated views, with no limit on how late a duplicate may arrive.

    A duplicate has the same ``logged_at`` as its original, so the table is partitioned by that date.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.views = DistinctTable(folder / "views", declared_schema("item_views"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        views = batch.withColumn("day", unix_date(to_date("logged_at")))
        self.views.add(batch_id, views, distinct_days(views))

    def result(self) -> DataFrame:
        return self.views.read().select(*COLUMNS["item_views"])
