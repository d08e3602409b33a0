"""Ingest the raw view log into the date-partitioned table that all other jobs read."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from dwellrank.functions.dates import is_valid_day
from dwellrank.functions.dwell import finite_dwell
from dwellrank.sources.catalog import create_partitioned_table, replace_partitions
from dwellrank.sources.files import Location
from dwellrank.sources.shop import declared_schema, read_validated


@dataclass(frozen=True)
class ViewLog:
    """The view table and a quarantine table for rows with an invalid ``dt``, which no date window can match.

    Rejected rows have no valid date, so the quarantine table is partitioned by source. Reloading a
    source overwrites only that source's rejected rows.
    """

    spark: SparkSession
    table: str
    quarantine: str

    def load(self, path: str) -> None:
        """Ingest the Parquet log at ``path``. It must contain complete days, as their partitions are overwritten."""
        views = read_validated(self.spark, "item_views", path)
        schema = declared_schema("item_views")
        create_partitioned_table(self.spark, self.table, schema, "dt")
        create_partitioned_table(
            self.spark,
            self.quarantine,
            f"{schema}, source string, source_id string",
            "source_id",
        )
        replace_partitions(views.filter(is_valid_day()), self.table, "dt")
        source = Location(self.spark, path).qualified()
        source_id = hashlib.sha256(source.encode()).hexdigest()
        rejected = views.filter(~is_valid_day()).withColumns(
            {"source": lit(source), "source_id": lit(source_id)}
        )
        replace_partitions(rejected, self.quarantine, "source_id", expected=[source_id])

    def summary(self) -> DataFrame:
        """Return ``(dt, outcome, n_rows, n_devices, stay)`` for the view and quarantine tables."""
        stored = self.spark.table(self.table).withColumn("outcome", lit("stored"))
        quarantined = self.spark.table(self.quarantine).withColumn(
            "outcome", lit("quarantined")
        )
        return (
            stored.unionByName(quarantined, allowMissingColumns=True)
            .groupBy("dt", "outcome")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("pcid").alias("n_devices"),
                F.sum(finite_dwell()).alias("stay"),
            )
        )
