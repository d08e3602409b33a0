"""Catalog table writes that are safe under job failures and retries."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.types import StructType

from dwellrank.errors import TableLayoutError
from dwellrank.session import inline_rows
from dwellrank.sources.files import Location
from dwellrank.sources.scratch import write_with_metrics


def sql_text(value: str) -> str:
    """Quote a string as a Spark SQL literal, for statements that cannot be parameterized."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _unique_stamp() -> str:
    """Return a unique identifier that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Release:
    """A full new version of a table that has been staged but not yet published."""

    table: str
    folder: Location
    file_format: str
    schema: StructType
    n_rows: int

    def publish(self) -> DataFrame:
        """Point the table at this release and return its rows.

        The location swap is a single catalog update, so readers see either the old or the new data, never a mix.
        The table stays registered throughout. Extra columns in the release are added to the table first, and
        extra columns in the table are read as null. Any other layout or format mismatch raises
        ``TableLayoutError`` before anything is changed.
        """
        spark = self.folder.spark
        if spark.catalog.tableExists(self.table):
            if new_columns := self._added_columns(spark):
                spark.sql(
                    f"ALTER TABLE {self.table} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
                )
            spark.sql(
                f"ALTER TABLE {self.table} SET LOCATION {sql_text(self.folder.path)}"
            )
        else:
            spark.catalog.createTable(
                self.table, self.folder.path, self.file_format, self.schema
            )
        spark.catalog.refreshTable(self.table)
        return spark.table(self.table).select(self.schema.names)

    def _added_columns(self, spark: SparkSession) -> StructType:
        metadata = {
            row[0]: row[1]
            for row in spark.sql(f"DESCRIBE EXTENDED {self.table}").collect()
        }
        table_schema = spark.table(self.table).schema
        if (
            metadata.get("Provider", "").lower() != self.file_format
            or {"# Partition Information", "Num Buckets"} & metadata.keys()
            or table_schema[: len(self.schema)].simpleString()
            != self.schema[: len(table_schema)].simpleString()
        ):
            expected_layout = f"an unpartitioned {self.file_format} table of {self.schema.simpleString()}"
            raise TableLayoutError(
                f"{self.table} is not {expected_layout}; rename it or publish under another name"
            )
        return self.schema[len(table_schema) :]


def releases_folder(spark: SparkSession, table: str) -> Location:
    """Return the directory under the database location that holds all of a table's releases."""
    database, _, table_name = table.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return Location(spark, f"{database_uri}/{table_name}_releases")


def stage_release(df: DataFrame, table: str, file_format: str) -> Release:
    """Write a table's next version to a new directory in its database, without modifying the table.

    Previous releases are retained in ``<table>_releases`` for in-flight reads and rollbacks.
    """
    release_dir = releases_folder(df.sparkSession, table) / _unique_stamp()
    metrics = write_with_metrics(
        df, release_dir.path, {"n_rows": count("*")}, file_format
    )
    return Release(table, release_dir, file_format, df.schema, metrics["n_rows"])


def replace_table(df: DataFrame, table: str, file_format: str = "parquet") -> DataFrame:
    """Atomically replace a table's contents and return the new rows."""
    return stage_release(df, table, file_format).publish()


def create_partitioned_table(
    spark: SparkSession, table: str, columns: str, partition: str
) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({partition})"
    )


def replace_partitions(
    df: DataFrame,
    table: str,
    partition: str,
    expected: Iterable[str] = (),
    *,
    rebalance: bool = True,
) -> set[str]:
    """Overwrite the partitions present in ``df`` and return their values.

    ``expected`` partitions missing from ``df`` are truncated, and all others are left unchanged. Rebalancing writes
    one file per small partition and splits large ones across tasks. It can be skipped for input ordered by partition.
    """
    observation = Observation()
    values = collect_set(col(partition).cast("string")).alias("values")
    df.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {table} WITH ('partitionOverwriteMode' = 'dynamic') BY NAME SELECT * FROM {{rows}}",
        rows=(df.hint("rebalance", partition) if rebalance else df).observe(
            observation, values
        ),
    )
    written_partitions = set(observation.get["values"])
    _truncate_partitions(
        df.sparkSession, table, partition, set(expected) - written_partitions
    )
    return written_partitions


def _truncate_partitions(
    spark: SparkSession, table: str, partition: str, values: Iterable[str]
) -> None:
    empty_df = inline_rows(spark, spark.table(table).drop(partition).schema.toDDL(), [])
    for value in values:
        target = f"{table} PARTITION ({partition} = {sql_text(value)})"
        spark.sql(
            f"INSERT OVERWRITE TABLE {target} SELECT * FROM {{rows}}", rows=empty_df
        )


def partition_values(spark: SparkSession, table: str) -> set[str]:
    """Return the partition values registered in the catalog for a table with a single partition column."""
    return {
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
